"""Render the first rows of a DataFrame as text for console output and reports."""

from pyspark.sql import DataFrame


def markdown_table(df: DataFrame, n: int = 10) -> str:
    """Render the first ``n`` rows as a Markdown table, with two decimals and null as ``NA``."""
    lines = [df.columns, ["---"] * len(df.columns)]
    lines += [[_format_cell(value) for value in row] for row in df.take(n)]
    return "\n".join(f"| {' | '.join(cells)} |" for cells in lines)


def _format_cell(value: object) -> str:
    if value is None:
        return "NA"
    text = f"{value:.2f}" if isinstance(value, float) else str(value)
    return " ".join(text.splitlines()).replace("|", "\\|")
