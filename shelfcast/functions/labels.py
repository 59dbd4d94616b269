"""Formatting functions for values displayed in reports and dashboards."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    concat_ws,
    format_number,
    format_string,
    lit,
    regexp_replace,
    when,
)

from shelfcast.functions import ColumnOrName, as_column


def promotion_label(promotion_day: ColumnOrName) -> Column:
    """Map the promotion flag to a display label. A null flag stays null."""
    flag = as_column(promotion_day)
    return when(flag, "promotion day").when(~flag, "non-promotion day")


def round_amount(amount: ColumnOrName) -> Column:
    """Round to two decimals, half to even."""
    return bround(amount, 2)


def format_amount(amount: ColumnOrName) -> Column:
    """Format an amount with two decimals and no scientific notation, such as ``12345678.90``."""
    return when(
        as_column(amount).isNotNull(), format_string("%.2f", round_amount(amount))
    )


def format_count(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, such as ``1,019``."""
    return format_number(count, 0)


def format_bullet_list(heading: str, items: Mapping[str, ColumnOrName]) -> Column:
    """Format a heading and one ``• label: value`` line per item, showing null as ``NA``."""
    lines = []
    for label, value in items.items():
        single_line = regexp_replace(as_column(value).cast("string"), r"\R", " ")
        lines.append(concat(lit(f"• {label}: "), coalesce(single_line, lit("NA"))))
    return concat_ws("\n", lit(heading), *lines)
