"""Pack input columns into a struct to avoid name collisions with intermediate columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def pack_row() -> Column:
    """Pack all columns into a struct named ``row``."""
    return struct("*").alias("row")


def unpack_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``extra_columns``, replacing fields of the same name."""
    row = col("row")
    for name, value in extra_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
