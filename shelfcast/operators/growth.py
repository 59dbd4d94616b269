"""Month-over-month sales growth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnull,
    lag,
    lit,
    min_by,
    struct,
)

from shelfcast.functions.calendar import month_start
from shelfcast.functions.measures import percent_change, total
from shelfcast.operators.ordering import ascending
from shelfcast.operators.rollups import daily_rollup


def monthly_changes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute monthly sales per ``keys`` and the percent change from the previous month with data.

    ``previous_month`` holds that month's sales. Partial months are treated as full months, and
    rows with null dates are grouped into a null month that sorts last.
    """
    monthly_totals = df.groupBy(*keys, month_start("date").alias("month")).agg(
        total("sales").alias("monthly_sales")
    )
    month_window = Window.partitionBy(*keys).orderBy(*ascending("month"))
    return monthly_totals.withColumn(
        "previous_month", lag("monthly_sales").over(month_window)
    ).withColumn("change_pct", percent_change("monthly_sales", "previous_month"))


def month_over_month(sales: DataFrame, *, repair: bool = True) -> DataFrame:
    """Compute monthly changes per category. With ``repair``, months in a gap are zero-filled."""
    return monthly_changes(daily_rollup(sales, ["family"], repair=repair), ["family"])


def growth_extremes(changes: DataFrame) -> DataFrame:
    """Return the category-month rows with the highest and lowest change, regardless of sign.

    ``kind`` labels them ``fastest_growth`` and ``largest_drop``. Ties are broken by lowest
    category, then earliest month. The result is empty if every change is null.
    """
    tie_breakers = [isnull("family"), "family", isnull("month"), "month"]

    def min_row_by(kind: str, sort_key: Column) -> Column:
        row = struct(lit(kind).alias("kind"), *changes.columns)
        return min_by(row, struct(sort_key, *tie_breakers))

    change = col("change_pct")
    extremes = array(
        min_row_by("fastest_growth", -change), min_row_by("largest_drop", change)
    )
    extremes_df = changes.filter(change.isNotNull()).agg(extremes.alias("extremes"))
    return extremes_df.select(inline(array_compact("extremes")))
