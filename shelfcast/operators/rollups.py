"""Daily totals across series, computed without building the clean table.

Gap-filled days add nothing to a sum. They only affect whether a date has a row and how many
series that row covers, and both can be derived from each series' first and last date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    inline,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from shelfcast.functions.measures import nan_to_null, total
from shelfcast.operators.filters import drop_null_dates
from shelfcast.schema import SERIES_KEYS, require_columns


def series_spans(sales: DataFrame) -> DataFrame:
    """Return each series' ``first_date``, ``last_date`` and row count ``n_rows``."""
    require_columns(sales.columns, ("date", *SERIES_KEYS))
    return sales.groupBy(*SERIES_KEYS).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("n_rows"),
    )


def daily_rollup(
    sales: DataFrame, keys: Sequence[str], *, repair: bool = True
) -> DataFrame:
    """Sum ``sales`` and count the contributing ``observations`` per ``keys`` and date.

    With ``repair``, the result matches a rollup of the clean table whether ``sales`` is clean or
    raw; ``keys`` must then be a subset of the series keys. Without it, rows are aggregated as is:
    null dates form one group, and rows with missing sales do not count as observations.
    """
    require_columns(sales.columns, ("date", *keys, "sales"))
    if not repair:
        return sales.groupBy(*keys, "date").agg(
            total("sales").alias("sales"),
            count(nan_to_null("sales")).alias("observations"),
        )
    return rollup_from_subtotals(sales_subtotals(sales, keys), keys)


def sales_subtotals(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute subtotals per ``keys`` and date, and per series (with a null date), in one scan."""
    return (
        drop_null_dates(sales)
        .groupingSets([[*keys, "date"], list(SERIES_KEYS)], *SERIES_KEYS, "date")
        .agg(
            total("sales").alias("sales"),
            F.min("date").alias("first_date"),
            date_add(F.max("date"), 1).alias("after_last"),
        )
    )


def rollup_from_subtotals(subtotals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the gap-filled ``daily_rollup`` from the output of ``sales_subtotals``."""

    def build_event(date_col: str, amount: Column | float, series_delta: int) -> Column:
        fields = {
            "date": col(date_col),
            "sales": lit(amount),
            "step": lit(series_delta),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    sales_events = array(build_event("date", col("sales"), 0))
    boundary_events = array(
        build_event("first_date", 0.0, 1), build_event("after_last", 0.0, -1)
    )
    events_df = (
        subtotals_df.select(
            *keys, inline(when(isnull("date"), boundary_events).otherwise(sales_events))
        )
        .groupBy(*keys, "date")
        .agg(F.sum("sales").alias("sales"), F.sum("step").alias("step"))
    )
    # The running sum of starts (+1) and ends (-1) counts the active series until the next event.
    date_window = Window.partitionBy(*keys).orderBy("date")
    intervals_df = events_df.withColumns(
        {
            "observations": F.sum("step").over(date_window),
            "quiet_days": datediff(lead("date").over(date_window), "date") - 1,
        }
    ).filter(col("observations") > 0)
    offset = col("offset")
    return intervals_df.withColumn(
        "offset", explode(sequence(lit(0), "quiet_days"))
    ).select(
        *keys,
        date_add("date", offset).alias("date"),
        when(offset == 0, col("sales")).otherwise(0.0).alias("sales"),
        "observations",
    )
