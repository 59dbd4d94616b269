"""Incrementally update per-series metrics as new and late-arriving sales extend the history.

A late row can lower a maximum or remove a peak, so the metrics are not additive. Instead, each
month of a series is stored as a summary that can be merged with those of adjacent months. A
micro-batch reads the daily sales of the affected months and the summaries in the affected series'
buckets. It writes its own daily sales, plus the summaries and metrics that change as a result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    reverse,
    size,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.calendar import inclusive_day_count, month_label, month_start
from shelfcast.functions.measures import array_sum, or_zero
from shelfcast.operators.filters import drop_null_dates
from shelfcast.operators.joins import join_null_safe
from shelfcast.operators.metrics import METRIC_WINDOW
from shelfcast.schema import SERIES_KEYS
from shelfcast.session import fits_broadcast
from shelfcast.sources.results import WriteResult, Transaction, ResultFolder
from shelfcast.streaming.arrivals import deduplicate_messages
from shelfcast.streaming.sink import start_batch_sink
from shelfcast.streaming.tables import UpsertTable, AggregateTable, series_bucket

SERIES_METRICS = "series_metrics"

_MONTH_KEY = (*SERIES_KEYS, "month")
_DAYS = tuple(f"day_{day}" for day in range(1, 32))

_DAILY_SALES = AggregateTable(
    "series_days", _MONTH_KEY, partition=lambda: month_label("month"), read_back=True
)
_MONTHS = UpsertTable(
    "series_months", _MONTH_KEY, partition=series_bucket, read_back=True
)
_METRICS = UpsertTable(SERIES_METRICS, SERIES_KEYS, partition=series_bucket)
APPENDED_TABLES = (_DAILY_SALES, _MONTHS, _METRICS)


def keep_series_metrics(
    feed: DataFrame, history: DataFrame, results: ResultFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain ``series_metrics``: total, max, moving average and peak count per cleaned series.

    ``history`` holds the initial sales that the feed adds to. It is read only on the first run.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        affected_df, buckets = _merge_daily_sales(batch_df, txn)
        summaries_df = txn.read(_MONTHS.name, buckets)
        _METRICS.add(
            txn, _compute_series_metrics(affected_df.select(*SERIES_KEYS), summaries_df)
        )

    if SERIES_METRICS not in results.current():
        with results.update() as initial_txn:
            process_batch(drop_null_dates(history), initial_txn)
    return start_batch_sink(
        deduplicate_messages(drop_null_dates(feed)), results, process_batch, every
    )


def _merge_daily_sales(sales_df: DataFrame, txn: Transaction) -> WriteResult:
    """Add sales to the stored daily totals, then upsert and return the affected month summaries."""
    amounts_df = sales_df.select(
        *SERIES_KEYS,
        month_start("date").alias("month"),
        dayofmonth("date").alias("day"),
        or_zero("sales").alias("sales"),
    )
    day, sales = col("day"), col("sales")
    day_columns = [
        when(day == day_number, sales).alias(name)
        for day_number, name in enumerate(_DAYS, 1)
    ]
    table_existed = _DAILY_SALES.name in txn
    daily_df, months = _DAILY_SALES.add(
        txn, amounts_df.select(*_MONTH_KEY, *day_columns)
    )
    if table_existed:
        daily_df = join_null_safe(
            _DAILY_SALES.read(txn, months), daily_df, _MONTH_KEY, "left_semi"
        )
    return _MONTHS.add(txn, _summarize_months(daily_df))


def _compute_series_metrics(
    affected_df: DataFrame, summaries_df: DataFrame
) -> DataFrame:
    """Compute metrics for the affected series, given all stored revisions of monthly summaries."""

    def compute_metrics(rows: DataFrame) -> DataFrame:
        # A single shuffle by series covers both selecting the latest revisions and merging months.
        return _merge_monthly_summaries(_MONTHS.combine(rows.repartition(*SERIES_KEYS)))

    if fits_broadcast(affected_df):
        return compute_metrics(
            join_null_safe(summaries_df, affected_df, SERIES_KEYS, "left_semi")
        )
    # Defer a shuffle join until after aggregation, when each series is one row, not one per month.
    return join_null_safe(
        compute_metrics(summaries_df), affected_df, SERIES_KEYS, "left_semi"
    )


def _summarize_months(rows: DataFrame) -> DataFrame:
    """Summarize daily sales per series and month, from the first to the last observed day.

    Whether those two boundary days are peaks depends on the adjacent months. ``opens_high`` and
    ``closes_high`` record only whether they exceed their neighbour within the month.
    """
    observed_offsets = array_compact(
        transform(array(*_DAYS), lambda sales, offset: when(sales.isNotNull(), offset))
    )
    months_df = rows.withColumns(
        {"first": array_min(observed_offsets), "last": array_max(observed_offsets)}
    )
    first = col("first")
    last = col("last")
    days = col("days")
    zero_filled_sales = transform(
        F.slice(array(*_DAYS), first + 1, last - first + 1), or_zero
    )

    def exceeds(index: Column, neighbour_index: Column) -> Column:
        return get(days, index) > get(days, neighbour_index)

    start, end = lit(0), last - first
    inner_peaks = F.filter(days, lambda _, i: exceeds(i, i - 1) & exceeds(i, i + 1))
    return months_df.withColumn("days", zero_filled_sales).select(
        *_MONTH_KEY,
        date_add("month", first).alias("first_date"),
        date_add("month", last).alias("last_date"),
        days[start].alias("first_sales"),
        days[end].alias("last_sales"),
        array_sum(days).alias("total_sales"),
        array_max(days).alias("max_sales"),
        size(inner_peaks).alias("inner_peaks"),
        coalesce(exceeds(start, start + 1), lit(True)).alias("opens_high"),
        coalesce(exceeds(end, end - 1), lit(True)).alias("closes_high"),
        F.slice(reverse(days), 1, METRIC_WINDOW).alias("latest_first"),
    )


def _merge_monthly_summaries(summaries_df: DataFrame) -> DataFrame:
    """Merge each series' monthly summaries, treating the days between them as zero sales."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("month")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_neighbours_df = summaries_df.withColumns(
        {
            "gap_before": datediff("first_date", lag("last_date").over(series_window))
            - 1,
            "gap_after": datediff(lead("first_date").over(series_window), "last_date")
            - 1,
            "sales_before": lag("last_sales").over(series_window),
            "sales_after": lead("first_sales").over(series_window),
            "days_after": datediff(
                F.max("last_date").over(unbounded_window), "last_date"
            ),
        }
    )

    def exceeds_adjacent_day(side: str, sales_column: str) -> Column:
        gap = col(f"gap_{side}")
        return gap.isNull() | (
            col(sales_column) > when(gap == 0, col(f"sales_{side}")).otherwise(0)
        )

    first_is_peak = col("opens_high") & exceeds_adjacent_day("before", "first_sales")
    last_is_peak = col("closes_high") & exceeds_adjacent_day("after", "last_sales")
    boundary_peaks = when(
        col("first_date") == col("last_date"),
        (first_is_peak & last_is_peak).cast("int"),
    ).otherwise(first_is_peak.cast("int") + last_is_peak.cast("int"))
    # A single missing day (zero sales) between two days of negative net sales is also a peak.
    gap_is_peak = (col("gap_before") == 1) & (
        greatest("sales_before", "first_sales") < 0
    )

    recent_values = F.slice(
        "latest_first", 1, greatest(METRIC_WINDOW - col("days_after"), lit(0))
    )
    recent_sales = array_sum(recent_values)
    n_days = inclusive_day_count(F.min("first_date"), F.max("last_date"))
    return with_neighbours_df.groupBy(*SERIES_KEYS).agg(
        n_days.alias("n_days"),
        F.max("last_date").alias("last_date"),
        max_by("last_sales", "month").alias("last_sales"),
        F.sum("total_sales").alias("total_sales"),
        F.max(greatest("max_sales", when(col("gap_before") > 0, 0.0))).alias(
            "max_sales"
        ),
        (F.sum(recent_sales) / least(n_days, lit(METRIC_WINDOW))).alias(
            "moving_average"
        ),
        (F.sum(col("inner_peaks") + boundary_peaks) + count_if(gap_is_peak)).alias(
            "number_of_peaks"
        ),
    )
