"""Running totals of streaming sales, plus the trends and store ranking derived from them.

Totals are grouped by sale date, so late-arriving rows update past periods. Missing dates are not
filled in.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.calendar import month_label, month_start, week_start
from shelfcast.functions.measures import or_zero
from shelfcast.operators.filters import drop_null_dates
from shelfcast.operators.rankings import store_ranking
from shelfcast.operators.trends import sales_trends
from shelfcast.schema import MEASURES, SERIES_KEYS
from shelfcast.sources.results import Transaction, ResultFolder
from shelfcast.streaming.arrivals import (
    DEFAULT_EXTRA_COLUMNS,
    deduplicate_messages,
    read_arrived_files,
)
from shelfcast.streaming.sink import read_twice, start_batch_sink
from shelfcast.streaming.tables import AppendTable, AggregateTable

DAILY_TOTALS = "daily_totals"
WEEKLY_TOTALS = "weekly_totals"
MONTHLY_TOTALS = "monthly_totals"
UNDATED_ROWS = "undated_rows"
CATEGORY_TREND = "category_trend"
TOP_STORES = "top_stores"

_DAYS = AggregateTable(DAILY_TOTALS, (*SERIES_KEYS, "date"), partition=month_label)
_WEEKS = AggregateTable(WEEKLY_TOTALS, ("date", *SERIES_KEYS), partition=month_label)
_MONTHS = AggregateTable(MONTHLY_TOTALS, ("date", *SERIES_KEYS), partition=month_label)
_UNDATED = AppendTable(UNDATED_ROWS)
_CATEGORY_DAYS = AggregateTable("category_days", ("family", "date"), read_back=True)
_STORE_SALES = AggregateTable("store_sales", ("store_nbr",), read_back=True)
APPENDED_TABLES = (_DAYS, _WEEKS, _MONTHS, _UNDATED, _CATEGORY_DAYS, _STORE_SALES)


def keep_daily_totals(
    feed: DataFrame, results: ResultFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_totals``: summed measures and the message count per series and day."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        delta_df = batch_df.select(
            *SERIES_KEYS, "date", *_null_safe_measures(), lit(1).alias("n_messages")
        )
        _DAYS.add(txn, delta_df)

    return start_batch_sink(
        deduplicate_messages(drop_null_dates(feed)), results, process_batch, every
    )


def keep_weekly_totals(
    feed: DataFrame, results: ResultFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain ``weekly_totals`` per series. ``late_sales`` sums sales sent after week end."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        week = week_start("date")
        is_late = week_start(col("sent_at").cast("date")) > week
        late_sales = or_zero(when(is_late, col("sales"))).alias("late_sales")
        delta_df = batch_df.select(
            week.alias("date"), *SERIES_KEYS, *_null_safe_measures(), late_sales
        )
        _WEEKS.add(txn, delta_df)

    return start_batch_sink(
        deduplicate_messages(drop_null_dates(feed)), results, process_batch, every
    )


def start_monthly_totals_stream(
    files: DataFrame,
    results: ResultFolder,
    every: str | None = None,
    *,
    extra_columns: Sequence[str] = DEFAULT_EXTRA_COLUMNS,
    multiline: bool = True,
) -> StreamingQuery:
    """Maintain ``monthly_totals`` from a stream of sales CSV files.

    Rows with a null date are quarantined in ``undated_rows``. CSV rows have no message ID, so they
    are not deduplicated. See ``read_arrived_files`` for ``extra_columns`` and ``multiline``.
    """

    def process_batch(paths_df: DataFrame, txn: Transaction) -> None:
        sales_df = read_arrived_files(paths_df, extra_columns, multiline=multiline)
        with read_twice(sales_df):
            delta_df = drop_null_dates(sales_df).select(
                month_start("date").alias("date"),
                *SERIES_KEYS,
                *_null_safe_measures(),
                lit(1).alias("n_rows"),
            )
            _MONTHS.add(txn, delta_df)
            _UNDATED.add(txn, sales_df.filter(col("date").isNull()))

    return start_batch_sink(files, results, process_batch, every)


def keep_category_trend(
    feed: DataFrame, results: ResultFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain ``category_trend``: daily sales per category and their 14-row moving average.

    The table has one row per category and date regardless of the number of stores, so it is fully
    recomputed on every batch.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        delta_df = batch_df.select("family", "date", or_zero("sales").alias("sales"))
        _CATEGORY_DAYS.add(txn, delta_df)
        txn.replace(CATEGORY_TREND, sales_trends(_CATEGORY_DAYS.read(txn)))

    return start_batch_sink(
        deduplicate_messages(drop_null_dates(feed)), results, process_batch, every
    )


def keep_store_ranking(
    feed: DataFrame,
    stores: DataFrame,
    results: ResultFolder,
    every: str | None = None,
    n: int = 15,
) -> StreamingQuery:
    """Maintain ``top_stores``: the top ``n`` stores by cumulative sales in the feed."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        delta_df = batch_df.select("store_nbr", or_zero("sales").alias("sales"))
        _STORE_SALES.add(txn, delta_df)
        txn.replace(TOP_STORES, store_ranking(_STORE_SALES.read(txn), stores, n))

    return start_batch_sink(
        deduplicate_messages(drop_null_dates(feed)), results, process_batch, every
    )


def _null_safe_measures() -> list[Column]:
    return [or_zero(name).alias(name) for name in MEASURES]
