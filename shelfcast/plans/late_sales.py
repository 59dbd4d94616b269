"""Incrementally update the cleaned sales table with batches of new and late-arriving sales.

Alongside the cleaned daily rows, the result folder stores each series' date range and the IDs of
the messages applied so far. All three tables are committed atomically, so batches can safely be
replayed, reordered or interrupted. A batch rewrites only the month partitions in which its messages
are dated.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_and,
    coalesce,
    col,
    concat,
    date_add,
    date_sub,
    explode,
    lit,
    row_number,
    sequence,
    when,
)

from shelfcast.functions.calendar import month_label, month_start
from shelfcast.functions.measures import or_zero, total
from shelfcast.operators.cleaning import clean_days
from shelfcast.operators.filters import drop_null_dates
from shelfcast.operators.joins import union_by_name
from shelfcast.operators.rollups import series_spans
from shelfcast.schema import MEASURES, SALES_COLUMNS, SERIES_KEYS, require_columns
from shelfcast.session import (
    checkpoint,
    run_concurrently,
    shuffle_partitions,
    tasks_for_input,
)
from shelfcast.sources.results import Transaction, ResultFolder, Snapshot

CLEAN_SALES_TABLE = "clean_sales"
_SPANS_TABLE = "spans"
_APPLIED_MESSAGES_TABLE = "applied_messages"


def merge_late_sales(
    sales: DataFrame, feed: DataFrame, output_folder: str
) -> DataFrame:
    """Clean and store ``sales``, merge ``feed`` into it in monthly batches, and return the table.

    Idempotent: a rerun on the same folder resumes where it stopped and applies only new messages.
    """
    results = ResultFolder(sales.sparkSession, output_folder)
    if CLEAN_SALES_TABLE not in results.current():
        initialize_clean_table(sales, results)
    for batch in split_monthly_batches(feed):
        merge_batch(batch, results)
    return results.read(CLEAN_SALES_TABLE)


def initialize_clean_table(sales: DataFrame, results: ResultFolder) -> None:
    """Write the initial cleaned table, in which ``filled`` flags days with no sales records."""
    with results.update() as txn:
        if CLEAN_SALES_TABLE in txn:
            raise FileExistsError(f"{results.folder} already holds a clean table")
        run_concurrently(
            results.spark,
            lambda: txn.replace(CLEAN_SALES_TABLE, clean_days(sales), month_label()),
            lambda: txn.replace(
                _SPANS_TABLE, series_spans(drop_null_dates(sales)).drop("n_rows")
            ),
        )


def split_monthly_batches(feed: DataFrame) -> Iterator[DataFrame]:
    """Split a feed into one batch per calendar month of ``sent_at``, oldest first."""
    month = month_start(col("sent_at").cast("date"))
    bounds = feed.select(month, add_months(month, 1)).distinct()
    for start, end in sorted(bounds.collect()):
        yield feed.filter((col("sent_at") >= start) & (col("sent_at") < end))


def merge_batch(batch: DataFrame, results: ResultFolder) -> None:
    """Add each new message with a non-null date to its series and day, and zero-fill new gaps."""
    require_columns(batch.columns, ("message_id", *SALES_COLUMNS), source="delivery")
    with results.update() as txn:
        messages = checkpoint(_filter_new_messages(batch, txn))
        spans = _extend_spans(txn.read(_SPANS_TABLE), messages)
        run_concurrently(
            results.spark,
            lambda: _upsert_days(messages, _new_gap_days(spans), txn),
            lambda: txn.replace(
                _SPANS_TABLE, spans.select(*SERIES_KEYS, "first_date", "last_date")
            ),
            lambda: txn.append(_APPLIED_MESSAGES_TABLE, messages.select("message_id")),
        )


def _filter_new_messages(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    # Duplicates are identical in every column, so ``distinct`` drops most before the shuffle.
    messages = drop_null_dates(batch).select("message_id", *SALES_COLUMNS).distinct()
    if _APPLIED_MESSAGES_TABLE not in snapshot:
        return messages
    # The range predicate lets Parquet statistics skip the IDs of older batches.
    min_id, max_id = batch.agg(F.min("message_id"), F.max("message_id")).first()
    applied_ids = snapshot.read(_APPLIED_MESSAGES_TABLE).filter(
        col("message_id").between(min_id, max_id)
    )
    return messages.join(applied_ids, "message_id", "left_anti")


def _extend_spans(spans: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each series' updated date range and its previous one (null for a new series)."""
    return (
        union_by_name(spans, messages.select(*SERIES_KEYS, "date"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min("first_date").alias("old_first"),
            F.max("last_date").alias("old_last"),
            F.min(coalesce("first_date", "date")).alias("first_date"),
            F.max(coalesce("last_date", "date")).alias("last_date"),
        )
    )


def _new_gap_days(spans: DataFrame) -> DataFrame:
    def date_range(start: Column, end: Column) -> Column:
        return when(start <= end, sequence(start, end)).otherwise(array())

    first_date = col("first_date")
    last_date = col("last_date")
    dates_before = date_range(first_date, date_sub("old_first", 1))
    dates_after = date_range(coalesce(date_add("old_last", 1), first_date), last_date)
    return spans.select(
        *SERIES_KEYS,
        explode(concat(dates_before, dates_after)).alias("date"),
        lit(True).alias("filled"),
    )


def _upsert_days(messages: DataFrame, gap_days: DataFrame, txn: Transaction) -> None:
    """Upsert the new daily rows, rewriting only the month partitions that the messages fall in.

    A series that resumes after a pause adds gap days to many past months. Those rows cannot exist
    yet, so they are appended without rewriting their partitions.
    """
    months = [month for (month,) in messages.select(month_label()).distinct().collect()]
    new_sales = messages.select(*SALES_COLUMNS, lit(False).alias("filled"))
    # Pre-aggregate to one new row per series and day, however many messages a skewed series has.
    updates = _aggregate_daily(union_by_name(new_sales, gap_days))
    existing = txn.read(CLEAN_SALES_TABLE, months).withColumns(
        {name: or_zero(name) for name in MEASURES}
    )
    days = union_by_name(existing, updates)
    txn.append(
        CLEAN_SALES_TABLE, days, month_label(), replacing=months, gather=_merge_by_month
    )


def _merge_by_month(days: DataFrame, month: str) -> DataFrame:
    """Merge each day's existing and new rows, reusing the shuffle and sort that the write needs."""
    partition_keys = (month, *SERIES_KEYS)
    num_partitions = tasks_for_input(days, copies=2)
    is_large = num_partitions > shuffle_partitions(days.sparkSession)
    days = (
        days.repartitionByRange(num_partitions, *partition_keys)
        if is_large
        else days.repartitionByRange(*partition_keys)
    )
    # Actual sales sort first, so a day stays ``filled`` only if all of its rows are gap-filled.
    day_window = Window.partitionBy(*partition_keys, "date").orderBy("filled")
    unbounded_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {name: F.sum(name).over(unbounded_window) for name in MEASURES}
    merged = days.withColumns({**sums, "_place": row_number().over(day_window)})
    return merged.filter(col("_place") == 1).drop("_place")


def _aggregate_daily(df: DataFrame) -> DataFrame:
    return df.groupBy(*SERIES_KEYS, "date").agg(
        *(total(name).alias(name) for name in MEASURES),
        bool_and("filled").alias("filled"),
    )
