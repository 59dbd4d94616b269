"""Incremental data quality checks on streaming sales messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.calendar import month_label
from shelfcast.operators.coverage import (
    bookings_per_week,
    gap_counts,
    summarize_weekly_coverage,
)
from shelfcast.operators.filters import drop_null_dates
from shelfcast.operators.joins import join_null_safe, union_by_name
from shelfcast.operators.quality import (
    count_problems,
    invalid_rows,
    problem_count_aggregates,
)
from shelfcast.schema import SALES_COLUMNS, SERIES_KEYS
from shelfcast.sources.results import WriteResult, Transaction, ResultFolder
from shelfcast.streaming.arrivals import deduplicate_messages
from shelfcast.streaming.sink import read_twice, start_batch_sink
from shelfcast.streaming.tables import (
    UpsertTable,
    AppendTable,
    AggregateTable,
    series_bucket,
)

VALIDATION = "validation"
FINDINGS = "findings"
DATE_GAPS = "date_gaps"

_SPAN = {"first_date": F.min, "last_date": F.max}
_BOOKINGS = AggregateTable(
    "bookings_per_week",
    (*SERIES_KEYS, "week"),
    partition=lambda: month_label("week"),
    read_back=True,
)
_COVERAGE = AggregateTable(
    "coverage", SERIES_KEYS, _SPAN, partition=series_bucket, read_back=True
)
_FINDINGS = AppendTable(FINDINGS)
_GAPS = UpsertTable(DATE_GAPS, SERIES_KEYS, "missing_days > 0", partition=series_bucket)
APPENDED_TABLES = (_BOOKINGS, _COVERAGE, _FINDINGS, _GAPS)


def keep_validation(
    feed: DataFrame, results: ResultFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain the six data quality counts in ``validation``.

    Messages with a null date or a negative value are appended to ``findings``.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        with read_twice(batch_df):
            sales_df = batch_df.select(*SALES_COLUMNS)
            weeks = bookings_per_week(sales_df, **problem_count_aggregates(sales_df))
            _update_coverage(weeks, txn)
            txn.replace(VALIDATION, count_problems(_COVERAGE.read(txn)))
            _FINDINGS.add(txn, invalid_rows(batch_df))

    return start_batch_sink(deduplicate_messages(feed), results, process_batch, every)


def keep_date_gaps(
    feed: DataFrame, history: DataFrame, results: ResultFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain ``date_gaps``: the series that still have missing dates.

    ``history`` is read only on the first run. Duplicate messages cannot change which dates are
    observed, so this stream needs no deduplication state.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        affected_df, buckets = _update_coverage(
            bookings_per_week(drop_null_dates(batch_df)), txn
        )
        coverage_df = join_null_safe(
            _COVERAGE.read(txn, buckets), affected_df, SERIES_KEYS, "left_semi"
        )
        _GAPS.add(txn, gap_counts(coverage_df))

    if DATE_GAPS not in results.current():
        with results.update() as initial_txn:
            process_batch(history, initial_txn)
    return start_batch_sink(feed, results, process_batch, every)


def _update_coverage(weeks: DataFrame, txn: Transaction) -> WriteResult:
    """Add weekly record counts to the stored totals, then write and return the coverage delta.

    Only the affected weeks are recomputed: the delta for a series adds those weeks' updated counts
    and retracts their previous counts.
    """
    join_keys = _BOOKINGS.keys
    new_weeks_df, months = _BOOKINGS.add(txn, weeks)
    delta_df = summarize_weekly_coverage(new_weeks_df)
    if _BOOKINGS.name in txn.published:
        existing_df = _BOOKINGS.read(txn.published, months)
        old_weeks_df = join_null_safe(existing_df, new_weeks_df, join_keys, "left_semi")
        updated_df = summarize_weekly_coverage(
            _BOOKINGS.combine(union_by_name(old_weeks_df, new_weeks_df))
        )
        count_columns = [
            name
            for name, data_type in updated_df.drop(*SERIES_KEYS).dtypes
            if data_type != "date"
        ]
        retractions_df = summarize_weekly_coverage(old_weeks_df).withColumns(
            {name: -col(name) for name in count_columns}
        )
        delta_df = union_by_name(updated_df, retractions_df)
    return _COVERAGE.add(txn, delta_df)
