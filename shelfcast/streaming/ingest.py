"""Ingest streaming sales messages into the analytic table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.coercion import normalize_types
from shelfcast.operators.joins import join_holidays, join_stores
from shelfcast.operators.quality import has_problem
from shelfcast.schema import HOLIDAY_LABELS
from shelfcast.sources.results import Transaction, ResultFolder
from shelfcast.streaming.arrivals import deduplicate_messages
from shelfcast.streaming.sink import start_batch_sink
from shelfcast.streaming.tables import AppendTable

ANALYTIC = "analytic"

_MESSAGES = AppendTable(ANALYTIC)
APPENDED_TABLES = (_MESSAGES,)


def append_messages(
    feed: DataFrame,
    stores: DataFrame,
    holidays: DataFrame,
    results: ResultFolder,
    every: str | None = None,
) -> StreamingQuery:
    """Append deduplicated, enriched messages to the ``analytic`` table, including invalid ones."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        _MESSAGES.add(txn, enrich_messages(batch_df, stores, holidays))

    return start_batch_sink(deduplicate_messages(feed), results, process_batch, every)


def enrich_messages(
    messages: DataFrame, stores: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add store and holiday attributes, ``days_late`` (from sale to send) and a ``valid`` flag."""
    with_stores_df = join_stores(normalize_types(messages), stores)
    quality_columns = {
        "days_late": datediff(col("sent_at").cast("date"), "date"),
        "valid": ~has_problem().eqNullSafe(True),
    }
    return (
        join_holidays(with_stores_df, holidays, HOLIDAY_LABELS)
        .withColumns(quality_columns)
        .drop("sent_at")
    )
