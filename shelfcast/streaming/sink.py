"""An idempotent ``foreachBatch`` sink that commits each micro-batch exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.session import set_defaults
from shelfcast.sources.results import Transaction, ResultFolder

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_batch_sink(
    stream: DataFrame,
    results: ResultFolder,
    process_batch: Callable[[DataFrame, Transaction], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` on each micro-batch in its own transaction.

    Spark replays a batch if the job stopped before checkpointing it. Each commit records its batch
    ID, so batches that are already committed are skipped. The checkpoint is stored alongside the
    tables.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if results.has_batch(batch_id):
            # Upstream stateful operators commit their state only when the batch is consumed.
            batch.count()
            return
        with results.update(batch_id) as txn:
            process_batch(batch, txn)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", results.stream_progress())
        .trigger(**trigger)
    )
    # A query copies the session config on start, so these settings can be unset afterwards.
    spark = stream.sparkSession
    temporary_conf_keys = set_defaults(spark, ROCKSDB_STATE_STORE_CONF)
    try:
        return writer.start()
    finally:
        for key in temporary_conf_keys:
            spark.conf.unset(key)


@contextmanager
def read_twice(batch: DataFrame) -> Iterator[None]:
    """Cache a micro-batch for the duration of a block that writes it to multiple tables."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()
