"""Spark session defaults and helpers for shared storage and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Compressed sales data takes a few bytes per row on disk, but about 50x that during a sort.
INPUT_BYTES_PER_TASK = 4 << 20
_MOST_TASKS = 1 << 16


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying recommended settings unless already configured."""
    builder = SparkSession.builder.appName(app_name).config(map=dict(settings or {}))
    spark = builder.getOrCreate()
    set_defaults(spark, RECOMMENDED_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply any ``settings`` not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; that gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(
    rows: DataFrame, purpose: str, options: Mapping | None = None
) -> DataFrame:
    """Like ``checkpoint``, but use Parquet to get column pruning and size statistics."""
    path = new_scratch_dir(rows.sparkSession, purpose)
    rows.write.options(**options or {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def pin_partitions(rows: DataFrame) -> DataFrame:
    """Return ``rows`` with the same partitioning for every action. Nothing is persisted or run.

    Otherwise each action recomputes file splits from the current settings and core count.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in this context as soon as it finishes.

    Intended for actions whose results are persisted. By default, shuffle files remain until
    garbage collection. A DataFrame that is collected rather than written must also be created
    inside the context.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    applied_keys = set_defaults(spark, cleanup_conf)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for_input(rows: DataFrame, copies: int = 1) -> int:
    """Return a task count that keeps partitions small when sorting the input of ``rows``.

    ``copies`` is the number of copies of that input the sort holds. Only stored relations of known
    size are counted, because estimates for joins and checkpoints can be far too high.
    """
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = map(leaves.apply, range(leaves.size()))
    sizes = (
        int(str(node.stats().sizeInBytes()))
        for node in leaf_nodes
        if "Relation" in node.nodeName()
    )
    input_bytes = sum(size for size in sizes if size < default_size)
    return min(copies * input_bytes // INPUT_BYTES_PER_TASK + 1, _MOST_TASKS)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes and very large if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so small jobs can use cores a large job leaves idle.

    Waits for all steps to finish, then raises the first failure or returns their results.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
