"""Streaming sources for sales data, and deduplication of redelivered messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions import named
from shelfcast.operators.joins import union_by_name
from shelfcast.schema import SALES_COLUMNS, require_columns
from shelfcast.sources.csv_files import read_fields, text_schema, parse_sales_fields
from shelfcast.sources.files import escape_glob
from shelfcast.sources.parquet import TABLE_SCHEMAS

FILES_PER_BATCH = 1_000
DEFAULT_EXTRA_COLUMNS = ("row_id", "note")


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream sales messages from a Parquet directory or a single Parquet file."""
    # Spark requires a directory unless the path is a glob, so turn the basename into a glob.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(TABLE_SCHEMAS["sales_feed"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{parent}{separator}{{{basename}}}")
    )


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each new file in a folder once, without reading its contents."""
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("maxFilesPerTrigger", files_per_batch)
        .load(folder)
        .select("path")
    )


def read_arrived_files(
    paths_df: DataFrame,
    extra_columns: Sequence[str] = DEFAULT_EXTRA_COLUMNS,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Parse the files in a ``watch_folder`` micro-batch the same way as ``read_sales_csv``.

    The result always has the sales columns plus ``extra_columns``, which are null for files that
    lack them.
    """
    spark = paths_df.sparkSession
    columns = (*SALES_COLUMNS, *extra_columns)
    # Safe to collect: a micro-batch contains at most ``files_per_batch`` paths.
    paths = [escape_glob(row.path) for row in paths_df.collect()]
    raw_dfs = read_fields(spark, paths, SALES_COLUMNS, multiline=multiline)
    raw_df = union_by_name(
        spark.createDataFrame([], text_schema(columns)).limit(0), *raw_dfs
    )
    return parse_sales_fields(raw_df.select(*map(named, columns)))


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``, emitting each message in the first micro-batch that has it.

    No watermark is set because messages can arrive or be redelivered arbitrarily late. The state
    store holds only the IDs, on disk in RocksDB.
    """
    require_columns(
        feed.columns, ("message_id", "sent_at", *SALES_COLUMNS), source="feed"
    )
    return feed.dropDuplicates(["message_id"])
