"""Versioned job output: plain Parquet directories plus a manifest of the current ones.

Overwriting Parquet in place exposes partial writes to readers and loses the old data if the job
fails. Instead, every write goes to a new subdirectory, and a small numbered JSON manifest records
which subdirectories are current. This makes multi-table updates atomic::

    <folder>/<table>/[batch-<id>-]<write id>/[_partition=<label>/]part-*.parquet
    <folder>/_versions/0000000007.json

Nothing is ever deleted; ``ResultFolder.unused`` lists the paths a retention job may expire. Only
one job at a time may write to a folder.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.session import run_concurrently
from shelfcast.sources.files import HadoopFileSystem

_PARTITION = "_partition"
_DEFAULT_PARTITION = "all"

Repartitioner = Callable[[DataFrame, str], DataFrame]


def _rebalance(rows: DataFrame, label: str) -> DataFrame:
    """Rebalance by the ``label`` column, coalescing small partitions and splitting skewed ones."""
    return rows.hint("rebalance", label)


class WriteResult(NamedTuple):
    """The rows persisted by a single write, and the partitions they were written to."""

    rows: DataFrame
    partitions: list[str]


class Snapshot:
    """A point-in-time view of the tables in a result folder."""

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, dict]):
        self.spark = spark
        self.folder = folder
        self.tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    @property
    def names(self) -> list[str]:
        """The table names, in sorted order."""
        return sorted(self.tables)

    def partitions(self, name: str) -> list[str]:
        """Return the sorted partition values for which a table has data."""
        return sorted(self.tables[name]["partitions"])

    def paths(self, name: str, partitions: Collection[str] | None = None) -> list[str]:
        """Return a table's Parquet directories, optionally limited to the given partitions."""
        if name not in self:
            raise FileNotFoundError(f"{self.folder} holds no table {name!r}")
        return [
            f"{self.folder}/{name}/{subdir}"
            for label, subdirs in self.tables[name]["partitions"].items()
            if partitions is None or label in partitions
            for subdir in subdirs
        ]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table's rows as stored, optionally limited to the given partitions."""
        paths = self.paths(name, partitions)
        schema = StructType.fromJson(self.tables[name]["schema"])
        return self.spark.read.schema(schema).parquet(*paths)


class Transaction(Snapshot):
    """The uncommitted next version of a result folder. Its writes are visible only to itself.

    ``batch_id`` is the last micro-batch included, or -1 if there is none. A ``partition`` argument
    is an expression that computes each row's partition value (letters, digits and dashes only). It
    must be the same for every write to a table.
    """

    def __init__(self, published: Snapshot, batch_id: int):
        super().__init__(published.spark, published.folder, dict(published.tables))
        self.published = published
        self.batch_id = batch_id

    def replace(
        self, name: str, rows: DataFrame, partition: Column | None = None
    ) -> None:
        """Overwrite the table with ``rows``."""
        self.tables[name] = self._write(name, rows, partition)

    def replace_each(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *table) for table in tables.items())
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition: Column | None = None,
        *,
        replacing: Collection[str] = (),
        gather: Repartitioner = _rebalance,
    ) -> WriteResult:
        """Append ``rows``, dropping the existing data in the partitions listed in ``replacing``.

        ``gather`` receives the rows with the partition column added, plus that column's name, and
        repartitions them for the write. It may aggregate rows in the same shuffle, but must
        preserve the columns.
        """
        metadata = self._write(name, rows, partition, gather)
        existing = self.tables[name]["partitions"] if name in self else {}
        retained = {
            label: subdirs
            for label, subdirs in existing.items()
            if label not in replacing
        }
        updated = {
            label: retained.get(label, []) + new
            for label, new in metadata["partitions"].items()
        }
        self.tables[name] = metadata | {"partitions": retained | updated}
        return WriteResult(
            Snapshot(self.spark, self.folder, {name: metadata}).read(name),
            sorted(updated),
        )

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition: Column | None,
        gather: Repartitioner = _rebalance,
    ) -> dict:
        write_id = (
            "" if self.batch_id < 0 else f"batch-{self.batch_id}-"
        ) + uuid.uuid4().hex
        output_path = f"{self.folder}/{name}/{write_id}"
        if partition is None:
            rows.write.parquet(output_path)
            return {
                "schema": rows.schema.jsonValue(),
                "partitions": {_DEFAULT_PARTITION: [write_id]},
            }
        partitioned_df = gather(rows.withColumn(_PARTITION, partition), _PARTITION)
        partitioned_df.write.partitionBy(_PARTITION).parquet(output_path)
        partitions = {
            child.partition("=")[2]: [f"{write_id}/{child}"]
            for child in HadoopFileSystem(self.spark, output_path).children(output_path)
            if child.startswith(f"{_PARTITION}=")
        }
        return {"schema": rows.schema.jsonValue(), "partitions": partitions}


class ResultFolder:
    """A versioned store for a job's output tables, with snapshot reads and atomic commits."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = HadoopFileSystem(spark, self.folder)
        self._newest_seen = 0

    def current(self) -> Snapshot:
        """Return a snapshot of the latest committed version, isolated from later commits."""
        return Snapshot(self.spark, self.folder, self._latest()["tables"])

    def read(self, name: str) -> DataFrame:
        """Read a table's rows as stored in the latest committed version."""
        return self.current().read(name)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given micro-batch has already been committed."""
        return batch_id <= self._latest()["batch_id"]

    def stream_progress(self) -> str:
        """Return the checkpoint location of the stream that updates these tables."""
        checkpoint_path = f"{self.folder}/_progress"
        if self.has_batch(0) and not self._files.exists(checkpoint_path):
            raise FileNotFoundError(
                f"{checkpoint_path} is gone; rebuild the tables in a new folder"
            )
        return checkpoint_path

    @contextmanager
    def update(self, batch_id: int | None = None) -> Iterator[Transaction]:
        """Yield a transaction and commit it atomically if the block exits without an error."""
        latest = self._latest()
        snapshot = Snapshot(self.spark, self.folder, latest["tables"])
        txn = Transaction(
            snapshot, latest["batch_id"] if batch_id is None else batch_id
        )
        yield txn
        version = latest["number"] + 1
        manifest = {"number": version, "batch_id": txn.batch_id, "tables": txn.tables}
        self._files.create(self._version_file(version), json.dumps(manifest))

    def publish(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Atomically overwrite the given tables and return the new snapshot."""
        with self.update() as txn:
            txn.replace_each(tables)
        return self.current()

    def unused(self) -> list[str]:
        """List unreferenced subdirectories, either superseded or orphaned by an interrupted run.

        This includes the uncommitted writes of a running job, so expire only old entries.
        """
        snapshot, unused_paths = self.current(), []
        for name in snapshot.names:
            referenced = set(snapshot.paths(name))
            # Scan the table root and partitioned writes, which may be only partly referenced.
            parents = {f"{self.folder}/{name}"} | {
                path.rpartition("/")[0] for path in referenced
            }
            listed = {
                f"{path}/{child}"
                for path in parents
                for child in self._files.children(path)
            }
            unused_paths += [
                path
                for path in listed - referenced - parents
                if not path.endswith("/_SUCCESS")
            ]
        return sorted(unused_paths)

    def _latest(self) -> dict:
        # A stream commits one version per batch, so list them once and then probe for newer ones.
        if not self._newest_seen:
            filenames = self._files.children(f"{self.folder}/_versions")
            versions = [
                int(name.removesuffix(".json"))
                for name in filenames
                if name.endswith(".json")
            ]
            self._newest_seen = max(versions, default=0)
        while self._files.exists(self._version_file(self._newest_seen + 1)):
            self._newest_seen += 1
        if not self._newest_seen:
            return {"number": 0, "batch_id": -1, "tables": {}}
        return json.loads(self._files.first_line(self._version_file(self._newest_seen)))

    def _version_file(self, version: int) -> str:
        return f"{self.folder}/_versions/{version:010d}.json"


def _merge_by_key(rows: DataFrame, merge_spec: dict | None) -> DataFrame:
    if merge_spec is None:
        return rows

    def aggregate_column(name: str) -> Column:
        if "revision" in merge_spec:
            return F.max_by(name, _REVISION)
        return F.call_function(merge_spec["extremes"].get(name, "sum"), F.col(name))

    value_columns = rows.drop(*merge_spec["keys"]).columns
    return rows.groupBy(*merge_spec["keys"]).agg(
        *(aggregate_column(name).alias(name) for name in value_columns)
    )
