"""Merge-on-read streaming tables: micro-batches append rows, and a ``groupBy`` merges them."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from shelfcast.operators.joins import hash_salt
from shelfcast.schema import SERIES_KEYS
from shelfcast.sources.results import WriteResult, Transaction, Snapshot

# A partition of a ``read_back`` table is compacted once it spans this many directories.
CROWDED = 16
# Number of hash buckets for tables looked up by series. Must not change for an existing folder.
SERIES_BUCKETS = 16


def series_bucket() -> Column:
    """Return the hash bucket of a row's series key, for use as a partition value."""
    return hash_salt(
        [col(key).cast("string") for key in SERIES_KEYS], SERIES_BUCKETS
    ).cast("string")


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. ``partition`` returns the expression to partition rows by.

    Tables that micro-batches also read (``read_back``) are compacted automatically, which costs
    less than reading them uncompacted. Other tables are compacted only by
    ``outputs.compact_outputs``, so each batch writes just its own rows.
    """

    name: str
    partition: Callable[[], Column | None] = field(default=lambda: None, kw_only=True)
    read_back: bool = field(default=False, kw_only=True)

    def combine(self, rows: DataFrame) -> DataFrame:
        """Merge appended ``rows`` into the table's logical contents. A no-op by default."""
        return rows

    def add(self, txn: Transaction, rows: DataFrame) -> WriteResult:
        """Append the rows of one micro-batch."""
        write_result = txn.append(self.name, rows, self.partition())
        if self.read_back:
            self.compact(txn, CROWDED)
        return write_result

    def read(
        self, stored: Snapshot, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read and merge the table's rows, optionally limited to the given partitions."""
        return self.combine(stored.read(self.name, partitions))

    def compact(self, txn: Transaction, min_folders: int = 2) -> None:
        """Merge and rewrite the partitions that span at least ``min_folders`` directories."""
        partitions = txn.partitions(self.name)
        to_compact = [
            label
            for label in partitions
            if len(txn.paths(self.name, [label])) >= min_folders
        ]
        if to_compact:
            rows = self.combine(txn.read(self.name, to_compact)).hint("rebalance")
            txn.append(self.name, rows, self.partition(), replacing=to_compact)


@dataclass(frozen=True)
class AggregateTable(AppendTable):
    """A table grouped by ``keys``. Other columns are summed unless overridden in ``aggregates``."""

    keys: Sequence[str]
    aggregates: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    def combine(self, rows: DataFrame) -> DataFrame:
        value_columns = rows.drop(*self.keys).columns
        agg_exprs = (
            self.aggregates.get(name, F.sum)(name).alias(name) for name in value_columns
        )
        return rows.groupBy(*self.keys).agg(*agg_exprs)

    def add(self, txn: Transaction, rows: DataFrame) -> WriteResult:
        return super().add(txn, self.combine(rows))

    def read(
        self, stored: Snapshot, partitions: Collection[str] | None = None
    ) -> DataFrame:
        # Each directory is pre-aggregated, so skip the shuffle if every partition has only one.
        rows = stored.read(self.name, partitions)
        labels = stored.partitions(self.name) if partitions is None else partitions
        needs_merge = any(len(stored.paths(self.name, [label])) > 1 for label in labels)
        return self.combine(rows) if needs_merge else rows


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A table that keeps the latest row per ``keys``, if that row matches the SQL ``condition``."""

    keys: Sequence[str]
    condition: str = "true"

    def combine(self, rows: DataFrame) -> DataFrame:
        latest = max_by(struct(*rows.drop(*self.keys).columns), "batch_id").alias(
            "latest"
        )
        latest_df = rows.groupBy(*self.keys).agg(latest)
        return latest_df.select(*self.keys, "latest.*").filter(self.condition)

    def add(self, txn: Transaction, rows: DataFrame) -> WriteResult:
        return super().add(
            txn, rows.withColumn("batch_id", lit(txn.batch_id).cast("bigint"))
        )

    def read(
        self, stored: Snapshot, partitions: Collection[str] | None = None
    ) -> DataFrame:
        return super().read(stored, partitions).drop("batch_id")
