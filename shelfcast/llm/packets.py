"""Shuffle one record per word of a corpus, as compressed packets of integer columns.

One Spark row per word would produce shuffle files several times the size of the corpus. Instead,
a text block's records for each bucket are batched into one packet, and Spark shuffles the packets.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.arrays import Columns, blocks, find_run_starts, sum_by_key
from shelfcast.session import shuffle_partitions

PACKETS = "bucket int, records int, widths binary, planes binary"
# Number of records a task holds in memory at a time; also the target bucket size.
BLOCK_RECORDS = 1_000_000
# Below this many records, the overhead of a separate bucket and its packets outweighs the benefit.
MIN_BUCKET_RECORDS = 100_000
_WORTH_OWN_FRAME = 512

BucketHandler = Callable[[int, Iterator[Columns]], Iterable[pa.RecordBatch]]


@dataclass(frozen=True)
class BucketShuffle:
    """A shuffle that partitions records into ``count`` buckets.

    With more buckets than ``fan_out``, a single shuffle would produce tiny packets. Records then go
    through multiple shuffle stages, each narrowing the target bucket range by that factor.
    """

    count: int
    fan_out: int = 1024

    def send(self, buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records by bucket inside a task. An ascending first column compresses best."""
        return _build_packets(self._spans()[0], buckets, columns)

    def receive(
        self,
        packets: DataFrame,
        handler: BucketHandler,
        schema: str,
        *,
        summable: bool = False,
        divisible: bool = False,
    ) -> DataFrame:
        """Shuffle, then call ``handler`` with each non-empty bucket's id and decoded packets.

        ``summable`` lets intermediate stages sum the last column, grouped by the other columns.
        ``divisible`` lets Spark split a skewed bucket across multiple calls.
        """
        for span, next_span in pairwise(self._spans()):
            num_partitions = -(-self.count // span) * span
            shuffled = packets.repartitionById(num_partitions, "bucket")
            packets = _map_buckets(
                shuffled, _make_relay_handler(span, next_span, summable), PACKETS
            )
        if divisible:
            return _map_buckets(
                packets.hint("rebalance", self.count, "bucket"), handler, schema
            )
        return _map_buckets(
            packets.repartitionById(self.count, "bucket"), handler, schema
        )

    def _spans(self) -> list[int]:
        spans = [1]
        while spans[0] * self.fan_out < self.count:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


def plan_bucket_shuffle(
    spark: SparkSession, records: int, per_bucket: int = BLOCK_RECORDS
) -> BucketShuffle:
    """Size a shuffle to fit ``records``, adding buckets when that makes good use of idle cores."""
    parallelism = min(shuffle_partitions(spark), records // MIN_BUCKET_RECORDS)
    return BucketShuffle(max(-(-records // per_bucket), parallelism, 1))


def _map_buckets(packets: DataFrame, handler: BucketHandler, schema: str) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        for bucket, bucket_rows in groupby(rows, itemgetter(0)):
            yield from handler(
                bucket, (_decompress_columns(*row[1:]) for row in bucket_rows)
            )

    return packets.sortWithinPartitions("bucket").mapInArrow(process_partition, schema)


def _make_relay_handler(span: int, next_span: int, summable: bool) -> BucketHandler:
    def relay(
        partition_id: int, batches: Iterator[Columns]
    ) -> Iterator[pa.RecordBatch]:
        for *columns, bucket_offsets in blocks(batches, BLOCK_RECORDS):
            if summable:
                bucket_offsets, *columns = sum_by_key(bucket_offsets, *columns)
            yield _build_packets(
                next_span, partition_id // span * span + bucket_offsets, columns
            )

    return relay


def _build_packets(span: int, buckets: np.ndarray, columns: Columns) -> pa.RecordBatch:
    """Build one packet per range of ``span`` buckets, salted by sender to spread it over tasks."""
    salt = 0
    if span > 1:
        salt = TaskContext.get().partitionId() % span
        buckets, columns = buckets // span, [*columns, buckets % span]
    keys = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(keys, kind="stable")
    boundaries = [*find_run_starts(keys[order]), len(order)]
    rows = [
        (
            int(keys[order[start]]) * span + salt,
            *_compress_columns([c[order[start:stop]] for c in columns]),
        )
        for start, stop in pairwise(boundaries)
    ]
    types = {"bucket": pa.int32(), "records": pa.int32(), "widths": pa.binary()}
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(types | {"planes": pa.binary()}))
    )


def _compress_columns(columns: Columns) -> tuple[int, bytes, bytes]:
    """Delta-encode the first column, then compress each column's significant byte planes."""
    widths, planes = [], []
    for column in (np.diff(columns[0], prepend=0), *columns[1:]):
        unsigned = column.astype("<i8", copy=False).view("<u8")
        widths.append((int(unsigned.max()).bit_length() + 7) // 8)
        planes += [
            unsigned.view(np.uint8)[byte::8].copy() for byte in range(widths[-1])
        ]
    frames = (
        planes if planes and len(columns[0]) >= _WORTH_OWN_FRAME else [b"".join(planes)]
    )
    codec = pa.Codec("zstd")
    return (
        len(columns[0]),
        bytes(widths),
        b"".join(codec.compress(frame) for frame in frames),
    )


def _decompress_columns(
    records: int, widths: bytes, compressed: bytes
) -> list[np.ndarray]:
    raw = pa.decompress(compressed, records * sum(widths), "zstd")
    planes = iter(np.frombuffer(raw, np.uint8).reshape(sum(widths), records))
    columns = []
    for width in widths:
        columns.append(np.zeros(records, "<i8"))
        for byte in range(width):
            columns[-1].view(np.uint8)[byte::8] = next(planes)
    return [np.cumsum(columns[0]), *columns[1:]]
