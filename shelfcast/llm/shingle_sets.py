"""Build each document's set of word shingles, sorted globally by ascending document frequency.

Two optimizations keep the sets small. A shingle unique to one document cannot contribute to an
overlap, so it is only counted. Shingles with identical posting lists always co-occur, so they are
merged into one element, weighted by their count. Shingles and elements are keyed by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, pmod, xxhash64

from shelfcast.llm.arrays import (
    Columns,
    blocks,
    concat_batches,
    find_run_starts,
    streaming_sum_by_key,
    hash_int64,
    sum_by_key,
)
from shelfcast.llm.batches import repartition_if_small, iter_text_slices
from shelfcast.llm.packets import (
    BLOCK_RECORDS,
    PACKETS,
    BucketShuffle,
    plan_bucket_shuffle,
)
from shelfcast.llm.words import word_hashes
from shelfcast.session import dropping_shuffle_files, materialize_to_parquet

ELEMENT_COLUMNS = ("frequencies", "elements", "weights")
_SETS_SCHEMA = "doc_id bigint, size bigint, shared bigint, " + ", ".join(
    f"{name} array<bigint>" for name in (*ELEMENT_COLUMNS, "rests")
)
# A shingle is a hot key if it alone would fill this fraction of a bucket. At most _MAX_HOT_SHINGLES
# are broadcast; the rest are shuffled normally, which is still exact but more skewed.
_HOT_SHINGLE_FRACTION = 1 / 64
_MAX_HOT_SHINGLES = 1 << 20
_REPEATS_IN_BLOCK = 4


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, min_shared_percent: int
) -> DataFrame:
    """Return a materialized table with one row per ``doc_id`` that has at least one word.

    ``size`` is the number of distinct shingles and ``shared`` the number also found in other
    documents. ``elements``, their document ``frequencies`` and their ``weights`` are parallel
    arrays sorted by frequency and element. ``rests`` holds the suffix sums of the weights that are
    at least ``min_shared_percent`` of the size. A set that shares less than that cannot match any
    other, so all its arrays are empty.
    """
    spark = docs.sparkSession
    valid_docs = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), "text"
    )
    texts = repartition_if_small(valid_docs)
    shuffle, hot_shingles = _plan_buckets(texts, shingle_size)
    hot_stats_bc = spark.sparkContext.broadcast(
        _aggregate_hot_shingles(texts, shingle_size, hot_shingles)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_index = pd.Index(hot_stats_bc.value[0])

        def assign_buckets(doc_ids: np.ndarray, shingles: np.ndarray) -> Columns:
            key = np.where(
                hot_index.get_indexer(shingles) < 0, shingles, hash_int64(doc_ids)
            )
            # Partition by the high bits, so that they take almost no space in a packet.
            return (key >> 32 & 0xFFFFFFFF) * shuffle.count >> 32, doc_ids, shingles

        chunks = (
            assign_buckets(*postings)
            for postings in _iter_postings(batches, shingle_size)
        )
        for block in blocks(chunks, BLOCK_RECORDS):
            yield shuffle.send(*block)

    def merge_shingles(_: int, chunks: Iterator[Columns]) -> Iterator[pa.RecordBatch]:
        doc_ids, *element_columns = _elements(chunks, hot_stats_bc.value)
        yield shuffle.send(
            hash_int64(doc_ids) % shuffle.count, doc_ids, *element_columns
        )

    def assemble_sets(_: int, chunks: Iterator[Columns]) -> Iterator[pa.RecordBatch]:
        yield _build_set_batch(
            *streaming_sum_by_key(chunks, BLOCK_RECORDS), min_shared_percent
        )

    by_document = shuffle.receive(
        texts.mapInArrow(emit_postings, PACKETS), merge_shingles, PACKETS
    )
    with dropping_shuffle_files(spark):
        return materialize_to_parquet(
            shuffle.receive(by_document, assemble_sets, _SETS_SCHEMA, summable=True),
            "shingles",
        )


def _iter_postings(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[Columns]:
    """Yield doc id and shingle hash arrays. A short text is zero-padded to a single shingle."""
    multipliers = hash_int64(np.arange(shingle_size)) | 1
    for batch in iter_text_slices(batches):
        hashes, lengths = word_hashes(batch["text"])
        counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
        padded = np.insert(hashes, np.repeat(np.cumsum(lengths), shingle_size), 0)
        n_windows = len(padded) - shingle_size + 1
        window_hashes = sum(
            padded[k : k + n_windows] * factor for k, factor in enumerate(multipliers)
        )
        n_skipped = lengths + shingle_size - counts
        starts = np.arange(counts.sum()) + np.repeat(
            np.cumsum(n_skipped) - n_skipped, counts
        )
        yield np.repeat(batch["doc_id"].to_numpy(), counts), hash_int64(
            window_hashes[starts]
        )


def _plan_buckets(
    texts: DataFrame, shingle_size: int
) -> tuple[BucketShuffle, np.ndarray]:
    """Size the shuffle for the total shingle count and find the hot shingles that would skew it."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shingles,) in blocks(
            (p[1:] for p in _iter_postings(batches, shingle_size)), BLOCK_RECORDS
        ):
            distinct, counts = np.unique(shingles, return_counts=True)
            is_frequent = counts >= _REPEATS_IN_BLOCK
            yield pa.record_batch(
                {"shingle": distinct[is_frequent], "n": counts[is_frequent]}
            )
            yield pa.record_batch(
                {"shingle": pa.nulls(1, pa.int64()), "n": [len(shingles)]}
            )

    partial_counts = texts.mapInArrow(count_shingles, "shingle bigint, n bigint")
    shingle_counts = materialize_to_parquet(
        partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")), "repeats"
    )
    total = sum(row.n for row in shingle_counts.where(isnull("shingle")).collect())
    shuffle = plan_bucket_shuffle(texts.sparkSession, total)
    hot_shingles = shingle_counts.dropna().where(
        col("n") > _HOT_SHINGLE_FRACTION * total / shuffle.count
    )
    top_shingles = hot_shingles.orderBy(desc("n"), "shingle").limit(_MAX_HOT_SHINGLES)
    return shuffle, top_shingles.toArrow()["shingle"].to_numpy()


def _aggregate_hot_shingles(
    texts: DataFrame, shingle_size: int, shingles: np.ndarray
) -> Columns:
    """Return hot shingles with their frequencies and element hashes, without shuffling doc ids."""
    if not len(shingles):
        return shingles, shingles, shingles

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_index = pd.Index(shingles)
        hot_postings = (
            [column[is_hot] for column in postings]
            for postings in _iter_postings(batches, shingle_size)
            for is_hot in [hot_index.get_indexer(postings[1]) >= 0]
        )
        for block in blocks(hot_postings, BLOCK_RECORDS):
            _, *block_stats = _build_posting_lists([block])
            yield pa.record_batch(block_stats, ["shingle", "frequency", "element"])

    partial_stats = texts.mapInArrow(
        pre_aggregate, "shingle bigint, frequency bigint, element bigint"
    )
    element = xxhash64(
        pmod(F.sum(col("element").cast("decimal(28)")), expr(str(2**64)))
    )
    stats = partial_stats.groupBy("shingle").agg(F.sum("frequency"), element).toArrow()
    return [column.to_numpy() for column in stats.columns]


def _build_posting_lists(postings: Iterable[Columns]) -> Columns:
    """Return deduplicated, flattened posting lists, and each list's shingle, length and hash."""
    doc_ids, shingles = concat_batches(postings)
    indices = np.lexsort((doc_ids, shingles))
    doc_ids = doc_ids[indices]
    shingles = shingles[indices]
    indices = find_run_starts(shingles, doc_ids)
    doc_ids = doc_ids[indices]
    shingles = shingles[indices]
    starts = find_run_starts(shingles)
    frequencies = np.diff(starts, append=len(shingles))
    return (
        doc_ids,
        shingles[starts],
        frequencies,
        np.add.reduceat(hash_int64(doc_ids), starts),
    )


def _elements(postings: Iterable[Columns], hot_stats: Columns) -> Columns:
    """Aggregate one bucket's postings into doc id, frequency, element and weight columns."""
    doc_ids, shingles, doc_counts, elements = _build_posting_lists(postings)
    hot_indices = pd.Index(hot_stats[0]).get_indexer(shingles)
    is_shared = (doc_counts > 1) | (hot_indices >= 0)
    is_shared_posting = np.repeat(is_shared, doc_counts)
    unshared_ids, unshared_counts = np.unique(
        doc_ids[~is_shared_posting], return_counts=True
    )
    unshared = (
        unshared_ids,
        np.ones_like(unshared_ids),
        np.zeros_like(unshared_ids),
        unshared_counts,
    )

    doc_counts, elements, hot_indices = (
        doc_counts[is_shared],
        elements[is_shared],
        hot_indices[is_shared],
    )
    doc_ids = doc_ids[is_shared_posting]
    frequencies = doc_counts.copy()
    is_hot = hot_indices >= 0
    frequencies[is_hot], elements[is_hot] = (
        hot_stats[1][hot_indices[is_hot]],
        hot_stats[2][hot_indices[is_hot]],
    )
    per_posting = (np.repeat(column, doc_counts) for column in (frequencies, elements))
    return sum_by_key(
        *concat_batches([unshared, (doc_ids, *per_posting, np.ones_like(doc_ids))])
    )


def _build_set_batch(
    doc_ids: np.ndarray,
    frequencies: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    min_shared_percent: int,
) -> pa.RecordBatch:
    starts = find_run_starts(doc_ids)
    bounds = np.append(starts, len(doc_ids))
    size = np.add.reduceat(weights, starts)
    shared = np.add.reduceat(weights * (frequencies > 1), starts)
    is_candidate = np.repeat(100 * shared >= min_shared_percent * size, np.diff(bounds))
    selected = np.flatnonzero(is_candidate & (frequencies > 1))
    offsets = np.searchsorted(selected, bounds)
    list_columns = [
        pa.ListArray.from_arrays(offsets, c[selected])
        for c in (frequencies, elements, weights)
    ]
    cum_weights = np.cumsum(weights)
    suffix_sums = (
        np.repeat(cum_weights[bounds[1:] - 1], np.diff(bounds)) - cum_weights + weights
    )
    meets_threshold = 100 * suffix_sums >= min_shared_percent * np.repeat(
        size, np.diff(bounds)
    )
    prefix = np.flatnonzero(meets_threshold & (frequencies > 1))
    list_columns.append(
        pa.ListArray.from_arrays(np.searchsorted(prefix, bounds), suffix_sums[prefix])
    )
    names = ["doc_id", "size", "shared", *ELEMENT_COLUMNS, "rests"]
    return pa.record_batch([doc_ids[starts], size, shared, *list_columns], names)
