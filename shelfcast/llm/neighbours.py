"""Cosine nearest-neighbour search: scan one-bit codes, prune by error bounds, and rerank the rest.

Input tables have ``vec_id`` and ``embedding`` columns. Rows with a null id are ignored, as are
vectors that are null, empty or zero or contain a null or non-finite component. Only vectors of the
same dimension are compared. Duplicate ids are deduplicated, keeping the best match.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    exists,
    flatten,
    forall,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shelfcast.llm.arrays import concat_batches
from shelfcast.llm.batches import configure_small_batches
from shelfcast.llm.bit_codes import BitCodes, random_rotation
from shelfcast.schema import require_positive
from shelfcast.session import new_scratch_dir, materialize_to_parquet

_CODES = (
    "centre array<double>, signs array<bigint>, length array<double>, alignment array<double>,"
    " along_centre array<double>"
)
_NEAREST = "query_id bigint, rank int, vec_id bigint, score double"
_ESTIMATES_AT_ONCE = 1 << 17
_ROUNDING = 1e-9


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of ids, vectors and codes: one row per block of same-dimension vectors."""

    blocks: DataFrame
    block_values: int
    min_bits: int
    seed: int

    @property
    def codes(self) -> DataFrame:
        """The blocks without their vectors, which column pruning avoids reading."""
        return self.blocks.drop("vectors")


def build_vector_index(
    vectors: DataFrame, min_bits: int = 256, seed: int = 0, block_values: int = 1 << 18
) -> VectorIndex:
    """Encode every vector, without sampling, in blocks of about ``block_values`` components.

    A code has one bit per dimension; short vectors are padded to ``min_bits`` for tighter bounds.
    Vectors are hash-partitioned into blocks by id, so duplicate vectors do not cause skew.
    """
    require_positive(min_bits=min_bits, block_values=block_values)
    configure_small_batches(vectors.sparkSession)
    vector_blocks, _ = _group_into_blocks(vectors, block_values)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rotation in _with_rotations(batches, min_bits, seed):
            codes = BitCodes.of(
                _l2_normalize(_column_to_matrix(block, "vectors")), rotation
            )
            for name, values in vars(codes).items():
                block = block.append_column(name, pa.array([values]))
            yield block

    encoded_blocks = vector_blocks.mapInArrow(
        encode_blocks, f"{vector_blocks.schema.toDDL()}, {_CODES}"
    )
    return VectorIndex(
        materialize_to_parquet(encoded_blocks, "vector-index"),
        block_values,
        min_bits,
        seed,
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    errors: float = 3.0,
    exclude_own_id: bool = True,
    batch_values: int = 1 << 21,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``query_id, rank, vec_id, score``.

    The index is never shuffled. Queries are broadcast in batches of about ``batch_values``
    components, and each batch is evaluated eagerly in two scans. The first reads only the codes and
    finds a per-query score threshold that k vectors reach even if their estimates are ``errors``
    standard errors too high. The second reranks the vectors that could reach the threshold if their
    estimates are too low by the same margin. With ``errors=3``, the worst-case miss rate for a true
    neighbour is about 1 in 1,000. ``score`` is the exact cosine similarity in double precision, and
    ties are broken by the smaller ``vec_id``.
    """
    require_positive(k=k, batch_values=batch_values)
    spark = queries.sparkSession
    search = _Search(k, errors, exclude_own_id)
    query_blocks, n_blocks = _group_into_blocks(queries, index.block_values)
    stored_queries = materialize_to_parquet(query_blocks, "queries")
    output_dir = new_scratch_dir(spark, "neighbours")
    blocks_per_batch = max(batch_values // index.block_values, 1)
    for start in range(0, n_blocks, blocks_per_batch):
        blocks = stored_queries.filter(
            col("block").between(start, start + blocks_per_batch - 1)
        ).toArrow()
        batch = spark.sparkContext.broadcast(blocks)
        kth_scores = (
            _scan(index, search, batch)
            .filter(col("rank") == k)
            .select("query_id", "score")
        )
        floors = spark.sparkContext.broadcast(dict(kth_scores.collect()))
        _scan(index, search, batch, floors).write.parquet(f"{output_dir}/{start}")
        batch.destroy()
        floors.destroy()
    return spark.read.schema(_NEAREST).parquet(output_dir, recursiveFileLookup=True)


def _scan(
    index: VectorIndex,
    search: "_Search",
    batch: Broadcast,
    floors: Broadcast | None = None,
) -> DataFrame:
    """Return each query's top k by score lower bound, or by exact score if ``floors`` is given.

    Each task emits at most k rows per query.
    """
    min_bits, seed = index.min_bits, index.seed

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries_by_dim = _group_by_dimension(batch.value)
        top_k = _Leaders(search.k, floors)
        for block, rotation in _with_rotations(batches, min_bits, seed):
            if len(rotation) in queries_by_dim:
                search.offer_block(
                    block, rotation, *queries_by_dim[len(rotation)], top_k
                )
        if matches := top_k.rows():
            yield pa.record_batch(
                [*map(list, zip(*matches))], ["query_id", "vec_id", "score"]
            )

    index_df = index.codes if floors is None else index.blocks
    candidates = index_df.mapInArrow(
        scan_blocks, "query_id bigint, vec_id bigint, score double"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= search.k
    )


@dataclass(frozen=True)
class _Search:
    """Search parameters and the logic for scoring one index block."""

    k: int
    errors: float
    exclude_own_id: bool

    def offer_block(
        self,
        block: pa.RecordBatch,
        rotation: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        top_k: "_Leaders",
    ) -> None:
        codes = BitCodes(
            *(_flatten_column(block, field.name) for field in fields(BitCodes))
        )
        ids = _flatten_column(block, "ids")
        has_vectors = "vectors" in block.schema.names
        unit_vectors = (
            _l2_normalize(_column_to_matrix(block, "vectors")) if has_vectors else None
        )
        chunk_size = max(_ESTIMATES_AT_ONCE // len(ids), 1)
        for start in range(0, len(queries), chunk_size):
            chunk = slice(start, start + chunk_size)
            estimate, std_error = codes.estimate(queries[chunk], rotation)
            bounds = (
                estimate + (self.errors if has_vectors else -self.errors) * std_error
            )
            for query_id, query, bound in zip(
                query_ids[chunk].tolist(), queries[chunk], bounds
            ):
                rows = np.flatnonzero(bound >= top_k.bar(query_id))
                rows = rows[ids[rows] != query_id] if self.exclude_own_id else rows
                if len(rows):
                    scores = (
                        _cosines(unit_vectors[rows], query)
                        if has_vectors
                        else bound[rows]
                    )
                    top_k.offer(query_id, ids[rows], scores)


class _Leaders:
    """Tracks each query's top k ids within a task, and the score threshold for new candidates."""

    def __init__(self, k: int, floors: Broadcast | None):
        self._k = k
        self._bars = {} if floors is None else dict(floors.value)
        self._best: dict[int, dict[int, float]] = {}

    def bar(self, query_id: int) -> float:
        return self._bars.get(query_id, -np.inf) - _ROUNDING

    def offer(self, query_id: int, ids: np.ndarray, scores: np.ndarray) -> None:
        if not (meets_threshold := scores >= self.bar(query_id)).any():
            return
        previous_best = self._best.get(query_id, {})
        ids = np.append(ids[meets_threshold], np.array([*previous_best], np.int64))
        scores = np.append(scores[meets_threshold], [*previous_best.values()])
        best = self._best[query_id] = {}
        for row in np.lexsort((ids, -scores)):
            best.setdefault(int(ids[row]), float(scores[row]))
            if len(best) == self._k:
                self._bars[query_id] = scores[row]
                return

    def rows(self) -> list[tuple[int, int, float]]:
        return [
            (query_id, *match)
            for query_id, best in self._best.items()
            for match in best.items()
        ]


def _group_into_blocks(rows: DataFrame, block_values: int) -> tuple[DataFrame, int]:
    """Return the valid vectors as ``dimension, block, ids, vectors`` rows, and the block count."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = rows.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    (n_values,) = valid_df.agg(F.sum(size("embedding"))).first()
    n_blocks = -(-(n_values or 1) // block_values)
    vec_id = col("vec_id").cast("bigint").alias("vec_id")
    block = pmod(xxhash64(vec_id), lit(n_blocks)).alias("block")
    grouped_df = valid_df.groupBy(size("embedding").alias("dimension"), block).agg(
        sort_array(collect_list(struct(vec_id, "embedding"))).alias("rows")
    )
    array_cols = col("rows.vec_id").alias("ids"), flatten("rows.embedding").alias(
        "vectors"
    )
    return grouped_df.select("dimension", "block", *array_cols), n_blocks


def _with_rotations(
    batches: Iterator[pa.RecordBatch], min_bits: int, seed: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    rotation = np.empty((0, 0))
    for batch in batches:
        for row, dimension in enumerate(batch["dimension"].to_pylist()):
            if dimension != len(rotation):
                rotation = random_rotation(dimension, min_bits, seed)
            yield batch.slice(row, 1), rotation


def _group_by_dimension(blocks: pa.Table) -> dict[int, list[np.ndarray]]:
    """Return the ids and unit vectors for each dimension."""
    chunks_by_dim = defaultdict(list)
    for block in filter(len, blocks.to_batches(max_chunksize=1)):
        unit_vectors = _l2_normalize(_column_to_matrix(block, "vectors"))
        chunks_by_dim[unit_vectors.shape[1]].append(
            (_flatten_column(block, "ids"), unit_vectors)
        )
    return {
        dimension: concat_batches(chunks) for dimension, chunks in chunks_by_dim.items()
    }


def _cosines(units: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute cosines row by row, since a matrix product may round identical rows differently."""
    return (units * query).sum(axis=1)


def _flatten_column(block: pa.RecordBatch, name: str) -> np.ndarray:
    return block[name].flatten().to_numpy()


def _column_to_matrix(block: pa.RecordBatch, name: str) -> np.ndarray:
    return (
        _flatten_column(block, name)
        .astype(float)
        .reshape(-1, block["dimension"][0].as_py())
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, scaling by the largest component first to avoid overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
