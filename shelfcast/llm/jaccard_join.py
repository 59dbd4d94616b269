"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

With elements ordered rarest first, any two similar sets share an element in their prefixes (prefix
filtering). Each prefix element is used as a group key, and each group is searched with prefix
trees. Large groups are partitioned into tiles of bounded size that together cover all their pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.llm.arrays import Columns, blocks
from shelfcast.llm.bloom import anti_join_documents
from shelfcast.llm.components import connected_components, relabel, spanning_edges
from shelfcast.llm.grouping import with_group_totals
from shelfcast.llm.prefix_tree import OrderedSet, PrefixTree
from shelfcast.llm.shingle_sets import ELEMENT_COLUMNS, build_shingle_sets
from shelfcast.schema import require_positive
from shelfcast.session import shuffle_partitions, materialize_to_parquet

_INITIAL_PROBES = 2
# Tiles shrink by up to this factor when doing so adds little replication.
_REFINEMENT_FACTOR = 8
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class JaccardJoin:
    """Prepared shingle sets of a corpus. ``copies`` maps duplicate sets to their smallest id."""

    docs: DataFrame
    sets: DataFrame
    copies: DataFrame
    percent: int
    tile_sets: int

    def members(self) -> DataFrame:
        """Return ``doc_id, n_shingles, representative`` for each input row."""
        ids = self.docs.select(col("doc_id").cast("bigint"))
        with_sizes = ids.join(
            self.sets.select("doc_id", "size"), "doc_id", "left"
        ).select(
            "doc_id",
            coalesce("size", lit(0)).alias("n_shingles"),
            col("doc_id").alias("representative"),
        )
        return relabel(with_sizes, "representative", self.copies)

    def pairs(self) -> DataFrame:
        """Return all similar representative pairs: ``a < b, intersection, union, similarity``."""

        def normalize_pairs(
            left: np.ndarray, right: np.ndarray, *metrics: np.ndarray
        ) -> Columns:
            return [
                column[left != right]
                for column in (*np.sort([left, right], axis=0), *metrics)
            ]

        sets = self._representatives()
        tiles = self._tiles(sets, self._open_groups(sets))
        matches = _probe_tiles(
            tiles, self.percent, normalize_pairs, "a", "b", "overlap", "sizes"
        )
        # Groups only compare suffixes from their key element, so the earliest has the full overlap.
        intersection = F.max("overlap")
        union = F.max("sizes") - F.max("overlap")
        return matches.groupBy("a", "b").agg(
            intersection.alias("intersection"),
            union.alias("union"),
            (intersection / union).alias("similarity"),
        )

    def components(self) -> DataFrame:
        """Return ``doc_id, n_shingles`` and the smallest id in each row's connected component.

        Equivalent to the connected components of ``pairs``, without enumerating every pair. An
        initial linear-cost pass connects most near-duplicates. The full search then skips only the
        pairs that are already connected.
        """
        labelled = self.members().withColumnRenamed("representative", "component_id")
        sets = self._representatives()
        roots = self._connect(self._first_tiles(sets))
        labelled = relabel(labelled, "component_id", roots)
        sets = relabel(sets, "label", roots)
        groups = self._open_groups(sets)
        if groups.isEmpty():
            return labelled
        return relabel(
            labelled, "component_id", self._connect(self._tiles(sets, groups))
        )

    def deduplicated(self) -> DataFrame:
        """Return the input rows with the smallest id in their component, columns unchanged."""
        duplicates = self.components().filter(col("doc_id") != col("component_id"))
        return anti_join_documents(self.docs, duplicates)

    def _representatives(self) -> DataFrame:
        candidates = self.sets.filter(100 * col("shared") >= self.percent * col("size"))
        distinct = candidates.join(
            self.copies, col("doc_id") == col("node"), "left_anti"
        )
        return distinct.withColumn("label", col("doc_id"))

    def _connect(self, tiles: DataFrame) -> DataFrame:
        edges = _probe_tiles(
            tiles, self.percent, lambda a, b, *_: spanning_edges(a, b), "a", "b"
        )
        return connected_components(edges)

    def _first_tiles(self, sets: DataFrame) -> DataFrame:
        """Assign each set to two of its groups, and to one independently hashed tile in each.

        Groups are chosen by weighted sampling, using hashes that are consistent across sets.
        """

        def sampling_key(element: Column, weight: Column) -> Column:
            element_hash = xxhash64(element, "attempt")
            exponential_draw = -log(F.abs(element_hash / 2.0**63)) / weight
            return struct(exponential_draw.alias("wait"), element_hash.alias("group"))

        prefix = (F.slice(name, 1, F.size("rests")) for name in ("elements", "weights"))
        attempts = sets.withColumn("attempt", explode(lit([*range(_INITIAL_PROBES)])))
        entries = attempts.withColumn(
            "group", array_min(zip_with(*prefix, sampling_key))["group"]
        )
        large_groups = (
            entries.groupBy("group").count().filter(self._parts(col("count")) > 1)
        )
        tile = xxhash64("group", _hash_bucket(self._parts(coalesce("count", lit(1)))))
        return entries.join(
            materialize_to_parquet(large_groups, "large-groups"), "group", "left"
        ).withColumns(
            {"tile": tile, "stored": lit(True), "probes": lit(True), "start": lit(0)}
        )

    def _entries(self, sets: DataFrame) -> DataFrame:
        """Return one row per prefix element, i.e. each possible first match with a similar set.

        ``rest`` is the suffix weight starting at that element. If it meets the overlap threshold
        for a set of equal size, this set can be the smaller of a pair and is marked ``storable``.
        """
        prefix = arrays_zip(
            F.slice("elements", 1, F.size("rests")).alias("group"), "rests"
        )
        entries = sets.select(
            "doc_id", "label", "size", posexplode(prefix).alias("start", "at")
        )
        return entries.withColumns(
            {
                "group": col("at.group"),
                "rest": col("at.rests"),
                "storable": self._suffices(col("at.rests"), col("size")),
            }
        ).drop("at")

    def _open_groups(self, sets: DataFrame) -> DataFrame:
        """Return the entries of groups that could connect different labels.

        ``main`` is the most frequent label in each group.
        """
        entries = self._entries(sets)
        label_stats = entries.groupBy("group", "label").agg(
            F.count("*").alias("n"),
            bool_or("storable").alias("storable"),
            F.min("size").alias("smallest"),
        )
        groups = label_stats.groupBy("group").agg(
            F.max(struct("n", "label"))["label"].alias("main"),
            F.min("smallest").alias("smallest"),
            ((F.count("*") > 1) & bool_or("storable")).alias("can_link"),
        )
        members = entries.join(
            materialize_to_parquet(groups.filter("can_link"), "groups"), "group"
        )
        candidates = members.filter(self._suffices(col("rest"), col("smallest")))
        in_main = (col("label") == col("main")).alias("in_main")
        columns = "group", "main", "doc_id", in_main, "start", "storable"
        return materialize_to_parquet(candidates.select(*columns), "open-groups")

    def _pooled(self, entries: DataFrame) -> DataFrame:
        """Merge groups with the same main label when doing so shuffles fewer sets.

        Near-duplicates can share hundreds of groups and would otherwise be replicated to each one.
        """

        def estimate_shuffle_cost(members: DataFrame) -> DataFrame:
            shuffled_sets = F.count("*") * self._parts(
                count_if(~col("in_main")), F.count("*")
            )
            return members.groupBy("main", "group").agg(shuffled_sets.alias("moved"))

        merged_key = xxhash64("main").alias("group")
        merged = entries.groupBy(merged_key, "main", "doc_id", "in_main").agg(
            F.min("start").alias("start"), bool_or("storable").alias("storable")
        )
        savings = estimate_shuffle_cost(entries).union(
            estimate_shuffle_cost(merged).withColumn("moved", -col("moved"))
        )
        net_savings = (
            savings.groupBy("main")
            .agg(F.sum("moved").alias("saved"))
            .filter("saved > 0")
        )
        merge_labels = materialize_to_parquet(
            net_savings.select("main"), "pooled-labels"
        )
        selected = merged.join(merge_labels, "main", "left_semi")
        return materialize_to_parquet(
            selected.unionByName(entries.join(merge_labels, "main", "left_anti")),
            "pooled",
        )

    def _tiles(self, sets: DataFrame, open_groups: DataFrame) -> DataFrame:
        """Build tiles covering all pairs in each group, except pairs within its main label.

        In pass 0, sets outside the main label probe every storable set. In pass 1, non-storable
        sets in the main label probe the storable sets of the other labels.
        """
        in_main = col("in_main")
        storable = col("storable")
        passes = [(storable, ~in_main), (storable & ~in_main, in_main & ~storable)]
        grid_dims, assignments = [], []
        for pass_id, (is_stored, is_probe) in enumerate(passes):
            n_rows = col(f"rows{pass_id}")
            n_columns = col(f"columns{pass_id}")
            n_stored = count_if(is_stored)
            n_probes = count_if(is_probe)
            grid_dims.append(self._parts(n_stored, n_probes).alias(f"rows{pass_id}"))
            grid_dims.append(self._parts(n_probes, n_stored).alias(f"columns{pass_id}"))
            assignments.append(
                _assign_tiles(is_stored, pass_id, True, _hash_bucket(n_rows), n_columns)
            )
            assignments.append(
                _assign_tiles(is_probe, pass_id, False, _hash_bucket(n_columns), n_rows)
            )
        entries = self._pooled(open_groups)
        with_dims = entries.join(
            materialize_to_parquet(entries.groupBy("group").agg(*grid_dims), "grids"),
            "group",
        )
        assigned = with_dims.select("doc_id", "start", inline(concat(*assignments)))
        return assigned.join(sets, "doc_id").withColumn("probes", ~col("stored"))

    def _suffices(self, overlap: Column, other_size: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * (
            col("size") + other_size
        )

    def _parts(self, count: Column, n_replicated: Column | int = 0) -> Column:
        """Return the bucket count for ``count`` sets, with ``n_replicated`` sets copied to each."""
        target_size = greatest(
            lit(n_replicated), lit(-(-self.tile_sets // _REFINEMENT_FACTOR))
        )
        return ceil(count / least(target_size, lit(self.tile_sets)))


def jaccard_join(
    docs: DataFrame, words: int = 5, percent: int = 75, tile_sets: int = 500
) -> JaccardJoin:
    """Match documents whose ``words``-word shingles have at least ``percent`` Jaccard similarity.

    A text with fewer words forms a single shingle. Null texts, texts with no words and rows with a
    null id have an empty set and never match. Rows with the same ``doc_id`` are treated as one
    document with the union of their shingles. Empty input produces empty output. ``tile_sets`` is
    the approximate maximum number of sets per prefix tree and does not affect the results.
    """
    require_positive(words=words, percent=percent, tile_sets=tile_sets)
    sets = build_shingle_sets(docs, words, percent)
    serialized = struct("elements", "weights").cast("string")
    fully_shared = sets.filter(col("shared") == col("size"))
    digests = fully_shared.select(
        "doc_id", unhex(sha2(serialized, 256)).alias("digest")
    )
    grouped = with_group_totals(digests, "digest", "doc_id", root=(F.min, "doc_id"))
    duplicates = grouped.select(col("doc_id").alias("node"), "root").filter(
        "node != root"
    )
    return JaccardJoin(
        docs, sets, materialize_to_parquet(duplicates, "copies"), percent, tile_sets
    )


def _hash_bucket(n_buckets: Column) -> Column:
    return pmod(xxhash64("doc_id", "group"), greatest(n_buckets, lit(1)))


def _assign_tiles(
    condition: Column, pass_id: int, is_stored: bool, bucket: Column, n_tiles: Column
) -> Column:
    """Return the tiles in one grid row (for a stored set) or column (for a probe) of a pass."""

    def make_assignment(index: Column) -> Column:
        tile = xxhash64(
            "group", lit(pass_id), *((bucket, index) if is_stored else (index, bucket))
        )
        return struct(tile.alias("tile"), lit(is_stored).alias("stored"))

    indices = when(condition & (n_tiles > 0), sequence(lit(0), n_tiles - 1))
    return transform(indices.otherwise(array()), make_assignment)


def _probe_tiles(
    tiles: DataFrame, percent: int, emit: Callable[..., Columns], *column_names: str
) -> DataFrame:
    """Probe a prefix tree of each tile's stored sets and apply ``emit`` to the matching pairs."""

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for *scalars, frequencies, elements, weights in zip(*batch.columns):
                tile, is_stored, is_probe, label, size = (
                    value.as_py() for value in scalars
                )
                arrays = (
                    value.values.to_numpy()
                    for value in (frequencies, elements, weights)
                )
                yield tile, is_stored, is_probe, OrderedSet(label, size, *arrays)

    def iter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, tile_entries in groupby(iter_entries(batches), itemgetter(0)):
            tile = list(tile_entries)
            stored = [ordered_set for _, is_stored, _, ordered_set in tile if is_stored]
            probes = [ordered_set for _, _, is_probe, ordered_set in tile if is_probe]
            if stored and len(tile) > 1:
                yield emit(*PrefixTree(stored, percent).links(probes))

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(iter_matches(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(block, list(column_names))

    suffixes = (
        F.slice(c, col("start") + 1, F.size(c)).alias(c) for c in ELEMENT_COLUMNS
    )
    return (
        tiles.select("tile", "stored", "probes", "label", "size", *suffixes)
        .repartition(shuffle_partitions(tiles.sparkSession), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(search_tiles, ", ".join(f"{name} bigint" for name in column_names))
    )
