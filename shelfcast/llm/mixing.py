"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its queue's cumulative word count up to and including it, divided by the source's target. Sorting
by finish time interleaves the sources so that any contiguous range of the mix has the target
proportions. The mix ends with the document that reaches the budget.

Sizes are word counts. Texts that are null or contain no words have size 0 and are never selected.
A null source is treated like any other. Random order and tie-breaking use hashes of ``doc_id``,
``source`` and ``text``, so results are deterministic; duplicates on all three columns each count,
and are selected together. An empty input produces an empty mix.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    map_from_arrays,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.llm.batches import repartition_if_small
from shelfcast.llm.grouping import with_running_totals
from shelfcast.llm.words import WORD_PATTERN, text_or_empty, word_count
from shelfcast.operators.joins import join_lookup, union_by_name
from shelfcast.schema import require_positive
from shelfcast.session import shuffle_partitions, materialize_to_parquet

Weights = Mapping[str | None, float] | Sequence[float]

# Approximate number of words each task sorts when the mix is ordered.
_WORDS_PER_PARTITION = 1 << 23


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. No text is moved until ``documents`` is called.

    ``sources`` has columns ``source, source_size, weight, target``. ``schedule`` has one row per
    occurrence of a document, with its ``epoch`` and its 1-based ``position`` in the mix.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame
    budget: float
    max_epochs: int
    seed: int

    def report(self) -> DataFrame:
        """Return usage statistics for each input row.

        Columns: ``doc_id, size, source_size, target, taken, source, first_position``.
        """
        usage = self.schedule.groupBy("key").agg(
            count("*").alias("uses"), F.min("position").alias("first_position")
        )
        with_targets = join_lookup(
            self.sizes, self.sources, ["source"], nulls_match=True
        )
        return with_targets.join(
            materialize_to_parquet(usage, "uses"), "key", "left"
        ).select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (coalesce("uses", lit(0)) * col("size")).alias("taken"),
            "source",
            "first_position",
        )

    def documents(self, in_order: bool = False) -> DataFrame:
        """Return the mix: the input rows, columns unchanged, once per scheduled occurrence.

        Text is shuffled only if ``in_order`` is set. The mix selects a prefix of each queue, so
        otherwise it is enough to filter each row against its source's cutoff.
        """
        rows = self.docs.filter(col("text").rlike(WORD_PATTERN))
        rows = rows.select(_document_key(), "source", struct("*").alias("row"))
        if in_order:
            return self._in_order(rows)
        cutoffs = self.schedule.groupBy("source").agg(
            F.max(_place(self.seed)).alias("end")
        )
        return (
            join_lookup(
                rows,
                materialize_to_parquet(cutoffs, "ends"),
                ["source"],
                how="inner",
                nulls_match=True,
            )
            .withColumn("epoch", explode(sequence(lit(1), "end.epoch")))
            .filter(_place(self.seed) <= col("end"))
            .select("row.*")
        )

    def _in_order(self, rows: DataFrame) -> DataFrame:
        """Range-sort occurrences by position, without an extra text shuffle to look positions up.

        Each partition of the mix covers one contiguous range of every queue. A small lookup table
        of these ranges routes each text to its partition, where it is matched to its schedule row.
        """
        n_partitions = max(
            shuffle_partitions(rows.sparkSession),
            int(self.budget / _WORDS_PER_PARTITION),
        )
        words_before = col("mixed_words") - col("size")
        sort_key = _place(self.seed)
        partition_id = (
            (words_before / (self.budget + 1) * n_partitions).cast("int").alias("part")
        )
        # Bin by the leading bits of the ``lot`` hash, so each row has only a few candidate ranges.
        range_bin = shiftright(sort_key["lot"], 64 - n_partitions.bit_length()).alias(
            "cell"
        )
        ranges = self.schedule.groupBy("source", "epoch", range_bin, partition_id).agg(
            F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
        )
        routed = join_lookup(
            rows.withColumn("epoch", _explode_epochs(self.max_epochs)).select(
                "*", range_bin
            ),
            materialize_to_parquet(ranges, "stretches"),
            ["source", "epoch", "cell"],
            sort_key.between(col("first"), col("last")),
            how="inner",
            nulls_match=True,
        )
        occurrence_cols = ("part", "key", "epoch")
        positions = self.schedule.select(partition_id, "key", "epoch", "position")
        return (
            union_by_name(routed.select(*occurrence_cols, "row"), positions)
            .repartitionById(n_partitions, "part")
            .withColumn(
                "position", F.max("position").over(Window.partitionBy(*occurrence_cols))
            )
            .filter(col("row").isNotNull())
            .sortWithinPartitions("position")
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix whose budget is ``budget_share`` times the total word count.

    Each document is used at most ``max_epochs`` times. ``weights`` is either a mapping from source
    to weight, defaulting to 0, or a sequence assigned round-robin to the sources in code point
    order, nulls last. A source's shortfall is redistributed among the others by weight. Each source
    ends within one document of its target.
    """
    require_positive(max_epochs=max_epochs)
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or budget_share < 0:
        raise ValueError(
            "weights must be given, and neither they nor the budget may be negative"
        )
    word_counts = repartition_if_small(docs).select(
        _document_key(), "source", word_count(text_or_empty()).alias("size")
    )
    sizes = materialize_to_parquet(word_counts, "sizes")
    ranked_sources = with_running_totals(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        [asc_nulls_last("source")],
        rank=lit(1),
        words_through=col("source_size"),
    )
    weighted_sources = materialize_to_parquet(
        ranked_sources.withColumn("weight", _source_weight(weights)), "sources"
    )
    target, budget = _allocate_targets(weighted_sources, budget_share, max_epochs)
    sources = weighted_sources.withColumn("target", target)

    candidates = _build_schedule(sizes, sources, max_epochs, seed)
    interleaved = with_running_totals(
        candidates,
        [col("finish_time"), col("key"), col("epoch")],
        position=lit(1),
        mixed_words=col("size"),
    )
    schedule = interleaved.filter(col("mixed_words") - col("size") < budget)
    source_summary = sources.drop("rank", "words_through")
    return MixPlan(docs, sizes, source_summary, schedule, budget, max_epochs, seed)


def _document_key() -> Column:
    content_hash = xxhash64("source", isnull("source"), "text")
    return struct("doc_id", content_hash.alias("content")).alias("key")


def _explode_epochs(max_epochs: int) -> Column:
    return explode(sequence(lit(1), lit(max_epochs)))


def _place(seed: int) -> Column:
    """Return the sort key of a document occurrence within its source's queue."""
    return struct("epoch", xxhash64(lit(seed), "epoch", "key").alias("lot"), "key")


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(w) for w in weights])[
            ((col("rank") - 1) % len(weights)).cast("int")
        ]
    named_weights = {
        source: float(w) for source, w in weights.items() if source is not None
    }
    weight_map = map_from_arrays(
        lit([*named_weights]).cast("array<string>"), lit([*named_weights.values()])
    )
    null_source_weight = when(isnull("source"), float(weights.get(None, 0)))
    return coalesce(weight_map[col("source")], null_source_weight, lit(0.0))


def _allocate_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> tuple[Column, float]:
    """Return each source's target and the sum of all targets.

    Uses water-filling: raises the words per unit of weight until the budget is met.
    """
    weight = col("weight")
    capacity = col("source_size") * float(max_epochs)
    words_per_weight, prev_n_exhausted = 0.0, -1
    while True:
        is_exhausted = (weight > 0) & (capacity <= weight * words_per_weight)
        total_words, n_exhausted, exhausted_words, active_weight = sources.agg(
            coalesce(F.sum("source_size"), lit(0)),
            count_if(is_exhausted),
            coalesce(F.sum(when(is_exhausted, capacity)), lit(0.0)),
            F.sum(when(~is_exhausted, weight)),
        ).first()
        budget = budget_share * total_words if active_weight else exhausted_words
        if n_exhausted <= prev_n_exhausted or not active_weight:
            return least(capacity, weight * words_per_weight), budget
        words_per_weight = (budget - exhausted_words) / active_weight
        prev_n_exhausted = n_exhausted


def _build_schedule(
    sizes: DataFrame, sources: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Return the occurrences that start before their source's target, with their finish times."""
    documents = sizes.groupBy("key", "source").agg(F.sum("size").alias("size"))
    # Take one running total over all queues, so the range sort splits a large source across tasks.
    concatenated_queues = with_running_totals(
        documents.filter(col("size") > 0).withColumn(
            "epoch", _explode_epochs(max_epochs)
        ),
        [asc_nulls_last("source"), _place(seed)],
        line_words=col("size"),
    )
    queue_offset = (col("words_through") - col("source_size")) * max_epochs
    queue_words = col("line_words") - queue_offset
    return (
        join_lookup(concatenated_queues, sources, ["source"], nulls_match=True)
        .filter(queue_words - col("size") < col("target"))
        .withColumn("finish_time", try_divide(queue_words, "target"))
        .select("key", "source", "size", "epoch", "finish_time")
    )
