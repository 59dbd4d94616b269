"""Classify toxicity by logistic regression on char n-grams scaled by naive Bayes log-count ratios.

The method follows Wang and Manning (2012). Features are binarized: an n-gram counts once per text,
so a few insults weigh as much in a long text as in a short one. Every n-gram hash bucket is a
feature with its own weight. Training uses iterative parameter mixing (McDonald et al., 2010): in
each epoch, every partition of examples runs SGD independently, and Spark averages the weight
updates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import log, sqrt, tanh

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, crc32, pmod, sha2, xxhash64

from shelfcast.llm.arrays import find_run_starts
from shelfcast.llm.batches import (
    repartition_if_small,
    make_text_udf,
    iter_text_slices,
    configure_small_batches,
)
from shelfcast.llm.char_grams import CharNgramHasher
from shelfcast.schema import require_positive
from shelfcast.session import checkpoint, dropping_shuffle_files

DEFAULT_GRAMS = CharNgramHasher(orders=(4, 5, 6, 7, 8), bits=22)
MAX_EXAMPLES = 1_000_000
# Candidate true log ratios of a bucket in the smoothing prior. The first is the neutral component.
LEANINGS = (0.0, -6.0, -2.0, 2.0, 6.0)
PRIOR_UPDATES = 300
# Squared value of the constant feature whose weight is the intercept.
INTERCEPT_SCALE = 8.0
# Target number of examples per training partition, and the minimum number of partitions.
LANE_EXAMPLES, MIN_LANES = 4096, 8

_HALVINGS = 24
_VALUES_PER_ROW = 1 << 16

Examples = Iterator[tuple[int, np.ndarray]]


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model: a text's log odds are ``intercept`` plus the ``weights`` of its buckets.

    Each weight is the bucket's entry in ``ratios`` times its learned coefficient.
    """

    grams: CharNgramHasher
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    @property
    def buckets(self) -> np.ndarray:
        """Indices of the buckets with a nonzero weight."""
        return np.flatnonzero(self.weights)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    hasher: CharNgramHasher = DEFAULT_GRAMS,
    max_examples: int = MAX_EXAMPLES,
    epochs: int = 4,
    learning_rate: float = 0.1,
) -> ToxicityModel:
    """Train on the full texts of up to ``max_examples`` labelled documents, sampled by hash.

    ``labels`` has ``doc_id`` and ``toxic``. Null labels are ignored, a document with conflicting
    labels is toxic, and duplicate texts count once. Class weights are balanced; if a class is
    missing, every text scores about the fraction of toxic examples. Epoch n uses
    ``learning_rate / n``. Texts are partitioned and ordered by hash, so the model does not depend
    on the cluster.
    """
    require_positive(max_examples=max_examples, epochs=epochs)
    with dropping_shuffle_files(docs.sparkSession):
        examples = _sample_training_examples(docs, labels, max_examples)
        sc = docs.sparkSession.sparkContext
    class_sizes = np.array(
        examples.agg(*(count_if(col("label") == label) for label in (0, 1))).first()
    )
    if not class_sizes.all():
        zeros = np.zeros(hasher.buckets, np.float32)
        return ToxicityModel(
            hasher, zeros, zeros, log((class_sizes[1] + 0.5) / (class_sizes[0] + 1))
        )

    counts = _aggregate_partitions(
        examples, hasher, partial(_count_document_frequencies, hasher.buckets), sum
    )
    ratios = log_count_ratios(counts.reshape(2, -1), class_sizes)
    squared_ratios_bc = sc.broadcast(ratios * ratios)
    parameters = np.zeros(hasher.buckets + 1, np.float32)
    for epoch in range(1, epochs + 1):
        parameters_bc = sc.broadcast(parameters)
        class_rates = learning_rate / epoch * class_sizes.mean() / class_sizes
        run_sgd = partial(
            _descend, parameters_bc, squared_ratios_bc, class_rates.tolist()
        )
        parameters = parameters + _aggregate_partitions(
            examples, hasher, run_sgd, _average_weight_updates
        )
        parameters_bc.destroy()
    squared_ratios_bc.destroy()
    return ToxicityModel(hasher, ratios, parameters[:-1], float(parameters[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5), using only the full ``text``.

    Null and empty texts get the intercept's score. Rows are scored independently, with no shuffle.
    """
    hasher, intercept = model.grams, model.intercept
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score(texts: pa.Array) -> pa.Array:
        sums = [
            weights_bc.value.take(buckets).sum(dtype=float)
            for buckets in _distinct_buckets(hasher, texts)
        ]
        return pa.array(np.exp(-np.logaddexp(0, -intercept - np.array(sums))))

    scored = repartition_if_small(docs).withColumn(
        "score", make_text_udf(lambda: score, "double")("text")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def log_count_ratios(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return each bucket's smoothed log ratio of toxic to clean relative document frequency.

    ``counts`` holds each bucket's document frequency among the ``class_sizes`` clean and toxic
    texts. Most buckets favour a class only by chance, and in a long text that noise would outweigh
    an insult. Each ratio is therefore shrunk by the posterior probability that its bucket is not
    neutral. The prior is fitted on all buckets (empirical Bayes), so rare n-grams keep their full
    weight where they tend to be informative.
    """
    packed = counts[0].astype(np.int64) << 32 | counts[1].astype(np.int64)
    unique_packed, n_buckets = np.unique(packed, return_counts=True)
    doc_freqs = np.column_stack([unique_packed >> 32, unique_packed & 0xFFFFFFFF])
    log_odds = np.add(LEANINGS, log(class_sizes[1] / class_sizes[0]))
    log_likelihood = doc_freqs @ -np.logaddexp(0, [log_odds, -log_odds])
    likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    prior = np.ones(len(LEANINGS))
    for _ in range(PRIOR_UPDATES):
        posterior = likelihood * prior / (likelihood @ prior)[:, None]
        prior = (n_buckets * (unique_packed > 0)) @ posterior + 1
    # Add a pseudocount of 0.5 to each bucket, split between the classes in proportion to size.
    clean, toxic = (doc_freqs / class_sizes + 0.5 / class_sizes.sum()).T
    ratios = np.log(toxic / clean) * posterior[:, 1:].sum(axis=1)
    return ratios.astype(np.float32)[np.searchsorted(unique_packed, packed)]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct ``label, text`` rows, hash-partition them for training and checkpoint."""
    by_document = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    sampled = by_document.agg(
        F.max(col("toxic").cast("boolean")).cast("int").alias("label")
    )
    if (n_labelled := sampled.count()) > max_examples:
        # Pre-filter to sort fewer rows: higher hashes are very unlikely to be within the limit.
        fraction = (max_examples + 8 * sqrt(max_examples) + 32) / n_labelled
        candidates = sampled.filter(xxhash64("doc_id") < (2 * fraction - 1) * 2.0**63)
        sampled = candidates.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", "text")
    digest = sha2("text", 256)
    # Deduplicate by digest first, so that no partition receives every duplicate of a text.
    by_digest = texts.join(broadcast(sampled), "doc_id").groupBy("label", digest)
    deduped_labels = (
        by_digest.agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "label")
        .distinct()
    )
    n_partitions = max(min(n_labelled, max_examples) // LANE_EXAMPLES, MIN_LANES)
    partition_id = pmod(crc32("text"), n_partitions).cast("int").alias("lane")
    examples = texts.join(broadcast(deduped_labels), "doc_id").select(
        partition_id, "label", "text"
    )
    distinct = examples.repartitionById(n_partitions, "lane").distinct()
    return checkpoint(distinct.sortWithinPartitions(digest, "label").drop("lane"))


def _aggregate_partitions(
    examples: DataFrame,
    hasher: CharNgramHasher,
    map_fn: Callable[[Examples], np.ndarray],
    combine_fn: Callable[[list[np.ndarray]], np.ndarray],
) -> np.ndarray:
    """Stream each partition's labels and buckets through ``map_fn``, and combine the vectors."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = map_fn(
            example
            for batch in iter_text_slices(batches)
            for example in zip(
                batch["label"].to_pylist(), _distinct_buckets(hasher, batch["text"])
            )
        )
        for start in range(0, len(vector), _VALUES_PER_ROW):
            chunk = vector[start : start + _VALUES_PER_ROW].tobytes()
            yield pa.record_batch({"start": [start], "stretch": [chunk]})

    def combine_chunks(rows: pa.Table) -> pa.Table:
        # Sort the chunks so that floating-point rounding is deterministic across runs.
        chunks = [
            np.frombuffer(chunk, np.float32)
            for chunk in sorted(rows["stretch"].to_pylist())
        ]
        return pa.table(
            {"start": rows["start"][:1], "stretch": [combine_fn(chunks).tobytes()]}
        )

    configure_small_batches(examples.sparkSession)
    with dropping_shuffle_files(examples.sparkSession):
        partials = examples.mapInArrow(map_partition, "start bigint, stretch binary")
        combined = (
            partials.groupBy("start")
            .applyInArrow(combine_chunks, partials.schema)
            .toArrow()
        )
    return np.frombuffer(
        b"".join(combined.sort_by("start")["stretch"].to_pylist()), np.float32
    )


def _count_document_frequencies(n_buckets: int, examples: Examples) -> np.ndarray:
    counts = np.zeros((2, n_buckets), np.int32)
    for label, buckets in examples:
        counts[label][buckets] += 1
    return counts.astype(np.float32).ravel()


def _descend(
    start: Broadcast, squares: Broadcast, rates: list[float], examples: Examples
) -> np.ndarray:
    """Run one SGD pass and return the weight updates, followed by the intercept update."""
    # Interleave weights and squared ratios, so that each bucket needs only one memory fetch.
    table = np.column_stack([start.value[:-1], squares.value])
    intercept = float(start.value[-1])
    local_weights = table[:, 0]
    for label, buckets in examples:
        sign, (weights, scales) = 2 * label - 1, table.take(buckets, axis=0).T
        margin = sign * (float(weights.sum()) + intercept)
        step = sign * _implicit_sgd_step(
            margin, float(scales.sum()) + INTERCEPT_SCALE, rates[label]
        )
        local_weights[buckets] = weights + step * scales
        intercept += step * INTERCEPT_SCALE
    return np.append(local_weights, np.float32(intercept)) - start.value


def _average_weight_updates(changes: list[np.ndarray]) -> np.ndarray:
    """Average over the partitions that updated each bucket, to avoid diluting rare features."""
    n_partitions = np.maximum(np.count_nonzero(changes, axis=0), MIN_LANES)
    return sum(changes) / n_partitions.astype(np.float32)


def _implicit_sgd_step(
    margin: float, squared_norm: float, learning_rate: float
) -> float:
    """Solve ``step = learning_rate * post-update error`` by bisection, so it cannot overshoot."""
    low, high = 0.0, learning_rate
    for _ in range(_HALVINGS):
        step = (low + high) / 2
        error = (1 - tanh((margin + step * squared_norm) / 2)) / 2
        low, high = (step, high) if step < learning_rate * error else (low, step)
    return low


def _distinct_buckets(hasher: CharNgramHasher, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the distinct n-gram hash buckets of each text."""
    lengths, buckets_by_order = hasher.of(texts)
    all_buckets = np.array(list(buckets_by_order), np.int32)
    for start, stop in pairwise([0, *np.cumsum(lengths).tolist()]):
        buckets = np.sort(all_buckets[:, start:stop], axis=None)
        buckets = buckets[: np.searchsorted(buckets, np.int32(hasher.buckets))]
        yield buckets.take(find_run_starts(buckets)).astype(np.intp)
