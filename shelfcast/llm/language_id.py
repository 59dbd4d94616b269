"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, struct, when

from shelfcast.llm.batches import repartition_if_small, make_text_udf, iter_text_slices
from shelfcast.llm.char_grams import CharNgramHasher
from shelfcast.llm.rows import pack_row, unpack_rows
from shelfcast.session import materialize_to_parquet

UNDETERMINED = "und"
# Maximum size to collect and broadcast at once: 256 languages with the default n-grams.
MAX_MATRIX_BYTES = 128 << 20
DEFAULT_GRAMS = CharNgramHasher(orders=(1, 2, 3, 4), bits=17)
_LANGUAGES_PER_TASK = 64


@dataclass(frozen=True)
class LanguageIdModel:
    """Sorted ``languages`` with their log priors and materialized n-gram ``counts`` per bucket."""

    grams: CharNgramHasher
    smoothing: float
    languages: list[str]
    log_priors: np.ndarray
    counts: DataFrame

    def blocks(self) -> list[slice]:
        """Split the languages into the fewest blocks whose matrices fit ``MAX_MATRIX_BYTES``."""
        step = max(MAX_MATRIX_BYTES // (4 * self.grams.buckets), 1)
        return [
            slice(start, start + step) for start in range(0, len(self.languages), step)
        ]

    def log_probabilities(self, block: slice) -> np.ndarray:
        """Return the log-probability matrix for ``block``, with one row per language.

        The last column is all zeros and represents "no n-gram".
        """
        block_counts = self.counts.filter(
            col("row").between(block.start, block.stop - 1)
        ).toArrow()
        rows, buckets, counts = (column.to_numpy() for column in block_counts.columns)
        matrix = np.zeros(
            (len(self.languages[block]), self.grams.buckets + 1), np.float32
        )
        matrix[rows - block.start, buckets] = counts
        for row in matrix[:, :-1]:
            smoothed = row.astype(float) + self.smoothing
            row[:] = np.log(smoothed / smoothed.sum())
        return matrix


def train_language_id(
    docs: DataFrame, hasher: CharNgramHasher = DEFAULT_GRAMS, smoothing: float = 0.1
) -> LanguageIdModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``.

    Duplicate rows are each counted, and null texts are treated as empty. Counts are aggregated
    within each task, so only partial sums per language and bucket are shuffled. There is no limit
    on the number of languages.
    """
    labelled = docs.filter(col("lang").isNotNull()).select("lang", "text")
    doc_counts = dict(labelled.groupBy("lang").count().collect())
    language_index = {language: row for row, language in enumerate(sorted(doc_counts))}

    def flush_counts(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while totals:
            row, total = totals.popitem()
            nonzero = np.flatnonzero(total[:-1]).astype(np.int32)
            yield pa.record_batch(
                dict(row=np.full_like(nonzero, row), bucket=nonzero, n=total[nonzero])
            )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(hasher.buckets + 1, np.int64))
        for batch in batches:
            for language in batch["lang"].unique():
                total = totals[language_index[language.as_py()]]
                for chunk in iter_text_slices(
                    [batch.filter(pc.equal(batch["lang"], language))]
                ):
                    for buckets in hasher.of(chunk["text"])[1]:
                        total += np.bincount(buckets, minlength=len(total))
                if len(totals) > _LANGUAGES_PER_TASK:
                    yield from flush_counts(totals)
        yield from flush_counts(totals)

    partial_counts = repartition_if_small(labelled).mapInArrow(
        count_ngrams, "row int, bucket int, n bigint"
    )
    counts = materialize_to_parquet(
        partial_counts.groupBy("row", "bucket").agg(F.sum("n").alias("n")),
        "gram-counts",
    )
    class_counts = np.array(
        [doc_counts[language] for language in language_index], float
    )
    return LanguageIdModel(
        hasher,
        smoothing,
        list(language_index),
        np.log(class_counts / class_counts.sum()),
        counts,
    )


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only ``text``.

    Ties resolve to the first language in code point order. Null texts and texts with no letters get
    ``und`` and a score of 0, as do all texts if the model has no languages. If the languages do not
    fit in one matrix, they are scored block by block with intermediate results materialized; this
    does not affect the output.
    """
    has_letter = _has_letter("row.text")
    return unpack_rows(
        _predict_languages(repartition_if_small(docs), model),
        lang_pred=when(has_letter, col("guess.language")).otherwise(UNDETERMINED),
        score=when(has_letter, col("guess.score")).otherwise(0.0),
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageIdModel,
    min_score: float = 0.5,
    min_fit: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, columns unchanged.

    The score is normalized over the trained languages only, so a text in an unknown script can
    still score 1. The geometric mean probability of its n-grams in the best language must therefore
    also be at least ``min_fit`` times the uniform probability. This ratio is well above 1 for prose
    in a trained language.

    Texts with no letters are always dropped. If the model has no languages, all others are kept.
    """
    docs_with_letters = docs.filter(_has_letter("text"))
    if not model.languages:
        return docs_with_letters
    is_confident = (col("guess.score") >= min_score) & (col("guess.fit") >= min_fit)
    return unpack_rows(
        _predict_languages(docs_with_letters, model).filter(is_confident)
    )


def _has_letter(column_name: str) -> Column:
    return col(column_name).rlike(r"\p{L}")


def _predict_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Return each packed ``row`` with its best prediction across all blocks as ``guess``."""
    df = docs.select(pack_row(), "text")
    if not model.languages:
        undetermined = struct(
            lit(UNDETERMINED).alias("language"), lit(0.0).alias("score")
        )
        return df.withColumn("guess", undetermined)
    first_block, *remaining_blocks = model.blocks()
    df = df.select(
        "row", _make_block_classifier(model, first_block)("text").alias("guess")
    )
    for block in remaining_blocks:
        # Once the rows are materialized, the previous block's matrix is no longer needed.
        materialized = materialize_to_parquet(df, "guesses")
        candidate = _make_block_classifier(model, block)("row.text")
        df = materialized.withColumn("rival", candidate).select(
            "row", _merge_predictions().alias("guess")
        )
    return df


def _merge_predictions() -> Column:
    current = col("guess")
    candidate = col("rival")
    log_joint = greatest(current["log_joint"], candidate["log_joint"])
    normalizer = sum(
        exp(pred["log_joint"] - log_joint) / pred["score"]
        for pred in (current, candidate)
    )
    best = when(current["log_joint"] == log_joint, current).otherwise(candidate)
    fit = greatest(current["fit"], candidate["fit"])
    return best.withField("score", 1 / normalizer).withField("fit", fit)


def _make_block_classifier(
    model: LanguageIdModel, block: slice
) -> Callable[[str], Column]:
    hasher = model.grams
    languages = model.languages[block]
    log_priors = model.log_priors[block]
    broadcast_matrix = model.counts.sparkSession.sparkContext.broadcast(
        model.log_probabilities(block)
    )

    def classify(texts: pa.Array) -> pa.Array:
        lengths, buckets_by_order = hasher.of(texts)
        starts = np.cumsum(lengths) - lengths
        log_likelihood = np.zeros((len(languages), len(texts)))
        for buckets in buckets_by_order:
            for total, row in zip(log_likelihood, broadcast_matrix.value):
                total += np.add.reduceat(row.take(buckets), starts, dtype=float)
        # All n-gram orders cover the same characters, so average their log-likelihoods.
        log_joint = log_likelihood / len(hasher.orders) + log_priors[:, None]
        score = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        best_language = pa.array(languages).take(log_joint.argmax(axis=0))
        ngram_counts = np.maximum(lengths[:, None] - hasher.orders + 1, 0).sum(axis=1)
        fit = (
            np.exp(log_likelihood.max(axis=0) / np.maximum(ngram_counts, 1))
            * hasher.buckets
        )
        fields = {
            "language": best_language,
            "log_joint": log_joint.max(axis=0),
            "score": score,
            "fit": fit,
        }
        return pa.record_batch(fields).to_struct_array()

    return_schema = "language string, log_joint double, score double, fit double"
    return make_text_udf(lambda: classify, return_schema)
