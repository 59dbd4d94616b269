"""Exact corpus token counts, token ids for the n-gram model, and unigram scores.

A text is tokenized into its lowercased words followed by one ``END`` token. Tokens are represented
by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, inline, lit, log2, pmod, size

from shelfcast.llm.arrays import Columns, blocks
from shelfcast.llm.batches import make_text_udf, iter_text_slices
from shelfcast.llm.ngram_trie import ID_BITS
from shelfcast.llm.packets import BLOCK_RECORDS
from shelfcast.llm.words import word_hashes
from shelfcast.session import materialize_to_parquet

END = 0
# Id 0 is reserved. Half of the ids are dedicated to frequent words; the rest are hash buckets for
# rare words. A shared id only selects a shard; rare words are distinguished by their full hashes.
NUM_SHARED_IDS = 1 << ID_BITS - 1
MAX_DEDICATED_IDS = NUM_SHARED_IDS - 1
_BANDS_PER_DOUBLING = 16
WINDOW = ("previous", "earlier", "word")
WINDOW_SCHEMA = "previous bigint, earlier bigint, word bigint"


@dataclass(frozen=True)
class Vocabulary:
    """Corpus token statistics. ``counts`` stays distributed, with one ``word, count`` row per token.

    Two bounded arrays are broadcast: ``frequent`` holds the frequent words in id order, and
    ``mass`` holds, for each id, the sum of the add-one smoothed counts of its words.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    frequent: Broadcast
    mass: Broadcast

    @property
    def total_mass(self) -> int:
        """The add-one smoothing denominator, including one out-of-vocabulary word."""
        return self.tokens + self.distinct + 1


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes in order, and the token count of each text."""
    words, lengths = word_hashes(texts)
    return np.insert(words, np.cumsum(lengths), END), lengths + 1


def build_context_windows(tokens: np.ndarray, lengths: np.ndarray) -> Columns:
    """Return each token's ``WINDOW`` as hashes or ids, left-padding texts with two end tokens."""
    previous = np.roll(tokens, 1)
    earlier = np.roll(tokens, 2)
    earlier[np.cumsum(lengths) - lengths] = tokens[-1]
    return previous, earlier, tokens


def build_id_lookup(frequent_words: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps token hashes to ids. More frequent words have smaller ids."""
    index = pd.Index(frequent_words)

    def tokens_to_ids(tokens: np.ndarray) -> np.ndarray:
        rank = index.get_indexer(tokens)
        return 1 + np.where(
            rank < 0, len(frequent_words) + (tokens & NUM_SHARED_IDS - 1), rank
        )

    return tokens_to_ids


def count_tokens(docs: DataFrame, max_own_ids: int = MAX_DEDICATED_IDS) -> Vocabulary:
    """Count all tokens in the ``text`` column, pre-aggregating in each task before the shuffle."""
    if not 0 <= max_own_ids <= MAX_DEDICATED_IDS:
        raise ValueError(f"max_own_ids must be between 0 and {MAX_DEDICATED_IDS}")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_chunks = (
            token_hashes(batch["text"])[:1] for batch in iter_text_slices(batches)
        )
        for (tokens,) in blocks(token_chunks, 4 * BLOCK_RECORDS):
            yield pa.record_batch(
                [*np.unique(tokens, return_counts=True)], ["word", "count"]
            )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word bigint, count bigint"
    )
    counts = materialize_to_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )

    # A log-scale histogram (at most about 1,000 bands) finds the frequency cutoff without a global sort.
    band = floor(log2("count") * _BANDS_PER_DOUBLING)
    histogram = counts.groupBy(band).agg(count("*"), F.sum("count")).collect()
    n_tokens, n_distinct, max_rare_band = 0, 0, -1
    for band_index, n_words, n_occurrences in sorted(histogram, reverse=True):
        n_tokens = n_tokens + n_occurrences
        n_distinct = n_distinct + n_words
        if n_distinct > max_own_ids:
            max_rare_band = max(max_rare_band, band_index)

    frequent = counts.where(band > max_rare_band).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    mass = np.concatenate(
        [[0], frequent["count"].to_numpy() + 1, np.zeros(NUM_SHARED_IDS, np.int64)]
    )
    if n_distinct > frequent.num_rows:
        slot = pmod("word", lit(NUM_SHARED_IDS)).alias("slot")
        rare_by_slot = counts.where(band <= max_rare_band).groupBy(slot)
        slot_mass = rare_by_slot.agg(F.sum(col("count") + 1).alias("mass")).toArrow()
        mass[1 + frequent.num_rows + slot_mass["slot"].to_numpy()] = slot_mass[
            "mass"
        ].to_numpy()
    broadcast = docs.sparkSession.sparkContext.broadcast
    return Vocabulary(
        counts,
        n_tokens,
        n_distinct,
        broadcast(frequent["word"].to_numpy()),
        broadcast(mass),
    )


def unigram_terms(
    docs: DataFrame, vocabulary: Vocabulary
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_tokens, n_known, base_score`` terms that sum to each ``doc_id``'s add-one score.

    The first DataFrame has one row per text and scores frequent words with a map-side lookup. The
    second joins only the rare words to their counts, so frequent words never skew the shuffle. It
    also includes each rare word's ``WINDOW`` columns and ``count``.
    """
    frequent = vocabulary.frequent
    mass = vocabulary.mass

    def build_scorer() -> Callable[[pa.Array], pa.Array]:
        index = pd.Index(frequent.value)
        log_mass = np.append(np.log10(mass.value[1 : len(index) + 1]), 0.0)

        def score_batch(texts: pa.Array) -> pa.Array:
            tokens, lengths = token_hashes(texts)
            offsets = np.append(0, np.cumsum(lengths))
            rank = index.get_indexer(tokens)
            rare_indices = np.flatnonzero(rank < 0)
            columns = [
                column[rare_indices]
                for column in build_context_windows(tokens, lengths)
            ]
            windows = pa.StructArray.from_arrays(columns, WINDOW)
            rare_windows = pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, offsets), windows
            )
            fields = [
                lengths,
                np.add.reduceat(log_mass[rank], offsets[:-1]),
                rare_windows,
            ]
            return pa.StructArray.from_arrays(fields, ["n_tokens", "log_mass", "rare"])

        return score_batch

    return_schema = (
        f"n_tokens bigint, log_mass double, rare array<struct<{WINDOW_SCHEMA}>>"
    )
    score_udf = make_text_udf(build_scorer, return_schema)
    scored = docs.select("doc_id", score_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )
    scored = materialize_to_parquet(scored, "unigrams")
    frequent_terms = scored.select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - size("rare")).alias("n_known"),
        (col("log_mass") - col("n_tokens") * log10(vocabulary.total_mass)).alias(
            "base_score"
        ),
    )
    rare_tokens = scored.select("doc_id", inline("rare")).join(
        vocabulary.counts, "word"
    )
    term_columns = {"n_known": lit(1), "base_score": F.log10(col("count") + 1)}
    return frequent_terms, rare_tokens.withColumns(term_columns)
