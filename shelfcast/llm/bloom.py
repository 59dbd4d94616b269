"""Blocked Bloom filters built with Spark aggregates, used to prune rows before a shuffle.

Each hash selects one word of the filter and sets a few bits in it. Only non-zero words are stored,
so the filter is built oversized and then folded down to the size its contents require. It is
broadcast in up to ``MAX_SHARDS`` shards of ``max_words`` 16-byte rows, which together hold half a
billion hashes at a 1% false positive rate. An overloaded filter passes more rows to the exact
check downstream, but never produces false negatives.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    try_sum,
    when,
    xxhash64,
)

from shelfcast.schema import require_positive
from shelfcast.session import materialize_to_parquet

MAX_WORDS = 1 << 22
MAX_SHARDS = 32
_BITS_PER_HASH = 4
_HASHES_PER_WORD = 4
# Oversize the filter while building it, so that different hashes rarely set the same bit.
_WORDS_PER_ROW = 256
# Leave the high bits of each word unset as headroom for summing masks.
_WORD_BITS = 56


@dataclass(frozen=True)
class BloomFilter:
    """A filter of ``shards * shard_words`` words, stored as its non-zero ``(word, bits)`` rows."""

    words: DataFrame
    shard_words: int
    shards: int

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose hash may be in the filter and those definitely absent."""
        hashed_df = df.select(struct("*").alias("row"), hash_col.alias("hash"))
        probe_df = hashed_df.withColumn(
            "word", _word_index(self.shards * self.shard_words)
        )
        bits_cols = [f"bits_{shard}" for shard in range(self.shards)]
        for shard_start, bits_col in zip(count(0, self.shard_words), bits_cols):
            shard_df = self.words.filter(
                col("word").between(shard_start, shard_start + self.shard_words - 1)
            )
            probe_df = probe_df.join(
                broadcast(shard_df.toDF("word", bits_col)), "word", "left"
            )
        might_contain = (
            coalesce(*bits_cols).bitwiseAND(_bit_mask()).eqNullSafe(_bit_mask())
        )
        return probe_df.filter(might_contain).select("row.*"), probe_df.filter(
            ~might_contain
        ).select("row.*")


def build_bloom_filter(
    df: DataFrame, hash_col: Column, max_words: int = MAX_WORDS
) -> BloomFilter:
    """Build a Bloom filter containing every hash in ``df``."""
    masks_df = df.select(hash_col.alias("hash")).select("hash", _bit_mask())
    return _fold_into_shards(masks_df.toDF("word", "bits"), max_words)


def build_duplicate_filter(
    df: DataFrame, hash_col: Column, max_words: int = MAX_WORDS
) -> BloomFilter:
    """Build a Bloom filter of the bits set more than once, which covers every duplicate hash.

    Words are partially aggregated in each task and merged in the shuffle. Subtracting the bitwise OR
    of a word's masks from their sum leaves the bits set twice. A bit set more often causes a carry,
    which is detected by comparing bit counts; all set bits in such a word count as duplicates.
    """
    require_positive(max_words=max_words)
    max_total_words = MAX_SHARDS * max_words
    unfolded_size = (
        df.count() * _WORDS_PER_ROW // max_total_words + 1
    ) * max_total_words
    words_df = (
        df.select(hash_col.alias("hash"))
        .select(_word_index(unfolded_size).alias("word"), _bit_mask().alias("mask"))
        .groupBy("word")
        .agg(
            bit_or("mask").alias("seen"),
            try_sum("mask").alias("total"),
            F.sum(bit_count("mask")).alias("hits"),
        )
    )
    duplicate_bits = col("total") - col("seen")
    no_carry = bit_count(duplicate_bits) == col("hits") - bit_count("seen")
    duplicates_df = words_df.select(
        "word", when(no_carry, duplicate_bits).otherwise(col("seen")).alias("bits")
    )
    return _fold_into_shards(
        materialize_to_parquet(duplicates_df.filter(col("bits") != 0), "repeats"),
        max_words,
    )


def anti_join_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``, using a Bloom filter so only candidate matches are shuffled."""
    ids_df = materialize_to_parquet(
        excluded_df.select(col("doc_id").cast("bigint")), "unwanted"
    )
    hash_col = xxhash64(col("doc_id").cast("bigint"))
    candidates_df, unmatched_df = build_bloom_filter(ids_df, hash_col).split(
        docs_df, hash_col
    )
    return unmatched_df.union(
        candidates_df.join(
            ids_df, candidates_df["doc_id"] == ids_df["doc_id"], "left_anti"
        )
    )


def _fold_into_shards(words_df: DataFrame, max_words: int) -> BloomFilter:
    """Fold words into as many shards as needed, using a power of two that divides the full size."""
    estimated_shards = words_df.count() // (_HASHES_PER_WORD * max_words)
    num_shards = min(1 << estimated_shards.bit_length(), MAX_SHARDS)
    by_word = words_df.groupBy(pmod("word", lit(num_shards * max_words)).alias("word"))
    folded_df = materialize_to_parquet(
        by_word.agg(bit_or("bits").alias("bits")), "bloom"
    )
    return BloomFilter(folded_df, max_words, num_shards)


def _word_index(num_words: int) -> Column:
    return pmod("hash", lit(num_words))


def _bit_mask() -> Column:
    one = lit(1).cast("bigint")
    positions = (
        pmod(F.hash("hash", lit(i)), lit(_WORD_BITS)) for i in range(_BITS_PER_HASH)
    )
    bits = (call_function("shiftleft", one, position) for position in positions)
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
