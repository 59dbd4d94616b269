"""Exact deduplication by two-pass Bloom filtering, using only DataFrame functions.

The first pass builds a filter of potentially duplicated hashes. The second pass shuffles only the
candidate rows and compares them by SHA-256; all other rows skip the shuffle.

Texts are duplicates if they match after ASCII lowercasing, with null treated as empty. The row with
the largest ``doc_id`` is kept, and null ids sort lowest. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, max_by, sha2, struct, unhex, xxhash64

from shelfcast.llm.bloom import MAX_WORDS, build_duplicate_filter
from shelfcast.llm.grouping import with_group_totals
from shelfcast.llm.words import ascii_lower, text_or_empty
from shelfcast.session import materialize_to_parquet


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    Texts are read once, and both passes run on their digests. Rows with the same id and text each
    count toward ``group_size`` and produce identical output rows.
    """
    digests = materialize_to_parquet(
        docs.select("doc_id", _text_digest().alias("digest")), "digests"
    )
    hash_key = xxhash64("digest")
    candidates, unique = build_duplicate_filter(
        digests, hash_key, max_filter_words
    ).split(digests, hash_key)
    grouped = with_group_totals(
        candidates,
        "digest",
        "doc_id",
        keep_id=(F.max, "doc_id"),
        group_size=(F.sum, lit(1)),
    )
    singletons = unique.withColumns({"keep_id": col("doc_id"), "group_size": lit(1)})
    return grouped.unionByName(singletons).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Keep exactly one row per text, with all its columns, even if entire rows are duplicated.

    Ties on both id and text are broken arbitrarily. Map-side partial aggregation ensures that each
    text is shuffled at most once per task.
    """
    hash_key = xxhash64(ascii_lower(text_or_empty()))
    candidates, unique = build_duplicate_filter(docs, hash_key, max_filter_words).split(
        docs, hash_key
    )
    packed = candidates.select(struct("*").alias("row"), _text_digest().alias("digest"))
    row_to_keep = max_by("row", struct("row.doc_id", "row.text"))
    return unique.union(
        packed.groupBy("digest").agg(row_to_keep.alias("row")).select("row.*")
    )


def _text_digest() -> Column:
    return unhex(sha2(ascii_lower(text_or_empty()), 256))
