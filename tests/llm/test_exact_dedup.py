"""Tests for Bloom filters and exact deduplication, checked against a pure Python group-by."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, xxhash64

from shelfcast.llm.bloom import MAX_WORDS, build_duplicate_filter
from shelfcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    get_physical_plan,
    table,
    with_conflicting_columns,
)

TEXTS = 2 * EDGE_CASE_TEXTS + [
    "Ab",
    "aB",
    "ab ",
    "Éa",
    "éa",
    "ÉA",
    "\N{KELVIN SIGN}",
    "k",
]
TEXTS += ["hot"] * 300 + [f"text {i % 400}" for i in range(500)]


@pytest.mark.parametrize("max_filter_words", [MAX_WORDS, 7])
def test_duplicates_match_reference_for_any_filter_size(spark, max_filter_words):
    ids_by_digest = defaultdict(list)
    for doc_id, text in enumerate(TEXTS):
        ids_by_digest[hashlib.sha256(ascii_lower(text).encode()).hexdigest()].append(
            doc_id
        )
    docs_df = with_conflicting_columns(documents(spark, TEXTS))
    duplicates_df = find_exact_duplicates(docs_df, max_filter_words)
    deduped_df = drop_exact_duplicates(docs_df, max_filter_words)

    assert sorted(map(tuple, duplicates_df.collect())) == sorted(
        (i, ids[-1], len(ids), i == ids[-1], digest)
        for digest, ids in ids_by_digest.items()
        for i in ids
    )
    assert sorted(row[:2] for row in deduped_df.collect()) == sorted(
        (ids[-1], TEXTS[ids[-1]]) for ids in ids_by_digest.values()
    )
    assert deduped_df.dtypes == docs_df.dtypes
    assert not any(
        operator in get_physical_plan(duplicates_df) + get_physical_plan(deduped_df)
        for operator in ("Python", "MapIn")
    )


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    values_df = spark.range(21_000).select((col("id") % 20_000).alias("value"))
    hash_col = xxhash64("value")
    candidates_df, unique_df = build_duplicate_filter(values_df, hash_col).split(
        values_df, hash_col
    )

    assert unique_df.filter("value < 1000").isEmpty()
    assert 2000 <= candidates_df.count() < 2000 + 0.05 * 19_000


@pytest.mark.parametrize(("repeats", "shards"), [(0, 1), (2500, 8)])
def test_large_filter_stays_selective_with_small_broadcasts(spark, repeats, shards):
    values_df = spark.range(240_000 + repeats).select(
        (col("id") % 240_000).alias("value")
    )
    hash_col = xxhash64("value")
    bloom = build_duplicate_filter(values_df, hash_col, max_words=100)
    candidates_df, unique_df = bloom.split(values_df, hash_col)

    assert (
        bloom.shards
        == get_physical_plan(unique_df).count("BroadcastExchange")
        == shards
    )
    assert unique_df.filter(col("value") < repeats).isEmpty()
    assert 2 * repeats <= candidates_df.count() < 2 * repeats + 0.01 * 240_000


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    rows = [(None, "a"), (-5, "A"), (None, "b"), (None, "b"), (1, "c"), (1, "c")]
    docs_df = table(spark, rows, "doc_id bigint, text string")

    assert sorted(
        (row[:4] for row in find_exact_duplicates(docs_df).collect()), key=str
    ) == [
        (-5, -5, 2, True),
        *[(1, 1, 2, True)] * 2,
        (None, -5, 2, False),
        *[(None, None, 2, True)] * 2,
    ]
    assert drop_exact_duplicates(docs_df).sort("text").collect() == [
        (-5, "A"),
        (None, "b"),
        (1, "c"),
    ]
    assert find_exact_duplicates(documents(spark, [])).collect() == []
