"""Tests for source mixing by weighted fair queueing: hand-computed targets, order and size."""

import random
from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import explode, lit, xxhash64
from pytest import approx

from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.queries import source_mix
from tests.llm.corpora import (
    get_physical_plan,
    read_sample_rows,
    table,
    with_conflicting_columns,
    tokenize_words,
)

DOCS_SCHEMA = "doc_id bigint, source string, text string"
# Weights 3, 1, 2, 3 split a 16,500-word budget. "B" is capped at 2,000, leaving 14,500 for 6 shares.
SOURCE_SIZES = {"B": 1000, "a": 3000, "é": 3000, None: 4000}
TARGET_SIZES = {"B": 2000, "a": 14_500 / 6, "é": 14_500 / 3, None: 14_500 / 2}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(11), []
    for source, remaining in SOURCE_SIZES.items():
        rows += [(len(rows), source, None), (len(rows) + 1, source, " \n")]
        rows += [(len(rows), source, "a repeated row")] * 2
        remaining -= 6
        while size := min(remaining, rng.randrange(1, 21)):
            rows.append((len(rows), source, "w\N{NO-BREAK SPACE}x\t" * size))
            remaining -= size
    return with_conflicting_columns(table(spark, rows, DOCS_SCHEMA))


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, (3, 1, 2), budget_share=1.5, max_epochs=2)


def test_each_source_is_within_one_document_of_its_target(docs, mix):
    rows = mix.report().collect()
    sampled_words = Counter()
    for row in rows:
        assert row.source_size == SOURCE_SIZES[row.source]
        assert row.target == approx(TARGET_SIZES[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken

    assert sorted(row.doc_id for row in rows) == sorted(
        row.doc_id for row in docs.collect()
    )
    assert sampled_words == approx(TARGET_SIZES, abs=20)
    assert 16_500 <= sampled_words.total() < 16_520


def test_schedule_is_ordered_by_virtual_finish_time(mix):
    schedule = mix.schedule.orderBy("position").collect()
    finish_times = [row.finish_time for row in schedule]

    assert [row.position for row in schedule] == list(range(1, len(schedule) + 1))
    assert finish_times == sorted(finish_times)
    for source, target in TARGET_SIZES.items():
        source_rows = [row for row in schedule if row.source == source]
        cumulative_words = accumulate(row.size for row in source_rows)
        assert [row.finish_time for row in source_rows] == approx(
            [n / target for n in cumulative_words]
        )
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )
        assert [row.key for row in source_rows[:50]] != sorted(
            row.key for row in source_rows[:50]
        )


def test_schedule_matches_reference_fair_queue(mix):
    candidates_df = mix.sizes.withColumn("epoch", explode(lit([1, 2]))).filter(
        "size > 0"
    )
    sizes = Counter()
    for row in candidates_df.withColumn(
        "lot", xxhash64(lit(0), "epoch", "key")
    ).collect():
        sizes[row.epoch, row.lot, row.key, row.source] += row.size
    queue, queued_words = [], Counter()
    for (epoch, _, key, source), size in sorted(sizes.items()):
        if queued_words[source] < TARGET_SIZES[source]:
            queued_words[source] += size
            queue.append(
                (queued_words[source] / TARGET_SIZES[source], key, epoch, size)
            )
    expected, total_words = [], 0
    for _, key, epoch, size in sorted(queue):
        if total_words < 16_500:
            expected.append((key, epoch))
            total_words += size
    assert [
        (row.key, row.epoch) for row in mix.schedule.orderBy("position").collect()
    ] == expected


def test_ordering_shuffles_documents_once(mix):
    plan = get_physical_plan(mix.documents(in_order=True))
    plan_above_join = plan.partition("BroadcastHashJoin")[0]
    assert plan_above_join.count("Exchange") == 1


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(table(spark, [], DOCS_SCHEMA), (1,))
    assert mix.report().collect() == mix.documents(in_order=True).collect() == []


def test_documents_and_order_are_independent_of_partitioning(docs, mix):
    repartitioned_mix = mix_sources(
        docs.repartition(5), (3, 1, 2), budget_share=1.5, max_epochs=2
    )
    row_counts = Counter(row.doc_id for row in docs.collect())
    scheduled_ids = [
        row.key.doc_id for row in mix.schedule.orderBy("position").collect()
    ]
    expected_ids = [
        doc_id for doc_id in scheduled_ids for _ in range(row_counts[doc_id])
    ]
    ordered_df = repartitioned_mix.documents(in_order=True)
    unordered_df = repartitioned_mix.documents()

    assert ordered_df.dtypes == unordered_df.dtypes == docs.dtypes
    assert [row.doc_id for row in ordered_df.collect()] == expected_ids
    assert sorted(row.doc_id for row in unordered_df.collect()) == sorted(expected_ids)


def test_named_weights_with_budget_exceeding_available_data(spark):
    rows = [
        (1, "a", "x y"),
        (None, None, "x " * 50_000),
        (3, "unnamed", "x"),
        (4, "mute", ""),
    ]
    mix = mix_sources(
        table(spark, rows, DOCS_SCHEMA), {"a": 1, None: 2, "mute": 5}, budget_share=9.0
    )
    assert {row.source: (row.target, row.taken) for row in mix.report().collect()} == {
        "a": (2, 2),
        None: (50_000, 50_000),
        "unnamed": (0, 0),
        "mute": (0, 0),
    }


def test_query_redistributes_unused_budget_of_small_sources(spark, larger_sample_dir):
    sizes = Counter()
    for doc in read_sample_rows(larger_sample_dir, "documents"):
        sizes[doc["source"]] += len(tokenize_words(doc["text"]))
    weights = dict(zip(sorted(sizes), cycle((3, 1, 2))))
    targets = {}
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        remaining = 1.5 * sizes.total() - sum(targets.values())
        targets[source] = min(
            2 * sizes[source], remaining / sum(weights.values()) * weights.pop(source)
        )

    rows = source_mix(spark, larger_sample_dir).collect()
    assert {row.source: row.target for row in rows} == approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert sum(row.taken for row in source_rows) == approx(
            target, abs=max(row.size for row in source_rows)
        )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(table(spark, [], DOCS_SCHEMA), (1, -1))
