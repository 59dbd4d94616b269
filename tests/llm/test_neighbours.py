"""Tests for one-bit quantization and nearest-neighbour search against exact inner products."""

import numpy as np
from pytest import approx

from shelfcast.llm import neighbours
from shelfcast.llm.bit_codes import BitCodes, random_rotation
from shelfcast.llm.neighbours import build_vector_index, find_nearest_neighbours
from shelfcast.llm.queries import nearest_embeddings
from tests.llm.corpora import (
    get_physical_plan,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def units(vectors) -> np.ndarray:
    return np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)


def assert_nearest_neighbours(rows, vectors, query_ids) -> None:
    cosines = units(vectors) @ units(vectors).T
    np.fill_diagonal(cosines, -2)
    expected = {
        (q, v) for q in query_ids for v in np.argsort(-cosines[q], kind="stable")[:5]
    }

    assert sorted(row[:2] for row in rows) == [
        (q, r) for q in query_ids for r in range(1, 6)
    ]
    assert len(expected & {(row.query_id, row.vec_id) for row in rows}) >= 0.99 * len(
        expected
    )
    assert all(
        row.score == approx(cosines[row.query_id, row.vec_id], abs=1e-12)
        for row in rows
    )


def test_estimates_are_unbiased_and_error_bounds_allow_safe_pruning():
    vectors = units(np.random.default_rng(8).normal(0.3, 1, (4000, 48)))
    rotation = random_rotation(48, 256, seed=0)
    estimate, error = BitCodes.of(vectors[50:], rotation).estimate(
        vectors[:50], rotation
    )
    exact = vectors[:50] @ vectors[50:].T

    assert (estimate - exact).mean() == approx(0, abs=1e-3)
    assert ((estimate - exact) / error).std() == approx(1, abs=0.1)
    assert (exact > estimate + 3 * error).mean() < 0.002
    assert (estimate + 3 * error >= np.sort(exact)[:, [-5]]).mean() < 0.1


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    actual = nearest_embeddings(spark, sample_dir).collect()
    assert_nearest_neighbours(
        actual, [row["embedding"] for row in rows], range(0, len(rows), 50)
    )


def test_recall_across_many_blocks_of_clustered_vectors(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(3, 20))[rng.integers(3, size=600)] + rng.normal(
        0, 0.05, (600, 20)
    )
    df = with_conflicting_columns(
        table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    )

    result_df = find_nearest_neighbours(
        build_vector_index(df, block_values=2000), df.filter("vec_id < 250")
    )
    assert_nearest_neighbours(result_df.collect(), vectors, range(250))


def test_query_batches_avoid_shuffling_vectors_and_rerank_only_candidates(
    spark, monkeypatch
):
    vectors = np.random.default_rng(3).normal(size=(4000, 16))
    df = table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    rerank_count = spark.sparkContext.accumulator(0)
    plans = []
    original_cosines = neighbours._cosines
    original_scan = neighbours._scan

    def spy_cosines(candidates, query):
        rerank_count.add(len(candidates))
        return original_cosines(candidates, query)

    def spy_scan(*args):
        plans.append(get_physical_plan(scan_df := original_scan(*args)))
        return scan_df

    monkeypatch.setattr(neighbours, "_cosines", spy_cosines)
    monkeypatch.setattr(neighbours, "_scan", spy_scan)
    index = build_vector_index(df, block_values=1600)
    result_df = find_nearest_neighbours(
        index, df.filter("vec_id < 300"), batch_values=1600
    )

    assert_nearest_neighbours(result_df.collect(), vectors, range(300))
    # A per-block pruning bound would rerank at least five vectors in each of the 40 blocks.
    assert 5 <= rerank_count.value / 300 < 3 * 40
    assert ["vectors" in plan for plan in plans] == [False, True] * 3
    assert not any("Exchange" in plan.partition("MapInArrow")[2] for plan in plans)


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    df = table(
        spark,
        [(n, [1.0, 0.3 if n % 3 == 0 else -n]) for n in range(900)],
        VECTORS_SCHEMA,
    )
    result_df = find_nearest_neighbours(
        build_vector_index(df, block_values=200), df.filter("vec_id = 6")
    )
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [
        0,
        3,
        9,
        12,
        15,
    ]


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(1, [1.0, 0.0]), (5, [1e300, 0.0]), (3, [2.0, 0.0]), (4, [0.0, -1.0])] * 2
    rows += [(None, [1.0, 0.0]), (6, [1.0, 0.0, 0.0]), *enumerate(invalid_vectors, 10)]
    df = table(spark, rows, VECTORS_SCHEMA)

    result_df = find_nearest_neighbours(
        build_vector_index(df), df.filter("vec_id not in (3, 5)")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        *[(1, 1, 3, 1.0), (1, 2, 5, 1.0), (1, 3, 4, 0.0)],
        *[(4, 1, 1, 0.0), (4, 2, 3, 0.0), (4, 3, 5, 0.0)],
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert (
        find_nearest_neighbours(build_vector_index(empty_df), single_row_df).collect()
        == []
    )
    assert (
        find_nearest_neighbours(build_vector_index(single_row_df), empty_df).collect()
        == []
    )
