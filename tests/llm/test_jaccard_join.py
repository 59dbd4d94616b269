"""Tests for the prefix-tree Jaccard join and connected components, checked by brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.components import connected_components, spanning_edges
from shelfcast.llm.jaccard_join import jaccard_join
from shelfcast.llm.prefix_tree import OrderedSet, PrefixTree
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    with_conflicting_columns,
    tokenize_words,
)


def extract_shingles(text: str | None) -> frozenset:
    words = tokenize_words(text)
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def reference_similar_pairs(
    sets: list[frozenset],
) -> dict[tuple[int, int], tuple[int, int]]:
    return {
        (a, b): (intersection, union)
        for a, b in combinations(range(len(sets)), 2)
        if (intersection := len(sets[a] & sets[b]))
        and 100 * intersection
        >= 75 * (union := len(sets[a]) + len(sets[b]) - intersection)
    }


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)

    def apply_edits(words: list[str], n_edits: int) -> list[str]:
        positions = set(rng.sample(range(len(words)), n_edits))
        return [
            f"e{rng.randrange(3)}" if i in positions else word
            for i, word in enumerate(words)
        ]

    base = generate_words(rng, 100)
    template = generate_words(rng, 64)
    chain_words = generate_words(rng, 400)
    near_duplicates = [apply_edits(base, rng.randrange(6)) for _ in range(70)]
    # These are connected only transitively, through the unmodified template.
    from_template = [
        template + generate_words(rng, rng.randrange(14, 24)) for _ in range(40)
    ] + [template]
    chain = [chain_words[start : start + 74] for start in range(0, 300, 10)]
    borderline = [[f"b{i}" for i in range(length)] for length in (79, 104, 138)]
    unrelated = [generate_words(rng, rng.randrange(1, 60), 6) for _ in range(60)]
    word_lists = (
        near_duplicates + from_template + chain + borderline + unrelated + [base] * 30
    )
    corpus = (
        [" ".join(words) for words in word_lists]
        + 2 * EDGE_CASE_TEXTS
        + ["A  b", "a\nB", "a b c"]
    )
    rng.shuffle(corpus)
    return corpus


@pytest.fixture(scope="module")
def join(spark, texts):
    return jaccard_join(with_conflicting_columns(documents(spark, texts)), tile_sets=6)


def test_components_match_reference(join, texts):
    sets = [extract_shingles(text) for text in texts]
    expected = zip(
        range(len(sets)),
        map(len, sets),
        reference_connected_components(len(sets), reference_similar_pairs(sets)),
    )
    assert sorted(map(tuple, join.components().collect())) == list(expected)


def test_pairs_and_members_match_reference(join, texts):
    sets = [extract_shingles(text) for text in texts]
    representatives = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    expected = {
        pair: sizes
        for pair, sizes in reference_similar_pairs(sets).items()
        if set(pair) <= set(representatives)
    }

    assert [
        row.representative for row in sorted(join.members().collect())
    ] == representatives
    pairs = join.pairs().collect()
    assert {(row.a, row.b): (row.intersection, row.union) for row in pairs} == expected
    assert min(row.similarity for row in pairs) == 0.75


def test_deduplication_keeps_one_document_per_component_and_preserves_schema(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [
        (7, text),
        (-3, f"{text} more"),
        (7, text),
        (None, text),
        (9, None),
        (11, "other"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, "doc_id int, text string"))

    deduped_df = jaccard_join(docs_df).deduplicated()
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(str(row.doc_id) for row in deduped_df.collect()) == [
        "-3",
        "11",
        "9",
        "None",
    ]


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).components().collect() == []


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.sampled_from([40, 75, 100]),
)
def test_prefix_tree_finds_exactly_the_similar_sets(set_specs, threshold_percent):
    paths = [
        sorted((2 + element % 2, element, 1 + element % 3) for element in s)
        for s, _ in set_specs
    ]
    sizes = [
        sum(e[2] for e in path) + n_unshared
        for path, (_, n_unshared) in zip(paths, set_specs)
    ]
    sets = [OrderedSet(i, sizes[i], *np.array(path).T) for i, path in enumerate(paths)]
    expected = {
        (a.label, b.label, intersection)
        for a in sets
        for b in sets
        if 100
        * (intersection := sum(e[2] for e in paths[a.label] if e in paths[b.label]))
        >= threshold_percent * (a.size + b.size - intersection)
    }
    *actual, _ = PrefixTree(sets, threshold_percent).links(sets)

    assert sorted(zip(*actual)) == sorted(expected)
    roots = reference_connected_components(len(sets), [edge[:2] for edge in expected])
    root_by_node = dict(zip(*spanning_edges(*actual[:2])))
    assert root_by_node == {i: root for i, root in enumerate(roots) if i != root}


def test_connected_components_on_long_chains_and_star_graphs(spark):
    shuffled_nodes = random.Random(5).sample(range(100, 140), 40)
    edges = [(i, i + 1) for i in range(60)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(299, i) for i in range(200, 299)] + [(70, 70), (0, 1)]

    actual = connected_components(table(spark, edges, "a bigint, b bigint")).collect()
    roots = reference_connected_components(300, edges)
    assert dict(actual) == {
        node: root for node, root in enumerate(roots) if node != root
    }
