"""Tests for Elias-Fano coding, the n-gram trie and trigram scores (vs. a dict-based reference)."""

import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from shelfcast.llm.elias_fano import EliasFano, encode_elias_fano
from shelfcast.llm.language_model import score_documents, train_trigram_model
from shelfcast.llm.ngram_trie import Trie, encode_path, write_trie
from shelfcast.llm.queries import trigram_scores
from shelfcast.llm.vocabulary import NUM_SHARED_IDS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_sample_rows,
    table,
    with_conflicting_columns,
    tokenize_words,
)

END = " "


def quantise_probability(probability: float) -> float:
    code = round(255 * (-log10(probability) / 14) ** 0.5)
    return 10 ** (-14 * (code / 255) ** 2)


def trigrams_of(text: str | None) -> list[tuple[str, str, str]]:
    tokens = [END, END, *tokenize_words(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def reference_trigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    counts = Counter(
        trigram[k:]
        for text in train_texts
        for trigram in trigrams_of(text)
        for k in range(3)
    )
    context_totals = Counter()
    distinct_successors = Counter()
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count
        distinct_successors[ngram[:-1]] += 1

    def probability(ngram: tuple) -> float:
        context = ngram[:-1]
        if not context:
            return (counts[ngram] + 1) / (
                context_totals[()] + distinct_successors[()] + 1
            )
        if not context_totals[context]:
            return probability(ngram[1:])
        discounted_prob = counts[ngram] and quantise_probability(
            (counts[ngram] - 0.75) / context_totals[context]
        )
        backoff_weight = quantise_probability(
            0.75 * distinct_successors[context] / context_totals[context]
        )
        return discounted_prob + backoff_weight * probability(ngram[1:])

    return [
        (
            len(trigrams),
            sum(trigram[2:] in counts for trigram in trigrams),
            context_totals[()],
            approx(
                sum(log10(probability(trigram[2:])) for trigram in trigrams),
                rel=1e-9,
                abs=1e-9,
            ),
            approx(
                sum(log10(probability(trigram)) for trigram in trigrams),
                abs=1e-6 * len(trigrams),
            ),
        )
        for trigrams in map(trigrams_of, texts)
    ]


@settings(deadline=None)
@given(st.data(), st.sampled_from([3, 300, 2**20, 2**45]))
def test_elias_fano_random_access_and_successor_queries(data, max_value):
    int_lists = st.lists(st.integers(0, max_value), min_size=1, max_size=200)
    values = np.sort(data.draw(int_lists))
    random_targets = np.array(data.draw(int_lists))
    encoded = EliasFano(encode_elias_fano(values))
    targets = np.concatenate([values, values + 1, random_targets])
    indices, is_match = encoded.successor(targets)

    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_is_compact():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 10_000))
    assert 8 * len(encode_elias_fano(values)) / len(values) < 2 + 10 + 0.1


def test_trie_probabilities_sum_to_one_per_context(tmp_path):
    ids = np.random.default_rng(1).zipf(1.5, (3, 5000)) % 50
    write_trie(
        str(tmp_path / "trie"), *np.unique(encode_path(*ids), return_counts=True), 0.75
    )
    all_trigrams = encode_path(*np.indices((50, 50, 50)).reshape(3, -1))
    uniform = np.full(len(all_trigrams), 1 / 50)

    probabilities = Trie(str(tmp_path / "trie")).interpolate(all_trigrams, uniform)
    assert probabilities.reshape(-1, 50).sum(axis=1) == approx(1, abs=0.03)


def test_scores_match_reference(spark):
    rng = random.Random(2)
    texts = [
        " ".join(generate_words(rng, rng.randrange(80), 300)) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    train_texts = texts[40:] + texts[40:45]
    model = train_trigram_model(documents(spark, train_texts))

    scores = score_documents(
        with_conflicting_columns(documents(spark, texts)), model
    ).collect()
    assert [row[1:6] for row in sorted(scores)] == reference_trigram_scores(
        train_texts, texts
    )
    assert all(
        row.perplexity == approx(10 ** (-row.score / row.n_tokens)) for row in scores
    )


def test_query_excludes_held_out_documents_from_training(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_dir, "documents")
    }
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in sorted(texts)}
    train_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]

    scores = sorted(trigram_scores(spark, sample_dir).collect())
    assert [row[:2] for row in scores] == list(held_out.items())
    assert [row[2:7] for row in scores] == reference_trigram_scores(
        train_texts, [texts[i] for i in held_out]
    )


def test_rare_words_keep_their_exact_counts(spark):
    rng = random.Random(3)
    texts = [" ".join(generate_words(rng, 40, 200)) for _ in range(60)]
    model = train_trigram_model(documents(spark, texts[20:]), max_own_ids=10)

    assert 0 < len(model.vocabulary.frequent.value) <= 10
    scores = sorted(score_documents(documents(spark, texts), model).collect())
    assert [row[1:6] for row in scores] == reference_trigram_scores(texts[20:], texts)


@pytest.mark.parametrize("max_own_ids", [0, 30])
def test_word_id_collisions_do_not_merge_ngrams(spark, max_own_ids):
    rng = random.Random(4)
    texts = [
        " ".join(generate_words(rng, 200, 10**7)) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    train_texts = texts[30:] + texts[30:40]
    model = train_trigram_model(documents(spark, train_texts), max_own_ids=max_own_ids)

    scores = sorted(score_documents(documents(spark, texts), model).collect())
    assert [row[1:6] for row in scores] == reference_trigram_scores(train_texts, texts)


def test_handles_more_rare_words_than_shared_ids(spark):
    train_texts = [
        " ".join(
            f"r{n}" if n % 10 else f"of the r{n}" for n in range(start, start + 1000)
        )
        for start in range(0, NUM_SHARED_IDS + 1000, 1000)
    ]
    texts = [
        *train_texts[::200],
        "r8 r9 of the r500 r501 r7 the r20",
        "never seen of the words r5 r6",
    ]
    model = train_trigram_model(documents(spark, train_texts))

    assert (
        model.vocabulary.distinct - len(model.vocabulary.frequent.value)
        > NUM_SHARED_IDS
    )
    scores = sorted(score_documents(documents(spark, texts), model).collect())
    assert [row[1:6] for row in scores] == reference_trigram_scores(train_texts, texts)


def test_handles_empty_training_set_edge_case_ids_and_invalid_discount(spark):
    model = train_trigram_model(documents(spark, []))
    docs_df = table(
        spark, [(-1, "a b"), (-1, "a b"), (None, "c")], "doc_id int, text string"
    )

    assert score_documents(docs_df, model).collect() == [(-1, 6, 0, 0, 0, 0, 1)]
    assert score_documents(documents(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="discount"):
        train_trigram_model(docs_df, discount=1.0)
