"""Tests for language ID and toxicity: held-out accuracy, reference models and edge cases."""

import hashlib
import random
import re
import string
import zlib
from collections import Counter
from math import exp, log

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64
from pytest import approx

from shelfcast.llm import language_id, toxicity
from shelfcast.llm.char_grams import CharNgramHasher
from shelfcast.llm.language_id import (
    identify_languages,
    filter_by_language_confidence,
    train_language_id,
)
from shelfcast.llm.queries import document_languages, toxicity_scores
from shelfcast.llm.tables import in_fold, read_corpus_table
from shelfcast.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

LANGUAGE_EXAMPLES_SCHEMA = "lang string, text string"
TOXICITY_LABELS_SCHEMA = "doc_id bigint, toxic int"


def extract_ngrams(text: str | None, orders: tuple[int, ...]) -> list[str]:
    normalized = re.sub(r"[\x00-`{-\x7f]+", " ", f" {(text or '').lower()} ")
    return [
        normalized[i : i + n] for n in orders for i in range(len(normalized) - n + 1)
    ]


def test_equal_ngrams_share_a_bucket_and_do_not_span_texts():
    texts = ["Ab, ab", None, "", "b", "ÉAB 12 b"]
    hasher = CharNgramHasher((1, 3, 5), 30)
    hashes = [
        b
        for buckets in hasher.of(pa.array(texts))[1]
        for b in buckets
        if b != hasher.buckets
    ]
    ngrams = [
        ngram
        for n in hasher.orders
        for text in texts
        for ngram in extract_ngrams(text, (n,))
    ]

    assert (
        len(set(zip(hashes, ngrams, strict=True)))
        == len(set(hashes))
        == len(set(ngrams))
    )


def test_language_scores_are_naive_bayes_posteriors(spark):
    rows = [
        ("x", "abab ab"),
        ("x", "ba"),
        ("x", None),
        ("y", "bcbc cab"),
        (None, "cccc"),
    ]
    hasher = CharNgramHasher((1, 2), 16)
    model = train_language_id(
        table(spark, rows, LANGUAGE_EXAMPLES_SCHEMA), hasher, smoothing=0.01
    )

    def joint_score(language: str, text: str) -> float:
        examples = [text for lang, text in rows if lang == language]
        counts = Counter(
            ngram
            for example in examples
            for ngram in extract_ngrams(example, hasher.orders)
        )
        total = counts.total() + 0.01 * hasher.buckets
        log_likelihood = sum(
            log((counts[ngram] + 0.01) / total)
            for ngram in extract_ngrams(text, hasher.orders)
        )
        return len(examples) * exp(log_likelihood / 2)

    for row in identify_languages(
        documents(spark, ["ab", "cb", "b", "z"]), model
    ).collect():
        joint_scores = {language: joint_score(language, row.text) for language in "xy"}
        assert row.lang_pred == max(joint_scores, key=joint_scores.get)
        assert row.score == approx(
            max(joint_scores.values()) / sum(joint_scores.values()), rel=1e-5
        )


def test_language_id_accuracy_on_held_out_documents(spark, larger_sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_sample_rows(larger_sample_dir, "documents")
    }
    rows = document_languages(spark, larger_sample_dir).collect()
    correct = [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]

    assert len(rows) == len(true_labels) and len(correct) > 150
    assert sum(correct) / len(correct) >= 0.98


def test_language_id_handles_edge_cases_ties_and_low_confidence(spark):
    tied_model = train_language_id(
        table(spark, [(lang, "same") for lang in "cab"], LANGUAGE_EXAMPLES_SCHEMA)
    )
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS)
    ).withColumnRenamed("word", "score")

    rows = identify_languages(docs_df, tied_model).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0)] * 4 + [
        ("a", 1 / 3)
    ] * 5
    assert filter_by_language_confidence(docs_df, tied_model).count() == 0
    filtered_df = filter_by_language_confidence(docs_df, tied_model, min_score=0.3)
    assert (filtered_df.count(), filtered_df.schema) == (5, docs_df.schema)


def test_filters_out_texts_in_unseen_languages(spark, larger_sample_dir):
    sample_df = read_corpus_table(spark, larger_sample_dir, "documents")
    model = train_language_id(sample_df.filter(~in_fold(0, 5)))
    unseen_df = documents(
        spark, ["Этого языка модель не видела. " * 9, "模型没有见过这种语言。" * 30]
    )

    assert filter_by_language_confidence(unseen_df, model, min_fit=0).count() == 2
    assert filter_by_language_confidence(unseen_df, model).count() == 0
    assert (
        filter_by_language_confidence(sample_df, model, min_score=0).count()
        == sample_df.count()
    )


def test_language_id_with_empty_training_set(spark):
    model = train_language_id(table(spark, [], LANGUAGE_EXAMPLES_SCHEMA))
    docs_df = documents(spark, ["text", "1"])
    assert {row[2:] for row in identify_languages(docs_df, model).collect()} == {
        ("und", 0.0)
    }
    assert filter_by_language_confidence(docs_df, model).collect() == [(0, "text")]


def test_blockwise_scores_match_single_matrix_for_300_languages(spark, monkeypatch):
    rng = random.Random(300)
    rows = [
        (f"l{n:03}", "".join(rng.choices(string.ascii_lowercase, k=12)))
        for n in range(299)
    ]
    rows.append(("tied", rows[0][1]))
    model = train_language_id(
        table(spark, rows, LANGUAGE_EXAMPLES_SCHEMA), CharNgramHasher((2, 3), 14)
    )
    docs_df = with_conflicting_columns(
        documents(spark, [text for _, text in rows] + [None])
    )
    single_matrix = identify_languages(docs_df, model).orderBy("doc_id").collect()
    monkeypatch.setattr(language_id, "MAX_MATRIX_BYTES", 8 << 20)
    blockwise = identify_languages(docs_df, model).orderBy("doc_id").collect()

    assert len(model.blocks()) == 3
    expected = [language for language, _ in rows[:299]] + ["l000", "und"]
    assert (
        [row.lang_pred for row in single_matrix]
        == [row.lang_pred for row in blockwise]
        == expected
    )
    assert [row.score for row in blockwise] == approx(
        [row.score for row in single_matrix], rel=1e-12
    )
    assert filter_by_language_confidence(docs_df, model, min_score=0.9).count() == 298
    assert identify_languages(documents(spark, []), model).collect() == []


def fit_reference_toxicity_model(
    examples: list[tuple[str, int]], hasher: CharNgramHasher
):
    """Fit on dense vectors, one text at a time; return log-count ratios and a scoring function."""

    def vectorize(text: str) -> np.ndarray:
        buckets = {b for hashes in hasher.of(pa.array([text]))[1] for b in hashes}
        return np.array([b in buckets for b in range(hasher.buckets)], float)

    def sigmoid(log_odds):
        return 1 / (1 + np.exp(-log_odds))

    class_sizes = Counter(label for _, label in examples)
    clean_counts, toxic_counts = (
        sum(vectorize(text) for text, label in examples if label == cls)
        for cls in (0, 1)
    )
    toxic_probs = sigmoid(
        np.array(toxicity.LEANINGS)[:, None] + log(class_sizes[1] / class_sizes[0])
    )
    likelihood = toxic_probs**toxic_counts * (1 - toxic_probs) ** clean_counts
    prior = 1
    for _ in range(toxicity.PRIOR_UPDATES):
        posterior = prior * likelihood / (prior * likelihood).sum(axis=0)
        prior = (
            posterior[:, clean_counts + toxic_counts > 0].sum(axis=1, keepdims=True) + 1
        )
    smoothing = 0.5 / len(examples)
    ratios = (1 - posterior[0]) * np.log(
        (toxic_counts / class_sizes[1] + smoothing)
        / (clean_counts / class_sizes[0] + smoothing)
    )

    def featurize(text: str) -> np.ndarray:
        return np.append(vectorize(text) * ratios, toxicity.INTERCEPT_SCALE**0.5)

    weights = np.zeros(hasher.buckets + 1)
    for epoch in range(1, 5):
        shard_weights = [weights.copy() for _ in range(8)]
        for text, label in sorted(
            examples, key=lambda e: hashlib.sha256(e[0].encode()).digest()
        ):
            w = shard_weights[zlib.crc32(text.encode()) % 8]
            x = featurize(text) * (2 * label - 1)
            learning_rate = 0.1 / epoch * len(examples) / 2 / class_sizes[label]
            steps = np.linspace(0, learning_rate, 20_001)
            w += (
                np.interp(
                    0, steps - learning_rate * sigmoid(-w @ x - steps * (x @ x)), steps
                )
                * x
            )
        weights = np.mean(shard_weights, axis=0)
    return ratios, lambda text: sigmoid(weights @ featurize(text))


def make_toxic_text_generator(rng: random.Random, n_insults: int):
    """Return a function that generates a clean text or one with an insult. Words are synthetic."""
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=7))
        for _ in range(200 + n_insults)
    ]

    def generate_text(insult_index: int | None) -> str:
        insults = (
            [] if insult_index is None else [words[200 + insult_index % n_insults]]
        )
        return " ".join(
            rng.sample(insults + rng.choices(words[:200], k=12 - len(insults)), 12)
        )

    return generate_text


def test_toxicity_ratios_and_scores_match_reference(spark):
    generate_text = make_toxic_text_generator(random.Random(7), 3)
    hasher = CharNgramHasher((3, 4), 11)
    examples = [(generate_text(n if n < 25 else None), int(n < 25)) for n in range(70)]
    docs_df = documents(
        spark,
        [text for text, _ in examples] * 2
        + [generate_text(0), generate_text(None), ""],
    )
    labels_df = table(
        spark,
        [(n, label) for n, (_, label) in enumerate(examples * 2)],
        TOXICITY_LABELS_SCHEMA,
    )
    model = train_toxicity(docs_df.union(docs_df).repartition(5), labels_df, hasher)

    ratios, reference_score = fit_reference_toxicity_model(examples, hasher)
    assert model.ratios == approx(ratios, abs=1e-6) and np.abs(ratios).max() > 3
    rows = score_toxicity(docs_df, model).collect()
    assert [row.score for row in rows] == approx(
        [reference_score(row.text) for row in rows], abs=1e-4
    )


@pytest.mark.parametrize("lane_examples", [toxicity.LANE_EXAMPLES, 25])
def test_detects_insults_seen_only_four_times_in_training(
    spark, monkeypatch, lane_examples
):
    monkeypatch.setattr(toxicity, "LANE_EXAMPLES", lane_examples)
    generate_text = make_toxic_text_generator(random.Random(4), 50)
    texts = [generate_text(n // 2 if n % 2 else None) for n in range(600)]
    docs_df = documents(spark, texts)
    labels_df = table(spark, [(n, n % 2) for n in range(400)], TOXICITY_LABELS_SCHEMA)
    held_out_rows = score_toxicity(
        docs_df.filter("doc_id >= 400"), train_toxicity(docs_df, labels_df)
    ).collect()

    flagged_by_label = Counter(row.doc_id % 2 for row in held_out_rows if row.predicted)
    assert flagged_by_label[1] >= 90 and flagged_by_label[0] <= 3


def test_max_examples_samples_documents_with_lowest_hash(spark):
    generate_text = make_toxic_text_generator(random.Random(5), 1)
    hasher = CharNgramHasher((4,), 12)
    docs_df = documents(
        spark, [generate_text(0 if n % 2 else None) for n in range(600)]
    )
    labels_df = table(spark, [(n, n % 2) for n in range(600)], TOXICITY_LABELS_SCHEMA)
    capped_model = train_toxicity(docs_df, labels_df, hasher, max_examples=20, epochs=1)
    expected_model = train_toxicity(
        docs_df, labels_df.orderBy(xxhash64("doc_id")).limit(20), hasher, epochs=1
    )
    assert len(capped_model.buckets) and np.array_equal(
        capped_model.weights, expected_model.weights
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, larger_sample_dir
):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_rows(larger_sample_dir, "labels")
    }
    rows = toxicity_scores(spark, larger_sample_dir).collect()
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )

    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.6 * (confusion_matrix[1, 0] + confusion_matrix[1, 1])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]


def test_detects_single_insult_at_end_of_long_text(spark):
    rng = random.Random(10)

    def make_filler(n_words: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n_words))

    # "zorblat" is an insult made up for the test.
    texts = [
        f"{make_filler(20)} {'Zorblat!' * (i % 4 == 0)} {make_filler(20)}"
        for i in range(200)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = train_toxicity(
        documents(spark, texts), table(spark, labels, TOXICITY_LABELS_SCHEMA)
    )
    long_text = make_filler(30_000)
    docs_df = with_conflicting_columns(
        documents(spark, [f"{long_text} zorblat", long_text, *EDGE_CASE_TEXTS])
    )

    rows = (
        score_toxicity(docs_df.withColumnRenamed("word", "score"), model)
        .sort("doc_id")
        .collect()
    )
    assert [row.predicted for row in rows] == [1] + [0] * (1 + len(EDGE_CASE_TEXTS))
    assert rows[2].score == rows[3].score == approx(1 / (1 + exp(-model.intercept)))


def test_learns_rare_insults_in_large_vocabulary(spark):
    rng = random.Random(11)
    # Random strings are synthetic placeholders for both insults and clean words.
    words = ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(1220)]
    common, rare, clean = (
        " ".join(group) for group in (words[20:], words[10:20], words[:10])
    )
    texts = [
        f"{text} {i}"
        for i, text in enumerate([common] * 30 + [rare] * 15 + [clean] * 45)
    ]
    labels_df = table(
        spark, [(i, int(i < 45)) for i in range(90)], TOXICITY_LABELS_SCHEMA
    )
    model = train_toxicity(documents(spark, texts), labels_df)

    toxic_row, empty_row = (
        score_toxicity(documents(spark, [rare, ""]), model).sort("doc_id").collect()
    )
    assert len(model.buckets) > 20_000
    assert toxic_row.predicted == 1 and toxic_row.score > empty_row.score


def test_learns_word_only_three_times_as_frequent_in_toxic_texts(spark):
    # "zorblat" is an insult made up for the test.
    texts = [f"{i} {'zorblat' * (i % 4 < (3 if i < 200 else 1))}" for i in range(400)]
    labels_df = table(
        spark, [(i, int(i < 200)) for i in range(400)], TOXICITY_LABELS_SCHEMA
    )
    model = train_toxicity(documents(spark, texts), labels_df)

    rows = (
        score_toxicity(documents(spark, ["zorblat", "other"]), model)
        .sort("doc_id")
        .collect()
    )
    assert rows[0].score > 0.6 and rows[1].score < 0.4


def test_toxicity_with_empty_or_single_class_labels(spark):
    docs_df = documents(spark, ["a", None])
    for labels, expected in (([], 0), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1)):
        model = train_toxicity(docs_df, table(spark, labels, TOXICITY_LABELS_SCHEMA))
        assert [row.predicted for row in score_toxicity(docs_df, model).collect()] == [
            expected
        ] * 2
    assert score_toxicity(documents(spark, []), model).collect() == []
