"""Tests for token alignment against a Python reference that runs both tokenizers on full texts."""

import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfcast.llm import token_alignment, tokenizer_pair
from shelfcast.llm.queries import aligned_tokens
from shelfcast.llm.token_alignment import (
    OUTPUTS,
    align_tokens,
    count_links,
    match_token_boundaries,
    with_link_support,
)
from shelfcast.llm.tokenizer_pair import load_tokenizer_pair
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    table,
    with_conflicting_columns,
)


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=tokenizer_path("piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def pair():
    return load_tokenizer_pair()


def reference_alignment(text: str | None) -> dict:
    tokenizer_a, tokenizer_b = libraries()
    a_ids, b_ids = tokenizer_a.encode(
        f" {text}", add_special_tokens=False
    ).ids, tokenizer_b.encode(text or "")
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, tokenizer_b.id_to_piece(b_ids))
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        a_ids, b_ids, b_bytes = [], [], []
    # A byte-level token has one character per byte.
    a_ends = accumulate(len(tokenizer_a.id_to_token(token_id)) for token_id in a_ids)
    b_ends = {end: count for count, end in enumerate(accumulate(map(len, b_bytes)), 1)}
    boundaries = [
        (count, b_ends[end]) for count, end in enumerate(a_ends, 1) if end in b_ends
    ]
    groups = [
        (a_ids[i:k], b_ids[j:m]) for (i, j), (k, m) in pairwise([(0, 0), *boundaries])
    ]
    return {
        "n_a": len(a_ids),
        "n_b": len(b_ids),
        "n_groups": len(boundaries),
        "a_ids": a_ids,
        "b_ids": b_ids,
        "a_cuts": [i for i, _ in boundaries],
        "b_cuts": [j for _, j in boundaries],
        "links": [a_ids[i - 1] << 32 | b_ids[j - 1] for i, j in boundaries],
        "groups": ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        ),
    }


def reference_link_support(
    links_by_text: list[list[int]],
) -> list[tuple[int, int, int]]:
    counts = Counter(link for links in links_by_text for link in links)
    max_counts = Counter()
    for link, count in counts.items():
        max_counts[link % 2**32] = max(max_counts[link % 2**32], count)
    best_links = {
        link for link, count in counts.items() if count == max_counts[link % 2**32]
    }
    return [
        (
            len(links),
            sum(link in best_links for link in links),
            sum(map(counts.get, links)),
        )
        for links in links_by_text
    ]


@pytest.mark.parametrize("cramped", [False, True])
def test_alignment_matches_reference_on_edge_case_and_random_texts(
    spark, pair, monkeypatch, cramped
):
    if cramped:
        monkeypatch.setattr(tokenizer_pair, "REMEMBERED_WORD_BYTES", 300)
        monkeypatch.setattr(token_alignment, "_SLICE_BYTES", 500)
        monkeypatch.setattr(token_alignment, "STRETCH_TOKENS", 3)
    rng = random.Random(13)
    pieces = [
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x85",
        "\u2003",
        "\u3000",
        "\u180e",
    ]
    pieces += ["\x1c", "the", "ing", "'s", "'", "12", ";", "à", "ß", "漢字", "😀", "\0"]
    pieces += ["<s>", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "a ",
        " a",
        "a▁b",
        "fine ▁",
        "<0x41> <unk> ⁇ \ufffd",
        "漢字" * 5000,
    ]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(1500)]
    rows = sorted(
        with_link_support(align_tokens(documents(spark, texts), pair)).collect()
    )

    expected = [reference_alignment(text) for text in texts]
    assert [{name: row[name] for name in OUTPUTS} for row in rows] == expected
    expected_support = reference_link_support(
        [alignment["links"] for alignment in expected]
    )
    assert [
        (row.n_links, row.n_best, row.count_sum) for row in rows
    ] == expected_support
    assert [row.text for row in rows if not row.n_a] == [None, "", "a▁b", "fine ▁"]


def test_query_matches_reference_for_all_sample_documents(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")
    alignments = [reference_alignment(doc["text"]) for doc in docs]
    expected = [
        (
            doc["doc_id"],
            alignment["n_a"],
            alignment["n_b"],
            alignment["n_groups"],
            *support,
        )
        + (
            alignment["groups"]
            and hashlib.sha256(alignment["groups"].encode()).hexdigest(),
        )
        for doc, alignment, support in zip(
            docs, alignments, reference_link_support([a["links"] for a in alignments])
        )
    ]
    assert sorted(aligned_tokens(spark, sample_dir).collect()) == sorted(expected)


def test_boundary_matching_handles_segments_of_different_lengths():
    a_ends = np.array([1, 3, 4, 6, 9])
    b_ends = np.array([2, 3, 4, 5, 7, 8, 9])
    matches = match_token_boundaries(a_ends, b_ends, np.array([0, 2, 2, 5]))
    assert [indices.tolist() for indices in matches] == [[1, 2, 4], [1, 2, 6]]


def test_tied_links_are_both_best_and_null_links_have_zero_support(spark):
    rows = [
        ([1 << 32 | 9, 2 << 32 | 9],),
        ([1 << 32 | 9, 2 << 32 | 9, 3 << 32 | 9],),
        (None,),
    ]
    aligned_df = table(spark, rows, "links array<bigint>")
    counts = sorted(count_links(aligned_df).collect())
    assert counts == [(1, 9, 2, True), (2, 9, 2, True), (3, 9, 1, False)]
    support_df = with_link_support(aligned_df).drop("links")
    assert sorted(support_df.collect()) == [(0, 0, 0), (2, 2, 4), (3, 2, 5)]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark, pair):
    docs_df = with_conflicting_columns(
        table(spark, [(None, "Hello")] * 2, "doc_id bigint, text string")
    )
    existing_columns = {name: lit("mine") for name in ("links", "n_best", "groups")}
    rows = with_link_support(
        align_tokens(docs_df.withColumns(existing_columns), pair, ["links"])
    ).collect()
    actual = [
        (row.links, row.n_best, row.count_sum, row.groups, row["a.b"]) for row in rows
    ]
    assert actual == [(reference_alignment("Hello")["links"], 1, 2, "mine", "a.b")] * 2


def test_empty_input_and_invalid_utf8_produce_no_tokens(spark, pair):
    assert with_link_support(align_tokens(documents(spark, []), pair)).collect() == []
    # The invalid UTF-8 is synthetic test data.
    invalid_df = spark.range(1).select(unhex(lit("61FF")).cast("string").alias("text"))
    (row,) = with_link_support(align_tokens(invalid_df, pair).drop("text")).collect()
    assert not any(row)


def test_rejects_unsupported_tokenizers_and_unknown_outputs(spark, pair):
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer_pair(tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="outputs"):
        align_tokens(documents(spark, []), pair, ["ids"])
