"""Tests for fill-in-the-middle (checked against string slicing) and its split-point skip lists."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from shelfcast.llm.fill_in_middle import UNITS, Sentinels, fill_in_middle, restore_texts
from shelfcast.llm.skip_list import SkipLists
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S+\s*|\s+",
    "character": r"(?s).",
}
OUTPUT_COLUMNS = ["n_units", "form", "prefix_chars", "middle_chars", "output"]


def reference_fill_in_middle(doc_id, text, unit="line", percent=100, seed=0):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    first_draw, second_draw, sample_draw, form_draw = (
        int(digest[8 * n : 8 * n + 8], 16) for n in range(4)
    )
    if not text or re.search("<[PSM]>", text) or sample_draw % 100 >= percent:
        return len(units), "plain", None, None, text
    start, stop = sorted(draw % (len(units) + 1) for draw in (first_draw, second_draw))
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:stop], units[stop:])
    )
    if form_draw % 100 < 50:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@pytest.mark.parametrize("unit", UNITS)
def test_output_matches_reference_and_round_trips(spark, unit):
    rng = random.Random(12)
    fragments = [
        "a",
        "é",
        "😀",
        " ",
        "\n",
        "\r\n",
        "\u2028",
        "<",
        "P",
        "S",
        "M",
        ">",
        "<M",
        "S>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "\n",
        "\n" * 9,
        "a <P>\nb",
        "<S>",
        "x\n<M>",
        "zeile 😀\n" * 100_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(600)]
    docs_df = documents(spark, texts)
    rows = restore_texts(
        fill_in_middle(docs_df, unit, percent=90, seed=7).drop("text")
    ).collect()

    assert len(rows) == len(texts) and {row.form for row in rows} == {
        "plain",
        "psm",
        "spm",
    }
    for row in rows:
        text = texts[row.doc_id]
        assert tuple(row[name] for name in OUTPUT_COLUMNS) == reference_fill_in_middle(
            row.doc_id, text, unit, 90, 7
        )
        assert row.restored == (text or "")


@given(st.lists(st.lists(st.integers(1, 9), max_size=80), max_size=5), st.randoms())
def test_skip_list_returns_exact_offset_for_any_rank(widths_per_text, rng):
    widths = np.array(sum(widths_per_text, []), np.int64)
    counts = np.array([*map(len, widths_per_text)], np.int64)
    skip_lists = SkipLists(widths, counts, seed=rng.randrange(100))
    random_ranks = np.array(
        [rng.randint(0, len(text_widths)) for text_widths in widths_per_text], np.int64
    )
    for ranks in (0 * counts, counts, random_ranks):
        expected = [
            sum(text_widths[:rank]) for text_widths, rank in zip(widths_per_text, ranks)
        ]
        assert skip_lists.points_before(ranks).tolist() == expected


def test_skip_list_levels_get_sparser_and_span_whole_text():
    levels = SkipLists(np.full(100_000, 3), np.array([100_000])).lanes
    assert 7 <= len(levels) <= 14 and len(levels[-1].units) == 2
    assert len(levels[2].units) == pytest.approx(100_000 / 16, rel=0.1)
    assert {(level.units[:-1].sum(), level.points.sum()) for level in levels} == {
        (100_000, 300_000)
    }


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, "a\nb\nc\n"), (-5, "a\nb\nc\n"), (-5, "a\nb\nc\n"), (None, None)]
    docs_df = with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))
    user_columns = {
        name: lit("mine") for name in (*OUTPUT_COLUMNS, "restored", "start")
    }
    actual = restore_texts(fill_in_middle(docs_df.withColumns(user_columns))).collect()

    assert len(actual) == len(rows)
    for row in actual:
        assert tuple(row[name] for name in OUTPUT_COLUMNS) == reference_fill_in_middle(
            row.doc_id, row.text
        )
        assert (row.restored, row.start, row["a.b"]) == (row.text or "", "mine", "a.b")


def test_replaces_invalid_utf8(spark):
    # The invalid byte sequence is synthetic.
    invalid_utf8 = unhex(lit("61800AE20A62")).cast("string")
    fim_df = fill_in_middle(
        documents(spark, [""] * 20).withColumn("text", invalid_utf8)
    ).drop("text")
    expected = b"a\x80\n\xe2\nb".decode(errors="replace")
    assert {row.restored for row in restore_texts(fim_df).collect()} == {expected}


def test_custom_sentinels_round_trip_and_overlapping_sentinels_raise(spark):
    sentinels = Sentinels("<|prefix|>", "<|suffix|>", "<|middle|>")
    fim_df = fill_in_middle(
        documents(spark, ["<P>\n<|\n|>"] * 20), spm_percent=0, sentinels=sentinels
    )
    rows = restore_texts(fim_df, sentinels).collect()
    assert {(row.output[:10], row.restored) for row in rows} == {
        ("<|prefix|>", "<P>\n<|\n|>")
    }
    for overlapping in (
        ("##", "<S>", "<M>"),
        ("<P>", "<P>", "<M>"),
        ("", "<S>", "<M>"),
    ):
        with pytest.raises(ValueError, match="overlapping"):
            Sentinels(*overlapping)


def test_handles_empty_input_unknown_forms_and_invalid_arguments(spark):
    assert restore_texts(fill_in_middle(documents(spark, []))).collect() == []
    invalid_df = table(
        spark, [("x", None), ("x", "msp"), (None, "psm")], "output string, form string"
    )
    assert [row.restored for row in restore_texts(invalid_df).collect()] == [None] * 3
    for name, value in {"unit": "page", "percent": 101}.items():
        with pytest.raises(ValueError, match=name):
            fill_in_middle(documents(spark, []), **{name: value})
