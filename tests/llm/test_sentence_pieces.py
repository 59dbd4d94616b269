"""Tests for encoding and decoding, using the sentencepiece library as the reference."""

import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from shelfcast.llm.backtracking import BacktrackingSplitter
from shelfcast.llm.queries import piece_round_trip
from shelfcast.llm.sentence_pieces import (
    DEFAULT_MODEL_FILE,
    decode_ids,
    encode_texts,
    load_piece_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(model_file), add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def model(model_file):
    return load_piece_model(str(model_file))


def merged(text: str, scores: dict[str, float]) -> list[str]:
    parts = list(text)
    while merge_positions := [
        i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in scores
    ]:
        best = max(merge_positions, key=lambda i: (scores[parts[i] + parts[i + 1]], -i))
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return parts


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-4, 0), max_size=30
    ),
    st.text("ab", min_size=1, max_size=40),
)
def test_backtracking_matches_reference_bpe_for_any_vocabulary(multi_char_scores, text):
    scores = {"a": 0, "b": 0} | multi_char_scores
    assert BacktrackingSplitter(scores).split(text) == merged(text, scores)


def test_encoding_matches_sentencepiece_on_edge_case_and_random_texts(
    spark, library, model
):
    rng = random.Random(6)
    pieces = [*model.ids, *" \n\t▁\U0002070e" * 2000]
    texts = EDGE_CASE_TEXTS + [
        "<s> </s> <unk> <0x41>",
        "▁marked▁▁spaces ",
        "same",
        "same",
    ]
    texts += [" " * n + suffix for n in range(1, 50) for suffix in ("", "x")]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(1500)]
    docs_df = with_conflicting_columns(documents(spark, texts)).withColumnRenamed(
        "word", "ids"
    )

    rows = decode_ids(encode_texts(docs_df, model), model).orderBy("doc_id").collect()
    expected = [library.encode(text or "") for text in texts]
    assert [row.ids for row in rows] == expected
    assert [row.decoded for row in rows] == [library.decode(ids) for ids in expected]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, library, model):
    # The invalid UTF-8 is synthetic test data.
    docs_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert encode_texts(docs_df, model).select("ids").first().ids == library.encode(
        b"a\xffb"
    )


def test_decoding_matches_sentencepiece_on_arbitrary_ids(spark, library, model):
    rng = random.Random(7)
    ids = [*range(400), *[0, 1, 2, model.ids[" "]] * 20]
    sequences = [rng.choices(ids, k=rng.randrange(1, 8)) for _ in range(2000)]
    invalid_sequences = [None, [5, None], [-1], [32_000]]
    df = table(
        spark,
        list(enumerate([*sequences, [], *invalid_sequences])),
        "n int, ids array<int>",
    )

    decoded = [row.decoded for row in decode_ids(df, model).orderBy("n").collect()]
    assert decoded == [*map(library.decode, sequences), "", None, None, None, None]


def test_supports_omitting_bos_eos_and_empty_input(spark, model):
    encoded_df = encode_texts(documents(spark, [None, "a"]), model, begin_and_end=False)
    assert [row.ids for row in encoded_df.orderBy("doc_id").collect()] == [
        [],
        [model.ids[" a"]],
    ]
    assert decode_ids(encode_texts(documents(spark, []), model), model).collect() == []


def test_rejects_model_with_unsupported_normalization(model_file, tmp_path):
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="normalizes"):
        load_piece_model(str(tmp_path / "other.model"))


def test_query_hashes_match_sentencepiece_for_all_sample_documents(
    spark, sample_dir, library
):
    def build_expected_row(doc: dict) -> tuple:
        ids = library.encode(doc["text"])
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        text = library.decode(ids).encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (packed_ids, text)),
        )

    actual = sorted(map(tuple, piece_round_trip(spark, sample_dir).collect()))
    assert actual == sorted(
        map(build_expected_row, read_sample_rows(sample_dir, "documents"))
    )
