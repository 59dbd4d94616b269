"""Encode and decode text with a SentencePiece BPE model, matching the library's ids exactly."""

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shelfcast.llm.backtracking import BacktrackingSplitter
from shelfcast.llm.batches import repartition_if_small, make_text_udf
from shelfcast.llm.words import as_strings

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
_SLICE_BYTES = 1 << 20
_SEGMENT_CACHE_SIZE = 1 << 18
_MAX_CACHED_SEGMENT_LENGTH = 48
# Maps Python's surrogate escapes for invalid UTF-8 bytes to one U+FFFD each.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary. ``ids`` and ``scores`` are keyed by text piece, using plain spaces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int
    leading_space: bool


def load_piece_model(path: str | None = None) -> PieceModel:
    """Read a model file, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.

    Executors get the vocabulary with their tasks and need no such file. Raises ``ValueError``
    unless the model merges pairs, falls back on bytes and leaves its input unnormalized.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    proto = ModelProto.FromString(file.read_bytes())
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for index, entry in enumerate(proto.pieces):
        if entry.type == entry.NORMAL:
            piece = entry.piece.replace(_SPACE_MARK, " ")
            ids[piece], scores[piece] = index, entry.score
            surfaces.append(piece.encode())
        elif entry.type == entry.BYTE:
            byte = int(entry.piece.strip("<>"), 16)
            byte_ids[byte] = index
            surfaces.append(bytes([byte]))
        elif entry.type in (entry.CONTROL, entry.UNKNOWN):
            surfaces.append(
                b"" if entry.type == entry.CONTROL else trainer.unk_surface.encode()
            )
        else:
            raise ValueError(f"{file} has user-defined or unused pieces")
    if trainer.model_type != TrainerSpec.BPE or len(byte_ids) != 256:
        raise ValueError(f"{file} is not a merge-type model with byte fallback")
    if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces:
        raise ValueError(f"{file} normalizes its input")
    if trainer.treat_whitespace_as_suffix or not ids.keys() >= set(" ".join(ids)):
        raise ValueError(
            f"{file} marks word ends, or lacks a piece for one of its characters"
        )
    ids_by_byte = [byte_ids[byte] for byte in range(256)]
    return PieceModel(
        ids,
        scores,
        ids_by_byte,
        surfaces,
        trainer.bos_id,
        trainer.eos_id,
        normalizer.add_dummy_prefix,
    )


def encode_texts(
    docs: DataFrame, model: PieceModel, begin_and_end: bool = True
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, without a shuffle.

    Null is treated as empty text, which yields no ids other than BOS and EOS. Control tokens that
    appear in the input are encoded as ordinary text. Each row is encoded independently, including
    duplicates.
    """
    encode = make_text_udf(
        lambda: _Encoder(model, begin_and_end).encode, "array<int>", _SLICE_BYTES
    )
    return repartition_if_small(docs).withColumn("ids", encode("text"))


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``.

    Control ids produce no output, and each invalid UTF-8 byte becomes U+FFFD. The result is null
    if the list is null or contains a null or out-of-range id.
    """
    decoder = _Decoder(model)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return decoder.decode(id_lists)

    return df.withColumn("decoded", decode("ids"))


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Apply ``encode_texts`` then ``decode_ids``, using one Python worker per task instead of two.

    Also adds ``ids_sha256``, a checksum of the ids as little-endian unsigned 32-bit integers.
    """
    output_cols = ["ids", "decoded", "ids_sha256"]

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        encoder = _Encoder(model, begin_and_end=True)
        decoder = _Decoder(model)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            id_lists = encoder.encode(texts)
            uint32_ids = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
            checksums = [hashlib.sha256(ids).hexdigest() for ids in uint32_ids]
            return pa.StructArray.from_arrays(
                [id_lists, decoder.decode(id_lists), checksums], output_cols
            )

        return encode_and_decode

    return_type = "ids array<int>, decoded string, ids_sha256 string"
    result = make_text_udf(make_batch_fn, return_type, _SLICE_BYTES)("text")
    return repartition_if_small(docs).withColumns(
        {name: result[name] for name in output_cols}
    )


class _Decoder:
    """Concatenates piece bytes and strips the leading space added during encoding."""

    def __init__(self, model: PieceModel):
        self._surfaces = np.array(model.surfaces, object)
        self._is_control = np.array([not surface for surface in model.surfaces])
        self._loses_space = np.zeros(len(model.surfaces), bool)
        space_prefixed_ids = [
            index for piece, index in model.ids.items() if piece[0] == " "
        ]
        self._loses_space[space_prefixed_ids] = model.leading_space

    def decode(self, id_lists: pa.Array) -> pa.Array:
        return pa.array([self._text(ids.values) for ids in id_lists], pa.string())

    def _text(self, id_array: pa.Array | None) -> str | None:
        if id_array is None or id_array.null_count:
            return None
        ids = id_array.to_numpy()
        if ids.min(initial=0) < 0 or ids.max(initial=0) >= len(self._surfaces):
            return None
        is_control = self._is_control[ids]
        runs = np.split(self._surfaces[ids], np.flatnonzero(is_control))
        text = "".join(_decode_utf8(b"".join(run.tolist())) for run in runs)
        return (
            text[1:] if text and self._loses_space[ids[is_control.argmin()]] else text
        )


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


class _Encoder:
    """Splits text at boundaries no piece can span, and encodes each distinct segment once."""

    def __init__(self, model: PieceModel, begin_and_end: bool):
        self._model = model
        self._frame = [model.begin_id, model.end_id] if begin_and_end else []
        self._splitter = BacktrackingSplitter(model.scores)
        self._alphabet = {piece for piece in model.ids if len(piece) == 1}
        self._remembered = lru_cache(_SEGMENT_CACHE_SIZE)(self._segment_ids)
        byte_pairs = {pair for piece in model.ids for pair in pairwise(piece.encode())}
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[tuple(zip(*byte_pairs))] = False
        # Never split before a UTF-8 continuation byte.
        self._may_cut[:, 0x80:0xC0] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        segments, segment_offsets = self._segments(texts)
        dict_encoded = segments.dictionary_encode()
        distinct_encodings = [
            (
                self._remembered(text)
                if len(text) <= _MAX_CACHED_SEGMENT_LENGTH
                else self._segment_ids(text)
            )
            for text in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids_by_segment = pa.array(distinct_encodings, pa.binary()).take(
            dict_encoded.indices
        )
        ids_by_text = pc.binary_join(
            pa.ListArray.from_arrays(segment_offsets, ids_by_segment), b""
        )
        bos, eos = self._frame[:1], self._frame[1:]
        sequences = (
            _pack_ids(bos) + ids + _pack_ids(eos) for ids in ids_by_text.to_pylist()
        )
        return pa.array(
            [np.frombuffer(ids, np.int32) for ids in sequences], pa.list_(pa.int32())
        )

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        prefix = " " if self._model.leading_space else ""
        utf8_texts = [
            (t and prefix + t.replace(_SPACE_MARK, " ")).encode()
            for t in as_strings(texts)
        ]
        text_starts = np.cumsum([0, *map(len, utf8_texts)])
        raw = np.frombuffer(b"".join(utf8_texts), np.uint8)
        is_boundary = np.zeros(len(raw) + 1, bool)
        is_boundary[1:-1] = self._may_cut[raw[:-1], raw[1:]]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(raw)
        segments = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
        return segments, np.searchsorted(boundaries, text_starts).astype(np.int32)

    def _segment_ids(self, segment: str) -> bytes:
        if self._alphabet.issuperset(segment):
            return _pack_ids(
                [self._model.ids[piece] for piece in self._splitter.split(segment)]
            )
        return b"".join(
            (
                self._segment_ids("".join(run))
                if in_vocab
                else _pack_ids(
                    [self._model.byte_ids[byte] for byte in "".join(run).encode()]
                )
            )
            for in_vocab, run in groupby(segment, self._alphabet.__contains__)
        )


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"{len(ids)}i", *ids)
