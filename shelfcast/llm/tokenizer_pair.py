"""Encode the same texts with a byte-level BPE tokenizer (A) and a SentencePiece model (B).

Both libraries always split where whitespace follows a non-whitespace character. Texts are therefore
pre-tokenized into words at those positions, and a task calls the libraries only for uncached words.
"""

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from shelfcast.llm.batches import slices_by_size, utf8_bytes
from shelfcast.llm.sentence_pieces import DEFAULT_MODEL_FILE, load_piece_model

DEFAULT_BYTE_FILE = "byte_bpe_50k.json"
REMEMBERED_WORD_BYTES = 6 << 20
_LIBRARY_CALL_BYTES = 1 << 16

# A byte-level vocabulary maps these bytes to the same code points, and the rest to U+0100 onward.
_SELF_SPELLED = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Unicode whitespace, plus the one character that older Unicode versions also treat as whitespace.
_WHITE_SPACE = (
    *filter(str.isspace, map(chr, range(0x3001))),
    "\N{MONGOLIAN VOWEL SEPARATOR}",
)


class TokenizedWords(NamedTuple):
    """Per-word token ids from both tokenizers, and the word offsets of each text."""

    a: pa.ListArray
    b: pa.ListArray
    text_bounds: np.ndarray


@dataclass(frozen=True)
class TokenizerPair:
    """Both serialized tokenizers, and the bytes that each of their token ids decodes to."""

    a_json: str
    b_proto: bytes
    a_bytes: pa.BinaryArray
    b_bytes: pa.BinaryArray


def load_tokenizer_pair(
    byte_path: str | None = None, piece_path: str | None = None
) -> TokenizerPair:
    """Load both tokenizer files, by default from ``$TOKENIZER_DIR``. Executors need neither file.

    Raises ``ValueError`` unless A is a plain byte-level BPE and ``load_piece_model`` accepts B.
    """
    a_file, b_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default)
        for path, default in (
            (byte_path, DEFAULT_BYTE_FILE),
            (piece_path, DEFAULT_MODEL_FILE),
        )
    )
    a_json = a_file.read_text("utf-8")
    b_proto = ModelProto.FromString(b_file.read_bytes())
    a_config = json.loads(a_json)
    required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if (
        a_config["normalizer"]
        or not required.items() <= (a_config["pre_tokenizer"] or {}).items()
    ):
        raise ValueError(f"{a_file} is not a plain byte-level tokenizer")
    # The leading space is added once per text, not once per word.
    b_proto.normalizer_spec.add_dummy_prefix = False
    token_bytes = (
        _byte_level_token_bytes(a_config["model"]["vocab"]),
        load_piece_model(b_file).surfaces,
    )
    return TokenizerPair(
        a_json, b_proto.SerializeToString(), *map(pa.array, token_bytes)
    )


class PairEncoder:
    """Encodes texts with both tokenizers, using a size-bounded cache of encoded words."""

    def __init__(self, pair: TokenizerPair):
        self.spellings = pair.a_bytes, pair.b_bytes
        self._a = Tokenizer.from_str(pair.a_json)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=pair.b_proto)
        self._a_sizes = pc.binary_length(pair.a_bytes).to_numpy()

        self._may_cut = np.zeros((256, 256), bool)
        self._may_cut[:, list(b" \t\n\r")] = True
        self._may_cut[[space.encode()[-1] for space in _WHITE_SPACE]] = False
        piece_bigrams = {
            bigram for piece in pair.b_bytes.to_pylist() for bigram in pairwise(piece)
        }
        self._may_cut[tuple(zip(*piece_bigrams))] = False
        self._known = self._encode_words(pa.array([" "], pa.large_string()))

    def encode(self, texts: pa.Array) -> TokenizedWords:
        """Encode each text with a leading space.

        A text has no words if it is empty or does not round-trip through both tokenizers.
        """
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        raw, offsets = utf8_bytes(prefixed)
        is_boundary = np.zeros(len(raw) + 1, bool)
        candidates = np.flatnonzero(raw <= ord(" "))
        is_boundary[candidates] = self._may_cut[raw[candidates - 1], raw[candidates]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, raw))
        )

        lookup, indices = self._look_up(words)
        bounds = np.searchsorted(word_offsets, offsets)
        lossy_words = np.flatnonzero(
            ~lookup["exact"].to_numpy(zero_copy_only=False)[indices]
        )
        sizes = np.diff(bounds)
        is_exact = np.diff(np.searchsorted(lossy_words, bounds)) == 0
        indices = indices[np.repeat(is_exact, sizes)]
        text_bounds = np.append(0, np.cumsum(sizes * is_exact))
        return TokenizedWords(
            lookup["a"].take(indices), lookup["b"].take(indices), text_bounds
        )

    def _look_up(self, words: pa.Array) -> tuple[pa.RecordBatch, np.ndarray]:
        """Encode and cache new words, then return a lookup table and each word's index in it."""
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays(
            [self._known["word"], words]
        ).dictionary_encode()
        offsets = utf8_bytes(dict_encoded.dictionary)[1]
        uncached = dict_encoded.dictionary[n_cached:]
        slices = slices_by_size(np.diff(offsets[n_cached:]), _LIBRARY_CALL_BYTES)
        lookup = pa.concat_batches(
            [self._known, *(self._encode_words(uncached[s]) for s in slices)]
        )
        # Frequent words tend to be cached early, so a full cache evicts all but its oldest half.
        is_full = offsets[-1] > REMEMBERED_WORD_BYTES
        n_retained = (
            np.searchsorted(offsets[1:], REMEMBERED_WORD_BYTES // 2)
            if is_full
            else len(lookup)
        )
        self._known = lookup[:n_retained]
        return lookup, dict_encoded.indices[n_cached:].to_numpy()

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        a_ids = np.array(
            self._a.encode(
                word_list, is_pretokenized=True, add_special_tokens=False
            ).ids
        )
        a_bounds = np.searchsorted(
            np.cumsum(self._a_sizes[a_ids]), utf8_bytes(words)[1], "right"
        )
        a = pa.ListArray.from_arrays(a_bounds.astype(np.int32), a_ids.astype(np.int32))
        b = pa.array(self._b.encode(word_list, num_threads=1), a.type)
        decoded_sides = (
            _decode_to_bytes(*side) for side in zip((a, b), self.spellings)
        )
        is_exact = pc.and_(
            *(pc.equal(decoded, words.cast(pa.binary())) for decoded in decoded_sides)
        )
        return pa.record_batch({"word": words, "a": a, "b": b, "exact": is_exact})


def _decode_to_bytes(
    token_ids: pa.ListArray, token_bytes: pa.BinaryArray
) -> pa.BinaryArray:
    tokens = pa.ListArray.from_arrays(
        token_ids.offsets, token_bytes.take(token_ids.values)
    )
    return pc.binary_join(tokens, b"")


def _byte_level_token_bytes(vocabulary: dict[str, int]) -> Sequence[bytes]:
    remapped_bytes = (byte for byte in range(256) if byte not in _SELF_SPELLED)
    code_point_to_byte = dict(enumerate(remapped_bytes, 0x100))
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(code_point_to_byte).encode("latin-1")
    return token_bytes
