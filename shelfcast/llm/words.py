"""Word tokenization and hashing. Text is split on ASCII whitespace and only A to Z are lowercased.

These rules are independent of locale and Unicode version, so Spark and NumPy give the same results.
"""

import string

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    translate,
    when,
)

from shelfcast.llm.arrays import hash_int64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LONG_WORD_BYTES = 32


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, using the much faster ``lower`` when the text is pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty, and invalid UTF-8 becomes U+FFFD."""
    return [text.decode(errors="replace") for text in _as_bytes(texts)]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all lowercased words in order, and each text's word count."""
    encoded = _as_bytes(texts)
    buffer = b" ".join([b"", *encoded, b" " * 8]).lower()
    byte_values = np.frombuffer(buffer, np.uint8)
    is_space = (byte_values == 0x20) | (byte_values >= 0x09) & (byte_values <= 0x0D)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return _hash_words(buffer, starts, lengths), np.diff(
        np.searchsorted(starts, text_starts)
    )


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def _hash_words(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words in vectorized 8-byte steps; the few long words are hashed individually."""
    int64_view = np.ndarray(len(buffer) - 7, "<i8", buffer, strides=1)
    hashes = hash_int64(lengths)
    pending = slice(None)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        excess_bits = 8 * np.maximum(offset + 8 - lengths[pending], 0)
        chunk = int64_view[starts[pending] + offset] << excess_bits
        hashes[pending] = hash_int64(hashes[pending] ^ chunk)
        pending = np.flatnonzero(lengths > offset + 8)
    spans = zip(starts[pending].tolist(), lengths[pending].tolist())
    long_word_hashes = [
        xxhash.xxh3_64_intdigest(buffer[start : start + size]) for start, size in spans
    ]
    hashes[pending] = np.array(long_word_hashes, np.uint64).view(np.int64)
    return hashes
