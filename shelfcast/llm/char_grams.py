"""Hash the character n-grams of texts into sparse features for linear models."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfcast.llm.words import as_strings

_SPACE = np.uint32(ord(" "))
# An odd multiplier near 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hash character n-grams of the given ``orders`` into ``2 ** bits`` buckets.

    Each text is lowercased and padded with a space on both sides, and each run of non-letter ASCII
    characters is collapsed to a single space.
    """

    orders: tuple[int, ...]
    bits: int

    @property
    def buckets(self) -> int:
        """The number of buckets, also used as the sentinel for positions where no n-gram starts."""
        return 1 << self.bits

    def of(self, texts: pa.Array) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        """Return normalized text lengths (at least 1) and, per order, each position's bucket."""
        code_points, lengths = _normalize_code_points(texts)
        return lengths, self._hash(code_points, np.cumsum(lengths))

    def _hash(
        self, code_points: np.ndarray, end_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        padded = np.pad(code_points, (0, max(self.orders)))
        hashes = np.zeros(len(code_points), np.uint32)
        for order in range(1, max(self.orders) + 1):
            hashes ^= hashes >> 15
            hashes += padded[order - 1 : order - 1 + len(code_points)]
            hashes *= _HASH_MULTIPLIER
            if order in self.orders:
                buckets = (hashes >> (32 - self.bits)).astype(np.intp)
                buckets[np.maximum(end_offsets[:, None] - np.arange(1, order), 0)] = (
                    self.buckets
                )
                yield buckets


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    padded_texts = [f" {text.lower()} " for text in as_strings(texts)]
    lengths = np.fromiter(map(len, padded_texts), np.intp, len(padded_texts))
    starts = np.cumsum(lengths) - lengths
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<u4")
    is_word_char = (code_points > 127) | (code_points >= ord("a")) & (
        code_points <= ord("z")
    )
    keep_mask = is_word_char | np.roll(is_word_char, 1)
    keep_mask[starts] = True
    return np.where(is_word_char, code_points, _SPACE)[keep_mask], np.add.reduceat(
        keep_mask, starts, dtype=np.intp
    )
