"""Elias-Fano encoding of sorted integers, with vectorized search on the encoded data.

The low bits of each value are stored verbatim. The high part ``h`` is unary-coded: the ``i``-th
value sets bit ``h + i + 1`` of a bit vector, so zeros separate runs of equal high parts.
"""

import numpy as np

# The header holds three int64 fields: value count, maximum value and low-bit width.
_HEADER_BYTES = 24
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# Entry ``8 * byte + k`` is the position of the k-th set bit in that byte.
_SELECT_IN_BYTE = np.argsort(1 - _BYTE_TO_BITS, axis=1, kind="stable").ravel()


def encode_elias_fano(values: np.ndarray) -> bytes:
    """Encode one or more sorted non-negative integers in about ``2 + log2(mean gap)`` bits each."""
    values = np.ascontiguousarray(values, "<i8")
    count, max_value = len(values), int(values[-1])
    low_width = min(max((max_value // count).bit_length() - 1, 0), 56)
    unary = np.zeros((max_value >> low_width) + count + 2, bool)
    unary[(values >> low_width) + np.arange(1, count + 1)] = True
    value_bytes = values.view(np.uint8).reshape(count, 8)
    low_bits = np.unpackbits(value_bytes, axis=1, count=low_width, bitorder="little")
    packed = (np.packbits(bits, bitorder="little") for bits in (unary, low_bits))
    return b"".join([np.array([count, max_value, low_width], "<i8"), *packed, bytes(8)])


class EliasFano:
    """A view of encoded values. Builds select indexes over the unary part without decoding it."""

    def __init__(self, encoded: bytes | memoryview):
        self.count, self.largest, self._width = np.frombuffer(
            encoded, "<i8", 3
        ).tolist()
        unary_bytes = ((self.largest >> self._width) + self.count + 2 + 7) // 8
        unary = np.frombuffer(encoded, np.uint8, unary_bytes, _HEADER_BYTES)
        self._ones = _SelectIndex(unary)
        self._zeros = _SelectIndex(~unary)
        low_offset = _HEADER_BYTES + unary_bytes
        self._eight_from = np.ndarray(
            len(encoded) - low_offset - 7, "<i8", encoded, low_offset, strides=1
        )

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return (self._ones.place(index) - index - 1) << self._width | self._low(index)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        clamped = np.minimum(targets, self.largest)
        high = clamped >> self._width
        low = clamped & ((1 << self._width) - 1)
        index = self._zeros.place(high) - high
        end = self._zeros.place(high + 1) - high - 1
        # Binary search among values with the same high part, batching searches of equal depth.
        depths = np.frexp(end - index)[1]
        for depth in np.flatnonzero(np.bincount(depths)[1:]) + 1:
            rows = np.flatnonzero(depths == depth)
            left = index[rows] - 1
            right = end[rows] - 1
            target_low = low[rows]
            for step in 1 << np.arange(depth)[::-1]:
                probe = np.minimum(left + step, right)
                left += (probe - left) * (self._low(probe) < target_low)
            index[rows] = left + 1
        is_match = (index < end) & (self._low(index) == low) & (targets == clamped)
        return np.where(targets == clamped, index, self.count), is_match

    def _low(self, index: np.ndarray) -> np.ndarray:
        bit_offset = index * self._width
        return self._eight_from[bit_offset >> 3] >> (bit_offset & 7) & (
            (1 << self._width) - 1
        )


class _SelectIndex:
    """An index for select queries: the position of the k-th set bit (0-based) in a bit vector."""

    def __init__(self, packed_bits: np.ndarray):
        self._octets = packed_bits
        popcounts = np.bitwise_count(packed_bits)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def place(self, k: np.ndarray) -> np.ndarray:
        byte_index = np.searchsorted(self._ones_before, k, "right") - 1
        lookup_index = (
            8 * self._octets[byte_index].astype(np.int64)
            + k
            - self._ones_before[byte_index]
        )
        return 8 * byte_index + _SELECT_IN_BYTE[lookup_index]
