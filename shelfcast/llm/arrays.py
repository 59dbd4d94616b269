"""NumPy helpers for the work inside one task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Columns = Sequence[np.ndarray]

# The multipliers of the SplitMix64 finalizer.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def hash_int64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers."""
    mixed = values.view(np.uint64) + _SECOND
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where each run of rows with equal ``keys`` starts."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def sum_by_key(*columns: np.ndarray) -> list[np.ndarray]:
    """Sort by all columns but the last, and sum the last over rows that are equal in them."""
    order = np.lexsort(columns[-2::-1])
    *keys, values = (column[order] for column in columns)
    starts = find_run_starts(*keys)
    return [*(key[starts] for key in keys), np.add.reduceat(values, starts)]


def concat_batches(parts: Iterable[Columns]) -> list[np.ndarray]:
    """All rows of one or more parts."""
    return [np.concatenate(column) for column in zip(*parts)]


def blocks(parts: Iterable[Columns], rows: int) -> Iterator[list[np.ndarray]]:
    """Join consecutive parts until each block but the last has at least ``rows`` rows."""
    waiting, size = [], 0
    for part in filter(lambda part: len(part[0]), parts):
        waiting.append(part)
        size += len(part[0])
        if size >= rows:
            block = concat_batches(waiting)
            waiting = []
            size = 0
            yield block
    if size:
        yield concat_batches(waiting)


def streaming_sum_by_key(parts: Iterable[Columns], rows: int) -> list[np.ndarray]:
    """``sum_by_key`` of all parts, holding only the sums so far and about ``rows`` more rows."""
    so_far = []
    for block in blocks(parts, rows):
        so_far = [sum_by_key(*concat_batches([*so_far, block]))]
    return so_far[0]
