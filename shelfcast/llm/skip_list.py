"""Vectorized indexable skip lists (Pugh, 1990) over the units of a batch of texts.

Each text has a list with one node per unit and an end sentinel. Every link stores the number of
units and code points it skips. A node is promoted to the next level with probability 1/4, so a
search takes about four steps per level, and a text of n units has about log4(n) levels.
"""

from typing import NamedTuple

import numpy as np

PROMOTION_PROBABILITY = 0.25
# Link width of an end sentinel, large enough that no search can advance past it.
_INFINITE_WIDTH = np.iinfo(np.int64).max


class SkipListLevel(NamedTuple):
    """Each node's forward link width in units and code points, and its index in the level below."""

    units: np.ndarray
    points: np.ndarray
    down: np.ndarray


class SkipLists:
    """One skip list per text, given its ``unit_counts`` and all unit ``widths`` in code points."""

    def __init__(self, widths: np.ndarray, unit_counts: np.ndarray, seed: int = 0):
        ends = np.cumsum(unit_counts)
        units = np.insert(np.ones(len(widths), np.int64), ends, _INFINITE_WIDTH)
        self.lanes = [
            SkipListLevel(units, np.insert(widths, ends, 0), np.arange(len(units)))
        ]
        # Always promote heads and end sentinels, so that no link crosses a text boundary.
        self._heads = ends - unit_counts + np.arange(len(unit_counts))
        is_boundary = units == _INFINITE_WIDTH
        is_boundary[self._heads] = True
        rng = np.random.default_rng(seed)
        while not is_boundary.all():
            promoted = np.flatnonzero(
                is_boundary | (rng.random(len(is_boundary)) < PROMOTION_PROBABILITY)
            )
            units, code_points, _ = self.lanes[-1]
            link_widths = np.add.reduceat(units, promoted), np.add.reduceat(
                code_points, promoted
            )
            self.lanes.append(SkipListLevel(*link_widths, promoted))
            is_boundary = is_boundary[promoted]
            self._heads = np.searchsorted(promoted, self._heads)

    def points_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the number of code points in the first ``ranks`` units of each text."""
        nodes = self._heads.copy()
        units_left = ranks.copy()
        code_points = np.zeros(len(ranks), np.int64)
        for level in reversed(self.lanes):
            active = np.arange(len(nodes))
            while len(
                active := active[level.units[nodes[active]] <= units_left[active]]
            ):
                units_left[active] -= level.units[nodes[active]]
                code_points[active] += level.points[nodes[active]]
                nodes[active] += 1
            nodes = level.down[nodes]
        return code_points
