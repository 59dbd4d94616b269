"""A prefix tree index for Jaccard similarity search over ordered, weighted sets."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np

from shelfcast.llm.arrays import Columns, concat_batches

# Limits the probe batch size: number of probes times number of distinct elements in the tree.
_MAX_CELLS_PER_BATCH = 1 << 21


@dataclass
class OrderedSet:
    """A set of ``size`` shingles, with the matchable ones sorted by frequency and element."""

    label: int
    size: int
    frequencies: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


@dataclass
class _Node:
    """A node for the sets sharing a prefix that ends with ``edge``, of total weight ``depth``."""

    edge: list[int]
    depth: int
    longest_rest: int
    smallest_size: int
    ending: np.ndarray
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """An index in which sets with a common prefix share nodes, so its overlap is computed once."""

    def __init__(self, sets: Sequence[OrderedSet], percent: int):
        """Index one or more sets, storing each as the ranks of its elements in the global order."""
        self._percent = percent
        self._labels, self._sizes = _labels_and_sizes(sets)
        frequencies, elements, weights = concat_batches(
            (s.frequencies, s.elements, s.weights) for s in sets
        )
        self._elements, first_indices = np.unique(elements, return_index=True)
        order = np.argsort(frequencies[first_indices], kind="stable")
        self._ranks = np.argsort(order)
        self._weights = weights[first_indices[order]]
        paths = [self._ranks_of(s).tolist() for s in sets]
        self._root = self._grow(paths, np.array([s.weights.sum() for s in sets]))

    def links(self, probes: Sequence[OrderedSet]) -> Columns:
        """Return both labels, overlap and summed size for each similar probe/indexed set pair."""
        batch_size = max(_MAX_CELLS_PER_BATCH // len(self._weights), 1)
        batches = (
            probes[start : start + batch_size]
            for start in range(0, len(probes), batch_size)
        )
        matches = (links for batch in batches for links in self._descend(batch))
        return concat_batches([np.empty((4, 0), np.int64), *matches])

    def _ranks_of(self, ordered_set: OrderedSet) -> np.ndarray:
        """Return the ranks of a set's elements, skipping elements that are not in the index."""
        positions = np.searchsorted(self._elements, ordered_set.elements) % len(
            self._elements
        )
        return self._ranks[positions[self._elements[positions] == ordered_set.elements]]

    def _grow(self, paths: list[list[int]], total_weights: np.ndarray) -> _Node:
        roots: list[_Node] = []
        stack = [(roots, sorted(range(len(paths)), key=paths.__getitem__), 0, 0)]
        while stack:
            siblings, members, start, depth = stack.pop()
            first = paths[members[0]]
            last = paths[members[-1]]
            stop = len(first) if first is last else start
            while stop < len(first) and first[stop] == last[stop]:
                stop += 1
            edge = first[start:stop]
            terminals = [i for i in members if len(paths[i]) == stop]
            depth = depth + self._weights[edge].sum()
            max_suffix_weight = total_weights[members].max() - depth
            min_size = self._sizes[members].min()
            node = _Node(
                edge, depth, max_suffix_weight, min_size, np.array(terminals, int)
            )
            siblings.append(node)
            branches = groupby(members[len(terminals) :], lambda i: paths[i][stop])
            stack += [
                (node.children, list(branch), stop, depth) for _, branch in branches
            ]
        return roots[0]

    def _descend(self, probes: Sequence[OrderedSet]) -> Iterator[Columns]:
        """Traverse the tree with a batch of probes, tracking each probe's running overlap.

        A probe is pruned from a subtree once matching all remaining elements on both sides could
        not reach the similarity threshold. Subtrees with no active probes are skipped.
        """
        labels, sizes = _labels_and_sizes(probes)
        probe_weights = np.zeros((len(self._weights) + 1, len(probes)), np.int32)
        for column, ranks in enumerate(map(self._ranks_of, probes)):
            probe_weights[ranks, column] = self._weights[ranks]
        suffix_weights = np.cumsum(probe_weights[::-1], axis=0)[::-1]

        stack = [(self._root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while stack:
            node, active, overlap = stack.pop()
            overlap = (
                overlap + probe_weights[node.edge].sum(axis=0, dtype=np.int32)[active]
            )
            next_rank = node.edge[-1] + 1 if node.edge else 0
            max_overlap = overlap + np.minimum(
                suffix_weights[next_rank, active], node.longest_rest
            )
            min_union = sizes[active] + np.maximum(
                node.smallest_size - max_overlap, node.depth - overlap
            )
            is_candidate = 100 * max_overlap >= self._percent * min_union
            active, overlap = active[is_candidate], overlap[is_candidate]
            if not len(active):
                continue
            stack += [(child, active, overlap) for child in node.children]
            if len(node.ending):
                size_sums = self._sizes[node.ending, None] + sizes[active]
                set_idx, probe_idx = np.nonzero(
                    100 * overlap >= self._percent * (size_sums - overlap)
                )
                match_labels = self._labels[node.ending[set_idx]]
                yield labels[active[probe_idx]], match_labels, overlap[
                    probe_idx
                ], size_sums[set_idx, probe_idx]


def _labels_and_sizes(sets: Sequence[OrderedSet]) -> np.ndarray:
    return np.array([(s.label, s.size) for s in sets], np.int64).T
