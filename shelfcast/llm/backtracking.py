"""Byte-pair encoding (BPE) using longest matches and backtracking instead of a merge queue.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
compatible, meaning that re-encoding its characters yields the same two pieces. Each prefix therefore
has a unique valid sequence, and a position where the search has failed never needs to be retried.
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 17


class BacktrackingSplitter:
    """Tokenize text into pieces from ``scores``, matching BPE (highest score, then leftmost).

    Every input character must itself be a piece in the vocabulary.
    """

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        # On reversed text, the automaton finds the pieces starting at each position, longest first.
        self._automaton = ahocorasick.Automaton()
        self._shorter = {}
        for piece in scores:
            self._automaton.add_word(piece[::-1], piece)
            prefix = piece[:-1]
            while prefix and prefix not in scores:
                prefix = prefix[:-1]
            self._shorter[piece] = prefix
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging)

    def split(self, text: str) -> list[str]:
        """Split a non-empty text into pieces in linear time."""
        is_compatible = self._compatible
        next_prefix = self._shorter
        last_index = len(text) - 1
        longest_match = {}
        for reverse_index, piece in self._automaton.iter(text[::-1]):
            if reverse_index not in longest_match:
                longest_match[reverse_index] = piece
        failed_bitmap = bytearray(len(text) // 8 + 1)
        stack = [""]
        start = 0
        piece = longest_match[last_index]
        while True:
            end = start + len(piece)
            if not failed_bitmap[end >> 3] >> (end & 7) & 1 and is_compatible(
                stack[-1], piece
            ):
                stack.append(piece)
                if end > last_index:
                    return stack[1:]
                start = end
                piece = longest_match[last_index - end]
                continue
            while not next_prefix[piece]:
                failed_bitmap[start >> 3] |= 1 << (start & 7)
                piece = stack.pop()
                start -= len(piece)
            piece = next_prefix[piece]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether encoding ``left + right`` yields the same pieces. ``left`` may be empty."""
        pieces = list(left + right)
        get_score = self._scores.get
        while len(pieces) > 1:
            scores = [get_score(a + b, -inf) for a, b in pairwise(pieces)]
            best_score = max(scores)
            if best_score == -inf:
                break
            merge_index = scores.index(best_score)
            pieces[merge_index] += pieces.pop(merge_index + 1)
        return pieces == ([left, right] if left else [right])
