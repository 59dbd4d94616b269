"""One shard of a trigram model: an Elias-Fano trie stored in a file that tasks memory-map.

The layout follows Pibiri and Venturini (2017). A path consists of the previous word, the word
before that (``WILDCARD_ID`` for a bigram) and the predicted word. Each level stores its nodes' word
ids, with every run of siblings offset by the preceding value to keep the sequence increasing, and
pointers to the start of each parent's run. A child lookup is a successor search relative to its
context's run.

Probabilities are smoothed by interpolated absolute discounting (Ney, Essen and Kneser, 1994) and
quantised to one byte: a leaf stores its discounted probability, and a context its backoff weight.

A context containing a word without a dedicated id is identified by a ``key``, a hash of its words;
all other contexts have key 0. The shard stores a table of its keys, and a key's index in that table
replaces the two context ids.
"""

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from shelfcast.llm.arrays import find_run_starts
from shelfcast.llm.elias_fano import EliasFano, encode_elias_fano

ID_BITS = 21
WILDCARD_ID = 0
_ID_MASK = (1 << ID_BITS) - 1
_ID_SHIFTS = (2 * ID_BITS, ID_BITS, 0)
# Keyed contexts are numbered from this offset, above the contexts made of dedicated ids.
_KEYED_CONTEXT_OFFSET = 1 << 2 * ID_BITS - 1
# Codes cover probabilities from 1 down to 1e-14, with finest resolution near 1, in every shard.
_LOG10_RANGE = 14
_DEQUANTISATION_TABLE = 10.0 ** (-_LOG10_RANGE * (np.arange(256) / 255) ** 2)
# Sorted paths are looked up in batches of this size to keep the search in the CPU cache.
_PATH_BATCH_SIZE = 1 << 15


def encode_path(
    previous: np.ndarray, earlier: np.ndarray | int, word: np.ndarray
) -> np.ndarray:
    """Pack three word ids into one integer that sorts in trie order."""
    return previous << 2 * ID_BITS | earlier << ID_BITS | word


def decode_paths(paths: np.ndarray) -> list[np.ndarray]:
    """Unpack paths into their three word ids; the inverse of ``encode_path``."""
    return [paths >> shift & _ID_MASK for shift in _ID_SHIFTS]


def write_trie(
    uri: str,
    paths: np.ndarray,
    counts: np.ndarray,
    discount: float,
    keys: np.ndarray | int = 0,
    n_words: np.ndarray | int = 1,
) -> None:
    """Write a trie of distinct n-grams, which must include every n-gram of each context present.

    A path may aggregate ``n_words`` predicted words whose individual counts are stored elsewhere.
    The write is atomic and idempotent: a retried task writes the same bytes.
    """
    keys = np.broadcast_to(keys, len(paths))
    n_words = np.broadcast_to(n_words, len(paths))
    unique_keys = np.unique(keys[keys != 0]).astype(np.int64)
    paths = _to_local_paths(paths, keys, pd.Index(unique_keys))
    order = np.argsort(paths, kind="stable")
    paths, counts = paths[order], counts[order]
    context_starts = find_run_starts(paths >> ID_BITS)
    leaves_per_context = np.diff(context_starts, append=len(paths))
    totals = np.add.reduceat(counts, context_starts)
    sections = {
        "shares": _quantise(
            (counts - discount) / np.repeat(totals, leaves_per_context)
        ),
        "leftovers": _quantise(
            discount * np.add.reduceat(n_words[order], context_starts) / totals
        ),
        "totals": encode_elias_fano(np.append(0, np.cumsum(totals))),
        "keys": unique_keys.tobytes(),
    }
    nodes = paths
    for level in reversed(range(len(_ID_SHIFTS))):
        pointers = np.append(find_run_starts(nodes >> ID_BITS), len(nodes))
        words = (nodes & _ID_MASK) + 1
        last_words = words[pointers[1:] - 1]
        words += np.repeat(np.cumsum(last_words) - last_words, np.diff(pointers))
        sections[f"words{level}"] = encode_elias_fano(words)
        sections[f"pointers{level}"] = encode_elias_fano(pointers)
        nodes = nodes[pointers[:-1]] >> ID_BITS

    batch = pa.record_batch({name: [section] for name, section in sections.items()})
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write(batch)
    fs.move(temp_path, path)


class Trie:
    """A stored shard, memory-mapped on a mounted file system and otherwise read into memory."""

    def __init__(self, uri: str):
        fs, path = _resolve_filesystem(uri)
        is_local = isinstance(fs, LocalFileSystem)
        with pa.memory_map(path) if is_local else fs.open_input_file(path) as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        sections = {
            name: memoryview(batch[name].buffers()[2]) for name in batch.schema.names
        }
        self._shares = np.frombuffer(sections["shares"], np.uint8)
        self._leftovers = np.frombuffer(sections["leftovers"], np.uint8)
        self._totals = EliasFano(sections["totals"])
        self._keys = pd.Index(np.frombuffer(sections["keys"], np.int64))
        self._levels = [
            (
                EliasFano(sections[f"pointers{level}"]),
                EliasFano(sections[f"words{level}"]),
            )
            for level in range(len(_ID_SHIFTS))
        ]

    def interpolate(
        self,
        paths: np.ndarray,
        backoff_probs: np.ndarray,
        keys: np.ndarray | int = 0,
        discounted_counts: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each path's word probability, interpolated with the lower-order ``backoff_probs``.

        ``discounted_counts`` supplies the counts of n-grams that have no leaf of their own.
        """
        paths = _to_local_paths(paths, np.broadcast_to(keys, len(paths)), self._keys)
        probabilities = backoff_probs.copy()
        order = np.argsort(paths)
        for start in range(0, len(order), _PATH_BATCH_SIZE):
            rows = order[start : start + _PATH_BATCH_SIZE]
            *_, context, leaf = self._walk(paths[rows])
            backoff_weights = np.where(
                context < 0, 1.0, _DEQUANTISATION_TABLE[self._leftovers[context]]
            )
            discounted_probs = np.where(
                leaf < 0, 0.0, _DEQUANTISATION_TABLE[self._shares[leaf]]
            )
            if discounted_counts is not None:
                seen = np.flatnonzero(discounted_counts[rows] > 0)
                totals = self._totals[context[seen] + 1] - self._totals[context[seen]]
                codes = np.frombuffer(
                    _quantise(discounted_counts[rows[seen]] / totals), np.uint8
                )
                discounted_probs[seen] = _DEQUANTISATION_TABLE[codes]
            probabilities[rows] = (
                discounted_probs + backoff_weights * backoff_probs[rows]
            )
        return probabilities

    def _walk(self, paths: np.ndarray) -> list[np.ndarray]:
        """Return each sorted path's node per level, or -1. Shared prefixes are searched once."""
        nodes = [np.zeros(len(paths), np.int64)]
        for (pointers, words), shift in zip(self._levels, _ID_SHIFTS):
            prefix_starts = find_run_starts(paths >> shift)
            parents = nodes[-1][prefix_starts]
            word_ids = paths[prefix_starts] >> shift & _ID_MASK
            children = _find_children(pointers, words, parents, word_ids)
            nodes.append(np.repeat(children, np.diff(prefix_starts, append=len(paths))))
        return nodes


def _to_local_paths(
    paths: np.ndarray, keys: np.ndarray, key_index: pd.Index
) -> np.ndarray:
    """Assign keyed contexts shard-local ids starting at 1. Unknown keys get the unused id 0."""
    rows = np.flatnonzero(keys)
    local_paths = paths.copy()
    context_ids = _KEYED_CONTEXT_OFFSET + 1 + key_index.get_indexer(keys[rows])
    local_paths[rows] = context_ids << ID_BITS | paths[rows] & _ID_MASK
    return local_paths


def _find_children(
    pointers: EliasFano, words: EliasFano, parents: np.ndarray, word_ids: np.ndarray
) -> np.ndarray:
    children = np.full(len(parents), -1)
    rows = np.flatnonzero(parents >= 0)
    run_starts = find_run_starts(parents[rows])
    unique_parents = parents[rows[run_starts]]
    run_lengths = np.diff(run_starts, append=len(rows))
    begin = pointers[unique_parents]
    end = pointers[unique_parents + 1]
    base = np.where(begin > 0, words[np.maximum(begin - 1, 0)], 0)
    # Word ids are stored as id + 1, so that a run's first value differs from the preceding value.
    index, is_match = words.successor(np.repeat(base, run_lengths) + word_ids[rows] + 1)
    children[rows] = np.where(
        is_match & (index < np.repeat(end, run_lengths)), index, -1
    )
    return children


def _quantise(probabilities: np.ndarray) -> bytes:
    neg_log_probs = np.clip(-np.log10(probabilities, dtype=np.float32), 0, _LOG10_RANGE)
    return (
        np.rint(255 * np.sqrt(neg_log_probs / _LOG10_RANGE)).astype(np.uint8).tobytes()
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
