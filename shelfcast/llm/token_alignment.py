"""Align two tokenizations of the same texts, to transfer labels or logits between them.

A and B tokens that end at the same byte offset form a link, and links split a text into groups of
tokens that decode to the same bytes. A vectorized two-pointer merge aligns a whole batch at once.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, shiftright, try_validate_utf8

from shelfcast.llm.batches import repartition_if_small, make_text_udf, utf8_bytes
from shelfcast.llm.tokenizer_pair import PairEncoder, TokenizerPair
from shelfcast.session import materialize_to_parquet

OUTPUTS = {
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "a_cuts": "array<int>",
    "b_cuts": "array<int>",
    "links": "array<bigint>",
    "groups": "string",
}
# Maximum A tokens per merge segment. Long texts are split so that they do not stall the batch.
STRETCH_TOKENS = 256

_SLICE_BYTES = 2 << 20
_ID_BITS = 32
# Separator after an id in ``groups``: within a side, after A's side, after a group, and at the end.
_SEPARATORS = (",", "|", ";", "")
# A link takes two bytes on disk but sixteen in memory, so small row groups bound reader memory.
_SMALL_ROW_GROUPS = {"parquet.block.size": 8 << 20}


def align_tokens(
    docs: DataFrame, pair: TokenizerPair, outputs: Sequence[str] = tuple(OUTPUTS)
) -> DataFrame:
    """Add the requested ``outputs`` for each full ``text`` with a leading space, without a shuffle.

    ``a_ids`` and ``b_ids`` are the token ids, ``a_cuts`` and ``b_cuts`` the exclusive end index of
    each group, and ``n_a, n_b, n_groups`` the token and group counts. ``links`` holds
    ``a_id << 32 | b_id`` for each group's last tokens. ``groups`` serializes all ids as
    ``a1,a2|b1;a3|b2,b3``.

    Special token strings are encoded as ordinary text. A text has no tokens if it is null, empty or
    invalid UTF-8, or if either encoding fails to round-trip, as B does for U+2581. Rows are aligned
    independently, including duplicates, and existing columns with the output names are overwritten.
    """
    if not outputs or not set(outputs) <= OUTPUTS.keys():
        raise ValueError(f"outputs must be among {', '.join(OUTPUTS)}, not {outputs!r}")
    names = [name for name in OUTPUTS if name in outputs]
    # A broadcast pickles classes by reference, so it may hold only plain values.
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast({"pair": vars(pair)})

    def make_aligner() -> Callable[[pa.Array], pa.Array]:
        # Workers reuse the broadcast across tasks, which preserves the encoder's word cache.
        if "encoder" not in tokenizers_bc.value:
            tokenizers_bc.value["encoder"] = PairEncoder(
                TokenizerPair(**tokenizers_bc.value["pair"])
            )
        encoder = tokenizers_bc.value["encoder"]
        id_strings = _written_ids(max(map(len, encoder.spellings)))

        def align(texts: pa.Array) -> pa.Array:
            batch = _AlignedBatch(texts, encoder, id_strings)
            return pa.StructArray.from_arrays(
                [batch.output(name) for name in names], names
            )

        return align

    return_type = ", ".join(f"{name} {OUTPUTS[name]}" for name in names)
    aligned = make_text_udf(make_aligner, return_type, _SLICE_BYTES)(
        try_validate_utf8("text")
    )
    return repartition_if_small(docs).withColumns(
        {name: aligned[name] for name in names}
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Count each token pair in ``links``, returning ``a_id, b_id, count, is_best``.

    ``is_best`` marks the pairs with the highest count for their B id. One of two linked tokens is
    always a suffix of the other, so the result has at most two rows per byte in the
    vocabularies.
    """
    link, count = col("link"), col("count")
    counts = aligned.select(explode("links").alias("link")).groupBy(link).count()
    a_id = shiftright(link, _ID_BITS)
    b_id = link % (1 << _ID_BITS)
    pairs = counts.select(
        a_id.cast("int").alias("a_id"), b_id.cast("int").alias("b_id"), count
    )
    return pairs.withColumn(
        "is_best", count == F.max(count).over(Window.partitionBy("b_id"))
    )


def with_link_support(aligned: DataFrame) -> DataFrame:
    """Add corpus-wide support statistics for each row's ``links``: ``n_links, n_best, count_sum``.

    ``n_best`` counts the links whose pair is ``is_best``, ties included, and ``count_sum`` sums the
    pair counts of all links; null links give zeros. The input is materialized eagerly, so that no
    text is encoded twice. Only per-task partial counts of the pairs are shuffled.
    """
    materialized = materialize_to_parquet(aligned, "aligned", _SMALL_ROW_GROUPS)
    link_counts_bc = aligned.sparkSession.sparkContext.broadcast(
        count_links(materialized).toArrow()
    )

    @arrow_udf("n_links bigint, n_best bigint, count_sum bigint")
    def compute_support(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        a_id, b_id, count, is_best = (
            column.to_numpy() for column in link_counts_bc.value.columns
        )
        pairs = pa.array(_pack_id_pairs(a_id, b_id))
        for links in batches:
            sizes = links.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            indices, offsets = pc.index_in(
                links.flatten(), pairs
            ).to_numpy(), _sizes_to_offsets(sizes)
            sums = [
                np.diff(_sizes_to_offsets(values[indices])[offsets])
                for values in (is_best, count)
            ]
            yield pa.StructArray.from_arrays(
                [sizes, *sums], ["n_links", "n_best", "count_sum"]
            )

    support = compute_support("links")
    return materialized.withColumns(
        {name: support[name] for name in compute_support.returnType.names}
    )


def match_token_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all A and B tokens that end at the same byte offset, in order.

    ``a_ends`` and ``b_ends`` are the tokens' end offsets in the concatenated texts, and
    ``text_bounds`` the A token indices of the text boundaries. In each step, every active segment
    compares its two current tokens, records a match if their end offsets are equal, and advances
    past whichever ends first. Finished segments are dropped from the state.
    """
    bounds = np.union1d(text_bounds, np.arange(0, len(a_ends), STRETCH_TOKENS))
    start_offsets = np.where(bounds[:-1] > 0, a_ends[bounds[:-1] - 1], 0)
    state = np.stack(
        [bounds[:-1], np.searchsorted(b_ends, start_offsets, "right"), bounds[1:]]
    )
    b_matches = np.full(len(a_ends), -1, np.int32)
    while (state := state.compress(state[0] < state[2], axis=1)).size:
        a, b, _ = state
        end_diff = a_ends[a] - b_ends[b]
        b_matches[a] = np.where(end_diff == 0, b, -1)
        a += end_diff <= 0
        b += end_diff >= 0
    a_matches = np.flatnonzero(b_matches >= 0)
    return a_matches, b_matches[a_matches]


class _TokenizedBatch:
    """One tokenizer's token ids, text boundaries and token end offsets for a batch."""

    def __init__(
        self, words: pa.ListArray, text_bounds: np.ndarray, token_bytes: pa.BinaryArray
    ):
        self.ids = words.values.to_numpy()
        self.text_bounds = words.offsets.to_numpy()[text_bounds]
        self.ends = np.cumsum(
            pc.binary_length(token_bytes).take(words.values), dtype=np.int32
        )


class _AlignedBatch:
    """Aligns both tokenizations of a batch of texts and computes the output columns."""

    def __init__(self, texts: pa.Array, encoder: PairEncoder, id_strings: pa.Array):
        words, (a_bytes, b_bytes) = encoder.encode(texts), encoder.spellings
        a = _TokenizedBatch(words.a, words.text_bounds, a_bytes)
        b = _TokenizedBatch(words.b, words.text_bounds, b_bytes)
        self._a_last, self._b_last = match_token_boundaries(
            a.ends, b.ends, a.text_bounds
        )
        self._group_bounds = np.searchsorted(self._a_last, a.text_bounds)
        self._a = a
        self._b = b
        self._written_ids = id_strings

    def output(self, name: str) -> pa.Array | np.ndarray:
        a, b = self._a, self._b
        side, last_indices = (
            (b, self._b_last) if "b" in name.split("_") else (a, self._a_last)
        )
        match name:
            case "n_a" | "n_b":
                return np.diff(side.text_bounds).astype(np.int64)
            case "n_groups":
                return np.diff(self._group_bounds)
            case "a_ids" | "b_ids":
                return pa.ListArray.from_arrays(side.text_bounds, side.ids)
            case "a_cuts" | "b_cuts":
                text_starts = np.repeat(
                    side.text_bounds[:-1], np.diff(self._group_bounds)
                )
                return self._by_text((last_indices + 1 - text_starts).astype(np.int32))
            case "links":
                return self._by_text(
                    _pack_id_pairs(a.ids[self._a_last], b.ids[self._b_last])
                )
        return self._written_groups()

    def _by_text(self, group_values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            self._group_bounds.astype(np.int32), group_values
        )

    def _written_groups(self) -> pa.Array:
        a_codes, b_codes = (side.ids * len(_SEPARATORS) for side in (self._a, self._b))
        a_codes[self._a_last] += _SEPARATORS.index("|")
        b_codes[self._b_last] += _SEPARATORS.index(";")
        b_codes[np.unique(self._b.text_bounds)[1:] - 1] += 1
        sizes = np.diff(
            np.column_stack([self._a_last, self._b_last]), axis=0, prepend=-1
        )
        is_b = np.repeat(np.tile([False, True], len(sizes)), sizes.ravel())
        codes = np.empty(len(is_b), np.int32)
        codes[np.flatnonzero(~is_b)], codes[np.flatnonzero(is_b)] = a_codes, b_codes
        data, offsets = utf8_bytes(self._written_ids.take(codes))
        bounds = offsets[self._a.text_bounds + self._b.text_bounds].astype(np.int32)
        return pa.StringArray.from_buffers(
            len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
        )


def _written_ids(n_ids: int) -> pa.Array:
    """Build a lookup table of every id as a decimal string, once with each separator appended."""
    ids = pa.array(np.arange(n_ids).repeat(len(_SEPARATORS))).cast(pa.string())
    separators = pa.array(_SEPARATORS).take(np.tile(np.arange(len(_SEPARATORS)), n_ids))
    return pc.binary_join_element_wise(ids, separators, "").cast(pa.large_string())


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << _ID_BITS | b_ids


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))
