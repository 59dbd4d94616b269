"""Fill-in-the-middle (FIM) transformation of training texts (Bavarian et al., 2022).

Each text is split at two unit boundaries into prefix, middle and suffix, and the middle is moved to
the end. Spark samples the split points and builds the output; a skip list maps each split point's
rank to a code point offset.
"""

from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    left,
    lit,
    make_valid_utf8,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from shelfcast.llm.batches import (
    SLICE_BYTES,
    slices_by_size,
    repartition_if_small,
    utf8_bytes,
)
from shelfcast.llm.skip_list import SkipLists
from shelfcast.llm.words import text_or_empty

PLAIN, PSM, SPM = "plain", "psm", "spm"
# Segment order for each FIM format.
_LAYOUTS = {PSM: ("prefix", "suffix", "middle"), SPM: ("suffix", "prefix", "middle")}

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Predicates for whether a UTF-8 byte starts a new unit, given the previous byte.
_UNIT_BOUNDARY_RULES = {
    "line": lambda prev_byte, _: prev_byte == ord("\n"),
    "word": lambda prev_byte, byte: _IS_SPACE[prev_byte] & ~_IS_SPACE[byte],
    "character": lambda _, byte: ~_is_continuation_byte(byte),
}
UNITS = tuple(_UNIT_BOUNDARY_RULES)


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede the three segments.

    No token may contain another, or have a proper suffix that is a prefix of any token.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        tokens = astuple(self)
        suffixes = [token[start:] for token in tokens for start in range(1, len(token))]
        has_overlap = any(
            token.startswith(suffix) for token, suffix in product(tokens, suffixes)
        )
        if has_overlap or any(
            token in other for token, other in permutations(tokens, 2)
        ):
            raise ValueError(
                f"texts cannot be restored from the overlapping sentinels {tokens}"
            )


DEFAULT_SENTINELS = Sentinels()


def fill_in_middle(
    docs: DataFrame,
    unit: str = "line",
    percent: int = 100,
    spm_percent: int = 50,
    seed: int = 0,
    sentinels: Sentinels = DEFAULT_SENTINELS,
) -> DataFrame:
    """Add ``n_units, form, prefix_chars, middle_chars, output`` to every row, without a shuffle.

    A ``unit`` is a line including its LF, a word including trailing whitespace, or a character.
    About ``percent`` of the texts are transformed; ``spm_percent`` of those are suffix-first
    (``spm``) and the rest prefix-first (``psm``). All other texts are ``plain``: the output is the
    original text, and the segment lengths (in code points) are null. Empty texts and texts that
    contain a sentinel are always plain.

    Sampling is derived from the SHA-256 of ``seed:doc_id``, so it is deterministic across reruns
    and duplicate rows; a null id is hashed as an empty string. Equal split points produce an empty
    middle. Null text is treated as empty, invalid UTF-8 is replaced with U+FFFD, and there is no
    length limit. Existing columns with the same names are overwritten.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}, not {unit!r}")
    if not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError("percent and spm_percent must be from 0 to 100")
    text = make_valid_utf8(text_or_empty())
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    draws = [
        conv(substring(digest, 1 + 8 * n, 8), 16, 10).cast("bigint") for n in range(4)
    ]

    is_plain = (text == "") | (draws[2] % 100 >= percent)
    for token in astuple(sentinels):
        is_plain |= text.contains(token)
    form = when(is_plain, PLAIN).when(draws[3] % 100 < spm_percent, SPM).otherwise(PSM)

    @arrow_udf("n_units bigint, start int, stop int")
    def find_split_points(
        texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array
    ) -> pa.Array:
        split_draws = np.stack([first_draw.to_numpy(), second_draw.to_numpy()])
        slices = slices_by_size(np.diff(utf8_bytes(texts)[1]), SLICE_BYTES)
        return pa.concat_arrays(
            [_compute_split_points(texts[s], split_draws[:, s], unit) for s in slices]
        )

    splits = find_split_points(text, *draws[:2])
    start = splits["start"]
    stop = splits["stop"]
    is_fim = col("form") != PLAIN
    segments = {
        "prefix": left(text, start),
        "middle": substr(text, start + 1, stop - start),
        "suffix": substr(text, stop + 1),
    }

    def concat_segments(*names: str) -> Column:
        return concat(
            *(concat(lit(getattr(sentinels, name)), segments[name]) for name in names)
        )

    new_columns = {
        "n_units": splits["n_units"],
        "prefix_chars": when(is_fim, start).cast("bigint"),
        "middle_chars": when(is_fim, stop - start).cast("bigint"),
        "output": _select_by_form(
            {name: concat_segments(*order) for name, order in _LAYOUTS.items()}, text
        ),
    }
    return repartition_if_small(docs).withColumn("form", form).withColumns(new_columns)


def restore_texts(df: DataFrame, sentinels: Sentinels = DEFAULT_SENTINELS) -> DataFrame:
    """Add ``restored``, the original text reconstructed from only ``output`` and ``form``.

    The result is null if either column is null or the form is unrecognized.
    """

    def reconstruct_text(*names: str) -> Column:
        tokens = [getattr(sentinels, name) for name in names]
        segments = {}
        for name, token, next_token in zip(names, tokens, [*tokens[1:], None]):
            head = (
                substring_index("output", next_token, 1)
                if next_token
                else col("output")
            )
            segments[name] = substring_index(head, token, -1)
        return concat(segments["prefix"], segments["middle"], segments["suffix"])

    text_by_form = {name: reconstruct_text(*order) for name, order in _LAYOUTS.items()}
    return df.withColumn("restored", _select_by_form(text_by_form, col("output")))


def _select_by_form(fim_texts: dict[str, Column], plain_text: Column) -> Column:
    text_by_form = fim_texts | {PLAIN: plain_text}
    return coalesce(
        *(when(col("form") == form, text) for form, text in text_by_form.items())
    )


def _compute_split_points(texts: pa.Array, draws: np.ndarray, unit: str) -> pa.Array:
    """Return each text's unit count and the code point offsets of its two sampled split points."""
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _UNIT_BOUNDARY_RULES[unit](data[:-1], data[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    char_offsets = boundaries - np.searchsorted(
        np.flatnonzero(_is_continuation_byte(data)), boundaries
    )
    unit_counts = np.diff(np.searchsorted(boundaries, offsets))

    skip_lists = SkipLists(np.diff(char_offsets), unit_counts)
    start, stop = (
        skip_lists.points_before(ranks)
        for ranks in np.sort(draws % (unit_counts + 1), axis=0)
    )
    fields = [unit_counts, start.astype(np.int32), stop.astype(np.int32)]
    return pa.StructArray.from_arrays(fields, ["n_units", "start", "stop"])


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80
