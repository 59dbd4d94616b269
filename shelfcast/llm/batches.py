"""Split text into size-bounded Arrow batches for parallel processing with NumPy."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfcast.session import estimated_bytes, set_defaults

# Sized so that the intermediate arrays for one slice fit in the CPU cache.
SLICE_BYTES = 1 << 18
_SMALL_INPUT_BYTES_PER_CORE = 4 << 20
# With Spark's 64 MB default, every Python worker holds several times that much, even when idle.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def configure_small_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size, unless the session already configures one."""
    set_defaults(spark, _SMALL_BATCH_CONF)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Configure small Arrow batches and, if the input is small, repartition it across all cores."""
    configure_small_batches(df.sparkSession)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(df) < num_cores * _SMALL_INPUT_BYTES_PER_CORE
    return df.repartition(num_cores) if is_small else df


def slices_by_size(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Split items into consecutive slices that exceed ``max_size`` by at most their last item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_size
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices holding about ``target_bytes`` of ``text``. Individual texts are never split."""
    for batch in batches:
        for row_slice in slices_by_size(
            _text_byte_lengths(batch["text"]), target_bytes
        ):
            yield batch[row_slice]


def make_text_udf(
    init_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    target_bytes: int = SLICE_BYTES,
) -> Callable[[str | Column], Column]:
    """Create an Arrow UDF over a text column, treating null as an empty string.

    Each task calls ``init_fn`` once, then applies the returned function to every slice of texts.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process = init_fn()
        for texts in batches:
            for row_slice in slices_by_size(_text_byte_lengths(texts), target_bytes):
                yield process(texts[row_slice].fill_null(""))
        # Python workers are reused, so release pooled memory to make it available to later tasks.
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their boundary offsets."""
    _, offsets_buffer, data_buffer = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _text_byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()
