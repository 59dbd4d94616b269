"""Row numbering and windows that avoid sending a whole table or a skewed group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfcast.operators.joins import join_lookup
from shelfcast.schema import require_positive
from shelfcast.session import checkpoint

# Groups with more rows than this are split into chunks before a window is applied.
MAX_GROUP_ROWS = 200_000
# Maximum number of oversized groups to handle separately; above this, every group is chunked.
MAX_LISTED_GROUPS = 1_000

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def ascending(*names: str) -> list[Column]:
    """Return the library's standard sort order: ascending, strings by code point, nulls last."""
    return [asc_nulls_last(name) for name in names]


def order_by_sales_desc(*keys: str) -> list[Column]:
    """Order by ``total_sales`` descending; ties go to the lowest key."""
    return [desc("total_sales"), *ascending(*keys)]


def argmin_key(key: str, score: Column) -> Column:
    """Aggregate to the ``key`` with the lowest non-null score; ties go to the lowest key."""
    sort_key = struct(score, col(key).isNull(), key)
    return min_by(key, when(score.isNotNull(), sort_key))


def argmax_key(key: str, score: Column) -> Column:
    """Aggregate to the ``key`` with the highest non-null score; ties go to the lowest key."""
    return argmin_key(key, -score)


def top_n(
    rows: DataFrame, order: Sequence[Column], n: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows overall or per group, with their ``position``.

    Each task keeps only its local top ``n`` per group before the shuffle.
    """
    require_positive(n=n)
    candidates_df = rows if within else rows.orderBy(*order).limit(n)
    position = row_number().over(Window.partitionBy(*within).orderBy(*order))
    top_df = candidates_df.select(position.alias("position"), "*").filter(
        col("position") <= n
    )
    return top_df.withColumn("position", col("position").cast("bigint"))


def with_position(
    rows: DataFrame,
    order: Sequence[Column],
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number in ``order``, overall or per group. Runs the sort eagerly.

    ``row_number`` would send a whole group to one task. Instead, the rows are range-partitioned
    and sorted, and the cumulative partition row counts give each partition's offset.
    The sort is checkpointed because recomputing it could produce different range boundaries.
    """
    sorted_df = checkpoint(
        rows.orderBy(*within, *order).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # Safe to collect: one row per shuffle partition, regardless of table size.
    partition_stats = (
        sorted_df.groupBy("_range").agg(count("*"), F.min("_serial")).collect()
    )
    offsets, next_position = {}, 1
    for partition_id, row_count, min_row_id in sorted(partition_stats):
        offsets[partition_id] = next_position - min_row_id
        next_position += row_count
    offset_array = lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    position = col("_serial") + offset_array[col("_range")]
    numbered_df = sorted_df.select(position.alias(name), "*").drop("_range", "_serial")
    if not within:
        return numbered_df
    group_offsets_df = numbered_df.groupBy(*within).agg(
        (F.min(name) - 1).alias("_before")
    )
    joined_df = join_lookup(numbered_df, group_offsets_df, within, nulls_match=True)
    return joined_df.withColumn(name, col(name) - col("_before")).drop("_before")


def with_chunked_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: WindowColumns,
    *,
    preceding: int,
    following: int,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add window ``columns`` to groups of any size. Computes group sizes eagerly.

    The columns may look at most ``preceding`` rows back and ``following`` rows ahead. The result
    matches a regular window, but oversized groups are split across tasks.
    """
    # Groups are identified by hash. A collision only causes a group to be chunked unnecessarily.
    group_hash = xxhash64(*keys)
    group_sizes_df = rows.groupBy(group_hash.alias("group")).count()
    oversized_groups = group_sizes_df.filter(col("count") > max_group_rows).take(
        MAX_LISTED_GROUPS + 1
    )
    unchunked_columns = columns(Window.partitionBy(*keys).orderBy(*order))
    if not oversized_groups:
        return rows.withColumns(unchunked_columns)

    if len(oversized_groups) <= MAX_LISTED_GROUPS:
        needs_chunking = group_hash.isin([row["group"] for row in oversized_groups])
    else:
        needs_chunking = lit(True)
    numbered_df = with_position(
        rows.filter(needs_chunking), [*ascending(*keys), *order], name="_row"
    )

    def get_chunk_id(offset: int) -> Column:
        return floor((col("_row") + offset) / max_group_rows)

    # Replicate rows near a chunk boundary into the adjacent chunks whose window frames need them.
    chunked_df = (
        numbered_df.withColumn(
            "_slice",
            explode(sequence(get_chunk_id(-following), get_chunk_id(preceding))),
        )
        .withColumns(columns(Window.partitionBy("_slice", *keys).orderBy("_row")))
        .filter(col("_slice") == get_chunk_id(0))
        .drop("_slice", "_row")
    )
    return (
        rows.filter(~needs_chunking)
        .withColumns(unchunked_columns)
        .unionByName(chunked_df)
    )
