"""Group totals and running totals that stay parallel under heavy key skew."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from shelfcast.llm.rows import pack_row, unpack_rows
from shelfcast.operators.joins import join_lookup
from shelfcast.session import shuffle_partitions, materialize_to_parquet

Aggregate = Callable[[Column | str], Column]


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, **totals: tuple[Aggregate, Column | str]
) -> DataFrame:
    """Add to each row the aggregates over all rows with the same non-null ``key``.

    Each total is a ``(function, input)`` pair, where the function is ``F.sum``, ``F.min`` or
    ``F.max``. Rows are salted by ``salt_by``, so the final aggregation for each key only processes
    one partial result per salt.
    """
    salt = pmod(xxhash64(salt_by), lit(shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("_salt", salt)
    partial_totals = salted.groupBy(key, "_salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in totals.items())
    )
    key_window = Window.partitionBy(key)
    group_totals = partial_totals.withColumns(
        {
            name: agg_func(name).over(key_window)
            for name, (agg_func, _) in totals.items()
        }
    )
    return salted.join(group_totals, [key, "_salt"]).drop("_salt")


def with_running_totals(
    df: DataFrame, order: Sequence[Column], **values: Column
) -> DataFrame:
    """Add inclusive cumulative sums of the integer ``values``. Runs the sort eagerly.

    Rows are range-partitioned and summed within each partition. The partitioned data is
    materialized because recomputing it could produce different range boundaries. ``order`` should
    have no ties.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    materialized = materialize_to_parquet(partitioned, "ranges")
    sums = materialized.groupBy("_range").agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    # Collects only one row per shuffle partition, regardless of table size.
    by_range = {row["_range"]: row for row in sums.collect()}
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def get_range_offset(name: str) -> Column:
        totals = (
            by_range[i][name] if i in by_range else 0
            for i in range(max(by_range, default=0))
        )
        offsets_json = str(list(accumulate(totals, initial=0)))
        return from_json(lit(offsets_json), "array<bigint>")[col("_range")]

    running_totals = {
        name: get_range_offset(name) + F.sum(v).over(window)
        for name, v in values.items()
    }
    return materialized.withColumns(running_totals).drop("_range")


def with_file_row_number(df: DataFrame, name: str) -> DataFrame:
    """Add a 1-based row number ordered by Parquet file name and row index, without a shuffle.

    Spark scans the largest files first, so this is needed to recover the write order. Input that
    is not read directly from Parquet files is materialized first.
    """
    try:
        with_metadata = df.select(
            pack_row(), "_metadata.file_path", "_metadata.row_index"
        )
    except AnalysisException:
        materialized = materialize_to_parquet(df.select(pack_row()), "ordered")
        with_metadata = materialized.select(
            "row", "_metadata.file_path", "_metadata.row_index"
        )
    file_path = col("file_path")
    row_count = col("count")
    file_totals = with_running_totals(
        with_metadata.groupBy(file_path).count(), [file_path], through=row_count
    )
    row_number = col("through") - row_count + col("row_index") + 1
    return unpack_rows(
        join_lookup(with_metadata, file_totals, ["file_path"]), **{name: row_number}
    )
