"""Helpers for building small input DataFrames and collecting their results."""

import datetime
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.parquet import TABLE_SCHEMAS

NAN = float("nan")


def day(number: int | None) -> datetime.date | None:
    """Convert a day number to a date. Day 1 is Sunday, 2017-01-01."""
    return (
        None
        if number is None
        else datetime.date(2017, 1, 1) + datetime.timedelta(number - 1)
    )


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def series(
    sales: Iterable[float | None] | dict[int | None, float | None],
    store: int | None = 1,
    family: str | None = "TEA",
    *,
    start: int = 1,
    promoted: Sequence[float | None] | None = None,
) -> list[tuple]:
    """Build one series' sales rows, on consecutive days from ``start`` or keyed by day number."""
    daily_sales = list(
        sales.items() if isinstance(sales, dict) else enumerate(sales, start)
    )
    return [
        (day(number), store, family, amount, promoted[index] if promoted else 0)
        for index, (number, amount) in enumerate(daily_sales)
    ]


def bookings(spark: SparkSession, *series_rows: list[tuple]) -> DataFrame:
    """Build a sales DataFrame from the given series, assigning ``row_id`` in input order."""
    rows = [row for part in series_rows for row in part]
    return table(
        spark, "daily_sales", [(row_id, *row) for row_id, row in enumerate(rows, 1)]
    )


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column as a list, sorted by ``order_by`` (default: date)."""
    return [value for (value,) in collect_tuples(df, [column], *(order_by or ["date"]))]


def collect_tuples(
    df: DataFrame, columns: Sequence[str], *order_by: str
) -> list[tuple]:
    """Collect columns as tuples, sorted by ``order_by`` (default: ``columns``) with nulls last."""
    sorted_df = df.orderBy(*(asc_nulls_last(name) for name in order_by or columns))
    return [tuple(row) for row in sorted_df.select(*columns).collect()]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
