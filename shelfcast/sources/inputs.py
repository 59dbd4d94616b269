"""Read the three batch job inputs from CSV or Parquet."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.coercion import normalize_types
from shelfcast.session import materialize_to_parquet
from shelfcast.sources.csv_files import (
    read_holidays_csv,
    read_sales_csv,
    read_stores_csv,
    require_paths,
)

FILE_FORMATS = ("csv", "parquet")


class Inputs(NamedTuple):
    """The typed sales, stores and holidays DataFrames, before joining."""

    sales: DataFrame
    stores: DataFrame
    holidays: DataFrame


def read_inputs(
    spark: SparkSession,
    sales_path: str,
    stores_path: str,
    holidays_path: str,
    file_format: str,
    multiline: bool = True,
) -> Inputs:
    """Check that all three input paths exist, then read them."""
    require_paths(spark, sales=sales_path, stores=stores_path, holidays=holidays_path)
    stores_df = read_stores(spark, stores_path, file_format)
    holidays_df = read_holidays(spark, holidays_path, file_format)
    return Inputs(
        read_sales(spark, sales_path, file_format, multiline), stores_df, holidays_df
    )


def read_sales(
    spark: SparkSession, path: str, file_format: str, multiline: bool = True
) -> DataFrame:
    """Read sales, materializing CSV input as Parquet so repeated scans do not parse it again."""
    if _is_csv(file_format):
        return materialize_to_parquet(
            read_sales_csv(spark, path, multiline=multiline), "typed-sales"
        )
    return normalize_types(spark.read.parquet(path))


def read_stores(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read the stores table."""
    return (
        read_stores_csv(spark, path)
        if _is_csv(file_format)
        else spark.read.parquet(path)
    )


def read_holidays(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read the holiday calendar. Parquet input is unordered, so it must include ``holiday_seq``."""
    return (
        read_holidays_csv(spark, path)
        if _is_csv(file_format)
        else spark.read.parquet(path)
    )


def _is_csv(file_format: str) -> bool:
    if file_format not in FILE_FORMATS:
        raise ValueError(f"file format must be csv or parquet, not {file_format!r}")
    return file_format == "csv"
