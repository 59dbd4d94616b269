"""Queries that cast sales columns and join the store and holiday dimensions."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import coercion, joins
from shelfcast.schema import HOLIDAY_ATTRIBUTES, SALES_COLUMNS, STORE_ATTRIBUTES
from shelfcast.sources.parquet import read_table, read_tables


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast string sales columns to date and numeric types; invalid values become null."""
    return coercion.normalize_types(read_table(spark, data_dir, "sales_text"))


def coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-empty values that failed to cast, so they can be corrected upstream."""
    return coercion.coercion_failures(read_table(spark, data_dir, "sales_text"))


def join_holidays_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytic table, joining each sales row to its store and first matching holiday."""
    return joins.analytic_table(
        *read_tables(spark, data_dir, "daily_sales", "stores", "holidays")
    )


def join_holidays_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to stores and all holidays on the same date, producing one row per holiday."""
    tables = read_tables(spark, data_dir, "daily_sales", "stores", "holidays")
    return joins.analytic_table(*tables, holiday_match="all").select(
        "row_id", "holiday_seq", *SALES_COLUMNS, *STORE_ATTRIBUTES, *HOLIDAY_ATTRIBUTES
    )
