"""Deduplication, gap filling and resampling queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning
from shelfcast.operators.joins import join_holidays, join_stores
from shelfcast.schema import HOLIDAY_LABELS, SALES_COLUMNS
from shelfcast.sources.parquet import read_table, read_tables


def complete_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned daily sales without dimensions, flagging gap-filled days as ``filled``."""
    return cleaning.clean_days(read_table(spark, data_dir, "daily_sales"))


def clean_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled sales by store, category and date, with store and holiday attributes."""
    sales, stores, holidays = read_tables(
        spark, data_dir, "daily_sales", "stores", "holidays"
    )
    return cleaning.clean_sales(sales, "day", stores=stores, holidays=holidays)


def clean_sales_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned sales by week, with weeks starting on Sunday."""
    return cleaning.resample(read_table(spark, data_dir, "daily_sales"), "week")


def clean_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned sales by calendar month."""
    return cleaning.resample(read_table(spark, data_dir, "daily_sales"), "month")


def merge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate to one enriched row per date, store and category; no gap filling or filtering."""
    sales, stores, holidays = read_tables(
        spark, data_dir, "daily_sales", "stores", "holidays"
    )
    merged = cleaning.merge_duplicates(sales).select(*SALES_COLUMNS)
    return join_holidays(join_stores(merged, stores), holidays, HOLIDAY_LABELS)


def uncleaned_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and monthly totals of raw sales, identified by the ``grain`` column."""
    return cleaning.totals_by_grain(
        read_table(spark, data_dir, "daily_sales"), ["week", "month"]
    )
