"""Data quality and profiling queries for raw sales."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import coverage, profile, quality
from shelfcast.operators.filters import drop_null_dates
from shelfcast.operators.joins import analytic_table
from shelfcast.schema import SALES_COLUMNS
from shelfcast.sources.parquet import read_table, read_tables


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each of the six data quality checks in the analytic table."""
    return _run_validation(spark, data_dir, "first").summary


def uncleaned_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six checks on sales fanned out per holiday, to reconcile reports using that join."""
    return _run_validation(spark, data_dir, "all").summary


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the analytic table."""
    return _run_validation(spark, data_dir, "first").missing_values


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (date, store, category) keys that occur more than once."""
    return coverage.duplicate_keys(read_table(spark, data_dir, "daily_sales"))


def invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per violation: negative sales, negative promotion count or null date."""
    invalid_df = quality.invalid_rows(read_table(spark, data_dir, "daily_sales"))
    return invalid_df.select("row_id", "problem", *SALES_COLUMNS)


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series with missing days between their first and last date."""
    return coverage.date_gaps(read_table(spark, data_dir, "daily_sales"))


def missing_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each range of consecutive missing days, for requesting a backfill from the store."""
    return coverage.missing_day_runs(read_table(spark, data_dir, "daily_sales"))


def store_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation results per store, including unknown stores and those with no sales."""
    return quality.store_quality_scorecard(
        *read_tables(spark, data_dir, "daily_sales", "stores")
    )


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the rows and units dropped, merged and added by cleaning, per store."""
    return quality.cleaning_reconciliation(
        *read_tables(spark, data_dir, "daily_sales", "holidays")
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile dataset size, stores, categories and date range before and after cleaning."""
    return profile.dataset_profile(read_table(spark, data_dir, "daily_sales"))


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sorted lists of the distinct stores and categories in sales with non-null dates."""
    return profile.dimension_values(
        drop_null_dates(read_table(spark, data_dir, "daily_sales"))
    )


def approx_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row counts and cheap approximate distinct store, series and key counts."""
    return profile.approx_monthly_profile(read_table(spark, data_dir, "daily_sales"))


def _run_validation(
    spark: SparkSession, data_dir: str, holiday_match: str
) -> quality.ValidationResult:
    sales, stores, holidays = read_tables(
        spark, data_dir, "daily_sales", "stores", "holidays"
    )
    with_holidays = analytic_table(sales, None, holidays, holiday_match=holiday_match)
    return quality.validate_sales(with_holidays, stores)
