"""Queries for promotion, holiday and weekday effects on sales."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import calendar_effects, promotions
from shelfcast.queries.cleaning import complete_calendar
from shelfcast.sources.parquet import read_table, read_tables


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cleaned sales on promotion and non-promotion days."""
    return promotions.promotion_effect(complete_calendar(spark, data_dir))


def uncleaned_promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw sales by promotion status: promoted, not promoted or unknown."""
    return promotions.promotion_effect(read_table(spark, data_dir, "daily_sales"))


def promotion_lift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotion lift per category and store type."""
    stores = read_table(spark, data_dir, "stores")
    return promotions.promotion_lift(complete_calendar(spark, data_dir), stores)


def promotion_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate promotion uplift in daily units per category, controlling for store and weekday."""
    return promotions.promotion_uplift(complete_calendar(spark, data_dir))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily sales quantiles per category, with and without promotion."""
    return promotions.sales_quantiles(complete_calendar(spark, data_dir))


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales per category on each store's applicable holidays and on ordinary days."""
    stores, holidays = read_tables(spark, data_dir, "stores", "holidays")
    return calendar_effects.holiday_effect(
        complete_calendar(spark, data_dir), stores, holidays
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-of-week sales profile per series, for delivery and staff planning."""
    return calendar_effects.weekday_profile(complete_calendar(spark, data_dir))
