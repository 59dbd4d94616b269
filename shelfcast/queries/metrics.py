"""Queries for per-series metrics, time series features and trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.operators import metrics, trends
from shelfcast.operators.joins import union_by_name
from shelfcast.queries.cleaning import (
    clean_sales_monthly,
    clean_sales_weekly,
    complete_calendar,
)
from shelfcast.sources.parquet import read_table


def sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, promotion share, peaks and total change per cleaned series."""
    return _clean_sales_metrics(spark, data_dir).metrics


def sales_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned daily sales with 7-day moving average, change, promotion and peak flags."""
    return _clean_sales_metrics(spark, data_dir).time_series


def peak_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales peak with the number of days since the previous peak in its series."""
    return _clean_sales_metrics(spark, data_dir).peaks


def top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling store-category pairs with their key metrics."""
    return metrics.top_series(sales_metrics(spark, data_dir))


def weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute series metrics at weekly grain, so day-of-week seasonality does not create peaks."""
    return metrics.sales_metrics(clean_sales_weekly(spark, data_dir)).metrics


def uncleaned_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute series metrics on raw sales, including missing values, duplicates and date gaps."""
    return _raw_sales_metrics(spark, data_dir).metrics


def uncleaned_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, changes and peaks on raw sales."""
    return _raw_sales_metrics(spark, data_dir).time_series


def sales_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per category across all stores, with a 14-day moving average."""
    return trends.sales_trends(read_table(spark, data_dir, "daily_sales"), repair=True)


def resampled_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned weekly and monthly category trends with a 14-period moving average."""
    queries_by_grain = {"week": clean_sales_weekly, "month": clean_sales_monthly}
    trend_dfs = (
        trends.sales_trends(query(spark, data_dir)).select(
            lit(grain).alias("grain"), "*"
        )
        for grain, query in queries_by_grain.items()
    )
    return union_by_name(*trend_dfs)


def uncleaned_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category trends over observed dates only, with null-date sales as the last row."""
    return trends.sales_trends(read_table(spark, data_dir, "daily_sales"))


def store_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales trend for each store-category pair."""
    return trends.store_trends(complete_calendar(spark, data_dir))


def _clean_sales_metrics(spark: SparkSession, data_dir: str) -> metrics.SalesMetrics:
    return metrics.sales_metrics(complete_calendar(spark, data_dir).drop("filled"))


def _raw_sales_metrics(spark: SparkSession, data_dir: str) -> metrics.SalesMetrics:
    return metrics.sales_metrics(
        read_table(spark, data_dir, "daily_sales"), as_booked=True
    )
