"""Queries that run a streaming job over the full sales feed and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.session import new_scratch_dir
from shelfcast.sources.parquet import read_tables, table_path
from shelfcast.sources.results import ResultFolder
from shelfcast.streaming import ingest, metrics, quality, totals, tracking
from shelfcast.streaming.arrivals import read_feed
from shelfcast.streaming.outputs import read_output


def stream_load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated messages with store and holiday labels, days late and a validity flag."""
    return _run_stream_to_completion(
        spark, data_dir, ingest.ANALYTIC, ingest.append_messages, "stores", "holidays"
    )


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate partial and late-arriving records into one row per series and day."""
    return _run_stream_to_completion(
        spark, data_dir, totals.DAILY_TOTALS, totals.keep_daily_totals
    )


def stream_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly totals per series, along with the sales reported after each week ended."""
    return _run_stream_to_completion(
        spark, data_dir, totals.WEEKLY_TOTALS, totals.keep_weekly_totals
    )


def stream_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales and the trend line per category, updated for late-arriving rows."""
    return _run_stream_to_completion(
        spark, data_dir, totals.CATEGORY_TREND, totals.keep_category_trend
    )


def stream_store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 stores by sales in the feed."""
    return _run_stream_to_completion(
        spark, data_dir, totals.TOP_STORES, totals.keep_store_ranking, "stores"
    )


def stream_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six data quality counts for the messages in the feed."""
    return _run_stream_to_completion(
        spark, data_dir, quality.VALIDATION, quality.keep_validation
    )


def stream_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series that still have date gaps after combining the history and the feed."""
    return _run_stream_to_completion(
        spark, data_dir, quality.DATE_GAPS, quality.keep_date_gaps, "daily_sales"
    )


def stream_series_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' total, moving average and peak count across the history and the feed."""
    job = metrics.keep_series_metrics
    return _run_stream_to_completion(
        spark, data_dir, metrics.SERIES_METRICS, job, "daily_sales"
    )


def stream_forecast_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast errors per series and method for the dates reported in the feed."""
    job = tracking.keep_forecast_errors
    return _run_stream_to_completion(
        spark, data_dir, tracking.FORECAST_ERRORS, job, "daily_sales"
    )


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    output_table: str,
    job: Callable[..., StreamingQuery],
    *input_tables: str,
) -> DataFrame:
    """Run ``job`` on the feed and ``input_tables`` to completion, then read ``output_table``."""
    feed_df = read_feed(spark, table_path(data_dir, "sales_feed"))
    results = ResultFolder(spark, new_scratch_dir(spark, output_table))
    job(
        feed_df, *read_tables(spark, data_dir, *input_tables), results
    ).awaitTermination()
    return read_output(results, output_table)
