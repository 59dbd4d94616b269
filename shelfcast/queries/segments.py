"""Segment analysis queries, computed for all saved segments at once."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.segments import SavedSegmentsAnalysis, analyze_saved_segments
from shelfcast.schema import STORE_ATTRIBUTES
from shelfcast.sources.parquet import read_tables


def segment_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, series count and total sales per segment, flagging empty segments."""
    return _load_segment_analysis(spark, data_dir).overview


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for each series in a segment, over the segment's date range."""
    return _load_segment_analysis(spark, data_dir).metrics


def segment_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rows with moving averages and peaks computed within each segment."""
    return _load_segment_analysis(spark, data_dir).time_series.drop(*STORE_ATTRIBUTES)


def segment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend line for each category within each segment."""
    return _load_segment_analysis(spark, data_dir).trends


def segment_top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten series by sales for each segment."""
    return _load_segment_analysis(spark, data_dir).top_series()


def _load_segment_analysis(spark: SparkSession, data_dir: str) -> SavedSegmentsAnalysis:
    tables = read_tables(spark, data_dir, "daily_sales", "stores", "segment_filters")
    return analyze_saved_segments(*tables)
