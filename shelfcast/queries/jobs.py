"""Queries that run a batch job on the data directory and return its main output table."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import dashboard, late_sales, report
from shelfcast.session import new_scratch_dir
from shelfcast.sources.parquet import read_tables, table_path


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all periodic report tables and return the four top-ten lists."""
    paths = [
        table_path(data_dir, name) for name in ("daily_sales", "stores", "holidays")
    ]
    return report.publish_report(spark, *paths, new_scratch_dir(spark, "report")).read(
        "top_lists"
    )


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard tables and return the KPIs for each series."""
    sales, stores = read_tables(spark, data_dir, "daily_sales", "stores")
    published = dashboard.publish_dashboard(
        sales, stores, new_scratch_dir(spark, "dashboard")
    )
    return published.read("series")


def merge_late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table, merge in late-arriving sales by month, and return the result."""
    sales, feed = read_tables(spark, data_dir, "daily_sales", "sales_feed")
    return late_sales.merge_late_sales(
        sales, feed, new_scratch_dir(spark, "clean-sales")
    )
