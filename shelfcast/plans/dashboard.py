"""Precomputed dashboard tables, optimized for lookups by store and category."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from shelfcast.functions.labels import format_count
from shelfcast.operators.cleaning import clean_days
from shelfcast.operators.filters import filter_series
from shelfcast.operators.ordering import ascending
from shelfcast.operators.profile import dimension_values
from shelfcast.operators.rankings import category_ranking, store_ranking
from shelfcast.operators.summary import management_summary
from shelfcast.operators.trends import store_trends
from shelfcast.schema import SERIES_KEYS
from shelfcast.session import run_concurrently
from shelfcast.sources.results import Transaction, ResultFolder, Snapshot

RANKING_TOP_N = 15


class DashboardView(NamedTuple):
    """The KPI row and trend line shown for one store and category."""

    figures: DataFrame
    trend: DataFrame


def publish_dashboard(
    sales: DataFrame, stores: DataFrame, output_folder: str
) -> Snapshot:
    """Write the dashboard tables, atomically replacing the previous version.

    ``choices`` holds the filter options; ``summary``, ``top_stores`` and ``top_categories`` do not
    depend on the selection. ``series`` and ``trends`` are sorted by key, so that Parquet statistics
    prune a lookup to the one row group it needs.
    """
    spark = sales.sparkSession
    cleaned_sales = clean_days(
        sales.dropna(subset=list(SERIES_KEYS)), in_key_order=True
    )
    results = ResultFolder(spark, output_folder)
    with results.update() as txn:
        run_concurrently(
            spark,
            lambda: txn.replace("trends", store_trends(cleaned_sales)),
            lambda: _write_overview_tables(sales, stores, txn),
        )
        txn.replace(
            "series", _build_series_kpis(txn.read("trends"), txn.read("summary"))
        )
    return results.current()


def dashboard_view(
    dashboard: Snapshot, store: int | str, category: str
) -> DashboardView:
    """Look up one store and category in the published tables, without scanning the sales."""
    return DashboardView(
        filter_series(dashboard.read("series"), store, category),
        filter_series(dashboard.read("trends"), store, category).orderBy("date"),
    )


def _write_overview_tables(
    sales: DataFrame, stores: DataFrame, txn: Transaction
) -> None:
    summary = management_summary(sales, repair=True)
    series_sales = summary.series_sales
    txn.replace_each(
        {
            "summary": summary.digest,
            "choices": dimension_values(series_sales),
            "top_stores": store_ranking(series_sales, stores, RANKING_TOP_N),
            "top_categories": category_ranking(series_sales, RANKING_TOP_N),
        }
    )


def _build_series_kpis(trends: DataFrame, summary: DataFrame) -> DataFrame:
    series_kpis = trends.groupBy(*SERIES_KEYS).agg(
        count("*").alias("observations"),
        format_count(count("*")).alias("observations_label"),
        F.max("date").alias("last_date"),
        max_by("moving_average", "date").alias("latest_trend"),
    )
    chain_kpis = {
        name: summary.select(name).scalar() for name in ("best_store", "top_category")
    }
    return series_kpis.withColumns(chain_kpis).orderBy(*ascending(*SERIES_KEYS))
