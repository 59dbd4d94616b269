"""The end-to-end batch pipeline, from three CSV inputs to ten output tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from shelfcast.forecasting.fitting import ARIMA
from shelfcast.forecasting.forecast import forecast_sales
from shelfcast.functions.measures import total
from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.joins import analytic_table, union_by_name
from shelfcast.operators.metrics import metrics_preview, sales_metrics
from shelfcast.operators.ordering import ascending
from shelfcast.operators.quality import validate_sales
from shelfcast.operators.segments import Segment
from shelfcast.operators.summary import management_summary
from shelfcast.plans import FEATURED_SEGMENT
from shelfcast.plans.rendering import markdown_table
from shelfcast.schema import SERIES_KEYS
from shelfcast.session import run_concurrently
from shelfcast.sources.inputs import read_inputs
from shelfcast.sources.results import ResultFolder, Snapshot


@dataclass(frozen=True)
class WorkflowRun:
    """The tables published by a run, and the series that it could not forecast."""

    tables: Snapshot
    skipped: DataFrame

    @property
    def control_totals(self) -> DataFrame:
        """Row count and sales total per stored table. All totals but the segment's must match."""

        def compute_totals(name: str) -> DataFrame:
            table = self.tables.read(name)
            sales_sums = map(
                total, {"sales", "total_sales"}.intersection(table.columns)
            )
            return table.agg(
                lit(name).alias("table_name"),
                count("*").alias("n_rows"),
                coalesce(*sales_sums, lit(None).cast("double")).alias("sales_total"),
            )

        return union_by_name(*map(compute_totals, self.tables.names))

    def describe(self) -> str:
        """Return the summary text, a preview of the metrics, and any warnings."""
        read_table = self.tables.read
        parts = [
            read_table("management_summary").first()["summary_text"],
            markdown_table(metrics_preview(read_table("sales_metrics"))),
        ]
        if read_table("segment").isEmpty():
            parts.append("Warning: the segment selects no sales.")
        if n_skipped := self.skipped.count():
            parts.append(
                f"Warning: {n_skipped} series could not be forecast. The first are:"
            )
            parts.append(markdown_table(self.skipped.orderBy(*ascending(*SERIES_KEYS))))
        return "\n\n".join(parts)


def run_workflow(
    spark: SparkSession,
    sales_path: str,
    stores_path: str,
    holidays_path: str,
    output_folder: str,
    *,
    segment: Segment = FEATURED_SEGMENT,
    file_format: str = "csv",
    multiline: bool = True,
    show: Callable[[str], None] = print,
) -> WorkflowRun:
    """Load, validate, clean, analyze and forecast, then publish all ten tables atomically.

    A missing input fails the run before anything is written; data quality issues never fail it. An
    interrupted run publishes nothing and is safe to retry.
    """
    sales, stores, holidays = read_inputs(
        spark, sales_path, stores_path, holidays_path, file_format, multiline
    )
    results = ResultFolder(spark, output_folder)
    with results.update() as txn:
        enriched_sales = analytic_table(sales, stores, holidays)
        txn.replace("validate_sales", validate_sales(enriched_sales).summary)
        txn.replace("clean_sales_daily", clean_sales(enriched_sales))

        cleaned_sales = txn.read("clean_sales_daily")
        summary = management_summary(cleaned_sales, stores)
        forecast = forecast_sales(cleaned_sales, methods=[ARIMA])
        run_concurrently(
            spark,
            lambda: txn.replace("forecast_arima", forecast.forecasts),
            lambda: txn.replace_each(
                {"management_summary": summary.digest, "sales_trends": summary.trends}
            ),
            lambda: txn.replace("sales_metrics", sales_metrics(cleaned_sales).metrics),
            lambda: txn.replace(
                "segment", sales_metrics(segment.select(cleaned_sales)).metrics
            ),
            lambda: txn.replace("store_ranking", summary.store_ranking),
            lambda: txn.replace("category_ranking", summary.category_ranking),
            lambda: txn.replace("promotion_effect", summary.promotion_effect),
        )
    run = WorkflowRun(results.current(), forecast.skipped)
    show(run.describe())
    return run
