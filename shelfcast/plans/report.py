"""The periodic sales report: publish its tables, and render the small ones as Markdown."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfcast.forecasting.forecast import forecast_sales
from shelfcast.functions.labels import round_amount
from shelfcast.operators.cleaning import clean_days
from shelfcast.operators.joins import analytic_table, join_stores, union_by_name
from shelfcast.operators.metrics import KEY_METRICS, sales_metrics, top_series
from shelfcast.operators.profile import dataset_profile
from shelfcast.operators.quality import validate_sales
from shelfcast.operators.rankings import category_ranking, store_ranking
from shelfcast.operators.segments import Segment, SegmentAnalysis
from shelfcast.operators.summary import management_summary
from shelfcast.plans import FEATURED_SEGMENT
from shelfcast.plans.rendering import markdown_table
from shelfcast.schema import SERIES_KEYS
from shelfcast.session import checkpoint, run_concurrently, materialize_to_parquet
from shelfcast.sources.inputs import read_inputs
from shelfcast.sources.results import Transaction, ResultFolder, Snapshot

REPORT_TOP_N = 10

# Forecast two weeks ahead, fit on the trailing year, and display two months of history.
REPORT_FORECAST_PARAMS = {"horizon": 14, "trailing_days": 365, "history_days": 60}


def publish_report(
    spark: SparkSession,
    sales_path: str,
    stores_path: str,
    holidays_path: str,
    output_folder: str,
    *,
    segment: Segment = FEATURED_SEGMENT,
    file_format: str = "parquet",
    multiline: bool = True,
) -> Snapshot:
    """Write all report tables, atomically replacing the previous report."""
    sales, stores, holidays = read_inputs(
        spark, sales_path, stores_path, holidays_path, file_format, multiline
    )
    validation = validate_sales(analytic_table(sales, None, holidays), stores)
    results = ResultFolder(spark, output_folder)
    with results.update() as txn:
        run_concurrently(
            spark,
            lambda: _write_analyses(sales, stores, segment, txn),
            lambda: txn.replace("profile", dataset_profile(sales)),
            lambda: txn.replace("validation", validation.summary),
        )
    return results.current()


def render_report(report: Snapshot) -> str:
    """Render a published report as Markdown. Chart tables are only stored in the result folder."""

    def read_section(table_name: str, section: str, *columns: str) -> DataFrame:
        df = report.read(table_name).filter(col("section") == section)
        return df.select("position", *columns).orderBy("position")

    forecasts_by_method = report.read("forecast_comparison").groupBy("method")
    tables = {
        "Data profile": report.read("profile"),
        "Data quality": report.read("validation"),
        "Top stores": read_section(
            "top_lists", "stores", "store_nbr", "city", "type", "total_sales"
        ),
        "Top categories": read_section(
            "top_lists", "categories", "family", "total_sales"
        ),
        "Top series": read_section("top_series", "series", *SERIES_KEYS, *KEY_METRICS),
        "Top series of the segment": read_section(
            "top_series", "segment", *SERIES_KEYS, *KEY_METRICS
        ),
        "Promotions": report.read("promotions").drop("promotion_day").orderBy("label"),
        "Forecast": forecasts_by_method.agg(
            count("*").alias("n_series"),
            F.sum("total_forecast").alias("total_forecast"),
        ).orderBy("method"),
    }
    summary_text = (
        report.read("summary").first()["summary_text"].replace("\n• ", "\n- ")
    )
    sections = [
        f"## {title}\n\n{markdown_table(df, REPORT_TOP_N)}"
        for title, df in tables.items()
    ]
    return "\n\n".join(["# Sales report", summary_text, *sections])


def _write_analyses(
    sales: DataFrame, stores: DataFrame, segment: Segment, txn: Transaction
) -> None:
    """Clean the sales once, and write all tables derived from the cleaned daily rows."""
    cleaned_sales = materialize_to_parquet(clean_days(sales), "clean-days")
    summary = management_summary(cleaned_sales, stores)
    forecast = forecast_sales(cleaned_sales, **REPORT_FORECAST_PARAMS, repair=False)
    segment_analysis = SegmentAnalysis(
        segment.select(join_stores(cleaned_sales, stores)), within=()
    )
    run_concurrently(
        txn.spark,
        lambda: txn.replace_each(
            {
                "forecast_comparison": forecast.comparison,
                "forecast_overlay": forecast.overlay,
            }
        ),
        lambda: _write_top_lists(cleaned_sales, segment_analysis, stores, txn),
        lambda: txn.replace_each({"summary": summary.digest, "trends": summary.trends}),
        lambda: txn.replace("segment_trends", segment_analysis.trends),
        lambda: txn.replace("promotions", summary.promotion_effect),
    )


def _write_top_lists(
    cleaned_sales: DataFrame,
    segment: SegmentAnalysis,
    stores: DataFrame,
    txn: Transaction,
) -> None:
    """Write the four rankings to ``top_lists`` and the top series' key metrics to ``top_series``."""

    def build_section(name: str, ranking: DataFrame) -> DataFrame:
        rounded_metrics = {
            metric: round_amount(metric)
            for metric in KEY_METRICS
            if metric in ranking.columns
        }
        return ranking.withColumns(rounded_metrics).select(
            lit(name).alias("section"), "*"
        )

    metrics = checkpoint(
        sales_metrics(cleaned_sales).metrics.select(*SERIES_KEYS, *KEY_METRICS)
    )
    series_rankings = union_by_name(
        build_section("series", top_series(metrics, REPORT_TOP_N)),
        build_section("segment", segment.top_series(REPORT_TOP_N)),
    )
    txn.replace("top_series", join_stores(series_rankings, stores, ["city", "type"]))

    series_totals = metrics.withColumnRenamed("total_sales", "sales")
    rankings = union_by_name(
        build_section("stores", store_ranking(series_totals, stores, REPORT_TOP_N)),
        build_section("categories", category_ranking(series_totals, REPORT_TOP_N)),
        txn.read("top_series"),
    )
    columns = (
        "section",
        "position",
        "store_nbr",
        "city",
        "type",
        "family",
        "total_sales",
    )
    txn.replace("top_lists", rankings.select(*columns))
