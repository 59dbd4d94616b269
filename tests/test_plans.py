"""End-to-end tests for the batch jobs, including reruns and recovery from interruptions."""

import csv

import pytest

from shelfcast import ARIMA, ResultFolder, Segment
from shelfcast.plans import late_sales
from shelfcast.plans.dashboard import dashboard_view, publish_dashboard
from shelfcast.plans.report import publish_report, render_report
from shelfcast.plans.workflow import run_workflow
from shelfcast.queries import (
    effects_sql,
    forecasts,
    jobs_sql,
    management_sql,
    metrics_sql,
)
from shelfcast.queries.quality_sql import (
    DATASET_PROFILE,
    DIMENSION_VALUES,
    VALIDATE_SALES,
)
from shelfcast.sources.parquet import read_tables, table_path
from tests.builders import bookings, collect_column, series, table, collect_tuples
from tests.comparison import assert_same_table, run_sql
from tests.faults import stopped

INPUT_TABLES = ("daily_sales", "stores", "holidays")


def assert_tables_match(snapshot, data_dir, statements):
    for name, statement in statements.items():
        assert_same_table(snapshot.read(name), run_sql(data_dir, statement))


def test_interrupted_workflow_publishes_nothing_and_can_be_rerun(spark, tmp_path):
    files = {
        "sales": [
            ("date", "store_nbr", "family", "sales", "onpromotion"),
            *series([2] * 60),
            *series({1: 5, 3: "many", None: 9}, 2),
        ],
        "stores": [
            ("store_nbr", "city", "state", "type", "cluster"),
            (1, "Quay", "North", "D", 1),
        ],
        "holidays": [
            ("date", "type", "locale", "locale_name", "description", "transferred")
        ],
    }
    for name, rows in files.items():
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file).writerows(rows)
    *input_paths, output_dir = [str(tmp_path / name) for name in (*files, "out")]

    with pytest.raises(FileNotFoundError, match="holidays input"):
        run_workflow(spark, *input_paths[:2], str(tmp_path / "gone"), output_dir)
    assert not (tmp_path / "out").exists()
    with stopped("before"):
        run_workflow(spark, *input_paths, output_dir)
    assert ResultFolder(spark, output_dir).current().names == []

    printed = []
    run = run_workflow(
        spark,
        *input_paths,
        output_dir,
        segment=Segment(city="Nowhere"),
        show=printed.append,
    )
    totals = {
        name: (row_count, sales)
        for name, row_count, sales in run.control_totals.collect()
    }
    assert totals["clean_sales_daily"] == (63, 125)
    assert totals["forecast_arima"] == (30, None)
    assert totals.pop("segment") == (0, 0)
    assert {sales for _, sales in totals.values()} == {125, None}
    for text in (
        "Best store: 1",
        "| 1 | TEA | 120.00 |",
        "selects no sales",
        "1 series could not",
    ):
        assert text in printed[0]


def test_report_publishes_expected_tables_and_renders(spark, sample_dir, tmp_path):
    report = publish_report(
        spark, *(table_path(sample_dir, n) for n in INPUT_TABLES), str(tmp_path)
    )
    statements = {
        "profile": DATASET_PROFILE,
        "validation": VALIDATE_SALES,
        "trends": metrics_sql.SALES_TRENDS,
        "summary": management_sql.MANAGEMENT_SUMMARY,
        "promotions": effects_sql.PROMOTION_EFFECT,
    }
    assert_tables_match(report, sample_dir, statements)
    assert set(collect_column(report.read("segment_trends"), "family")) == {"STAPLES"}
    for query in (forecasts.forecast_comparison, forecasts.forecast_overlay):
        assert_same_table(report.read(query.__name__), query(spark, sample_dir))
    document = render_report(report)
    assert document.count("\n## ") == 8 and "- Best store: " in document


def test_dashboard_reads_latest_published_tables(spark, awkward_dir, tmp_path):
    sales, stores = read_tables(spark, awkward_dir, "daily_sales", "stores")
    first_snapshot = publish_dashboard(sales, stores, str(tmp_path))
    statements = {
        "choices": DIMENSION_VALUES,
        "summary": management_sql.MANAGEMENT_SUMMARY,
        "top_stores": f"{management_sql.STORE_RANKING} QUALIFY position <= 15",
        "top_categories": f"{management_sql.CATEGORY_RANKING} QUALIFY position <= 15",
    }
    assert_tables_match(first_snapshot, awkward_dir, statements)

    second_snapshot = publish_dashboard(
        bookings(spark, series({1: 8, 1019: 28})), stores, str(tmp_path)
    )
    kpis_df, trend_df = dashboard_view(second_snapshot, "1", "TEA")
    kpi_rows = collect_tuples(
        kpis_df, ["observations_label", "latest_trend", "best_store"]
    )
    assert kpi_rows == [("1,019", 2, 1)]
    assert collect_column(trend_df, "moving_average")[:2] == [8, 4]
    assert second_snapshot.read("series").count() == 1


@pytest.mark.parametrize("moment", ["before", "after"])
def test_interrupted_merge_resumes(spark, awkward_dir, tmp_path, moment):
    tables = read_tables(spark, awkward_dir, "daily_sales", "sales_feed")
    with stopped(moment, at_version=2):
        late_sales.merge_late_sales(*tables, str(tmp_path))
    merged_df = late_sales.merge_late_sales(*tables, str(tmp_path))
    assert_same_table(merged_df, run_sql(awkward_dir, jobs_sql.MERGE_LATE_SALES))


def test_merge_handles_overlapping_and_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    sales, feed = read_tables(spark, awkward_dir, "daily_sales", "sales_feed")
    results = ResultFolder(spark, str(tmp_path))
    late_sales.initialize_clean_table(sales, results)
    for predicate in (
        "message_id >= 200",
        "message_id BETWEEN 100 AND 250",
        "false",
        "true",
    ):
        late_sales.merge_batch(feed.filter(predicate), results)
    expected = run_sql(awkward_dir, jobs_sql.MERGE_LATE_SALES)
    assert_same_table(results.read(late_sales.CLEAN_SALES_TABLE), expected)
    with pytest.raises(FileExistsError):
        late_sales.initialize_clean_table(sales, results)


def test_resumed_series_does_not_rewrite_past_month_partitions(spark, tmp_path):
    results = ResultFolder(spark, str(tmp_path))
    late_sales.initialize_clean_table(
        bookings(spark, series([1] * 59, 1), series([1], 2)), results
    )
    initial_paths = results.current().paths(late_sales.CLEAN_SALES_TABLE)
    late_sales.merge_batch(
        table(spark, "sales_feed", [(1, 0, *series({70: 5}, 2)[0])]), results
    )
    assert set(initial_paths) <= set(
        results.current().paths(late_sales.CLEAN_SALES_TABLE)
    )
    assert results.read(late_sales.CLEAN_SALES_TABLE).count() == 59 + 70


def test_merge_batch_shuffles_existing_rows_once(spark, tmp_path, written_plans):
    results = ResultFolder(spark, str(tmp_path))
    late_sales.initialize_clean_table(
        bookings(spark, series({1: 1, 4: 4}, None, None)), results
    )
    late_rows = series({1: 2, 2: float("nan"), 6: None, None: 9}, None, None) + series(
        [5], None, None
    )
    messages = [(message_id, 0, *row) for message_id, row in enumerate(late_rows)]
    late_sales.merge_batch(table(spark, "sales_feed", messages * 2), results)

    merged_df = results.read(late_sales.CLEAN_SALES_TABLE)
    assert collect_column(merged_df, "sales") == [8, 0, 0, 4, 0, 0]
    assert collect_column(merged_df, "filled") == [
        False,
        False,
        True,
        False,
        True,
        False,
    ]
    plan_above_scan = written_plans[late_sales.CLEAN_SALES_TABLE][-1].partition(
        "FileScan"
    )[0]
    assert plan_above_scan.count("Exchange") == 1
