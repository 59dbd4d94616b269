"""Scalability tests: skewed keys are spread across tasks and physical plans stay efficient."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, row_number, spark_partition_id

from shelfcast import sales_metrics
from shelfcast.forecasting import planning
from shelfcast.operators import ordering
from shelfcast.operators.joins import join_stores
from shelfcast.operators.metrics import top_series
from shelfcast.plans.dashboard import publish_dashboard
from shelfcast.queries import cleaning, effects, forecasts, metrics, quality, segments
from shelfcast.sources.parquet import read_table, read_tables
from tests.builders import settings
from tests.comparison import assert_same_table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def unmerged_partitions(spark):
    """Disable AQE partition coalescing so small tables stay partitioned as they would at scale."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("unmerged_partitions")
@pytest.mark.parametrize("within", [[], ["family"]])
def test_with_position_matches_row_number(spark, awkward_dir, within):
    sales = read_table(spark, awkward_dir, "daily_sales")
    order = [desc("sales"), asc("row_id")]
    position = (
        row_number().over(Window.partitionBy(*within).orderBy(*order)).cast("bigint")
    )
    expected = sales.select(position.alias("position"), "*")
    assert_same_table(ordering.with_position(sales, order, within), expected)


@pytest.mark.usefixtures("unmerged_partitions")
@pytest.mark.parametrize(
    ("limit", "listed", "window"), [(2, 1000, 7), (40, 1000, 1), (25, 1, 7)]
)
def test_slicing_series_preserves_results(
    spark, awkward_dir, monkeypatch, limit, listed, window
):
    monkeypatch.setattr(ordering, "MAX_LISTED_GROUPS", listed)
    sales = read_table(spark, awkward_dir, "daily_sales")
    unsliced = sales_metrics(sales, window, as_booked=True)
    sliced = sales_metrics(sales, window, as_booked=True, max_series_rows=limit)
    assert_same_table(sliced.time_series, unsliced.time_series)
    assert_same_table(sliced.metrics, unsliced.metrics)


@pytest.fixture
def one_hot_day(spark):
    return spark.range(40_000, numPartitions=1).selectExpr(
        "id AS row_id",
        "date_add(DATE '2017-01-01', int(id div 40000)) AS date",
        "1 + id div 40000 AS store_nbr",
        "'TEA' AS family",
        "double(id % 13) AS sales",
        "0D AS onpromotion",
    )


def max_task_row_fraction(df, required_column):
    by_task = df.withColumn("task", spark_partition_id()).groupBy("task")
    counts = [count for _, count in by_task.agg(F.count(required_column)).collect()]
    return max(counts) / sum(counts)


@pytest.mark.usefixtures("unmerged_partitions")
def test_window_spreads_skewed_date_across_tasks(one_hot_day):
    time_series_df = sales_metrics(
        one_hot_day, as_booked=True, max_series_rows=500
    ).time_series
    assert max_task_row_fraction(time_series_df, "moving_average") <= 0.25


@pytest.mark.usefixtures("unmerged_partitions")
def test_shuffle_join_spreads_skewed_store_across_tasks(spark, sample_dir, one_hot_day):
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = join_stores(one_hot_day, read_table(spark, sample_dir, "stores"))
        assert max_task_row_fraction(joined_df, "city") <= 0.25


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (quality.invalid_rows, 0),
        (quality.duplicate_keys, 1),
        (quality.approx_monthly_profile, 1),
        (cleaning.clean_sales_weekly, 2),
        (metrics.sales_metrics, 2),
        (metrics.sales_time_series, 2),
        (metrics.peak_intervals, 2),
        (metrics.weekly_metrics, 2),
        (metrics.store_trends, 2),
        (segments.segment_metrics, 2),
        (effects.weekday_profile, 2),
        (forecasts.arima_differencing, 2),
        (forecasts.weekly_seasonal_strength, 2),
        (metrics.sales_trends, 3),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    plan_of, query, shuffles
):
    plan = plan_of(query)
    assert plan.count("daily_sales.parquet") == 1
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|InArrow|InPandas|NestedLoop|Cartesian", plan)


def test_sorting_clean_table_adds_no_shuffle(plan_of):
    assert (
        len(re.findall(r"Exchange \w+\(store_nbr", plan_of(cleaning.clean_sales_daily)))
        == 2
    )


def test_clean_table_has_no_sort_after_explode(plan_of):
    plan_above_explode, explode_node, _ = plan_of(cleaning.clean_sales_daily).partition(
        "Generate explode("
    )
    assert explode_node and "Sort" not in plan_above_explode


@pytest.mark.usefixtures("unmerged_partitions")
@pytest.mark.parametrize("session_settings", [{}, NO_BROADCAST_CONF])
def test_clean_table_is_written_in_key_order(
    spark, awkward_dir, tmp_path, session_settings
):
    with settings(spark, session_settings):
        cleaning.clean_sales_daily(spark, awkward_dir).write.parquet(
            str(tmp_path / "clean")
        )
    key_columns = ["store_nbr", "family", "date"]
    files = sorted((tmp_path / "clean").glob("*.parquet"))
    written = pa.concat_tables(
        pq.read_table(file, columns=key_columns) for file in files
    )
    assert (
        len(files) > 1
        and written["store_nbr"].null_count
        and written["family"].null_count
    )
    assert written == written.sort_by([(name, "ascending") for name in key_columns])


@pytest.mark.parametrize(
    "query", [cleaning.clean_sales_daily, segments.segment_metrics]
)
def test_no_shuffle_after_explode_with_broadcast_disabled(spark, plan_of, query):
    with settings(spark, NO_BROADCAST_CONF):
        plan_above_explode, explode_node, _ = plan_of(query).partition(
            "Generate explode(sequence("
        )
    assert explode_node and "Exchange" not in plan_above_explode


def test_validation_joins_stores_after_aggregating_by_series(plan_of):
    assert (
        "Join [store_nbr"
        not in plan_of(quality.validate_sales).rpartition("partial_count")[2]
    )


@pytest.mark.parametrize(("partitions", "salts"), [(2, 16), (50, 400)])
def test_salt_count_scales_with_shuffle_partitions(
    spark, plan_of, one_hot_day, partitions, salts
):
    with settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": str(partitions)}
    ):
        plan = plan_of(
            lambda *args: join_stores(one_hot_day, read_table(*args, "stores"))
        )
    assert f", 42), {salts})" in plan


def test_dashboard_scans_sales_twice(spark, sample_dir, tmp_path):
    sales, stores = read_tables(spark, sample_dir, "daily_sales", "stores")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    publish_dashboard(sales.mapInArrow(count_rows, sales.schema), stores, str(tmp_path))
    assert rows_read.value == 2 * sales.count()


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert "LessThan(sales,0.0)" in plan_of(quality.invalid_rows)
    assert "onpromotion" not in plan_of(metrics.store_trends)
    filtered_plan = plan_of(
        lambda *args: top_series(metrics.sales_metrics(*args), stores=[1, 2])
    )
    assert "In(store_nbr, [1,2])" in filtered_plan


def test_only_requested_series_are_cleaned(plan_of, monkeypatch):
    fit_models, captured_dfs = planning.fit_models, []

    def fit_models_spy(histories, *args, **kwargs):
        captured_dfs.append(histories)
        return fit_models(histories.limit(0), *args, **kwargs)

    monkeypatch.setattr(planning, "fit_models", fit_models_spy)
    plan_of(forecasts.forecast_requested_series)
    assert (
        "LeftSemi"
        in plan_of(lambda *_: captured_dfs[0]).rpartition("partial_min(date")[2]
    )


def test_fitted_forecasts_are_never_broadcast(plan_of):
    assert (
        "Broadcast"
        not in plan_of(forecasts.forecast_requested_series).split("MapInArrow")[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.validate_sales,
        cleaning.clean_sales_daily,
        segments.segment_metrics,
        effects.holiday_effect,
        forecasts.forecast_requested_series,
    ],
)
def test_joins_do_not_require_broadcast(spark, sample_dir, plan_of, query):
    expected = query(spark, sample_dir).toArrow()
    with settings(spark, NO_BROADCAST_CONF):
        assert not re.search("Broadcast|Cartesian", plan_of(query))
        assert_same_table(query(spark, sample_dir), expected)
