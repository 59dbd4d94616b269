"""Check that rows sorted per task stay bounded as the input grows, without changing results."""

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from shelfcast import session
from shelfcast.plans.dashboard import publish_dashboard
from shelfcast.queries import metrics, segments
from shelfcast.sources.parquet import read_table, read_tables, table_path
from tests.builders import settings, table
from tests.comparison import assert_same_table

UNFILTERED_SEGMENT = (None,) * 6


def write_synthetic_stores(spark, data_dir, n_stores: int, n_segments: int = 1) -> str:
    """Write a synthetic dataset with 40 days of sales per store and segments matching all rows."""
    sales = spark.range(40 * n_stores, numPartitions=1).selectExpr(
        "id AS row_id",
        "date_add(DATE '2017-01-01', int(id % 40)) AS date",
        "id div 40 AS store_nbr",
        "'TEA' AS family",
        "double(pmod(hash(id), 100)) AS sales",
        "0D AS onpromotion",
    )
    tables = {
        "daily_sales": sales,
        "stores": table(spark, "stores", [(1, "Town", "County", "A", 1)]),
        "segment_filters": table(
            spark,
            "segment_filters",
            [(segment_id, *UNFILTERED_SEGMENT) for segment_id in range(n_segments)],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(data_dir), name))
    return str(data_dir)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    return write_synthetic_stores(spark, tmp_path_factory.mktemp("small"), 100)


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    return write_synthetic_stores(spark, tmp_path_factory.mktemp("large"), 400)


@pytest.fixture
def shrink_tasks(spark, monkeypatch):
    """Yield a callable that lowers the target input size per task.

    Once it is called, the small test tables need more tasks than the session has shuffle
    partitions, as production tables would.
    """
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield lambda: monkeypatch.setattr(session, "INPUT_BYTES_PER_TASK", 4096)


def max_rows_per_partition(df, partition_fn=spark_partition_id) -> int:
    return max(df.withColumn("place", partition_fn()).toPandas().place.value_counts())


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_overlapping_segments_add_tasks_rather_than_rows_per_task(
    spark, small, tmp_path, shrink_tasks, broadcast_limit
):
    overlapping_dir = write_synthetic_stores(spark, tmp_path, 200, n_segments=4)
    expected = segments.segment_metrics(spark, overlapping_dir).toArrow()
    shrink_tasks()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        small_df, large_df = (
            segments.segment_metrics(spark, data_dir)
            for data_dir in (small, overlapping_dir)
        )
        assert max_rows_per_partition(large_df) < 3 * max_rows_per_partition(small_df)
        assert_same_table(large_df, expected)


def test_inflated_or_unknown_size_estimates_add_no_tasks(spark, small):
    sales = read_table(spark, small, "daily_sales")
    joined_df = sales.join(sales.select("row_id"), "row_id")
    unknown_size_df = spark.createDataFrame(sales.rdd, sales.schema)
    for df in (joined_df, session.checkpoint(joined_df), unknown_size_df):
        assert session.tasks_for_input(df) == 1


def test_larger_dashboard_writes_more_files_of_similar_size(
    spark, small, large, tmp_path_factory, shrink_tasks
):
    def publish(data_dir):
        tables = read_tables(spark, data_dir, "daily_sales", "stores")
        return publish_dashboard(*tables, str(tmp_path_factory.mktemp("dashboard")))

    expected = publish(large)
    shrink_tasks()
    small_df = publish(small).read("trends")
    large_df = publish(large).read("trends")
    assert max_rows_per_partition(
        large_df, input_file_name
    ) < 2 * max_rows_per_partition(small_df, input_file_name)
    assert_same_table(large_df, expected.read("trends"))


@pytest.mark.parametrize(
    "query",
    [
        metrics.store_trends,
        metrics.peak_intervals,
        metrics.sales_time_series,
    ],
)
def test_more_stores_add_tasks_rather_than_rows_per_task(
    spark, small, large, shrink_tasks, query
):
    expected = query(spark, large).toArrow()
    shrink_tasks()
    assert max_rows_per_partition(query(spark, large)) < 2 * max_rows_per_partition(
        query(spark, small)
    )
    assert_same_table(query(spark, large), expected)
