"""Model input: one row per series, with its daily sales in an array.

Sales records are aggregated before they are collected, so array size depends on the date range, not
on the row count. Ten years of one series take 29 KB.
"""

from functools import partial
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    date_sub,
    datediff,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfcast.functions.calendar import WEEKDAYS
from shelfcast.operators.cleaning import daily_totals
from shelfcast.operators.coverage import expected_days, series_coverage
from shelfcast.operators.filters import drop_null_dates, filter_trailing_days
from shelfcast.operators.joins import join_null_safe
from shelfcast.operators.weeks import clip_weeks, gap_filled_weeks
from shelfcast.schema import SERIES_KEYS, require_columns, require_positive
from shelfcast.session import checkpoint, fits_broadcast, shuffle_partitions

MIN_HISTORY_DAYS = 60
DEFAULT_HORIZON = 30

_TASKS_PER_CORE = 2
_MIN_SERIES_PER_TASK = 8
_BUCKETS_PER_TASK = 8


def series_histories(
    sales: DataFrame, *, repair: bool = True, date_from: Column | None = None
) -> DataFrame:
    """Return one row per series with ``last_date``, the daily ``sales`` array and ``n_obs``.

    With ``repair``, missing days are filled with 0; otherwise they are null and do not count as
    observations. Days before ``date_from`` are excluded.
    """
    records = _select_sales_columns(sales)
    if date_from is None:
        weeks = gap_filled_weeks(records)
    elif repair:
        # Earlier rows show whether the period starts inside a gap in the series. Clamping them to
        # the day before date_from preserves that, and shuffles one week row instead of hundreds.
        clamped_date = greatest("date", date_sub(date_from, 1))
        weeks = clip_weeks(
            gap_filled_weeks(drop_null_dates(records).withColumn("date", clamped_date)),
            date_from,
        )
    else:
        weeks = gap_filled_weeks(records.filter(col("date") >= date_from))

    days = _unpack_week_row(unbooked=lit(0.0 if repair else None).cast("double"))
    sorted_weeks = sort_array(collect_list(struct("week", "days")))
    by_series = weeks.withColumn("days", days).groupBy(*SERIES_KEYS)
    histories = by_series.agg(
        F.max("last_date").alias("last_date"),
        flatten(sorted_weeks["days"]).alias("sales"),
    )
    observed = col("sales") if repair else array_compact("sales")
    return histories.withColumn("n_obs", size(observed).cast("bigint"))


def get_histories_for_series(
    series: DataFrame,
    sales: DataFrame,
    *,
    repair: bool = True,
    date_from: Column | None = None
) -> DataFrame:
    """Return ``series_histories`` for the given series only.

    If the keys are small enough to broadcast, sales are filtered at the scan. Otherwise the keys
    are joined to the aggregated histories, which have no key skew.
    """
    series_keys = series.select(*SERIES_KEYS)
    build_histories = partial(series_histories, repair=repair, date_from=date_from)
    if fits_broadcast(series_keys):
        return build_histories(
            join_null_safe(sales, broadcast(series_keys), SERIES_KEYS, "left_semi")
        )
    return join_null_safe(build_histories(sales), series_keys, SERIES_KEYS, "left_semi")


def repartition_series(df: DataFrame) -> DataFrame:
    """Repartition series evenly across all cores.

    Fitting is CPU-heavy relative to data size, so AQE would coalesce the work into too few tasks.
    """
    return df.repartition(_count_fit_tasks(df), *SERIES_KEYS)


def bucket_by_length(df: DataFrame, length: Column) -> DataFrame:
    """Partition one row per series evenly, co-locating those of equal ``length``, and checkpoint.

    Each ``lane`` is a quantile bucket of the length, so a common length spans many buckets. Buckets
    are assigned to tasks round-robin, which gives each task a mix of short and long series.
    """
    with_sort_key = df.withColumn(
        "place", length + pmod(xxhash64(*SERIES_KEYS), 1 << 30) / (1 << 30)
    )
    n_buckets = _BUCKETS_PER_TASK * _count_fit_tasks(df)
    boundaries = set(
        with_sort_key.approxQuantile(
            "place", [n / n_buckets for n in range(1, n_buckets)], 0.1 / n_buckets
        )
    )
    bucketizer = Bucketizer(
        splits=sorted({-inf, 0.0, *boundaries, inf}), inputCol="place", outputCol="lane"
    )
    bucketed = bucketizer.transform(with_sort_key).select(
        *df.columns, col("lane").cast("int")
    )
    return checkpoint(repartition_buckets(bucketed, len(boundaries)))


def repartition_buckets(df: DataFrame, n_series: int) -> DataFrame:
    """Spread the ``bucket_by_length`` buckets over all cores, or fewer if ``n_series`` is small."""
    return df.repartitionById(_count_fit_tasks(df, n_series), col("lane"))


def last_n_days(n: int) -> Column:
    """Return the last ``n`` days of a history row's sales, or all of them if there are fewer."""
    return F.slice("sales", greatest(size("sales") - n + 1, lit(1)), n)


def explode_history(histories: DataFrame, array_col: str = "sales") -> DataFrame:
    """Explode the daily ``array_col``, which ends on ``last_date``, to one row per observed day."""
    exploded = histories.select(
        *SERIES_KEYS,
        date_sub("last_date", size(array_col) - 1).alias("first_date"),
        posexplode(array_col).alias("day", "sales"),
    )
    return exploded.filter(col("sales").isNotNull()).select(
        *SERIES_KEYS, date_add("first_date", col("day")).alias("date"), "sales"
    )


def get_observed_history(sales: DataFrame, trailing_days: int = 365) -> DataFrame:
    """Return the recent daily totals of each series, without filling missing days."""
    return daily_totals(
        filter_trailing_days(_select_sales_columns(sales), trailing_days)
    )


def check_forecast_eligibility(
    sales: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Report each series' forecast eligibility, with and without cleaning, and forecast dates."""
    require_positive(horizon=horizon)
    eligible = expected_days() >= MIN_HISTORY_DAYS
    return series_coverage(drop_null_dates(sales)).select(
        *SERIES_KEYS,
        "n_rows",
        "observed_days",
        expected_days().alias("clean_days"),
        eligible.alias("eligible"),
        (col("observed_days") >= MIN_HISTORY_DAYS).alias("eligible_uncleaned"),
        when(eligible, date_add("last_date", 1)).alias("forecast_from"),
        when(eligible, date_add("last_date", horizon)).alias("forecast_to"),
    )


def _unpack_week_row(unbooked: Column) -> Column:
    """Return the daily sales that a week row covers. Avoids lambdas so Spark can use codegen."""
    first, last = (
        datediff(date_col, "week") + 1 for date_col in ("first_date", "last_date")
    )
    week = array(
        *(coalesce(get("sales", day), unbooked) for day in range(len(WEEKDAYS)))
    )
    gap = array_repeat(unbooked, last - len(WEEKDAYS))
    return F.slice(concat(week, gap), first, last - first + 1)


def _count_fit_tasks(df: DataFrame, n_series: int | None = None) -> int:
    spark = df.sparkSession
    n_tasks = max(
        shuffle_partitions(spark),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return (
        n_tasks
        if n_series is None
        else min(n_tasks, n_series // _MIN_SERIES_PER_TASK + 1)
    )


def _select_sales_columns(sales: DataFrame) -> DataFrame:
    columns = (*SERIES_KEYS, "date", "sales")
    require_columns(sales.columns, columns)
    return sales.select(*columns)
