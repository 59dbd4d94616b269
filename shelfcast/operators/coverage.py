"""Date coverage of each series: observed, duplicate and missing days."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count_if,
    date_add,
    datediff,
    get,
    greatest,
    least,
    posexplode,
    posexplode_outer,
    when,
)

from shelfcast.functions.calendar import WEEKDAYS, inclusive_day_count
from shelfcast.operators.filters import drop_null_dates
from shelfcast.operators.weeks import (
    gap_filled_weeks,
    group_by_series_week,
    is_on_weekday,
)
from shelfcast.schema import SERIES_KEYS, require_columns


def bookings_per_week(sales: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Count rows per series and week, pivoted into one column per weekday.

    ``extra_aggs`` are further additive aggregates to compute in the same pass.
    """
    require_columns(sales.columns, ("date", *SERIES_KEYS))
    return group_by_series_week(sales).agg(
        *(count_if(is_on_weekday(day)).alias(day) for day in WEEKDAYS),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def summarize_weekly_coverage(weekly_counts: DataFrame) -> DataFrame:
    """Roll up the output of ``bookings_per_week`` to the ``series_coverage`` schema."""
    day_counts = [col(day) for day in WEEKDAYS]
    observed_offsets = [
        when(count > 0, offset) for offset, count in enumerate(day_counts)
    ]
    row_count = _sum_columns(day_counts)
    is_undated = col("week").isNull()
    extra_columns = [
        name
        for name in weekly_counts.columns
        if name not in (*SERIES_KEYS, "week", *WEEKDAYS)
    ]

    def count_days(min_rows: int) -> Column:
        return _sum_columns((count >= min_rows).cast("int") for count in day_counts)

    return weekly_counts.groupBy(*SERIES_KEYS).agg(
        F.min(date_add("week", least(*observed_offsets))).alias("first_date"),
        F.max(date_add("week", greatest(*observed_offsets))).alias("last_date"),
        F.sum(row_count).alias("n_rows"),
        F.sum(when(is_undated, row_count).otherwise(0)).alias("undated_rows"),
        F.sum(when(is_undated, 0).otherwise(count_days(1))).alias("observed_days"),
        F.sum(count_days(2)).alias("duplicate_keys"),
        *(F.sum(name).alias(name) for name in extra_columns),
    )


def series_coverage(sales: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute one row of coverage statistics per series in a single pass over ``sales``.

    Columns: ``first_date``, ``last_date``, ``n_rows``, ``undated_rows``, ``observed_days``
    (dates with at least one row), ``duplicate_keys`` (dates with multiple rows; null counts as one
    date) and the sum of each of ``extra_aggs``.
    """
    return summarize_weekly_coverage(bookings_per_week(sales, **extra_aggs))


def expected_days() -> Column:
    """Return the days in a coverage row's date range, which is its row count after cleaning."""
    return inclusive_day_count("first_date", "last_date")


def missing_days() -> Column:
    """Return the number of days in a coverage row's date range that have no records."""
    return expected_days() - col("observed_days")


def series_with_gaps(coverage: DataFrame) -> DataFrame:
    """Return the coverage rows that have gaps, with their expected and missing day counts."""
    return gap_counts(coverage.filter(missing_days() > 0))


def gap_counts(coverage: DataFrame) -> DataFrame:
    """Return each coverage row's date range and its observed, expected and missing day counts."""
    return coverage.select(
        *SERIES_KEYS,
        "first_date",
        "last_date",
        "observed_days",
        expected_days().alias("expected_days"),
        missing_days().alias("missing_days"),
    )


def date_gaps(sales: DataFrame) -> DataFrame:
    """Return the series with missing days between their first and last date."""
    return series_with_gaps(series_coverage(drop_null_dates(sales)))


def count_rows_per_key(sales: DataFrame) -> DataFrame:
    """Return each distinct (date, series) key with its row count ``n``."""
    daily_counts = bookings_per_week(sales).select(
        "week", *SERIES_KEYS, posexplode(array(*WEEKDAYS)).alias("offset", "n")
    )
    return daily_counts.filter(col("n") > 0).select(
        date_add("week", col("offset")).alias("date"), *SERIES_KEYS, "n"
    )


def duplicate_keys(sales: DataFrame) -> DataFrame:
    """Return the (date, series) keys that occur more than once."""
    return count_rows_per_key(sales).filter(col("n") > 1)


def missing_day_runs(sales: DataFrame) -> DataFrame:
    """Return each run of consecutive missing days that cleaning would zero-fill."""
    daily_sales = col("sales")
    observed_offsets = [
        when(daily_sales[day].isNotNull(), day).otherwise(-1)
        for day in range(len(WEEKDAYS))
    ]
    end_offset = datediff("last_date", "week") + 1
    # A gap lies between consecutive boundaries of a weekly row: its observed days and exclusive end.
    boundaries = (
        gap_filled_weeks(sales)
        .select(
            *SERIES_KEYS,
            "week",
            array_remove(array(*observed_offsets, end_offset), -1).alias("stops"),
        )
        .select("*", posexplode_outer("stops").alias("index", "stop"))
    )
    offset = col("stop")
    next_offset = get("stops", col("index") + 1)
    return boundaries.filter(next_offset > offset + 1).select(
        *SERIES_KEYS,
        date_add("week", offset + 1).alias("gap_start"),
        date_add("week", next_offset - 1).alias("gap_end"),
        (next_offset - offset - 1).cast("bigint").alias("missing_days"),
    )


def _sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)
