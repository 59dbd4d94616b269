"""Year-over-year growth, broken down by comparable stores, openings and closures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_union,
    col,
    collect_list,
    count_if,
    explode,
    last_day,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
)

from shelfcast.functions.calendar import month_start, period_sequence
from shelfcast.functions.measures import percent_of, total
from shelfcast.operators.filters import drop_null_dates
from shelfcast.schema import SERIES_KEYS, require_columns
from shelfcast.session import materialize_to_parquet

SERIES_STATUSES = ("comparable", "opened", "closed")
_MONTHS_PER_YEAR = 12


def same_store_growth(sales: DataFrame) -> DataFrame:
    """Compare each category's monthly ``sales`` with ``prior_sales``, the same month a year earlier.

    The change is broken down by series status: ``comparable`` if its date range fully covers both
    months, ``opened`` if it starts after the first day of the prior-year month, else ``closed``.
    The three changes sum to the total change, and ``same_store_pct`` is the growth of comparable
    series only. Months are compared only if both fall entirely within the table's date range.
    ``sales`` may be clean or raw; it is scanned once, eagerly.
    """
    series_df = materialize_to_parquet(_monthly_sales_by_series(sales), "series-months")
    month = col("month")
    prior_year_month = add_months("month", -_MONTHS_PER_YEAR)

    def covers_both_months(start_date: Column, end_date: Column) -> Column:
        return (start_date <= prior_year_month) & (end_date >= last_day(month))

    first_date = col("first_date")
    last_date = col("last_date")
    active_months = period_sequence(
        month_start(first_date), month_start(last_date), "month"
    )
    next_year_months = transform(
        active_months, lambda start: add_months(start, _MONTHS_PER_YEAR)
    )
    status = when(covers_both_months(first_date, last_date), "comparable").when(
        first_date > prior_year_month, "opened"
    )
    table_date_range = (
        series_df.agg(F.min(first_date)).scalar(),
        series_df.agg(F.max(last_date)).scalar(),
    )
    month_pairs_df = (
        series_df.withColumn(
            "month", explode(array_union(active_months, next_year_months))
        )
        .filter(covers_both_months(*table_date_range))
        .select(
            "family",
            "month",
            status.otherwise("closed").alias("kind"),
            try_element_at("by_month", month).alias("later"),
            try_element_at("by_month", prior_year_month).alias("earlier"),
        )
    )

    def sum_for_status(status_name: str, sales_col: str) -> Column:
        return total(when(col("kind") == status_name, col(sales_col)))

    changes = {
        name: sum_for_status(name, "later") - sum_for_status(name, "earlier")
        for name in SERIES_STATUSES
    }
    growth_pct = percent_of(
        changes["comparable"], sum_for_status("comparable", "earlier")
    )
    return month_pairs_df.groupBy("family", "month").agg(
        total("later").alias("sales"),
        total("earlier").alias("prior_sales"),
        count_if(col("kind") == "comparable").alias("n_comparable"),
        *(change.alias(f"{name}_change") for name, change in changes.items()),
        growth_pct.alias("same_store_pct"),
    )


def _monthly_sales_by_series(sales: DataFrame) -> DataFrame:
    """Return each series' date range and a map of sales for each month that has records.

    Gap filling is unnecessary because filled days would only add 0.
    """
    require_columns(sales.columns, ("date", *SERIES_KEYS, "sales"))
    by_series_month = drop_null_dates(sales).groupBy(
        *SERIES_KEYS, month_start("date").alias("month")
    )
    first_date = F.min("date").alias("first_date")
    last_date = F.max("date").alias("last_date")
    return (
        by_series_month.agg(total("sales").alias("sales"), first_date, last_date)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            map_from_entries(collect_list(struct("month", "sales"))).alias("by_month"),
        )
    )
