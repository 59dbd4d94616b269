"""Management summaries for the whole chain and for each store."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    isnull,
    max_by,
    min_by,
    struct,
    try_divide,
)

from shelfcast.functions.labels import format_amount, format_bullet_list
from shelfcast.operators.cleaning import clean_days
from shelfcast.operators.filters import drop_null_dates, filter_trailing_days
from shelfcast.operators.growth import growth_extremes, monthly_changes
from shelfcast.operators.joins import union_by_name
from shelfcast.operators.ordering import argmax_key, argmin_key
from shelfcast.operators.promotions import promotion_effect
from shelfcast.operators.rankings import category_ranking, store_ranking, totals_by
from shelfcast.operators.rollups import (
    daily_rollup,
    rollup_from_subtotals,
    sales_subtotals,
)
from shelfcast.operators.trends import sales_trends
from shelfcast.operators.weeks import clip_weeks, gap_filled_weeks, unpack_days
from shelfcast.schema import SALES_COLUMNS, SERIES_KEYS, require_columns
from shelfcast.session import checkpoint

# Lookback from the last date, in days. Both bounds are inclusive, so it covers 31 dates.
RECENT_DAYS = 30


@dataclass(frozen=True)
class ManagementSummary:
    """The summary row and its supporting tables, each built lazily on access."""

    sales: DataFrame
    stores: DataFrame | None
    repair: bool

    @property
    def digest(self) -> DataFrame:
        """A single row with the six KPIs, also formatted as text in ``summary_text``."""
        total_sales = col("total_sales")
        store_sort_key = struct(-total_sales, isnull("store_nbr"), "store_nbr")
        store_extremes = totals_by(self.series_sales, "store_nbr").agg(
            min_by("store_nbr", store_sort_key).alias("best_store"),
            max_by("store_nbr", store_sort_key).alias("weakest_store"),
        )
        kpis = _merge_on_keys(
            store_extremes,
            _category_summary(self.month_over_month).drop("total_sales"),
            filter_trailing_days(self.category_days, RECENT_DAYS).agg(
                _recent_average()
            ),
        )
        summary_text = format_bullet_list(
            "Management summary:",
            {
                "Best store": "best_store",
                "Weakest store": "weakest_store",
                "Top category": "top_category",
                "Fastest growth": "fastest_growing_category",
                "Largest drop": "largest_drop_category",
                "Recent average sales": format_amount("last_30_days_avg"),
            },
        )
        return kpis.withColumn("summary_text", summary_text)

    @cached_property
    def category_days(self) -> DataFrame:
        """Sales and observation counts per category and date, checkpointed for reuse."""
        if self.repair:
            return checkpoint(rollup_from_subtotals(self._margins, ["family"]))
        return checkpoint(daily_rollup(self.sales, ["family"], repair=False))

    @property
    def series_sales(self) -> DataFrame:
        """Rows that sum to each series' sales. With ``repair``, reuses subtotals to avoid a scan."""
        return self._margins.filter(isnull("date")) if self.repair else self.sales

    @cached_property
    def _margins(self) -> DataFrame:
        return checkpoint(sales_subtotals(self.sales, ["family"]))

    @cached_property
    def store_ranking(self) -> DataFrame:
        """All stores ranked by total sales, with city, state and type."""
        return store_ranking(
            self.sales if self.stores is None else self.series_sales, self.stores
        )

    @cached_property
    def category_ranking(self) -> DataFrame:
        """All categories ranked by total sales."""
        return category_ranking(self.series_sales)

    @property
    def trends(self) -> DataFrame:
        """The trend line of each category."""
        return sales_trends(self.category_days)

    @property
    def month_over_month(self) -> DataFrame:
        """Monthly sales and month-over-month change for each category."""
        return monthly_changes(self.category_days, ["family"])

    @property
    def growth_extremes(self) -> DataFrame:
        """The months with the fastest growth and the largest drop."""
        return growth_extremes(self.month_over_month)

    @property
    def promotion_effect(self) -> DataFrame:
        """Sales on days with and without promotion."""
        return promotion_effect(clean_days(self.sales) if self.repair else self.sales)


def management_summary(
    sales: DataFrame, stores: DataFrame | None = None, *, repair: bool = False
) -> ManagementSummary:
    """Summarize sales as is, whether a cleaned table of any grain or any other sales rows.

    Set ``repair`` to summarize raw daily records as if they had been cleaned, without
    materializing the cleaned table. The store ranking takes store attributes from ``stores`` if
    given, otherwise from ``sales``.
    """
    require_columns(sales.columns, SALES_COLUMNS)
    return ManagementSummary(
        drop_null_dates(sales) if repair else sales, stores, repair
    )


def store_summaries(sales: DataFrame) -> DataFrame:
    """Summarize each store's cleaned series as of that store's last date."""
    weeks = gap_filled_weeks(sales)
    changes = monthly_changes(unpack_days(weeks), SERIES_KEYS)
    # No series ends after its store's last date, so pre-filtering to each series' last 31 days
    # keeps every row in the store's lookback window.
    series_end = F.max("last_date").over(Window.partitionBy(*SERIES_KEYS))
    recent_weeks = clip_weeks(weeks, date_sub(series_end, RECENT_DAYS))
    store_end = F.max("date").over(Window.partitionBy("store_nbr"))
    recent_averages = (
        daily_rollup(unpack_days(recent_weeks), ["store_nbr"], repair=False)
        .withColumn("age", datediff(store_end, "date"))
        .filter(col("age") <= RECENT_DAYS)
        .groupBy("store_nbr")
        .agg(_recent_average())
    )
    return _merge_on_keys(
        _category_summary(changes, "store_nbr"), recent_averages, keys=("store_nbr",)
    )


def _recent_average() -> Column:
    """Aggregate a ``daily_rollup`` into mean sales per observation, not per date."""
    return try_divide(F.sum("sales"), F.sum("observations")).alias("last_30_days_avg")


def _category_summary(changes: DataFrame, *keys: str) -> DataFrame:
    """Return total sales and the top categories by sales, monthly growth and monthly drop."""
    category_stats = changes.groupBy(*keys, "family").agg(
        F.sum("monthly_sales").alias("sales"),
        F.max("change_pct").alias("highest_change"),
        F.min("change_pct").alias("lowest_change"),
    )
    return category_stats.groupBy(*keys).agg(
        F.sum("sales").alias("total_sales"),
        argmax_key("family", col("sales")).alias("top_category"),
        argmax_key("family", col("highest_change")).alias("fastest_growing_category"),
        argmin_key("family", col("lowest_change")).alias("largest_drop_category"),
    )


def _merge_on_keys(*dfs: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Merge DataFrames that have one row per key and disjoint non-key columns."""
    unioned = union_by_name(*dfs)
    value_columns = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in value_columns)
    )
