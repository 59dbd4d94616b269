"""Rank stores and categories by total sales.

Merging duplicate keys and filling date gaps do not change totals, so raw rows with non-null dates
give the same rankings as the clean table and need only one small shuffle.
"""

from pyspark.sql import DataFrame

from shelfcast.functions.measures import total
from shelfcast.operators.joins import join_stores
from shelfcast.operators.ordering import order_by_sales_desc, top_n, with_position
from shelfcast.schema import require_columns

STORE_LABELS = ("city", "state", "type")


def totals_by(sales: DataFrame, *keys: str) -> DataFrame:
    """Compute ``total_sales`` per key; null keys form their own group."""
    require_columns(sales.columns, (*keys, "sales"))
    return sales.groupBy(*keys).agg(total("sales").alias("total_sales"))


def store_totals(sales: DataFrame, stores: DataFrame | None = None) -> DataFrame:
    """Compute total sales per store, with city, state and type from ``stores`` or else ``sales``."""
    if stores is None:
        return totals_by(sales, "store_nbr", *STORE_LABELS)
    enriched_df = join_stores(totals_by(sales, "store_nbr"), stores, STORE_LABELS)
    return enriched_df.select("store_nbr", *STORE_LABELS, "total_sales")


def store_ranking(
    sales: DataFrame, stores: DataFrame | None = None, n: int | None = None
) -> DataFrame:
    """Rank all stores, or the top ``n``, by total sales; ties go to the lowest store number."""
    return _rank_by_total_sales(store_totals(sales, stores), "store_nbr", n)


def category_ranking(sales: DataFrame, n: int | None = None) -> DataFrame:
    """Rank all categories, or the top ``n``, by total sales; ties are ordered by name."""
    return _rank_by_total_sales(totals_by(sales, "family"), "family", n)


def _rank_by_total_sales(totals_df: DataFrame, key: str, n: int | None) -> DataFrame:
    order = order_by_sales_desc(key)
    ranked_df = (
        with_position(totals_df, order) if n is None else top_n(totals_df, order, n)
    )
    return ranked_df.orderBy("position")
