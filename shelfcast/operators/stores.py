"""Compare stores by location and within the chain's store clusters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, grouping, lit, when

from shelfcast.functions.measures import or_zero, percent_of, total
from shelfcast.operators.joins import join_lookup, join_stores
from shelfcast.operators.ordering import order_by_sales_desc, with_position
from shelfcast.operators.rankings import totals_by


def location_rollup(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up store counts, sales and share of chain sales by city, state and chain."""
    store_totals = totals_by(sales, "store_nbr")
    aggregates = [
        count("store_nbr").alias("n_stores"),
        total("total_sales").alias("total_sales"),
    ]
    location_totals = (
        join_stores(store_totals, stores, ["state", "city"])
        .groupingSets([["state", "city"], ["state"]], "state", "city")
        .agg(
            when(grouping("city") == 0, "city").otherwise("state").alias("level"),
            *aggregates
        )
    )
    # Unlike the empty grouping set, a global aggregate returns a row even for empty input.
    chain_total = store_totals.agg(lit("chain").alias("level"), *aggregates)
    share = percent_of("total_sales", chain_total.select("total_sales").scalar())
    return location_totals.unionByName(chain_total, allowMissingColumns=True).select(
        "level", "state", "city", "n_stores", "total_sales", share.alias("share_pct")
    )


def store_benchmark(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank each store in ``stores`` within its cluster and compare it with the cluster leader."""
    store_totals = (
        stores.select("store_nbr", "cluster")
        .join(totals_by(sales, "store_nbr"), "store_nbr", "left")
        .withColumn("total_sales", or_zero("total_sales"))
    )
    ranked = with_position(
        store_totals, order_by_sales_desc("store_nbr"), within=["cluster"]
    )
    leaders = ranked.filter(col("position") == 1).select(
        "cluster",
        col("store_nbr").alias("leader_store"),
        col("total_sales").alias("leader_sales"),
    )
    return join_lookup(ranked, leaders, ["cluster"], nulls_match=True).select(
        "store_nbr",
        "cluster",
        "total_sales",
        "position",
        "leader_store",
        percent_of("total_sales", "leader_sales").alias("pct_of_leader"),
    )
