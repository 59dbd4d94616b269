"""Profile a sales table: row counts, stores, categories and date range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    inline,
    isnull,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from shelfcast.functions.calendar import inclusive_day_count, month_start
from shelfcast.functions.measures import sum_counts
from shelfcast.operators.ordering import ascending, with_position
from shelfcast.operators.rollups import series_spans
from shelfcast.schema import SERIES_KEYS

# Sketches of 2^15 hashes are exact up to that cardinality, with about 0.6% error above it.
_SKETCH_BITS = 15


def dataset_profile(sales: DataFrame) -> DataFrame:
    """Return row, store and category counts and date range for the ``loaded`` and ``clean`` stages.

    Null counts as a distinct store or category. The clean figures are derived from each series'
    date range, without building the clean table.
    """

    def build_stage_profile(stage: str, row_count: Column) -> Column:
        def count_distinct_keys(key: str) -> Column:
            # Wrap the key in a struct so that null is counted as a distinct value.
            return count_distinct(when(row_count > 0, struct(key)))

        return struct(
            lit(stage).alias("stage"),
            sum_counts(row_count).alias("n_rows"),
            count_distinct_keys("store_nbr").alias("n_stores"),
            count_distinct_keys("family").alias("n_categories"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )

    stages = array(
        build_stage_profile("loaded", col("n_rows")),
        build_stage_profile("clean", inclusive_day_count("first_date", "last_date")),
    )
    return series_spans(sales).agg(stages.alias("stages")).select(inline("stages"))


def dimension_values(df: DataFrame) -> DataFrame:
    """Return the distinct stores and categories, numbered in ascending order per dimension."""
    values_df = (
        df.groupingSets([[key] for key in SERIES_KEYS], *SERIES_KEYS)
        .agg(
            when(grouping("family") == 0, "family")
            .otherwise("store_nbr")
            .alias("dimension")
        )
        .withColumn("value", coalesce(col("store_nbr").cast("string"), "family"))
        .filter(col("value").isNotNull())
    )
    numbered_df = with_position(
        values_df, ascending(*SERIES_KEYS), within=["dimension"]
    )
    return numbered_df.select("dimension", "position", "value").orderBy(
        "dimension", "position"
    )


def approx_monthly_profile(sales: DataFrame) -> DataFrame:
    """Return monthly row counts and approximate distinct counts of stores, series and keys.

    Only sketches are shuffled. Far more rows than keys indicates duplicate records. Theta sketches
    keep the smallest hashes, so estimates are unaffected by row order or duplicates.
    """

    def hash_columns(*names: str) -> Column:
        # xxhash64 skips nulls, so add null flags to make null a distinct value.
        return xxhash64(*names, *(isnull(name) for name in names))

    key_hashes = {
        "n_stores": hash_columns("store_nbr"),
        "n_series": hash_columns(*SERIES_KEYS),
        "n_keys": hash_columns("date", *SERIES_KEYS),
    }
    fields = [
        month_start("date").alias("month"),
        *(expr.alias(name) for name, expr in key_hashes.items()),
    ]
    # A plain select would be collapsed into the sketch aggregate, which evaluates its inputs in
    # interpreted mode. ``inline`` keeps the hashing in generated code and halves the query time.
    hashed_df = sales.select(inline(array(struct(*fields))))
    return hashed_df.groupBy("month").agg(
        count("*").alias("n_rows"),
        *(
            theta_sketch_estimate(theta_sketch_agg(name, _SKETCH_BITS)).alias(name)
            for name in key_hashes
        ),
    )
