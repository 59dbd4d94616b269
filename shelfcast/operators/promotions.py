"""Compare sales on promotion and non-promotion days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    percentile_approx,
    try_divide,
    when,
)

from shelfcast.functions.calendar import days_since_sunday
from shelfcast.functions.labels import promotion_label
from shelfcast.functions.measures import nan_to_null, is_on_promotion, total
from shelfcast.operators.joins import join_stores
from shelfcast.schema import MEASURES, SALES_COLUMNS, SERIES_KEYS, require_columns

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def promotion_effect(df: DataFrame) -> DataFrame:
    """Compute mean sales, total sales and row count, with and without promotion.

    In raw data, rows with a missing promotion count form a third group, and rows with
    missing sales count as observations but are excluded from the mean.
    """
    require_columns(df.columns, MEASURES)
    by_promotion = df.withColumn("promotion_day", is_on_promotion()).groupBy(
        "promotion_day"
    )
    return by_promotion.agg(
        promotion_label("promotion_day").alias("label"),
        avg(nan_to_null("sales")).alias("average_sales"),
        total("sales").alias("total_sales"),
        count("*").alias("observations"),
    )


def promotion_lift(clean_df: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the promotion effect per category and store type; ``lift`` is the ratio of means."""
    series_df = join_stores(_split_by_promotion(clean_df), stores, ["type"])
    return series_df.groupBy("family", "type").agg(
        F.sum("promotion_days").alias("promotion_days"),
        F.sum("other_days").alias("other_days"),
        _pooled_mean_sales("promotion").alias("promotion_average"),
        _pooled_mean_sales("other").alias("other_average"),
        try_divide(_pooled_mean_sales("promotion"), _pooled_mean_sales("other")).alias(
            "lift"
        ),
    )


def promotion_uplift(clean_df: DataFrame) -> DataFrame:
    """Estimate the incremental daily units sold on promotion in each category.

    ``plain_difference`` overstates promotions that run in large stores or on busy days. ``uplift``
    controls for this: it is the least-squares coefficient of the promotion flag with
    store-by-weekday fixed effects. That equals the mean of the within-stratum differences, weighted
    by the flag's sum of squares in each stratum, so the regression reduces to two aggregations.
    """
    strata_df = _split_by_promotion(clean_df, days_since_sunday("date"))
    promotion_days = col("promotion_days")
    other_days = col("other_days")
    mean_difference = try_divide("promotion_sales", promotion_days) - try_divide(
        "other_sales", other_days
    )
    weight = promotion_days * other_days / (promotion_days + other_days)
    return strata_df.groupBy("family").agg(
        F.sum(promotion_days + other_days).alias("observations"),
        F.sum(promotion_days).alias("promotion_days"),
        try_divide(F.sum(weight * mean_difference), F.sum(weight)).alias("uplift"),
        (_pooled_mean_sales("promotion") - _pooled_mean_sales("other")).alias(
            "plain_difference"
        ),
    )


def sales_quantiles(clean_df: DataFrame) -> DataFrame:
    """Approximate the median and upper quantiles of daily sales per category and promotion flag."""
    quantiles = percentile_approx("sales", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return clean_df.groupBy("family", is_on_promotion().alias("promotion_day")).agg(
        count("*").alias("observations"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def _split_by_promotion(clean_df: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate days and sales with and without promotion, per series and any ``extra_keys``."""
    require_columns(clean_df.columns, SALES_COLUMNS)
    is_promoted = is_on_promotion()
    sales = col("sales")
    return clean_df.groupBy(*SERIES_KEYS, *extra_keys).agg(
        count_if(is_promoted).alias("promotion_days"),
        count_if(~is_promoted).alias("other_days"),
        total(when(is_promoted, sales)).alias("promotion_sales"),
        total(when(~is_promoted, sales)).alias("other_sales"),
    )


def _pooled_mean_sales(prefix: str) -> Column:
    return try_divide(F.sum(f"{prefix}_sales"), F.sum(f"{prefix}_days"))
