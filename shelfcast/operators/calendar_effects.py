"""Weekday and holiday effects on sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide, when

from shelfcast.functions.calendar import days_since_sunday
from shelfcast.operators.joins import join_lookup, join_stores, rename_holiday_columns
from shelfcast.schema import SERIES_KEYS

# Holiday locales in order of precedence, mapped to the store attribute that locale_name joins on.
HOLIDAY_SCOPES = {"National": None, "Regional": "state", "Local": "city"}
ORDINARY_DAY = "Ordinary"
# Calendar entries of this type are make-up working days, not holidays.
WORK_DAY = "Work Day"


def weekday_profile(clean_df: DataFrame) -> DataFrame:
    """Compute mean sales per series and weekday (1 is Sunday), and its ratio to the series mean."""
    weekday_totals = clean_df.groupBy(
        *SERIES_KEYS, (days_since_sunday("date") + 1).alias("weekday")
    ).agg(count("*").alias("n_days"), F.sum("sales").alias("sales"))
    series_window = Window.partitionBy(*SERIES_KEYS)
    weekday_mean = col("sales") / col("n_days")
    series_mean = F.sum("sales").over(series_window) / F.sum("n_days").over(
        series_window
    )
    return weekday_totals.select(
        *SERIES_KEYS,
        "weekday",
        "n_days",
        weekday_mean.alias("average_sales"),
        try_divide(weekday_mean, series_mean).alias("weekday_index"),
    )


def with_day_type(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``day_kind``: the broadest holiday locale for the row's city and state, or ``Ordinary``.

    Transferred holidays are excluded because they were observed on another date.
    """
    observed_holidays = rename_holiday_columns(holidays).filter(
        ~col("transferred").eqNullSafe(True) & ~col("holiday_type").eqNullSafe(WORK_DAY)
    )
    labelled = df
    for locale, attribute in HOLIDAY_SCOPES.items():
        location_columns = [col("locale_name").alias(attribute)] if attribute else []
        holiday_keys = observed_holidays.filter(col("holiday_locale") == locale).select(
            "date", *location_columns
        )
        locale_lookup = holiday_keys.distinct().withColumn(locale, lit(locale))
        labelled = join_lookup(labelled, locale_lookup, holiday_keys.columns)
    day_kind = coalesce(*HOLIDAY_SCOPES, lit(ORDINARY_DAY))
    return labelled.select(*df.columns, day_kind.alias("day_kind"))


def holiday_effect(
    clean_df: DataFrame, stores: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compute mean sales per category and day type; ``lift`` is the ratio to ordinary days."""
    with_location = join_stores(
        clean_df.select(*SERIES_KEYS, "date", "sales"), stores, ["city", "state"]
    )
    day_type_stats = (
        with_day_type(with_location, holidays)
        .groupBy("family", "day_kind")
        .agg(count("*").alias("observations"), avg("sales").alias("average_sales"))
    )
    ordinary_day_mean = when(col("day_kind") == ORDINARY_DAY, col("average_sales"))
    baseline = F.max(ordinary_day_mean).over(Window.partitionBy("family"))
    return day_type_stats.withColumn("lift", try_divide("average_sales", baseline))
