"""Source tables for trend charts: daily sales with a trailing moving average."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, col

from shelfcast.operators.filters import FilterValues, filter_series
from shelfcast.operators.ordering import ascending
from shelfcast.operators.rollups import daily_rollup
from shelfcast.schema import SERIES_KEYS, require_positive

TREND_WINDOW = 14


def moving_average(window_spec: WindowSpec, window: int) -> Column:
    """Average sales over the current row and up to ``window - 1`` preceding rows, ignoring nulls."""
    require_positive(window=window)
    return avg("sales").over(window_spec.rowsBetween(1 - window, Window.currentRow))


def trend_lines(
    daily_sales: DataFrame, keys: Sequence[str], window: int = TREND_WINDOW
) -> DataFrame:
    """Compute a trend line per ``keys`` group. Expects at most one row per group and date."""
    window_spec = Window.partitionBy(*keys).orderBy(*ascending("date"))
    return daily_sales.select(
        *keys,
        "date",
        "sales",
        moving_average(window_spec, window).alias("moving_average"),
    )


def sales_trends(
    sales: DataFrame,
    store: FilterValues = None,
    categories: FilterValues = None,
    *,
    window: int = TREND_WINDOW,
    repair: bool = False,
) -> DataFrame:
    """Compute the trend of each category, across all stores or for the given store.

    A cleaned table of any grain is used as is, and ``window`` counts periods of that grain. Set
    ``repair`` to compute the trend of the cleaned daily sales directly from raw daily records.
    """
    daily_sales = daily_rollup(
        filter_series(sales, store, categories), ["family"], repair=repair
    )
    return trend_lines(daily_sales, ["family"], window).select(
        "date", "family", "sales", "moving_average"
    )


def store_trends(cleaned_sales: DataFrame, window: int = TREND_WINDOW) -> DataFrame:
    """Compute the trend of every store and category pair, excluding rows with a null store."""
    return trend_lines(
        cleaned_sales.filter(col("store_nbr").isNotNull()), SERIES_KEYS, window
    )
