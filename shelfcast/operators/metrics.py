"""Per-series analysis: moving averages, changes, peaks and summary metrics."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnan,
    lag,
    lead,
    stddev_samp,
    try_divide,
    when,
)

from shelfcast.functions.measures import (
    nan_to_null,
    is_on_promotion,
    percent_change,
    total,
)
from shelfcast.operators.filters import FilterValues, filter_series
from shelfcast.operators.ordering import (
    MAX_GROUP_ROWS,
    WindowColumns,
    ascending,
    order_by_sales_desc,
    with_chunked_windows,
    top_n,
)
from shelfcast.operators.trends import moving_average
from shelfcast.schema import (
    MEASURES,
    SALES_COLUMNS,
    SERIES_KEYS,
    require_columns,
    require_positive,
)

METRIC_WINDOW = 7
KEY_METRICS = ("total_sales", "average_sales", "max_sales", "promotion_share")

# Sort columns for raw rows. Any that are absent from the input are skipped.
_RAW_ROW_ORDER = ("date", "row_id", *MEASURES, "holiday_seq")


@dataclass(frozen=True)
class SalesMetrics:
    """Lazy views over one window pass. Spark prunes the window columns a view does not use."""

    enriched: DataFrame
    keys: Sequence[str]
    as_booked: bool
    max_series_rows: int

    @property
    def time_series(self) -> DataFrame:
        """The input rows with moving average, change, promotion flag and peak flag."""
        return self.enriched.drop("is_first", "is_last")

    @property
    def metrics(self) -> DataFrame:
        """One row per series: summary statistics, promotion share, peaks and overall change."""
        first_sales, last_sales = (
            F.max(when(col(flag), col("sales"))) for flag in ("is_first", "is_last")
        )
        # The intervals between consecutive peaks sum to the days from the first peak to the last.
        peak_date = when(col("peak"), col("date"))
        avg_peak_interval = try_divide(
            datediff(F.max(peak_date), F.min(peak_date)), count(peak_date) - 1
        )
        return self.enriched.groupBy(*self.keys).agg(
            total("sales").alias("total_sales"),
            avg("sales").alias("average_sales"),
            F.max("sales").alias("max_sales"),
            F.min("sales").alias("min_sales"),
            stddev_samp("sales").alias("sales_sd"),
            avg(col("promotion_day").cast("double")).alias("promotion_share"),
            count_if("peak").alias("number_of_peaks"),
            last_sales.alias("last_sales"),
            first_sales.alias("first_sales"),
            percent_change(last_sales, first_sales).alias("total_change_pct"),
            avg_peak_interval.alias("average_days_between_peaks"),
        )

    @property
    def peaks(self) -> DataFrame:
        """One row per peak, with the days since the series' previous peak (0 on the same date)."""

        def build_interval_columns(window_spec: WindowSpec) -> dict[str, Column]:
            return {
                "days_between_peaks": datediff("date", lag("date").over(window_spec))
            }

        peaks_df = self.enriched.filter("peak")
        peaks_df = _with_series_windows(
            peaks_df,
            self.keys,
            build_interval_columns,
            1,
            self.as_booked,
            self.max_series_rows,
        )
        return peaks_df.select(*self.keys, "date", "sales", "days_between_peaks")


def sales_metrics(
    df: DataFrame,
    window: int = METRIC_WINDOW,
    *,
    keys: Sequence[str] = SERIES_KEYS,
    as_booked: bool = False,
    max_series_rows: int = MAX_GROUP_ROWS,
) -> SalesMetrics:
    """Compute per-series metrics for a clean table of any grain; ``window`` is measured in rows.

    A peak is strictly greater than both adjacent rows. A nonexistent neighbour counts as lower, so
    series endpoints can be peaks, while plateaus never are. The peak flag is null when a missing
    value makes it indeterminate.

    Set ``as_booked`` for raw rows, which may have duplicate dates. Rows are then processed in file
    order within a date, and a series larger than ``max_series_rows`` is split across tasks.
    """
    require_columns(df.columns, SALES_COLUMNS)
    require_positive(window=window)
    df = df.withColumns({name: nan_to_null(name) for name in MEASURES})

    def build_window_columns(window_spec: WindowSpec) -> dict[str, Column]:
        # NaN sales are null by now, so a NaN sentinel tells a series boundary from a missing value.
        return {
            "moving_average": moving_average(window_spec, window),
            "_before": lag("sales", default=math.nan).over(window_spec),
            "_after": lead("sales", default=math.nan).over(window_spec),
        }

    df = _with_series_windows(
        df, keys, build_window_columns, max(window - 1, 1), as_booked, max_series_rows
    )
    sales = col("sales")
    previous_sales = nan_to_null("_before")

    def exceeds(neighbour_col: str) -> Column:
        return isnan(neighbour_col) | (sales > col(neighbour_col))

    enriched_df = df.withColumns(
        {
            "previous_sales": previous_sales,
            "sales_change": sales - previous_sales,
            "sales_change_pct": percent_change(sales, previous_sales),
            "promotion_day": is_on_promotion(),
            "peak": when(sales.isNotNull(), exceeds("_before") & exceeds("_after")),
            "is_first": isnan("_before"),
            "is_last": isnan("_after"),
        }
    )
    return SalesMetrics(
        enriched_df.drop("_before", "_after"), keys, as_booked, max_series_rows
    )


def top_series(
    metrics: DataFrame,
    n: int = 10,
    stores: FilterValues = None,
    categories: FilterValues = None,
    *,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return key metrics for the ``n`` best-selling series in the given stores and categories."""
    filtered_df = filter_series(metrics, stores, categories).select(
        *within, *SERIES_KEYS, *KEY_METRICS
    )
    top_df = top_n(filtered_df, order_by_sales_desc(*SERIES_KEYS), n, within)
    return top_df.select(*within, "position", *SERIES_KEYS, *KEY_METRICS)


def metrics_preview(metrics: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` metric rows in key order, to preview a run's output."""
    return metrics.orderBy(*ascending(*SERIES_KEYS)).limit(n)


def _with_series_windows(
    df: DataFrame,
    keys: Sequence[str],
    columns: WindowColumns,
    preceding: int,
    as_booked: bool,
    max_series_rows: int,
) -> DataFrame:
    """Add window ``columns`` that look up to ``preceding`` rows back and one row ahead."""
    if as_booked:
        order = ascending(*(name for name in _RAW_ROW_ORDER if name in df.columns))
        window_options = {
            "preceding": preceding,
            "following": 1,
            "max_group_rows": max_series_rows,
        }
        return with_chunked_windows(df, keys, order, columns, **window_options)
    # Spark sorts fastest when the highest-cardinality key comes first.
    partition_keys = sorted(keys, key=lambda key: key != "store_nbr")
    return df.withColumns(
        columns(Window.partitionBy(*partition_keys).orderBy(*ascending("date")))
    )
