"""Seasonal strength and KPSS tests, which determine how a series is differenced.

Each test has its own report, computed as a column expression on the sales array. Spark interprets
these expressions element by element, so ``with_differencing``, which feeds the order search, uses
NumPy instead and computes the same sums in the same order.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    floor,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfcast.forecasting.arima import PERIOD
from shelfcast.forecasting.histories import MIN_HISTORY_DAYS
from shelfcast.functions.measures import array_sum
from shelfcast.schema import SERIES_KEYS

# The standard seasonal strength threshold, and the 5% critical value of the KPSS level test.
SEASONAL_THRESHOLD = 0.64
KPSS_CRITICAL_VALUE = 0.463
MAX_DIFFERENCES = 2

_DIFFERENCING_RESULT_TYPE = pa.struct(
    {"stationary": pa.list_(pa.float64()), "seasonal_d": pa.int32(), "d": pa.int32()}
)


def with_differencing(df: DataFrame, values: Column) -> DataFrame:
    """Add the differencing orders ``seasonal_d`` and ``d``, and the result as ``stationary``.

    Arrays with strong weekly seasonality are seasonally differenced first. Null ``values`` are not
    differenced.
    """
    differenced = arrow_udf(
        _difference_batch, from_arrow_type(_DIFFERENCING_RESULT_TYPE)
    )(values)
    fields = {
        name: col("_differenced")[name] for name in _DIFFERENCING_RESULT_TYPE.names
    }
    return (
        df.withColumn("_differenced", differenced)
        .withColumns(fields)
        .drop("_differenced")
    )


def compute_weekly_seasonality(histories: DataFrame) -> DataFrame:
    """Return the weekly seasonal ``strength`` and ``seasonal`` flag of each forecastable series."""
    strength = seasonal_strength(array_compact("sales")).alias("strength")
    strengths = _filter_forecastable(histories).select(*SERIES_KEYS, strength)
    return strengths.withColumn(
        "seasonal", _exceeds_threshold(col("strength"), SEASONAL_THRESHOLD)
    )


def compute_differencing_order(histories: DataFrame) -> DataFrame:
    """Return the order ``d``, at most 2, that makes each forecastable series level-stationary.

    Also returns the KPSS statistics before and after differencing.
    """
    observed = _filter_forecastable(histories).withColumn(
        "stationary", array_compact("sales")
    )
    return _difference_until_stationary(observed).select(
        *SERIES_KEYS, "d", "first_statistic", "last_statistic"
    )


def seasonal_strength(values: Column) -> Column:
    """Return the fraction of an array's variance explained by weekday; null if the variance is 0.

    Values are first detrended with a centred 7-day moving average. Requires at least two weeks.
    """

    def detrend(days: Column) -> Column:
        def detrend_window(start: Column) -> Column:
            week = [days[start + offset] for offset in range(PERIOD)]
            # Scaling by seven leaves the ratio unchanged and avoids rounding error from division.
            return (PERIOD - 1) * week.pop(PERIOD // 2) - sum(week[1:], week[0])

        return transform(sequence(lit(0), size(days) - PERIOD), detrend_window)

    def explained_variance_ratio(days: Column) -> Column:
        def weekday_sum_of_squares(start: Column) -> Column:
            indices = sequence(start, size(days) - 1, lit(PERIOD))
            return _let(transform(indices, lambda i: days[i]), _sum_squared_deviations)

        residual_ss = array_sum(
            transform(lit([*range(PERIOD)]), weekday_sum_of_squares)
        )
        return when(
            _is_non_constant(days),
            1 - try_divide(residual_ss, _sum_squared_deviations(days)),
        )

    # Rounding error can make a ratio of 0 slightly negative.
    return F.abs(_let(_let(values, detrend), explained_variance_ratio))


def kpss_statistic(values: Column) -> Column:
    """Return an array's KPSS level statistic (Kwiatkowski et al., 1992); null if it is constant.

    The Bartlett-weighted sum of autocovariances up to lag L equals the sum of squared moving sums
    of width L + 1, divided by that width, so the cost does not grow with the number of lags.
    """

    def compute_statistic(residuals: Column) -> Column:
        n = size(residuals)
        width = floor(3 * sqrt(n) / 13).cast("int") + 1
        zeros = array_repeat(lit(0.0), width)
        entering = concat(residuals, zeros)
        leaving = concat(zeros, residuals)
        moving_ss = _sum_squared_partial_sums(
            zip_with(entering, leaving, lambda new, old: new - old)
        )
        return try_divide(_sum_squared_partial_sums(residuals) * width, n * moving_ss)

    return _let(
        values,
        lambda array: when(
            _is_non_constant(array), _let(_subtract_mean(array), compute_statistic)
        ),
    )


def _filter_forecastable(histories: DataFrame) -> DataFrame:
    return histories.where(col("n_obs") >= MIN_HISTORY_DAYS)


def _difference_until_stationary(df: DataFrame) -> DataFrame:
    """Difference ``stationary`` while the KPSS test rejects stationarity, counting in ``d``."""
    stationary = col("stationary")
    statistic = col("last_statistic")
    is_non_stationary = _exceeds_threshold(statistic, KPSS_CRITICAL_VALUE)
    kpss = kpss_statistic(stationary)
    updates = {
        "stationary": when(
            is_non_stationary, _lagged_differences(stationary, 1)
        ).otherwise(stationary),
        "d": col("d") + is_non_stationary.cast("int"),
    }
    updated_statistic = when(is_non_stationary, kpss).otherwise(statistic)
    df = df.withColumns({"d": lit(0), "last_statistic": kpss})
    df = df.withColumn("first_statistic", statistic)
    for _ in range(MAX_DIFFERENCES):
        df = df.withColumns(updates).withColumn("last_statistic", updated_statistic)
    return df


def _lagged_differences(values: Column, lag: int) -> Column:
    def difference(array: Column) -> Column:
        shifted = F.slice(array, lag + 1, size(array))
        return transform(shifted, lambda value, i: value - array[i])

    return _let(values, difference)


def _subtract_mean(array: Column) -> Column:
    mean = array_sum(array) / size(array)
    return _let(
        mean, lambda mean_value: transform(array, lambda value: value - mean_value)
    )


def _sum_squared_deviations(array: Column) -> Column:
    return aggregate(_subtract_mean(array), lit(0.0), lambda acc, x: acc + x * x)


def _sum_squared_partial_sums(increments: Column) -> Column:
    """Return the sum of the squared cumulative sums of ``increments``, which must sum to 0."""

    def make_accumulator(running_sum: Column, sum_of_squares: Column) -> Column:
        return struct(running_sum.alias("running"), sum_of_squares.alias("squares"))

    def merge(acc: Column, x: Column) -> Column:
        running_sum = acc["running"]
        return make_accumulator(
            running_sum + x, acc["squares"] + running_sum * running_sum
        )

    return aggregate(increments, make_accumulator(lit(0.0), lit(0.0)), merge)["squares"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inside a lambda it would be recomputed per element."""
    return transform(F.array(value), body)[0]


def _is_non_constant(array: Column) -> Column:
    return array_min(array) != array_max(array)


def _exceeds_threshold(statistic: Column, threshold: float) -> Column:
    return coalesce(statistic > threshold, lit(False))


def _difference_batch(series: pa.Array) -> pa.Array:
    with np.errstate(all="ignore"):
        return pa.array(
            [_differenced(row) for row in series], _DIFFERENCING_RESULT_TYPE
        )


def _differenced(series: pa.ListScalar) -> tuple:
    if not series.is_valid or series.values.null_count:
        return series.as_py(), 0, 0
    values, d = series.values.to_numpy(), 0
    if is_seasonal := _has_weekly_seasonality(values):
        values = values[PERIOD:] - values[:-PERIOD]
    while d < MAX_DIFFERENCES and _is_non_stationary(values):
        values, d = np.diff(values), d + 1
    return values, int(is_seasonal), d


def _has_weekly_seasonality(values: np.ndarray) -> bool:
    """Return whether ``seasonal_strength`` exceeds its threshold. True for NaN, as in Spark."""
    n = len(values) - PERIOD + 1
    week = [values[offset : offset + n] for offset in range(PERIOD)]
    detrended = (PERIOD - 1) * week.pop(PERIOD // 2) - sum(week[1:], week[0])
    weekday = np.arange(n) % PERIOD
    means = np.bincount(weekday, detrended) / np.bincount(weekday)
    residual_ss = _sequential_sum(
        np.bincount(weekday, (detrended - means[weekday]) ** 2)
    )
    total_ss = _sequential_sum((detrended - _sequential_sum(detrended) / n) ** 2)
    is_weak = abs(1 - residual_ss / total_ss) <= SEASONAL_THRESHOLD
    return not (is_weak or total_ss == 0 or _is_constant(detrended))


def _is_non_stationary(values: np.ndarray) -> bool:
    """Return whether ``kpss_statistic`` exceeds its critical value. True for NaN, as in Spark."""
    n = len(values)
    residuals = values - _sequential_sum(values) / n
    width = int(3 * np.sqrt(n) / 13) + 1
    zeros = np.zeros(width)
    window_deltas = np.concatenate([residuals, zeros]) - np.concatenate(
        [zeros, residuals]
    )
    cumulative_ss, moving_ss = (
        _sequential_sum(x[:-1].cumsum() ** 2) for x in (residuals, window_deltas)
    )
    is_stationary = cumulative_ss * width / (n * moving_ss) <= KPSS_CRITICAL_VALUE
    return not (is_stationary or moving_ss == 0 or _is_constant(values))


def _sequential_sum(values: np.ndarray) -> np.float64:
    """Sum from left to right to match ``array_sum``. ``np.sum`` uses pairwise summation."""
    return values.cumsum()[-1]


def _is_constant(values: np.ndarray) -> bool:
    return (values == values[0]).all() or np.isnan(values).all()
