"""Helpers for simulating time series and fitting many of them in a single Spark job."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shelfcast.forecasting.fitting import ARIMA, fit_models
from tests.builders import table

WEEKLY_PATTERN = np.array([9.0, -4, -3, -2, -1, 0, 1])


def gaussian_noise(n: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=n)


def simulate_arma(ar: dict[int, float], ma: dict[int, float], n: int, seed: int):
    """Return an ARMA series and its optimal one-step forecast, given coefficients keyed by lag."""
    shocks = np.append(gaussian_noise(n + 200, seed), 0)
    values = np.zeros(len(shocks))
    for t in range(20, len(values)):
        values[t] = shocks[t] + sum(coef * values[t - lag] for lag, coef in ar.items())
        values[t] += sum(coef * shocks[t - lag] for lag, coef in ma.items())
    return 50 + values[200:-1], 50 + values[-1]


def histories(spark: SparkSession, series: Sequence[np.ndarray]) -> DataFrame:
    """Build a DataFrame with one store's sales history per array, numbering stores from 0."""
    rows = [(store, "TEA", sales, len(sales)) for store, sales in enumerate(series)]
    return table(
        spark,
        "store_nbr bigint, family string, sales array<double>, n_obs bigint",
        rows,
    )


def fit_all(
    spark: SparkSession,
    series: Sequence[np.ndarray],
    horizon: int = 1,
    method: str = ARIMA,
) -> list[dict]:
    """Fit a model to each array and return the results in input order."""
    fits_df = fit_models(histories(spark, series), [method], horizon)
    return fits_df.toArrow().sort_by("store_nbr").to_pylist()
