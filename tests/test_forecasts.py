"""Tests for the forecasting jobs: output shape, invariants and holdout accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, median
from pytest import approx

from shelfcast import ADDITIVE, ARIMA
from shelfcast.forecasting.backtest import run_backtest
from shelfcast.forecasting.fitting import METHODS, ORDERS
from shelfcast.forecasting.planning import (
    forecast_category_demand,
    forecast_from_models,
    serve_forecast_requests,
)
from shelfcast.queries import forecasts
from shelfcast.schema import SERIES_KEYS
from shelfcast.sources.parquet import read_table
from tests.builders import (
    NAN,
    bookings,
    collect_column,
    day,
    series,
    table,
    collect_tuples,
)
from tests.comparison import assert_same_table

WEEKLY_PATTERN = [30, 4, 5, 6, 7, 8, 20]
NOISY_SERIES = np.random.default_rng(0).poisson(np.resize(WEEKLY_PATTERN, 140)).tolist()
TREND_REVERSAL_SERIES = [500 - abs(n - 70) * 3 for n in range(140)]


@pytest.fixture(scope="module")
def sales(spark):
    """Return sales series that end on day 140, except for one that ends on day 130."""
    return bookings(
        spark,
        series([2.5] * 60, 1, "constant", start=81),
        series([NAN] * 60, None, None, start=81),
        series([1] * 59, 1, "short", start=82),
        series({1: 4, 140: 6, None: 9}, 1, "sparse"),
        series(WEEKLY_PATTERN * 110, 1, "weekly", start=-629),
        series(TREND_REVERSAL_SERIES, 1, "turning"),
        series(NOISY_SERIES, 1, "noisy"),
        series(NOISY_SERIES[:130], 2, "noisy"),
    )


def of(df, family, store=1):
    return df.where(
        col("family").eqNullSafe(family) & col("store_nbr").eqNullSafe(store)
    )


def test_serves_very_long_and_short_horizons_together(spark, sales):
    horizons = {1: 300_000, 2: 3, 3: 1024, 4: 1025}
    requests = [
        (request_id, 1, "weekly", horizon, True)
        for request_id, horizon in horizons.items()
    ]
    responses = serve_forecast_requests(
        sales, table(spark, "forecast_requests", requests)
    ).toArrow()
    groups = responses.to_pandas().sort_values("date").groupby(["request_id", "method"])

    assert groups.ngroups == 8
    for (request_id, method), group in groups:
        assert group.date.tolist() == [
            day(141 + n) for n in range(horizons[request_id])
        ]
        longest_forecast = groups.get_group((1, method)).forecast
        assert group.forecast.tolist() == longest_forecast[: len(group)].tolist()
        assert group.forecast.to_numpy()[-7:] == approx(
            np.resize(WEEKLY_PATTERN, len(group))[-7:], abs=0.1
        )


def test_backtest_does_not_leak_holdout_data(spark):
    altered_series = NOISY_SERIES[:110] + [1000] * 30
    sales = bookings(
        spark,
        series(NOISY_SERIES, 1),
        series(altered_series, 2),
        series(NOISY_SERIES[:89], 3),
    )
    daily_results = run_backtest(sales).days
    original = of(daily_results, "TEA", 1)
    altered = of(daily_results, "TEA", 2)
    sort_cols = ("method", "date")
    assert collect_column(original, "forecast", *sort_cols) == collect_column(
        altered, "forecast", *sort_cols
    )
    assert collect_column(original, "actual", *sort_cols) == NOISY_SERIES[110:] * 2
    assert (
        collect_column(original, "baseline", *sort_cols)
        == np.resize(NOISY_SERIES[103:110], 30).tolist() * 2
    )
    assert collect_column(original, "date", *sort_cols)[0] == day(111)
    assert of(daily_results, "TEA", 3).isEmpty()


def test_both_methods_beat_seasonal_naive_baseline(spark, larger_sample_dir):
    errors = forecasts.forecast_accuracy(spark, larger_sample_dir)
    median_ratios = dict(errors.groupBy("method").agg(median("error_ratio")).collect())
    assert median_ratios[ARIMA] < 0.9 and median_ratios[ADDITIVE] < 0.9


def test_differencing_orders_match_seasonality_and_stationarity_tests(
    spark, larger_sample_dir
):
    def collect_by_series(query):
        rows = query(spark, larger_sample_dir).collect()
        return {(row.store_nbr, row.family): row for row in rows}

    seasonality = collect_by_series(forecasts.weekly_seasonal_strength)
    differencing = collect_by_series(forecasts.arima_differencing)
    for key, model in collect_by_series(forecasts.arima_order_search).items():
        assert model.seasonal_d == seasonality[key].seasonal
        assert model.seasonal_d or model.d == differencing[key].d


@pytest.mark.parametrize(
    ("query", "eligible", "rows_each"),
    [
        (forecasts.forecast_sales, "eligible", 60),
        (forecasts.forecast_arima, "eligible", 30),
        (forecasts.forecast_additive, "eligible", 30),
        (forecasts.uncleaned_forecast, "eligible_uncleaned", 60),
    ],
)
def test_forecasts_every_eligible_edge_case_series(
    spark, awkward_dir, query, eligible, rows_each
):
    expected = (
        forecasts.forecast_eligibility(spark, awkward_dir)
        .where(eligible)
        .select(
            *SERIES_KEYS, "forecast_from", "forecast_to", lit(rows_each).cast("bigint")
        )
    )
    actual = (
        query(spark, awkward_dir)
        .where("abs(forecast) < 1e6")
        .groupBy(*SERIES_KEYS)
        .agg(F.min("date"), F.max("date"), count("*"))
    )
    assert not actual.isEmpty()
    assert_same_table(actual.toDF(*expected.columns), expected)


def test_stored_models_have_complete_finite_parameters(spark, awkward_dir):
    models = forecasts.forecast_models(spark, awkward_dir).collect()
    assert {model.method for model in models} == set(METHODS)
    for model in models:
        assert np.isfinite(model.coefficients).all() and 0 <= model.sigma2 < np.inf
        if model.method == ARIMA:
            num_terms = model.p + model.q + model.seasonal_p + model.seasonal_q
            assert len(model.coefficients) == num_terms + 1


def test_empty_sales_yield_no_forecasts_and_reject_all_requests(spark, empty_dir):
    assert forecasts.forecast_overlay(spark, empty_dir).isEmpty()
    assert forecasts.category_forecast(spark, empty_dir).isEmpty()
    assert forecasts.forecast_refresh(spark, empty_dir).isEmpty()
    responses = forecasts.forecast_requested_series(spark, empty_dir)
    assert set(collect_column(responses, "status")) == {"bad_horizon", "too_short"}
