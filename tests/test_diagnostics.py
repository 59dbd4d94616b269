"""Tests for model diagnostics: fitted values, residuals and outlier days."""

import numpy as np
import pytest
from pytest import approx

from shelfcast import ADDITIVE, ARIMA
from shelfcast.forecasting import additive, arima
from shelfcast.forecasting.histories import series_histories
from shelfcast.queries import forecasts
from shelfcast.sources.parquet import read_table
from tests.builders import NAN, bookings, collect_column, series, collect_tuples
from tests.simulation import WEEKLY_PATTERN, gaussian_noise, simulate_arma

SERIES_WITH_SPIKE = (
    100
    + np.resize(WEEKLY_PATTERN, 200)
    + gaussian_noise(200).clip(-2, 2)
    + 40 * np.eye(200)[149]
).tolist()


@pytest.fixture(scope="module")
def sales(spark):
    return bookings(
        spark,
        series(SERIES_WITH_SPIKE, 1),
        series([0.1] * 70, 2),
        series([NAN] * 60, None, None),
        series([1] * 59, 3),
    )


def test_arima_fitted_values_equal_one_step_ahead_forecasts(monkeypatch):
    monkeypatch.setattr(arima, "_DAYS_AT_ONCE", 25)
    sales = simulate_arma(
        {1: 1.0, 7: 1.0, 8: -1.0}, {1: -0.4, 7: -0.6, 8: 0.24}, 400, 2
    )[0]
    terms = [[-0.2], [-0.4], [], [-0.99]]
    fitted = arima.fitted_arima(arima.build_arima_model(sales, 1, 1, terms), sales)

    assert np.isnan(fitted[:9]).all() and np.isfinite(fitted[9:]).all()
    for cutoff in (30, 61, 399):
        (prediction,) = arima.predict_arima(
            arima.build_arima_model(sales[:cutoff], 1, 1, terms), 1, 1
        )
        assert fitted[cutoff] == approx(prediction["forecast"][0])


def test_residual_variance_matches_model_variance_with_missing_values():
    sales = 100 + np.resize(WEEKLY_PATTERN, 300) + gaussian_noise(300)
    sales[5:290:4] = np.nan
    models = {
        arima.fitted_arima: arima.build_arima_model(
            sales, 0, 0, [[-0.3], [0.2], [-0.5], []]
        ),
        additive.fitted_additive: additive.fit_additive(sales),
    }
    for compute_fitted, model in models.items():
        assert np.nanmean((sales - compute_fitted(model, sales)) ** 2) == approx(
            model["sigma2"], rel=0.01
        )


def test_diagnostics_handle_edge_case_and_empty_tables(spark, awkward_dir, empty_dir):
    eligible = forecasts.forecast_eligibility(spark, awkward_dir).filter("eligible")
    diagnostics = forecasts.model_diagnostics(spark, awkward_dir)
    assert (
        diagnostics.count()
        == 2 * sum(collect_column(eligible, "clean_days", "family"))
        > 0
    )
    assert diagnostics.filter("NOT abs(fitted) < 1e6").isEmpty()
    assert forecasts.model_diagnostics(spark, empty_dir).isEmpty()
