"""Tests for the ARIMA and additive models on simulated series with known ground truth."""

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from shelfcast.forecasting import additive, arima, fitting, whittle
from tests.builders import settings
from tests.simulation import WEEKLY_PATTERN, fit_all, gaussian_noise, simulate_arma


def fit_additive(sales: np.ndarray, horizon: int, **options: float) -> dict:
    model = additive.fit_additive(sales, **options)
    return model | next(additive.predict_additive(model, horizon, horizon))


@pytest.mark.parametrize(
    ("ar", "ma"),
    [
        ({1: 0.7}, {}),
        ({}, {1: 0.6, 2: 0.3}),
        ({1: 0.5, 7: 0.6, 8: -0.3}, {}),
        ({1: 1.0}, {1: -0.7}),
        ({1: 1.0, 7: 1.0, 8: -1.0}, {1: -0.4, 7: -0.6, 8: 0.24}),
    ],
    ids=["ar", "ma", "seasonal ar", "integrated ma", "twice differenced"],
)
def test_arima_approximates_true_model(spark, ar, ma):
    series, optimal_forecasts = zip(
        *(simulate_arma(ar, ma, 1000, seed) for seed in range(10))
    )
    fits = fit_all(spark, series)
    assert (
        np.mean(
            [
                abs(fit["forecast"][0] - expected)
                for fit, expected in zip(fits, optimal_forecasts)
            ]
        )
        < 0.15
    )
    assert np.mean([fit["sigma2"] for fit in fits]) == approx(1, abs=0.05)


def test_arima_coefficients_follow_standard_sign_convention(spark):
    fits = fit_all(
        spark, [simulate_arma({1: 0.7}, {7: 0.5}, 3000, seed)[0] for seed in range(10)]
    )
    true_order_fits = [
        f
        for f in fits
        if (f["p"], f["q"], f["seasonal_p"], f["seasonal_q"]) == (1, 0, 0, 1)
    ]
    assert len(true_order_fits) >= 3
    for fit in true_order_fits:
        assert fit["coefficients"] == approx([0.7, 0.5, 50], rel=0.1)


@pytest.mark.parametrize("method", fitting.METHODS)
def test_non_convergence_is_reported_in_status(spark, monkeypatch, method):
    monkeypatch.setattr(whittle, "MAX_ITERATIONS", 2)
    monkeypatch.setattr(additive, "_MAX_VARIANCE_UPDATES", 1)
    (fit,) = fit_all(
        spark, [np.resize(WEEKLY_PATTERN, 90) + gaussian_noise(90)], 3, method
    )
    assert (fit["status"], len(fit["forecast"])) == (fitting.NOT_CONVERGED, 3)


@pytest.mark.parametrize(
    ("method", "predict"),
    [
        (fitting.ARIMA, arima.predict_arima),
        (fitting.ADDITIVE, additive.predict_additive),
    ],
)
def test_forecast_is_independent_of_chunk_size(spark, monkeypatch, method, predict):
    values = simulate_arma(
        {1: 1.0, 7: 1.0, 8: -1.0}, {1: -0.4, 7: -0.6, 8: 0.24}, 300, 1
    )[0]
    (fit,) = fit_all(spark, [values], 40, method)
    unchunked = next(predict(fit, 40, 40))
    for name in ("forecast", "variance"):
        chunks = [chunk[name] for chunk in predict(fit, 40, 3)]
        assert np.concatenate(chunks) == approx(unchunked[name], rel=1e-12)

    monkeypatch.setattr(additive, "_DAYS_AT_ONCE", 17)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert fit_all(spark, [values], 40, method)[0]["forecast"] == approx(
            fit["forecast"], 1e-4
        )


def test_random_walk_error_variance_grows_linearly():
    random_walk = dict.fromkeys(fitting.ORDERS, 0) | {
        "d": 1,
        "coefficients": [0.5],
        "state": [10.0],
    }
    (prediction,) = arima.predict_arima(random_walk | {"sigma2": 2.0}, 3, 3)
    assert (prediction["forecast"].tolist(), prediction["variance"].tolist()) == (
        [10.5, 11, 11.5],
        [2, 4, 6],
    )


def test_strong_yearly_seasonality_is_stable_with_one_extra_day_of_history():
    truth = 100 + 40 * np.sin(2 * np.pi * np.arange(760) / 365.25 + 1)
    history = truth[:730] + 5 * gaussian_noise(730)
    full_forecast, trimmed_forecast = (
        fit_additive(values, 30)["forecast"] for values in (history, history[1:])
    )

    assert trimmed_forecast == approx(full_forecast, abs=0.2)
    assert trimmed_forecast == approx(truth[730:], abs=3)
    assert np.abs(fit_additive(history, 30, yearly_prior=1e-6)["yearly"]).max() < 0.01


@pytest.mark.parametrize("method", fitting.METHODS)
def test_extrapolates_linear_trend_with_weekly_seasonality(spark, method):
    truth = 100 + 0.2 * np.arange(830) + np.resize(WEEKLY_PATTERN, 830)
    history = truth[:800] + 0.5 * gaussian_noise(800)
    long_forecast, short_forecast = (
        fit_all(spark, [history], horizon, method)[0]["forecast"] for horizon in (30, 5)
    )
    assert long_forecast == approx(truth[800:], abs=1)
    assert short_forecast == approx(long_forecast[:5], rel=1e-12)


def test_additive_model_recovers_changepoint_and_yearly_seasonality():
    days = np.arange(1230)
    yearly = 10 * np.sin(2 * np.pi * days / 365.25)
    truth = 100 + 0.1 * days - 0.25 * np.maximum(days - 600, 0) + yearly
    fit = fit_additive(truth[:1200] + gaussian_noise(1200), 30)

    assert fit["forecast"] == approx(truth[1200:], abs=1)
    assert fit["yearly"] == approx(yearly[1200:], abs=1)
    assert np.diff(fit["trend"]) == approx(-0.15, abs=0.01)
    days_before_end, *_ = min(
        fit["changepoints"], key=lambda changepoint: changepoint[-1]
    )
    assert abs(days_before_end - 600) < 40 and len(fit["changepoints"]) < 25


def test_additive_model_preserves_date_alignment_across_gaps():
    truth = 100 + np.resize(WEEKLY_PATTERN, 807)
    history = truth[:800].copy()
    history[5:790:3] = history[400:433] = np.nan
    assert fit_additive(history, 7)["forecast"] == approx(truth[800:], abs=0.01)


def test_additive_forecast_stays_near_mean_for_short_history():
    assert fit_additive(100 + 10 * gaussian_noise(60), 30)["forecast"] == approx(
        100, abs=20
    )


EDGE_CASE_SERIES = {
    "one sale": np.eye(60)[30],
    "last day only": np.eye(400)[-1] * 1e6,
    "step": np.repeat([0.0, 9.0], 45),
    "line": np.arange(61.0),
    "parabola": np.arange(90.0) ** 2,
    "weekly cubic": np.arange(90.0) ** 3
    + 1e5 * np.resize(WEEKLY_PATTERN, 90)
    + gaussian_noise(90),
    "alternating": np.resize([5.0, -5.0], 100),
    "huge": 1e140 * gaussian_noise(70),
    "tiny": 1e-200 * gaussian_noise(70),
    "infinite": np.append(gaussian_noise(70), [np.inf, -np.inf, np.nan]),
}


@pytest.mark.parametrize("method", fitting.METHODS)
def test_edge_case_series_produce_finite_models(spark, method):
    for name, fit in zip(
        EDGE_CASE_SERIES, fit_all(spark, [*EDGE_CASE_SERIES.values()], 30, method)
    ):
        assert np.isfinite(
            [*fit["forecast"], *fit["coefficients"], fit["sigma2"]]
        ).all(), name
        assert (fit["status"] == fitting.INFINITE_SALES_IGNORED) == (name == "infinite")


def test_numerical_failure_is_reported_in_status(monkeypatch):
    def raise_singular_matrix(*_):
        raise np.linalg.LinAlgError("Singular matrix")

    monkeypatch.setattr(np.linalg, "solve", raise_singular_matrix)
    arima_spec = {
        "d": 0,
        "seasonal_d": 0,
        "terms": [[], [0.5], [], []],
        "converged": True,
    }
    fit = fitting.fit_series(
        pa.array(gaussian_noise(60)), fitting.ARIMA, 30, arima_spec
    )
    assert fit == {"status": "failed: Singular matrix"}


def test_memory_error_is_reported_in_status(monkeypatch):
    def raise_memory_error(*_):
        raise MemoryError("Unable to allocate")

    monkeypatch.setattr(np.linalg, "solve", raise_memory_error)
    fit = fitting.fit_series(pa.array(gaussian_noise(60)), fitting.ADDITIVE, 30)
    assert fit == {"status": "failed: Unable to allocate"}


def test_fourier_terms_are_precomputed_and_accurate_over_many_years(monkeypatch):
    vander, vander_calls = np.vander, []
    monkeypatch.setattr(
        np, "vander", lambda *a, **k: vander_calls.append(1) or vander(*a, **k)
    )
    fit = fit_additive(np.resize(WEEKLY_PATTERN, 4000) + gaussian_noise(4000), 1500)

    future_days = np.arange(4000, 5500)
    coefs = fit["coefficients"]
    for name, period, seasonal_coefs in [
        ("weekly", 7, coefs[-26:-20]),
        ("yearly", 365.25, coefs[-20:]),
    ]:
        angles = (
            2
            * np.pi
            / period
            * np.outer(future_days, np.arange(len(seasonal_coefs) // 2) + 1)
        )
        assert fit[name] == approx(
            np.hstack([np.sin(angles), np.cos(angles)]) @ seasonal_coefs, abs=1e-9
        )
    assert not vander_calls


@pytest.mark.parametrize(("d", "regressions"), [(0, 1), (1, 2), (2, 1)])
def test_build_arima_model_runs_only_required_regressions(monkeypatch, d, regressions):
    solve = np.linalg.solve
    eigvals = np.linalg.eigvals
    calls = []
    monkeypatch.setattr(
        np.linalg, "solve", lambda *a: calls.append("solve") or solve(*a)
    )
    monkeypatch.setattr(
        np.linalg, "eigvals", lambda *a: calls.append("roots") or eigvals(*a)
    )
    model = arima.build_arima_model(
        50 + gaussian_noise(300), d, 0, [[0.3, -0.2], [-0.6, 0.1], [], []]
    )

    assert calls == ["solve"] * regressions
    assert model["coefficients"] == approx(
        [-0.3, 0.2, -0.6, 0.1, 0 if d else 50], rel=0.01
    )
