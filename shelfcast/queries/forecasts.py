"""Queries for per-series forecasts, training data, fitted models and accuracy."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.forecasting import backtest, forecast, histories, planning, stationarity
from shelfcast.forecasting.fitting import ADDITIVE, ARIMA
from shelfcast.plans.forecasts import (
    keep_forecasts_current,
    publish_diagnostics,
    publish_forecast,
)
from shelfcast.plans.report import REPORT_FORECAST_PARAMS
from shelfcast.schema import SERIES_KEYS
from shelfcast.session import new_scratch_dir
from shelfcast.sources.parquet import read_table, read_tables


def forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last year of observed daily totals per series, without gap filling."""
    return histories.get_observed_history(_sales(spark, data_dir))


def forecast_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag series with enough history to forecast and return their forecast date ranges."""
    return histories.check_forecast_eligibility(_sales(spark, data_dir))


def arima_differencing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the differencing order needed to make each series level-stationary."""
    return stationarity.compute_differencing_order(_load_histories(spark, data_dir))


def weekly_seasonal_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' weekly seasonal strength and whether it needs seasonal differencing."""
    return stationarity.compute_weekly_seasonality(_load_histories(spark, data_dir))


def forecast_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series 30 days ahead with both the ARIMA and additive models."""
    return forecast.forecast_sales(_sales(spark, data_dir)).forecasts


def uncleaned_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models on observed days only, for data where a gap means unknown rather than 0."""
    return forecast.forecast_sales(_sales(spark, data_dir), repair=False).forecasts


def forecast_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series 30 days ahead with an automatically selected seasonal ARIMA model."""
    arima_result = forecast.forecast_sales(_sales(spark, data_dir), methods=[ARIMA])
    return arima_result.forecasts.select(*SERIES_KEYS, "date", "method", "forecast")


def forecast_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' 30-day forecast as trend, weekly and yearly seasonal components."""
    return forecast.forecast_sales(
        _sales(spark, data_dir), methods=[ADDITIVE]
    ).components


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate ARIMA orders per series, with AICc and whether each was selected."""
    return forecast.forecast_sales(
        _sales(spark, data_dir), methods=[ARIMA]
    ).order_search


def trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and slope change of each changepoint in each series' fitted trend."""
    return forecast.forecast_sales(
        _sales(spark, data_dir), methods=[ADDITIVE]
    ).changepoints


def forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persisted models with their orders, coefficients and residual variance."""
    return _load_stored_models(spark, data_dir).drop("state", "status")


def forecast_from_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series 30 days ahead from persisted models, with 80% prediction intervals."""
    return planning.forecast_from_models(_load_stored_models(spark, data_dir))


def model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' daily fitted values and residuals per series, with outliers flagged."""
    result = forecast.forecast_sales(_sales(spark, data_dir))
    return publish_diagnostics(result, new_scratch_dir(spark, "diagnostics")).read(
        "fitted_days"
    )


def named_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's 14-day forecast totals, or the skip reason, for each requested series."""
    sales, requests = read_tables(spark, data_dir, "daily_sales", "forecast_requests")
    return forecast.forecast_sales(
        sales, series=requests, **REPORT_FORECAST_PARAMS
    ).overview


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both models' 14-day forecast totals per series, fitted on the last year of data."""
    return forecast.forecast_sales(
        _sales(spark, data_dir), **REPORT_FORECAST_PARAMS
    ).comparison


def forecast_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent history and both 14-day forecasts per series for the report's charts."""
    return forecast.forecast_sales(
        _sales(spark, data_dir), **REPORT_FORECAST_PARAMS
    ).overlay


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both models on a 30-day holdout against a weekly seasonal naive baseline."""
    return backtest.run_backtest(_sales(spark, data_dir)).days


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-series backtest errors for each model and the baseline, for model selection."""
    return backtest.run_backtest(_sales(spark, data_dir)).errors


def forecast_requested_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast or the rejection reason for each planner request."""
    sales, requests = read_tables(spark, data_dir, "daily_sales", "forecast_requests")
    return planning.serve_forecast_requests(sales, requests)


def category_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast chain-wide demand per category by summing store-level forecasts."""
    return planning.forecast_category_demand(_sales(spark, data_dir))


def forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh persisted forecasts, refitting only the series in the sales feed."""
    sales, feed = read_tables(spark, data_dir, "daily_sales", "sales_feed")
    return keep_forecasts_current(sales, feed, new_scratch_dir(spark, "forecasts"))


def _load_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    result = forecast.forecast_sales(_sales(spark, data_dir))
    published = publish_forecast(
        result, new_scratch_dir(spark, "models"), ["models", "skipped"]
    )
    return published.read("models")


def _load_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.series_histories(_sales(spark, data_dir))


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_sales")
