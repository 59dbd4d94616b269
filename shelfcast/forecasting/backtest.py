"""Backtest the forecast methods on a holdout period."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, size, try_divide

from shelfcast.forecasting.fitting import METHODS, fit_models, explode_forecasts
from shelfcast.forecasting.histories import (
    DEFAULT_HORIZON,
    MIN_HISTORY_DAYS,
    last_n_days,
    series_histories,
)
from shelfcast.forecasting.planning import weekday_baseline
from shelfcast.schema import SERIES_KEYS, require_positive
from shelfcast.session import checkpoint


@dataclass(frozen=True)
class BacktestResult:
    """``days`` holds ``actual``, ``baseline`` and ``forecast`` per series, method and date."""

    days: DataFrame

    @property
    def errors(self) -> DataFrame:
        """Total absolute error per series and method. A ratio below 1 beats the baseline."""
        forecast_error, baseline_error = (
            F.sum(F.abs(col(prediction_col) - col("actual")))
            for prediction_col in ("forecast", "baseline")
        )
        return self.days.groupBy(*SERIES_KEYS, "method").agg(
            forecast_error.alias("forecast_error"),
            baseline_error.alias("baseline_error"),
            try_divide(forecast_error, baseline_error).alias("error_ratio"),
        )


def run_backtest(sales: DataFrame, holdout: int = DEFAULT_HORIZON) -> BacktestResult:
    """Hold out the last ``holdout`` days of each series and eagerly fit both methods on the rest.

    The baseline is a seasonal naive forecast that repeats the last training week. Series with
    fewer than 60 training days are excluded.
    """
    require_positive(holdout=holdout)
    train_df = (
        series_histories(sales)
        .filter(col("n_obs") >= MIN_HISTORY_DAYS + holdout)
        .select(
            *SERIES_KEYS,
            date_sub("last_date", holdout).alias("last_date"),
            (col("n_obs") - holdout).alias("n_obs"),
            last_n_days(holdout).alias("actual"),
            F.slice("sales", 1, size("sales") - holdout).alias("sales"),
        )
        .withColumn("baseline", weekday_baseline(holdout, weeks=1))
    )
    fits = checkpoint(fit_models(train_df, METHODS, holdout))
    daily_df = explode_forecasts(fits, [*SERIES_KEYS, "method"], "actual", "baseline")
    return BacktestResult(
        daily_df.select(
            *SERIES_KEYS, "method", "date", "actual", "baseline", "forecast"
        )
    )
