"""Forecasts for planning: on-demand requests, prediction intervals and chain-wide totals."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from shelfcast.forecasting.arima import PERIOD
from shelfcast.forecasting.fitting import (
    ARIMA,
    METHODS,
    MODEL_COLUMNS,
    OK,
    TOO_SHORT,
    fit_models,
    forecast_chunks,
    explode_forecasts,
)
from shelfcast.forecasting.histories import (
    DEFAULT_HORIZON,
    MIN_HISTORY_DAYS,
    get_histories_for_series,
    series_histories,
)
from shelfcast.operators.filters import days_before_end
from shelfcast.operators.joins import max_salt_buckets, hash_salt, union_by_name
from shelfcast.schema import SERIES_KEYS, require_columns, require_positive

BAD_HORIZON = "bad_horizon"
BASELINE_WEEKS = 8


def serve_forecast_requests(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Forecast a table of requests, each with its own series, ``horizon`` and ``both_methods``.

    A null horizon defaults to 30 days. A null ``both_methods`` defaults to true; false means ARIMA
    only. A rejected request gets a single row with the reason in ``status``. Each series is fitted
    once, however many requests reference it. Forecasts are chunked by day range, so any horizon is
    supported.
    """
    columns = ("request_id", *SERIES_KEYS, "horizon", "both_methods")
    require_columns(requests.columns, columns, source="requests")
    with_defaults = requests.select(*columns).fillna(
        {"horizon": DEFAULT_HORIZON, "both_methods": True}
    )
    # Salt the join key to spread the requests for a hot series across tasks.
    salt = hash_salt(["request_id"], max_salt_buckets(sales.sparkSession))
    valid = with_defaults.filter(col("horizon") >= 1).withColumn("salt", salt)
    chunks = _forecast_requested_chunks(sales, valid)
    responses = valid.join(chunks.hint("merge"), [*SERIES_KEYS, "salt"], "left").filter(
        col("method").isNull()
        | (col("both_methods") | (col("method") == ARIMA))
        & (col("days_before") < col("horizon"))
    )

    rejection_reason = coalesce("status", lit(TOO_SHORT))
    requested_days = F.slice("forecast", 1, col("horizon") - col("days_before"))
    daily_forecasts = responses.select(
        "request_id",
        *SERIES_KEYS,
        when(col("forecast").isNull(), rejection_reason).otherwise(OK).alias("status"),
        "method",
        date_add("last_date", col("days_before") + 1).alias("first_date"),
        posexplode_outer(requested_days).alias("step", "forecast"),
    )
    date = date_add("first_date", col("step")).alias("date")
    invalid = with_defaults.filter(col("horizon") < 1)
    return union_by_name(
        daily_forecasts.select(
            "request_id", *SERIES_KEYS, "status", "method", date, "forecast"
        ),
        invalid.select("request_id", *SERIES_KEYS, lit(BAD_HORIZON).alias("status")),
    )


def _forecast_requested_chunks(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Forecast the requested series, replicating each chunk to the salts whose horizon needs it."""
    by_salt = requests.groupBy(*SERIES_KEYS, "salt").agg(
        F.max("horizon").alias("horizon"), bool_or("both_methods").alias("both_methods")
    )
    requested_series = by_salt.groupBy(*SERIES_KEYS).agg(
        bool_or("both_methods").alias("any_both"),
        collect_list(struct("salt", "horizon")).alias("salts"),
    )
    eligible = get_histories_for_series(requested_series, sales).filter(
        col("n_obs") >= MIN_HISTORY_DAYS
    )
    methods = when(col("any_both"), lit(list(METHODS))).otherwise(lit([ARIMA]))
    models = fit_models(
        eligible.join(requested_series, list(SERIES_KEYS)), methods, horizon=1
    )
    passthrough_columns = [*SERIES_KEYS, "method", "last_date", "status", "salts"]
    chunks = forecast_chunks(models, passthrough_columns, array_max("salts.horizon"))
    matching_salts = F.filter(
        "salts", lambda entry: entry["horizon"] > col("days_before")
    )
    return chunks.withColumn("salt", explode(matching_salts["salt"]))


def forecast_from_models(
    models: DataFrame, horizon: int = DEFAULT_HORIZON, coverage: float = 0.8
) -> DataFrame:
    """Forecast from a stored ``SalesForecast.models`` table, without reading sales or refitting.

    ``lower`` and ``upper`` bound the central prediction interval with the given ``coverage``,
    assuming normally distributed errors. Values are not clipped at 0.
    """
    require_positive(horizon=horizon)
    require_columns(
        models.columns, (*SERIES_KEYS, "last_date", *MODEL_COLUMNS), source="models"
    )
    daily_forecasts = forecast_chunks(
        models, [*SERIES_KEYS, "method", "last_date"], horizon
    ).select("*", posexplode("forecast").alias("step", "point"))
    margin = NormalDist().inv_cdf((1 + coverage) / 2) * sqrt(get("variance", "step"))
    return daily_forecasts.select(
        *SERIES_KEYS,
        "method",
        date_add("last_date", col("days_before") + col("step") + 1).alias("date"),
        col("point").alias("forecast"),
        (col("point") - margin).alias("lower"),
        (col("point") + margin).alias("upper"),
    )


def forecast_category_demand(
    sales: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Sum store-level ARIMA forecasts into demand per category after the table's last date.

    ``baseline`` is a naive benchmark: the same weekday's mean over each series' last eight weeks.
    Series that ended too early for their forecast to reach these dates are not fitted.
    """
    require_positive(horizon=horizon)
    max_date = days_before_end(sales, 0)
    active_series = series_histories(sales).filter(
        (col("n_obs") >= MIN_HISTORY_DAYS) & (date_add("last_date", horizon) > max_date)
    )
    with_baseline = active_series.withColumn(
        "baseline", weekday_baseline(horizon, BASELINE_WEEKS)
    )
    return (
        explode_forecasts(
            fit_models(with_baseline, [ARIMA], horizon), ["family"], "baseline"
        )
        .filter(col("date") > max_date)
        .groupBy("family", "date")
        .agg(
            count("*").alias("n_series"),
            F.sum("baseline").alias("baseline"),
            F.sum("forecast").alias("forecast"),
        )
    )


def weekday_baseline(horizon: int, weeks: int) -> Column:
    """Forecast each day as the same weekday's mean over a history row's last ``weeks`` weeks."""

    def weekday_mean(step: Column) -> Column:
        future_index = size("sales") + step % PERIOD
        values = [
            get("sales", future_index - PERIOD * weeks_ago)
            for weeks_ago in range(1, weeks + 1)
        ]
        return sum(values[1:], values[0]) / weeks

    return transform(sequence(lit(0), lit(horizon - 1)), weekday_mean)
