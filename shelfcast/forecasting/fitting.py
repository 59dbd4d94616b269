"""Fit per-series models and generate forecasts, distributing the work evenly over the cluster."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    date_add,
    explode,
    get,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.forecasting import additive, arima
from shelfcast.forecasting.histories import MIN_HISTORY_DAYS, repartition_series
from shelfcast.forecasting.order_search import (
    NUMERICAL_TROUBLE,
    with_selected_orders,
    with_null_orders,
)

ARIMA = "ARIMA"
ADDITIVE = "Prophet"
METHODS = (ARIMA, ADDITIVE)
_PREDICTORS = {ARIMA: arima.predict_arima, ADDITIVE: additive.predict_additive}

# Fit statuses. TOO_SHORT and FAILED produce no forecast; the others are informational.
OK = "ok"
UNDER_TWO_YEARS = "under_two_years"
NOT_CONVERGED = "not_converged"
INFINITE_SALES_IGNORED = "infinite_sales_ignored"
TOO_SHORT = "too_short"
FAILED = "failed"

ORDERS = ("p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q")
# The columns required to forecast from a fitted model.
MODEL_COLUMNS = ("method", *ORDERS, "coefficients", "sigma2", "state")
DAYS_PER_CHUNK = 1024

_TWO_YEARS_IN_DAYS = 730
_CHUNKS_PER_BATCH = 256

_FIT_SCHEMA = """
    status string,
    p int, d int, q int, seasonal_p int, seasonal_d int, seasonal_q int,
    coefficients array<double>, sigma2 double, state array<double>,
    forecast array<double>, trend array<double>, weekly array<double>, yearly array<double>,
    changepoints array<struct<
        days_before_end int, slope_before double, slope_after double, slope_change double>>
"""
_CHUNK_SCHEMA = "days_before int, forecast array<double>, variance array<double>"


def fit_models(
    histories: DataFrame,
    methods: Sequence[str] | Column,
    horizon: int,
    yearly_prior: float = additive.YEARLY_PRIOR,
) -> DataFrame:
    """Return one row per history and method with its ``status``, model and ``forecast`` array.

    Pass a Column as ``methods`` to vary them per series. All columns of ``histories`` except
    ``sales`` are preserved. The ARIMA order search runs eagerly and is recorded in ``candidates``.
    Each fit is deterministic and depends only on its own series, so task retries give the same
    values and a failed series does not affect the others.
    """
    is_per_series = isinstance(methods, Column)
    methods_col = methods if is_per_series else lit(list(methods))
    if is_per_series or ARIMA in methods:
        orders_df = with_selected_orders(histories, array_contains(methods_col, ARIMA))
    else:
        orders_df = with_null_orders(repartition_series(histories))
    is_arima = col("method") == ARIMA
    input_df = orders_df.withColumn("method", explode(methods_col)).withColumns(
        {name: when(is_arima, col(name)) for name in ("choice", "candidates")}
    )
    passthrough_cols = [
        name for name in input_df.columns if name not in ("sales", "choice")
    ]
    fit_schema = StructType.fromDDL(_FIT_SCHEMA)
    arrow_schema = to_arrow_schema(fit_schema)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = zip(
                batch["sales"], batch["method"].to_pylist(), batch["choice"].to_pylist()
            )
            fits = [
                fit_series(history.values, method, horizon, arima_spec, yearly_prior)
                for history, method, arima_spec in inputs
            ]
            yield _append_columns(batch.select(passthrough_cols), fits, arrow_schema)

    schema = StructType(
        [input_df.schema[name] for name in passthrough_cols] + fit_schema.fields
    )
    return input_df.mapInArrow(fit_batches, schema)


def fit_series(
    history: pa.Array,
    method: str,
    horizon: int,
    arima_spec: Mapping | None = None,
    yearly_prior: float = additive.YEARLY_PRIOR,
) -> dict:
    """Fit and forecast one series, reporting numerical errors as a status instead of raising.

    ARIMA requires ``arima_spec``, the model that the order search selected for this history.
    """
    if len(history) - history.null_count < MIN_HISTORY_DAYS:
        return {"status": TOO_SHORT}
    sales, has_infinite = sanitize_sales(history)
    try:
        with np.errstate(all="ignore"):
            if method == ARIMA:
                fit = arima.build_arima_model(
                    sales,
                    arima_spec["d"],
                    arima_spec["seasonal_d"],
                    arima_spec["terms"],
                )
                fit["converged"] = arima_spec["converged"]
            else:
                fit = additive.fit_additive(sales, yearly_prior)
            fit |= next(_PREDICTORS[method](fit, horizon, horizon))
    except NUMERICAL_TROUBLE as error:
        return {"status": f"{FAILED}: {error}"}
    if not np.isfinite(fit["forecast"]).all():
        return {"status": f"{FAILED}: the forecast is not finite"}
    warning_flags = {
        INFINITE_SALES_IGNORED: has_infinite,
        NOT_CONVERGED: not fit["converged"],
        UNDER_TWO_YEARS: method == ADDITIVE and len(sales) < _TWO_YEARS_IN_DAYS,
    }
    return {
        **fit,
        "status": next(
            (status for status, is_set in warning_flags.items() if is_set), OK
        ),
    }


def sanitize_sales(history: pa.Array) -> tuple[np.ndarray, bool]:
    """Convert a history to NumPy, with NaN for nulls and 0 for non-finite values.

    Also return whether any non-finite values were replaced.
    """
    sales = history.to_numpy(zero_copy_only=False, writable=True)
    non_finite = ~np.isfinite(sales)
    if history.null_count:
        non_finite &= history.is_valid().to_numpy(zero_copy_only=False)
    sales[non_finite] = 0.0
    return sales, bool(non_finite.any())


def forecast_chunks(
    models: DataFrame, passthrough_cols: Sequence[str], horizon: int | Column
) -> DataFrame:
    """Forecast ``horizon`` days from fitted ``models``, with at most ``DAYS_PER_CHUNK`` per row.

    Each row has the ``passthrough_cols``, arrays of ``forecast`` and error ``variance``, and
    ``days_before``, the chunk's offset into the horizon. Memory use does not grow with the horizon.
    A failed fit produces a single row with null arrays.
    """
    model_struct = struct(*MODEL_COLUMNS, lit(horizon).alias("horizon"))
    input_df = models.select(*passthrough_cols, model_struct.alias("_model"))
    chunk_schema = StructType.fromDDL(_CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(chunk_schema)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_models = enumerate(batch["_model"].to_pylist())
            indexed_chunks = (
                (i, chunk)
                for i, model in indexed_models
                for chunk in _iter_forecast_chunks(model)
            )
            while chunk_batch := list(islice(indexed_chunks, _CHUNKS_PER_BATCH)):
                row_indices, chunks = zip(*chunk_batch)
                yield _append_columns(
                    batch.select(passthrough_cols).take(list(row_indices)),
                    chunks,
                    arrow_schema,
                )

    schema = StructType(
        [input_df.schema[name] for name in passthrough_cols] + chunk_schema.fields
    )
    return input_df.mapInArrow(predict_batches, schema)


def explode_forecasts(
    fits: DataFrame, keys: Sequence[str], *array_cols: str
) -> DataFrame:
    """Explode ``forecast`` and any parallel ``array_cols`` to one row per day after ``last_date``."""
    exploded_df = fits.select(
        *keys,
        "last_date",
        *array_cols,
        posexplode("forecast").alias("step", "forecast"),
    )
    step = col("step")
    return exploded_df.select(
        *keys,
        date_add("last_date", step + 1).alias("date"),
        "forecast",
        *(get(name, step).alias(name) for name in array_cols),
    )


def _iter_forecast_chunks(model: Mapping) -> Iterator[dict]:
    predict = _PREDICTORS[model["method"]]
    chunks = (
        [{}]
        if model["state"] is None
        else predict(model, model["horizon"], DAYS_PER_CHUNK)
    )
    return (
        {"days_before": i * DAYS_PER_CHUNK, **chunk} for i, chunk in enumerate(chunks)
    )


def _append_columns(
    batch: pa.RecordBatch, rows: Sequence[Mapping], schema: pa.Schema
) -> pa.RecordBatch:
    extra_batch = pa.RecordBatch.from_pylist(list(rows), schema)
    return pa.record_batch(
        batch.columns + extra_batch.columns, batch.schema.names + schema.names
    )
