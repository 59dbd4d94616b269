"""Track the accuracy of published forecasts as actual sales arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from shelfcast.forecasting.fitting import METHODS, fit_models, explode_forecasts
from shelfcast.forecasting.histories import DEFAULT_HORIZON, series_histories
from shelfcast.forecasting.planning import weekday_baseline
from shelfcast.functions.measures import or_zero
from shelfcast.operators.filters import drop_null_dates
from shelfcast.operators.joins import join_null_safe
from shelfcast.schema import SERIES_KEYS
from shelfcast.sources.results import Transaction, ResultFolder
from shelfcast.streaming.arrivals import deduplicate_messages
from shelfcast.streaming.sink import read_twice, start_batch_sink
from shelfcast.streaming.tables import UpsertTable, AggregateTable, series_bucket

TRACKED_FORECASTS = "tracked_forecasts"
FORECAST_ERRORS = "forecast_errors"

_DAY = (*SERIES_KEYS, "date")
_MODEL = (*SERIES_KEYS, "method")

_ACTUALS = AggregateTable("actuals", _DAY, partition=series_bucket, read_back=True)
_ERRORS = UpsertTable(FORECAST_ERRORS, _MODEL, partition=series_bucket)
APPENDED_TABLES = (_ACTUALS, _ERRORS)


def keep_forecast_errors(
    feed: DataFrame, history: DataFrame, results: ResultFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain ``forecast_errors``: error metrics per series and method over dates with actuals.

    On the first run, both methods are fitted on ``history`` and their forecasts are stored in
    ``tracked_forecasts``, which is never updated afterwards. The baseline repeats the last week of
    training data. A date's actuals are updated whenever more sales arrive for it. Actuals are
    stored only for forecast dates, and a micro-batch reads only the buckets of its own series.
    """
    if TRACKED_FORECASTS not in results.current():
        baseline = weekday_baseline(DEFAULT_HORIZON, weeks=1)
        histories_df = series_histories(history).withColumn("baseline", baseline)
        daily_forecasts_df = explode_forecasts(
            fit_models(histories_df, METHODS, DEFAULT_HORIZON), _MODEL, "baseline"
        )
        with results.update() as initial_txn:
            initial_txn.replace(TRACKED_FORECASTS, daily_forecasts_df, series_bucket())
            empty_df = (
                initial_txn.read(TRACKED_FORECASTS)
                .withColumn("actual", lit(0.0))
                .limit(0)
            )
            _ERRORS.add(initial_txn, _aggregate_forecast_errors(empty_df))

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        sales_df = _ACTUALS.combine(
            batch_df.select(*_DAY, or_zero("sales").alias("actual"))
        )
        with read_twice(sales_df):
            affected_buckets = [
                bucket
                for (bucket,) in sales_df.select(series_bucket()).distinct().collect()
            ]
            forecasts_df = txn.read(TRACKED_FORECASTS, affected_buckets)
            write_result = _ACTUALS.add(
                txn, join_null_safe(sales_df, forecasts_df, _DAY, "left_semi")
            )
        stored_actuals_df = _ACTUALS.read(txn, write_result.partitions)
        actuals_df = join_null_safe(
            stored_actuals_df, write_result.rows, SERIES_KEYS, "left_semi"
        )
        _ERRORS.add(
            txn,
            _aggregate_forecast_errors(
                join_null_safe(forecasts_df, actuals_df, _DAY, "inner")
            ),
        )

    return start_batch_sink(
        deduplicate_messages(drop_null_dates(feed)), results, process_batch, every
    )


def _aggregate_forecast_errors(df: DataFrame) -> DataFrame:
    def mean_absolute_error(prediction_column: str) -> Column:
        return avg(F.abs(col(prediction_column) - col("actual"))).alias(
            f"{prediction_column}_error"
        )

    return df.groupBy(*_MODEL).agg(
        count("*").alias("n_days"),
        F.sum("actual").alias("actual_total"),
        F.sum("forecast").alias("forecast_total"),
        mean_absolute_error("forecast"),
        mean_absolute_error("baseline"),
    )
