"""Convert raw sales records into regular time series with one row per period and no gaps.

Cleaning drops rows with null dates, sums the measures per series and date (nulls count as 0,
negative values are included), and zero-fills missing days between each series' first and last
date. It preserves the totals of dated rows and is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_sub,
    explode_outer,
    first,
    greatest,
    inline,
    last,
    lead,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from shelfcast.functions import named
from shelfcast.functions.calendar import (
    period_start,
    period_sequence,
    validate_grain,
    week_start,
)
from shelfcast.functions.measures import total
from shelfcast.operators.coercion import normalize_types
from shelfcast.operators.filters import drop_null_dates
from shelfcast.operators.joins import (
    first_holidays,
    join_holidays,
    join_lookup,
    join_stores,
)
from shelfcast.operators.ordering import ascending
from shelfcast.operators.weeks import close_gaps, pack_weeks, unpack_days
from shelfcast.schema import (
    HOLIDAY_LABELS,
    MEASURES,
    ROW_ORDER,
    SERIES_KEYS,
    STORE_ATTRIBUTES,
)

_LABEL_COLUMNS = (*STORE_ATTRIBUTES, *HOLIDAY_LABELS)


def clean_sales(
    sales: DataFrame,
    grain: str = "day",
    *,
    stores: DataFrame | None = None,
    holidays: DataFrame | None = None,
    repair: bool = True,
) -> DataFrame:
    """Build the clean table at day, week or month grain, ordered by store, category and date.

    Daily output keeps the store and holiday labels in ``sales``: null store attributes are
    forward-filled, then backfilled, within each series, and gap-filled days have no holiday.
    Passing unlabelled sales with ``stores`` and ``holidays`` gives the same table faster, because
    labels are then joined to packed weekly rows and daily rows are never shuffled or sorted.

    Weekly and monthly output has no labels unless ``stores`` is given. With ``repair=False``
    nothing is dropped or filled: daily rows are kept as is, and weeks and months are plain sums.
    """
    validate_grain(grain)
    sales = normalize_types(sales)
    if stores is not None:
        sales = sales.drop(*STORE_ATTRIBUTES)
    if holidays is not None:
        sales = sales.drop(*HOLIDAY_LABELS)

    if grain != "day":
        clean_df = resample(sales, grain, repair=repair)
    elif not repair:
        clean_df = sales.withColumn("filled", lit(False))
    elif _existing_columns(sales, _LABEL_COLUMNS):
        clean_df = fill_store_attributes(
            complete_calendar(merge_duplicates(drop_null_dates(sales)))
        )
    else:
        return _build_labelled_days(sales, stores, holidays)

    if stores is not None:
        clean_df = join_stores(clean_df, stores)
    if holidays is not None and grain == "day":
        clean_df = join_holidays(clean_df, holidays, HOLIDAY_LABELS).withColumns(
            {name: when(~col("filled"), col(name)) for name in HOLIDAY_LABELS}
        )
    return sort_series(clean_df.drop("filled"))


def clean_days(sales: DataFrame, *, in_key_order: bool = False) -> DataFrame:
    """Return clean daily series without labels: series keys, ``date``, measures and ``filled``.

    The result is partitioned by series, so per-series windows and aggregates need no extra shuffle.
    """
    return unpack_days(
        close_gaps(pack_weeks(drop_null_dates(sales)), in_key_order=in_key_order)
    )


def daily_totals(sales: DataFrame) -> DataFrame:
    """Sum the measures per series and date without filling gaps. Null dates form one group."""
    return unpack_days(pack_weeks(sales)).filter(~col("filled")).drop("filled")


def merge_duplicates(sales: DataFrame) -> DataFrame:
    """Like ``daily_totals``, but keep the store and holiday labels of each key's first row."""
    label_columns = _existing_columns(sales, _LABEL_COLUMNS)
    if not label_columns:
        return daily_totals(sales)
    merged = sales.groupBy(*SERIES_KEYS, "date").agg(
        *(total(name).alias(name) for name in MEASURES),
        F.min(struct(*_existing_columns(sales, ROW_ORDER), *label_columns)).alias(
            "first_row"
        ),
    )
    return merged.select(
        *SERIES_KEYS,
        "date",
        *MEASURES,
        *(f"first_row.{name}" for name in label_columns),
    )


def complete_calendar(periods: DataFrame, grain: str = "day") -> DataFrame:
    """Fill gaps within each series with ``filled`` rows that have zero measures and null labels.

    ``periods`` must have at most one row per series and period, dated on the period's first day.
    """
    next_date = lead("date").over(Window.partitionBy(*SERIES_KEYS).orderBy("date"))
    expanded = periods.withColumn(
        "_until", greatest(date_sub(next_date, 1), "date")
    ).withColumn("_period", explode_outer(period_sequence("date", "_until", grain)))
    is_observed = col("_period").eqNullSafe(col("date"))
    value_columns = {
        name: when(is_observed, named(name)).otherwise(
            0.0 if name in MEASURES else None
        )
        for name in periods.columns
        if name not in (*SERIES_KEYS, "date")
    }
    completed = expanded.withColumns(
        {**value_columns, "date": col("_period"), "filled": ~is_observed}
    )
    return completed.drop("_until", "_period")


def fill_store_attributes(daily_df: DataFrame) -> DataFrame:
    """Forward-fill, then backfill, null store attributes within each series."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    running_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily_df.withColumns(
        {
            name: coalesce(
                last(name, ignorenulls=True).over(running_window),
                first(name, ignorenulls=True).over(full_window),
            )
            for name in _existing_columns(daily_df, STORE_ATTRIBUTES)
        }
    )


def resample(sales: DataFrame, grain: str, *, repair: bool = True) -> DataFrame:
    """Sum the measures per series and period; ``date`` is the period's first day.

    With ``repair`` this is equivalent to resampling the clean daily series without building it:
    rows with null dates are dropped, and periods entirely within a gap are zero-filled.
    """
    measures = _existing_columns(sales, MEASURES)
    periods = (
        (drop_null_dates(sales) if repair else sales)
        .groupBy(period_start("date", grain).alias("date"), *SERIES_KEYS)
        .agg(*(total(name).alias(name) for name in measures))
    )
    return complete_calendar(periods, grain).drop("filled") if repair else periods


def totals_by_grain(sales: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Resample to several grains in one pass, without repair, adding a ``grain`` column."""
    periods = [
        struct(lit(grain).alias("grain"), period_start("date", grain).alias("date"))
        for grain in grains
    ]
    return (
        sales.select(inline(array(*periods)), *SERIES_KEYS, *MEASURES)
        .groupBy("grain", "date", *SERIES_KEYS)
        .agg(*(total(name).alias(name) for name in MEASURES))
    )


def sort_series(df: DataFrame, date_column: str = "date") -> DataFrame:
    """Sort by store, category and ``date_column``, nulls last."""
    return df.orderBy(*ascending(*SERIES_KEYS, date_column))


def _build_labelled_days(
    sales: DataFrame, stores: DataFrame | None, holidays: DataFrame | None
) -> DataFrame:
    weekly_df = pack_weeks(drop_null_dates(sales))
    label_columns = []
    if stores is not None:
        weekly_df = join_stores(weekly_df, stores)
        label_columns = [*STORE_ATTRIBUTES]
    if holidays is not None:
        entries = collect_list(struct("date", struct(*HOLIDAY_LABELS)))
        holidays_by_week = (
            drop_null_dates(first_holidays(holidays, HOLIDAY_LABELS))
            .groupBy(week_start("date").alias("week"))
            .agg(map_from_entries(entries).alias("holidays"))
        )
        weekly_df = join_lookup(weekly_df, holidays_by_week, ["week"])
        holiday = when(~col("filled"), try_element_at("holidays", "date"))
        label_columns += [holiday[name].alias(name) for name in HOLIDAY_LABELS]
    # Weekly rows do not overlap and unpack in date order, so sorting them also sorts the days.
    daily_df = unpack_days(
        sort_series(close_gaps(weekly_df, in_key_order=True), "week")
    )
    return daily_df.select(*SERIES_KEYS, "date", *MEASURES, *label_columns)


def _existing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [name for name in names if name in df.columns]
