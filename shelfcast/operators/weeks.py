"""Week rows: a packed representation of daily series that reduces shuffle size.

Cleaning requires two shuffles: first by day, because a skewed series may be too large for one task
until its records are aggregated, and then by series, to detect gaps. Grouping by week instead of by
day, with the seven daily sums in an array, does the same work on a seventh of the rows.

A week row holds the series key, ``week`` (its Sunday), ``first_date`` and ``last_date`` (the date
range it covers), and for each measure an array of seven sums that are null on days with no records.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from shelfcast.functions.calendar import WEEKDAYS, days_since_sunday, week_start
from shelfcast.functions.measures import or_zero
from shelfcast.operators.filters import drop_null_dates
from shelfcast.schema import MEASURES, SERIES_KEYS, require_columns
from shelfcast.session import shuffle_partitions, tasks_for_input


def group_by_series_week(rows: DataFrame) -> GroupedData:
    """Group by series and ``week``, for per-day conditional aggregates using ``is_on_weekday``.

    A series' rows with a null date form a separate group with a null ``week``, and count as Sunday.
    """
    weekday = coalesce(days_since_sunday("date"), lit(0))
    return rows.withColumn("_weekday", weekday).groupBy(
        *SERIES_KEYS, week_start("date").alias("week")
    )


def is_on_weekday(day: str) -> Column:
    """Check whether a row falls on the given weekday, within ``group_by_series_week``."""
    return expr(f"_weekday = {WEEKDAYS.index(day)}")


def pack_weeks(sales: DataFrame) -> DataFrame:
    """Aggregate sales into week rows. Missing measures count as 0; ``onpromotion`` is optional."""
    require_columns(sales.columns, ("date", *SERIES_KEYS, "sales"))
    measures = _measure_columns(sales)
    weekday_conditions = [is_on_weekday(day) for day in WEEKDAYS]

    def sum_by_weekday(measure: Column) -> Column:
        return array(
            *(F.sum(when(condition, measure)) for condition in weekday_conditions)
        )

    zero_filled = sales.withColumns({name: or_zero(name) for name in measures})
    return group_by_series_week(zero_filled).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *(sum_by_weekday(col(name)).alias(name) for name in measures),
    )


def gap_filled_weeks(sales: DataFrame, copies: int = 1) -> DataFrame:
    """Drop null dates and pack sales into week rows that cover each series' full date range."""
    return close_gaps(pack_weeks(drop_null_dates(sales)), copies=copies)


def close_gaps(
    weeks: DataFrame, *, in_key_order: bool = False, copies: int = 1
) -> DataFrame:
    """Extend each week row's ``last_date`` to cover any gap before the next row of its series.

    ``in_key_order`` uses range partitioning instead of hash partitioning. A later sort by series
    then needs no shuffle, and files written from the result support data skipping by key.

    Downstream window functions sort the daily rows of these partitions, multiplied by the caller's
    fan-out (``copies``). Adaptive query execution only coalesces partitions, so a large input is
    repartitioned to more than the session's shuffle partition count.
    """
    num_partitions = tasks_for_input(weeks, copies)
    is_large = num_partitions > shuffle_partitions(weeks.sparkSession)
    if in_key_order:
        sort_keys = [asc_nulls_last(name) for name in SERIES_KEYS]
        weeks = (
            weeks.repartitionByRange(num_partitions, *sort_keys)
            if is_large
            else weeks.repartitionByRange(*sort_keys)
        )
    elif is_large:
        weeks = weeks.repartition(num_partitions, *SERIES_KEYS)
    next_first_date = lead("first_date").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("week")
    )
    return weeks.withColumn(
        "last_date", coalesce(date_sub(next_first_date, 1), "last_date")
    )


def clip_weeks(
    weeks: DataFrame, date_from: Column, date_to: Column | None = None
) -> DataFrame:
    """Clip week rows to an inclusive date range. A null bound is treated as unbounded."""
    bounds = {"first_date": greatest("first_date", date_from)}
    if date_to is not None:
        bounds["last_date"] = least("last_date", date_to)
    return weeks.withColumns(bounds).filter(col("first_date") <= col("last_date"))


def day_offsets() -> Column:
    """Return an array of the days that a week row covers, as offsets from its Sunday."""
    first_offset, last_offset = (
        datediff(bound, "week") for bound in ("first_date", "last_date")
    )
    return sequence(coalesce(first_offset, lit(0)), coalesce(last_offset, lit(0)))


def unpack_days(weeks: DataFrame) -> DataFrame:
    """Explode week rows into days. Days with no records are zero-filled and flagged ``filled``."""
    measures = _measure_columns(weeks)
    packed_columns = {"week", "first_date", "last_date", *measures}
    offset = col("_offset")
    return weeks.withColumn("_offset", explode(day_offsets())).select(
        *(name for name in weeks.columns if name not in packed_columns),
        date_add("week", offset).alias("date"),
        *(coalesce(get(name, offset), lit(0.0)).alias(name) for name in measures),
        get("sales", offset).isNull().alias("filled"),
    )


def _measure_columns(rows: DataFrame) -> list[str]:
    return [name for name in MEASURES if name in rows.columns]
