"""Calendar arithmetic. Weeks run from Sunday through Saturday, unlike those of ``F.trunc``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_sub,
    datediff,
    expr,
    lit,
    pmod,
    sequence,
    substring,
    trunc,
    unix_date,
)

from shelfcast.functions import ColumnOrName, as_column

GRAINS = ("day", "week", "month")
WEEKDAYS = (
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
)

# The Unix epoch, 1970-01-01, was a Thursday.
_EPOCH_WEEKDAY = WEEKDAYS.index("thursday")


def validate_grain(grain: str) -> None:
    """Raise ``ValueError`` unless ``grain`` is day, week or month."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")


def days_since_sunday(date: ColumnOrName) -> Column:
    """Return the weekday index, from 0 for Sunday to 6 for Saturday."""
    return pmod(unix_date(date) + _EPOCH_WEEKDAY, len(WEEKDAYS))


def week_start(date: ColumnOrName) -> Column:
    """Return the Sunday on or before ``date``."""
    return date_sub(date, days_since_sunday(date))


def month_start(date: ColumnOrName) -> Column:
    """Return the first day of the month containing ``date``."""
    return trunc(date, "month")


def month_label(date: ColumnOrName = "date") -> Column:
    """Format ``date`` as a month string such as ``2017-08``, or ``undated`` if it is null."""
    date_str = as_column(date).cast("date").cast("string")
    return coalesce(substring(date_str, 1, 7), lit("undated"))


def period_start(date: ColumnOrName, grain: str) -> Column:
    """Truncate ``date`` to the start of its day, week or month."""
    validate_grain(grain)
    return {"day": as_column, "week": week_start, "month": month_start}[grain](date)


def period_sequence(start: ColumnOrName, end: ColumnOrName, grain: str) -> Column:
    """Return an array of period start dates from ``start`` through ``end``."""
    validate_grain(grain)
    return sequence(start, end, expr(f"INTERVAL 1 {grain}"))


def inclusive_day_count(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end``, inclusive."""
    return (datediff(end, start) + 1).cast("bigint")
