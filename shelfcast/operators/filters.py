"""Row filters. Each is a simple predicate that Spark pushes down to the scan."""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit

# A single value, an iterable of values, or None for "no filter".
FilterValues = str | int | Iterable[str | int | None] | None
DateLike = datetime.date | str | None


def is_one_of(column: str, values: FilterValues) -> Column:
    """Build an IN predicate. An empty list matches nothing, and a ``None`` entry matches null."""
    if values is None:
        return lit(True)
    allowed_values = _as_list(values)
    is_allowed = col(column).isin(
        [value for value in allowed_values if value is not None]
    )
    return is_allowed | col(column).isNull() if None in allowed_values else is_allowed


def filter_series(
    df: DataFrame, stores: FilterValues = None, categories: FilterValues = None
) -> DataFrame:
    """Keep rows that match both the given stores and the given categories.

    Store numbers may be strings, as supplied by a form or the command line.
    """
    if stores is not None:
        store_numbers = [
            None if store is None else int(store) for store in _as_list(stores)
        ]
        df = df.filter(is_one_of("store_nbr", store_numbers))
    if categories is not None:
        df = df.filter(is_one_of("family", categories))
    return df


def filter_dates(
    df: DataFrame, date_from: DateLike = None, date_to: DateLike = None
) -> DataFrame:
    """Keep rows within the date range; both bounds are inclusive and optional."""
    if date_from is not None:
        df = df.filter(col("date") >= _as_date(date_from))
    if date_to is not None:
        df = df.filter(col("date") <= _as_date(date_to))
    return df


def drop_null_dates(df: DataFrame) -> DataFrame:
    """Drop rows with a null date."""
    return df.filter(col("date").isNotNull())


def days_before_end(df: DataFrame, days: int) -> Column:
    """Return the table's maximum date minus ``days``, as a scalar subquery."""
    return df.agg(date_sub(F.max("date"), days)).scalar()


def filter_trailing_days(df: DataFrame, days: int) -> DataFrame:
    """Keep rows at most ``days`` before the table's maximum date, spanning ``days + 1`` dates."""
    return df.filter(col("date") >= days_before_end(df, days))


def _as_list(values: FilterValues) -> list:
    is_scalar = isinstance(values, str) or not isinstance(values, Iterable)
    return [values] if is_scalar else list(values)


def _as_date(value: datetime.date | str) -> datetime.date:
    if isinstance(value, str):
        value = datetime.datetime.fromisoformat(value.strip().replace("/", "-"))
    return value.date() if isinstance(value, datetime.datetime) else value
