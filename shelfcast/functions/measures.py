"""Arithmetic on sales and promotion counts, treating both null and NaN as missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit, nanvl, try_divide

from shelfcast.functions import ColumnOrName, as_column


def nan_to_null(measure: ColumnOrName) -> Column:
    """Replace NaN with null, since NaN propagates through sums and sorts above every number."""
    return nanvl(measure, lit(None).cast("double"))


def or_zero(measure: ColumnOrName) -> Column:
    """Replace null and NaN with 0."""
    return coalesce(nan_to_null(measure), lit(0.0))


def is_finite(number: ColumnOrName) -> Column:
    """Check whether a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")


def total(measure: ColumnOrName) -> Column:
    """Aggregate function: sum the non-missing values, returning 0 if there are none."""
    return coalesce(F.sum(nan_to_null(measure)), lit(0.0))


def sum_counts(count: ColumnOrName) -> Column:
    """Aggregate function: sum a count column, returning 0 if there are no rows."""
    return coalesce(F.sum(count), lit(0))


def array_sum(amounts: ColumnOrName) -> Column:
    """Sum an array from left to right. The array must not contain nulls."""
    return aggregate(amounts, lit(0.0), lambda acc, amount: acc + amount)


def percent_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ``100 * (new - old) / old``, or null if ``old`` is 0. A negative base flips the sign."""
    return try_divide(100 * (as_column(new) - as_column(old)), old)


def percent_of(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is 0."""
    return try_divide(100 * as_column(numerator), denominator)


def is_on_promotion(promoted_items: ColumnOrName = "onpromotion") -> Column:
    """Check whether any item was on promotion. Return null if the count is missing."""
    return nan_to_null(promoted_items) > 0
