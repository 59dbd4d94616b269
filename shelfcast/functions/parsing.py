"""Parse CSV string fields into typed values. Invalid input yields null instead of raising.

Spark's casts are too permissive (``2017`` as a date, ``12d`` or ``Infinity`` as a number), so each
parser validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    length,
    lit,
    lower,
    substring_index,
    trim,
    when,
)

from shelfcast.functions import ColumnOrName, as_column
from shelfcast.functions.measures import is_finite

# Padding characters and null, true and false literals used in the source files.
PADDING_CHARS = " \t"
NULL_STRINGS = ("", "NA")
TRUE_STRINGS = ("true", "t", "1")
FALSE_STRINGS = ("false", "f", "0")

# Accepted number and date formats.
_NUMBER_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DATE_PATTERN = (
    rf"^(?!0000)\d{{4}}(?:-\d\d-\d\d(?: {_TIME_PATTERN})?|/\d\d/\d\d|\d{{4}})\z"
)


def clean_field(field: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and tabs. Return null if the result is empty or ``NA``."""
    field = as_column(field)
    # Trimming only spaces is several times faster, and nearly always enough.
    text = when(field.contains("\t"), btrim(field, lit(PADDING_CHARS))).otherwise(
        trim(field)
    )
    return when(~text.isin(*NULL_STRINGS), text)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in yyyy-MM-dd (with optional time), yyyy/MM/dd or yyyyMMdd format."""
    text = as_column(text)
    year = text.substr(1, 4)
    iso_date = when(
        length(text) == 8, concat_ws("-", year, text.substr(5, 2), text.substr(7, 2))
    ).otherwise(concat_ws("-", year, text.substr(6, 2), text.substr(9, 2)))
    return when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a number with optional sign, decimal point and exponent as a finite double."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN), when(is_finite(number), number))


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse a number and truncate it toward zero. Return null if it overflows ``data_type``.

    Values without an exponent are cast directly, since casting via double would round long IDs.
    """
    text = as_column(text)
    number = text.try_cast("double")
    return when(
        text.rlike(r"^[+-]?\d+(?:\.\d*)?\z"),
        substring_index(text, ".", 1).try_cast(data_type),
    ).when(
        text.rlike(_NUMBER_PATTERN) & (F.abs(number) < 2.0**63),
        number.try_cast(data_type),
    )


def parse_flag(text: ColumnOrName) -> Column:
    """Parse a case-insensitive boolean written as true/false, t/f or 1/0."""
    lowercased = lower(text)
    return when(lowercased.isin(*TRUE_STRINGS), True).when(
        lowercased.isin(*FALSE_STRINGS), False
    )


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse trimmed text as a string, date, double, boolean, int or bigint."""
    if data_type in ("int", "bigint"):
        return parse_integer(text, data_type)
    parsers = {
        "string": as_column,
        "date": parse_date,
        "double": parse_number,
        "boolean": parse_flag,
    }
    return parsers[data_type](text)
