"""Cast columns to their target types and report values that fail to parse."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from shelfcast.functions import named
from shelfcast.functions.measures import nan_to_null
from shelfcast.functions.parsing import clean_field, parse_as
from shelfcast.schema import SALES_COLUMNS, require_columns

SALES_TYPES = {
    "row_id": "bigint",
    "date": "date",
    "store_nbr": "bigint",
    "family": "string",
    "sales": "double",
    "onpromotion": "double",
}
_PARSED_COLUMNS = ("date", "store_nbr", "sales", "onpromotion")


def trim_fields(raw_df: DataFrame) -> DataFrame:
    """Trim every column of an all-string DataFrame, converting empty values and ``NA`` to null."""
    return raw_df.select(
        *(clean_field(named(name)).alias(name) for name in raw_df.columns)
    )


def coerce_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns listed in ``types``, if present. Invalid values and NaN become null."""
    return df.withColumns(
        {
            name: _coerce_column(name, dtype, types[name])
            for name, dtype in df.dtypes
            if name in types
        }
    )


def normalize_types(sales: DataFrame) -> DataFrame:
    """Cast sales from any source to the sales schema types. Other columns pass through."""
    require_columns(sales.columns, SALES_COLUMNS)
    string_columns = [
        name
        for name, dtype in sales.dtypes
        if name in _PARSED_COLUMNS and dtype == "string"
    ]
    return coerce_columns(
        sales.withColumns({name: clean_field(name) for name in string_columns}),
        SALES_TYPES,
    )


def coercion_failures(raw_df: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Return one row for each populated field of a raw sales file that fails to parse."""
    require_columns(raw_df.columns, (id_column, *_PARSED_COLUMNS))
    trimmed = raw_df.withColumns(
        {f"_{name}": clean_field(name) for name in _PARSED_COLUMNS}
    )

    def raw_value_if_invalid(name: str) -> Column:
        text = col(f"_{name}")
        parse_failed = text.isNotNull() & parse_as(text, SALES_TYPES[name]).isNull()
        return when(parse_failed, col(name)).alias("raw_value")

    field_checks = [
        struct(lit(name).alias("column_name"), raw_value_if_invalid(name))
        for name in _PARSED_COLUMNS
    ]
    unpivoted = trimmed.select(id_column, inline(array(*field_checks)))
    return unpivoted.filter(col("raw_value").isNotNull())


def _coerce_column(name: str, source_type: str, target_type: str) -> Column:
    column = col(name)
    if source_type == "string":
        return parse_as(column, target_type)
    if target_type == "date" and source_type in ("int", "bigint"):
        return parse_as(column.cast("string"), target_type)
    converted = column if source_type == target_type else column.try_cast(target_type)
    return nan_to_null(converted) if target_type == "double" else converted
