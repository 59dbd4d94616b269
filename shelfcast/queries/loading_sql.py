"""DuckDB SQL for the loading queries."""

from shelfcast.queries.common_sql import RAW_CTE, FIRST_HOLIDAY_CTE, join_labels_sql


def trim_field_sql(column: str) -> str:
    """Build an expression that trims spaces and tabs and maps empty strings and NA to null."""
    return f"nullif(nullif(trim({column}, ' ' || chr(9)), ''), 'NA')"


def _parse_number_sql(column: str) -> str:
    trimmed = trim_field_sql(column)
    return f"""CASE
        WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(try_cast({trimmed} AS DOUBLE)) THEN try_cast({trimmed} AS DOUBLE) END"""


_DATE_FORMATS = {
    "[0-9]{4}-[0-9]{2}-[0-9]{2}": "%Y-%m-%d",
    "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}": "%Y-%m-%d %H:%M:%S",
    "[0-9]{4}/[0-9]{2}/[0-9]{2}": "%Y/%m/%d",
    "[0-9]{8}": "%Y%m%d",
}
_DATE_CASES = " ".join(
    f"WHEN regexp_full_match({trim_field_sql('date')}, '{pattern}')"
    f" THEN try_strptime({trim_field_sql('date')}, '{date_format}')::DATE"
    for pattern, date_format in _DATE_FORMATS.items()
)
_CAST_EXPRESSIONS = {
    "date": f"CASE {_DATE_CASES} END",
    "store_nbr": f"try_cast(trunc({_parse_number_sql('store_nbr')}) AS BIGINT)",
    "sales": _parse_number_sql("sales"),
    "onpromotion": _parse_number_sql("onpromotion"),
}

NORMALIZE_TYPES = f"""
SELECT * REPLACE ({", ".join(f"{expr} AS {name}" for name, expr in _CAST_EXPRESSIONS.items())})
FROM sales_text"""

COERCION_FAILURES = "\nUNION ALL\n".join(
    f"""SELECT row_id, '{name}' AS column_name, {name} AS raw_value FROM sales_text
    WHERE {trim_field_sql(name)} IS NOT NULL AND {expr} IS NULL"""
    for name, expr in _CAST_EXPRESSIONS.items()
)

JOIN_HOLIDAYS_FIRST = f"WITH {RAW_CTE}, {FIRST_HOLIDAY_CTE} {join_labels_sql('booked')}"

JOIN_HOLIDAYS_ALL = f"""
WITH {RAW_CTE}
SELECT b.row_id, h.holiday_seq, b.date, b.store_nbr, b.family, b.sales, b.onpromotion,
       s.city, s.state, s.type, s.cluster, h.type AS holiday_type, h.locale AS holiday_locale,
       h.locale_name, h.description AS holiday_name, h.transferred
FROM booked b LEFT JOIN stores s ON b.store_nbr = s.store_nbr
LEFT JOIN holidays h ON b.date IS NOT DISTINCT FROM h.date"""
