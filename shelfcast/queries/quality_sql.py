"""DuckDB SQL for the data quality queries."""

from shelfcast.queries.common_sql import (
    RAW_CTE,
    CLEAN_CTES,
    FIRST_HOLIDAY_CTE,
    join_labels_sql,
)
from shelfcast.queries.loading_sql import JOIN_HOLIDAYS_ALL
from shelfcast.schema import HOLIDAY_ATTRIBUTES, SALES_COLUMNS, STORE_ATTRIBUTES

_ANALYTIC_CTES = (
    f"{RAW_CTE}, {FIRST_HOLIDAY_CTE}, analytic AS ({join_labels_sql('booked')})"
)
_ANALYTIC_COLUMNS = ("row_id", *SALES_COLUMNS, *STORE_ATTRIBUTES, *HOLIDAY_ATTRIBUTES)

_DUPLICATES_SELECT = "SELECT date, store_nbr, family, count(*) AS n FROM booked GROUP BY ALL HAVING n > 1"

RAW_DATE_GAPS_SELECT = """
SELECT store_nbr, family, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS observed_days, max(date) - min(date) + 1 AS expected_days,
       expected_days - observed_days AS missing_days
FROM booked GROUP BY store_nbr, family HAVING missing_days > 0"""


def problem_counts_sql(table: str, columns: tuple[str, ...]) -> str:
    """Build SQL for the six quality counts on the ``booked`` CTE, counting nulls in ``table``."""
    null_count_expr = " + ".join(f"count(*) - count({name})" for name in columns)
    return f"""
    SELECT 'missing_cells' AS problem, {null_count_expr} AS n FROM {table}
    UNION ALL SELECT 'duplicate_keys', count(*) FROM ({_DUPLICATES_SELECT})
    UNION ALL SELECT 'negative_sales', count(*) FROM booked WHERE sales < 0
    UNION ALL SELECT 'invalid_dates', count(*) FROM booked WHERE date IS NULL
    UNION ALL SELECT 'series_with_gaps', count(*) FROM ({RAW_DATE_GAPS_SELECT})
    UNION ALL SELECT 'invalid_promotions', count(*) FROM booked WHERE onpromotion < 0"""


VALIDATE_SALES = (
    f"WITH {_ANALYTIC_CTES} {problem_counts_sql('analytic', _ANALYTIC_COLUMNS)}"
)

UNCLEANED_VALIDATION = f"""
WITH repeated AS ({JOIN_HOLIDAYS_ALL}), booked AS (SELECT * FROM repeated)
{problem_counts_sql("booked", _ANALYTIC_COLUMNS)}"""

MISSING_VALUES = f"WITH {_ANALYTIC_CTES}\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS n_missing FROM analytic"
    for name in _ANALYTIC_COLUMNS
)

DUPLICATE_KEYS = f"WITH {RAW_CTE} {_DUPLICATES_SELECT}"

DATE_GAPS = f"WITH {RAW_CTE} {RAW_DATE_GAPS_SELECT}"

INVALID_ROWS = f"""
WITH {RAW_CTE}
SELECT row_id, 'negative_sales' AS problem, * EXCLUDE (row_id) FROM booked WHERE sales < 0
UNION ALL SELECT row_id, 'invalid_promotions', * EXCLUDE (row_id) FROM booked WHERE onpromotion < 0
UNION ALL SELECT row_id, 'invalid_dates', * EXCLUDE (row_id) FROM booked WHERE date IS NULL"""

MISSING_DAY_RUNS = f"""
WITH {CLEAN_CTES},
missing AS (
    SELECT *, date - (row_number() OVER (PARTITION BY store_nbr, family ORDER BY date))::INT AS run
    FROM clean WHERE filled)
SELECT store_nbr, family, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
FROM missing GROUP BY store_nbr, family, run"""

STORE_QUALITY_SCORECARD = f"""
WITH {RAW_CTE},
findings AS (
    SELECT store_nbr, 'listed' AS kind FROM stores
    UNION ALL SELECT store_nbr, 'row' FROM booked
    UNION ALL SELECT store_nbr, 'missing' FROM booked WHERE sales IS NULL
    UNION ALL SELECT store_nbr, 'duplicate' FROM ({_DUPLICATES_SELECT})
    UNION ALL SELECT store_nbr, 'negative' FROM booked WHERE sales < 0
    UNION ALL SELECT store_nbr, 'promotion' FROM booked WHERE onpromotion < 0
    UNION ALL SELECT store_nbr, 'undated' FROM booked WHERE date IS NULL
    UNION ALL SELECT store_nbr, 'gap' FROM ({RAW_DATE_GAPS_SELECT}))
SELECT store_nbr, bool_or(kind = 'listed') AS listed,
       count(*) FILTER (kind = 'row') AS n_rows,
       count(*) FILTER (kind = 'missing') AS missing_sales,
       count(*) FILTER (kind = 'duplicate') AS duplicate_keys,
       count(*) FILTER (kind = 'negative') AS negative_sales,
       count(*) FILTER (kind = 'promotion') AS invalid_promotions,
       count(*) FILTER (kind = 'undated') AS invalid_dates,
       count(*) FILTER (kind = 'gap') AS series_with_gaps
FROM findings GROUP BY store_nbr"""

CLEANING_RECONCILIATION = f"""
WITH {CLEAN_CTES},
before AS (
    SELECT store_nbr, count(*) AS raw_rows, count(*) - count(date) AS undated_rows,
           count(date) - count(DISTINCT (family, date)) FILTER (date IS NOT NULL) AS merged_rows,
           coalesce(sum(sales), 0) AS raw_sales
    FROM booked GROUP BY store_nbr),
after AS (
    SELECT store_nbr, count(*) FILTER (filled) AS filled_days, count(*) AS clean_rows,
           sum(sales) AS clean_sales
    FROM clean GROUP BY store_nbr),
repeated AS (
    SELECT store_nbr, coalesce(sum(sales), 0) AS repeated_sales
    FROM booked b LEFT JOIN holidays h ON b.date IS NOT DISTINCT FROM h.date GROUP BY store_nbr)
SELECT b.store_nbr, raw_rows, undated_rows, merged_rows, coalesce(filled_days, 0) AS filled_days,
       coalesce(clean_rows, 0) AS clean_rows, raw_sales, coalesce(clean_sales, 0) AS clean_sales,
       repeated_sales
FROM before b JOIN repeated r ON b.store_nbr IS NOT DISTINCT FROM r.store_nbr
LEFT JOIN after a ON b.store_nbr IS NOT DISTINCT FROM a.store_nbr"""

DATASET_PROFILE = f"WITH {CLEAN_CTES}\n" + "\nUNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT [store_nbr]) AS n_stores,
        count(DISTINCT [family]) AS n_categories, min(date) AS first_date, max(date) AS last_date
    FROM {table}"""
    for stage, table in (("loaded", "booked"), ("clean", "clean"))
)

DIMENSION_VALUES = "\nUNION ALL ".join(
    f"""SELECT '{key}' AS dimension, row_number() OVER (ORDER BY {key}) AS position,
        {key}::VARCHAR AS value
    FROM daily_sales WHERE date IS NOT NULL AND {key} IS NOT NULL GROUP BY {key}"""
    for key in ("store_nbr", "family")
)
