"""Shared DuckDB SQL fragments, written for simplicity rather than performance."""

# Replace NaN with null in the sales rows of a table or an earlier CTE.
_RAW_CTE_TEMPLATE = """booked AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales,
                      if(isnan(onpromotion), NULL, onpromotion) AS onpromotion)
    FROM {source})"""

_MERGED_AND_CLEAN_CTES = """merged AS (
    SELECT store_nbr, family, date,
           coalesce(sum(sales), 0) AS sales, coalesce(sum(onpromotion), 0) AS onpromotion
    FROM booked GROUP BY ALL),
calendar AS (
    SELECT store_nbr, family, min(date) + unnest(range(max(date) - min(date) + 1))::INT AS date
    FROM merged GROUP BY store_nbr, family),
clean AS (
    SELECT c.store_nbr, c.family, c.date, coalesce(m.sales, 0) AS sales,
           coalesce(m.onpromotion, 0) AS onpromotion, m.date IS NULL AS filled
    FROM calendar c LEFT JOIN merged m
      ON c.store_nbr IS NOT DISTINCT FROM m.store_nbr
     AND c.family IS NOT DISTINCT FROM m.family AND c.date = m.date)"""

FIRST_HOLIDAY_CTE = """first_holiday AS (
    SELECT date AS holiday_date, type AS holiday_type, locale AS holiday_locale, locale_name,
           description AS holiday_name, transferred
    FROM holidays QUALIFY row_number() OVER (PARTITION BY date ORDER BY holiday_seq) = 1)"""

WEEK_START = "(date - dayofweek(date)::INT)"
MONTH_START = "date_trunc('month', date)::DATE"


def build_raw_cte(source: str) -> str:
    """Build the ``booked`` CTE, which selects ``source`` with NaN replaced by null."""
    return _RAW_CTE_TEMPLATE.format(source=source)


def build_clean_ctes(source: str) -> str:
    """Build the ``booked``, ``merged``, ``calendar`` and ``clean`` CTEs over ``source``."""
    return f"{build_raw_cte(source)},\n{_MERGED_AND_CLEAN_CTES}"


def join_labels_sql(
    source: str, holiday_columns: str = "h.* EXCLUDE (holiday_date)"
) -> str:
    """Build a query joining ``source`` to stores and holidays; needs the ``first_holiday`` CTE."""
    return f"""
    SELECT r.*, s.city, s.state, s.type, s.cluster, {holiday_columns}
    FROM {source} r LEFT JOIN stores s ON r.store_nbr = s.store_nbr
    LEFT JOIN first_holiday h ON r.date IS NOT DISTINCT FROM h.holiday_date"""


RAW_CTE = build_raw_cte("daily_sales")
CLEAN_CTES = build_clean_ctes("daily_sales")
