"""DuckDB SQL for the metric and trend queries."""

from shelfcast.queries.cleaning_sql import period_totals_sql
from shelfcast.queries.common_sql import RAW_CTE, CLEAN_CTES, MONTH_START, WEEK_START

_SERIES_KEYS = "store_nbr, family"
_RAW_ROW_ORDER = "date NULLS LAST, row_id"


def time_series_sql(source: str, keys: str = _SERIES_KEYS, order: str = "date") -> str:
    """Build a query adding moving average, change, promotion and peak flags to ``source``."""
    return f"""
    SELECT *, avg(sales) OVER (series ROWS 6 PRECEDING) AS moving_average,
           lag(sales) OVER series AS previous_sales,
           sales - previous_sales AS sales_change,
           100 * sales_change / nullif(previous_sales, 0) AS sales_change_pct,
           onpromotion > 0 AS promotion_day,
           sales > lag(sales, 1, '-inf'::DOUBLE) OVER series
               AND sales > lead(sales, 1, '-inf'::DOUBLE) OVER series AS peak
    FROM {source} WINDOW series AS (PARTITION BY {keys} ORDER BY {order})"""


def metrics_sql(source: str, keys: str = _SERIES_KEYS, order: str = "date") -> str:
    """Build a query for the metrics of each series in ``source``."""
    return f"""
    SELECT {keys}, coalesce(sum(sales), 0) AS total_sales, avg(sales) AS average_sales,
           max(sales) AS max_sales, min(sales) AS min_sales, stddev_samp(sales) AS sales_sd,
           avg(promotion_day::INT) AS promotion_share, count(*) FILTER (peak) AS number_of_peaks,
           last(sales ORDER BY {order}) AS last_sales, first(sales ORDER BY {order}) AS first_sales,
           100 * (last_sales - first_sales) / nullif(first_sales, 0) AS total_change_pct,
           avg(days_since_same_flag) FILTER (peak) AS average_days_between_peaks
    FROM (SELECT *, date - lag(date) OVER (PARTITION BY {keys}, peak ORDER BY {order})
                    AS days_since_same_flag
          FROM ({time_series_sql(source, keys, order)}))
    GROUP BY {keys}"""


def top_series_sql(source: str, within: str = "") -> str:
    """Build a query for the ten best-selling series, overall or partitioned by ``within``."""
    group_prefix, partition_clause = (
        (f"{within},", f"PARTITION BY {within}") if within else ("", "")
    )
    return f"""
    SELECT {group_prefix} row_number() OVER (
               {partition_clause} ORDER BY sum(sales) DESC, store_nbr NULLS LAST, family NULLS LAST
           ) AS position,
           store_nbr, family, sum(sales) AS total_sales, avg(sales) AS average_sales,
           max(sales) AS max_sales, avg((onpromotion > 0)::INT) AS promotion_share
    FROM {source} GROUP BY {group_prefix} store_nbr, family QUALIFY position <= 10"""


def trends_sql(source: str, within: str = "") -> str:
    """Build a query for sales per category and date, with a 14-row moving average."""
    group_prefix = f"{within}," if within else ""
    return f"""
    SELECT *, avg(sales) OVER (PARTITION BY {group_prefix} family ORDER BY date ROWS 13 PRECEDING)
              AS moving_average
    FROM (SELECT {group_prefix} date, family, coalesce(sum(sales), 0) AS sales
          FROM {source} GROUP BY ALL)"""


SALES_METRICS = f"WITH {CLEAN_CTES} {metrics_sql('clean')}"

SALES_TIME_SERIES = (
    f"WITH {CLEAN_CTES} SELECT * EXCLUDE (filled) FROM ({time_series_sql('clean')})"
)

PEAK_INTERVALS = f"""
WITH {CLEAN_CTES}
SELECT store_nbr, family, date, sales,
       (date - lag(date) OVER (PARTITION BY {_SERIES_KEYS} ORDER BY date))::INT AS days_between_peaks
FROM ({time_series_sql("clean")}) WHERE peak"""

TOP_SERIES = f"WITH {CLEAN_CTES} {top_series_sql('clean')}"

WEEKLY_METRICS = f"WITH {CLEAN_CTES}, weeks AS ({period_totals_sql('clean', WEEK_START)}) {metrics_sql('weeks')}"

UNCLEANED_METRICS = f"WITH {RAW_CTE} {metrics_sql('booked', order=_RAW_ROW_ORDER)}"

UNCLEANED_TIME_SERIES = (
    f"WITH {RAW_CTE} {time_series_sql('booked', order=_RAW_ROW_ORDER)}"
)

SALES_TRENDS = f"WITH {CLEAN_CTES} {trends_sql('clean')}"

RESAMPLED_TRENDS = f"""
WITH {CLEAN_CTES}, weeks AS ({period_totals_sql("clean", WEEK_START)}), months AS ({period_totals_sql("clean", MONTH_START)})
SELECT 'week' AS grain, * FROM ({trends_sql("weeks")})
UNION ALL SELECT 'month', * FROM ({trends_sql("months")})"""

UNCLEANED_TRENDS = f"WITH {RAW_CTE} {trends_sql('booked')}"

STORE_TRENDS = f"""
WITH {CLEAN_CTES}
SELECT store_nbr, family, date, sales, moving_average
FROM ({trends_sql("clean", within="store_nbr")}) WHERE store_nbr IS NOT NULL"""
