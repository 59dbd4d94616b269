"""DuckDB SQL for the final output tables of the streaming jobs."""

from shelfcast.queries.cleaning_sql import period_totals_sql
from shelfcast.queries.common_sql import (
    FIRST_HOLIDAY_CTE,
    WEEK_START,
    build_raw_cte,
    build_clean_ctes,
    join_labels_sql,
)
from shelfcast.queries.jobs_sql import SALES_AND_FEED
from shelfcast.queries.management_sql import RAW_STORE_RANKING_SELECT
from shelfcast.queries.metrics_sql import time_series_sql, trends_sql
from shelfcast.queries.quality_sql import RAW_DATE_GAPS_SELECT, problem_counts_sql
from shelfcast.schema import SALES_COLUMNS

_MESSAGES_CTE = build_raw_cte("(SELECT DISTINCT * FROM sales_feed)")
_LATE_SALES_EXPR = (
    f", coalesce(sum(sales) FILTER (sent_at::DATE > {WEEK_START} + 6), 0) AS late_sales"
)

STREAM_LOAD_SALES = f"""
WITH {_MESSAGES_CTE}, {FIRST_HOLIDAY_CTE}
SELECT * EXCLUDE (sent_at), (sent_at::DATE - date)::INT AS days_late,
       (date IS NULL OR sales < 0 OR onpromotion < 0) IS NOT true AS valid
FROM ({join_labels_sql("booked", "h.holiday_type, h.holiday_name")})"""

STREAM_DAILY_TOTALS = f"""
WITH {_MESSAGES_CTE}
SELECT store_nbr, family, date, coalesce(sum(sales), 0) AS sales,
       coalesce(sum(onpromotion), 0) AS onpromotion, count(*) AS n_messages
FROM booked WHERE date IS NOT NULL GROUP BY ALL"""

STREAM_WEEKLY_TOTALS = f"""
WITH {_MESSAGES_CTE}
SELECT * FROM ({period_totals_sql("booked", WEEK_START, _LATE_SALES_EXPR)}) WHERE date IS NOT NULL"""

STREAM_CATEGORY_TREND = (
    f"WITH {_MESSAGES_CTE} {trends_sql('booked')} WHERE date IS NOT NULL"
)

STREAM_STORE_RANKING = (
    f"WITH {_MESSAGES_CTE} {RAW_STORE_RANKING_SELECT} QUALIFY position <= 15"
)

STREAM_VALIDATION = (
    f"WITH {_MESSAGES_CTE} {problem_counts_sql('booked', SALES_COLUMNS)}"
)

STREAM_DATE_GAPS = f"WITH {build_raw_cte(SALES_AND_FEED)} {RAW_DATE_GAPS_SELECT}"

STREAM_SERIES_METRICS = f"""
WITH {build_clean_ctes(SALES_AND_FEED)}
SELECT store_nbr, family, count(*) AS n_days, max(date) AS last_date,
       arg_max(sales, date) AS last_sales, sum(sales) AS total_sales, max(sales) AS max_sales,
       arg_max(moving_average, date) AS moving_average, count(*) FILTER (peak) AS number_of_peaks
FROM ({time_series_sql("clean")}) GROUP BY store_nbr, family"""
