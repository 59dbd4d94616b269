"""DuckDB SQL for the cleaning queries."""

from shelfcast.queries.common_sql import (
    RAW_CTE,
    CLEAN_CTES,
    FIRST_HOLIDAY_CTE,
    MONTH_START,
    WEEK_START,
    join_labels_sql,
)


def period_totals_sql(source: str, period: str, extra_columns: str = "") -> str:
    """Build a query that sums the measures of ``source`` per series and period."""
    return f"""
    SELECT {period} AS date, store_nbr, family, coalesce(sum(sales), 0) AS sales,
           coalesce(sum(onpromotion), 0) AS onpromotion {extra_columns}
    FROM {source} GROUP BY 1, 2, 3"""


COMPLETE_CALENDAR = f"WITH {CLEAN_CTES} SELECT * FROM clean"

CLEAN_SALES_DAILY = f"""
WITH {CLEAN_CTES}, {FIRST_HOLIDAY_CTE}
SELECT c.* EXCLUDE (filled), s.city, s.state, s.type, s.cluster, h.holiday_type, h.holiday_name
FROM clean c LEFT JOIN stores s ON c.store_nbr = s.store_nbr
LEFT JOIN first_holiday h ON CASE WHEN NOT c.filled THEN c.date END = h.holiday_date"""

CLEAN_SALES_WEEKLY = f"WITH {CLEAN_CTES} {period_totals_sql('clean', WEEK_START)}"

CLEAN_SALES_MONTHLY = f"WITH {CLEAN_CTES} {period_totals_sql('clean', MONTH_START)}"

MERGE_DUPLICATES = f"""
WITH {RAW_CTE}, {FIRST_HOLIDAY_CTE}, merged AS ({period_totals_sql("booked", "date")})
{join_labels_sql("merged", "h.holiday_type, h.holiday_name")}"""

UNCLEANED_RESAMPLE = f"""
WITH {RAW_CTE}
SELECT 'week' AS grain, * FROM ({period_totals_sql("booked", WEEK_START)})
UNION ALL SELECT 'month', * FROM ({period_totals_sql("booked", MONTH_START)})"""
