"""DuckDB SQL for the segment queries."""

from shelfcast.queries.common_sql import CLEAN_CTES
from shelfcast.queries.metrics_sql import (
    metrics_sql,
    time_series_sql,
    top_series_sql,
    trends_sql,
)


def _list_filter_sql(list_column: str, value_column: str) -> str:
    return f"""({list_column} IS NULL OR list_contains({list_column}, {value_column})
        OR ({value_column} IS NULL AND len({list_column}) > list_count({list_column})))"""


_SELECTED_CTES = f"""{CLEAN_CTES},
selected AS (
    SELECT f.segment_id, c.* EXCLUDE (filled)
    FROM clean c LEFT JOIN stores s ON c.store_nbr = s.store_nbr
    JOIN segment_filters f
      ON {_list_filter_sql("f.cities", "s.city")} AND {_list_filter_sql("f.states", "s.state")}
     AND {_list_filter_sql("f.store_types", "s.type")} AND {_list_filter_sql("f.families", "c.family")}
     AND c.date BETWEEN coalesce(f.date_from, c.date) AND coalesce(f.date_to, c.date))"""

_SEGMENT_SERIES_KEYS = "segment_id, store_nbr, family"

SEGMENT_EXTRACTS = f"""
WITH {_SELECTED_CTES}
SELECT segment_id, count(date) AS n_rows,
       count(DISTINCT (store_nbr, family)) FILTER (date IS NOT NULL) AS n_series,
       min(date) AS first_date, max(date) AS last_date, coalesce(sum(sales), 0) AS total_sales,
       count(date) = 0 AS is_empty
FROM segment_filters LEFT JOIN selected USING (segment_id) GROUP BY segment_id"""

SEGMENT_METRICS = (
    f"WITH {_SELECTED_CTES} {metrics_sql('selected', _SEGMENT_SERIES_KEYS)}"
)

SEGMENT_TIME_SERIES = (
    f"WITH {_SELECTED_CTES} {time_series_sql('selected', _SEGMENT_SERIES_KEYS)}"
)

SEGMENT_TRENDS = f"WITH {_SELECTED_CTES} {trends_sql('selected', within='segment_id')}"

SEGMENT_TOP_SERIES = (
    f"WITH {_SELECTED_CTES} {top_series_sql('selected', within='segment_id')}"
)
