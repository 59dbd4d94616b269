"""DuckDB SQL for the management queries."""

from shelfcast.queries.common_sql import RAW_CTE, CLEAN_CTES, MONTH_START


def _monthly_changes_sql(source: str, keys: str = "family") -> str:
    return f"""
    SELECT *, lag(monthly_sales) OVER (PARTITION BY {keys} ORDER BY month NULLS LAST)
              AS previous_month,
           100 * (monthly_sales - previous_month) / nullif(previous_month, 0) AS change_pct
    FROM (SELECT {keys}, {MONTH_START} AS month, coalesce(sum(sales), 0) AS monthly_sales
          FROM {source} GROUP BY ALL)"""


def best_selling_sql(source: str, key: str) -> str:
    """Build a scalar subquery for the ``key`` value with the highest total sales."""
    return f"""(SELECT {key} FROM {source} GROUP BY {key}
        ORDER BY coalesce(sum(sales), 0) DESC, {key} NULLS LAST LIMIT 1)"""


def _summary_sql(source: str) -> str:
    changes_sql = f"SELECT family FROM ({_monthly_changes_sql(source)}) WHERE change_pct IS NOT NULL"
    return f"""
    SELECT {best_selling_sql(source, "store_nbr")} AS best_store,
           (SELECT store_nbr FROM {source} GROUP BY store_nbr
            ORDER BY coalesce(sum(sales), 0), store_nbr DESC NULLS FIRST LIMIT 1) AS weakest_store,
           {best_selling_sql(source, "family")} AS top_category,
           ({changes_sql} ORDER BY change_pct DESC, family LIMIT 1) AS fastest_growing_category,
           ({changes_sql} ORDER BY change_pct, family LIMIT 1) AS largest_drop_category,
           (SELECT avg(sales) FROM {source} WHERE date >= (SELECT max(date) - 30 FROM {source}))
               AS last_30_days_avg"""


RAW_STORE_RANKING_SELECT = """
SELECT row_number() OVER (ORDER BY total_sales DESC, store_nbr NULLS LAST) AS position,
       store_nbr, city, state, type, total_sales
FROM (SELECT store_nbr, coalesce(sum(sales), 0) AS total_sales
      FROM booked WHERE date IS NOT NULL GROUP BY store_nbr)
LEFT JOIN stores USING (store_nbr)"""

STORE_RANKING = f"WITH {RAW_CTE} {RAW_STORE_RANKING_SELECT}"

CATEGORY_RANKING = f"""
WITH {CLEAN_CTES}
SELECT row_number() OVER (ORDER BY sum(sales) DESC, family NULLS LAST) AS position, family,
       sum(sales) AS total_sales
FROM clean GROUP BY family"""

MONTH_OVER_MONTH = f"WITH {CLEAN_CTES} {_monthly_changes_sql('clean')}"

GROWTH_EXTREMES = f"""
WITH {CLEAN_CTES}, changes AS (SELECT * FROM ({_monthly_changes_sql("clean")}) WHERE change_pct IS NOT NULL)
(SELECT 'fastest_growth' AS kind, * FROM changes ORDER BY change_pct DESC, family, month LIMIT 1)
UNION ALL (SELECT 'largest_drop', * FROM changes ORDER BY change_pct, family, month LIMIT 1)"""

MANAGEMENT_SUMMARY = f"""
WITH {CLEAN_CTES}
SELECT *, concat_ws(chr(10), 'Management summary:',
    '• Best store: ' || coalesce(best_store::VARCHAR, 'NA'),
    '• Weakest store: ' || coalesce(weakest_store::VARCHAR, 'NA'),
    '• Top category: ' || coalesce(top_category, 'NA'),
    '• Fastest growth: ' || coalesce(fastest_growing_category, 'NA'),
    '• Largest drop: ' || coalesce(largest_drop_category, 'NA'),
    '• Recent average sales: ' || coalesce(printf('%.2f', last_30_days_avg), 'NA')) AS summary_text
FROM ({_summary_sql("clean")})"""

UNCLEANED_SUMMARY = f"""
WITH {RAW_CTE},
repeated AS (SELECT b.* FROM booked b LEFT JOIN holidays h ON b.date IS NOT DISTINCT FROM h.date)
{_summary_sql("repeated")}"""

STORE_SUMMARIES = f"""
WITH {CLEAN_CTES},
totals AS (
    SELECT store_nbr, sum(sales) AS total_sales,
           first(family ORDER BY sales DESC, family NULLS LAST) AS top_category
    FROM (SELECT store_nbr, family, sum(sales) AS sales FROM clean GROUP BY ALL)
    GROUP BY store_nbr),
growth AS (
    SELECT store_nbr,
           first(family ORDER BY change_pct DESC, family NULLS LAST) AS fastest_growing_category,
           first(family ORDER BY change_pct, family NULLS LAST) AS largest_drop_category
    FROM ({_monthly_changes_sql("clean", "store_nbr, family")})
    WHERE change_pct IS NOT NULL GROUP BY store_nbr),
recent AS (
    SELECT store_nbr, avg(sales) AS last_30_days_avg
    FROM (SELECT * FROM clean QUALIFY date >= max(date) OVER (PARTITION BY store_nbr) - 30)
    GROUP BY store_nbr)
SELECT t.*, fastest_growing_category, largest_drop_category, last_30_days_avg
FROM totals t JOIN recent r ON t.store_nbr IS NOT DISTINCT FROM r.store_nbr
LEFT JOIN growth g ON t.store_nbr IS NOT DISTINCT FROM g.store_nbr"""

LOCATION_ROLLUP = f"""
WITH {CLEAN_CTES}
SELECT ['city', 'state', 'chain'][1 + grouping(state) + grouping(city)] AS level, state, city,
       count(DISTINCT store_nbr) AS n_stores, coalesce(sum(sales), 0) AS total_sales,
       100 * total_sales / (SELECT nullif(sum(sales), 0) FROM clean) AS share_pct
FROM clean LEFT JOIN stores USING (store_nbr) GROUP BY ROLLUP (state, city)"""

STORE_BENCHMARK = f"""
WITH {CLEAN_CTES}
SELECT *, row_number() OVER peers AS position, first_value(store_nbr) OVER peers AS leader_store,
       100 * total_sales / nullif(first_value(total_sales) OVER peers, 0) AS pct_of_leader
FROM (SELECT store_nbr, cluster, coalesce(sum(sales), 0) AS total_sales
      FROM stores LEFT JOIN clean USING (store_nbr) GROUP BY ALL)
WINDOW peers AS (PARTITION BY cluster ORDER BY total_sales DESC, store_nbr)"""

SAME_STORE_GROWTH = f"""
WITH {CLEAN_CTES},
spanned AS (
    SELECT *, min(date) OVER series AS first_date, max(date) OVER series AS last_date
    FROM clean WINDOW series AS (PARTITION BY store_nbr, family)),
paired AS (
    SELECT *, {MONTH_START} AS month, sales AS later, 0 AS earlier FROM spanned
    UNION ALL SELECT *, ({MONTH_START} + INTERVAL 1 YEAR)::DATE, 0, sales FROM spanned),
kinds AS (
    SELECT *, CASE WHEN first_date > month - INTERVAL 1 YEAR THEN 'opened'
                   WHEN last_date < last_day(month) THEN 'closed' ELSE 'comparable' END AS kind
    FROM paired
    WHERE month - INTERVAL 1 YEAR >= (SELECT min(date) FROM clean)
      AND last_day(month) <= (SELECT max(date) FROM clean))
SELECT family, month, sum(later) AS sales, sum(earlier) AS prior_sales,
       count(*) FILTER (kind = 'comparable' AND date = month) AS n_comparable,
       sum(if(kind = 'comparable', later - earlier, 0)) AS comparable_change,
       sum(if(kind = 'opened', later - earlier, 0)) AS opened_change,
       sum(if(kind = 'closed', later - earlier, 0)) AS closed_change,
       100 * comparable_change / nullif(sum(earlier) FILTER (kind = 'comparable'), 0)
           AS same_store_pct
FROM kinds GROUP BY family, month"""
