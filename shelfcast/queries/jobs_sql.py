"""DuckDB SQL for the batch job output tables."""

from shelfcast.queries.common_sql import CLEAN_CTES, build_clean_ctes
from shelfcast.queries.management_sql import best_selling_sql

SALES_AND_FEED = """(
    SELECT date, store_nbr, family, sales, onpromotion FROM daily_sales
    UNION ALL
    SELECT date, store_nbr, family, sales, onpromotion FROM (SELECT DISTINCT * FROM sales_feed))"""

SALES_REPORT = f"""
WITH {CLEAN_CTES},
totals AS (
    SELECT 'stores' AS section, store_nbr, NULL AS family, sum(sales) AS sales
    FROM clean GROUP BY store_nbr
    UNION ALL SELECT 'categories', NULL, family, sum(sales) FROM clean GROUP BY family
    UNION ALL SELECT 'series', store_nbr, family, sum(sales) FROM clean GROUP BY store_nbr, family
    UNION ALL SELECT 'segment', store_nbr, family, sum(sales)
    FROM clean JOIN stores USING (store_nbr)
    WHERE city = 'Velmorra' AND type = 'D' AND family = 'STAPLES'
      AND date BETWEEN '2017-01-01' AND '2017-08-15'
    GROUP BY store_nbr, family)
SELECT section,
       row_number() OVER (PARTITION BY section ORDER BY sales DESC, store_nbr, family) AS position,
       store_nbr, city, type, family, round_even(sales, 2) AS total_sales
FROM totals LEFT JOIN stores USING (store_nbr) QUALIFY position <= 10"""

DASHBOARD_TABLES = f"""
WITH {CLEAN_CTES}
SELECT store_nbr, family, count(*) AS observations,
       format('{{:,}}', count(*)) AS observations_label, max(date) AS last_date,
       list_avg(list(sales ORDER BY date DESC)[:14]) AS latest_trend,
       {best_selling_sql("clean", "store_nbr")} AS best_store,
       {best_selling_sql("clean", "family")} AS top_category
FROM clean WHERE store_nbr IS NOT NULL AND family IS NOT NULL GROUP BY store_nbr, family"""

MERGE_LATE_SALES = f"WITH {build_clean_ctes(SALES_AND_FEED)} SELECT * FROM clean"
