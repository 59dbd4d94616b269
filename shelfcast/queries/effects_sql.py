"""DuckDB SQL for the promotion, holiday and weekday queries."""

from shelfcast.queries.common_sql import RAW_CTE, CLEAN_CTES

_PROMOTION_EFFECT_TEMPLATE = """
SELECT onpromotion > 0 AS promotion_day,
       CASE onpromotion > 0 WHEN true THEN 'promotion day' WHEN false THEN 'non-promotion day' END
           AS label,
       avg(sales) AS average_sales, coalesce(sum(sales), 0) AS total_sales, count(*) AS observations
FROM {source} GROUP BY ALL"""

PROMOTION_EFFECT = (
    f"WITH {CLEAN_CTES} {_PROMOTION_EFFECT_TEMPLATE.format(source='clean')}"
)

UNCLEANED_PROMOTION_EFFECT = (
    f"WITH {RAW_CTE} {_PROMOTION_EFFECT_TEMPLATE.format(source='booked')}"
)

PROMOTION_LIFT_BY_CATEGORY = f"""
WITH {CLEAN_CTES}
SELECT family, type, count(*) FILTER (onpromotion > 0) AS promotion_days,
       count(*) FILTER (onpromotion <= 0) AS other_days,
       avg(sales) FILTER (onpromotion > 0) AS promotion_average,
       avg(sales) FILTER (onpromotion <= 0) AS other_average,
       promotion_average / nullif(other_average, 0) AS lift
FROM clean LEFT JOIN stores USING (store_nbr) GROUP BY family, type"""

PROMOTION_UPLIFT_MODEL = f"""
WITH {CLEAN_CTES},
centred AS (
    SELECT family, sales, onpromotion > 0 AS promoted, sales - avg(sales) OVER cell AS y,
           (onpromotion > 0)::INT - avg((onpromotion > 0)::INT) OVER cell AS x
    FROM clean WINDOW cell AS (PARTITION BY family, store_nbr, dayofweek(date)))
SELECT family, count(*) AS observations, count(*) FILTER (promoted) AS promotion_days,
       sum(x * y) / nullif(sum(x * x), 0) AS uplift,
       avg(sales) FILTER (promoted) - avg(sales) FILTER (NOT promoted) AS plain_difference
FROM centred GROUP BY family"""

HOLIDAY_EFFECT = f"""
WITH {CLEAN_CTES},
days_off AS (
    SELECT * FROM holidays WHERE transferred IS NOT true AND type IS DISTINCT FROM 'Work Day'),
days AS (
    SELECT family, sales, CASE
        WHEN bool_or(h.locale = 'National') THEN 'National'
        WHEN bool_or(h.locale = 'Regional' AND h.locale_name = s.state) THEN 'Regional'
        WHEN bool_or(h.locale = 'Local' AND h.locale_name = s.city) THEN 'Local'
        ELSE 'Ordinary' END AS day_kind
    FROM clean c LEFT JOIN stores s USING (store_nbr) LEFT JOIN days_off h USING (date)
    GROUP BY store_nbr, family, date, sales),
kinds AS (
    SELECT family, day_kind, count(*) AS observations, avg(sales) AS average_sales
    FROM days GROUP BY ALL)
SELECT k.*, k.average_sales / nullif(o.average_sales, 0) AS lift
FROM kinds k LEFT JOIN kinds o
  ON k.family IS NOT DISTINCT FROM o.family AND o.day_kind = 'Ordinary'"""

WEEKDAY_PROFILE = f"""
WITH {CLEAN_CTES}
SELECT store_nbr, family, (dayofweek(date) + 1)::INT AS weekday, count(*) AS n_days,
       avg(sales) AS average_sales, avg(sales) / nullif(max(overall), 0) AS weekday_index
FROM (SELECT *, avg(sales) OVER (PARTITION BY store_nbr, family) AS overall FROM clean)
GROUP BY ALL"""
