"""DuckDB SQL for the forecasting queries that do not require a fitted model."""

from shelfcast.queries.common_sql import CLEAN_CTES

_FORECASTABLE_CTES = f"""{CLEAN_CTES},
forecastable AS (
    SELECT *, dense_rank() OVER (ORDER BY store_nbr, family) AS series
    FROM clean QUALIFY count(*) OVER (PARTITION BY store_nbr, family) >= 60)"""

FORECAST_HISTORY = f"""
WITH {CLEAN_CTES}
SELECT store_nbr, family, date, sales FROM merged
WHERE date >= (SELECT max(date) - 365 FROM merged)"""

FORECAST_ELIGIBILITY = """
SELECT store_nbr, family, count(*) AS n_rows, count(DISTINCT date) AS observed_days,
       max(date) - min(date) + 1 AS clean_days, clean_days >= 60 AS eligible,
       observed_days >= 60 AS eligible_uncleaned,
       CASE WHEN eligible THEN max(date) + 1 END AS forecast_from,
       CASE WHEN eligible THEN max(date) + 30 END AS forecast_to
FROM daily_sales WHERE date IS NOT NULL GROUP BY store_nbr, family"""

WEEKLY_SEASONAL_STRENGTH = f"""
WITH {_FORECASTABLE_CTES},
detrended AS (
    SELECT *, (7 * sales - sum(sales) OVER around) / 7 AS value FROM forecastable
    WINDOW around AS (PARTITION BY series ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    QUALIFY count(*) OVER around = 7),
remainders AS (
    SELECT *, value - avg(value) OVER (PARTITION BY series, dayofweek(date)) AS remainder
    FROM detrended)
SELECT store_nbr, family,
       CASE WHEN min(value) < max(value) THEN 1 - var_pop(remainder) / var_pop(value) END
           AS strength,
       coalesce(strength > 0.64, false) AS seasonal
FROM remainders GROUP BY store_nbr, family"""

ARIMA_DIFFERENCING = f"""
WITH {_FORECASTABLE_CTES},
lagged AS (
    SELECT *, lag(sales) OVER days AS back_1, lag(sales, 2) OVER days AS back_2
    FROM forecastable WINDOW days AS (PARTITION BY series ORDER BY date)),
differenced AS (
    SELECT series, store_nbr, family, date, unnest([0, 1, 2]) AS d,
           unnest([sales, sales - back_1, sales - 2 * back_1 + back_2]) AS x
    FROM lagged),
errors AS (
    SELECT *, x - avg(x) OVER whole AS e, floor(3 * sqrt(count(*) OVER whole) / 13)::INT AS lags
    FROM differenced WHERE x IS NOT NULL WINDOW whole AS (PARTITION BY series, d)),
variances AS (
    SELECT a.series, a.d, sum(if(k = 0, 1, 2) * (1 - k / (a.lags + 1)) * a.e * b.e) AS v
    FROM (SELECT *, unnest(range(lags + 1))::INT AS k FROM errors) a
    JOIN errors b ON a.series = b.series AND a.d = b.d AND a.date - a.k = b.date
    GROUP BY ALL),
tests AS (
    SELECT store_nbr, family, d,
           CASE WHEN min(x) < max(x) THEN sum(running * running) / (count(*) * max(v)) END AS kpss
    FROM (SELECT *, sum(e) OVER (PARTITION BY series, d ORDER BY date) AS running FROM errors)
    JOIN variances USING (series, d) GROUP BY ALL)
SELECT store_nbr, family, min(d) FILTER (final) AS d, max(kpss) FILTER (d = 0) AS first_statistic,
       first(kpss ORDER BY d) FILTER (final) AS last_statistic
FROM (SELECT *, d = 2 OR kpss IS NULL OR kpss <= 0.463 AS final FROM tests)
GROUP BY store_nbr, family"""
