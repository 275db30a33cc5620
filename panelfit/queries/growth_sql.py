"""DuckDB SQL equivalents of the :mod:`panelfit.queries.growth` queries that can be reproduced exactly in SQL."""

from panelfit.queries.preparation_sql import IS_VALID

GROUPED = f"""
grouped AS (
  SELECT thg_category, brand_id, upc_id, t, dollars, units, acv FROM obs_table JOIN upc_table USING (upc_id)
  WHERE {IS_VALID} AND thg_category IS NOT NULL AND brand_id IS NOT NULL)"""

GROWTH_DECOMPOSITION = f"""
WITH {GROUPED},
years AS (
  SELECT *, t > 104 AS is_current, bool_or(t <= 104) OVER (PARTITION BY upc_id) AS had,
         bool_or(t > 104) OVER (PARTITION BY upc_id) AS has
  FROM grouped WHERE t BETWEEN 53 AND 156)
SELECT thg_category, brand_id, round(sum(if(is_current, 0, dollars)), 2) AS base_dollars,
       round(sum(if(is_current, dollars, 0)), 2) AS current_dollars,
       round(sum(if(had, 0, dollars)), 2) AS launched_dollars,
       round(sum(if(has, 0, dollars)), 2) AS lost_dollars,
       round(sum(if(had AND has, if(is_current, dollars, -dollars), 0)), 2) AS organic_change,
       sum(dollars) FILTER (had AND is_current) / sum(dollars) FILTER (has AND NOT is_current) AS organic_ratio
FROM years GROUP BY ALL"""

BRAND_SERIES = f"""
WITH {GROUPED},
weeks AS (
  SELECT thg_category, brand_id, t, count(DISTINCT upc_id) AS n_upcs, sum(dollars) AS dollars, sum(units) AS units
  FROM grouped GROUP BY ALL),
shares AS (
  SELECT *, dollars / units AS unit_price, dollars / sum(dollars) OVER (PARTITION BY thg_category, t) AS category_share
  FROM weeks)
SELECT s.*, sum(w.dollars) FILTER (s.t - w.t < 13) AS trailing_dollars,
       sum(w.dollars) FILTER (s.t - w.t = 52) AS year_ago_dollars
FROM shares s JOIN weeks w ON w.thg_category = s.thg_category AND w.brand_id = s.brand_id AND s.t - w.t BETWEEN 0 AND 52
GROUP BY ALL"""

LAUNCH_CURVES = f"""
WITH weeks AS (
  SELECT upc_id, t, sum(dollars) AS dollars, max(acv) AS acv, min(t) OVER (PARTITION BY upc_id) AS first_t
  FROM obs_table WHERE {IS_VALID} GROUP BY upc_id, t)
SELECT thg_category, t - first_t AS time_since_start, count(*) AS n_upcs, avg(acv) AS mean_acv,
       quantile_cont(dollars, 0.1) AS dollars_low, quantile_cont(dollars, 0.5) AS dollars_median,
       quantile_cont(dollars, 0.9) AS dollars_high
FROM weeks JOIN upc_table USING (upc_id) WHERE first_t > 1 AND thg_category IS NOT NULL GROUP BY ALL"""

GROUP_TRENDS = f"""
WITH {GROUPED},
centred AS (
  SELECT *, t - avg(t) OVER product AS x, ln(dollars) - avg(ln(dollars)) OVER product AS y
  FROM grouped WINDOW product AS (PARTITION BY upc_id)),
slopes AS (
  SELECT thg_category, brand_id, count(DISTINCT upc_id) AS n_upc, count(*) AS n_obs, sum(x * y) / sum(x * x) AS slope
  FROM centred GROUP BY ALL HAVING sum(x * x) > 0),
errors AS (
  SELECT slopes.*, sqrt(sum((y - slope * x) ** 2) / nullif(max(n_obs - n_upc - 1), 0) / sum(x * x)) AS error
  FROM centred JOIN slopes USING (thg_category, brand_id) GROUP BY ALL)
SELECT thg_category, brand_id, n_upc, n_obs, round(slope, 10) AS growth, if(error < 1e-6, 0, error) AS std_error
FROM errors"""

PRICE_AND_DISTRIBUTION_EFFECTS = f"""
WITH {GROUPED},
centred AS (
  SELECT thg_category, brand_id, ln(dollars / units) - avg(ln(dollars / units)) OVER product AS p,
         ln(acv) - avg(ln(acv)) OVER product AS a, t / 52 - avg(t / 52) OVER product AS g,
         ln(units) - avg(ln(units)) OVER product AS y
  FROM grouped WINDOW product AS (PARTITION BY upc_id)),
systems AS (
  SELECT thg_category, brand_id, count(*) AS n_obs, array_value(sum(p * p) + 0.01, sum(p * a), sum(p * g)) AS u,
         array_value(sum(a * p), sum(a * a) + 0.01, sum(a * g)) AS v,
         array_value(sum(g * p), sum(g * a), sum(g * g) + 0.01) AS w,
         array_value(sum(y * p), sum(y * a), sum(y * g)) AS b
  FROM centred GROUP BY thg_category, brand_id HAVING count(*) >= 13)
SELECT thg_category, brand_id, n_obs,
       round(array_dot_product(b, array_cross_product(v, w)) / determinant, 8) AS price_elasticity,
       round(array_dot_product(u, array_cross_product(b, w)) / determinant, 8) AS acv_elasticity,
       round(array_dot_product(u, array_cross_product(v, b)) / determinant, 8) AS yearly_growth
FROM (SELECT *, array_dot_product(u, array_cross_product(v, w)) AS determinant FROM systems)"""
