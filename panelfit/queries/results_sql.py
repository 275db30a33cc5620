"""DuckDB SQL reference implementations of the :mod:`panelfit.queries.results` queries that SQL can match exactly."""

from panelfit.queries.files_sql import CHAINS, FOLDER, INPUTS, INTERVAL, RESULTS

IS_PRODUCT_ELEMENT = "regexp_full_match(name, 'upc[^.]*[.][0-9]+')"

WIDE_COLUMNS = """
quantile_cont(value, 0.1) FILTER (name = {name}) AS {param}_low, avg(value) FILTER (name = {name}) AS {param}_mean,
quantile_cont(value, 0.9) FILTER (name = {name}) AS {param}_high"""

BRAND_PARAMS = ("brand_level", "brand_growth", "brand_sigma")
PRODUCT_PARAMS = ("upc_level", "upc_trend")
BRAND_COLUMNS = ",".join(
    WIDE_COLUMNS.format(param=p, name=f"'{p}'") for p in BRAND_PARAMS
)
PRODUCT_COLUMNS = ",".join(
    WIDE_COLUMNS.format(param=p, name=f"'{p}.' || upc_index") for p in PRODUCT_PARAMS
)

BRAND_TABLE = f"""
WITH {RESULTS}, {INPUTS}
SELECT path, brand_id, {FOLDER} AS thg_category, {BRAND_COLUMNS} FROM cells JOIN brands ON result = path GROUP BY ALL"""

PRODUCT_TABLE = f"""
WITH {RESULTS}, {INPUTS},
owners AS (
  SELECT f.path, upc_id, upc_index, unnest(['upc_level.', 'upc_trend.']) || upc_index AS name
  FROM files f JOIN products ON result = f.path WHERE header IS NOT NULL AND n_draws > 0)
SELECT path, upc_id, upc_index, {FOLDER} AS thg_category, {PRODUCT_COLUMNS}
FROM owners LEFT JOIN cells USING (path, name) GROUP BY path, upc_id, upc_index"""

CHECKED_RESULTS = f"""{RESULTS}, {INPUTS},
expected AS (
  SELECT DISTINCT n.path, upc_id, split_part(name, '.', 1) AS param,
         split_part(name, '.', 1) || '.' || upc_index AS name
  FROM names n JOIN products ON result = n.path WHERE {IS_PRODUCT_ELEMENT}),
checked AS (
  SELECT path, CASE WHEN n_draws = 0 THEN 'no_draws' WHEN header IS NULL THEN 'no_header'
                    WHEN NOT EXISTS (FROM inputs WHERE result = files.path) THEN 'no_input'
                    WHEN NOT EXISTS (FROM brands WHERE result = files.path) THEN 'input_without_brand'
                    WHEN NOT EXISTS (FROM products WHERE result = files.path) THEN 'input_without_products'
                    WHEN path IN (SELECT path FROM expected ANTI JOIN names USING (path, name))
                      THEN 'absent_product_element'
               END AS reason
  FROM files)"""

REJECTED_RESULTS = f"WITH {CHECKED_RESULTS} FROM checked WHERE reason IS NOT NULL"

UPDATED_BRAND_SUMMARIES = f"""
WITH stored AS (
  WITH {RESULTS}
  SELECT path[:-5] AS group_name, name AS param, count(value) AS n_values, {INTERVAL}
  FROM names LEFT JOIN cells USING (path, name) WHERE starts_with(name, 'brand') AND ends_with(path, '.csv')
  GROUP BY ALL),
fresh AS (
  WITH {CHAINS}
  SELECT group_name, name AS param, count(value) AS n_values, {INTERVAL}
  FROM names JOIN chains USING (path) JOIN finished USING (group_name) LEFT JOIN cells USING (path, name) GROUP BY ALL)
SELECT *, 'kept' AS origin FROM stored ANTI JOIN fresh USING (group_name)
UNION ALL
SELECT *, if(group_name IN (SELECT group_name FROM stored), 'replaced', 'inserted') FROM fresh
WHERE starts_with(param, 'brand')"""

PARAMETER_CATALOG = f"""
WITH {RESULTS},
per_file AS (
  SELECT path, {FOLDER} AS thg_category,
         CASE WHEN starts_with(name, 'brand') THEN 'brand' WHEN {IS_PRODUCT_ELEMENT} THEN 'upc' ELSE 'other' END
           AS level,
         if(starts_with(name, 'brand'), name, split_part(name, '.', 1)) AS param, count(*) AS n, min(pos) AS pos
  FROM names GROUP BY ALL),
totals AS (SELECT thg_category, count(DISTINCT path) AS total FROM per_file GROUP BY ALL)
SELECT thg_category, level, param, count(*) AS n_files, max(n)::INT AS max_elements, min(pos) AS first_pos,
       count(*) = max(total) AS in_all_files
FROM per_file JOIN totals USING (thg_category) GROUP BY ALL"""

STRONGEST_CORRELATIONS = f"""
WITH {RESULTS},
present AS (FROM cells WHERE value IS NOT NULL AND regexp_matches(name, '^(brand|upc)')),
pairs AS (
  SELECT path, a.name AS name_a, b.name AS name_b, count(*) AS n_draws, round(corr(a.value, b.value), 9) AS correlation
  FROM present a JOIN present b USING (path, draw) WHERE a.name < b.name GROUP BY path, a.name, b.name
  HAVING count(*) >= 3 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value))
SELECT path, name_a, name_b, (row_number() OVER (PARTITION BY path ORDER BY abs(correlation) DESC, name_a,
       name_b))::INT AS place,
       n_draws, correlation
FROM pairs QUALIFY place <= 10"""

PREDICTIONS = f"""{RESULTS}, {INPUTS},
fitted AS (
  SELECT f.result AS path, pos, upc_id, upc_index, time_since_start, o.dollars
  FROM fittable f JOIN observed o USING (path) JOIN products USING (path, upc_id)
  WHERE f.result IN (SELECT path FROM files)),
lines_of_products AS (
  SELECT l.path, l.draw, l.name, l.value AS level, t.value AS trend
  FROM cells l JOIN cells t ON t.path = l.path AND t.draw = l.draw AND t.name = replace(l.name, 'level', 'trend')
  WHERE starts_with(l.name, 'upc_level.') AND l.value IS NOT NULL AND t.value IS NOT NULL),
predictions AS (
  SELECT f.*, draw, level + trend * time_since_start AS log_dollars
  FROM fitted f LEFT JOIN lines_of_products l ON l.path = f.path AND name = 'upc_level.' || upc_index)"""

FITTED_VALUES = f"""
WITH {PREDICTIONS}
SELECT path, pos, upc_id, dollars, count(value) AS n_draws, {INTERVAL}
FROM (SELECT *, exp(log_dollars) AS value FROM predictions) GROUP BY ALL"""

INFORMATION_CRITERION = f"""
WITH {PREDICTIONS},
sizes AS (SELECT path, count(*) AS n_obs FROM fitted GROUP BY path),
densities AS (
  SELECT path, p.pos, n_obs, -ln(value) - ln(2 * pi()) / 2 - ((ln(dollars) - log_dollars) / value) ** 2 / 2 AS l
  FROM predictions p JOIN cells USING (path, draw) JOIN sizes USING (path) WHERE name = 'brand_sigma' AND value > 0
  QUALIFY count(*) OVER (PARTITION BY path, draw) = n_obs),
pointwise AS (
  SELECT path, n_obs, count(*) AS n_draws, peak + ln(avg(exp(l - peak))) AS density, var_samp(l) AS variance
  FROM (SELECT *, max(l) OVER (PARTITION BY path, pos) AS peak FROM densities) GROUP BY path, n_obs, pos, peak)
SELECT path, n_obs, n_draws, sum(density) AS lppd, sum(variance) AS p_waic, 2 * sum(variance - density) AS waic
FROM pointwise WHERE n_draws >= 2 GROUP BY ALL"""

GROWTH_VALUES = f"""
growth AS (
  SELECT path, {FOLDER} AS thg_category, draw, value, row_number() OVER (PARTITION BY path ORDER BY draw) - 1 AS place,
         count(*) OVER (PARTITION BY path) AS length
  FROM cells WHERE name = 'brand_growth' AND value IS NOT NULL)"""

TOP_GROWING_BRANDS = f"""
WITH {RESULTS}, {INPUTS}, {GROWTH_VALUES},
candidates AS (
  SELECT thg_category, path, brand_id, {INTERVAL}, avg((value > 0)::INT) AS p_growth
  FROM growth JOIN brands ON result = path GROUP BY ALL)
SELECT thg_category, (row_number() OVER (PARTITION BY thg_category ORDER BY round(low, 12) DESC, path))::INT AS place,
       path, brand_id, brandhigh, low AS growth_low, mean AS growth_mean, p_growth
FROM candidates LEFT JOIN brand_table USING (brand_id) QUALIFY place <= 5"""

CATEGORY_GROWTH = f"""
WITH {RESULTS}, {INPUTS}, {GROWTH_VALUES},
members AS (SELECT DISTINCT thg_category, g.path, length, dollars FROM growth g JOIN fittable ON result = g.path),
wanted AS (
  SELECT *, unnest(range(n_draws)) AS d
  FROM (SELECT *, max(length) OVER (PARTITION BY thg_category) AS n_draws FROM members)),
category_draws AS (
  SELECT w.thg_category, n_draws, count(*) AS n_groups, sum(dollars) AS total,
         sum(dollars * value) / sum(dollars) AS value
  FROM wanted w JOIN growth g ON g.path = w.path AND place = d % w.length GROUP BY w.thg_category, n_draws, d)
SELECT thg_category, n_groups, max(total) AS dollars, n_draws, {INTERVAL}, avg((value > 0)::INT) AS p_growth
FROM category_draws GROUP BY ALL"""

TREND_CONTRASTS = f"""
WITH {RESULTS}, {INPUTS}, {GROWTH_VALUES},
contrasts AS (
  SELECT c.path, upc_id, c.value - g.value AS value
  FROM cells c JOIN growth g USING (path, draw) JOIN products ON result = c.path AND name = 'upc_trend.' || upc_index
  WHERE c.value IS NOT NULL),
found AS (SELECT path, upc_id, count(*) AS n_draws, {INTERVAL}, avg((value > 0)::INT) AS p_faster FROM contrasts
  GROUP BY ALL)
SELECT *, CASE WHEN low > 0 THEN 'faster' WHEN high < 0 THEN 'slower' ELSE 'unclear' END AS verdict
FROM (SELECT * REPLACE (round(low, 14) AS low, round(mean, 14) AS mean, round(high, 14) AS high) FROM found)"""
