"""Straightforward DuckDB SQL reference implementations of :mod:`panelfit.queries.preparation`."""

MEASURES_POSITIVE = """coalesce(
  isfinite(dollars) AND isfinite(units) AND isfinite(acv) AND dollars > 0 AND units > 0 AND acv > 0, false)"""

IS_VALID = f"upc_id IS NOT NULL AND t IS NOT NULL AND {MEASURES_POSITIVE}"

IS_CHOSEN = "coalesce(thg_category IN ('YOGURT', 'KEFIR', 'JUICE', 'SALSA', 'HUMMUS', 'DIPS'), false)"

LISTED = "listed AS (SELECT upc_id, brand_id, thg_category, brandhigh FROM upc_table JOIN brand_table USING (brand_id))"

RENAMED = """
renamed AS (
  WITH RECURSIVE rules AS (SELECT *, row_number() OVER (ORDER BY rule_no) AS step FROM regroup_rules),
  walk(thg_category, step, final_category) AS (
    SELECT DISTINCT thg_category, 0::BIGINT, thg_category FROM upc_table
    UNION ALL
    SELECT thg_category, rules.step, if(final_category = old_category, new_category, final_category)
    FROM walk JOIN rules ON rules.step = walk.step + 1)
  SELECT thg_category, arg_max(final_category, step) AS final_category FROM walk GROUP BY ALL)"""

# The screening filters as a chain of CTEs. Requires a relation named `observations`.
SCREENS = f"""{LISTED},
valid AS (SELECT * FROM observations WHERE {IS_VALID}),
runs AS (
  SELECT *, (sum(breaks) OVER (PARTITION BY upc_id ORDER BY t, obs_id))::BIGINT AS run_no
  FROM (SELECT *, coalesce(t::BIGINT - lag(t) OVER (PARTITION BY upc_id ORDER BY t, obs_id) <> 1, false)::INT AS breaks
        FROM valid)),
best AS (
  SELECT upc_id, run_no FROM runs GROUP BY upc_id, run_no
  QUALIFY row_number() OVER (PARTITION BY upc_id ORDER BY count(*) DESC, run_no) = 1),
longest AS (SELECT * FROM runs JOIN best USING (upc_id, run_no)),
product_checks AS (
  SELECT *, dollars > 2000 AS dollars_ok, units > 500 AS units_ok, n_periods >= 13 AS periods_ok,
         dollars_ok AND units_ok AND periods_ok AS passes
  FROM (SELECT upc_id, count(*) AS n_periods, round(sum(dollars), 2) AS dollars, round(sum(units), 2) AS units
        FROM longest GROUP BY ALL)),
survivors AS (
  SELECT * FROM longest JOIN listed USING (upc_id)
  WHERE {IS_CHOSEN} AND upc_id IN (SELECT upc_id FROM product_checks WHERE passes)),
brand_checks AS (
  SELECT *, coalesce(window_dollars > 20000, false) AS dollars_ok,
         coalesce(brandhigh NOT IN ('ALL OTHER', 'UNBRANDED'), true) AS name_ok, dollars_ok AND name_ok AS passes
  FROM (SELECT brand_id, brandhigh, count(DISTINCT upc_id) AS n_upcs,
               round(sum(dollars) FILTER (t BETWEEN 105 AND 156), 2) AS window_dollars
        FROM survivors GROUP BY ALL)),
kept AS (SELECT * FROM survivors WHERE brand_id IN (SELECT brand_id FROM brand_checks WHERE passes))"""

WITH_SCREENS = f"WITH observations AS (FROM obs_table), {SCREENS}"

PANEL_SELECT = """
SELECT obs_id, upc_id, t, dollars, units, acv, avgunitprice, brand_id, final_category AS thg_category, brandhigh,
       true AS conseq
FROM kept JOIN renamed USING (thg_category)"""

SCREENED_PANEL = f"{WITH_SCREENS}, {RENAMED} {PANEL_SELECT}"

MODELLED_GROUPS = f"""
SELECT thg_category, brand_id, brandhigh, count(DISTINCT upc_id) AS n_upc, count(*) AS n_obs,
       round(sum(dollars), 2) AS dollars
FROM ({SCREENED_PANEL}) GROUP BY ALL"""

MODEL_INPUTS = f"""
WITH placed AS (
  SELECT *, t - min(t) OVER (PARTITION BY upc_id) AS since, count(*) OVER (PARTITION BY upc_id) AS n_rows,
         dense_rank() OVER (PARTITION BY thg_category, brand_id ORDER BY upc_id) AS place
  FROM ({SCREENED_PANEL}))
SELECT thg_category, brand_id,
       concat(thg_category, '/', brand_id, '_', translate(brandhigh, ' /\\', '___'), '.R') AS path,
       max(place)::INT AS n_upc, count(*)::INT AS n_obs,
       list(n_rows::INT ORDER BY place) FILTER (since = 0) AS obs_per_upc,
       list(obs_id ORDER BY place, since) AS obs_id, list(upc_id ORDER BY place, since) AS upc_id,
       list(t ORDER BY place, since) AS t, list(since ORDER BY place, since) AS time_since_start,
       list(place::INT ORDER BY place, since) AS upc_in_brand, list(dollars ORDER BY place, since) AS dollars,
       list(units ORDER BY place, since) AS units, list(acv ORDER BY place, since) AS acv,
       list(if(isfinite(avgunitprice), avgunitprice, NULL) ORDER BY place, since) AS avgunitprice
FROM placed GROUP BY thg_category, brand_id, brandhigh"""

LATEST_CHANGES = """
SELECT * FROM obs_feed WHERE obs_id IS NOT NULL AND updated_at IS NOT NULL AND op IN ('U', 'D')
QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY updated_at DESC, change_id DESC) = 1"""

MERGED_OBSERVATIONS = f"""
WITH applied AS (
  SELECT c.*, if(o.obs_id IS NULL, 'inserted', 'updated') AS origin
  FROM ({LATEST_CHANGES}) c LEFT JOIN obs_table o ON o.obs_id = c.obs_id
  WHERE NOT coalesce(o.updated_at > c.updated_at, false))
SELECT *, 'kept' AS origin FROM obs_table WHERE obs_id NOT IN (SELECT obs_id FROM applied)
UNION ALL
SELECT obs_id, upc_id, t, dollars, units, acv, avgunitprice, updated_at, origin FROM applied WHERE op = 'U'"""

PANEL_BEFORE_DAY = f"""
WITH obs_feed AS (FROM main.obs_feed WHERE received_at < $day::DATE)
SELECT * REPLACE (if(isfinite(avgunitprice), avgunitprice, NULL) AS avgunitprice)
FROM (WITH observations AS ({MERGED_OBSERVATIONS}), {SCREENS}, {RENAMED} {PANEL_SELECT}) ORDER BY upc_id, t"""

PANEL_HISTORY = f"""
WITH deliveries AS (SELECT DISTINCT date_trunc('week', received_at)::DATE AS delivery FROM obs_feed),
cuts AS (SELECT *, delivery + 7 * is_after::INT AS cut FROM deliveries, unnest([false, true]) s(is_after)),
products AS (
  SELECT delivery, is_after, upc_id, brand_id, thg_category, min(t) AS first_t, max(t) AS last_t,
         sum(dollars) AS total, list((t, obs_id, dollars, units, acv, avgunitprice) ORDER BY t) AS series
  FROM cuts, LATERAL ({PANEL_BEFORE_DAY.replace("$day", "cut")}) GROUP BY ALL)
SELECT delivery, upc_id, brand_id, thg_category,
       CASE WHEN was.series IS NULL THEN 'entered' WHEN now.series IS NULL THEN 'left' ELSE 'changed' END AS status,
       now.first_t, now.last_t, now.total AS dollars
FROM (FROM products WHERE NOT is_after) was
FULL JOIN (FROM products WHERE is_after) now USING (delivery, upc_id, brand_id, thg_category)
WHERE was.series IS DISTINCT FROM now.series"""

CHANGED_INPUTS = f"""
WITH sides AS (
  SELECT 1 AS was, 0 AS now, * FROM ({SCREENED_PANEL})
  UNION ALL
  SELECT 0, 1, * FROM (WITH observations AS ({MERGED_OBSERVATIONS}), {SCREENS}, {RENAMED} {PANEL_SELECT})),
matched AS (
  SELECT thg_category, brand_id, sum(was) AS was, sum(now) AS now FROM sides
  GROUP BY thg_category, brand_id, obs_id, upc_id, t, dollars, units, acv,
  if(isfinite(avgunitprice), avgunitprice, NULL))
SELECT thg_category, brand_id,
       CASE WHEN sum(was) = 0 THEN 'added' WHEN sum(now) = 0 THEN 'removed'
            WHEN bool_and(was = now) THEN 'unchanged' ELSE 'changed' END AS status,
       sum(was)::BIGINT AS n_obs_before, sum(now)::BIGINT AS n_obs_after
FROM matched GROUP BY thg_category, brand_id"""

OBSERVATION_PROBLEMS = """
WITH flagged AS (
  SELECT obs_id, o.upc_id, t, [
    if(u.upc_id IS NULL, 'no_product', NULL),
    if(u.upc_id IS NOT NULL AND b.brand_id IS NULL, 'no_brand', NULL),
    if(t IS NULL, 'no_period', NULL),
    if(isfinite(dollars) AND isfinite(units) AND isfinite(acv), NULL, 'missing_measure'),
    if((isfinite(dollars) AND dollars <= 0) OR (isfinite(units) AND units <= 0) OR (isfinite(acv) AND acv <= 0),
       'not_positive', NULL),
    if(o.upc_id IS NOT NULL AND t IS NOT NULL AND row_number() OVER (PARTITION BY o.upc_id, t ORDER BY obs_id) > 1,
       'repeated_period', NULL)] AS problems
  FROM obs_table o LEFT JOIN upc_table u ON u.upc_id = o.upc_id LEFT JOIN brand_table b ON b.brand_id = u.brand_id)
SELECT * FROM (SELECT obs_id, unnest(problems) AS problem, upc_id, t FROM flagged) WHERE problem IS NOT NULL"""

SCREENING_FUNNEL = f"""{WITH_SCREENS},
reached AS (
  SELECT * FROM (
    SELECT 1 AS step, upc_id FROM observations UNION ALL SELECT 2, upc_id FROM valid
    UNION ALL SELECT 3, upc_id FROM longest UNION ALL SELECT 4, upc_id FROM survivors UNION ALL SELECT 5, upc_id
    FROM kept)
  JOIN listed USING (upc_id) WHERE {IS_CHOSEN}),
stages(step, stage) AS (VALUES (1, 'selected'), (2, 'observations'), (3, 'longest_run'), (4, 'products'),
  (5, 'brands')),
counts AS (
  SELECT step, stage, count(upc_id) AS n_rows, count(DISTINCT upc_id) AS n_upcs, count(DISTINCT brand_id) AS n_brands
  FROM stages LEFT JOIN reached USING (step) GROUP BY ALL)
SELECT * EXCLUDE (step), n_rows / nullif(lag(n_rows) OVER (ORDER BY step), 0) AS row_pass_rate,
       n_upcs / nullif(lag(n_upcs) OVER (ORDER BY step), 0) AS upc_pass_rate
FROM counts"""

PERIOD_RUNS = f"""{WITH_SCREENS}
SELECT upc_id, r.run_no, min(t) AS first_t, max(t) AS last_t, arg_min(obs_id, t) AS first_obs_id, count(*) AS n_obs,
       sum(dollars) AS dollars, r.run_no = best.run_no AS is_longest
FROM runs r JOIN best USING (upc_id) GROUP BY ALL"""

PRODUCT_CHECKS = f"{WITH_SCREENS} FROM product_checks"

BRAND_CHECKS = f"{WITH_SCREENS} FROM brand_checks"

DROP_REASONS = f"""{WITH_SCREENS}
SELECT obs_id, o.upc_id,
       CASE WHEN u.upc_id IS NULL THEN 'no_product' WHEN b.brand_id IS NULL THEN 'no_brand'
            WHEN NOT {IS_CHOSEN} THEN 'category' WHEN obs_id NOT IN (SELECT obs_id FROM valid) THEN 'observation'
            WHEN obs_id NOT IN (SELECT obs_id FROM longest) THEN 'run'
            WHEN obs_id NOT IN (SELECT obs_id FROM survivors) THEN 'product'
            WHEN window_dollars IS NULL THEN 'brand_absent' WHEN NOT name_ok THEN 'brand_excluded'
            WHEN NOT dollars_ok THEN 'brand_small' ELSE 'kept' END AS outcome
FROM obs_table o LEFT JOIN upc_table u ON u.upc_id = o.upc_id LEFT JOIN brand_table b ON b.brand_id = u.brand_id
LEFT JOIN brand_checks c ON c.brand_id = u.brand_id"""

THRESHOLD_SWEEP = f"""
WITH {LISTED},
levels(min_acv) AS (VALUES (0), (5), (20)),
grid AS (FROM levels, (VALUES (4), (13), (26), (52)) p(min_periods), (VALUES (0), (2000), (20000)) d(min_upc_dollars)),
steps AS (
  SELECT *, coalesce(t::BIGINT - lag(t) OVER (PARTITION BY min_acv, upc_id ORDER BY t, obs_id) <> 1, false)::INT
         AS breaks
  FROM obs_table JOIN listed USING (upc_id) JOIN levels ON acv > min_acv WHERE {IS_VALID}),
longest AS (
  SELECT min_acv AS level, upc_id, brand_id, count(*) AS n, sum(dollars) AS total
  FROM (SELECT *, sum(breaks) OVER (PARTITION BY min_acv, upc_id ORDER BY t, obs_id) AS run FROM steps)
  GROUP BY min_acv, upc_id, brand_id, run
  QUALIFY row_number() OVER (PARTITION BY min_acv, upc_id ORDER BY n DESC, run) = 1)
SELECT grid.*, coalesce(sum(n), 0)::BIGINT AS n_obs, count(upc_id) AS n_upcs, count(DISTINCT brand_id) AS n_brands,
       coalesce(sum(total), 0) AS dollars
FROM grid LEFT JOIN longest ON level = min_acv AND n >= min_periods AND round(total, 2) > min_upc_dollars
GROUP BY ALL"""

ROLLING_ELIGIBILITY = f"""
WITH {LISTED},
totals AS (
  SELECT brand_id, window_end::INT AS window_end,
         round(sum(if(t BETWEEN window_end - 51 AND window_end, dollars, 0)), 2) AS window_dollars
  FROM obs_table JOIN listed USING (upc_id), range(52, 157, 13) ends(window_end) WHERE {IS_VALID} GROUP BY ALL)
SELECT *, window_dollars > 20000 AS eligible,
       CASE (window_dollars > 20000)::INT
         - (lag(window_dollars) OVER (PARTITION BY brand_id ORDER BY window_end) > 20000)::INT
            WHEN 1 THEN 'entered' WHEN -1 THEN 'left' WHEN 0 THEN 'same' END AS movement
FROM totals"""

FINAL_CATEGORIES = f"""
WITH {LISTED}, {RENAMED}
SELECT final_category AS thg_category, (row_number() OVER (ORDER BY min(upc_id)))::INT AS list_position,
       list_sort(list(DISTINCT listed.thg_category)) AS source_categories, count(*) AS n_obs,
       count(DISTINCT upc_id) AS n_upcs, count(DISTINCT brand_id) AS n_brands
FROM obs_table JOIN listed USING (upc_id) JOIN renamed USING (thg_category) GROUP BY final_category"""

MODAL_BRAND_NAMES = """
SELECT thg_category, brand_id, brandlow AS name, count(brandlow) AS n_votes,
       count(brandlow) OVER (PARTITION BY thg_category, brand_id) AS n_spellings,
       concat(brand_id, '_', translate(brandlow, ' /\\', '___')) AS stem
FROM obs_table JOIN upc_table USING (upc_id) WHERE thg_category IS NOT NULL AND brand_id IS NOT NULL
GROUP BY thg_category, brand_id, brandlow
QUALIFY row_number() OVER (PARTITION BY thg_category, brand_id ORDER BY n_votes DESC, brandlow) = 1"""
