"""DuckDB SQL equivalents of the :mod:`panelfit.queries.fitting` queries that can be reproduced exactly in SQL."""

from panelfit.queries.files_sql import CHAINS, INPUTS

INPUT_VERDICTS = f"""
WITH {INPUTS},
known AS (
  FROM elements WHERE field IN ('t', 'time_since_start', 'upc_in_brand', 'obs_id', 'upc_id', 'brand_id', 'dollars',
                                'units', 'acv', 'avgunitprice', 'obs_per_upc', 'N_upc', 'N_obs')),
stated AS (
  SELECT path, max(whole) FILTER (field = 'N_obs') AS n_obs, max(whole) FILTER (field = 'N_upc') AS n_upc,
         list(whole ORDER BY pos) FILTER (field = 'obs_per_upc') AS counts, count(DISTINCT field) AS n_fields,
         count(DISTINCT whole) FILTER (field = 'brand_id') AS n_brands,
         bool_or(if(field IN ('dollars', 'units', 'acv'), number, whole) IS NULL AND field <> 'avgunitprice') AS misses
  FROM known GROUP BY path),
wrong_length AS (
  SELECT path FROM known JOIN stated USING (path) GROUP BY path, field, n_obs, n_upc
  HAVING count(*) <> CASE WHEN starts_with(field, 'N_') THEN 1 WHEN field = 'obs_per_upc' THEN n_upc ELSE n_obs END),
wrong_index AS (
  SELECT path FROM observed JOIN products USING (path, upc_id) WHERE upc_in_brand <> upc_index
  UNION SELECT path FROM products p JOIN stated USING (path) GROUP BY path, counts
  HAVING list(p.n_obs ORDER BY upc_index) <> counts),
broken AS (
  SELECT path FROM observed WINDOW w AS (PARTITION BY path, upc_id ORDER BY pos)
  QUALIFY t::BIGINT - lag(t) OVER w <> 1 OR time_since_start <> row_number() OVER w - 1)
SELECT path, CASE WHEN coalesce(n_fields, 0) < 13 THEN 'absent_field' WHEN misses THEN 'missing_value'
                  WHEN path IN (FROM wrong_length) THEN 'wrong_length' WHEN n_brands > 1 THEN 'mixed_brands'
                  WHEN path IN (FROM wrong_index) THEN 'wrong_index' WHEN path IN (FROM broken) THEN 'broken_run'
                  ELSE 'ok' END AS verdict
FROM inputs LEFT JOIN stated USING (path)"""

CHAIN_FILE_VERDICTS = f"""
WITH {CHAINS},
ragged AS (
  SELECT path, count(*) AS n FROM draws JOIN files USING (path)
  WHERE len(string_split(line, ',')) <> len(string_split(header, ',')) GROUP BY path),
expected AS (
  SELECT group_name, unnest(range(1, 9))::INT AS chain, first_header
  FROM (SELECT group_name, arg_min(header, chain) FILTER (header IS NOT NULL) AS first_header FROM chains GROUP BY ALL))
SELECT group_name, chain, coalesce(n_draws, 0) AS n_draws, coalesce(n, 0) AS n_ragged,
       CASE WHEN path IS NULL THEN 'absent' WHEN header IS NULL THEN 'no_header' WHEN NOT closed THEN 'unfinished'
            WHEN header <> first_header THEN 'other_header' WHEN n > 0 THEN 'ragged' ELSE 'ok' END AS verdict
FROM expected LEFT JOIN chains USING (group_name, chain) LEFT JOIN ragged USING (path)"""

FILE_INVENTORY = """
WITH inputs AS (SELECT path[:-3] AS group_name, true AS found FROM input_files WHERE ends_with(path, '.R')),
results AS (SELECT path[:-5] AS group_name, sum(strlen(line) + 1) AS size FROM draw_lines
  WHERE ends_with(path, '.csv') GROUP BY ALL),
chains AS (
  SELECT path[:-7] AS group_name, count(DISTINCT path) AS n FROM chain_lines
  WHERE regexp_matches(path, '_[1-8][.]csv$') GROUP BY ALL)
SELECT group_name, regexp_extract(group_name, '(?s)^(.*)/', 1) AS thg_category, found IS NOT NULL AS has_input,
       size IS NOT NULL AS has_result, coalesce(n, 0)::INT AS n_chain_files, size::BIGINT AS result_bytes,
       group_name || '.R' IN (SELECT line FROM manifest_lines) AS assigned
FROM inputs FULL JOIN results USING (group_name) FULL JOIN chains USING (group_name)"""

COMPLETE_GROUPS = """
WITH attempts AS (
  SELECT input_path, attempt, count(DISTINCT chain) FILTER (exit_code = 0 AND chain BETWEEN 1 AND 8) AS n_ok,
         count(DISTINCT run_id) FILTER (exit_code <> 0) AS n_bad
  FROM chain_runs GROUP BY ALL)
SELECT input_path, count(*)::INT AS n_attempts, max(n_ok)::INT AS best_chains,
       min(attempt) FILTER (n_ok = 8) AS published_attempt, bool_or(n_ok = 8) AS complete,
       sum(n_bad)::BIGINT AS n_failures
FROM attempts GROUP BY ALL"""

CHAIN_TIMES = """
times AS (
  SELECT input_path, attempt, chain, min(seconds) AS time,
         row_number() OVER (PARTITION BY input_path, attempt ORDER BY min(seconds)) AS place
  FROM chain_runs WHERE exit_code = 0 AND isfinite(seconds) AND seconds >= 0 AND chain BETWEEN 1 AND 8
  GROUP BY input_path, attempt, chain)"""

DURATION = "printf('%d:%02d:%05.2f', floor({0} / 3600)::BIGINT, floor({0} % 3600 / 60)::BIGINT, {0} % 60)"

FIT_TIMES = f"""
WITH {CHAIN_TIMES},
attempts AS (
  SELECT input_path, attempt, count(time)::INT AS n_finished, max(time) FILTER (place = 4) AS half_seconds,
         max(time) FILTER (place = 8) AS all_seconds
  FROM (SELECT DISTINCT input_path, attempt FROM chain_runs) LEFT JOIN times USING (input_path, attempt) GROUP BY ALL)
SELECT *, {DURATION.format("half_seconds")} AS half_text, {DURATION.format("all_seconds")} AS all_text FROM attempts"""

STRAGGLERS = f"""
WITH {CHAIN_TIMES},
cutoffs AS (
  SELECT input_path, attempt, round(greatest(max(time) FILTER (place = 6), 2.5 * max(time) FILTER (place = 4)), 6)
         AS cutoff_seconds
  FROM times GROUP BY input_path, attempt HAVING count(*) >= 6),
checked AS (
  SELECT *, time IS NULL OR round(time, 6) > cutoff_seconds AS slow
  FROM (SELECT *, unnest(range(1, 9))::INT AS chain FROM cutoffs) LEFT JOIN times USING (input_path, attempt, chain))
SELECT input_path, attempt, cutoff_seconds, coalesce(list(chain ORDER BY chain) FILTER (slow), []) AS slow_chains,
       bool_or(slow) AS retry
FROM checked GROUP BY ALL"""

CHAIN_VALUES = """
present AS (
  SELECT group_name, chain, name, value, row_number() OVER (PARTITION BY path, name ORDER BY draw) AS place,
         count(*) OVER series AS length, value - avg(value) OVER series AS centred,
         min(value) OVER series = max(value) OVER series AS constant
  FROM cells JOIN chains USING (path) WHERE value IS NOT NULL WINDOW series AS (PARTITION BY path, name)),
parameters AS (SELECT DISTINCT group_name, name FROM names JOIN chains USING (path))"""

CHAIN_CONVERGENCE = f"""
WITH {CHAINS}, {CHAIN_VALUES},
used AS (SELECT *, min(length) OVER (PARTITION BY group_name, name) // 2 AS n FROM present WHERE length >= 4),
sequences AS (
  SELECT group_name, name, n, chain, avg(value) AS mean, var_samp(value) AS variance, min(value) < max(value) AS varies
  FROM used WHERE place <= n OR place > length - n GROUP BY group_name, name, n, chain, place <= n),
found AS (
  SELECT group_name, name, count(DISTINCT chain) AS n_chains,
         if(bool_or(varies), sqrt((n - 1) / n + var_samp(mean) / avg(variance)), NULL) AS rhat
  FROM sequences GROUP BY group_name, name, n)
SELECT group_name, name, coalesce(n_chains, 0)::INT AS n_chains, rhat, coalesce(rhat < 1.1, false) AS converged
FROM parameters LEFT JOIN found USING (group_name, name) WHERE NOT ends_with(name, '__')"""

EFFECTIVE_SAMPLE_SIZE = f"""
WITH {CHAINS}, {CHAIN_VALUES},
pairs AS (
  SELECT group_name, chain, name, a.length, a.constant, (b.place - a.place) // 2 AS pair,
         sum(a.centred * b.centred) AS total,
         sum(a.centred ** 2) FILTER (a.place = b.place) AS squares
  FROM present a JOIN present b USING (group_name, chain, name) WHERE b.place >= a.place GROUP BY ALL),
worth AS (
  SELECT group_name, name, length, if(constant, 1,
         length / greatest(1, 2 * sum(total) FILTER (so_far) / max(squares) - 1)) AS ess
  FROM (SELECT *, bool_and(total > 0) OVER (PARTITION BY group_name, chain, name ORDER BY pair) AS so_far FROM pairs)
  GROUP BY group_name, chain, name, length, constant)
SELECT group_name, name, coalesce(sum(length), 0)::BIGINT AS n_values, coalesce(sum(ess), 0) AS ess
FROM parameters LEFT JOIN worth USING (group_name, name) WHERE regexp_matches(name, '^(brand|upc)') GROUP BY ALL"""

SAMPLER_DIAGNOSTICS = f"""
WITH {CHAINS}, {CHAIN_VALUES},
steps AS (SELECT *, value - lag(value) OVER (PARTITION BY group_name, chain, name ORDER BY place) AS step FROM present)
SELECT group_name, chain, n_draws, count(*) FILTER (name = 'divergent__' AND value = 1) AS n_divergent,
       count(*) FILTER (name = 'treedepth__' AND value >= 13) AS n_max_depth,
       avg(value) FILTER (name = 'accept_stat__') AS mean_accept,
       sum(step ** 2) FILTER (name = 'energy__') / sum(centred ** 2) FILTER (name = 'energy__' AND NOT constant)
         AS ebfmi
FROM chains LEFT JOIN steps USING (group_name, chain) WHERE header IS NOT NULL GROUP BY ALL"""
