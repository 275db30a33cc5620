"""DuckDB SQL fragments that parse a study's archived files, shared by the other ``_sql`` modules."""

FOLDER = "regexp_extract(path, '(?s)^(.*)/', 1)"

NUMBER = r"""
CASE WHEN regexp_full_match(text, '\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*')
  AND isfinite(TRY_CAST(text AS DOUBLE))
     THEN TRY_CAST(text AS DOUBLE) END"""

INTERVAL = "quantile_cont(value, 0.1) AS low, avg(value) AS mean, quantile_cont(value, 0.9) AS high"

# Requires an upstream relation named `lines`.
CELLS = f"""
files AS (
  SELECT path, arg_min(line, line_no) FILTER (starts_with(line, 'lp__')) AS header,
         bool_or(starts_with(line, '# Elapsed')) AS closed, count(*) FILTER (regexp_matches(line, '^[^#l]')) AS n_draws
  FROM lines GROUP BY path),
draws AS (
  SELECT path, line, (row_number() OVER (PARTITION BY path ORDER BY line_no))::INT AS draw
  FROM lines WHERE regexp_matches(line, '^[^#l]')),
names AS (
  SELECT path, name, min(pos)::INT AS pos
  FROM (SELECT path, unnest(string_split(header, ',')) AS name, generate_subscripts(string_split(header, ','), 1) AS pos
        FROM files)
  GROUP BY ALL),
texts AS (
  SELECT path, draw, unnest(string_split(line, ',')) AS text, generate_subscripts(string_split(line, ','), 1) AS pos
  FROM draws),
cells AS (
  SELECT path, draw, name, pos, {NUMBER} AS value FROM draws JOIN names USING (path)
  LEFT JOIN texts USING (path, draw, pos))"""

RESULTS = f"lines AS (FROM draw_lines), {CELLS}"

CHAINS = f"""
lines AS (FROM chain_lines WHERE regexp_matches(path, '_[1-8][.]csv$')), {CELLS},
chains AS (SELECT *, path[:-7] AS group_name, path[-5]::INT AS chain FROM files),
finished AS (
  SELECT group_name, min(header) AS header, sum(n_draws)::BIGINT AS n_draws FROM chains GROUP BY group_name
  HAVING count(chains.header) = 8 AND count(DISTINCT chains.header) = 1 AND bool_and(closed))"""

# Split each file at the start of every field assignment, then parse each statement independently.
INPUTS = rf"""
inputs AS (SELECT *, if(ends_with(path, '.R'), path[:-3] || '.csv', NULL) AS result FROM input_files),
statements AS (
  SELECT path, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece
  FROM (SELECT path, string_split(regexp_replace(content, '(?m)^([\w.]+[ \t]*<-)', chr(1) || '\1', 'g'), chr(1))[2:]
    AS pieces
        FROM inputs)),
vectors AS (
  SELECT path, field, arg_max(texts, place) AS texts
  FROM (SELECT path, place, regexp_extract(piece, '^[\w.]+') AS field, regexp_replace(piece, '^[^<]*<-\s*', '') AS body,
               CASE WHEN regexp_matches(body, '^c\(\s*\)') THEN []
                    WHEN regexp_matches(body, '^c\([^(]*\)') THEN string_split(split_part(body[3:], ')', 1), ',')
                    WHEN body <> '' AND NOT starts_with(body, 'c(') THEN [split_part(body, chr(10), 1)] END AS texts
        FROM statements)
  WHERE texts IS NOT NULL GROUP BY ALL),
elements AS (
  SELECT *, {NUMBER} AS number,
         CASE WHEN number <> trunc(number) OR number IS NULL THEN NULL
              WHEN ends_with(field, '_id') THEN TRY_CAST(text AS BIGINT) ELSE TRY_CAST(number AS INT) END AS whole
  FROM (SELECT path, field, generate_subscripts(texts, 1)::INT AS pos,
    regexp_replace(unnest(texts), '^\s+|\s+$', '', 'g') AS text
        FROM vectors)),
observed AS (
  SELECT path, pos, max(whole) FILTER (field = 'obs_id') AS obs_id, max(whole) FILTER (field = 'upc_id') AS upc_id,
         max(whole) FILTER (field = 'brand_id') AS brand_id, max(whole) FILTER (field = 't')::INT AS t,
         max(whole) FILTER (field = 'time_since_start')::INT AS time_since_start,
         max(whole) FILTER (field = 'upc_in_brand')::INT AS upc_in_brand,
         max(number) FILTER (field = 'dollars') AS dollars,
         max(number) FILTER (field = 'units') AS units, max(number) FILTER (field = 'acv') AS acv,
         max(number) FILTER (field = 'avgunitprice') AS avgunitprice
  FROM elements GROUP BY path, pos HAVING bool_or(field = 'upc_id')),
products AS (
  SELECT path, result, upc_id, count(*) AS n_obs,
         (row_number() OVER (PARTITION BY path ORDER BY min(pos)))::INT AS upc_index
  FROM observed JOIN inputs USING (path) WHERE upc_id IS NOT NULL GROUP BY path, result, upc_id),
brands AS (
  SELECT result, whole AS brand_id FROM elements JOIN inputs USING (path)
  WHERE field = 'brand_id' AND pos = 1 AND whole IS NOT NULL),
fittable AS (
  SELECT path, result, sum(dollars) AS dollars FROM observed JOIN inputs USING (path)
  JOIN (SELECT path, max(len(texts)) AS longest FROM vectors WHERE field IN ('time_since_start', 'dollars')
    GROUP BY path) USING (path)
  GROUP BY path, result
  HAVING count(*) = max(longest) AND count(*) = count(*) FILTER (upc_id IS NOT NULL AND time_since_start IS NOT NULL
    AND dollars > 0))"""
