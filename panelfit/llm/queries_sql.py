"""DuckDB reference SQL for the exactly specified columns of the corpus queries, used as expected results in tests."""

_SPLIT_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

LONGEST_URL_RULES = f"""
WITH rules(verdict, host, path) AS (
  VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
         ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
parsed AS (
  SELECT page_id, {_ASCII_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
FROM parsed p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1"""

RESPONSES_AND_REVISITS = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
paired AS (
  SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
  FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM paired"""

SOURCE_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len({_SPLIT_WORDS_SQL.format("coalesce(text, '')")}) AS size FROM documents),
sources AS (
  SELECT source, sum(size)::BIGINT AS source_size,
         [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
  FROM sized GROUP BY source),
tested AS (
  SELECT *, (SELECT sum(least(2 * o.source_size, o.weight * 2 * s.source_size / s.weight) - 1.5 * o.source_size)
             FROM sources o) <= 0 AS is_full
  FROM sources s),
level AS (
  SELECT sum(source_size * if(is_full, -0.5, 1.5))::DOUBLE / sum(weight) FILTER (NOT is_full) AS level FROM tested)
SELECT doc_id, size, source_size, if(is_full, 2 * source_size, weight * (FROM level))::DOUBLE AS target
FROM sized JOIN tested ON sized.source IS NOT DISTINCT FROM tested.source"""

WORDS_OUTSIDE_REPEATS = f"""
WITH split AS (SELECT doc_id, {_SPLIT_WORDS_SQL.format("coalesce(text, '')")} AS words FROM documents),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
windows AS (
  SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS passage FROM placed
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM windows),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
