"""DuckDB reference SQL for the text query columns that do not depend on a model."""

TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
           AS run
    FROM words),
repeated AS (SELECT doc_id, place FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY doc_id),
lines AS (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts),
duplicates AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(duplicates.n, 0) AS n_dup_lines, coalesce(covered.n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN duplicates USING (doc_id) LEFT JOIN covered USING (doc_id)"""

URL_RULE_MATCHES_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
tails AS (SELECT page_id, CASE WHEN url LIKE '%://%' THEN url[instr(url, '://') + 3:] ELSE '' END AS tail FROM pages),
places AS (SELECT page_id, split_part(split_part(tail, '#', 1), '?', 1) AS place FROM tails),
parsed AS (
    SELECT page_id,
           translate(split_part(place, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           place[length(host) + 1:] AS path
    FROM places)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parsed LEFT JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
