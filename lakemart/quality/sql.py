"""Reference DuckDB SQL over the input tables, used by the tests to verify the data quality checks."""

from lakemart.plans.sql import CSV_RECORDS, DECIMAL_NUMBER, VALID_POSTINGS, VALID_SERIES

HEADER_AUDIT_SQL = rf"""WITH {CSV_RECORDS},
names AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS raw_name
    FROM csv_records WHERE record_no = 0),
stripped AS (SELECT *, regexp_replace(raw_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS bare FROM names),
cleaned AS (
    SELECT * EXCLUDE (bare), regexp_replace(replace(bare, ' ', '_'), '[\r\n;{{}}()=]', '', 'g') AS clean_name
    FROM stripped)
SELECT *, count(*) OVER (PARTITION BY file_name, lower(clean_name)) > 1 AS collides FROM cleaned"""

INFERRED_TYPES_SQL = rf"""WITH {CSV_RECORDS},
cells AS (
    SELECT file_name, record_no, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS value
    FROM csv_records)
SELECT file_name, field_no, count(value) AS n_values,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, {DECIMAL_NUMBER})) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM (SELECT file_name, field_no FROM cells WHERE record_no = 0)
LEFT JOIN (FROM cells WHERE record_no > 0 AND value <> '') USING (file_name, field_no)
GROUP BY file_name, field_no"""

MALFORMED_RECORDS_SQL = f"""WITH {CSV_RECORDS}
SELECT file_name, body.record_no, len(body.fields)::INT AS n_fields, len(head.fields)::INT AS n_expected,
       nullif(body.fields[1], '') AS first_field
FROM csv_records AS body JOIN (FROM csv_records WHERE record_no = 0) AS head USING (file_name)
WHERE len(body.fields) <> len(head.fields)"""

LOAD_QUALITY_SQL = f"""WITH {VALID_POSTINGS}
SELECT ingest_date, job_portal, count(*) AS n_rows, count(first_rule) AS n_rejected,
       count(*) FILTER (first_rule IS NULL AND ingest_date - posted > 45) AS n_late,
       count(*) - count(DISTINCT (job_id, collected_at)) AS n_copies,
       count(first_rule) / count(*) AS reject_rate, 2 * count(first_rule) > count(*) AS failed
FROM checked GROUP BY ingest_date, job_portal"""

REPAIRED_POSTINGS_SQL = rf"""WITH {VALID_POSTINGS},
slashed AS (
    SELECT *, regexp_extract(job_posting_date, '^ *(\d{{1,2}}/\d{{1,2}}/\d{{4}}) *$', 1) AS text,
           try_strptime(text, '%d/%m/%Y')::DATE AS day_first, try_strptime(text, '%m/%d/%Y')::DATE AS month_first
    FROM checked WHERE first_rule IS NOT NULL),
respelled AS (
    SELECT *, CASE sign(count(day_first) OVER portal - count(month_first) OVER portal)
                   WHEN 1 THEN day_first WHEN -1 THEN month_first ELSE if(day_first = month_first, day_first, NULL)
              END AS read_date,
           [name FOR name IN ['Full-Time', 'Part-Time', 'Contract', 'Temporary', 'Intern']
            IF lower(name) = lower(trim(work_type, ' '))][1] AS read_type
    FROM slashed WINDOW portal AS (PARTITION BY job_portal))
SELECT job_id, collected_at, if(failures[2], read_date, posted) AS job_posting_date, job_title, country,
       read_type AS work_type, salary_range, failures[2] AS date_repaired, failures[4] AS work_type_repaired
FROM respelled
WHERE NOT (failures[1] OR (failures[2] AND read_date IS NULL) OR failures[3] OR read_type IS NULL OR failures[5])"""

JOIN_FANOUT_SQL = f"""WITH {VALID_POSTINGS}, {VALID_SERIES}
SELECT join_country, count(country) AS n_postings, count(DISTINCT country) AS n_spellings,
       count(*) - count(country) AS n_series, count(figure) AS n_numeric,
       n_postings * greatest(n_series, 1) AS n_joined
FROM (SELECT join_country, country FROM valid UNION ALL BY NAME SELECT join_country, figure FROM series)
WHERE join_country <> '' GROUP BY join_country"""

COLUMN_PROFILE_SQL = """WITH counts AS (
    SELECT column_name, value, count(job_id) AS n
    FROM (FROM job_postings UNION ALL BY NAME SELECT NULL AS job_id)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (job_id, collected_at, ingest_date, company_size))))
    GROUP BY column_name, value)
SELECT column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS n_blank,
       count(value) AS n_distinct, max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_count
FROM counts GROUP BY column_name"""

# DuckDB's levenshtein operates on bytes, so single-character edits are checked explicitly on code points.
SPELLING_MAP_SQL = """WITH titles AS (
    SELECT lower(trim(job_title, ' ')) AS title, count(*) AS n_rows FROM job_postings WHERE title <> '' GROUP BY title)
SELECT a.title, a.n_rows, b.title AS canonical_title, b.n_rows AS canonical_rows
FROM titles AS a JOIN titles AS b ON abs(length(a.title) - length(b.title)) <= 1 AND b.n_rows >= a.n_rows
WHERE list_bool_or([
    left(a.title, i) = left(b.title, i) AND (
        substr(a.title, i + 2) IN (substr(b.title, i + 1), substr(b.title, i + 2))
        OR substr(a.title, i + 1) = substr(b.title, i + 2))
    FOR i IN range(length(a.title) + 1)])
QUALIFY row_number() OVER (PARTITION BY a.title ORDER BY b.n_rows DESC, b.title) = 1"""
