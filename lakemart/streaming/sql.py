"""Batch DuckDB reference queries that the tests compare with the final output of the streaming jobs."""

from lakemart.plans.sql import CSV_RECORDS, TOP_JOBS_SQL, VALID_POSTINGS

LIVE_TOP_JOBS_SQL = TOP_JOBS_SQL

INGESTED_FILES_SQL = f"""WITH {CSV_RECORDS}
SELECT file_name, year(delivered_at)::INT AS year, month(delivered_at)::INT AS month, day(delivered_at)::INT AS day,
       count(*) AS n_rows, sum(coalesce(length(fields[9]), 0))::BIGINT AS description_chars
FROM csv_records WHERE record_no > 0 GROUP BY file_name, delivered_at"""

DISTINCT_CAPTURES_SQL = """
SELECT DISTINCT job_id, collected_at, ingest_date, job_title, country, work_type FROM job_postings"""

ROUTED_COUNTS_SQL = f"""WITH {VALID_POSTINGS}
SELECT ingest_date, coalesce(['salary', 'date', 'country', 'work_type', 'title'][first_rule], 'valid') AS outcome,
       count(*) AS n_rows
FROM checked GROUP BY ALL"""

CURRENT_COUNTS_SQL = f"""WITH {VALID_POSTINGS},
newest AS (FROM checked QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY collected_at DESC) = 1)
SELECT upper(trim(country, ' ')) AS join_country, work_type, count(*) AS n_postings
FROM newest WHERE first_rule IS NULL GROUP BY ALL"""

ROLLING_DEMAND_SQL = """
SELECT join_country, date_trunc('week', collected_at)::DATE - days_back AS window_start, count(*) AS n_rows
FROM (SELECT upper(trim(country, ' ')) AS join_country, collected_at, unnest([0, 7, 14, 21]) AS days_back
      FROM job_postings)
WHERE join_country <> '' GROUP BY ALL"""

HIRING_CAMPAIGNS_SQL = """WITH moments AS (
    SELECT upper(trim(company, ' ')) AS employer, collected_at, count(*) AS n
    FROM job_postings WHERE employer <> '' GROUP BY ALL),
marked AS (
    SELECT *, collected_at > lag(collected_at) OVER (PARTITION BY employer ORDER BY collected_at) + INTERVAL 336 HOUR
              AS follows_silence
    FROM moments),
numbered AS (
    SELECT *, count(*) FILTER (follows_silence) OVER (PARTITION BY employer ORDER BY collected_at) AS campaign
    FROM marked)
SELECT employer, min(collected_at) AS first_at, max(collected_at) AS last_at, sum(n)::BIGINT AS n_rows
FROM numbered GROUP BY employer, campaign"""
