"""Reference DuckDB SQL for this package's queries, used by the tests to compute expected results."""

from lakemart.plans.sql import JOINED, build_joined_ctes, ranked_jobs

ERASED_TOP_JOBS_SQL = f"""WITH {JOINED},
largest AS (
    SELECT upper(trim(company, ' ')) AS employer FROM job_postings WHERE trim(company, ' ') <> ''
    GROUP BY employer ORDER BY count(*) DESC, employer LIMIT 1),
ranked AS ({ranked_jobs("NOT coalesce(upper(trim(company, ' ')) IN (FROM largest), false)")}),
erased AS (
    SELECT job_title, country, work_type, count(*) AS n
    FROM joined WHERE upper(trim(company, ' ')) IN (FROM largest) GROUP BY ALL)
SELECT job_title, country, work_type, nb_offres, rank_in_country, coalesce(n, 0) AS nb_erased
FROM ranked LEFT JOIN erased USING (job_title, country, work_type) WHERE nb_offres >= 30 AND rank_in_country <= 20"""

_REPAIRED_POSTINGS = r"""
SELECT * REPLACE (new_date AS job_posting_date, new_type AS work_type),
       new_date <> job_posting_date OR new_type <> work_type AS is_mended
FROM (SELECT *, regexp_replace(job_posting_date, '^ *(\d\d)/(\d\d)/(\d{4}) *$', '\3-\2-\1') AS new_date,
             coalesce([name FOR name IN ['Full-Time', 'Part-Time', 'Contract', 'Temporary', 'Intern']
                       IF lower(name) = lower(trim(work_type, ' '))][1], work_type) AS new_type
      FROM job_postings)"""

REPLAYED_AGGREGATES_SQL = f"""WITH {build_joined_ctes(_REPAIRED_POSTINGS)}
SELECT ingest_date, job_title, country, work_type, count(*) AS nb_offres,
       rank() OVER (PARTITION BY ingest_date, country ORDER BY count(*) DESC)::INT AS rank_in_country,
       count(*) FILTER (is_mended) AS nb_recovered
FROM joined GROUP BY ingest_date, job_title, country, work_type"""
