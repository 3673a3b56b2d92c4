"""DuckDB reference SQL for this package's queries, written as full rebuilds to provide expected results in tests."""

from lakemart.plans.sql import FIGURE, MARTS, VALID_POSTINGS, ranked_jobs

_LATEST_INGEST_DATE = "(SELECT max(ingest_date) FROM job_postings)"

REFRESHED_AGGREGATES_SQL = f"""WITH {MARTS}
SELECT ranked.*, coalesce(added.nb_offres, 0) AS nb_added
FROM ranked LEFT JOIN ({ranked_jobs(f"ingest_date = {_LATEST_INGEST_DATE}")}) AS added USING (job_title, country, work_type)"""

MART_CHANGES_SQL = f"""WITH {MARTS},
earlier AS (FROM ({ranked_jobs(f"ingest_date < {_LATEST_INGEST_DATE}")}) WHERE nb_offres >= 30 AND rank_in_country <= 20)
SELECT job_title, country, work_type,
       CASE WHEN earlier.nb_offres IS NULL THEN 'entered' WHEN top_jobs.nb_offres IS NULL THEN 'left'
            ELSE 'changed' END AS change,
       earlier.nb_offres AS old_offres, earlier.rank_in_country AS old_rank,
       top_jobs.nb_offres AS new_offres, top_jobs.rank_in_country AS new_rank
FROM earlier FULL JOIN top_jobs USING (job_title, country, work_type)
WHERE old_offres IS DISTINCT FROM new_offres OR old_rank IS DISTINCT FROM new_rank"""

CURRENT_POSTINGS_SQL = """
SELECT job_id, collected_at, job_title, country, work_type, salary_range,
       min(ingest_date) OVER posting AS first_ingest_date, count(DISTINCT collected_at) OVER posting AS n_captures
FROM job_postings WINDOW posting AS (PARTITION BY job_id)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY collected_at DESC) = 1"""

VERSION_HISTORY_SQL = """WITH captures AS (
    SELECT DISTINCT job_id, collected_at, job_title, country, work_type, salary_range,
                    [job_title, country, work_type, salary_range] AS tracked
    FROM job_postings),
marked AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY job_id ORDER BY collected_at) AS is_start
    FROM captures),
numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY job_id ORDER BY collected_at)::INT AS version_no FROM marked)
SELECT job_id, version_no, job_title, country, work_type, salary_range, min(collected_at) AS valid_from,
       lead(min(collected_at)) OVER (PARTITION BY job_id ORDER BY version_no) AS valid_to, count(*) AS n_captures
FROM numbered GROUP BY job_id, version_no, job_title, country, work_type, salary_range"""

REPOSTS_SQL = """WITH firsts AS (
    SELECT job_id, collected_at,
           [coalesce(upper(trim(part, ' ')), '') FOR part IN [company, job_title, country, location]] AS vacancy
    FROM job_postings QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY collected_at) = 1),
linked AS (
    SELECT *, CASE WHEN collected_at <= lag(collected_at) OVER in_time + INTERVAL 720 HOUR
                   THEN lag(job_id) OVER in_time END AS repost_of
    FROM firsts WHERE NOT list_contains(vacancy, '')
    WINDOW in_time AS (PARTITION BY vacancy ORDER BY collected_at, job_id)),
chained AS (
    SELECT job_id, repost_of, last_value(CASE WHEN repost_of IS NULL THEN job_id END IGNORE NULLS)
                              OVER (PARTITION BY vacancy ORDER BY collected_at, job_id) AS original_id
    FROM linked)
SELECT * FROM chained WHERE repost_of IS NOT NULL"""

_CELL_KEY = "date_periode, join_country, categorie, sexe, tranche_age"

REVISED_SERIES_SQL = f"""WITH stored AS (SELECT *, upper(trim(champ, ' ')) AS join_country FROM jobseeker_series),
winners AS (
    FROM (SELECT *, upper(trim(champ, ' ')) AS join_country FROM series_releases)
    WHERE list_count([{_CELL_KEY}]) = 5
    QUALIFY row_number() OVER (PARTITION BY {_CELL_KEY} ORDER BY published_at DESC, release_id DESC) = 1)
SELECT {_CELL_KEY}, if(release_id IS NULL, stored.nb_demandeurs, winners.nb_demandeurs) AS nb_demandeurs,
       release_id, if(release_id IS NULL, 'kept', 'updated') AS action
FROM stored LEFT JOIN winners USING ({_CELL_KEY})
UNION ALL SELECT {_CELL_KEY}, nb_demandeurs, release_id, 'inserted' FROM winners ANTI JOIN stored USING ({_CELL_KEY})"""

FIGURES_ASOF_SQL = f"""WITH captures AS (
    SELECT DISTINCT job_id, collected_at, nullif(upper(trim(country, ' ')), '') AS join_country FROM job_postings),
figures AS (
    SELECT *, {FIGURE} AS figure FROM series_releases
    WHERE categorie = 'A' AND sexe = 'Total' AND tranche_age = 'Total'
      AND date_periode IS NOT NULL AND figure IS NOT NULL)
SELECT job_id, collected_at, release_id, date_periode, figure AS nb_demandeurs
FROM captures LEFT JOIN figures ON join_country = upper(trim(champ, ' ')) AND published_at <= collected_at
QUALIFY row_number() OVER (
    PARTITION BY job_id, collected_at ORDER BY date_periode DESC, published_at DESC, release_id DESC) = 1"""

WAREHOUSE_FACTS_SQL = f"""WITH {VALID_POSTINGS}
SELECT DISTINCT job_id, collected_at, posted AS posting_date, work_type, upper(trim(job_title, ' ')) AS title,
       nullif(upper(trim(company, ' ')), '') AS employer, join_country, nullif(upper(trim(location, ' ')), '') AS town
FROM valid"""
