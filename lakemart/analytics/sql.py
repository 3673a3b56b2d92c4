"""DuckDB reference SQL for this package's exact queries, used by the tests to compute expected results."""

from lakemart.history.sql import REPOSTS_SQL
from lakemart.plans.sql import VALID_POSTINGS, VALID_SERIES
from lakemart.quality.sql import SPELLING_MAP_SQL


def _profile_string(key: str) -> str:
    return f"""CASE WHEN json_valid(company_profile) THEN
        CASE WHEN json_type(company_profile, '$.{key}') = 'VARCHAR' THEN company_profile ->> '$.{key}' END END"""


_SKILLS = "list_distinct([lower(trim(item, ' ')) FOR item IN string_split(skills, ',') IF trim(item, ' ') <> ''])"
_SALARY_BOUND = r"try_cast(regexp_extract(trim(salary_range, ' '), '^\$(\d{{1,6}})K-\$(\d{{1,6}})K$', {}) AS INT)"
_LOW = _SALARY_BOUND.format(1)
_HIGH = _SALARY_BOUND.format(2)
SALARY = f"CASE WHEN {_LOW} <= {_HIGH} THEN ({_LOW} + {_HIGH}) / 2 END"

DEMAND_CUBE_SQL = f"""WITH {VALID_POSTINGS}
SELECT join_country, job_title, work_type, count(*) AS n_rows, count(DISTINCT job_id) AS n_postings
FROM valid GROUP BY CUBE (join_country, job_title, work_type) HAVING count(*) > 0"""

WORK_TYPE_MIX_SQL = f"""WITH {VALID_POSTINGS},
counted AS (SELECT *, count(*) OVER (PARTITION BY join_country, work_type) AS n_of_type FROM valid)
SELECT join_country, count(*) FILTER (work_type = 'Full-Time') AS full_time,
       count(*) FILTER (work_type = 'Part-Time') AS part_time, count(*) FILTER (work_type = 'Contract') AS contract,
       count(*) FILTER (work_type = 'Temporary') AS "temporary", count(*) FILTER (work_type = 'Intern') AS intern,
       count(*) AS n_postings, first(work_type ORDER BY n_of_type DESC, work_type) AS leading_type
FROM counted GROUP BY join_country"""

MONTHLY_TREND_SQL = f"""WITH {VALID_POSTINGS},
months AS (SELECT job_title, date_trunc('month', posted)::DATE AS month_start, count(*) AS n FROM valid GROUP BY ALL)
SELECT m.job_title, m.month_start, m.n AS n_postings, coalesce(m1.n, 0) AS prev_month,
       (m.n + coalesce(m1.n, 0) + coalesce(m2.n, 0)) / 3 AS avg_3_months, (m.n - m12.n) / m12.n AS yoy_growth
FROM months AS m
LEFT JOIN months AS m1 ON m1.job_title = m.job_title AND m1.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months AS m2 ON m2.job_title = m.job_title AND m2.month_start = m.month_start - INTERVAL 2 MONTH
LEFT JOIN months AS m12 ON m12.job_title = m.job_title AND m12.month_start = m.month_start - INTERVAL 12 MONTH"""

SPECIALISATION_SQL = f"""WITH {VALID_POSTINGS}
SELECT *, n_postings / sum(n_postings) OVER (PARTITION BY join_country) AS country_share,
       sum(n_postings) OVER (PARTITION BY job_title) / sum(n_postings) OVER () AS world_share,
       country_share / world_share AS quotient
FROM (SELECT join_country, job_title, count(*) AS n_postings FROM valid GROUP BY ALL)"""

TOP_JOBS_POSTING_GRAIN_SQL = f"""WITH {VALID_POSTINGS}, {VALID_SERIES}
SELECT job_title, country, work_type, n_postings, avg_demandeurs,
       rank() OVER (PARTITION BY country ORDER BY n_postings DESC)::INT AS rank_in_country
FROM (SELECT job_title, country, work_type, join_country, count(*) AS n_postings FROM valid GROUP BY ALL)
LEFT JOIN (SELECT join_country, avg(figure) AS avg_demandeurs FROM series GROUP BY ALL) USING (join_country)
QUALIFY rank_in_country <= 5"""

TOP_VACANCIES_SQL = f"""WITH {VALID_POSTINGS},
newest AS (FROM checked QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY collected_at DESC) = 1)
SELECT upper(trim(country, ' ')) AS join_country, canonical_title AS title, count(*) AS n_postings,
       count(DISTINCT coalesce(original_id, job_id)) AS n_vacancies,
       rank() OVER (PARTITION BY join_country ORDER BY n_vacancies DESC)::INT AS rank_in_country
FROM newest LEFT JOIN ({REPOSTS_SQL}) USING (job_id)
JOIN ({SPELLING_MAP_SQL}) AS spellings ON spellings.title = lower(trim(job_title, ' '))
WHERE first_rule IS NULL GROUP BY join_country, canonical_title QUALIFY rank_in_country <= 5"""

_COUNTRY_SHARE = "count(*) AS n_postings, count(*) / sum(count(*)) OVER (PARTITION BY join_country) AS share"

TOP_SECTORS_SQL = f"""WITH {VALID_POSTINGS}
SELECT join_country, sector, {_COUNTRY_SHARE},
       rank() OVER (PARTITION BY join_country ORDER BY count(*) DESC)::INT AS rank_in_country
FROM (SELECT join_country, {_profile_string("Sector")} AS sector FROM valid)
WHERE trim(sector, ' ') <> '' GROUP BY join_country, sector QUALIFY rank_in_country <= 5"""

RANKED_REGIONS_SQL = f"""WITH {VALID_POSTINGS},
places AS (
    SELECT upper(trim(country, ' ')) AS country_key, upper(trim(town, ' ')) AS town_key, region FROM towns
    QUALIFY row_number() OVER (PARTITION BY country_key, town_key ORDER BY town_id) = 1)
SELECT join_country, region, {_COUNTRY_SHARE},
       CASE WHEN region IS NOT NULL
            THEN rank() OVER (PARTITION BY join_country ORDER BY region IS NULL, count(*) DESC)::INT
       END AS rank_in_country
FROM valid LEFT JOIN places ON country_key = join_country AND town_key = upper(trim(location, ' '))
GROUP BY join_country, region"""

SALARY_QUARTILES_SQL = f"""WITH {VALID_POSTINGS}
SELECT job_title, work_type, count(*) AS n_salaries, avg(salary) AS mean_k, quantile_cont(salary, 0.25) AS p25_k,
       quantile_cont(salary, 0.5) AS median_k, quantile_cont(salary, 0.75) AS p75_k
FROM (SELECT *, {SALARY} AS salary FROM valid) WHERE salary IS NOT NULL GROUP BY job_title, work_type"""

TOP_SKILLS_SQL = f"""WITH titled AS (
    SELECT lower(trim(job_title, ' ')) AS title, {_SKILLS} AS items, count(*) OVER (PARTITION BY title) AS n_title
    FROM job_postings WHERE title <> '')
SELECT title, skill, row_number() OVER (PARTITION BY title ORDER BY count(*) DESC, skill)::INT AS row_no,
       count(*) AS n_rows, count(*) / n_title AS share
FROM (SELECT title, n_title, unnest(items) AS skill FROM titled) GROUP BY title, n_title, skill QUALIFY row_no <= 5"""

FREQUENT_SKILL_SETS_SQL = f"""WITH RECURSIVE lists AS (
    SELECT {_SKILLS} AS items, count(*) AS n FROM job_postings GROUP BY items HAVING len(items) > 0),
grown AS (
    SELECT items, n, sum(n) OVER () AS n_lists, []::VARCHAR[] AS chosen, sum(n) OVER () AS n_rows FROM lists
    UNION ALL
    SELECT items, n, n_lists, list_append(chosen, skill), sum(n) OVER (PARTITION BY chosen, skill) AS n_with
    FROM (SELECT *, unnest(items) AS skill FROM grown) WHERE skill > coalesce(chosen[-1], '')
    QUALIFY n_with >= 30 AND 200 * n_with >= n_lists)
SELECT DISTINCT array_to_string(chosen, ',') AS skill_set, len(chosen)::INT AS set_size, n_rows::BIGINT AS n_rows,
       n_rows / n_lists AS support
FROM grown WHERE len(chosen) > 1"""

_QUARTERLY_CTES = f"""{VALID_POSTINGS}, {VALID_SERIES},
demand AS (SELECT join_country, date_trunc('quarter', posted) AS start, count(*) AS n_postings FROM valid GROUP BY ALL),
supply AS (
    SELECT join_country, date_periode, avg(figure) AS jobseekers
    FROM series WHERE tranche_age = 'Total' AND figure IS NOT NULL GROUP BY ALL)"""

MARKET_TENSION_SQL = f"""WITH {_QUARTERLY_CTES}
SELECT join_country, date_periode, n_postings, jobseekers, n_postings / nullif(jobseekers + 1, 0) AS tension
FROM (SELECT *, year(start) || '-T' || quarter(start) AS date_periode FROM demand)
LEFT JOIN supply USING (join_country, date_periode)"""

LAGGED_CORRELATION_SQL = f"""WITH {_QUARTERLY_CTES},
lagged AS (
    SELECT *, start + to_months(3 * lag_quarters) AS later, year(later) || '-T' || quarter(later) AS date_periode
    FROM (SELECT *, unnest([0, 1, 2]) AS lag_quarters FROM demand))
SELECT join_country, lag_quarters, count(*) AS n_pairs,
       CASE WHEN count(DISTINCT n_postings) > 1 AND count(DISTINCT jobseekers) > 1
            THEN corr(n_postings, jobseekers) END AS correlation
FROM lagged JOIN supply USING (join_country, date_periode) GROUP BY join_country, lag_quarters HAVING count(*) >= 3"""

EMPLOYER_GROUPS_SQL = f"""WITH RECURSIVE sightings AS (
    SELECT upper(trim(company, ' ')) AS employer,
           nullif(lower(trim({_profile_string("Website")}, ' ')), '') AS website, count(*) AS n_rows
    FROM job_postings WHERE employer <> '' GROUP BY ALL),
reached AS (
    SELECT employer, employer AS other FROM sightings
    UNION
    SELECT reached.employer, theirs.employer
    FROM reached JOIN sightings AS ours ON ours.employer = other JOIN sightings AS theirs USING (website))
SELECT employer, group_name, count(*) OVER (PARTITION BY group_name) AS group_size,
       sum(n_rows) OVER (PARTITION BY group_name)::BIGINT AS group_rows
FROM (SELECT employer, min(other) AS group_name FROM reached GROUP BY employer)
JOIN (SELECT employer, sum(n_rows) AS n_rows FROM sightings GROUP BY employer) USING (employer)"""

VACANCY_STOCK_SQL = """WITH
sightings AS (
    SELECT [upper(trim(part, ' ')) FOR part IN [country, company, job_title, location]] AS vacancy, collected_at
    FROM job_postings WHERE len([part FOR part IN vacancy IF part <> '']) = 4),
open AS (
    SELECT DISTINCT vacancy, collected_at::DATE + later::INT AS stock_date FROM sightings, range(30) AS days(later)),
today AS (SELECT *, 1 AS is_open FROM open),
yesterday AS (SELECT vacancy, stock_date + 1 AS stock_date, 1 AS was_open FROM open)
SELECT vacancy[1] AS join_country, stock_date, count(is_open) AS n_open,
       count(*) FILTER (was_open IS NULL) AS n_opened, count(*) FILTER (is_open IS NULL) AS n_closed
FROM today FULL JOIN yesterday USING (vacancy, stock_date) GROUP BY ALL"""

SALARY_GROWTH_SQL = f"""WITH {VALID_POSTINGS},
paid AS (SELECT *, year(posted) AS y, quarter(posted) AS q, {SALARY} AS pay FROM valid WHERE pay IS NOT NULL),
quarters AS (SELECT join_country, y, q, count(*) AS n, avg(pay) AS pay FROM paid GROUP BY join_country, y, q),
jobs AS (
    SELECT join_country, y, q, job_title, work_type, count(*) AS n, avg(pay) AS pay
    FROM paid GROUP BY join_country, y, q, job_title, work_type),
matched AS (
    SELECT join_country, now.y, q, count(*) AS n_jobs,
           sum(base.n * now.pay) / nullif(sum(base.n * base.pay), 0) AS ratio
    FROM jobs now JOIN jobs base USING (join_country, q, job_title, work_type) WHERE now.y = base.y + 1 GROUP BY ALL),
compared AS (
    SELECT join_country, now.y, q, now.n AS n_salaries, now.pay / nullif(base.pay, 0) AS raw_ratio
    FROM quarters now JOIN quarters base USING (join_country, q) WHERE now.y = base.y + 1)
SELECT join_country, y || '-T' || q AS date_periode, n_salaries, raw_ratio, coalesce(n_jobs, 0) AS n_jobs,
       ratio AS like_for_like_ratio
FROM compared LEFT JOIN matched USING (join_country, y, q)"""
