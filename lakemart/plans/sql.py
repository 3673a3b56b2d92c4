"""Reference DuckDB SQL for the queries in this package, written against the input tables.

The SQL computes the full join and ranks with a standard window function, which verifies the jobs' optimizations.
The tests compare each query with its reference SQL; the jobs never run it.
"""


def _round_half_up(expr: str, scale: int) -> str:
    """Build SQL that rounds a double's decimal representation; DuckDB's ``round`` would round its binary value."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 18), {scale})::DOUBLE"


RUN_DAY = "2025 AS year, 1 AS month, 15 AS day"
DECIMAL_NUMBER = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"

# One row per record of each delivered file, with its fields unquoted. The header is record 0.
CSV_RECORDS = r"""
csv_lines AS (
    SELECT file_name, delivered_at, unnest(found) AS line, generate_subscripts(found, 1) - 1 AS record_no
    FROM (SELECT *, regexp_extract_all(content, '("[^"]*"|[^"\r\n])+') AS found FROM posting_files)),
csv_records AS (
    SELECT file_name, delivered_at, record_no,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM csv_lines)"""

DELIVERED_POSTINGS = rf"""{CSV_RECORDS},
delivered AS (
    SELECT try_cast(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS job_id, f[2] AS job_posting_date,
           f[3] AS job_title, f[4] AS country, f[5] AS work_type, f[6] AS salary_range, f[7] AS company,
           try_cast(regexp_extract(f[8], '^[+-]?\d+$') AS INT) AS company_size,
           f[9] AS job_description, f[10] AS job_portal
    FROM (SELECT [nullif(field, '') FOR field IN fields] AS f FROM csv_records WHERE record_no > 0))"""

_RULES = r"""
dated AS (
    SELECT *, try_cast(regexp_extract(job_posting_date, '^ *(\d{4}-\d{1,2}-\d{1,2})(\D|$)', 1) AS DATE) AS posted
    FROM raw_postings),
checked AS (
    SELECT *, list_position(failures, true) AS first_rule
    FROM (SELECT *, [coalesce(trim(salary_range, ' '), '') = '',
                     coalesce(year(posted), 0) = 0,
                     coalesce(trim(country, ' '), '') = '',
                     coalesce(work_type, '') NOT IN ('Full-Time', 'Part-Time', 'Contract', 'Temporary', 'Intern'),
                     coalesce(trim(job_title, ' '), '') = ''] AS failures
          FROM dated)),
valid AS (SELECT *, upper(trim(country, ' ')) AS join_country FROM checked WHERE first_rule IS NULL)"""

VALID_POSTINGS = f"raw_postings AS (FROM job_postings), {_RULES}"

FIGURE = f"""CASE WHEN regexp_full_match(trim(nb_demandeurs, ' '), {DECIMAL_NUMBER})
                  THEN try_cast(trim(nb_demandeurs, ' ') AS DOUBLE) END"""

VALID_SERIES = f"""
series AS (
    SELECT upper(trim(champ, ' ')) AS join_country, date_periode, tranche_age, {FIGURE} AS figure
    FROM jobseeker_series WHERE categorie = 'A' AND sexe = 'Total' AND trim(nb_demandeurs, ' ') <> '')"""

_JOIN = f"{VALID_SERIES}, joined AS (FROM valid LEFT JOIN series USING (join_country))"
JOINED = f"{VALID_POSTINGS}, {_JOIN}"


def build_joined_ctes(postings_sql: str) -> str:
    """Build the ``JOINED`` CTEs using the given query as the source of postings."""
    return f"raw_postings AS ({postings_sql}), {_RULES}, {_JOIN}"


def ranked_jobs(condition: str = "true", per: str = "") -> str:
    """Build SQL to aggregate and rank filtered ``joined`` rows. ``per`` adds grouping keys and must end in a comma."""
    return f"""
    SELECT {per} job_title, country, work_type, count(*) AS nb_offres, avg(figure) AS avg_demandeurs,
           rank() OVER (PARTITION BY {per} country ORDER BY count(*) DESC)::INT AS rank_in_country
    FROM joined WHERE {condition} GROUP BY {per} job_title, country, work_type"""


def _ratio(condition: str = "true") -> str:
    return f"""
    SELECT *, {_round_half_up("nb_offres_total / nullif(avg_demandeurs + 1, 0)", 4)} AS ratio_offres_demandeurs
    FROM (SELECT join_country AS country, count(*) AS nb_offres_total, {_round_half_up("avg(figure)", 2)} AS avg_demandeurs
          FROM joined WHERE figure IS NOT NULL AND {condition} GROUP BY join_country)"""


def _profiles(jobs_table: str = "ranked") -> str:
    return f"""
    SELECT work_type, count(*) AS nb_combinaisons, {_round_half_up("avg(nb_offres)", 2)} AS avg_offres_par_metier,
           {_round_half_up("avg(rank_in_country)", 2)} AS avg_rank
    FROM {jobs_table} GROUP BY work_type"""


_MARTS = f"""
ranked AS ({ranked_jobs()}),
top_jobs AS (
    SELECT * REPLACE ({_round_half_up("avg_demandeurs", 2)} AS avg_demandeurs)
    FROM ranked WHERE nb_offres >= 30 AND rank_in_country <= 20),
ratio AS ({_ratio()}),
profiles AS ({_profiles()})"""
MARTS = f"{JOINED}, {_MARTS}"

VALID_POSTINGS_SQL = f"""WITH {VALID_POSTINGS}
SELECT job_id, collected_at, posted AS job_posting_date, job_title, country, work_type, salary_range FROM valid"""

VALIDATION_FUNNEL_SQL = f"""WITH {VALID_POSTINGS}
SELECT rule_no, rule_name,
       (SELECT count(*) FROM checked WHERE coalesce(first_rule, 6) > rule_no) AS n_left,
       (SELECT count(*) FROM checked WHERE first_rule = rule_no) AS n_dropped
FROM (VALUES (0, 'input'), (1, 'salary'), (2, 'date'), (3, 'country'), (4, 'work_type'), (5, 'title'))
     AS rules(rule_no, rule_name)"""

QUARANTINED_POSTINGS_SQL = f"""WITH {VALID_POSTINGS}
SELECT job_id, collected_at, job_posting_date, job_title, country, work_type, salary_range,
       first_rule, len([f FOR f IN failures IF f])::INT AS n_failed
FROM checked WHERE first_rule IS NOT NULL"""

VALID_SERIES_SQL = f"""WITH {VALID_SERIES}
SELECT join_country, date_periode, tranche_age, figure AS nb_demandeurs FROM series"""

BRONZE_POSTINGS_SQL = f"WITH {DELIVERED_POSTINGS} SELECT *, {RUN_DAY} FROM delivered"

BRONZE_ROW_COUNTS_SQL = f"""WITH {DELIVERED_POSTINGS}
SELECT table_name, {RUN_DAY}, count(*) AS n_rows
FROM (SELECT 'postings' AS table_name FROM delivered UNION ALL SELECT 'series' FROM jobseeker_series)
GROUP BY table_name"""

JOINED_POSTINGS_SQL = f"""WITH {JOINED}
SELECT join_country, job_id, job_title, country, work_type, salary_range, posted AS job_posting_date,
       figure AS nb_demandeurs, date_periode, tranche_age, {RUN_DAY}
FROM joined"""

SILVER_AGGREGATES_SQL = f"WITH {MARTS} SELECT *, {RUN_DAY} FROM ranked"

DAILY_AGGREGATES_SQL = f"""WITH {JOINED}
SELECT year(ingest_date)::INT AS year, month(ingest_date)::INT AS month, day(ingest_date)::INT AS day,
       * EXCLUDE (ingest_date)
FROM ({ranked_jobs(per="ingest_date,")})"""

COUNTRY_SUMMARY_SQL = f"""WITH {MARTS}
SELECT country, count(*) AS n_groups, sum(nb_offres)::BIGINT AS total_offres,
       count(*) FILTER (rank_in_country = 1) AS n_leaders, {RUN_DAY}
FROM ranked GROUP BY country"""

_JOB_ORDER = "ORDER BY country, rank_in_country, job_title, work_type"

PREVIEW_SQL = f"""WITH {MARTS}
SELECT row_number() OVER ({_JOB_ORDER})::INT AS row_no, * FROM ranked WHERE rank_in_country <= 5 QUALIFY row_no <= 20"""

TOP_JOBS_SQL = f"WITH {MARTS} SELECT * FROM top_jobs"
JOBSEEKER_RATIO_SQL = f"WITH {MARTS} SELECT * FROM ratio"
WORK_TYPE_PROFILES_SQL = f"WITH {MARTS} SELECT * FROM profiles"

TWO_DAY_PROFILES_SQL = f"""WITH {MARTS},
both_days AS (FROM ranked UNION ALL {ranked_jobs("ingest_date <= DATE '2024-01-15'")})
{_profiles("both_days")}"""

PAST_JOBSEEKER_RATIO_SQL = (
    f"""WITH {JOINED} {_ratio("ingest_date <= DATE '2024-06-01'")}"""
)

DELIVERED_TOP_JOBS_SQL = f"""WITH {DELIVERED_POSTINGS}, raw_postings AS (FROM delivered), {_RULES}, {_JOIN}, {_MARTS}
SELECT * FROM top_jobs"""

LAYER_ROW_COUNTS_SQL = f"""WITH {MARTS}
SELECT 'bronze_postings' AS table_name, count(*) AS n_rows FROM job_postings
UNION ALL SELECT 'bronze_series', count(*) FROM jobseeker_series
UNION ALL SELECT 'silver_joined', count(*) FROM joined
UNION ALL SELECT 'silver_aggregates', count(*) FROM ranked
UNION ALL SELECT 'gold_top_jobs', count(*) FROM top_jobs
UNION ALL SELECT 'gold_ratio', count(*) FROM ratio
UNION ALL SELECT 'gold_profiles', count(*) FROM profiles"""

_PAGE_TOTALS = (
    "count(*) OVER () AS total, ceil(count(*) OVER () / 20)::BIGINT AS total_pages"
)

TOP_JOBS_PAGE_SQL = f"""WITH {MARTS}
SELECT row_number() OVER ({_JOB_ORDER}) AS row_no, *, {_PAGE_TOTALS} FROM top_jobs QUALIFY row_no BETWEEN 21 AND 40"""

RATIO_PAGE_SQL = f"""WITH {MARTS}
SELECT row_number() OVER (ORDER BY nb_offres_total DESC, country) AS row_no, *, {_PAGE_TOTALS}
FROM ratio QUALIFY row_no <= 20"""

_REQUESTS = """
requests AS (
    SELECT *, page >= 1 AND page_size BETWEEN 1 AND 100 AS accepted
    FROM (SELECT request_id, coalesce(page, 1) AS page, coalesce(page_size, 20) AS page_size,
                 coalesce(country, '') AS wanted
          FROM page_requests))"""

REQUEST_TOTALS_SQL = f"""WITH {MARTS}, {_REQUESTS}
SELECT *, ceil(total / page_size)::BIGINT AS total_pages
FROM (SELECT request_id, page, page_size, accepted,
             CASE WHEN accepted THEN (SELECT count(*) FROM top_jobs WHERE wanted IN ('', country)) END AS total
      FROM requests)"""

REQUEST_ROWS_SQL = f"""WITH {MARTS}, {_REQUESTS},
numbered AS (
    SELECT '' AS wanted, row_number() OVER ({_JOB_ORDER}) AS row_no, * FROM top_jobs
    UNION ALL SELECT country, row_number() OVER (PARTITION BY country {_JOB_ORDER}), * FROM top_jobs)
SELECT request_id, row_no, job_title, country, work_type, nb_offres, rank_in_country
FROM requests JOIN numbered USING (wanted)
WHERE accepted AND row_no > (page::BIGINT - 1) * page_size AND row_no <= page::BIGINT * page_size"""


def _top_demand_sql(group_column: str, limit: int) -> str:
    return f"""WITH {MARTS}
    SELECT row_number() OVER (ORDER BY sum(nb_offres) DESC, {group_column})::INT AS row_no, {group_column},
           sum(nb_offres)::BIGINT AS total_offres
    FROM top_jobs GROUP BY {group_column} QUALIFY row_no <= {limit}"""


TOP_TITLES_SQL = _top_demand_sql("job_title", 10)
TOP_COUNTRIES_SQL = _top_demand_sql("country", 15)

WORK_TYPE_SHARES_SQL = f"""WITH {MARTS}
SELECT row_number() OVER (ORDER BY avg_offres_par_metier DESC, work_type)::INT AS row_no, * EXCLUDE (avg_rank),
       {_round_half_up("100 * nb_combinaisons / sum(nb_combinaisons) OVER ()", 1)} AS share_pct
FROM profiles"""

DATABASE_PAGES_SQL = f"""WITH {MARTS},
requests(request_no, page, wanted) AS (VALUES (1, 1, 'Valdoria'), (2, 1, 'Côte d''Ulmeray'), (3, 2, NULL))
SELECT request_no,
       row_number() OVER (PARTITION BY request_no ORDER BY country, rank_in_country, job_title, work_type) AS row_no,
       top_jobs.*, count(*) OVER (PARTITION BY request_no) AS total, ceil(total / 20)::BIGINT AS total_pages
FROM requests JOIN top_jobs ON wanted IS NULL OR wanted = country
QUALIFY row_no BETWEEN 20 * page - 19 AND 20 * page"""

DELIVERED_VALUES_SQL = rf"""WITH {CSV_RECORDS},
cells AS (
    SELECT file_name, record_no, unnest(fields) AS field, generate_subscripts(fields, 1) AS place FROM csv_records),
names AS (
    SELECT file_name, place,
           replace(regexp_replace(field, '^\s+|\s+$', '', 'g'), ' ', '_') AS joined_name,
           lower(regexp_replace(joined_name, '[\r\n;{{}}()=]', '', 'g')) AS column_name,
           row_number() OVER (PARTITION BY file_name, column_name ORDER BY place)::INT AS occurrence
    FROM cells WHERE record_no = 0),
typed AS (
    SELECT *, CASE WHEN bool_and(try_cast(digits AS INT) IS NOT NULL) OVER same THEN 'int'
                   WHEN bool_and(try_cast(digits AS BIGINT) IS NOT NULL) OVER same THEN 'bigint'
                   WHEN bool_and(regexp_full_match(field, {DECIMAL_NUMBER})) OVER same THEN 'double'
                   ELSE 'string' END AS column_type
    FROM (SELECT *, regexp_extract(field, '^[+-]?\d+$') AS digits FROM cells WHERE record_no > 0 AND field <> '')
         JOIN names USING (file_name, place)
    WINDOW same AS (PARTITION BY column_name, occurrence))
SELECT file_name, record_no, column_name, occurrence, column_type,
       CASE WHEN column_type LIKE '%int' THEN try_cast(field AS BIGINT) END AS integer_value,
       CASE WHEN column_type = 'double' THEN try_cast(field AS DOUBLE) END AS double_value,
       CASE WHEN column_type = 'string' THEN field END AS text_value
FROM typed"""
