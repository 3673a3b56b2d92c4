"""Advertised salary statistics, in thousands, based on the midpoint of each parseable salary range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.parsing import evaluate_once, salary_midpoint
from lakemart.functions.periods import quarter_index, quarter_label
from lakemart.functions.text import not_blank, upper_key
from lakemart.plans.rules import valid_postings
from lakemart.sources.tables import load

QUARTILES = {"p25_k": 0.25, "median_k": 0.5, "p75_k": 0.75}
SALARY_PERCENTILES = {"p10_k": 0.1, "p50_k": 0.5, "p90_k": 0.9}
# The relative rank error of a country's approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
_SUM_COLUMNS = ("n", "pay")


def salary_quartiles(postings: DataFrame) -> DataFrame:
    """Compute the mean salary and exact, interpolated quartiles of valid postings by title and work type.

    Uses a histogram, so memory per group scales with the number of distinct salaries rather than the row count.
    """
    salaries = _with_salary(valid_postings(postings))
    histogram = salaries.groupBy("job_title", "work_type", "salary").count()
    n_rows = F.col("count")
    quartiles = F.percentile("salary", list(QUARTILES.values()), n_rows)
    return histogram.groupBy("job_title", "work_type").agg(
        F.sum(n_rows).alias("n_salaries"),
        (F.sum(F.col("salary") * n_rows) / F.sum(n_rows)).alias("mean_k"),
        *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
    )


def estimate_salary_percentiles(
    postings: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate p10, p50 and p90 salaries per country, using sketches partially aggregated before the shuffle."""
    salaries = _with_salary(postings.where(not_blank("country")))
    percentiles = F.percentile_approx(
        "salary", list(SALARY_PERCENTILES.values()), accuracy
    )
    return salaries.groupBy(upper_key("country").alias("join_country")).agg(
        F.count("*").alias("n_salaries"),
        *(percentiles[i].alias(name) for i, name in enumerate(SALARY_PERCENTILES)),
    )


def yoy_salary_growth(postings: DataFrame) -> DataFrame:
    """Compute raw and like-for-like year-over-year ratios of mean salary by country and quarter.

    The like-for-like ratio is a Laspeyres index over the ``n_jobs`` (title, work type) pairs present in both quarters.
    """
    job_keys = ("job_title", "work_type")
    quarter = quarter_index("job_posting_date").alias("quarter")
    cells = _with_salary(valid_postings(postings)).groupBy(
        "join_country", *job_keys, quarter
    )
    cells = cells.agg(
        F.struct(F.count("*").alias("n"), F.sum("salary").alias("pay")).alias("own")
    )
    # Emit each aggregate again as the baseline for the same quarter next year to avoid a self-join.
    stack_expr = F.expr(
        "stack(2, quarter, own, NULL, quarter + 4, NULL, own) AS (quarter, now, base)"
    )
    jobs = cells.select("join_country", *job_keys, stack_expr).groupBy(
        "join_country", "quarter", *job_keys
    )
    jobs = jobs.agg(
        *(
            F.sum(f"{period}.{field}").alias(f"{period}_{field}")
            for period in ("now", "base")
            for field in _SUM_COLUMNS
        )
    )
    base_weighted_pay = F.col("base_n") * F.col("now_pay") / F.col("now_n")
    mean_now, mean_base = (
        F.sum(f"{period}_pay") / F.sum(f"{period}_n") for period in ("now", "base")
    )
    quarterly_ratios = jobs.groupBy(
        "join_country", quarter_label(F.col("quarter")).alias("date_periode")
    ).agg(
        F.sum("now_n").alias("n_salaries"),
        F.try_divide(mean_now, mean_base).alias("raw_ratio"),
        F.count(base_weighted_pay).alias("n_jobs"),
        F.try_divide(
            F.sum(base_weighted_pay), F.expr("sum(base_pay) FILTER (WHERE now_n > 0)")
        ).alias("like_for_like_ratio"),
        F.sum("base_n").alias("n_base"),
    )
    return quarterly_ratios.dropna(subset=["n_salaries", "n_base"]).drop("n_base")


def _with_salary(postings: DataFrame) -> DataFrame:
    return postings.withColumn(
        "salary", evaluate_once(salary_midpoint("salary_range"))
    ).dropna(subset="salary")


def salary_benchmarks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact salary quartiles by title and work type."""
    return salary_quartiles(load(spark, sf_dir, "job_postings"))


def approx_salary_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate 10th, 50th and 90th percentiles of advertised salaries per country."""
    return estimate_salary_percentiles(load(spark, sf_dir, "job_postings"))


def salary_growth_like_for_like(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return year-over-year advertised salary growth by country and quarter, both raw and adjusted for job mix."""
    return yoy_salary_growth(load(spark, sf_dir, "job_postings"))
