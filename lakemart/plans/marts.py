"""The three gold marts. Each is built solely from the silver aggregates for one or more days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.ratios import smoothed_ratio
from lakemart.functions.text import upper_key
from lakemart.plans.aggregates import JOB_SCHEMA, RANK, RANKED_COLUMNS

TOP_JOBS = "gold_top_jobs"
RATIO = "gold_ratio"
PROFILES = "gold_profiles"
TOP_JOBS_SCHEMA = f"{JOB_SCHEMA}, nb_offres bigint, avg_demandeurs double, {RANK} int"

# Inclusive thresholds for the top-jobs mart: minimum joined row count and maximum rank.
MIN_OFFERS = 30
MAX_RANK = 20


def top_jobs(
    aggregates: DataFrame,
    min_offers: int = MIN_OFFERS,
    max_rank: int = MAX_RANK,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the most in-demand jobs per country, keeping their pre-filter ranks and all ties at the cutoff."""
    top_df = aggregates.where(
        (F.col("nb_offres") >= min_offers) & (F.col(RANK) <= max_rank)
    )
    return top_df.select(*RANKED_COLUMNS, *keep).withColumn(
        "avg_demandeurs", F.round("avg_demandeurs", 2)
    )


def jobseeker_ratio(aggregates: DataFrame) -> DataFrame:
    """Compute the ratio of joined rows to the mean jobseeker count for each country with a numeric count.

    The ratio uses the rounded mean so that it can be reproduced from the published columns.
    """
    by_country = aggregates.where(F.col("n_figures") > 0).groupBy(
        upper_key("country").alias("country")
    )
    # Very large sums lose floating-point precision, which could push a mean across a rounding boundary. When all
    # jobs have the same mean, as on any single day, use that value directly.
    min_avg = F.min("avg_demandeurs")
    max_avg = F.max("avg_demandeurs")
    mean = F.when(min_avg == max_avg, min_avg).otherwise(
        F.sum("sum_figures") / F.sum("n_figures")
    )
    totals = by_country.agg(
        F.sum("n_figures").alias("nb_offres_total"),
        F.round(mean, 2).alias("avg_demandeurs"),
    )
    ratio = smoothed_ratio(F.col("nb_offres_total"), F.col("avg_demandeurs"))
    return totals.withColumn("ratio_offres_demandeurs", F.round(ratio, 4))


def work_type_profiles(aggregates: DataFrame) -> DataFrame:
    """Compute the number of jobs, mean offer count and mean rank for each contract type."""
    return aggregates.groupBy("work_type").agg(
        F.count("*").alias("nb_combinaisons"),
        F.round(F.avg("nb_offres"), 2).alias("avg_offres_par_metier"),
        F.round(F.avg(RANK), 2).alias("avg_rank"),
    )


BUILDERS = {TOP_JOBS: top_jobs, RATIO: jobseeker_ratio, PROFILES: work_type_profiles}
