"""Top jobs, sectors and regions in each country by posting count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.parsing import extract_json_string
from lakemart.functions.text import not_blank, upper_key
from lakemart.operators.joins import join_summary
from lakemart.operators.ranking import least_per_key, rank_within, top_ranks
from lakemart.plans.aggregates import JOB_KEYS, RANK, count_jobs, rank_top_jobs
from lakemart.plans.rules import valid_postings
from lakemart.sources.tables import load
from lakemart.sources.workspace import materialize

DEFAULT_MAX_RANK = 5


def top_sectors(postings: DataFrame, max_rank: int = DEFAULT_MAX_RANK) -> DataFrame:
    """Return each country's top sectors, with their share of the postings that have a known sector.

    Sectors come from the JSON company profile. Pre-aggregating parses each profile once per country, not per posting.
    """
    profile_counts = (
        valid_postings(postings).groupBy("join_country", "company_profile").count()
    )
    parsed = profile_counts.withColumn(
        "sector", extract_json_string("company_profile", "Sector")
    ).where(not_blank("sector"))
    sector_counts = parsed.groupBy("join_country", "sector").agg(
        F.sum("count").alias("n_postings")
    )
    ranked = top_ranks(sector_counts, ["join_country"], "n_postings", max_rank, RANK)
    return _with_country_share(ranked, sector_counts).select(
        *sector_counts.columns, "share", RANK
    )


def rank_regions(postings: DataFrame, towns: DataFrame) -> DataFrame:
    """Return each country's regions with their share and rank. Unmatched postings form an unranked null region.

    Postings are aggregated by location before the join, and towns are deduplicated by keeping the lowest id.
    """
    join_keys = ["join_country", "town"]
    town_counts = (
        valid_postings(postings)
        .groupBy("join_country", upper_key("location").alias("town"))
        .count()
    )
    town_lookup = towns.withColumns(
        {"join_country": upper_key("country"), "town": upper_key("town")}
    )
    joined = town_counts.join(
        least_per_key(town_lookup, join_keys, ["town_id"]), join_keys, "left"
    )
    region_counts = materialize(
        joined.groupBy("join_country", "region").agg(
            F.sum("count").alias("n_postings")
        ),
        "regions",
    )
    has_region = F.col("region").isNotNull()
    ranked = rank_within(
        region_counts.where(has_region), ["join_country"], "n_postings", RANK
    )
    all_regions = ranked.unionByName(
        region_counts.where(~has_region), allowMissingColumns=True
    )
    return _with_country_share(all_regions, region_counts).select(
        *region_counts.columns, "share", RANK
    )


def _with_country_share(groups: DataFrame, all_groups: DataFrame) -> DataFrame:
    totals = all_groups.groupBy("join_country").agg(
        F.sum("n_postings").alias("n_country")
    )
    return join_summary(groups, totals, ["join_country"]).withColumn(
        "share", F.col("n_postings") / F.col("n_country")
    )


def top_jobs_posting_grain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five jobs per country, counting each posting once rather than once per series row."""
    job_counts = count_jobs(load(spark, sf_dir, "job_postings"))
    top_jobs = rank_top_jobs(
        job_counts, load(spark, sf_dir, "jobseeker_series"), DEFAULT_MAX_RANK
    )
    return top_jobs.select(*JOB_KEYS, "n_postings", "avg_demandeurs", RANK)


def top_sectors_per_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five sectors per country by posting count."""
    return top_sectors(load(spark, sf_dir, "job_postings"))


def top_regions_per_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each country's regions by posting count."""
    return rank_regions(
        load(spark, sf_dir, "job_postings"), load(spark, sf_dir, "towns")
    )
