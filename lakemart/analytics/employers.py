"""Employer analytics: approximate distinct counts, heavy hitters and entity resolution."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.parsing import extract_json_string
from lakemart.functions.text import lower_key, not_blank, upper_key
from lakemart.operators.components import component_roots, link_by_shared_value
from lakemart.operators.joins import join_summary
from lakemart.sources import lake
from lakemart.sources.tables import load
from lakemart.sources.workspace import materialize, new_temp_path

# 2 ** 14 registers: at most 16 kB per sketch, with a standard error below 1%.
SKETCH_PRECISION = 14
SKETCHES_SCHEMA = (
    "ingest_date date, join_country string, n_rows bigint, employers binary"
)

# As fractions of all rows: the threshold at which an employer is always reported, and the maximum count error.
HEAVY_HITTER_SHARE = 0.005
HEAVY_HITTER_ERROR = 0.0005
# A frequent-items sketch's count error is bounded by this factor times the number of rows per counter.
_ERROR_PER_COUNTER = 3.5
_MERGE_FAN_IN = 512


def store_employer_sketches(postings: DataFrame, table: str) -> int:
    """Write a HyperLogLog sketch of employers per ingest date and country, overwriting those dates' sketches."""
    filtered = postings.where(not_blank("company") & not_blank("country"))
    sketches = filtered.groupBy(
        "ingest_date", upper_key("country").alias("join_country")
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(upper_key("company"), SKETCH_PRECISION).alias("employers"),
    )
    return lake.replace_days(
        sketches.hint("rebalance", "ingest_date"), table, "ingest_date"
    )


def estimate_distinct_employers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct employers per country, plus an overall row with a null country."""
    agg_exprs = (
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("employers")).alias("n_employers"),
    )
    overall = sketches.agg(*agg_exprs)
    return (
        sketches.groupBy("join_country")
        .agg(*agg_exprs)
        .unionByName(overall, allowMissingColumns=True)
    )


def find_heavy_hitter_employers(
    postings: DataFrame,
    share: float = HEAVY_HITTER_SHARE,
    error: float = HEAVY_HITTER_ERROR,
) -> DataFrame:
    """Find all employers with at least ``share`` of the rows, and none below ``share - 2 * error``, in one scan.

    Each task builds a fixed-size frequent-items sketch. Sketches are merged in two stages so that no single task
    has to merge every sketch in the cluster.
    """
    num_counters = math.ceil(_ERROR_PER_COUNTER / error)
    top_k = math.ceil(1 / (share - 2 * error))
    employers = postings.where(not_blank("company")).select(
        upper_key("company").alias("employer"),
        F.floor(F.spark_partition_id() / _MERGE_FAN_IN).alias("merge_group"),
    )
    partial_sketches = employers.groupBy("merge_group").agg(
        F.count("*").alias("n_rows"),
        F.expr(f"approx_top_k_accumulate(employer, {num_counters})").alias("sketch"),
    )
    # Group by a constant so that empty input returns no rows; a global aggregate would fail with no sketch to merge.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("n_rows").alias("n_total"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
        ).alias("largest"),
    )
    estimates = merged.select(
        F.inline("largest").alias("employer", "n_estimate"), "n_total"
    )
    return estimates.where(F.col("n_estimate") >= (share - error) * F.col("n_total"))


def resolve_employer_identities(postings: DataFrame) -> DataFrame:
    """Assign each employer to a connected component, linking employers that share a website."""
    profile_counts = (
        postings.where(not_blank("company"))
        .groupBy("company", "company_profile")
        .count()
    )
    parsed = profile_counts.select(
        "company",
        "count",
        extract_json_string("company_profile", "Website").alias("website"),
    )
    grouped = parsed.groupBy(
        upper_key("company").alias("employer"), lower_key("website").alias("website")
    )
    employer_websites = materialize(
        grouped.agg(F.sum("count").alias("n_rows")), "websites"
    )
    roots = component_roots(
        link_by_shared_value(
            employer_websites.where(not_blank("website")), "employer", "website"
        )
    )
    employer_counts = employer_websites.groupBy("employer").agg(
        F.sum("n_rows").alias("n_rows")
    )
    members = employer_counts.join(
        roots.withColumnRenamed("node", "employer"), "employer", "left"
    ).select("employer", F.coalesce("root", "employer").alias("group_name"), "n_rows")
    groups = members.groupBy("group_name").agg(
        F.count("*").alias("group_size"), F.sum("n_rows").alias("group_rows")
    )
    return join_summary(members.drop("n_rows"), groups, ["group_name"])


def approx_distinct_employers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a sketch per ingest date and country, then estimate distinct employers per country and overall."""
    table = new_temp_path(spark, "employer_sketches")
    store_employer_sketches(load(spark, sf_dir, "job_postings"), table)
    return estimate_distinct_employers(lake.read_days(spark, table, SKETCHES_SCHEMA))


def approx_top_employers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return heavy-hitter employers with their estimated row counts."""
    return find_heavy_hitter_employers(load(spark, sf_dir, "job_postings"))


def employer_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group employer names by shared websites so that a renamed employer's postings are counted together."""
    return resolve_employer_identities(load(spark, sf_dir, "job_postings"))
