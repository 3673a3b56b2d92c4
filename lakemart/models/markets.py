"""Labour market segmentation: k-means clustering of countries by their distribution of job titles.

Titles are free text, so a country's distribution can be too large for one task. MLlib therefore clusters fixed-length
hashed vectors, and the result is then refined on the exact distributions, stored as one row per country and title.
"""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.text import lower_key, not_blank, upper_key
from lakemart.models.features import SEED, collect_sparse_vector
from lakemart.operators.joins import join_summary
from lakemart.operators.ranking import with_total
from lakemart.sources.tables import load
from lakemart.sources.workspace import materialize, drop_materialized, supersede

N_CLUSTERS = 5
MIN_COUNTRY_ROWS = 30
NUM_HASH_FEATURES = 1 << 14
MAX_ITERATIONS = 100
# A country is reassigned only if another centroid is closer than its current one by more than this.
TOLERANCE = 1e-6


def cluster_markets(
    postings: DataFrame,
    k: int = N_CLUSTERS,
    min_rows: int = MIN_COUNTRY_ROWS,
    hashed_length: int = NUM_HASH_FEATURES,
) -> DataFrame:
    """Return the nearest cluster and the distance to its centroid for each country with at least ``min_rows`` rows.

    Produces ``k`` non-empty clusters, or one per distinct title distribution if there are fewer than ``k``.
    """
    title_shares = materialize(_compute_job_distributions(postings, min_rows), "mixes")
    countries = materialize(_hash_features(title_shares, hashed_length), "countries")
    k = min(k, countries.select("fingerprint").distinct().count())
    members = countries.withColumn("cluster_id", F.lit(0))
    if k > 1:
        k_means = KMeans(
            k=k, seed=SEED, solver="row", tol=TOLERANCE, maxIter=MAX_ITERATIONS
        )
        members = (
            k_means.setPredictionCol("cluster_id").fit(countries).transform(countries)
        )
    scored = _compute_centroid_distances(
        title_shares, members.drop("features"), max(k, 1)
    )
    while (new_cluster_id := _reassign_clusters(scored, k)) is not None:
        previous = scored
        scored = _compute_centroid_distances(
            title_shares,
            previous.withColumn("cluster_id", new_cluster_id).drop(
                "distances", "distance"
            ),
            k,
        )
        drop_materialized(previous)
    drop_materialized(title_shares, countries)
    return scored.select("join_country", "n_rows", "cluster_id", "distance")


def _compute_job_distributions(postings: DataFrame, min_rows: int) -> DataFrame:
    valid = postings.where(not_blank("country") & not_blank("job_title"))
    counts = valid.groupBy(
        upper_key("country").alias("join_country"),
        lower_key("job_title").alias("title"),
    ).count()
    eligible = with_total(counts, ["join_country"], "count", "n_rows").where(
        F.col("n_rows") >= min_rows
    )
    return eligible.withColumn("fraction", F.col("count") / F.col("n_rows")).drop(
        "count"
    )


def _hash_features(title_shares: DataFrame, length: int) -> DataFrame:
    """Hash each country's title distribution to a fixed-length vector, with a fingerprint to detect identical ones."""
    buckets = title_shares.groupBy(
        "join_country", "n_rows", F.pmod(F.hash("title"), F.lit(length)).alias("slot")
    ).agg(
        F.sum("fraction").alias("fraction"),
        F.bit_xor(F.xxhash64("title", "fraction")).alias("fingerprint"),
    )
    countries = buckets.groupBy("join_country", "n_rows").agg(
        collect_sparse_vector(F.col("slot"), F.col("fraction"), length).alias(
            "features"
        ),
        F.bit_xor("fingerprint").alias("fingerprint"),
    )
    return countries.sortWithinPartitions("join_country")


def _compute_centroid_distances(
    title_shares: DataFrame, members: DataFrame, k: int
) -> DataFrame:
    """Materialize each country's exact ``distances`` to all centroids and ``distance`` to its assigned centroid."""
    with_sizes = with_total(
        members.withColumn("one", F.lit(1)), ["cluster_id"], "one", "n_members"
    )
    fraction = F.col("fraction")
    joined = join_summary(
        title_shares,
        with_sizes.select("join_country", "cluster_id", "n_members"),
        ["join_country"],
    )
    means = (
        F.sum(
            F.when(F.col("cluster_id") == n, fraction / F.col("n_members")).otherwise(
                0.0
            )
        )
        for n in range(k)
    )
    centroids = materialize(
        joined.groupBy("title").agg(F.array(*means).alias("centres")), "centres"
    )
    centroid_cols = [F.col("centres")[n] for n in range(k)]
    squared_norms = centroids.agg(
        *(F.coalesce(F.sum(c * c), F.lit(0.0)) for c in centroid_cols)
    ).first()
    # |x - c|^2 = |c|^2 + sum(x * (x - 2c)), so only the titles present in a country contribute to the sum.
    squared_distances = (
        norm + F.sum(fraction * (fraction - 2 * c))
        for c, norm in zip(centroid_cols, squared_norms)
    )
    distances = F.array(
        *(F.sqrt(F.greatest(squared, F.lit(0.0))) for squared in squared_distances)
    ).alias("distances")
    scored = members.join(
        join_summary(title_shares, centroids, ["title"])
        .groupBy("join_country")
        .agg(distances),
        "join_country",
    )
    return supersede(
        centroids,
        scored.withColumn("distance", F.get("distances", "cluster_id")),
        "members",
    )


def _reassign_clusters(scored: DataFrame, k: int) -> Column | None:
    """Return new cluster ids that reduce the sum of squared distances, or None once the clustering has converged."""
    min_distance = F.array_min("distances")
    should_reassign = F.col("distance") > min_distance + TOLERANCE
    used_ids, n_reassigned, farthest_fingerprint = scored.agg(
        F.collect_set("cluster_id"),
        F.count_if(should_reassign),
        F.max_by("fingerprint", "distance"),
    ).first()
    empty_ids = set(range(k)) - set(used_ids)
    if empty_ids:
        return F.when(
            F.col("fingerprint") == farthest_fingerprint, min(empty_ids)
        ).otherwise(F.col("cluster_id"))
    if n_reassigned:
        nearest_id = (F.array_position("distances", min_distance) - 1).cast("int")
        return F.when(should_reassign, nearest_id).otherwise(F.col("cluster_id"))
    return None


def country_market_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster countries into five labour market segments by their distribution of job titles."""
    return cluster_markets(load(spark, sf_dir, "job_postings"))
