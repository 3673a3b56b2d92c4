"""Exact prefix filtering to prune candidate pairs in large groups of similar texts, such as templated pages.

Sort all shingles from rarest to most common and consider the first one that two texts share. Their overlap is bounded
by the number of shingles each has from that position on. For a matching pair, this shingle must therefore fall in both
prefixes, and the remaining count bounds the other text's size. Texts below the similarity threshold differ in their own
rare shingles, so they produce no candidate pairs. See Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", WWW 2008.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.minhash import ShingleSimilarity
from lakemart.llm.workers import batch_udf
from lakemart.operators.joins import join_summary
from lakemart.sources.workspace import materialize


def rare_shingle_buckets(
    texts_df: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Assign texts to candidate buckets, returning ``(bucket, doc_id, is_host)`` rows.

    Every pair that meets the similarity threshold shares a bucket in which the smaller text has ``is_host`` set.
    """
    shingles_udf = batch_udf(
        texts_df.sparkSession, similarity.shingles, "array<bigint>"
    )
    df = texts_df.select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        shingles_udf("text").alias("shingles"),
    )
    postings_df = df.select(
        "doc_id",
        "version",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_df = join_summary(
        postings_df,
        postings_df.groupBy("shingle").count().where("count > 1"),
        ["shingle"],
        "inner",
    )
    n_remaining = F.row_number().over(
        Window.partitionBy("doc_id", "version").orderBy(F.desc("count"), "shingle")
    )
    threshold_pct = similarity.percent
    bounds_df = shared_df.withColumn("n_left", n_remaining).withColumns(
        {
            "smallest": F.expr(f"(size * {threshold_pct}L + 99) DIV 100"),
            "largest": F.expr(
                f"least(size, n_left * {100 + threshold_pct}L DIV {threshold_pct} - size)"
            ),
        }
    )
    prefix_df = materialize(
        bounds_df.where("smallest <= largest").drop("version", "count", "n_left"),
        "early_shingles",
    )
    host_sizes_df = (
        prefix_df.where("largest = size")
        .select("shingle", F.col("size").alias("host_size"))
        .distinct()
    )
    candidates_df = prefix_df.join(host_sizes_df, "shingle").where(
        "host_size BETWEEN smallest AND largest"
    )
    return candidates_df.selectExpr(
        "xxhash64(shingle, host_size) AS bucket",
        "doc_id",
        "host_size = size AS is_host",
    )
