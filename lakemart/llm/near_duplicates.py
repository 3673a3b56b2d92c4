"""Near-duplicate document clustering with b-bit MinHash.

Documents with identical shingle sets are deduplicated first. The rest become candidates when they share an LSH
bucket. Candidates are filtered by bit counts over packed signatures, and every edge is verified on full shingle sets.

A single bucket may hold a third of the corpus, so its pairs are never enumerated:

1. Each member is compared with one pivot, the member with the largest total bucket size. This connects a cluster of
   duplicates in linear time, and joins on hot pivots are salted to limit skew.
2. If a bucket still spans several connected components, its members are reassigned to the much smaller buckets of
   :mod:`lakemart.llm.rare_shingles`, where every similar pair still shares a bucket, and compared across components.
   Pairs within a component cannot change the result, so they are safe to skip.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.columns import sanitized_text
from lakemart.llm.minhash import (
    BANDS_TYPE,
    SIGNATURE_TYPE,
    ShingleSimilarity,
    estimated_similarity,
)
from lakemart.llm.rare_shingles import rare_shingle_buckets
from lakemart.llm.workers import Batches, batch_udf, map_batches
from lakemart.operators.components import component_roots
from lakemart.operators.joins import join_summary, join_lookup, join_salted
from lakemart.operators.skew import find_hot_keys
from lakemart.sources.tables import repartition_small_table
from lakemart.sources.workspace import materialize, drop_materialized, supersede

HOSTS_PER_BLOCK = 1024
EDGES_PER_TASK = 1_000_000
# Verify each document's top candidates first, since one confirmed edge often makes the rest redundant.
FIRST_PARTNERS = 16


def near_duplicate_groups(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the connected component of similar texts, and that document is
    marked ``kept``. Texts are never truncated. Null and empty texts match nothing. Rows that share an id are treated
    as one document with the edges of all its texts. Rows with a null id are kept and have a null component.
    """
    texts = repartition_small_table(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
        )
    )
    bands_udf = batch_udf(docs.sparkSession, similarity.bands, BANDS_TYPE)
    sketches = materialize(
        texts.select("doc_id", bands_udf("text").alias("of")).select("doc_id", "of.*"),
        "sketches",
    )
    representatives, duplicate_edges = _deduplicate_shingle_sets(
        sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    )
    roots = _find_components(texts, representatives, duplicate_edges, similarity)
    with_roots = sketches.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    component_id = F.coalesce("root", "doc_id").alias("component_id")
    return with_roots.select(
        "doc_id", "n_shingles", component_id, F.col("root").isNull().alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep one row per component from :func:`near_duplicate_groups`, plus all rows with a null id.

    If several rows share a retained id, the one with the longest text is kept.
    """
    components = near_duplicate_groups(docs, similarity).where(
        F.col("doc_id").isNotNull()
    )
    by_id = components.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicate_ids = materialize(
        by_id.where(~F.col("kept") | (F.col("n_rows") > 1)).drop("n_rows"), "exceptions"
    )
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    flagged = join_lookup(rows, duplicate_ids, ["doc_id"])
    deduplicated = flagged.where(F.col("kept").isNull()).select("row")
    if not duplicate_ids.where("kept").isEmpty():
        longest_row = F.max_by(
            "row",
            F.struct(F.length("row.text"), F.xxhash64(F.col("row").cast("string"))),
        )
        deduplicated = deduplicated.union(
            flagged.where("kept").groupBy("doc_id").agg(longest_row).drop("doc_id")
        )
    return deduplicated.select("row.*")


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the smallest-id document per distinct shingle set, and ``(node, other)`` edges from its duplicates."""
    id_ranges = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_digests = join_summary(
        sketches.select("doc_id", "digest"),
        id_ranges.where("first < last"),
        ["digest"],
        "inner",
    )
    duplicates = materialize(
        shared_digests.where("doc_id > first").drop("last").distinct(), "copies"
    )
    representatives = join_lookup(sketches, duplicates, ["doc_id", "digest"]).where(
        F.col("first").isNull()
    )
    return representatives, duplicates.select(
        F.col("doc_id").alias("node"), F.col("first").alias("other")
    )


def _find_components(
    texts: DataFrame,
    representatives: DataFrame,
    duplicate_edges: DataFrame,
    similarity: ShingleSimilarity,
) -> DataFrame:
    """Return ``(node, root)`` for the components formed by duplicate edges and similar pairs that share a bucket."""
    doc_buckets = representatives.select("doc_id", F.explode("bands").alias("bucket"))
    shared_buckets = (
        doc_buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    members = materialize(
        join_summary(doc_buckets, shared_buckets, ["bucket"], "inner"), "members"
    )
    pivot_scores = materialize(
        members.groupBy("doc_id").agg(F.sum("size").alias("reach")), "reach"
    )
    signature_udf = batch_udf(texts.sparkSession, similarity.signatures, SIGNATURE_TYPE)
    candidates = join_lookup(
        texts, pivot_scores.select("doc_id"), ["doc_id"], "inner"
    ).distinct()
    candidates = materialize(
        candidates.withColumn("signature", signature_udf("text")), "candidates"
    )

    pivot = F.min_by("doc_id", F.struct(-F.col("reach"), "doc_id")).alias("other")
    pivots = members.join(pivot_scores, "doc_id").groupBy("bucket").agg(pivot)
    pivot_pairs = materialize(
        join_summary(members.drop("size"), pivots, ["bucket"]).where("doc_id != other"),
        "spokes",
    )
    pivot_roots = _roots_by_pivot(pivot_pairs, candidates, similarity)

    unresolved_ids = (
        _filter_mixed_buckets(
            pivot_pairs.withColumn("is_host", F.lit(True)), pivot_roots
        )
        .select("doc_id")
        .distinct()
    )
    unresolved = materialize(
        candidates.drop("signature").join(unresolved_ids, "doc_id", "left_semi"),
        "unsettled",
    )
    rebucketed = materialize(
        _filter_mixed_buckets(
            rare_shingle_buckets(unresolved, similarity), pivot_roots
        ),
        "thinned",
    )
    pending = _cross_component_pairs(rebucketed, candidates, similarity)
    roots = _resolve_roots(
        _verify_pending_pairs(pending, pivot_roots, candidates, similarity).union(
            duplicate_edges
        )
    )
    drop_materialized(
        members,
        pivot_scores,
        candidates,
        pivot_pairs,
        pivot_roots,
        unresolved,
        rebucketed,
    )
    return roots


def _roots_by_pivot(
    pivot_pairs: DataFrame, candidates: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return ``(node, root)`` for the components formed by matching bucket members against their pivots."""
    pairs = materialize(
        pivot_pairs.select(F.col("doc_id").alias("node"), "other").distinct(), "pairs"
    )
    plausible_pairs = _join_pair_endpoints(pairs, candidates, "signature").where(
        similarity.plausible("of_node", "of_other")
    )
    plausible_pairs = supersede(pairs, plausible_pairs.select("node", "other"), "pairs")
    roots = _resolve_roots(_verify_pairs(plausible_pairs, candidates, similarity))
    drop_materialized(plausible_pairs)
    return roots


def _filter_mixed_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components and have an index-side (``is_host``) member.

    The added ``main`` column is the bucket's component with the most index-side members.
    """
    with_components = _with_component(members, roots, "doc_id", "grp")
    component_counts = with_components.groupBy("bucket", "grp").agg(
        F.count_if("is_host").alias("n_hosts")
    )
    bucket_stats = component_counts.groupBy("bucket").agg(
        F.count("*").alias("n_groups"),
        F.max_by("grp", F.struct("n_hosts", "grp")).alias("main"),
        F.ceil(F.max("n_hosts") / HOSTS_PER_BLOCK).alias("main_blocks"),
        F.ceil((F.sum("n_hosts") - F.max("n_hosts")) / HOSTS_PER_BLOCK).alias(
            "side_blocks"
        ),
    )
    return join_summary(
        with_components,
        bucket_stats.where("n_groups > 1 AND main_blocks > 0").drop("n_groups"),
        ["bucket"],
        "inner",
    )


def _cross_component_pairs(
    members: DataFrame, candidates: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the cross-component ``(node, other, estimate)`` pairs that pass the signature filter.

    Each member is paired with the index-side (``is_host``) members of its bucket that are smaller by shingle count,
    then id. The index side is hash-partitioned into blocks. Blocks of the main component have negative ids and are
    probed only by members of other components.
    """
    with_signatures = members.join(candidates.select("doc_id", "signature"), "doc_id")
    index_block = "IF(grp = main, -1 - pmod(xxhash64(doc_id), main_blocks), pmod(xxhash64(doc_id), side_blocks))"
    probe_blocks = "explode(sequence(IF(grp = main, 0, -main_blocks), side_blocks - 1))"
    index_side = with_signatures.where("is_host").selectExpr(
        "bucket", index_block, "doc_id", "grp", "signature"
    )
    probe_side = with_signatures.where("grp != main OR side_blocks > 0").selectExpr(
        "bucket", probe_blocks, "doc_id", "grp", "signature"
    )
    joined = probe_side.toDF("bucket", "block", "node", "node_grp", "of_node").join(
        index_side.toDF("bucket", "block", "other", "other_grp", "of_other"),
        ["bucket", "block"],
    )
    cross_component = joined.where(
        "node_grp != other_grp AND (of_other.n_shingles, other) < (of_node.n_shingles, node)"
    )
    pairs = cross_component.where(similarity.plausible("of_node", "of_other")).groupBy(
        "node", "other"
    )
    return pairs.agg(
        F.max(estimated_similarity("of_node", "of_other")).alias("estimate")
    )


def _verify_pending_pairs(
    pending: DataFrame,
    roots: DataFrame,
    candidates: DataFrame,
    similarity: ShingleSimilarity,
) -> DataFrame:
    """Extend ``roots`` with verified edges until every pending pair has been checked or is already connected."""
    top_k = FIRST_PARTNERS
    while True:
        rank = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("estimate"), "other")
        )
        ranked = materialize(
            pending.select("node", "other", "estimate", (rank <= top_k).alias("due")),
            "pending",
        )
        edges = roots.toDF("node", "other").union(
            _verify_pairs(ranked.where("due"), candidates, similarity)
        )
        deferred = ranked.where("NOT due")
        if deferred.isEmpty():
            return edges
        roots = _resolve_roots(edges)
        with_components = _with_component(
            _with_component(deferred, roots, "node", "node_grp"),
            roots,
            "other",
            "other_grp",
        )
        pending = with_components.where("node_grp != other_grp")
        top_k = top_k * FIRST_PARTNERS


def _join_pair_endpoints(
    pairs: DataFrame, candidates: DataFrame, column: str
) -> DataFrame:
    """Join each endpoint's ``column`` onto materialized pairs as ``of_node`` and ``of_other``, salting hot keys."""
    joined = pairs
    for endpoint in ("node", "other"):
        values = candidates.select(
            F.col("doc_id").alias(endpoint), F.col(column).alias(f"of_{endpoint}")
        )
        joined = join_salted(
            joined, values, [endpoint], find_hot_keys(pairs, [endpoint])
        )
    return joined


def _with_component(
    rows: DataFrame, roots: DataFrame, node_col: str, name: str
) -> DataFrame:
    return rows.join(roots.toDF(node_col, name), node_col, "left").withColumn(
        name, F.coalesce(name, node_col)
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    is_similar_udf = batch_udf(pairs.sparkSession, similarity.confirm, "boolean")
    pair_texts = _join_pair_endpoints(pairs.select("node", "other"), candidates, "text")
    return pair_texts.where(is_similar_udf("of_node", "of_other")).select(
        "node", "other"
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Return connected components as ``(node, root)`` rows.

    Each task first contracts a bounded partition of the edges locally, which avoids most distributed iterations.
    """
    materialized = materialize(edges, "links")
    partitioned = materialized.repartition(
        math.ceil(materialized.count() / EDGES_PER_TASK) or 1
    )
    roots = component_roots(
        map_batches(partitioned, _contract_edges, "node bigint, other bigint")
    )
    drop_materialized(materialized)
    return roots


def _contract_edges(batches: Batches) -> Batches:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, edge_index = np.unique(np.hstack(endpoints).ravel(), return_inverse=True)
    edge_index = edge_index.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[edge_index[0]] != parent[edge_index[1]]).any():
        np.minimum.at(
            parent, parent[edge_index].max(axis=0), parent[edge_index].min(axis=0)
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "other": nodes[parent]})
