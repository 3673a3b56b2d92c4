"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. Each iteration roughly halves the length
of a path, the number of edges never grows, and a node's neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.joins import join_summary
from lakemart.sources.workspace import materialize, supersede


def link_by_shared_value(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build ``(node, other)`` edges from each node to the minimum node sharing its value, avoiding all-pairs edges."""
    min_nodes = df.groupBy(value_col).agg(F.min(node_col).alias("other"))
    return join_summary(df, min_nodes, [value_col]).select(
        F.col(node_col).alias("node"), "other"
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the minimum node of its component."""
    oriented_edges = edges.where(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("parent"),
    )
    parent_edges = materialize(oriented_edges.distinct(), "links")
    while not _is_star_forest(parent_edges):
        parent_edges = supersede(
            parent_edges, _small_star(_large_star(parent_edges)), "links"
        )
    return parent_edges.withColumnRenamed("parent", "root")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    joined_df = join_summary(
        edges, _min_parents(edges).withColumnRenamed("node", "parent"), ["parent"]
    )
    return joined_df.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and attach its other parents to that parent."""
    joined_df = join_summary(edges, _min_parents(edges), ["node"])
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined_df.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n_links")
    )
    return degrees.where((F.col("is_child") == 1) & (F.col("n_links") > 1)).isEmpty()
