"""Level-wise frequent itemset mining.

An itemset can be frequent only if its prefix is frequent (Agrawal and Srikant, "Fast Algorithms for Mining
Association Rules", VLDB 1994). Baskets are pruned to their frequent items once. Each pass then materializes only the
basket suffixes that follow each frequent itemset, and merges the resulting duplicate rows. MLlib's FP-growth
would collect all baskets containing an item into a single task's FP-tree.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakemart.sources.workspace import materialize, drop_materialized, supersede


def find_frequent_itemsets(
    rows: DataFrame, min_count: int, min_support: float
) -> DataFrame:
    """Find itemsets present in at least ``min_count`` baskets and a ``min_support`` fraction of non-empty baskets.

    Each input row holds a basket in ``items``, an array without duplicates. The result has each itemset's sorted
    ``items``, its ``n_rows`` and its ``support``.
    """
    basket_counts = rows.groupBy(F.sort_array("items").alias("basket")).agg(
        F.count("*").alias("n_rows")
    )
    baskets = materialize(
        basket_counts.withColumn("basket_no", F.monotonically_increasing_id()),
        "baskets",
    )
    n_baskets = baskets.where(F.size("basket") > 0).agg(F.sum("n_rows")).first()[0] or 1
    support = F.col("n_rows") / n_baskets
    is_frequent = (F.col("n_rows") >= min_count) & (support >= min_support)

    singletons = baskets.select(
        "basket_no", "n_rows", F.explode("basket").alias("item")
    )
    singletons = singletons.withColumn("items", F.array("item"))
    frequent_df, n_itemsets = _filter_frequent(singletons, is_frequent)
    pruned_df = singletons.join(frequent_df, "items", "left_semi").groupBy(
        "basket_no", "n_rows"
    )
    pruned_df = pruned_df.agg(
        F.array().alias("items"), F.sort_array(F.collect_list("item")).alias("rest")
    )
    levels = [frequent_df]
    prefixes = baskets
    candidates = _extend_itemsets(pruned_df)
    # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
    while n_itemsets > len(levels):
        # The frequent itemsets are materialized, so the planner broadcasts them only when they are small.
        extendable_df = candidates.where(F.size("rest") > 0).join(
            frequent_df, "items", "left_semi"
        )
        prefixes = supersede(
            prefixes,
            extendable_df.groupBy("items", "rest").agg(F.sum("n_rows").alias("n_rows")),
            "stems",
        )
        candidates = _extend_itemsets(prefixes)
        frequent_df, n_itemsets = _filter_frequent(candidates, is_frequent)
        levels.append(frequent_df)
    drop_materialized(prefixes)
    return reduce(DataFrame.union, levels).select(
        "items", "n_rows", support.alias("support")
    )


def _filter_frequent(
    candidates: DataFrame, is_frequent: Column
) -> tuple[DataFrame, int]:
    totals = candidates.groupBy("items").agg(F.sum("n_rows").alias("n_rows"))
    observation = Observation()
    frequent_df = materialize(
        totals.where(is_frequent).observe(observation, F.count("*").alias("n_sets")),
        "item_sets",
    )
    return frequent_df, observation.get["n_sets"]


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend ``items`` with each item of the basket suffix ``rest``, keeping the later items as the new suffix."""
    return prefixes.select("*", F.posexplode("rest").alias("place", "item")).select(
        F.concat("items", F.array("item")).alias("items"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        "n_rows",
    )
