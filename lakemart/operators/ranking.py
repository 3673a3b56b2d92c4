"""Ranking, totals and top-k selection over pre-aggregated counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.operators.joins import join_summary


def rank_within(
    counts_df: DataFrame, partition_by: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Rank all groups in each partition by descending count. Ties share a rank and leave gaps.

    A rank depends only on how many groups have each larger count, so the window runs over that histogram and no
    task has to hold all of a partition's groups. Counts that sum to N have fewer than sqrt(2N) + 1 distinct values.
    """
    histogram = counts_df.groupBy(*partition_by, count_col).agg(
        F.count("*").alias("n_tied")
    )
    cumulative_count = F.sum("n_tied").over(
        Window.partitionBy(*partition_by).orderBy(F.desc(count_col))
    )
    ranks = histogram.select(
        *partition_by,
        count_col,
        (cumulative_count - F.col("n_tied") + 1).cast("int").alias(output_col)
    )
    return join_summary(counts_df, ranks, [*partition_by, count_col])


def top_ranks(
    counts_df: DataFrame,
    partition_by: Sequence[str],
    count_col: str,
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the groups that :func:`rank_within` would rank ``k`` or better, including ties.

    Finds the ``k`` largest counts per partition, then joins back to the groups with those counts. Filtering on a
    window rank would instead let every task emit all its ties, shuffling a partition's long tail into one task.
    The input is read twice, which is cheap if it is materialized or comes directly from a count aggregation.
    """
    top_counts = top_rows(
        counts_df.select(*partition_by, count_col), partition_by, [F.desc(count_col)], k
    )
    ranks = top_counts.groupBy(*partition_by, count_col).agg(
        F.min("row_no").alias(output_col)
    )
    return join_summary(counts_df, ranks, [*partition_by, count_col], "inner")


def top_rows(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per partition under a total ordering, numbered in ``row_no``.

    Spark plans the filter as a partial ``WindowGroupLimit``: each task emits at most ``k`` rows per partition,
    so a skewed partition is never collected in one task.
    """
    row_no = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("row_no", row_no).where(F.col("row_no") <= k)


def first_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows under a total ordering, with ``row_no`` prepended. Only those rows go to one task."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def with_total(
    counts_df: DataFrame, partition_by: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``count_col`` per partition, or the grand total if ``partition_by`` is empty."""
    if not partition_by:
        return counts_df.withColumn(
            output_col, counts_df.agg(F.sum(count_col)).scalar()
        )
    return join_summary(
        counts_df,
        counts_df.groupBy(*partition_by).agg(F.sum(count_col).alias(output_col)),
        partition_by,
    )


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in sort order. Each task selects its local maximum before the shuffle."""
    return top_rows(df, keys, [F.desc(name) for name in order_by], 1).drop("row_no")


def least_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in sort order. Each task selects its local minimum before the shuffle."""
    return top_rows(df, keys, order_by, 1).drop("row_no")
