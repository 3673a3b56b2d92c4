"""Equi-joins that handle hot keys on the left side."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.skew import HotKeys, find_hot_keys

BROADCAST_SETTING = "spark.lakemart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
BYTES_PER_VALUE = 16


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, as measured by :func:`row_bytes`."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, erring on the high side."""
    lengths = (
        F.coalesce(F.octet_length(df[name].cast("string")), F.lit(0)).cast("long")
        for name in df.columns
    )
    return reduce(operator.add, lengths) + BYTES_PER_VALUE * len(df.columns)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame fits within :func:`broadcast_limit`. Runs a Spark job to measure it."""
    return (df.agg(F.sum(row_bytes(df))).first()[0] or 0) <= broadcast_limit(
        df.sparkSession
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left- or inner-join a large table to a lookup table that may have multiple rows per key.

    The lookup is measured first. If it is small, it is broadcast to avoid shuffling the facts. Otherwise fact rows
    with hot keys are salted, and only the lookup rows for those keys are replicated.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(join_keys), how)
    return join_salted(facts, lookup, join_keys, find_hot_keys(facts, join_keys), how)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    hot_keys: HotKeys | None,
    how: str = "inner",
) -> DataFrame:
    """Left- or inner-join, salting ``hot_keys`` to spread their fact rows across tasks.

    The caller supplies the hot keys, so it can detect them on narrow, materialized data if the facts are expensive.
    """
    if hot_keys is None:
        return facts.join(lookup, list(join_keys), how)
    n_salts = F.when(hot_keys.condition, hot_keys.n_pieces).otherwise(1)
    # The input partition ID spreads even exact duplicates and, unlike a random salt, is stable across task retries.
    salted_facts = facts.withColumn("_salt", F.pmod(F.spark_partition_id(), n_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def join_summary(
    df: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a summary that has one row per key, using null-safe key equality.

    Adaptive query execution broadcasts the summary if it is small and otherwise splits skewed partitions of ``df``.
    Splitting requires both sides to come directly from a shuffle, which a freshly computed aggregate does not;
    joining on a struct of the keys forces that shuffle.
    """
    key_struct = F.struct(*join_keys)
    value_cols = [name for name in summary.columns if name not in join_keys]
    keyed_summary = summary.select(key_struct.alias("_key"), *value_cols)
    return (
        df.withColumn("_key", key_struct).join(keyed_summary, "_key", how).drop("_key")
    )
