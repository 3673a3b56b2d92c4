"""Detect hot keys, which are too large for a single task. This affects only partitioning, never results."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_SETTING = "spark.lakemart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
# Expected number of sampled rows for a key exactly at the hot-key threshold.
HOT_KEY_SAMPLE_ROWS = 20
# Use several splits per shuffle partition so that hashing distributes them evenly.
SPLITS_PER_PARTITION = 4


class HotKeys(NamedTuple):
    """The hot keys of a table and how to partition their rows."""

    # Predicate matching rows with hot keys; references only the key columns.
    condition: Column
    # Number of splits to divide those rows into.
    n_pieces: int
    # Number of tasks those rows are large enough to fill.
    n_tasks: int


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Estimate the hot keys from a sample of the key columns. Return None if there are none.

    A key is hot if it has at least ``HOT_KEY_SETTING`` rows and would exceed one split of a shuffle partition. The
    number of hot keys is therefore bounded in terms of the partition count, regardless of table size.
    """
    conf = df.sparkSession.conf
    row_threshold = int(conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    n_splits = SPLITS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    sample_threshold = min(HOT_KEY_SAMPLE_ROWS, row_threshold)
    key_hash = F.xxhash64(*keys)
    # The rollup adds the total sample size as a row with a null hash.
    key_counts = (
        df.sample(sample_threshold / row_threshold, seed=0)
        .select(key_hash.alias("key_hash"))
        .rollup("key_hash")
        .count()
    )
    top_counts = dict(
        key_counts.where(F.col("count") >= sample_threshold)
        .orderBy(F.desc("count"))
        .take(n_splits + 1)
    )
    n_sampled = top_counts.pop(None, 0)
    hot_counts = {
        key: count for key, count in top_counts.items() if count * n_splits >= n_sampled
    }
    if not hot_counts:
        return None
    return HotKeys(
        key_hash.isin(list(hot_counts)),
        n_splits,
        math.ceil(sum(hot_counts.values()) / sample_threshold),
    )
