"""As-of join: match each event to the best fact known for its key at the event time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.operators.joins import broadcast_limit, row_bytes
from lakemart.operators.ordered import order_within_keys, running_max
from lakemart.sources.workspace import materialize

# Up to this many facts per key, checking each event against every interval is cheaper than sorting the events.
MAX_RANGE_JOIN_INTERVALS = 1_000


def join_as_of(
    events: DataFrame, facts: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Add to each event the maximum ``value_col`` among facts with the same key at or before the event time.

    Use a struct value to control how facts are ranked. The value is null for unmatched events. If the facts are
    measured to be small enough, they are broadcast as validity intervals and the events are not shuffled. Otherwise
    facts and events are unioned and scanned in time order.
    """
    deduped_facts = (
        facts.dropna(subset=[key_col, time_col, value_col])
        .groupBy(key_col, time_col)
        .agg(F.max(value_col).alias(value_col))
    )
    if _can_use_range_join(deduped_facts, key_col):
        return _broadcast_range_join(
            events, deduped_facts, key_col, time_col, value_col
        )
    combined_df = events.withColumn("_is_event", F.lit(True)).unionByName(
        deduped_facts.withColumnRenamed(value_col, "_fact").withColumn(
            "_is_event", F.lit(False)
        ),
        allowMissingColumns=True,
    )
    timelines = order_within_keys(
        materialize(combined_df, "timelines"), [key_col], [time_col, "_is_event"]
    )
    return (
        timelines.scan(**{value_col: running_max(F.col("_fact"))})
        .rows()
        .where("_is_event")
        .drop("_is_event", "_fact")
    )


def _can_use_range_join(facts: DataFrame, key_col: str) -> bool:
    key_stats = facts.groupBy(key_col).agg(
        F.count("*").alias("n_facts"), F.sum(row_bytes(facts)).alias("n_bytes")
    )
    max_facts, n_bytes = key_stats.agg(F.max("n_facts"), F.sum("n_bytes")).first()
    return (max_facts or 0) <= MAX_RANGE_JOIN_INTERVALS and (
        n_bytes or 0
    ) <= broadcast_limit(facts.sparkSession)


def _broadcast_range_join(
    events: DataFrame, facts: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    window = Window.partitionBy(key_col).orderBy(time_col)
    previous_max = F.max(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_maxima = facts.withColumn(
        "_improves", previous_max.isNull() | (F.col(value_col) > previous_max)
    ).where("_improves")
    intervals = new_maxima.select(
        F.col(key_col).alias("_key"),
        F.col(time_col).alias("_from"),
        F.lead(time_col).over(window).alias("_to"),
        value_col,
    )
    in_interval = (F.col("_from") <= F.col(time_col)) & (
        F.col("_to").isNull() | (F.col(time_col) < F.col("_to"))
    )
    joined_df = events.join(
        F.broadcast(intervals), (F.col(key_col) == F.col("_key")) & in_interval, "left"
    )
    return joined_df.drop("_key", "_from", "_to")
