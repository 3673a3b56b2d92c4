"""Event-time aggregations of postings: sliding windows and sessionized hiring campaigns.

No watermark is set, because rows can arrive arbitrarily late. State still stays small, with at most one row per key
and time bucket.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lakemart.functions.periods import to_interval
from lakemart.functions.text import not_blank, upper_key
from lakemart.sources.versions import RESTATE_EVERY, ChangeLog
from lakemart.sources.workspace import new_temp_path
from lakemart.streaming.runner import checkpointed_writer, read_stream, run

# Four-week windows that slide weekly. The epoch (1970-01-01) is a Thursday, so a four-day offset aligns them to Monday.
ROLLING_WINDOW = {
    "windowDuration": "28 days",
    "slideDuration": "7 days",
    "startTime": "4 days",
}
# An inactivity gap longer than this ends a campaign.
CAMPAIGN_GAP = timedelta(days=14)


def count_rolling_demand(
    postings: DataFrame, root: str, restate_every: int = RESTATE_EVERY
) -> list[DataStreamWriter]:
    """Count postings per country and four-week window, appending each batch's updated counts to the change log."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        _get_rolling_demand_log(batch_df.sparkSession, root, restate_every).append(
            batch_df, batch_id, _get_latest_counts
        )

    window = F.window("collected_at", **ROLLING_WINDOW)
    grouped = postings.where(not_blank("country")).groupBy(
        upper_key("country").alias("join_country"), window
    )
    counts = grouped.agg(F.count("*").alias("n_rows"))
    demand_df = counts.select(
        "join_country",
        F.col("window.start").cast("date").alias("window_start"),
        "n_rows",
    )
    return [
        checkpointed_writer(demand_df, root, "rolling_demand")
        .outputMode("update")
        .foreachBatch(append_batch)
    ]


def read_rolling_demand(
    spark: SparkSession, root: str, restate_every: int = RESTATE_EVERY
) -> DataFrame:
    """Read the current posting count for each country and window."""
    return _get_rolling_demand_log(spark, root, restate_every).merged(
        _get_latest_counts
    )


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest count per country and window. Counts only increase, so the maximum is the latest."""
    return counts.groupBy("join_country", "window_start").agg(
        F.max("n_rows").alias("n_rows")
    )


def track_campaigns(
    postings: DataFrame, root: str, restate_every: int = RESTATE_EVERY
) -> list[DataStreamWriter]:
    """Sessionize each batch's postings into campaigns and append them to a periodically compacted change log.

    Unlike a session window, this aggregates before the shuffle, which avoids skew from large employers.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        _get_campaign_log(batch_df.sparkSession, root, restate_every).append(
            _aggregate_activity_spans(batch_df), batch_id, _merge_spans
        )

    events = postings.where(not_blank("company")).select(
        upper_key("company").alias("employer"), "collected_at"
    )
    return [checkpointed_writer(events, root, "campaigns").foreachBatch(append_batch)]


def read_campaigns(
    spark: SparkSession, root: str, restate_every: int = RESTATE_EVERY
) -> DataFrame:
    """Read each employer's campaigns, including open ones. Late data may merge two campaigns into one."""
    return _get_campaign_log(spark, root, restate_every).merged(_merge_spans)


def _aggregate_activity_spans(events: DataFrame) -> DataFrame:
    """Aggregate events into one span per employer and time bucket. A bucket is too short to hold two campaigns."""
    time_bucket = F.floor(
        F.unix_date(F.col("collected_at").cast("date")) / CAMPAIGN_GAP.days
    ).alias("stretch")
    spans = events.groupBy("employer", time_bucket).agg(
        F.min("collected_at").alias("first_at"),
        F.max("collected_at").alias("last_at"),
        F.count("*").alias("n_rows"),
    )
    return spans.drop("stretch")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each employer's spans that overlap or are at most ``CAMPAIGN_GAP`` apart."""
    employer_window = Window.partitionBy("employer").orderBy("first_at")
    previous_end = F.max("last_at").over(
        employer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn(
        "follows_silence", F.col("first_at") > previous_end + to_interval(CAMPAIGN_GAP)
    )
    sessionized_df = flagged_df.withColumn(
        "campaign", F.count_if("follows_silence").over(employer_window)
    )
    campaigns = sessionized_df.groupBy("employer", "campaign").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_rows").alias("n_rows"),
    )
    return campaigns.drop("campaign")


def _get_rolling_demand_log(
    spark: SparkSession, root: str, restate_every: int
) -> ChangeLog:
    schema = "join_country string, window_start date, n_rows bigint"
    return ChangeLog(spark, f"{root}/rolling_demand", schema, restate_every)


def _get_campaign_log(spark: SparkSession, root: str, restate_every: int) -> ChangeLog:
    schema = (
        "employer string, first_at timestamp_ntz, last_at timestamp_ntz, n_rows bigint"
    )
    return ChangeLog(spark, f"{root}/campaigns", schema, restate_every)


def stream_rolling_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count streamed postings by country over four-week sliding windows that start every Monday."""
    root = new_temp_path(spark, "stream")
    run(spark, count_rolling_demand(read_stream(spark, sf_dir, "job_postings"), root))
    return read_rolling_demand(spark, root)


def stream_hiring_campaigns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each employer's streamed postings into campaigns separated by more than 14 days of inactivity."""
    root = new_temp_path(spark, "stream")
    run(spark, track_campaigns(read_stream(spark, sf_dir, "job_postings"), root))
    return read_campaigns(spark, root)
