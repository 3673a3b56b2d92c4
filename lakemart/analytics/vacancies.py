"""Deduplicated vacancy counts. Duplicate rows, repeat captures, reposts and typos inflate or split the raw counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.analytics.leaders import DEFAULT_MAX_RANK
from lakemart.functions.text import lower_key, not_blank, upper_key
from lakemart.history.captures import find_reposts
from lakemart.operators.joins import join_lookup
from lakemart.operators.ranking import greatest_per_key, top_ranks
from lakemart.plans.aggregates import RANK
from lakemart.plans.rules import valid_postings
from lakemart.quality.spelling import map_spellings
from lakemart.sources.tables import load
from lakemart.sources.workspace import materialize

# Number of days a vacancy stays open after each capture, including the capture date.
OPEN_DAYS = 30


def top_titles_by_vacancies(
    postings: DataFrame, max_rank: int = DEFAULT_MAX_RANK
) -> DataFrame:
    """Return each country's top titles by distinct vacancy count, along with their posting counts.

    Only the latest capture of each posting is counted, and only if it is valid. Titles are normalised to their most
    frequent spelling variant. A posting and its reposts count as one vacancy.
    """
    latest = valid_postings(greatest_per_key(postings, ["job_id"], ["collected_at"]))
    resolved = latest.join(find_reposts(postings), "job_id", "left").select(
        "join_country",
        lower_key("job_title").alias("title"),
        F.coalesce("original_id", "job_id").alias("vacancy_id"),
    )
    spelling_map = materialize(
        map_spellings(postings).select("title", "canonical_title"), "spelling_map"
    )
    by_title = join_lookup(resolved, spelling_map, ["title"]).groupBy(
        "join_country", F.col("canonical_title").alias("title")
    )
    counts = by_title.agg(
        F.count("*").alias("n_postings"),
        F.count_distinct("vacancy_id").alias("n_vacancies"),
    )
    return top_ranks(
        materialize(counts, "vacancies"),
        ["join_country"],
        "n_vacancies",
        max_rank,
        RANK,
    )


def vacancy_stock(postings: DataFrame, open_days: int = OPEN_DAYS) -> DataFrame:
    """Count open, newly opened and newly closed vacancies by country and day, omitting days with none.

    Vacancies are keyed by country, employer, title and town. The stock is a running sum of open and close events,
    avoiding a row per vacancy per day. Both windows run over distinct dates, so the date range bounds partition size.
    """
    key_columns = {
        "join_country": "country",
        "employer": "company",
        "title": "job_title",
        "town": "location",
    }
    key_exprs = (
        F.when(not_blank(source), upper_key(source)).alias(name)
        for name, source in key_columns.items()
    )
    captures = (
        postings.select(*key_exprs, F.col("collected_at").cast("date").alias("seen"))
        .dropna()
        .distinct()
    )
    seen_date = F.col("seen")
    vacancy_window = Window.partitionBy(*key_columns).orderBy("seen")
    is_continuation = (
        F.datediff(seen_date, F.lag(seen_date).over(vacancy_window)) <= open_days
    )
    is_renewed = (
        F.datediff(F.lead(seen_date).over(vacancy_window), seen_date) <= open_days
    )
    event_dates = F.array(
        F.when(is_continuation, None).otherwise(seen_date),
        F.when(is_renewed, None).otherwise(seen_date + open_days),
    )
    events = captures.withColumn("ends", event_dates).select(
        "join_country", F.posexplode("ends").alias("closes", "day")
    )
    changes = events.dropna().groupBy("join_country", "day")
    changes = changes.agg(
        F.sum(1 - F.col("closes")).alias("n_opened"), F.sum("closes").alias("n_closed")
    )

    day = F.col("day")
    country_window = Window.partitionBy("join_country").orderBy("day")
    stock = changes.withColumn(
        "n_open", F.sum(F.col("n_opened") - F.col("n_closed")).over(country_window)
    )
    intervals = stock.withColumn(
        "until",
        F.when(F.col("n_open") > 0, F.lead(day).over(country_window) - 1).otherwise(
            day
        ),
    )
    daily_stock = intervals.withColumn(
        "stock_date", F.explode(F.sequence(day, "until"))
    )
    flows = (
        F.when(F.col("stock_date") == day, F.col(name)).otherwise(0).alias(name)
        for name in changes.columns[2:]
    )
    return daily_stock.select("join_country", "stock_date", "n_open", *flows)


def open_vacancies_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily open vacancy counts per country, with openings and closings."""
    return vacancy_stock(load(spark, sf_dir, "job_postings"))


def top_vacancies_per_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five titles per country by distinct vacancy count."""
    return top_titles_by_vacancies(load(spark, sf_dir, "job_postings"))
