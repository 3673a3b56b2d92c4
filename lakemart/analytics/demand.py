"""Counts of valid postings by country, title, work type and month."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.periods import month_index, month_start
from lakemart.operators.joins import join_summary
from lakemart.operators.ranking import with_total
from lakemart.plans.rules import WORK_TYPES, valid_postings
from lakemart.sources.tables import load

CUBE_DIMENSIONS = ("join_country", "job_title", "work_type")


def cube(postings: DataFrame) -> DataFrame:
    """Build a cube of row and exact distinct posting counts by country, title and work type; null marks a subtotal.

    Most postings fall in a single cell, so their counts are additive. Only ids that span multiple cells are
    expanded across the eight grouping sets for a distinct count.
    """
    posting_cells = (
        valid_postings(postings)
        .groupBy("job_id", *CUBE_DIMENSIONS)
        .agg(F.count("*").alias("n_rows"))
    )
    multi_cell_flags = posting_cells.groupBy("job_id").agg(
        (F.sum("n_rows") > F.max("n_rows")).alias("has_moved")
    )
    flagged = join_summary(
        posting_cells, multi_cell_flags.where("has_moved"), ["job_id"]
    )
    cells = flagged.groupBy(
        *CUBE_DIMENSIONS, F.when(F.col("has_moved"), F.col("job_id")).alias("moved_id")
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_if(F.col("has_moved").isNull()).alias("n_settled"),
    )
    return cells.cube(*CUBE_DIMENSIONS).agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_settled") + F.count_distinct("moved_id")).alias("n_postings"),
    )


def work_type_mix(postings: DataFrame) -> DataFrame:
    """Pivot each country's posting counts by work type. Ties for ``leading_type`` are broken alphabetically."""
    columns = {
        work_type: work_type.lower().replace("-", "_") for work_type in WORK_TYPES
    }
    count_exprs = (
        F.count_if(F.col("work_type") == work_type).alias(name)
        for work_type, name in columns.items()
    )
    country_counts = valid_postings(postings).groupBy("join_country").agg(*count_exprs)
    max_count = F.greatest(*columns.values())
    top_types = (
        F.when(F.col(name) == max_count, work_type)
        for work_type, name in sorted(columns.items())
    )
    return country_counts.withColumns(
        {
            "n_postings": reduce(operator.add, map(F.col, columns.values())),
            "leading_type": F.coalesce(*top_types),
        }
    )


def monthly_trend(postings: DataFrame) -> DataFrame:
    """Count postings by title and month, with the prior month's count, three-month moving average and YoY growth.

    Months without postings count as 0. Each title's window partition holds one row per month.
    """
    by_month = valid_postings(postings).groupBy(
        "job_title", month_index("job_posting_date").alias("month")
    )
    title_window = Window.partitionBy("job_title").orderBy("month")

    def sum_postings_between(start: int, end: int) -> Column:
        return F.coalesce(
            F.sum("n_postings").over(title_window.rangeBetween(start, end)), F.lit(0)
        )

    prior_year_count = sum_postings_between(-12, -12)
    return by_month.agg(F.count("*").alias("n_postings")).select(
        "job_title",
        month_start(F.col("month")).alias("month_start"),
        "n_postings",
        sum_postings_between(-1, -1).alias("prev_month"),
        (sum_postings_between(-2, 0) / 3).alias("avg_3_months"),
        F.try_divide(F.col("n_postings") - prior_year_count, prior_year_count).alias(
            "yoy_growth"
        ),
    )


def title_location_quotients(postings: DataFrame) -> DataFrame:
    """Compute location quotients: each title's share of a country's postings divided by its global share."""
    counts = (
        valid_postings(postings)
        .groupBy("join_country", "job_title")
        .agg(F.count("*").alias("n_postings"))
    )
    title_totals = counts.groupBy("job_title").agg(F.sum("n_postings").alias("n_title"))
    world_totals = with_total(title_totals, [], "n_title", "n_world")
    totals = join_summary(
        with_total(counts, ["join_country"], "n_postings", "n_country"),
        world_totals,
        ["job_title"],
    )
    country_share = F.col("n_postings") / F.col("n_country")
    world_share = F.col("n_title") / F.col("n_world")
    return totals.select(
        *counts.columns,
        country_share.alias("country_share"),
        world_share.alias("world_share"),
        (country_share / world_share).alias("quotient"),
    )


def demand_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return demand by country, title and work type with all subtotals, for drill-down dashboards."""
    return cube(load(spark, sf_dir, "job_postings"))


def work_type_mix_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a crosstab of work types by country, with each country's most common type."""
    return work_type_mix(load(spark, sf_dir, "job_postings"))


def monthly_demand_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly demand per title, with a moving average and year-over-year growth."""
    return monthly_trend(load(spark, sf_dir, "job_postings"))


def title_specialisation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each country's demand for each title relative to global demand."""
    return title_location_quotients(load(spark, sf_dir, "job_postings"))
