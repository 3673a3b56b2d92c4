"""Quarterly comparison of postings and jobseekers. Both sides are aggregated by country and quarter before the join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.periods import quarter_index, quarter_label
from lakemart.functions.ratios import smoothed_ratio
from lakemart.plans.rules import all_ages_figures, valid_postings
from lakemart.sources.tables import load

LAGS = (0, 1, 2)
MIN_PAIRS = 3
_COUNTRY_QUARTER = ["join_country", "date_periode"]


def market_tension(postings: DataFrame, series: DataFrame) -> DataFrame:
    """Compute the smoothed ratio of postings to jobseekers, joining the two on country and quarter."""
    demand = (
        _quarterly_demand(postings)
        .withColumn("date_periode", quarter_label(F.col("quarter")))
        .drop("quarter")
    )
    joined = demand.join(_quarterly_jobseekers(series), _COUNTRY_QUARTER, "left")
    return joined.withColumn(
        "tension", smoothed_ratio(F.col("n_postings"), F.col("jobseekers"))
    )


def lagged_correlation(
    postings: DataFrame, series: DataFrame, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Compute Pearson's r per country for postings and jobseekers ``lags`` quarters later; null if either is constant."""
    lagged = _quarterly_demand(postings).withColumn(
        "lag_quarters", F.explode(F.lit(list(lags)))
    )
    shifted = lagged.withColumn(
        "date_periode", quarter_label(F.col("quarter") + F.col("lag_quarters"))
    )
    pairs = shifted.join(_quarterly_jobseekers(series), _COUNTRY_QUARTER)
    x, y = F.col("n_postings"), F.col("jobseekers")
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    correlations = pairs.groupBy("join_country", "lag_quarters").agg(
        F.count("*").alias("n_pairs"), F.when(both_vary, pearson).alias("correlation")
    )
    return correlations.where(F.col("n_pairs") >= MIN_PAIRS)


def _quarterly_demand(postings: DataFrame) -> DataFrame:
    by_quarter = valid_postings(postings).groupBy(
        "join_country", quarter_index("job_posting_date").alias("quarter")
    )
    return by_quarter.agg(F.count("*").alias("n_postings"))


def _quarterly_jobseekers(series: DataFrame) -> DataFrame:
    return (
        all_ages_figures(series)
        .groupBy(*_COUNTRY_QUARTER)
        .agg(F.avg("nb_demandeurs").alias("jobseekers"))
    )


def quarterly_market_tension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return postings per jobseeker by country and quarter."""
    return market_tension(
        load(spark, sf_dir, "job_postings"), load(spark, sf_dir, "jobseeker_series")
    )


def demand_jobseeker_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate each country's quarterly postings with its jobseeker counts zero, one and two quarters later."""
    return lagged_correlation(
        load(spark, sf_dir, "job_postings"), load(spark, sf_dir, "jobseeker_series")
    )
