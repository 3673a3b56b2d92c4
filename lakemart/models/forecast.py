"""Top-down forecasting of monthly postings: each country gets its recent share of a global forecast.

Most countries have too few postings to estimate seasonality or trend, so both are fitted on the monthly totals.
No month is dropped, but outliers that the fit does not explain, such as spikes or outages, are downweighted.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.periods import month_index, month_start
from lakemart.functions.text import not_blank, upper_key
from lakemart.models.features import DEFAULT_CUTOFF
from lakemart.sources.tables import load
from lakemart.sources.workspace import materialize

HORIZON_MONTHS = 6
# A month with a log residual of this size keeps a quarter of its weight.
RESIDUAL_SCALE = 0.4
IRLS_ITERATIONS = 30
# Monthly decay factor for the weights used to fit seasonality and trend.
FIT_DECAY = 0.98
# Monthly decay factor for the weights used to estimate the current level of the total.
LEVEL_DECAY = 0.75
TREND_DAMPING = 0.8
RIDGE = 0.05
# Assumed monthly drift in a country's share. Sampling noise masks the drift of a small country, so it is smoothed
# over a longer period: the forgetting rate is SHARE_DRIFT * sqrt(monthly postings), clamped to SHARE_FORGETTING.
SHARE_DRIFT = 0.07
SHARE_FORGETTING = (0.05, 0.5)


def forecast_totals(
    totals: dict[int, int], future: range
) -> tuple[dict[int, float], dict[int, float]]:
    """Forecast monthly totals, keyed by month index, using a log-linear trend and month-of-year seasonality.

    Also returns each observed month's robustness weight, from 0 to 1.
    """
    months = np.array(list(totals))
    counts = np.array(list(totals.values()), dtype=float)
    last = months.max()
    # Trend cannot be separated from seasonality without more than a year of data.
    has_trend = float(len(months) > 12)

    def design_matrix(index: np.ndarray, trend: float) -> np.ndarray:
        return np.column_stack(
            [
                np.ones(len(index)),
                has_trend * trend * (index - last) / 12,
                np.eye(12)[index % 12],
            ]
        )

    features = design_matrix(months, 1)
    weights = np.ones(len(months))
    penalty = np.diag([0.0] + [RIDGE] * (features.shape[1] - 1))
    # Anneal the residual scale so that seasonality is fitted before any month is downweighted as an outlier.
    for scale in np.geomspace(10 * RESIDUAL_SCALE, RESIDUAL_SCALE, IRLS_ITERATIONS):
        weighted = features.T * weights * FIT_DECAY ** (last - months)
        coefs = np.linalg.solve(
            weighted @ features + penalty, weighted @ np.log(counts)
        )
        weights = (1 + ((np.log(counts) - features @ coefs) / scale) ** 2) ** -2
    # Months between the last observation and the forecast start count as zero.
    gap = np.arange(last + 1, future[0])
    recency = weights * LEVEL_DECAY ** (future[0] - months)
    baseline = recency @ np.exp(features @ coefs) + LEVEL_DECAY ** (
        future[0] - gap
    ) @ np.exp(design_matrix(gap, 0) @ coefs)
    forecast = (
        recency
        @ counts
        / baseline
        * np.exp(
            design_matrix(np.array(future), 0 if len(gap) else TREND_DAMPING) @ coefs
        )
    )
    return dict(zip(future, forecast.tolist())), dict(zip(totals, weights.tolist()))


def forecast_demand(
    postings: DataFrame, cutoff: date = DEFAULT_CUTOFF, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return forecast and actual monthly counts from the cutoff month onward, for each country with earlier rows."""
    with_country = postings.where(not_blank("country"))
    month = month_index(F.col("collected_at").cast("date")).alias("month")
    monthly = materialize(
        with_country.groupBy(upper_key("country").alias("join_country"), month).count(),
        "monthly",
    )
    cutoff_month = cutoff.year * 12 + cutoff.month - 1
    history = monthly.where(F.col("month") < cutoff_month)
    future = range(cutoff_month, cutoff_month + horizon)
    totals = dict(sorted(history.groupBy("month").agg(F.sum("count")).collect()))
    predicted_totals, weights = forecast_totals(totals, future) if totals else ({}, {})
    shares = _recent_shares(history, totals, weights, cutoff_month)
    forecasts = shares.select(
        "*", F.explode(_to_month_map(predicted_totals)).alias("month", "total")
    )
    return forecasts.join(monthly, ["join_country", "month"], "left").select(
        "join_country",
        month_start(F.col("month")).alias("month_start"),
        F.coalesce("count", F.lit(0)).alias("n_actual"),
        F.round(F.col("share") * F.col("total"), 3).alias("n_forecast"),
    )


def _recent_shares(
    history: DataFrame,
    totals: dict[int, int],
    weights: dict[int, float],
    cutoff_month: int,
) -> DataFrame:
    """Compute each country's share of the totals, downweighting older and outlier months."""
    n_rows = F.col("count") * _to_month_map(weights)[F.col("month")]
    monthly_mean = F.sum(n_rows).over(Window.partitionBy("join_country")) / max(
        len(totals), 1
    )
    min_rate, max_rate = map(F.lit, SHARE_FORGETTING)
    decay = 1 - F.greatest(
        min_rate, F.least(max_rate, SHARE_DRIFT * F.sqrt(monthly_mean))
    )

    def apply_decay(count: Column, month: Column) -> Column:
        return count * F.pow("decay", cutoff_month - month)

    months = F.map_entries(
        _to_month_map(
            {month: total * weights[month] for month, total in totals.items()}
        )
    )
    global_total = F.aggregate(
        months, F.lit(0.0), lambda acc, entry: acc + apply_decay(entry.value, entry.key)
    )
    share = F.coalesce(
        F.try_divide(F.sum(apply_decay(n_rows, F.col("month"))), global_total),
        F.lit(0.0),
    )
    return (
        history.withColumn("decay", decay)
        .groupBy("join_country", "decay")
        .agg(share.alias("share"))
    )


def _to_month_map(values: dict[int, float]) -> Column:
    return F.map_from_arrays(
        F.lit(list(values)).cast("array<int>"),
        F.lit(list(values.values())).cast("array<double>"),
    )


def demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a six-month forecast of each country's postings, alongside the actual counts."""
    return forecast_demand(load(spark, sf_dir, "job_postings"))
