"""Impute missing salaries using ridge regression on log salary.

Salary is roughly multiplicative in title, country, contract type and seniority, so its logarithm is roughly additive.
The postings are scanned once, aggregating those with the same features and year into one weighted example. Feature
hashing keeps every feature regardless of cardinality. Most hash buckets stay empty, and the solver transfers a full
gradient on every iteration, so only the buckets seen in training get a coefficient.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.parsing import salary_midpoint
from lakemart.functions.text import lower_key, words
from lakemart.models.features import (
    DEFAULT_CUTOFF,
    collected_before,
    latest_captures,
    to_sparse_vector,
)
from lakemart.sources.tables import load
from lakemart.sources.workspace import materialize, supersede

CATEGORIES = ("job_title", "country", "work_type", "qualifications")
PREDICTORS = (*CATEGORIES, "experience")
# Allocate this many hash buckets per feature to keep collisions rare. The cap keeps a gradient within 32 MB.
SLOTS_PER_TRAIT, MAX_SLOTS = 64, 1 << 22
# Ridge penalty, in postings: a feature seen this many times has its coefficient shrunk by half.
RIDGE_POSTINGS = 1.0
TOLERANCE = 1e-4


@dataclass(frozen=True, eq=False)
class HashBuckets:
    """The number of feature hash buckets, and the ids of those seen in training, in ascending order."""

    n_slots: int
    filled: np.ndarray

    def places(self, features_col: str) -> Column:
        """Hash an array of features to distinct, ascending indices into ``filled``, dropping unseen buckets."""
        # The UDF closure must not capture self, because this class may not be importable on the executors.
        seen_buckets = self.filled

        @F.arrow_udf("array<int>")
        def lookup_indices(hashed: pa.Array) -> pa.Array:
            buckets = hashed.values.to_numpy()
            indices = np.searchsorted(seen_buckets, buckets)
            is_unseen = seen_buckets.take(indices, mode="clip") != buckets
            return pa.ListArray.from_arrays(
                hashed.offsets, pa.array(indices, pa.int32(), mask=is_unseen)
            )

        hashed = F.array_distinct(
            F.transform(
                features_col, lambda feature: _hash_bucket(feature, self.n_slots)
            )
        )
        return F.array_compact(lookup_indices(F.sort_array(hashed)))


@dataclass(frozen=True)
class SalaryModel:
    """A fitted salary model and its training salary range, to which predictions are clamped."""

    regression: LinearRegressionModel
    slots: HashBuckets
    # Mean log salary, subtracted from the training labels and added back to predictions.
    usual: float
    lowest_k: float
    highest_k: float

    def predict(self, postings: DataFrame) -> DataFrame:
        """Add ``predicted_k``, the estimated salary in thousands. Handles null and unseen feature values."""
        unbounded = F.expm1(F.col("prediction") + self.usual)
        estimate = F.greatest(
            F.lit(self.lowest_k), F.least(F.lit(self.highest_k), unbounded)
        )
        scored = self.regression.transform(
            _with_features(_with_raw_features(postings), self.slots)
        )
        return scored.select(
            *postings.columns, F.round(estimate, 3).alias("predicted_k")
        )


def fit_salary_model(training: DataFrame) -> SalaryModel | None:
    """Fit a model predicting ``actual_k`` from ``PREDICTORS`` and ``collected_at``. Returns None for empty input."""
    grouped = _with_raw_features(training).groupBy(
        "traits", F.floor("years").alias("year")
    )
    aggregated = grouped.agg(
        F.count("*").alias("n_rows"),
        F.avg("years").alias("years"),
        F.avg(F.log1p("actual_k")).alias("label"),
    )
    examples = materialize(aggregated, "examples")
    salary = F.expm1("label")
    weighted_mean = F.sum(F.col("label") * F.col("n_rows")) / F.sum("n_rows")
    mean_label, lowest_k, highest_k = examples.agg(
        weighted_mean, F.min(salary), F.max(salary)
    ).first()
    if mean_label is None:
        return None
    # Apply the ridge penalty as one zero-label pseudo-observation per coefficient. MLlib's built-in regularization
    # would depend on the salary variance, and stalls the solver when a column is constant.
    features = examples.select(F.explode("traits").alias("trait")).distinct()
    trend = training.sparkSession.range(1, numPartitions=1).selectExpr("array()", "1D")
    penalty_features = features.selectExpr(
        "array(trait) AS traits", "0D AS years"
    ).union(trend)
    penalty_rows = penalty_features.withColumns(
        {"n_rows": F.lit(RIDGE_POSTINGS), "label": F.lit(0.0)}
    )
    augmented = (
        examples.withColumn("label", F.col("label") - mean_label)
        .drop("year")
        .unionByName(penalty_rows)
    )
    n_buckets = min(SLOTS_PER_TRAIT << features.count().bit_length(), MAX_SLOTS)
    seen_buckets = (
        features.select(_hash_bucket("trait", n_buckets)).distinct().toArrow().column(0)
    )
    buckets = HashBuckets(n_buckets, np.sort(seen_buckets.to_numpy()))
    regression = LinearRegression(
        solver="l-bfgs", weightCol="n_rows", fitIntercept=False, tol=TOLERANCE
    )
    vectors = supersede(examples, _with_features(augmented, buckets), "vectors")
    return SalaryModel(
        regression.fit(vectors), buckets, mean_label, lowest_k, highest_k
    )


def impute_salaries(postings: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Train on postings last captured before the cutoff with a parseable salary, and predict the rest."""
    latest = latest_captures(
        postings, [*PREDICTORS, salary_midpoint("salary_range").alias("actual_k")]
    )
    is_training = collected_before(cutoff) & F.col("actual_k").isNotNull()
    model = fit_salary_model(latest.where(is_training))
    to_score = latest.where(~is_training)
    scored = (
        model.predict(to_score)
        if model
        else to_score.withColumn("predicted_k", F.lit(None).cast("double"))
    )
    return scored.select("job_id", "actual_k", "predicted_k")


def _with_raw_features(postings: DataFrame) -> DataFrame:
    values = {name: lower_key(name) for name in CATEGORIES} | {
        "min_years": F.regexp_extract("experience", r"\d+", 0)
    }
    categories = F.array(
        *(F.concat_ws("", F.lit(f"{name}="), value) for name, value in values.items())
    )
    years = (
        F.datediff(F.col("collected_at").cast("date"), F.lit(DEFAULT_CUTOFF)) / 365.25
    )
    return postings.withColumns(
        {"traits": F.concat(categories, words("job_title")), "years": years}
    )


def _hash_bucket(feature: Column | str, n_buckets: int) -> Column:
    """Return the hash bucket of a feature. The last bucket is reserved for ``years``."""
    return F.pmod(F.hash(feature), n_buckets - 1)


def _with_features(df: DataFrame, buckets: HashBuckets) -> DataFrame:
    """Add the ``features`` vector: a multi-hot encoding of the buckets seen in training, followed by ``years``."""
    years_idx = len(buckets.filled)
    values = F.array_append(
        F.array_repeat(F.lit(1.0), F.size("_places")), F.col("years")
    )
    indexed = df.withColumn("_places", buckets.places("traits"))
    return indexed.withColumn(
        "features",
        to_sparse_vector(F.array_append("_places", years_idx), values, years_idx + 1),
    ).drop("_places")


def salary_imputation_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return predicted and stated salaries for recent postings and for those without a parseable salary."""
    return impute_salaries(load(spark, sf_dir, "job_postings"))
