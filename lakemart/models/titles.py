"""Predict a posting's job title from its skills and description using naive Bayes.

The model is a sparse table with one weight per title and discriminative term. Training covers every title, and all
other terms are assumed to occur at their overall background rate. Prediction cogroups blocks of postings with blocks
of the model, both of bounded size. A term can have weights for thousands of titles, so the weights are summed within
each block pair, and only a posting's top-scoring title per block is shuffled.
"""

import math
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemart.functions.text import lower_key
from lakemart.models.features import DEFAULT_CUTOFF, collected_before, latest_captures
from lakemart.models.terms import SKILL_PREFIX, count_terms, extract_terms
from lakemart.operators.joins import join_summary, row_bytes
from lakemart.operators.ranking import top_rows
from lakemart.sources.tables import load
from lakemart.sources.workspace import materialize

# Description words are correlated, so at full weight they would dominate the more informative skills.
WORD_WEIGHT = 0.15
# Zero-weight term that keeps the fallback title (the most likely one when no term matches) in the model.
_BIAS_TERM = ""
# Approximate size of the model block and the posting block that a task holds in memory at once.
MODEL_BLOCK_BYTES = 64 << 20
POSTING_BLOCK_BYTES = 32 << 20
_BLOCK_COLUMNS = ("_model_block", "_posting_block")


def fit_title_model(training_df: DataFrame) -> DataFrame:
    """Fit the model as ``(term, title, base, weight)`` rows. A title's score is ``base`` plus matching term weights."""
    counts = count_terms(training_df)
    term_scale = F.when(F.col("term").startswith(SKILL_PREFIX), 1.0).otherwise(
        WORD_WEIGHT
    )
    selected_terms = counts.usage.where(counts.is_telling())
    # Penalize the absence of a title's discriminative terms by their total excess over the background rates.
    excess_rate = F.sum(
        _to_fixed_point(
            term_scale * (F.col("count") / F.col("n_postings") - F.col("usual_rate"))
        )
    ).alias("surplus")
    title_stats = counts.titles.join(
        selected_terms.groupBy("title").agg(excess_rate), "title", "left"
    ).fillna({"surplus": 0})
    base_scores = title_stats.select(
        "title", (_to_fixed_point(F.log("n_postings")) - F.col("surplus")).alias("base")
    )
    weight = _to_fixed_point(term_scale * F.log(counts.lift_over_others())).alias(
        "weight"
    )
    weights = join_summary(
        selected_terms.select("term", "title", weight), base_scores, ["title"]
    )
    fallback = base_scores.orderBy(F.desc("base"), "title").limit(1)
    fallback = fallback.withColumns({"term": F.lit(_BIAS_TERM), "weight": F.lit(0)})
    return materialize(weights.unionByName(fallback), "weights")


def predict_titles(
    model: DataFrame, postings: DataFrame, model_block_bytes: int = MODEL_BLOCK_BYTES
) -> DataFrame:
    """Replace ``skills`` and ``job_description`` with ``predicted_title``, which is null only for an empty model.

    The remaining columns must uniquely identify each posting. Postings are shuffled once per model block; the
    block size never affects the predictions.
    """
    key_cols = [
        name for name in postings.columns if name not in ("skills", "job_description")
    ]
    parallelism = postings.sparkSession.sparkContext.defaultParallelism
    n_model_blocks = _count_blocks(model, model_block_bytes)
    n_posting_blocks = max(
        _count_blocks(postings, POSTING_BLOCK_BYTES),
        math.ceil(parallelism / n_model_blocks),
    )
    weights = model.withColumn("_model_block", F.pmod(F.hash("title"), n_model_blocks))
    weights = weights.withColumn("_posting_block", _explode_block_ids(n_posting_blocks))
    posting_blocks = postings.withColumn(
        "_posting_block", F.pmod(F.hash(*key_cols), n_posting_blocks)
    )
    posting_blocks = posting_blocks.withColumn(
        "_model_block", _explode_block_ids(n_model_blocks)
    )
    # Tokenize after the shuffle, because raw text is much smaller than its extracted terms.
    partitioned_df = posting_blocks.repartition(
        n_model_blocks * n_posting_blocks, *_BLOCK_COLUMNS
    )
    scores = _predict_per_block(
        weights,
        partitioned_df.select(
            *_BLOCK_COLUMNS, *key_cols, extract_terms().alias("_terms")
        ),
        key_cols,
    )
    return top_rows(scores, key_cols, [F.desc("score"), "predicted_title"], 1).select(
        *key_cols, "predicted_title"
    )


def recover_titles(postings: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Train on titled postings last captured before the cutoff, and predict titles for all other postings."""
    title = F.nullif(lower_key("job_title"), F.lit("")).alias("title")
    latest_df = latest_captures(postings, [title, "skills", "job_description"])
    is_training = collected_before(cutoff) & F.col("title").isNotNull()
    predictions = predict_titles(
        fit_title_model(latest_df.where(is_training)),
        latest_df.where(~is_training).drop("collected_at"),
    )
    return predictions.withColumnRenamed("title", "actual_title")


def _count_blocks(df: DataFrame, block_bytes: int) -> int:
    return math.ceil((df.agg(F.sum(row_bytes(df))).first()[0] or 1) / block_bytes)


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _predict_per_block(
    weights: DataFrame, postings: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return each posting's ``predicted_title`` and ``score`` per model block; both are null for an empty block."""

    def find_best_titles(
        posting_terms: pa.ChunkedArray, model_block: pa.Table
    ) -> tuple[pa.Array, pa.Array]:
        if not len(model_block):
            return pa.nulls(len(posting_terms), model_block["title"].type), pa.nulls(
                len(posting_terms), pa.int64()
            )
        # Index titles in Spark's sort order so that ties break the same way within and across blocks.
        titles = pc.unique(model_block["title"]).sort(null_placement="at_start")
        title_indices = pc.index_in(model_block["title"], titles).to_numpy()
        base_scores = np.zeros(len(titles), np.int64)
        base_scores[title_indices] = model_block["base"].to_numpy()
        vocabulary = pc.unique(model_block["term"])
        term_indices = pc.index_in(model_block["term"], vocabulary).to_numpy()
        title_weights = np.stack(
            [title_indices, model_block["weight"].to_numpy()]
        ).take(np.lexsort([title_indices, term_indices]), axis=1)
        weights_by_term = dict(
            zip(
                vocabulary.to_pylist(),
                np.split(title_weights, np.bincount(term_indices).cumsum(), axis=1),
            )
        )

        best_indices, best_scores = np.zeros((2, len(posting_terms)), np.int64)
        for i, terms in enumerate(posting_terms.to_pandas()):
            title_scores = base_scores.copy()
            if matched_weights := [
                weights_by_term[term] for term in terms if term in weights_by_term
            ]:
                np.add.at(title_scores, *np.concatenate(matched_weights, axis=1))
            best_indices[i] = title_scores.argmax()
            best_scores[i] = title_scores[best_indices[i]]
        return titles.take(best_indices), pa.array(best_scores)

    def predict_block(posting_block: pa.Table, model_block: pa.Table) -> pa.Table:
        best_titles, scores = find_best_titles(posting_block["_terms"], model_block)
        return (
            posting_block.select(key_cols)
            .append_column("predicted_title", best_titles)
            .append_column("score", scores)
        )

    key_schema = StructType([postings.schema[name] for name in key_cols])
    schema = key_schema.add("predicted_title", "string").add("score", "long")
    return (
        postings.groupBy(*_BLOCK_COLUMNS)
        .cogroup(weights.groupBy(*_BLOCK_COLUMNS))
        .applyInArrow(predict_block, schema)
    )


def _to_fixed_point(score: Column) -> Column:
    """Convert a score to integer millionths so that summation order cannot affect the predicted title."""
    return F.round(score * 1e6).cast("long")


def title_recovery_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted and actual titles of recent postings and postings with a blank title."""
    return recover_titles(load(spark, sf_dir, "job_postings"))
