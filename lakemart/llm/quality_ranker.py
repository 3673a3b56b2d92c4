"""Rank document quality from pairwise preferences using a Bradley-Terry model.

A document's strength is a linear function of its text features. Document A is preferred to B with probability
``sigmoid(strength_a - strength_b)``. Strengths are only relative, so the corpus is filtered at a quantile threshold.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.arrays import Texts, Words, to_list_array, to_matrix
from lakemart.llm.columns import sanitized_text
from lakemart.llm.shape import N_SHAPE_FEATURES, shape_features
from lakemart.llm.training import (
    bounded_sample,
    fit_linear,
    logistic_loss,
    stratified_sample,
    with_document_text,
)
from lakemart.llm.workers import batch_udf

MAX_DOCUMENTS_PER_LABEL = 5_000
PAIRS_PER_DOCUMENT = 8
MAX_PAIRS = MAX_DOCUMENTS_PER_LABEL * PAIRS_PER_DOCUMENT
# Strengths are rounded down to a multiple of this step so exact quantiles can be computed from a small histogram.
STRENGTH_STEP = 1 / 64


class Ranker(NamedTuple):
    """A fitted Bradley-Terry model."""

    weights: np.ndarray
    # Strength interval that best separates documents that won most of their pairs from those that lost most.
    divide: tuple[float, float]


class QuantileThreshold(NamedTuple):
    """A threshold at a quantile of the corpus strength distribution."""

    # Fraction of documents below the threshold.
    level: float
    strength: float


def preferences_from_labels(
    labels_df: DataFrame,
    max_per_label: int = MAX_DOCUMENTS_PER_LABEL,
    partners: int = PAIRS_PER_DOCUMENT,
) -> DataFrame:
    """Build ``(winner, loser)`` pairs from a sample of ``(doc_id, label)`` rows, preferring label 1 to label 0.

    Each majority-class document is paired with ``partners`` documents from the other class, avoiding a cross join.
    """
    sample = stratified_sample(labels_df, max_per_label).collect()
    losers, winners = (
        sorted(row.doc_id for row in sample if row.label == label) for label in (0, 1)
    )
    n_pairs = partners * max(len(winners), len(losers)) if winners and losers else 0
    rng = np.random.RandomState(0)
    pair_ids = [
        rng.permutation(np.resize(np.array(ids, np.int64), n_pairs))
        for ids in (winners, losers)
    ]
    return labels_df.sparkSession.createDataFrame(
        pa.table(pair_ids, ["winner", "loser"])
    )


def fit_ranker(
    docs_df: DataFrame,
    prefs_df: DataFrame,
    max_pairs: int = MAX_PAIRS,
    penalty: float = 1.0,
) -> Ranker:
    """Minimize logistic loss on the feature differences of up to ``max_pairs`` ``(winner, loser)`` pairs.

    Pairs with an ID missing from ``docs_df`` are ignored. If no pairs remain, all documents get the same strength.
    """
    pairs_df = bounded_sample(prefs_df.select("winner", "loser").dropna(), max_pairs)
    df = with_document_text(
        docs_df,
        pairs_df.select(
            F.explode(F.array("winner", "loser")).alias("doc_id")
        ).distinct(),
    )
    featurize = batch_udf(
        docs_df.sparkSession,
        lambda strings: to_list_array(_extract_features(strings)),
        "array<double>",
    )
    feature_table = (
        df.select("doc_id", featurize("text").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids = feature_table["doc_id"].to_numpy()
    features = to_matrix(feature_table["features"], N_SHAPE_FEATURES)
    pair_ids = np.stack([column.to_numpy() for column in pairs_df.toArrow().columns])
    winners, losers = np.searchsorted(
        doc_ids, pair_ids[:, np.isin(pair_ids, doc_ids).all(axis=0)]
    )
    if not len(winners):
        return Ranker(np.zeros(N_SHAPE_FEATURES), (-2.0, 0.0))
    scale = features.std(axis=0) + 0.01
    feature_diffs = (features[winners] - features[losers]) / scale
    weights = (
        fit_linear(feature_diffs, np.ones(len(winners)), logistic_loss, penalty) / scale
    )
    net_wins = np.bincount(winners, minlength=len(doc_ids)) - np.bincount(
        losers, minlength=len(doc_ids)
    )
    return Ranker(
        weights,
        _find_best_split(_compute_strengths(features, weights), np.sign(net_wins)),
    )


def with_strength(docs_df: DataFrame, ranker: Ranker) -> DataFrame:
    """Add a ``strength`` column computed solely from each row's full ``text``. Null text is treated as empty."""
    strength_udf = batch_udf(
        docs_df.sparkSession, partial(_score_texts, weights=ranker.weights), "double"
    )
    return docs_df.withColumn("strength", strength_udf(sanitized_text()))


def compute_quantile_threshold(
    strengths_df: DataFrame, ranker: Ranker, level: float | None = None
) -> QuantileThreshold:
    """Compute the ``strength`` threshold with at most a fraction ``level`` of all rows below it. Ties stay above it.

    A fixed level rejects good documents when the corpus is cleaner than expected, so the level is tuned by default:
    the threshold is placed in the widest gap between corpus strengths within the range that best fits the
    training pairs.
    """
    histogram = sorted(strengths_df.groupBy("strength").count().collect())
    strengths, counts = np.array(histogram, float).reshape(-1, 2).T
    if level is None or not histogram:
        low, high = ranker.divide
        edges = np.concatenate(
            [[low], strengths[(strengths > low) & (strengths < high)], [high]]
        )
        gap_idx = np.diff(edges).argmax()
    else:
        edges = np.concatenate([strengths[:1] - 1, strengths, strengths[-1:] + 1])
        gap_idx = np.searchsorted(np.cumsum(counts), level * counts.sum(), side="right")
    threshold = float(edges[gap_idx : gap_idx + 2].mean())
    return QuantileThreshold(
        float(counts[strengths < threshold].sum() / max(counts.sum(), 1)), threshold
    )


def with_verdict(
    strengths_df: DataFrame, threshold: QuantileThreshold, score_at_cut: float = 0.5
) -> DataFrame:
    """Add a ``kept`` flag and a ``score`` between 0 and 1 that equals ``score_at_cut`` at the threshold.

    By default, the score is the probability of being preferred to a document at the threshold.
    """
    margin = F.col("strength") - threshold.strength
    score = 1 / (1 + F.exp(-margin - math.log(score_at_cut / (1 - score_at_cut))))
    return strengths_df.withColumns({"score": score, "kept": margin >= 0})


def _extract_features(strings: pa.Array) -> np.ndarray:
    words = Words(Texts.of(strings))
    return shape_features(words, words.numbered()[0])


def _compute_strengths(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.floor(features @ weights / STRENGTH_STEP) * STRENGTH_STEP


def _score_texts(strings: pa.Array, weights: np.ndarray) -> pa.Array:
    return pa.array(_compute_strengths(_extract_features(strings), weights))


def _find_best_split(
    strengths: np.ndarray, outcomes: np.ndarray
) -> tuple[float, float]:
    """Return the adjacent strengths around the split with the fewest winners (+1) below it and losers (-1) above."""
    values, inverse = np.unique(strengths, return_inverse=True)
    split_idx = np.concatenate(
        [[0], np.cumsum(np.bincount(inverse, outcomes))[:-1]]
    ).argmin()
    return (
        float(values[split_idx - 1]) if split_idx else float(values[0]) - 2,
        float(values[split_idx]),
    )
