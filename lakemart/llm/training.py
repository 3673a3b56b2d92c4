"""Shared classifier training utilities: fold assignment, bounded sampling, loss functions and an L-BFGS solver."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.columns import sanitized_text

# Maps weights or margins to a loss and its gradient.
Objective = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def valid_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``(doc_id, label)`` for documents labelled 0 or 1 in ``label_col``, excluding those with conflicts."""
    grouped = labels.where(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    ).groupBy("doc_id")
    label_ranges = grouped.agg(
        F.min(label_col).alias("label"), F.max(label_col).alias("highest")
    )
    return label_ranges.where("label = highest").select("doc_id", "label")


def bounded_sample(df: DataFrame, n_rows: int) -> DataFrame:
    """Sample at most ``n_rows`` rows by row hash, so the result is independent of input order and partitioning."""
    return df.orderBy(F.xxhash64(*df.columns), *df.columns).limit(n_rows)


def stratified_sample(labels: DataFrame, n_rows: int) -> DataFrame:
    """Sample at most ``n_rows`` rows for each ``label`` (0 and 1)."""
    return bounded_sample(labels.where("label = 0"), n_rows).union(
        bounded_sample(labels.where("label = 1"), n_rows)
    )


def with_document_text(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Join ``text`` onto a bounded sample by ``doc_id``, taking the minimum if an ID has multiple texts."""
    joined = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return joined.groupBy(*sample.columns).agg(F.min("text").alias("text"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss and its derivative for each margin."""
    return np.logaddexp(0, -margins), -sigmoid(-margins)


def squared_hinge_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its derivative for each margin."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack


def fit_linear(
    signed_features: np.ndarray, weights: np.ndarray, loss: Objective, penalty: float
) -> np.ndarray:
    """Fit linear coefficients with sample weights and an L2 penalty. Callers must negate rows of negative examples."""

    def objective(coefficients: np.ndarray):
        losses, derivatives = loss(signed_features @ coefficients)
        gradient = (weights * derivatives) @ signed_features + penalty * coefficients
        return weights @ losses + penalty / 2 * coefficients @ coefficients, gradient

    return minimise(objective, signed_features.shape[1])


def minimise(
    objective: Objective, n_weights: int, max_steps: int = 200, tolerance: float = 1e-7
) -> np.ndarray:
    """Return the weights that minimise a smooth convex objective, using L-BFGS starting from zero."""
    weights = np.zeros(n_weights)
    history = deque(maxlen=20)
    loss, gradient = objective(weights)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(weights + step))[
            0
        ] > loss + 1e-4 * gradient @ step and np.abs(step).max() > 1e-12:
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        improvement, weights, (loss, gradient) = loss - trial[0], weights + step, trial
        if improvement <= tolerance * max(loss, 1):
            break
    return weights


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
