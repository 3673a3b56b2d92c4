"""A linear-chain conditional random field with binary labels.

A path's score is the sum of the ``emissions`` of its elements labelled 1, plus ``transitions[a, b]`` for each
transition from ``a`` to ``b``. See Lafferty, McCallum and Pereira, "Conditional Random Fields", ICML 2001.
"""

import numpy as np


def viterbi(emissions: list[float], transitions: np.ndarray) -> list[bool]:
    """Return the highest-scoring label sequence, breaking ties in favour of label 1."""
    (t00, t01), (t10, t11) = transitions.tolist()
    if not emissions:
        return []
    score0 = 0.0
    score1 = emissions[0]
    backpointers = []
    for emission in emissions[1:]:
        backpointers.append(
            (score1 + t10 >= score0 + t00, score1 + t11 >= score0 + t01)
        )
        score0, score1 = (
            max(score1 + t10, score0 + t00),
            max(score1 + t11, score0 + t01) + emission,
        )
    labels = [score1 >= score0]
    for pointers in reversed(backpointers):
        labels.append(pointers[labels[-1]])
    return labels[::-1]


class LabelledChains:
    """Concatenated training sequences, given as each element's label and zero-based position in its sequence."""

    def __init__(self, labels: np.ndarray, positions: np.ndarray):
        self._labels = labels.astype(np.int64)
        self._firsts, *self._steps = np.split(
            np.argsort(positions), np.cumsum(np.bincount(positions))[:-1]
        )
        self._later = np.flatnonzero(positions > 0)
        transition_ids = 2 * self._labels[self._later - 1] + self._labels[self._later]
        self._n_moves = np.bincount(transition_ids, minlength=4).reshape(2, 2)

    def loss(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log likelihood and its gradients with respect to both arguments, via forward-backward."""
        unary = np.column_stack([np.zeros(len(emissions)), emissions])
        forward = unary.copy()
        backward = np.zeros_like(unary)
        for idx in self._steps:
            forward[idx] += np.logaddexp(
                forward[idx - 1, :1] + transitions[0],
                forward[idx - 1, 1:] + transitions[1],
            )
        for idx in reversed(self._steps):
            suffix = unary[idx] + backward[idx]
            backward[idx - 1] = np.logaddexp(
                suffix[:, :1] + transitions[:, 0], suffix[:, 1:] + transitions[:, 1]
            )
        scores, dst_idx = forward + backward, self._later
        log_z = np.logaddexp(*scores.T)
        log_pairwise = (
            forward[dst_idx - 1, :, None]
            + transitions
            + (unary + backward - log_z[:, None])[dst_idx, None, :]
        )
        nll = (
            log_z[self._firsts].sum()
            - emissions @ self._labels
            - (transitions * self._n_moves).sum()
        )
        return (
            nll,
            np.exp(scores[:, 1] - log_z) - self._labels,
            np.exp(log_pairwise).sum(axis=0) - self._n_moves,
        )
