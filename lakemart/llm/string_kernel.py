"""A gap-weighted subsequence kernel for words, and an SVM trained on its Nyström approximation.

Two words are similar if they share character subsequences. Each skipped character applies a decay factor, so an
insertion weakens a match without eliminating it. See Lodhi et al., "Text Classification using String Kernels",
JMLR 2002, and Williams and Seeger, "Using the Nyström Method to Speed Up Kernel Machines", NIPS 2000.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np

from lakemart.llm.arrays import (
    HASH_BASE,
    sizes_to_offsets,
    mix64,
    offsets_to_segment_ids,
    lookup_indices,
    window_starts,
)
from lakemart.llm.training import fit_linear, squared_hinge_loss

# Subsequence lengths, maximum skipped characters per subsequence, and decay factor per skip. The start-of-word and
# end-of-word markers count as characters.
ORDERS, MAX_SKIPS, DECAY = (3, 4), 2, 0.7

_PATTERNS = [
    (0, *rest)
    for order in ORDERS
    for rest in combinations(range(1, order + MAX_SKIPS), order - 1)
]
# Each sort key packs the word's index within its batch, the subsequence hash, and the skip count.
_WORD_BITS, _CODE_BITS, _SKIP_BITS = 11, 50, 2


class SubsequenceVectors(NamedTuple):
    """L2-normalized sparse vectors, one per word. The kernel of two words is the inner product of their vectors."""

    words: np.ndarray
    codes: np.ndarray
    weights: np.ndarray


def iter_subsequence_vectors(words: list[str]) -> Iterator[SubsequenceVectors]:
    """Yield the subsequence vectors of ``words`` in batches."""
    for start in range(0, len(words), 1 << _WORD_BITS):
        batch = [f"^{word}$" for word in words[start : start + (1 << _WORD_BITS)]]
        char_hashes = mix64(
            np.frombuffer("".join(batch).encode("utf-32-le"), np.uint32)
        )
        word_ids = offsets_to_segment_ids(
            sizes_to_offsets([len(word) for word in batch])
        )
        keys = np.sort(
            np.concatenate(
                [
                    _subsequence_keys(char_hashes, word_ids, pattern)
                    for pattern in _PATTERNS
                ]
            )
        )
        decay_factors = (DECAY ** np.arange(MAX_SKIPS + 1))[
            keys & ((1 << _SKIP_BITS) - 1)
        ]
        keys >>= _SKIP_BITS
        group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        weights = np.add.reduceat(decay_factors, group_starts)
        keys = keys[group_starts]
        word_ids = keys >> _CODE_BITS
        norms = np.sqrt(np.bincount(word_ids, weights * weights))
        yield SubsequenceVectors(
            start + word_ids, keys & ((1 << _CODE_BITS) - 1), weights / norms[word_ids]
        )


def _subsequence_keys(
    char_hashes: np.ndarray, word_ids: np.ndarray, pattern: tuple[int, ...]
) -> np.ndarray:
    span = pattern[-1] + 1
    n_windows = max(len(char_hashes) - span + 1, 0)
    codes = np.zeros(n_windows, np.uint64)
    for offset in pattern:
        codes *= HASH_BASE
        codes += char_hashes[offset : offset + n_windows]
    keys = word_ids[:n_windows] << _CODE_BITS | (
        codes >> np.uint64(64 - _CODE_BITS)
    ).view(np.int64)
    return keys[window_starts(word_ids, span)] << _SKIP_BITS | span - len(pattern)


class Landmarks:
    """Landmark words that form the basis of the kernel approximation."""

    def __init__(self, words: list[str]):
        self.words = words
        self._vectors = SubsequenceVectors(
            *map(np.concatenate, zip(*iter_subsequence_vectors(words)))
        )
        self.codes, self._places = np.unique(self._vectors.codes, return_inverse=True)

    def kernel(self, words: list[str]) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks."""
        code_order = np.argsort(self._places)
        counts = np.append(np.bincount(self._places), 0)
        kernel_matrix = np.zeros((len(words), len(self.words)))
        for batch in iter_subsequence_vectors(words):
            code_idx = lookup_indices(batch.codes, self.codes)
            offsets = sizes_to_offsets(counts[code_idx])
            left = offsets_to_segment_ids(offsets)
            right = code_order[
                sizes_to_offsets(counts)[code_idx[left]]
                + np.arange(len(left))
                - offsets[left]
            ]
            flat_idx = batch.words[left] * len(self.words) + self._vectors.words[right]
            np.add.at(
                kernel_matrix.ravel(),
                flat_idx,
                batch.weights[left] * self._vectors.weights[right],
            )
        return kernel_matrix

    def whitening(self) -> np.ndarray:
        """Return the matrix mapping landmark kernel values to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(self.words))
        return eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )

    def combined(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the landmark vectors, aligned with ``codes``."""
        return np.bincount(
            self._places, self._vectors.weights * coefficients[self._vectors.words]
        )


class KernelSvm(NamedTuple):
    """A kernel SVM stored as a single weight vector, so per-word scoring cost does not grow with the landmark count."""

    codes: np.ndarray = np.zeros(0, np.int64)
    weights: np.ndarray = np.zeros(0)
    bias: float = -1.0

    def margins(self, words: list[str]) -> np.ndarray:
        """Return each word's decision value. Values above 0 predict the positive class."""
        margins = np.full(len(words), self.bias)
        weights = np.append(self.weights, 0)
        for batch in iter_subsequence_vectors(words):
            np.add.at(
                margins,
                batch.words,
                batch.weights * weights[lookup_indices(batch.codes, self.codes)],
            )
        return margins


class Example(NamedTuple):
    """Training target for a word: the minimum required margin, signed by class, and a sample weight."""

    margin: float
    weight: float


def fit_svm(
    examples: dict[str, Example], landmarks: Landmarks, penalty: float
) -> KernelSvm:
    """Fit an SVM by minimizing squared hinge loss in the feature space spanned by the landmarks."""
    whitening, (margins, sample_weights) = (
        landmarks.whitening(),
        np.array(list(examples.values())).T,
    )
    features = np.column_stack(
        [landmarks.kernel(list(examples)) @ whitening, np.ones(len(examples))]
    )
    features /= margins[:, None]
    coefficients = fit_linear(
        features, sample_weights * margins**2, squared_hinge_loss, penalty
    )
    return KernelSvm(
        landmarks.codes,
        landmarks.combined(whitening @ coefficients[:-1]),
        float(coefficients[-1]),
    )
