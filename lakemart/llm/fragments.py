"""Memoization of per-fragment text processing. Fragments such as words repeat so often that about 90% are reused."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakemart.llm.arrays import Texts

# About 50 MB per Python worker.
FRAGMENT_CACHE_SIZE = 1 << 20


class FragmentCache:
    """Cache the results of a vectorized function per distinct fragment. Capacity affects only performance."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        result_type: pa.DataType,
        capacity: int = FRAGMENT_CACHE_SIZE,
    ):
        self._compute, self._capacity = compute, capacity
        self._fragments = pa.array([], pa.large_string())
        self._results = pa.array([], result_type)

    def __call__(self, fragments: pa.Array) -> pa.Array:
        """Return the result for each fragment, computing only cache misses."""
        if len(self._fragments) > self._capacity:
            # Evict the newest entries, since the most frequent fragments tend to be seen first.
            retained = slice(self._capacity // 2)
            self._fragments, self._results = (
                self._fragments[retained],
                self._results[retained],
            )
        encoded = fragments.cast(pa.large_string()).dictionary_encode()
        dict_indices = (
            pc.index_in(self._fragments, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dict_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._fragments) + np.arange(len(misses))
            new_fragments = encoded.dictionary.take(misses)
            self._results = pa.concat_arrays(
                [self._results, self._compute(new_fragments)]
            )
            self._fragments = pa.concat_arrays([self._fragments, new_fragments])
        return self._results.take(cache_indices[encoded.indices.to_numpy()])


def encode_in_fragments(
    texts: Texts, split_points: np.ndarray, encode: FragmentCache
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened token ids and per-text offsets. The tokenizer must never merge across ``split_points``."""
    fragments, fragment_offsets = texts.cut(split_points)
    token_ids = encode(fragments.strings())
    return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[fragment_offsets]
