"""Vectorised operations on text batches, stored as flat NumPy arrays to avoid Python loops over bytes and words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd 64-bit multipliers: the golden ratio for polynomial hashes, and the two SplitMix64 finaliser constants.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every output bit depends on all 64 input bits."""
    values = values.astype(np.uint64) + HASH_BASE
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values = (values ^ (values >> np.uint64(shift))) * multiplier
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list column to a matrix. The inverse of :func:`to_list_array`."""
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def lookup_indices(values: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``vocabulary``, or ``len(vocabulary)`` if it is not found."""
    return (
        pc.index_in(values, pa.array(vocabulary)).fill_null(len(vocabulary)).to_numpy()
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across batches and processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each sliding window of ``window_size`` 64-bit values."""
    n_windows = max(len(values) - window_size + 1, 0)
    hashes = values[:n_windows].copy()
    for offset in range(1, window_size):
        hashes *= HASH_BASE
        hashes += values[offset : offset + n_windows]
    return hashes


def window_starts(text_ids: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start index of each window of ``window_size`` elements that lies within a single text."""
    return np.flatnonzero(
        text_ids[window_size - 1 :]
        == text_ids[: max(len(text_ids) - window_size + 1, 0)]
    )


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and remove non-alphanumeric characters."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "")


class Texts:
    """A batch of UTF-8 texts in one byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Create a view of an Arrow array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def strings(self) -> pa.Array:
        """Return the texts as an Arrow array."""
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(self.offsets), pa.py_buffer(self.data)
        )

    def cut(self, split_after: np.ndarray) -> tuple["Texts", np.ndarray]:
        """Split after each byte flagged in ``split_after``. Return the segments and each text's offsets into them."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_after
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Texts(self.data, boundaries), np.searchsorted(boundaries, self.offsets)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))


class Words:
    """The words in a batch of texts, delimited by ASCII whitespace (space and 0x09 to 0x0D).

    Word ``j`` spans bytes ``starts[j]:ends[j]`` and belongs to text ``owners[j]``. Text ``i`` contains words
    ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: Texts):
        self.texts = texts
        self._inside = (texts.data != 0x20) & (texts.data - np.uint8(0x09) > 4)
        continues_word = np.zeros(len(texts.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[texts.offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, texts.offsets)
        self.owners = offsets_to_segment_ids(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words. Return each word's index and the batch's dictionary of distinct words."""
        words = Texts(
            self.texts.data[self._inside], sizes_to_offsets(self.ends - self.starts)
        )
        encoded = words.strings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])
