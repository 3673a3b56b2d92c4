"""Text shingling and b-bit MinHash sketches.

See Li and König, "b-Bit Minwise Hashing", WWW 2010.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.llm.arrays import (
    Texts,
    Words,
    to_list_array,
    sizes_to_offsets,
    mix64,
    offsets_to_segment_ids,
    string_hashes,
    rolling_hashes,
)
from lakemart.llm.workers import to_struct_array

N_MINIMA = 256
# Bits retained per MinHash value. Two different values collide with probability 1 / 2 ** BITS.
BITS = 2
PARITY_BITS = 1024
# For a pair exactly at the threshold: the LSH false negative probability, and the number of standard errors by which
# its estimate may fall below the threshold. Both risks drop quickly above the threshold.
BAND_MISS_PROBABILITY = 1e-5
MARGIN_STD_ERRORS = 5

BANDS_TYPE = "n_shingles bigint, digest binary, bands array<bigint>"
SIGNATURE_TYPE = "n_shingles bigint, bits array<bigint>, parity array<bigint>"
_COLLISION_PROBABILITY = 0.5**BITS
_MULTIPLIERS = mix64(np.arange(N_MINIMA)).astype(np.uint32) | np.uint32(1)


@dataclass(frozen=True)
class ShingleSimilarity:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A shingle is the 64-bit hash of ``shingle_words`` consecutive ASCII-lowercased words. A shorter text forms a
    single shingle. A text with no words has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 5 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be from 5 to 100 percent"
            )

    def band_rows(self) -> int:
        """Return the maximum rows per LSH band that keeps the false negative rate within ``BAND_MISS_PROBABILITY``."""
        threshold = self.percent / 100
        band_sizes = range(1, N_MINIMA + 1)
        return max(
            rows
            for rows in band_sizes
            if (1 - threshold**rows) ** (N_MINIMA // rows) <= BAND_MISS_PROBABILITY
        )

    def shingle_sets(self, strings: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingles of each text."""
        words = Words(Texts.of(pc.ascii_lower(strings)))
        word_ids, vocabulary = words.numbered()
        hashes = string_hashes(vocabulary)[word_ids]
        shingles = rolling_hashes(hashes, self.shingle_words)
        sets = []
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - start < self.shingle_words:
                sets.append(rolling_hashes(hashes[start:end], max(end - start, 1)))
            else:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                sets.append(
                    sorted_shingles[
                        np.concatenate(
                            [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                        )
                    ]
                )
        return sets

    def shingles(self, strings: pa.Array) -> pa.ListArray:
        """Return :meth:`shingle_sets` as an Arrow list array."""
        return pa.array(
            [shingles.view(np.int64) for shingles in self.shingle_sets(strings)]
        )

    def bands(self, strings: pa.Array) -> pa.StructArray:
        """Return a ``BANDS_TYPE`` struct per text: shingle count, digest of the full set and one bucket per band."""
        sets = self.shingle_sets(strings)
        rows_per_band = self.band_rows()
        minhashes = _compute_minhashes(sets)
        n_bands = N_MINIMA // rows_per_band
        buckets = mix64(np.arange(n_bands))
        for row in range(rows_per_band):
            buckets = mix64(buckets ^ minhashes[:, row * n_bands : (row + 1) * n_bands])
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return to_struct_array(
            n_shingles=[len(shingles) for shingles in sets],
            digest=digests,
            bands=_to_long_arrays(buckets),
        )

    def signatures(self, strings: pa.Array) -> pa.StructArray:
        """Return a ``SIGNATURE_TYPE`` struct per text.

        ``bits`` packs the MinHash values as bit planes, lowest bit first. ``parity`` has one bit per shingle hash
        bucket, which is set if the text has an odd number of shingles in that bucket.
        """
        sets = self.shingle_sets(strings)
        sizes = [len(shingles) for shingles in sets]
        minhashes = _compute_minhashes(sets).astype(np.uint8)
        bits = np.packbits(
            np.hstack([(minhashes >> bit) & 1 for bit in range(BITS)]), axis=1
        )
        parity = np.zeros((len(sets), PARITY_BITS), np.uint8)
        np.bitwise_xor.at(
            parity,
            (
                offsets_to_segment_ids(sizes_to_offsets(sizes)),
                (mix64(np.concatenate(sets)) % PARITY_BITS).astype(int),
            ),
            1,
        )
        return to_struct_array(
            n_shingles=sizes,
            bits=_to_long_arrays(bits),
            parity=_to_long_arrays(np.packbits(parity, axis=1)),
        )

    def confirm(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Check whether the exact Jaccard similarity of each text pair meets the threshold."""
        texts = pa.concat_arrays([left, right]).dictionary_encode()
        sets = self.shingle_sets(texts.dictionary)
        is_similar = []
        for i, j in texts.indices.to_numpy().reshape(2, -1).T:
            overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            is_similar.append(
                overlap > 0
                and 100 * overlap
                >= self.percent * (len(sets[i]) + len(sets[j]) - overlap)
            )
        return pa.array(is_similar, pa.bool_())

    def plausible(self, left: str, right: str) -> Column:
        """Build a predicate on two signature columns that keeps pairs that could meet the similarity threshold.

        It combines the MinHash estimate with a deterministic bound: each differing parity bit implies a shingle that
        occurs in only one text. The bound prunes most pairs just below the threshold, which are very common in large
        clusters of edited copies.
        """
        match_probability = (
            _COLLISION_PROBABILITY + (1 - _COLLISION_PROBABILITY) * self.percent / 100
        )
        std_error = math.sqrt(
            match_probability * (1 - match_probability) / N_MINIMA
        ) / (1 - _COLLISION_PROBABILITY)
        hamming_sql = " + ".join(
            f"bit_count({left}.parity[{n}] ^ {right}.parity[{n}])"
            for n in range(PARITY_BITS // 64)
        )
        total_shingles = F.col(left)["n_shingles"] + F.col(right)["n_shingles"]
        within_bound = F.expr(hamming_sql) * (100 + self.percent) <= total_shingles * (
            100 - self.percent
        )
        return (
            estimated_similarity(left, right)
            >= self.percent / 100 - MARGIN_STD_ERRORS * std_error
        ) & within_bound


def estimated_similarity(left: str, right: str) -> Column:
    """Estimate Jaccard similarity from two signature columns, correcting for random collisions."""
    n_longs = N_MINIMA // 64
    plane_indices = (range(start, BITS * n_longs, n_longs) for start in range(n_longs))
    mismatch_masks = (
        " | ".join(f"({left}.bits[{n}] ^ {right}.bits[{n}])" for n in indices)
        for indices in plane_indices
    )
    match_rate = (
        1
        - F.expr(" + ".join(f"bit_count({mask})" for mask in mismatch_masks)) / N_MINIMA
    )
    return (match_rate - _COLLISION_PROBABILITY) / (1 - _COLLISION_PROBABILITY)


def _compute_minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of MinHash values per set, rehashed because multiplicative hashing has weak low bits."""
    offsets = sizes_to_offsets([len(shingles) for shingles in sets])
    non_empty = np.flatnonzero(np.diff(offsets))
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = offsets[non_empty]
    minhashes = np.zeros((len(sets), N_MINIMA), np.uint32)
    permuted = np.empty_like(values)
    for i, multiplier in enumerate(_MULTIPLIERS):
        minhashes[non_empty, i] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return mix64(minhashes)


def _to_long_arrays(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.ascontiguousarray(matrix).view(np.int64))
