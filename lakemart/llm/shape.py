"""Language-agnostic shape features for documents and lines."""

import string

import numpy as np

from lakemart.llm.arrays import (
    Words,
    mix64,
    offsets_to_segment_ids,
    rolling_hashes,
    window_starts,
)

# ASCII character classes. All other bytes fall into one additional class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>",
    "\"'()[]{}-_/\\@+=^~`",
    " \t",
    "\n\r",
)
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 24
REPEAT_NGRAM_SIZES = (1, 2, 4)
N_SHAPE_FEATURES = len(CHARACTER_CLASSES) + 1 + 3 + len(REPEAT_NGRAM_SIZES) + 1
# Smoothing terms added to the denominators to avoid extreme ratios for very short texts.
_EXTRA_BYTES, _EXTRA_WORDS = 20, 4

_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(CHARACTER_CLASSES, 1) if chr(byte) in chars), 0
        )
        for byte in range(256)
    ],
    np.uint8,
)


def shape_features(words: Words, word_ids: np.ndarray) -> np.ndarray:
    """Compute one feature vector per text, given the word IDs from :meth:`Words.numbered`.

    The features are the fraction of bytes in each character class; the fractions of words that are short, long, equal
    to the previous word, or the start of a repeated n-gram; and the log word count. Fractions are square-root
    transformed to stabilize their variance.
    """
    texts = words.texts
    n_classes = len(CHARACTER_CLASSES) + 1
    flat_idx = offsets_to_segment_ids(texts.offsets)
    flat_idx *= n_classes
    flat_idx += _BYTE_TO_CLASS[texts.data]
    class_counts = np.bincount(flat_idx, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )

    lengths = words.ends - words.starts
    n_words = np.diff(words.bounds)
    hashes = mix64(word_ids)
    repeats_previous = np.zeros(len(word_ids), bool)
    repeats_previous[1:] = (word_ids[1:] == word_ids[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    counts = [
        words.total(mask)
        for mask in (
            lengths <= SHORT_WORD_BYTES,
            lengths >= LONG_WORD_BYTES,
            repeats_previous,
        )
    ]
    for ngram_size in REPEAT_NGRAM_SIZES:
        starts = window_starts(words.owners, ngram_size)
        counts.append(
            count_repeats(
                rolling_hashes(hashes, ngram_size)[starts],
                words.owners[starts],
                len(texts),
            )
        )
    byte_ratios = class_counts / (np.diff(texts.offsets) + _EXTRA_BYTES)[:, None]
    ratios = np.column_stack(
        [byte_ratios, *(count / (n_words + _EXTRA_WORDS) for count in counts)]
    )
    return np.column_stack([np.sqrt(ratios), np.log1p(n_words)])


def count_repeats(hashes: np.ndarray, text_ids: np.ndarray, n_texts: int) -> np.ndarray:
    """Count duplicate hashes within each text, excluding first occurrences."""
    text_id_mask = np.uint64((1 << n_texts.bit_length()) - 1)
    keys = np.sort((hashes & ~text_id_mask) | text_ids.astype(np.uint64))
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] & text_id_mask).astype(np.int64),
        minlength=n_texts,
    )
