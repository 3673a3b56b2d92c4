"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of each text. A chunk ends after the word with the minimum hash in each
window of ``max_chunk_words`` words. Boundaries depend only on local content, so an insertion moves only the nearest
ones, and two copies of a passage are chunked the same way regardless of position.

Short word sequences repeat by chance, so each chunk's digest extends over the following chunks until it covers
``min_words``. Matching digests identify shared passages, but copies are chunked differently near their ends. A second
pass therefore compares every window of ``min_words`` words in and around those passages, keeping the first occurrence
and removing the rest. Shorter spans are never removed. With the defaults, every 50-word duplicate is removed in full.

See Xia et al., "Ddelta", 2014, for the gear hash, and Bjørner et al., "Content-dependent chunking for differential
compression, the local maximum approach", 2010, for chunking at local extrema.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakemart.llm.arrays import Texts, Words, window_starts
from lakemart.llm.columns import sanitized_text, with_lookup
from lakemart.llm.workers import Batches, map_batches
from lakemart.operators.joins import join_lookup
from lakemart.sources.tables import repartition_small_table
from lakemart.sources.workspace import materialize, supersede

MAX_CHUNK_WORDS = 12
MIN_WORDS = 20
# Hash width in bits. A byte no longer affects the hash after this many shifts.
GEAR_BITS = 16
GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)

_MAX_DOC_ID = (1 << 63) - 1
_DIGESTS_SCHEMA = (
    "digest bigint, digest_rest int, place bigint, version bigint, start int, end int, "
    "is_repeat boolean, is_copied boolean"
)
_OCCURRENCE_KEY = ("place", "version", "start")


def gear_hashes(words: Words) -> np.ndarray:
    """Return the rolling hash ``hash = (hash << 1) + GEAR[byte]`` at the end of each word, reset to 0 for each text."""
    hashes = GEAR[words.texts.data]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << np.uint16(shift)
    text_starts = words.texts.offsets[words.owners]
    prev_text_hashes = np.where(text_starts > 0, hashes[text_starts - 1], 0).astype(
        np.int64
    )
    return (
        hashes[words.ends - 1]
        - (prev_text_hashes << np.minimum(words.ends - text_starts, GEAR_BITS))
    ) & 0xFFFF


def chunk_bounds(words: Words, max_chunk_words: int) -> np.ndarray:
    """Return the index of each chunk's first word, followed by the total word count."""
    n_words = len(words.owners)
    # The low 32 bits of each key encode the word's position and break ties in favour of the later word.
    min_keys = (gear_hashes(words) << 32) | np.arange(n_words - 1, -1, -1)
    for _ in range(max_chunk_words - 1):
        min_keys = np.minimum(min_keys[:-1], min_keys[1:])
    is_boundary = np.zeros(n_words + 1, bool)
    is_boundary[
        n_words - (min_keys[window_starts(words.owners, max_chunk_words)] & 0xFFFFFFFF)
    ] = True
    is_boundary[words.bounds] = True
    return np.flatnonzero(is_boundary)


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, max_chunk_words: int = MAX_CHUNK_WORDS
) -> DataFrame:
    """Remove spans of ``text`` that occur earlier in the same text or in a document with a smaller ``doc_id``.

    Adds ``removed``, the removed ``(start, end)`` UTF-8 byte ranges, and ``n_removed_bytes``. No rows are dropped.
    Null, empty and short texts are unchanged, and long texts are chunked without truncation. Null ids sort last,
    and ties on id are broken by a hash of the text. Rows with the same id and text count as one document, so they
    are not deduplicated against each other.
    """
    doc_key = F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("place"),
        F.xxhash64(sanitized_text()).alias("version"),
    )
    texts = docs.select(doc_key.alias("key"), sanitized_text().alias("text"))
    digest_fn = partial(
        _digest_chunks, min_words=min_words, max_chunk_words=max_chunk_words
    )
    chunk_digests = map_batches(
        repartition_small_table(texts).select("key.*", "text"),
        digest_fn,
        _DIGESTS_SCHEMA,
    )
    shared_spans = materialize(
        _merge_overlaps(_all_duplicate_occurrences(chunk_digests)), "shared"
    )
    candidate_docs = repartition_small_table(
        join_lookup(texts, shared_spans, ["key"], "inner"), scan=texts
    )
    digest_fn = partial(
        _digest_windows,
        min_words=min_words,
        reach=_max_boundary_words(min_words, max_chunk_words),
    )
    window_digests = map_batches(
        candidate_docs.select("key.*", "text", "starts", "ends"),
        digest_fn,
        _DIGESTS_SCHEMA,
    )
    duplicate_spans = supersede(
        shared_spans, _merge_overlaps(_later_occurrences(window_digests)), "cuts"
    )
    return with_lookup(
        docs,
        doc_key,
        duplicate_spans,
        _remove_spans(F.col("row.text"), F.col("starts"), F.col("ends")),
    )


def _max_boundary_words(min_words: int, max_chunk_words: int) -> int:
    """Return the maximum number of words by which a duplicate can extend beyond its matching chunks.

    The gear hash depends on at most the last ``GEAR_BITS // 2`` words. After that, the copies reach a common boundary
    within one chunk, a digest can overshoot ``min_words`` by a second chunk, and the last chunk's boundaries depend on
    the text that follows. A digest shorter than a chunk must start correspondingly later to end at a common boundary.
    """
    return GEAR_BITS // 2 + 3 * max_chunk_words + max(max_chunk_words - min_words, 0)


def _distinct_documents(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.RecordBatch]:
    keys = np.column_stack([batch["place"].to_numpy(), batch["version"].to_numpy()])
    keys, row_indices = np.unique(keys, axis=0, return_index=True)
    return keys, batch.take(row_indices)


def _digest_chunks(batches: Batches, min_words: int, max_chunk_words: int) -> Batches:
    for keys, batch in map(_distinct_documents, batches):
        words = Words(Texts.of(batch["text"]))
        bounds = chunk_bounds(words, max_chunk_words)
        start_idx = bounds[:-1][
            bounds[:-1] + min_words <= words.bounds[words.owners[bounds[:-1]] + 1]
        ]
        yield _digest_spans(
            words,
            keys,
            start_idx,
            bounds[np.searchsorted(bounds, start_idx + min_words)],
        )


def _digest_windows(batches: Batches, min_words: int, reach: int) -> Batches:
    """Hash every window within the ``starts`` to ``ends`` ranges, extended by ``reach`` words on each side."""
    for keys, batch in map(_distinct_documents, batches):
        words, text_ids = (
            Words(Texts.of(batch["text"])),
            pc.list_parent_indices(batch["starts"]).to_numpy(),
        )
        start_idx, end_idx = (
            np.searchsorted(
                words.starts,
                batch[column].flatten().to_numpy() + words.texts.offsets[text_ids],
            )
            for column in ("starts", "ends")
        )
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
        np.add.at(
            coverage_deltas, np.maximum(start_idx - reach, words.bounds[text_ids]), 1
        )
        np.add.at(
            coverage_deltas,
            np.minimum(end_idx + reach, words.bounds[text_ids + 1]) - min_words + 1,
            -1,
        )
        start_idx = np.flatnonzero(np.cumsum(coverage_deltas))
        yield _digest_spans(words, keys, start_idx, start_idx + min_words)


def _digest_spans(
    words: Words, keys: np.ndarray, start_idx: np.ndarray, end_idx: np.ndarray
) -> pa.RecordBatch:
    data = words.texts.data.tobytes()
    spans = zip(words.starts[start_idx].tolist(), words.ends[end_idx - 1].tolist())
    digests = np.fromiter(
        (xxhash.xxh3_128_digest(data[start:end]) for start, end in spans), "S16"
    ).view(np.int64)
    text_ids = words.owners[start_idx]
    offsets = words.texts.offsets
    # Extend each span to include its trailing whitespace.
    ends = (
        np.minimum(np.append(words.starts, len(data))[end_idx], offsets[text_ids + 1])
        - offsets[text_ids]
    )
    return _deduplicate_within_batch(
        digests.reshape(-1, 2),
        keys,
        text_ids,
        words.starts[start_idx] - offsets[text_ids],
        ends,
    )


def _deduplicate_within_batch(
    digests: np.ndarray,
    keys: np.ndarray,
    text_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Emit each digest once per batch, which limits skew even if a digest occurs in every document.

    The remaining occurrences are known duplicates. Each contiguous run of them is merged into one row, partitioned by
    document instead of by digest. The first occurrence has ``is_copied`` set if it has duplicates in the batch.
    """
    order = np.argsort(digests[:, 0], kind="stable")
    is_repeat, is_copied = np.zeros((2, len(order)), bool)
    is_repeat[order[1:]] = is_copied[order[:-1]] = (
        digests[order[1:]] == digests[order[:-1]]
    ).all(axis=1)
    continues_run = np.zeros(len(order) + 1, bool)
    continues_run[1:-1] = (
        is_repeat[1:]
        & is_repeat[:-1]
        & (text_ids[1:] == text_ids[:-1])
        & (starts[1:] <= ends[:-1])
    )
    run_starts = np.flatnonzero(~continues_run[:-1])
    run_ends = np.flatnonzero(~continues_run[1:])
    doc_ids, text_hashes = keys[text_ids[run_starts]].T
    return pa.record_batch(
        {
            "digest": np.where(
                is_repeat[run_starts], doc_ids ^ text_hashes, digests[run_starts, 0]
            ),
            "digest_rest": digests[run_starts, 1].astype(np.int32),
            "place": doc_ids,
            "version": text_hashes,
            "start": starts[run_starts].astype(np.int32),
            "end": ends[run_ends].astype(np.int32),
            "is_repeat": is_repeat[run_starts],
            "is_copied": is_copied[run_starts],
        }
    )


def _digest_window_spec() -> WindowSpec:
    return Window.partitionBy("digest", "digest_rest").orderBy(*_OCCURRENCE_KEY)


def _all_duplicate_occurrences(digests: DataFrame) -> DataFrame:
    """Return every occurrence of each duplicated digest, including the first."""
    occurrence = F.struct(*_OCCURRENCE_KEY)
    has_duplicates = (F.rank().over(_digest_window_spec()) > 1) | (
        F.lead(occurrence).over(_digest_window_spec()) != occurrence
    )
    flagged = digests.withColumn(
        "is_shared", F.col("is_repeat") | F.col("is_copied") | has_duplicates
    )
    return flagged.where("is_shared").select(*_OCCURRENCE_KEY, "end")


def _later_occurrences(digests: DataFrame) -> DataFrame:
    ranked = digests.withColumn("rank", F.rank().over(_digest_window_spec()))
    return ranked.where(F.col("is_repeat") | (F.col("rank") > 1)).select(
        *_OCCURRENCE_KEY, "end"
    )


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, returning one row per document with their ``starts`` and ``ends``."""
    preceding = (
        Window.partitionBy("place", "version")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = spans.withColumn("reached", F.max("end").over(preceding))
    is_new_span = F.col("reached").isNull() | (F.col("start") > F.col("reached"))
    merged = with_max_end.groupBy("place", "version").agg(
        F.sort_array(F.collect_list(F.when(is_new_span, F.col("start")))).alias(
            "starts"
        ),
        F.array_append(
            F.sort_array(F.collect_list(F.when(is_new_span, F.col("reached")))),
            F.max("end"),
        ).alias("ends"),
    )
    return merged.select(F.struct("place", "version").alias("key"), "starts", "ends")


def _remove_spans(text: Column, starts: Column, ends: Column) -> Column:
    def concat_remaining(data: Column) -> Column:
        gaps = (F.array_prepend(ends, 0), F.array_append(starts, F.length(data)))
        segments = F.zip_with(
            *gaps,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string")
        )
        return F.array_join(segments, "")

    removed = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    removed = F.coalesce(removed, F.array())
    # Bind the bytes to a lambda variable so the text is converted once instead of once per span.
    deduplicated = F.transform(
        F.array(sanitized_text(text).cast("binary")), concat_remaining
    )[0]
    return F.struct(
        F.when(starts.isNull(), text).otherwise(deduplicated).alias("text"),
        removed.alias("removed"),
        F.aggregate(
            removed,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ).alias("n_removed_bytes"),
    )
