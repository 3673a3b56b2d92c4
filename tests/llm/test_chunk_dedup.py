"""Tests for chunking and duplicate span removal, checked against a byte-by-byte reference implementation."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from lakemart.llm import queries
from lakemart.llm.arrays import Texts, Words
from lakemart.llm.chunk_dedup import (
    GEAR,
    MAX_CHUNK_WORDS,
    MIN_WORDS,
    chunk_bounds,
    remove_duplicate_spans,
)
from lakemart.llm.tables import load
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import LARGE_DATA_CONF, sort_rows, collect_sorted_rows, settings

SMALL_BATCH_CONF = {
    **LARGE_DATA_CONF,
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}
REACH_WORDS = 44


def reference_chunk_boundaries(data: bytes, word_ends: list[int]) -> list[int]:
    rolling_hashes, gear = [0], GEAR.tolist()
    for byte in data:
        rolling_hashes.append(((rolling_hashes[-1] << 1) + gear[byte]) & 0xFFFF)
    windows = (
        range(start, start + MAX_CHUNK_WORDS)
        for start in range(len(word_ends) - MAX_CHUNK_WORDS + 1)
    )
    return sorted(
        {0, len(word_ends)}
        | {
            1 + min(window, key=lambda n: (rolling_hashes[word_ends[n]], -n))
            for window in windows
        }
    )


def reference_passages(text: str | None) -> list[tuple[bytes, int, int]]:
    data = (text or "").encode()
    words = list(re.finditer(rb"\S+", data))
    passages = []
    boundaries = reference_chunk_boundaries(data, [word.end() for word in words])
    for index, start in enumerate(boundaries):
        end = next(
            (
                boundary
                for boundary in boundaries[index : index + MIN_WORDS + 1]
                if boundary >= start + MIN_WORDS
            ),
            None,
        )
        if end is not None:
            passages.append(
                (data[words[start].start() : words[end - 1].end()], start, end)
            )
    return passages


def reference_dedup(rows: list[tuple[int, str | None]]) -> list[tuple[int, str | None]]:
    passages = {doc_id: reference_passages(text) for doc_id, text in rows}
    passage_counts = Counter(
        passage for doc_passages in passages.values() for passage, _, _ in doc_passages
    )
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        words, removed_offsets, candidate_starts = (
            list(re.finditer(rb"\S+", data)),
            set(),
            set(),
        )
        word_offsets = [*(word.start() for word in words), len(data)]
        for passage, start, end in passages[doc_id]:
            if passage_counts[passage] > 1:
                candidate_starts.update(
                    range(
                        max(start - REACH_WORDS, 0),
                        min(end + REACH_WORDS, len(words)) - MIN_WORDS + 1,
                    )
                )
        for start in sorted(candidate_starts):
            window = data[word_offsets[start] : words[start + MIN_WORDS - 1].end()]
            removed_offsets.update(
                range(word_offsets[start], word_offsets[start + MIN_WORDS])
                if window in seen
                else ()
            )
            seen.add(window)
        results.append(
            (
                doc_id,
                text
                and bytes(
                    byte for n, byte in enumerate(data) if n not in removed_offsets
                ).decode(),
            )
        )
    return results


def split_into_chunks(text: str) -> list[tuple]:
    bounds = chunk_bounds(Words(Texts.of(pa.array([text]))), MAX_CHUNK_WORDS)
    return [tuple(text.split()[start:end]) for start, end in zip(bounds, bounds[1:])]


def test_insertion_changes_only_nearby_chunks():
    text = prose(1, 2_000)
    before = split_into_chunks(text)
    after = split_into_chunks(f"{text[:500]} some new words {text[500:]}")
    assert max(map(len, before)) <= MAX_CHUNK_WORDS and len(set(map(len, before))) > 5
    assert len(set(before) - set(after)) <= 5


@pytest.mark.parametrize(
    "changes", [{}, SMALL_BATCH_CONF], ids=["broadcast", "shuffled"]
)
def test_dedup_matches_reference(spark, changes):
    rng = random.Random(0)
    passages = [prose(n, 15 + 9 * n) for n in range(8)]
    texts = [
        " ".join(rng.choices([*passages, prose(100 + n, 30)], k=3)) for n in range(60)
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *[prose(999)] * 30]))
    with settings(spark, changes):
        assert collect_sorted_rows(
            remove_duplicate_spans(make_documents_df(spark, rows[::-1])),
            "doc_id",
            "text",
        ) == reference_dedup(rows)


def test_removes_fifty_word_duplicates_and_keeps_spans_below_min_words(spark):
    passages = [prose(n, 50 if n % 2 else MIN_WORDS - 1) for n in range(400)]
    rows = [
        (
            n,
            f"{prose(1_000 + n, 30)} <{n} {passages[n % 400]} {n}> {prose(2_000 + n, 30)}",
        )
        for n in range(800)
    ]
    for doc_id, text, removed, n_bytes in collect_sorted_rows(
        remove_duplicate_spans(make_documents_df(spark, rows))
    ):
        assert len(removed) == (doc_id >= 400 and doc_id % 2 == 1)
        assert f"<{doc_id} " in text and f"{doc_id}>" in text
        assert len(rows[doc_id][1].encode()) - len(text.encode()) == n_bytes


@pytest.mark.parametrize(
    "changes", [{}, SMALL_BATCH_CONF], ids=["broadcast", "shuffled"]
)
def test_removes_entire_duplicate_span_when_its_middle_appeared_earlier(spark, changes):
    rows, expected = [], []
    for n in range(0, 120, 3):
        middle = prose(n, 50 + n // 3)
        prefix = f"({n} opens"
        suffix = f"closes {n})"
        full_span = f"{prefix} {middle} {suffix}"
        for doc_id, (input_span, expected_span) in enumerate(
            [
                (middle, f"{middle} "),
                (full_span, f"{prefix} {suffix} "),
                (full_span, ""),
            ],
            n,
        ):
            before = f"{prose(1_000 + doc_id, 30)} <{doc_id} "
            after = f"{doc_id}> {prose(2_000 + doc_id, 30)}"
            rows.append((doc_id, f"{before}{input_span} {after}"))
            expected.append((doc_id, f"{before}{expected_span}{after}"))
    with settings(spark, changes):
        assert (
            collect_sorted_rows(
                remove_duplicate_spans(make_documents_df(spark, rows)), "doc_id", "text"
            )
            == expected
        )


@pytest.mark.parametrize(
    "changes", [{}, SMALL_BATCH_CONF], ids=["broadcast", "shuffled"]
)
def test_duplicate_rows_count_as_one_document_and_null_ids_rank_last(spark, changes):
    text = prose(1, MIN_WORDS)
    with settings(spark, changes):
        result = remove_duplicate_spans(
            make_documents_df(spark, [(None, text), (7, text), *[(5, text)] * 20])
        )
        assert collect_sorted_rows(result, "doc_id", "text") == sort_rows(
            [(None, ""), (7, ""), *[(5, text)] * 20]
        )


def test_sample_documents_match_reference(spark, sample_tables):
    rows = collect_sorted_rows(
        load(spark, sample_tables, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.texts_without_repeats(spark, sample_tables), "doc_id", "text"
    ) == reference_dedup(rows)
