"""Tests for decontamination by greedy tiling, checked against a brute-force reference. The benchmark items are synthetic."""

import itertools
import random

import numpy as np
import pytest

from lakemart.llm import queries
from lakemart.llm.arrays import mix64
from lakemart.llm.decontamination import (
    MIN_MATCH,
    benchmark_matches,
    flag_contamination,
    greedy_tiles,
)
from lakemart.llm.tables import SCHEMAS, load
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose, split_words
from tests.support import (
    LARGE_DATA_CONF,
    frame,
    sort_rows,
    collect_sorted_rows,
    settings,
)


def reference_tiles(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = list(item), list(doc), []

    def match_length(item_start: int, doc_start: int) -> int:
        pairs = zip(item[item_start:], doc[doc_start:])
        return len(
            list(
                itertools.takewhile(
                    lambda pair: pair[0] == pair[1] and pair[0] is not None, pairs
                )
            )
        )

    while candidates := [
        (i, j)
        for i, item_token in enumerate(item)
        for j, doc_token in enumerate(doc)
        if item_token == doc_token
    ]:
        item_start, doc_start = max(
            candidates, key=lambda candidate: match_length(*candidate)
        )
        if (length := match_length(item_start, doc_start)) < min_match:
            break
        item[item_start : item_start + length] = doc[doc_start : doc_start + length] = [
            None
        ] * length
        tiles.append((item_start, doc_start, length))
    return tiles


def tokenize(text: str) -> list[str]:
    return list(
        filter(
            None,
            ("".join(filter(str.isalnum, word.lower())) for word in split_words(text)),
        )
    )


def test_greedy_tiles_match_reference():
    rng = random.Random(0)
    for _ in range(200):
        item = rng.choices(range(rng.randint(1, 4)), k=rng.randint(0, 45))
        doc = (
            rng.choices(range(3), k=rng.randint(0, 20))
            + item[rng.randint(0, 45) :]
            + item[:7]
        )
        min_match = rng.randint(1, 5)
        assert greedy_tiles(
            mix64(np.array(item)), mix64(np.array(doc)), min_match
        ) == reference_tiles(item, doc, min_match)


@pytest.mark.parametrize(
    "changes", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_seed_matching_finds_all_pairs_when_items_share_a_template(spark, changes):
    rng = random.Random(1)
    template = "which of the following is true".split()
    items = [template + tokenize(prose(n, 4 + n)) for n in range(25)]
    docs = [
        sum((item[rng.randint(0, 9) :][:14] for item in rng.choices(items, k=3)), [])
        for _ in range(40)
    ]
    coverage_by_pair = {
        (doc_id, item_id): sum(
            tile[2] for tile in reference_tiles(item, doc, MIN_MATCH)
        )
        / len(item)
        for (doc_id, doc), (item_id, item) in itertools.product(
            enumerate(docs), enumerate(items)
        )
    }
    benchmark = frame(spark, SCHEMAS["benchmark"], enumerate(map(" ".join, items)))
    with settings(spark, changes):
        matches = benchmark_matches(
            make_documents_df(spark, enumerate(map(" ".join, docs))), benchmark
        )
        actual = collect_sorted_rows(
            matches.select("key.doc_id", "item_id", "coverage")
        )
    assert len(actual) > 40 and actual == [
        (*pair, coverage)
        for pair, coverage in coverage_by_pair.items()
        if coverage >= 0.5
    ]


def test_flags_reordered_and_reformatted_items_but_not_repeated_fragments(spark):
    words = [f"word{n}" for n in range(30)]
    reordered = " and then ".join(
        ", ".join(words[n : n + 5]).upper() for n in (25, 5, 15, 0, 20, 10)
    )
    rows = [
        (1, f"{prose(1, 30_000)} {reordered}"),
        (2, " ".join(words[:8] * 9)),
        (3, " ".join(words[::-1])),
    ]
    benchmark = frame(spark, SCHEMAS["benchmark"], [(7, " ".join(words))])
    flagged = flag_contamination(make_documents_df(spark, rows), benchmark)
    expected = [(1, True, 7, 1.0), (2, False, None, None), (3, False, None, None)]
    assert (
        collect_sorted_rows(flagged, "doc_id", "contaminated", "item_id", "coverage")
        == expected
    )


def test_finds_all_matches_when_skewed_to_one_item(spark):
    items = [prose(n, 30) for n in range(5)]
    rows = [
        (n, f"{prose(100 + n, 20)} {'' if n % 3 else items[2]}") for n in range(600)
    ]
    with settings(spark, LARGE_DATA_CONF):
        flagged = flag_contamination(
            make_documents_df(spark, rows),
            frame(spark, SCHEMAS["benchmark"], enumerate(items)),
        )
        actual = collect_sorted_rows(flagged, "doc_id", "n_items", "item_id")
    assert actual == [(n, 0, None) if n % 3 else (n, 1, 2) for n in range(600)]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    item = prose(1, 30)
    items = [(5, item), (5, item), (4, item), (None, None), (1, "word"), (2, "")]
    benchmark = frame(spark, SCHEMAS["benchmark"], items)
    rows = [
        (None, item),
        (1, item),
        (1, item),
        (1, prose(2)),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    flagged = flag_contamination(make_documents_df(spark, rows), benchmark)
    expected = [
        (doc_id, *((2, 4) if text == item else (0, None))) for doc_id, text in rows
    ]
    assert collect_sorted_rows(flagged, "doc_id", "n_items", "item_id") == sort_rows(
        expected
    )
    assert (
        flag_contamination(make_documents_df(spark, rows), benchmark.limit(0))
        .where("contaminated")
        .isEmpty()
    )


def test_flags_all_exact_matches_and_few_other_documents(spark, sample_tables):
    items = [
        " ".join(tokenize(text))
        for (text,) in collect_sorted_rows(
            load(spark, sample_tables, "benchmark"), "text"
        )
    ]
    docs = collect_sorted_rows(
        load(spark, sample_tables, "documents"), "doc_id", "text"
    )
    exact_match_ids = {
        doc_id
        for doc_id, text in docs
        if any(map(" ".join(tokenize(text)).__contains__, items))
    }
    results = queries.benchmark_contamination(spark, sample_tables).collect()
    flagged_ids = {row.doc_id for row in results if row.contaminated}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.3 * len(exact_match_ids)
    )
