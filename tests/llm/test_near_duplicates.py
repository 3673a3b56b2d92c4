"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakemart.llm import near_duplicates, queries
from lakemart.llm.minhash import SIGNATURE_TYPE, ShingleSimilarity, estimated_similarity
from lakemart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from lakemart.llm.rare_shingles import rare_shingle_buckets
from lakemart.llm.tables import load
from lakemart.llm.workers import batch_udf
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    LARGE_DATA_CONF,
    frame,
    sort_rows,
    collect_sorted_rows,
    settings,
)


def shingles(text: str | None, size: int) -> set:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[n : n + size]) for n in range(max(len(words) - size + 1, 1))
    } - {()}


def brute_force_duplicate_groups(
    rows: list[tuple], size: int = 5, threshold_percent: int = 80
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if right_id not in groups[left_id] and not left.isdisjoint(right):
            if 100 * len(left & right) >= threshold_percent * len(left | right):
                groups |= dict.fromkeys(
                    groups[left_id] | groups[right_id],
                    groups[left_id] | groups[right_id],
                )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in sorted(groups.items())
    ]


def test_minhash_estimate_is_unbiased_and_never_rejects_similar_pairs(spark):
    pairs = [
        (prose(n, 200), replace_words(prose(n, 200), n, n % 40)) for n in range(300)
    ] + [(prose(1), prose(2))]
    signature_udf = batch_udf(spark, ShingleSimilarity().signatures, SIGNATURE_TYPE)
    signatures = frame(spark, "a string, b string", pairs).withColumns(
        {"x": signature_udf("a"), "y": signature_udf("b")}
    )
    errors = []
    for a, b, estimate, is_candidate in signatures.select(
        "a",
        "b",
        estimated_similarity("x", "y"),
        ShingleSimilarity().plausible("x", "y"),
    ).collect():
        jaccard = len(shingles(a, 5) & shingles(b, 5)) / len(
            shingles(a, 5) | shingles(b, 5)
        )
        assert is_candidate == (jaccard >= 0.8) or 0.72 < jaccard < 0.8
        errors.append(estimate - jaccard)
    assert abs(sum(errors) / len(errors)) < 0.01 and max(map(abs, errors)) < 0.16


def test_large_cluster_of_edited_copies_matches_brute_force(spark, monkeypatch):
    """The original text is absent, so pivot comparisons leave many groups that a later step must connect."""
    monkeypatch.setattr(near_duplicates, "FIRST_PARTNERS", 2)
    monkeypatch.setattr(near_duplicates, "HOSTS_PER_BLOCK", 4)
    variants = [replace_words(prose(1, 200), n, 2 + n % 3) for n in range(25)]
    texts = [replace_words(variants[n % 25], 100 + n, n % 5) for n in range(400)] + [
        prose(n) for n in range(2, 50)
    ]
    with settings(spark, LARGE_DATA_CONF):
        groups = collect_sorted_rows(
            near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
        )
    assert groups == brute_force_duplicate_groups(list(enumerate(texts)))


def test_skewed_pivot_join_is_distributed_across_partitions_without_aqe(spark):
    pairs = spark.range(1, 4_000).selectExpr("id AS node", "id DIV 3900 AS other")
    candidates = spark.range(4_000).selectExpr("id AS doc_id", "string(id) AS text")
    no_aqe_conf = {
        **LARGE_DATA_CONF,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, no_aqe_conf):
        joined = near_duplicates._join_pair_endpoints(
            pairs, candidates, "text"
        ).withColumn("task", F.spark_partition_id())
        rows = joined.collect()
    assert sorted(
        (int(row.of_node), int(row.of_other)) for row in rows
    ) == collect_sorted_rows(pairs)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


@pytest.mark.parametrize("percent", [50, 80])
def test_similar_pairs_share_a_rare_shingle_bucket(spark, percent):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(40)]
    word_sets = [
        set(rng.sample(words[:size], size - rng.randint(0, size // 4)))
        for size in [*range(1, 41)] * 5
    ]
    probe_buckets = defaultdict(set)
    index_buckets = defaultdict(set)
    docs = make_documents_df(spark, enumerate(map(" ".join, word_sets)))
    for bucket, doc_id, is_indexed in rare_shingle_buckets(
        docs, ShingleSimilarity(1, percent)
    ).collect():
        probe_buckets[doc_id].add(bucket)
        index_buckets[doc_id].update([bucket] * is_indexed)
    for (small_id, small), (large_id, large) in itertools.permutations(
        enumerate(word_sets), 2
    ):
        if len(small) <= len(large) and 100 * len(small & large) >= percent * len(
            small | large
        ):
            assert index_buckets[small_id] & probe_buckets[large_id]


def test_shared_boilerplate_produces_no_candidate_pairs(spark):
    pages = make_documents_df(
        spark, [(n, f"{prose(0, 150)} own{n} {prose(n, 25)}") for n in range(1, 300)]
    )
    assert rare_shingle_buckets(pages, ShingleSimilarity()).where("is_host").isEmpty()


def test_grouping_is_transitive_and_threshold_is_exact(spark):
    words = [f"w{n}" for n in range(1_000)]
    chain = [words[start : start + 90] for start in range(0, 400, 10)]
    below_threshold = [words[600:689], words[610:699]]
    rows = [
        (n * 7 % 43, " ".join(text)) for n, text in enumerate(chain + below_threshold)
    ]
    groups = collect_sorted_rows(
        near_duplicate_groups(
            make_documents_df(spark, rows), ShingleSimilarity(shingle_words=1)
        )
    )
    assert (
        groups == brute_force_duplicate_groups(rows, size=1)
        and sum(is_kept for *_, is_kept in groups) == 3
    )


def test_edge_case_texts_are_grouped_only_by_word_shingles(spark):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "WORD\n",
                "É 🙂 梦\0",
                "two words",
                "words two",
            ]
        )
    )
    assert collect_sorted_rows(
        near_duplicate_groups(with_conflicting_columns(make_documents_df(spark, rows)))
    ) == brute_force_duplicate_groups(rows)


def test_handles_null_and_duplicate_ids(spark):
    short_text, long_text = prose(1, 10), prose(2, 20)
    docs = make_documents_df(
        spark,
        [
            (None, short_text),
            (1, short_text),
            (1, short_text),
            (1, long_text),
            (2, long_text),
            (3, None),
            (3, None),
        ],
    )
    expected = [
        (None, None, True),
        *[(1, 1, True)] * 3,
        (2, 1, False),
        *[(3, 3, True)] * 2,
    ]
    assert (
        collect_sorted_rows(
            near_duplicate_groups(docs), "doc_id", "component_id", "kept"
        )
        == expected
    )
    assert collect_sorted_rows(
        drop_near_duplicates(docs.withColumn("kept", F.lit("mine")))
    ) == sort_rows(
        [(None, short_text, "mine"), (1, long_text, "mine"), (3, None, "mine")]
    )


def test_sample_document_groups_match_brute_force(spark, sample_tables):
    rows = collect_sorted_rows(
        load(spark, sample_tables, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.near_duplicate_components(spark, sample_tables)
    ) == brute_force_duplicate_groups(rows, size=4)
