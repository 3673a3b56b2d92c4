"""Tests for the quality ranker on held-out documents, and for its quantile thresholds against sorted values."""

import zlib

import numpy as np
import pytest

from lakemart.llm import queries
from lakemart.llm.quality_ranker import (
    Ranker,
    fit_ranker,
    preferences_from_labels,
    compute_quantile_threshold,
    with_strength,
    with_verdict,
)
from lakemart.llm.tables import SCHEMAS, load
from lakemart.llm.training import fit_linear, logistic_loss, valid_binary_labels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    make_labels_df,
    prose,
    write_tables,
)
from tests.support import assert_results_equal, frame, collect_sorted_rows


def test_logistic_loss_recovers_log_odds():
    weights = fit_linear(
        np.array([[1.0], [-1.0]]),
        np.array([3_000.0, 1_000.0]),
        logistic_loss,
        penalty=0,
    )
    assert weights[0] == pytest.approx(np.log(3), abs=1e-3)


def test_graded_preferences_rank_held_out_documents(spark):
    def make_noisy_text(seed: int) -> str:
        return " ".join(
            f"{word}###" if n % 4 < seed % 4 else word
            for n, word in enumerate(prose(seed).split())
        )

    docs = make_documents_df(spark, [(n, make_noisy_text(n)) for n in range(160)])
    pairs = [(n, n + 1) for n in range(120) if n % 4 < 3] + [(None, 1), (2, 9_999)]
    ranker = fit_ranker(docs, frame(spark, "winner bigint, loser bigint", pairs))
    held_out = collect_sorted_rows(
        with_strength(docs.where("doc_id >= 120"), ranker), "strength", "doc_id"
    )
    assert [doc_id % 4 for _, doc_id in held_out] == sorted(
        [0, 1, 2, 3] * 10, reverse=True
    )


def test_preference_pairs_are_capped_and_prefer_the_positive_label(spark):
    pairs = collect_sorted_rows(
        preferences_from_labels(
            make_labels_df(spark, [(n, n % 2) for n in range(500)]), 20, partners=3
        )
    )
    assert len(pairs) == 60 and all(
        (winner % 2, loser % 2) == (1, 0) for winner, loser in pairs
    )


def test_drops_null_non_binary_and_conflicting_labels(spark):
    rows = [(None, 1), (1, None), (2, 7), (3, 0), (3, 1), (4, 1), (4, 1), (5, 0)]
    assert collect_sorted_rows(
        valid_binary_labels(frame(spark, SCHEMAS["labels"], rows), "quality")
    ) == [(4, 1), (5, 0)]


@pytest.mark.parametrize(
    "level, n_rejected", [(0, 0), (0.1, 1), (0.3, 1), (0.5, 5), (0.75, 7), (1, 10)]
)
def test_fixed_quantile_threshold_does_not_split_ties(spark, level, n_rejected):
    scored = frame(
        spark,
        "strength double",
        [(value,) for value in [-9, 0, 0, 0, 0, 1, 2, 3, 4, 900]],
    )
    threshold = compute_quantile_threshold(scored, Ranker(np.zeros(1), (0, 1)), level)
    predictions = collect_sorted_rows(
        with_verdict(scored, threshold, score_at_cut=0.3), "score", "kept"
    )
    assert [is_kept for _, is_kept in predictions] == [False] * n_rejected + [True] * (
        10 - n_rejected
    )
    assert threshold.level == n_rejected / 10 and all(
        is_kept == (score >= 0.3) for score, is_kept in predictions
    )


@pytest.mark.parametrize("n_bad", [0, 25])
def test_tuned_quantile_matches_low_quality_fraction(spark, n_bad):
    train_docs = make_documents_df(
        spark, [(n, prose(n) if n % 4 else junk(n)) for n in range(60)]
    )
    ranker = fit_ranker(
        train_docs,
        preferences_from_labels(
            make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(60)])
        ),
    )
    scored = with_strength(
        make_documents_df(
            spark, [(n, (junk if n < n_bad else prose)(100 + n)) for n in range(50)]
        ),
        ranker,
    )
    threshold = compute_quantile_threshold(scored, ranker)
    assert threshold.level == n_bad / 50
    assert collect_sorted_rows(with_verdict(scored, threshold), "doc_id", "kept") == [
        (n, n >= n_bad) for n in range(50)
    ]


def test_held_out_accuracy_meets_target(spark, sample_tables):
    scores = queries.quality_scores(spark, sample_tables)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores.collect()
    )
    held_out = (
        scores.where("held_out")
        .join(load(spark, sample_tables, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in held_out]) >= 0.97


def test_held_out_labels_do_not_leak_and_edge_case_texts_are_scored(
    spark, tmp_path_factory
):
    texts = [prose(n) if n % 3 else junk(n) for n in range(40)] + EDGE_CASE_TEXTS

    def compute_scores(flip_held_out: bool):
        labels = [
            (
                n,
                int(
                    (n % 3 > 0)
                    != (flip_held_out and zlib.crc32(str(n).encode()) % 5 == 0)
                ),
            )
            for n in range(40)
        ]
        folder = write_tables(
            tmp_path_factory.mktemp("tables"), documents=enumerate(texts), labels=labels
        )
        return queries.quality_scores(spark, folder)

    baseline = compute_scores(False)
    assert_results_equal(baseline, compute_scores(True))
    assert baseline.where("score BETWEEN 0 AND 1").count() == len(texts)
