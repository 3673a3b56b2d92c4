"""Tests for the string kernel against a reference, and for the toxicity classifier on held-out texts. The toxic sentences are synthetic."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakemart.llm import queries
from lakemart.llm.split_words import SplitWordMatcher
from lakemart.llm.string_kernel import DECAY, MAX_SKIPS, ORDERS, KernelSvm, Landmarks
from lakemart.llm.tables import load
from lakemart.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labels_df,
    prose,
    write_tables,
)
from tests.support import assert_results_equal, collect_sorted_rows

INSULTS = ["idiot", "moron", "stupid", "worthless"]
LOOKALIKES = ["idiom", "more", "study", "worth"]
WORDS = ["idiot", "idxiot", "idiom", "aaaaaa", "a", "é梦é", "banana", "bandana"]


def reference_kernel(left_word: str, right_word: str) -> float:
    def vectorize(word: str) -> Counter:
        chars, weights = f"^{word}$", Counter()
        for order in ORDERS:
            for indices in itertools.combinations(range(len(chars)), order):
                if (skips := indices[-1] - indices[0] + 1 - order) <= MAX_SKIPS:
                    weights[tuple(chars[index] for index in indices)] += DECAY**skips
        return weights

    left = vectorize(left_word)
    right = vectorize(right_word)
    return (
        sum(left[key] * right[key] for key in left)
        / math.hypot(*left.values())
        / math.hypot(*right.values())
    )


def make_sentence(seed: int, insult: str = "", n_words: int = 12) -> str:
    words = prose(seed, n_words).split()
    words.insert(random.Random(seed).randint(0, n_words), insult)
    return " ".join(words)


def make_labelled_sentences(n_sentences: int) -> list[tuple[int, str, int]]:
    return [
        (
            n,
            make_sentence(n, (LOOKALIKES if n % 3 else INSULTS)[n % 4]),
            int(n % 3 == 0),
        )
        for n in range(n_sentences)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_sentences(300)
    return fit_toxicity(
        make_documents_df(spark, [row[:2] for row in rows]),
        make_labels_df(spark, [row[::2] for row in rows]),
    )


def test_subsequence_kernel_matches_reference():
    expected = np.array(
        [[reference_kernel(word, landmark) for landmark in WORDS[:5]] for word in WORDS]
    )
    assert Landmarks(WORDS[:5]).kernel(WORDS * 300) == pytest.approx(
        np.tile(expected, (300, 1))
    )


def test_nystrom_approximation_is_exact_on_landmarks_and_reduces_to_one_weight_vector():
    landmarks = Landmarks(WORDS[:5])
    coefficients = np.arange(5.0) - 2
    features = landmarks.kernel(WORDS) @ landmarks.whitening()
    assert features @ features[:5].T == pytest.approx(landmarks.kernel(WORDS))
    svm = KernelSvm(landmarks.codes, landmarks.combined(coefficients), bias=0.5)
    assert svm.margins(WORDS) == pytest.approx(
        landmarks.kernel(WORDS) @ coefficients + 0.5
    )


def test_flags_obfuscated_insults_but_not_clean_sentences(spark, model):
    obfuscated_insults = [
        "IDIOT!",
        "i.d.i.o.t",
        "m o r o n",
        "stu-pid",
        "id1iot",
        "idiiot",
        "morxon",
        "stuupid",
        "worthhlesss",
    ]
    texts = [
        make_sentence(500 + n, insult)
        for n, insult in enumerate([*obfuscated_insults, *[""] * 100, *LOOKALIKES])
    ]
    scores = collect_sorted_rows(
        score_toxicity(make_documents_df(spark, enumerate(texts)), model),
        "doc_id",
        "score",
    )
    assert [doc_id for doc_id, score in scores if score >= 0.3] == list(
        range(len(obfuscated_insults))
    )


def test_flags_whitespace_split_insults_within_but_not_across_documents(spark, model):
    split_insults = ["id iot", "Mo ron!", "stu - pid", "wor\nthl ess"]
    texts = [
        *(make_sentence(600 + n, insult) for n, insult in enumerate(split_insults)),
        f"{prose(1, 9)} mo",
        f"ron {prose(2, 9)}",
    ]
    scored = collect_sorted_rows(
        score_toxicity(make_documents_df(spark, enumerate(texts)).coalesce(1), model)
    )
    assert [word if score >= 0.3 else None for _, _, score, word in scored] == [
        *INSULTS,
        None,
        None,
    ]


def test_split_word_matcher_matches_reference():
    rng = random.Random(0)
    vocab = ["", "a", "b", "ab", "ba", "bb", "c"]
    matcher = SplitWordMatcher(
        sought=("aab", "abab", "ababb", "bba"), ordinary=("a", "ab")
    )
    for n_words in range(100):
        word_ids, doc_ids = rng.choices(range(len(vocab)), k=n_words), sorted(
            rng.choices(range(5), k=n_words)
        )
        expected = {}
        for first, last in itertools.combinations(range(n_words), 2):
            parts = [vocab[word_id] for word_id in word_ids[first : last + 1]]
            has_uncommon_part = not {"", *matcher.ordinary}.issuperset(parts)
            if (
                parts[0]
                and parts[-1]
                and doc_ids[first] == doc_ids[last]
                and has_uncommon_part
                and "".join(parts) in matcher.sought
            ):
                expected[first] = "".join(parts)
        assert (
            matcher.find(
                pa.array(vocab), np.array(word_ids, int), np.array(doc_ids, int)
            )
            == expected
        )


def test_flags_insult_at_end_of_long_text_but_not_edge_case_texts(spark, model):
    scored = score_toxicity(
        make_documents_df(
            spark, enumerate([f"{prose(1, 30_000)} moron", *EDGE_CASE_TEXTS])
        ),
        model,
    )
    long_text_row, *edge_case_rows = collect_sorted_rows(
        scored, "doc_id", "score", "worst_word"
    )
    assert long_text_row[1] >= 0.3 and long_text_row[2] == "moron"
    assert all(0 <= score < 0.3 and word is None for _, score, word in edge_case_rows)


@pytest.mark.parametrize(
    "marks", [[], [(0, 0)], [(0, 1)]], ids=["none", "only_clean", "only_toxic"]
)
def test_empty_or_single_class_labels_produce_valid_scores(spark, marks):
    docs = make_documents_df(spark, [(0, make_sentence(0)), (1, None)])
    assert (
        score_toxicity(docs, fit_toxicity(docs, make_labels_df(spark, marks)))
        .where("score BETWEEN 0 AND 1")
        .count()
        == 2
    )


def test_held_out_recall_and_false_positives_meet_targets(spark, sample_tables):
    scores = queries.toxicity_scores(spark, sample_tables).join(
        load(spark, sample_tables, "labels"), "doc_id"
    )
    confusion = Counter(
        collect_sorted_rows(scores.where("held_out"), "toxic", "predicted")
    )
    assert (
        confusion[1, 1] >= 0.75 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] <= 0.03 * confusion[0, 0]
    )


def test_held_out_labels_do_not_leak(spark, tmp_path_factory):
    rows = make_labelled_sentences(90)

    def compute_scores(flip_held_out: bool):
        labels = [
            (n, 1, toxic ^ (flip_held_out and zlib.crc32(str(n).encode()) % 4 == 2))
            for n, _, toxic in rows
        ]
        folder = write_tables(
            tmp_path_factory.mktemp("tables"),
            documents=[row[:2] for row in rows],
            labels=labels,
        )
        return queries.toxicity_scores(spark, folder)

    assert_results_equal(compute_scores(False), compute_scores(True))
