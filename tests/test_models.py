"""Model tests covering holdout accuracy, minimal training data and data leakage."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemart.analytics.sql import SALARY
from lakemart.models import families, forecast, markets, salary, titles
from lakemart.sources.tables import load
from tests.support import (
    LARGE_DATA_CONF,
    assert_results_equal,
    frame,
    make_posting,
    collect_sorted_rows,
    run_sql,
    settings,
)

CUTOFF = datetime(2024, 7, 1)
TEXTS_SCHEMA = "title string, skills string, job_description string"
NORMALIZED_TITLE_SQL = "nullif(lower(trim(job_title, ' ')), '')"


def split_by_time(folder: str, label_expr: str) -> tuple[list, dict]:
    """Return the training labels and a job_id-to-label mapping for the held-out or unlabeled postings."""
    dedup_clause = (
        "QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY collected_at DESC) = 1"
    )
    rows = collect_sorted_rows(
        run_sql(
            folder,
            f"SELECT job_id, collected_at, {label_expr} FROM job_postings {dedup_clause}",
        )
    )
    train_labels = [
        label for _, time, label in rows if time < CUTOFF and label is not None
    ]
    return train_labels, {
        job_id: label for job_id, time, label in rows if time >= CUTOFF or label is None
    }


def mask_after_cutoff(postings, column: str, value: str):
    return postings.withColumn(
        column,
        F.when(F.expr(f"collected_at < '{CUTOFF}'"), F.col(column)).otherwise(value),
    )


def test_salary_model_outperforms_mean_baseline(spark, sample_tables):
    train_labels, holdout_labels = split_by_time(sample_tables, SALARY)
    rows = collect_sorted_rows(salary.salary_imputation_model(spark, sample_tables))
    assert [row[:2] for row in rows] == sorted(holdout_labels.items())
    assert all(math.isfinite(predicted) for _, _, predicted in rows)
    actual, predicted = np.array([row[1:] for row in rows if row[1] is not None]).T
    assert (
        np.abs(predicted - actual).mean()
        <= 0.4 * np.abs(np.mean(train_labels) - actual).mean()
    )


def test_holdout_salaries_do_not_leak_into_predictions(spark, messy_tables):
    postings = load(spark, messy_tables, "job_postings")
    masked_df = mask_after_cutoff(postings, "salary_range", "$1K-$1K")
    assert_results_equal(
        *(salary.impute_salaries(df).drop("actual_k") for df in (postings, masked_df))
    )


def test_titles_are_recovered_from_skills_and_descriptions(spark, sample_tables):
    train_labels, holdout_labels = split_by_time(sample_tables, NORMALIZED_TITLE_SQL)
    rows = collect_sorted_rows(titles.title_recovery_model(spark, sample_tables))
    assert [row[:2] for row in rows] == sorted(holdout_labels.items())
    assert {predicted for _, _, predicted in rows} <= set(train_labels)
    assert (
        np.mean([actual == predicted for _, actual, predicted in rows if actual])
        >= 0.75
    )


def test_holdout_titles_do_not_leak_into_predictions(spark, messy_tables):
    postings = load(spark, messy_tables, "job_postings")
    masked_df = mask_after_cutoff(postings, "job_title", "Leak")
    assert_results_equal(
        *(
            titles.recover_titles(df).drop("actual_title")
            for df in (postings, masked_df)
        )
    )


@pytest.mark.parametrize(
    "training, expected",
    [([], (None, None)), ([make_posting()], (45.0, "nurse"))],
    ids=["none", "one"],
)
def test_models_handle_minimal_training_data(spark, training, expected):
    unlabeled_posting = {
        "job_id": 2,
        "collected_at": CUTOFF,
        "ingest_date": date(2024, 8, 1),
    }
    postings = frame(spark, "job_postings", [*training, unlabeled_posting])
    assert collect_sorted_rows(salary.impute_salaries(postings)) == [
        (2, None, expected[0])
    ]
    assert collect_sorted_rows(titles.recover_titles(postings)) == [
        (2, None, expected[1])
    ]


def test_title_model_learns_rare_class_and_falls_back_to_majority_class(spark):
    train_df = frame(
        spark,
        TEXTS_SCHEMA,
        [("nurse", "triage", None)] * 5_000 + [("cook", "pastry", None)],
    )
    test_df = frame(
        spark, TEXTS_SCHEMA, [("cook", "pastry", None), ("nurse", "unheard of", None)]
    )
    assert collect_sorted_rows(
        titles.predict_titles(titles.fit_title_model(train_df), test_df)
    ) == [("cook",) * 2, ("nurse",) * 2]


def test_title_model_learns_thousands_of_balanced_classes(spark):
    rows = [
        (f"title {n}", f"skill {n}, teamwork", "Join our team") for n in range(4_100)
    ]
    model = titles.fit_title_model(frame(spark, TEXTS_SCHEMA, rows * 3))
    predictions = titles.predict_titles(model, frame(spark, TEXTS_SCHEMA, rows))
    assert predictions.where("title = predicted_title").count() == 4_100


def test_title_prediction_does_not_shuffle_postings_per_candidate_title(spark, capsys):
    related = [(f"title {n}", f"skill {n}, welding", None) for n in range(200)]
    unrelated = [("nurse", "triage", None)] * 10_000
    model = titles.fit_title_model(frame(spark, TEXTS_SCHEMA, related * 3 + unrelated))
    assert model.where("term = 'skill:welding'").count() == 200
    test_rows = [(job_id, *row) for job_id, row in enumerate(related * 10)]
    predictions = titles.predict_titles(
        model, frame(spark, f"job_id bigint, {TEXTS_SCHEMA}", test_rows)
    )
    assert collect_sorted_rows(predictions) == [
        (job_id, title, title) for job_id, title, _, _ in test_rows
    ]
    predictions.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) <= 4 * len(test_rows)


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 2_000], ids=["one block", "several blocks"]
)
def test_title_prediction_selects_highest_score_and_breaks_ties_by_title(
    spark, block_bytes
):
    rng = random.Random(2)
    skills = [f"skill {k}" for k in range(30)]
    train_skills = [",".join(rng.sample(skills, 3)) for _ in range(12)]
    tied_rows = [
        (f"{letter} {n}", title_skills, None)
        for n, title_skills in enumerate(train_skills)
        for letter in "zéa"
    ]
    model = titles.fit_title_model(frame(spark, TEXTS_SCHEMA, tied_rows * 5))
    test_skills = [rng.sample(skills, n % 6) for n in range(120)]
    weights = model.collect()
    expected = []
    for job_id, posting_skills in enumerate(test_skills):
        terms, scores = {"", *(f"skill:{skill}" for skill in posting_skills)}, {}
        for row in (row for row in weights if row.term in terms):
            scores[row.title] = scores.get(row.title, row.base) + row.weight
        expected.append((job_id, max(sorted(scores), key=scores.get)))
    test_rows = [
        (job_id, ",".join(posting_skills) or None, None)
        for job_id, posting_skills in enumerate(test_skills)
    ]
    test_df = frame(
        spark, "job_id bigint, skills string, job_description string", test_rows
    )
    assert (
        collect_sorted_rows(titles.predict_titles(model, test_df, block_bytes))
        == expected
    )
    assert (
        collect_sorted_rows(titles.predict_titles(model, test_df.limit(0), block_bytes))
        == []
    )


def test_salary_model_learns_rare_country_among_thousands_of_more_frequent_features(
    spark,
):
    common = [make_posting(n, job_title=f"title{n % 2_000}") for n in range(24_000)]
    rare = [
        make_posting(
            -n, job_title=f"title{n}", country="Rare", salary_range="$130K-$140K"
        )
        for n in range(1, 10)
    ]
    holdout = [
        make_posting(10**6 + n, collected_at=CUTOFF, country=name)
        for n, name in enumerate(["Valdoria", "Rare"])
    ]
    predictions = collect_sorted_rows(
        salary.impute_salaries(frame(spark, "job_postings", common + rare + holdout))
    )
    assert [row[2] for row in predictions] == [
        pytest.approx(45, rel=0.05),
        pytest.approx(135, rel=0.15),
    ]


def test_salary_model_uses_only_features_seen_in_training(spark):
    rows = [make_posting(n, job_title=f"title{n % 50}") for n in range(500)]
    model = salary.fit_salary_model(
        frame(spark, "job_postings", rows).withColumn(
            "actual_k", F.expr("job_id % 50D")
        )
    )
    # Two features per title (category and token), four single-valued categorical features, and one for years.
    assert model.regression.numFeatures <= 2 * 50 + 4 + 1
    unseen_df = frame(
        spark,
        "job_postings",
        [make_posting(n, job_title="title40", country=f"New {n}") for n in range(5)],
    )
    predictions = {row.predicted_k for row in model.predict(unseen_df).collect()}
    assert len(predictions) == 1 and predictions.pop() == pytest.approx(40, rel=0.1)


def forecast_error_ratio(postings) -> float:
    """Return the forecast's absolute error relative to a seasonal naive baseline (same month last year)."""
    rows = collect_sorted_rows(
        postings.select(F.upper(F.trim("country")), "collected_at")
    )
    counts = Counter(
        (country, time.date().replace(day=1)) for country, time in rows if country
    )
    countries = {country for country, month in counts if month < CUTOFF.date()}
    result = collect_sorted_rows(forecast.forecast_demand(postings))
    months = [date(2024, month, 1) for month in range(7, 13)]
    actuals = [
        (country, month, counts[country, month])
        for country in sorted(countries)
        for month in months
    ]
    assert [row[:3] for row in result] == actuals
    assert all(0 <= row[3] < math.inf for row in result)
    baseline_error = sum(
        abs(actual - counts[country, month.replace(year=2023)])
        for country, month, actual, _ in result
    )
    return (
        sum(abs(actual - predicted) for _, _, actual, predicted in result)
        / baseline_error
    )


def test_forecast_outperforms_seasonal_naive_baseline_despite_volume_spike(
    spark, sample_tables
):
    postings = load(spark, sample_tables, "job_postings")
    spike_df = frame(
        spark, "job_postings", [make_posting(collected_at=datetime(2024, 6, 3))] * 5_000
    )
    assert forecast_error_ratio(postings) <= 0.85
    assert forecast_error_ratio(postings.union(spike_df)) <= 0.85


def test_forecast_predicts_tenfold_seasonal_peak(spark):
    months = [datetime(2022 + n // 12, n % 12 + 1, 5) for n in range(36)]
    counts = [
        round(200 * 1.1 ** (n / 12) * (10 if month.month == 9 else 1))
        for n, month in enumerate(months)
    ]
    rows = [
        make_posting(collected_at=month)
        for month, count in zip(months, counts)
        for _ in range(count)
    ]
    outlier = make_posting(collected_at=datetime(1970, 1, 1))
    assert forecast_error_ratio(frame(spark, "job_postings", [*rows, outlier])) <= 0.7


def test_holdout_data_does_not_leak_into_forecast(spark, messy_tables):
    postings = load(spark, messy_tables, "job_postings")
    masked_df = mask_after_cutoff(postings, "country", "Leak")
    assert_results_equal(
        *(forecast.forecast_demand(df).drop("n_actual") for df in (postings, masked_df))
    )


@pytest.mark.parametrize(
    "times, expected",
    [
        ([], []),
        ([datetime(1990, 1, 1)], [0.0] * 6),
        ([datetime(2024, 6, 1)] * 4, [4.0] * 6),
    ],
)
def test_forecast_handles_minimal_history(spark, times, expected):
    postings = frame(
        spark,
        "job_postings",
        [make_posting(collected_at=time) for time in [*times, CUTOFF]],
    )
    assert [
        value
        for (value,) in collect_sorted_rows(
            forecast.forecast_demand(postings), "n_forecast"
        )
    ] == expected


def assert_clusters_converged(postings, clusters) -> None:
    """Recompute title distributions and centroids, then check distances and nearest-centroid assignments."""
    counts = defaultdict(Counter)
    for country, title in collect_sorted_rows(
        postings.select(F.upper(F.trim("country")), F.lower(F.trim("job_title")))
    ):
        if country and title:
            counts[country][title] += 1
    eligible = {
        country: title_counts
        for country, title_counts in sorted(counts.items())
        if title_counts.total() >= 30
    }
    rows = collect_sorted_rows(clusters)
    assert [row[:2] for row in rows] == [
        (country, title_counts.total()) for country, title_counts in eligible.items()
    ]
    vocabulary = sorted(
        {title for title_counts in eligible.values() for title in title_counts}
    )
    vectors = np.array(
        [
            [title_counts[title] / title_counts.total() for title in vocabulary]
            for title_counts in eligible.values()
        ]
    )
    cluster_ids = np.array([row[2] for row in rows])
    assert set(cluster_ids) == set(range(min(5, len(set(map(tuple, vectors))))))
    centroids = np.array(
        [
            vectors[cluster_ids == cluster].mean(axis=0)
            for cluster in sorted(set(cluster_ids))
        ]
    )
    for vector, (_, _, cluster, distance) in zip(vectors, rows):
        distances = np.linalg.norm(centroids - vector, axis=1)
        assert (
            distance == pytest.approx(distances[cluster], abs=1e-7)
            and distance <= distances.min() + 1e-5
        )


@pytest.mark.parametrize("tables", ["sample_tables", "messy_tables", "empty_tables"])
def test_market_clusters_converge(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_clusters_converged(
        load(spark, folder, "job_postings"),
        markets.country_market_clusters(spark, folder),
    )


@pytest.mark.parametrize(
    "n_cooks, hashed_length",
    [([5, 5], 64), ([0, 0, 9, 9, 30], 64), ([0, 1, 1, 5, 12, 13, 20, 30], 1)],
    ids=["one", "three", "blind"],
)
def test_market_clusters_converge_with_identical_distributions_or_poor_initialization(
    spark, n_cooks, hashed_length
):
    rows = [
        make_posting(
            country=f"c{n}", job_title="Cook" if row_index < cook_count else "Nurse"
        )
        for n, cook_count in enumerate(n_cooks)
        for row_index in range(30)
    ]
    postings = frame(spark, "job_postings", rows)
    assert_clusters_converged(
        postings, markets.cluster_markets(postings, hashed_length=hashed_length)
    )


def test_synthetic_families_are_discovered_and_described(spark):
    rng = random.Random(9)
    occupations = {"care": 60, "code": 40, "farm": 20}
    rows = [
        (
            f"{occupation} {n}",
            ",".join(f"{occupation} skill {k}" for k in rng.sample(range(8), 3)),
            f"Join our {occupation} team",
        )
        for occupation, n_postings in occupations.items()
        for n in range(4)
        for _ in range(n_postings)
    ]
    postings = frame(spark, TEXTS_SCHEMA, [*rows, ("mute", None, None)])
    result = families.discover_families(postings)
    expected = {
        f"{occupation} {n}": family_id
        for family_id, occupation in enumerate(occupations, 1)
        for n in range(4)
    } | {"mute": 4}
    assert dict(collect_sorted_rows(result.titles, "title", "family_id")) == expected
    largest = result.describe(n_examples=1).where("family_id = 1").first()
    assert (
        largest.n_titles,
        largest.n_postings,
        largest.top_titles,
        largest.top_words,
    ) == (4, 240, "care 0", "care")


def test_family_count_is_inferred_from_data(spark):
    rng = random.Random(3)
    rows = [
        (
            f"{occupation} {n}",
            ",".join(f"skill {occupation} {k}" for k in rng.sample(range(8), 3)),
            "Join our team",
        )
        for occupation in range(80)
        for n in range(3)
        for _ in range(10)
    ]
    assignments = collect_sorted_rows(
        families.discover_families(frame(spark, TEXTS_SCHEMA, rows)).titles,
        "title",
        "family_id",
    )
    assert (
        len({(title.split()[0], family) for title, family in assignments})
        == len({family for _, family in assignments})
        == 80
    )


@pytest.mark.parametrize("changes", [{}, LARGE_DATA_CONF], ids=["broadcast", "salted"])
def test_small_occupation_forms_one_family_when_larger_occupations_dominate_its_skills(
    spark, changes
):
    rng = random.Random(5)
    occupations = {
        f"large{occupation}": (1, 600, [f"skill {occupation} {k}" for k in range(8)])
        for occupation in range(8)
    }
    occupations["small"] = (
        12,
        20,
        [f"skill {occupation} 0" for occupation in range(8)],
    )
    rows = [
        (f"{occupation} {n}", ",".join(rng.sample(skills, 3)), None)
        for occupation, (n_titles, n_postings, skills) in occupations.items()
        for n in range(n_titles)
        for _ in range(n_postings)
    ]
    with settings(spark, changes):
        assignments = collect_sorted_rows(
            families.discover_families(frame(spark, TEXTS_SCHEMA, rows)).titles,
            "title",
            "family_id",
        )
    assert (
        len({(title.split()[0], family) for title, family in assignments})
        == len({family for _, family in assignments})
        == 9
    )


def test_families_cover_all_titled_postings_and_group_related_titles(
    spark, sample_tables
):
    train_labels, holdout_labels = split_by_time(sample_tables, NORMALIZED_TITLE_SQL)
    summaries = families.job_family_discovery(spark, sample_tables).collect()
    assert sum(family.n_postings for family in summaries) == len(train_labels) + sum(
        map(bool, holdout_labels.values())
    )
    assert sum(family.share for family in summaries) == pytest.approx(1)
    assert 10 <= len(summaries) <= 20
    family_by_title = {
        title: family.family_id
        for family in summaries
        for title in family.top_titles.split(", ")
    }
    assert (
        family_by_title["ward nurse"]
        == family_by_title["clinic nurse"]
        != family_by_title["mobile developer"]
    )
    assert family_by_title["warehouse planner"] == family_by_title["parcel planner"]


def test_family_demand_counts_each_posting_with_title_and_country_once(
    spark, messy_tables
):
    label_expr = f"CASE WHEN {NORMALIZED_TITLE_SQL} IS NOT NULL THEN nullif(upper(trim(country, ' ')), '') END"
    train_labels, holdout_labels = split_by_time(messy_tables, label_expr)
    demand = families.job_family_demand(spark, messy_tables).collect()
    counts_by_country = Counter(
        row.join_country for row in demand for _ in range(row.n_postings)
    )
    assert counts_by_country == Counter(
        filter(None, [*train_labels, *holdout_labels.values()])
    )
    for row in demand:
        same_country_counts = [
            other.n_postings
            for other in demand
            if other.join_country == row.join_country
        ]
        assert row.rank_in_country == 1 + sum(
            n_postings > row.n_postings for n_postings in same_country_counts
        )


def test_empty_input_produces_no_families(spark, empty_tables):
    assert families.job_family_discovery(spark, empty_tables).isEmpty()
