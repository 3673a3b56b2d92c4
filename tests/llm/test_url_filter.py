"""Tests for URL rules against reference SQL, and for the boosted trees on held-out rows. The URLs are synthetic."""

import math
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from lakemart.llm import queries
from lakemart.llm.boosting import Boosting
from lakemart.llm.sql import URL_RULE_MATCHES_SQL
from lakemart.llm.url_filter import (
    ALLOW,
    BLOCK,
    fit_url_model,
    classify_urls,
    lexical_features,
    match_rules,
)
from lakemart.sources.tables import table_path
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    with_conflicting_columns,
    write_tables,
)
from tests.support import (
    assert_results_equal,
    get_final_plan,
    frame,
    collect_sorted_rows,
)

EDGE_CASE_URLS = [
    *[
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com/",
        "http://telecom/",
        "x://a.com?b/#c",
    ],
    *[
        "HTTP://WWW.Example.COM/en/A",
        "http://m.example.com/en/",
        "http://badexample.com/en/",
        "http://example.com/EN/",
    ],
    *[
        "http://É.net/fr/x\ny?://z",
        "http://a.net:80/es/",
        "http://u@a.net/es/#f",
        "a/b://c.net/es/",
        "http://a.com./",
    ],
    "http://a.org/" + "long/" * 20_000,
]


def made_up_url(seed: int) -> tuple[str, str]:
    """Return a synthetic URL and its label: BLOCK for the .invalid suffix, or for many query parameters on a shallow path."""
    rng = random.Random(seed)
    suffix = rng.choice(["test", "example", "invalid"])
    depth = rng.randint(1, 5)
    n_parameters = seed % 5
    query = "&".join(f"p{n}={rng.randint(0, 999)}" for n in range(n_parameters))
    is_blocked = suffix == "invalid" or (n_parameters >= 3 and depth <= 3)
    return f"http://site{seed}.{suffix}{'/dir' * depth}?{query}", (
        BLOCK if is_blocked else ALLOW
    )


def assert_rules_match_sql(spark, folder: str) -> None:
    result = queries.url_verdicts(spark, folder)
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(folder, "pages")).create_view("pages")
        expected = connection.sql(URL_RULE_MATCHES_SQL).to_arrow_table()
    rule_verdicts = result.withColumn(
        "verdict", F.when(F.col("rule").isNotNull(), F.col("verdict"))
    )
    assert_results_equal(rule_verdicts.select(expected.column_names), expected)
    assert set(collect_sorted_rows(result, "verdict")) <= {(ALLOW,), (BLOCK,)}
    assert not any(
        keyword in get_final_plan(result)
        for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_rules_match_reference_sql_on_sample_pages(spark, sample_tables):
    assert_rules_match_sql(spark, sample_tables)


@pytest.mark.parametrize("urls", [EDGE_CASE_URLS * 2, []], ids=["odd", "none"])
def test_rules_match_reference_sql_on_edge_case_urls(spark, tmp_path, urls):
    assert_rules_match_sql(spark, write_tables(tmp_path, pages=enumerate(urls)))


def test_lexical_features_match_their_definitions(spark):
    url = "http://a-b.c.test/12/é🙂?x=1&y=22#z&"
    features = (
        match_rules(frame(spark, "url string", [(url,)]), [])
        .withColumns(lexical_features())
        .first()
    )
    entropy = -sum(
        n / len(url) * math.log2(n / len(url)) for n in Counter(url).values()
    )
    assert (features.entropy, features.digit_ratio) == (
        round(entropy, 1),
        round(5 / len(url), 2),
    )
    raw_counts = {
        "length": len(url),
        "depth": 2,
        "n_host_labels": 3,
        "n_hyphens": 1,
        "n_parameters": 2,
    }
    assert all(
        features[name] == round(math.log1p(count), 1)
        for name, count in raw_counts.items()
    )


def test_additional_trees_reduce_training_error(spark):
    rows = [(a, b, int(a + b > 5)) for a in range(6) for b in range(6)]
    examples = frame(spark, "a int, b int, label int", rows * 20)

    def count_misclassified(n_trees: int) -> int:
        model = Boosting(n_trees=n_trees, depth=1, learning_rate=1.0).fit(
            examples, ["a", "b"]
        )
        return examples.where(
            (model.probability() > 0.5) != (F.col("label") == 1)
        ).count()

    assert count_misclassified(15) <= count_misclassified(1) / 4


def test_classifies_held_out_urls_by_lexical_features_and_suffix(spark):
    schema = "url string, verdict string"
    model = fit_url_model(
        frame(
            spark, schema, [*map(made_up_url, range(400)), (None, None), ("x", "maybe")]
        )
    )
    held_out = frame(spark, schema, map(made_up_url, range(400, 600))).withColumn(
        "expected", F.col("verdict")
    )
    predictions = classify_urls(with_conflicting_columns(held_out), [], model)
    assert predictions.where("verdict = expected").count() >= 196
    assert (
        list(predictions.first()[3 : 3 + len(CONFLICTING_COLUMN_NAMES)])
        == CONFLICTING_COLUMN_NAMES
    )
