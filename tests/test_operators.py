"""Operator tests against brute-force reference results, with and without hot key splitting."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lakemart.operators import ordered as scans
from lakemart.operators import ranking, validation
from lakemart.operators.asof import join_as_of
from lakemart.operators.components import component_roots, link_by_shared_value
from lakemart.operators.itemsets import find_frequent_itemsets
from lakemart.operators.joins import join_summary, join_lookup
from lakemart.operators.skew import find_hot_keys
from tests.support import (
    LARGE_DATA_CONF,
    assert_results_equal,
    get_final_plan,
    frame,
    sort_rows,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["small", "as_if_large"])
def any_size(spark, request):
    with settings(spark, request.param):
        yield


def make_numeric_rules():
    return [
        validation.Rule("positive", F.col("n") > 0),
        validation.Rule("small", F.abs("n") < 10),
    ]


def test_every_row_is_either_valid_or_rejected(spark):
    df = frame(spark, "n int", [(1,), (1,), (None,), (-1,), (-20,), (20,)])
    assert collect_sorted_rows(validation.filter_valid(df, make_numeric_rules())) == [
        (1,),
        (1,),
    ]
    assert collect_sorted_rows(
        validation.filter_rejected(df, make_numeric_rules())
    ) == [
        (None, 1, "positive", 2),
        (-20, 1, "positive", 2),
        (-1, 1, "positive", 1),
        (20, 2, "small", 1),
    ]


def test_computed_and_observed_funnels_match(spark):
    df = frame(spark, "n int", [(1,), (None,), (-20,), (20,)])
    funnel = validation.compute_funnel(df, make_numeric_rules())
    assert collect_sorted_rows(funnel) == [
        (0, "input", 4, 0),
        (1, "positive", 2, 2),
        (2, "small", 1, 1),
    ]
    observed_df, get_remaining_counts = validation.observe_funnel(
        df, make_numeric_rules()
    )
    assert_results_equal(observed_df, df)
    assert get_remaining_counts() == {"input": 4, "positive": 2, "small": 1}


def test_only_high_frequency_keys_are_hot(spark):
    df = spark.range(150_000).select(
        F.when(F.col("id") >= 50_000, F.col("id")).alias("key")
    )
    assert collect_sorted_rows(
        df.where(find_hot_keys(df, ["key"]).condition).distinct()
    ) == [(None,)]
    assert find_hot_keys(df.dropna(), ["key"]) is None


def test_key_with_small_fraction_of_rows_is_not_hot(spark):
    with settings(spark, LARGE_DATA_CONF):
        assert (
            find_hot_keys(
                spark.range(5_000).select(F.floor(F.col("id") / 50).alias("key")),
                ["key"],
            )
            is None
        )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_lookup_matches_plain_join(spark, any_size, how):
    facts = frame(
        spark,
        "key string, n int",
        [("hot", 1)] * 40 + [("cold", 2), ("alone", 3)] + [(None, 4)] * 15,
    )
    lookup = frame(
        spark,
        "key string, m int",
        [("hot", 1), ("hot", 1), ("cold", 2), (None, 3), ("unused", 4)],
    )
    assert_results_equal(
        join_lookup(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(spark):
    facts = frame(spark, "key int", [(1,)] * 20)
    lookup = frame(spark, "key int, m string", [(1, "x" * 1000)])
    with settings(spark, {**LARGE_DATA_CONF, "spark.lakemart.broadcastBytes": "2000"}):
        assert "Broadcast" in get_final_plan(join_lookup(facts, lookup, ["key"]))
    with settings(spark, {**LARGE_DATA_CONF, "spark.lakemart.broadcastBytes": "1000"}):
        plan = get_final_plan(join_lookup(facts, lookup, ["key"]))
    assert "Broadcast" not in plan and "_salt" in plan


def test_join_summary_is_null_safe_and_supports_aqe_skew_join(spark):
    df = spark.range(0, 60_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") < 100, F.col("id"))
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, LARGE_DATA_CONF | skew_join_conf):
        joined_df = join_summary(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(joined_df)
        assert Counter(collect_sorted_rows(joined_df, "count")) == {
            (1,): 100,
            (59_900,): 59_900,
        }


def test_rank_equals_one_plus_count_of_larger_groups(spark):
    rng = random.Random(3)
    groups = [(rng.choice(["a", "b", None]), n, rng.randint(1, 6)) for n in range(60)]
    expected = sort_rows(
        (*group, 1 + sum(p == group[0] and c > group[2] for p, _, c in groups))
        for group in groups
    )
    df = frame(spark, "part string, id int, n bigint", groups)
    assert (
        collect_sorted_rows(ranking.rank_within(df, ["part"], "n", "rank")) == expected
    )
    assert collect_sorted_rows(ranking.top_ranks(df, ["part"], "n", 2, "rank")) == [
        row for row in expected if row[3] <= 2
    ]


def test_totals_and_min_max_rows_per_key(spark):
    df = frame(
        spark,
        "key string, n int, note string",
        [("a", 1, "x"), ("a", 2, None), (None, 4, "z")],
    )
    assert collect_sorted_rows(
        ranking.with_total(df, ["key"], "n", "total"), "n", "total"
    ) == [(1, 3), (2, 3), (4, 4)]
    assert (
        collect_sorted_rows(ranking.with_total(df, [], "n", "total"), "total")
        == [(7,)] * 3
    )
    assert collect_sorted_rows(ranking.greatest_per_key(df, ["key"], ["n"])) == [
        (None, 4, "z"),
        ("a", 2, None),
    ]
    assert collect_sorted_rows(ranking.least_per_key(df, ["key"], ["n"])) == [
        (None, 4, "z"),
        ("a", 1, "x"),
    ]


def test_scans_match_sequential_iteration_per_key(spark, any_size):
    rng = random.Random(5)
    row_counts = {"hot": 150, None: 40, "cold": 3, "single": 1}
    values_by_key = {
        key: [rng.choice([None, rng.randint(0, time)]) for time in range(n)]
        for key, n in row_counts.items()
    }
    rows = [
        (key, time, value)
        for key, values in values_by_key.items()
        for time, value in enumerate(values)
    ]
    scanned = scans.order_within_keys(
        frame(spark, "key string, time int, value int", rows[::-1]), ["key"], ["time"]
    ).scan(
        before=scans.lag_struct("value"),
        after=scans.lead_struct("value"),
        place=scans.row_number_in_key(),
        size=scans.key_row_count(),
        peak=scans.running_max(F.col("value")),
    )
    result = (
        scanned.where(F.col("time") != 1)
        .scan(place_among_kept=scans.row_number_in_key())
        .rows()
        .collect()
    )
    assert len(result) == len(rows) - 3
    for row in result:
        values, time = values_by_key[row.key], row.time
        assert row.before == ((values[time - 1],) if time else None)
        assert row.after == (tuple(values[time + 1 : time + 2]) or None)
        assert (row.place, row.size, row.place_among_kept) == (
            time + 1,
            len(values),
            max(time, 1),
        )
        assert row.peak == max(
            (value for value in values[: time + 1] if value is not None), default=None
        )


def test_distinct_scan_deduplicates_rows(spark, any_size):
    rows = [("hot", 1)] * 90 + [
        ("hot", 2),
        ("hot", 3),
        ("hot", 3),
        ("cold", 5),
        ("cold", 5),
    ]
    distinct = scans.order_within_keys(
        frame(spark, "key string, time int", rows), ["key"], ["time"], distinct=True
    )
    numbered_df = distinct.scan(place=scans.row_number_in_key()).rows()
    assert collect_sorted_rows(numbered_df) == [
        ("cold", 5, 1),
        ("hot", 1, 1),
        ("hot", 2, 2),
        ("hot", 3, 3),
    ]


def test_hot_key_is_split_evenly_despite_identical_timestamps(spark):
    df = spark.range(90_000).select(
        "id", F.greatest("id", F.lit(45_000)).alias("key"), F.lit(0).alias("time")
    )
    ordered = scans.order_within_keys(df, ["key"], ["time", "id"])
    assert (ordered.whole.count(), ordered.sliced.count()) == (44_999, 45_001)
    assert (
        ordered.sliced.groupBy("key", scans.SLICE)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 5_000
    )


def test_as_of_join_matches_brute_force_search(spark, any_size):
    rng = random.Random(8)
    events = [
        (rng.choice(["hot", "hot", "cold", "alone", None]), rng.randint(0, 30))
        for _ in range(80)
    ]
    facts = [
        (rng.choice(["hot", "cold", None]), rng.randint(5, 25), rng.randint(0, 99))
        for _ in range(30)
    ]
    expected = [
        (
            key,
            time,
            max(
                (v for k, t, v in facts if k == key and key is not None and t <= time),
                default=None,
            ),
        )
        for key, time in events
    ]
    facts_df = frame(
        spark,
        "key string, time int, value int",
        [*facts, ("hot", None, 500), ("hot", 1, None)],
    )
    joined_df = join_as_of(
        frame(spark, "key string, time int", events), facts_df, "key", "time", "value"
    )
    assert collect_sorted_rows(joined_df) == sort_rows(expected)


def test_connected_components_of_long_chains_cycles_and_stars(spark):
    cycle_nodes = random.Random(2).sample(range(100, 200), 100)
    edges = [
        *((n, n + 1) for n in range(60)),
        *zip(cycle_nodes, cycle_nodes[1:] + cycle_nodes[:1]),
        *((399, n) for n in range(300, 399)),
        *[(500, 500), (0, 1), (1, 0), (None, 7)],
    ]
    components = [(0, 60), (100, 199), (300, 399)]
    expected = [
        (node, first)
        for first, last in components
        for node in range(first + 1, last + 1)
    ]
    assert (
        collect_sorted_rows(component_roots(frame(spark, "node int, other int", edges)))
        == expected
    )


def test_shared_value_produces_one_edge_per_node(spark):
    pairs = frame(spark, "name int, site string", [(n, "hub") for n in range(50)])
    assert collect_sorted_rows(link_by_shared_value(pairs, "name", "site")) == [
        (n, 0) for n in range(50)
    ]


def test_frequent_itemsets_match_brute_force_counts(spark, any_size):
    rng = random.Random(11)
    baskets = [rng.sample(range(8), rng.randint(0, 6)) for _ in range(100)] + [
        [9, 1, 5, 3]
    ] * 50
    counts = Counter(
        subset
        for items in baskets
        for n in range(1, 7)
        for subset in combinations(sorted(items), n)
    )
    df = spark.createDataFrame(
        [(items,) for items in [*baskets, list(range(100, 5_000)), None]],
        "items array<int>",
    )
    result = {
        tuple(items): (n_rows, support)
        for items, n_rows, support in collect_sorted_rows(
            find_frequent_itemsets(df, 8, 0.0)
        )
    }
    n_baskets = sum(map(bool, baskets)) + 1
    assert result == {
        subset: (n, n / n_baskets) for subset, n in counts.items() if n >= 8
    }
