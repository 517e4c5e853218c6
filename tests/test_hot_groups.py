"""Test that skew-aware operators match their built-in equivalents and split hot groups."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pagejury.operators.ordering import OrderedGroups
from pagejury.operators.ranking import (
    sample_one_per_group,
    shuffle_rows,
    get_top_n_per_group,
)
from pagejury.operators.runs import compute_exact_median
from pagejury.operators.skew import skew_join, split_hot_keys
from tests.helpers import assert_rows_equal, create_df, get_physical_plan, rows

pytestmark = pytest.mark.usefixtures("as_if_large")

ROW_COUNT = 4000


@pytest.fixture(scope="module")
def events(spark):
    """Return a skewed DataFrame: about half the rows share one key and a quarter have a null key."""
    rng = random.Random(3)
    keys = ["hot"] * 20 + [None] * 10 + list("abcdefghij")
    records = [
        (rng.choice(keys), step * step, rng.choice([None, *range(-50, 50)]))
        for step in range(ROW_COUNT)
    ]
    return create_df(
        spark, "key string, step bigint, value bigint", records
    ).repartition(3)


def get_largest_group_fraction(df, column):
    return max(count for _, count in rows(df.groupBy(column).count())) / ROW_COUNT


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_groups_match_window_functions(events, keys):
    groups = OrderedGroups.of(events, keys, ["step"])
    actual_df = (
        groups.with_previous("value", "before")
        .with_running_sums(total=F.col("value"))
        .rows
    )
    window = Window.partitionBy(*keys).orderBy("step")
    running_total = F.zeroifnull(F.sum("value").over(window))
    assert rows(actual_df) == rows(
        events, "*", F.lag("value").over(window), running_total
    )
    assert get_largest_group_fraction(groups.blocks, "_block") < 0.25


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_builtin_join_and_distributes_hot_key(spark, events, how):
    lookup_df = create_df(
        spark, "key string, name string", [("hot", "x"), ("a", "y"), ("a", "z")]
    )
    joined_df = skew_join(
        events, lookup_df, ["key"], spread_by="step", how=how, rows_per_slice=50
    )
    assert rows(joined_df) == rows(events.join(lookup_df, "key", how))
    assert (
        get_largest_group_fraction(
            joined_df.withColumn("task", F.spark_partition_id()), "task"
        )
        < 0.3
    )


@pytest.mark.parametrize("count", [ROW_COUNT, 4 * ROW_COUNT])
def test_hot_keys_are_isolated_and_partitions_scale_with_row_count(spark, count):
    key_expr = "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id DIV 5 END AS key"
    df = spark.range(count).selectExpr("id", key_expr)
    hot_df, cold_df = split_hot_keys(df, "key", rows_per_task=500)
    assert rows(hot_df.union(cold_df)) == rows(df)
    hot_keys = set(rows(hot_df, "key"))
    assert hot_keys >= {(None,), (-1,)} and hot_keys.isdisjoint(rows(cold_df, "key"))
    sizes = [
        size
        for (size,) in rows(cold_df.groupBy(F.spark_partition_id()).count(), "count")
    ]
    assert sum(sizes) > count / 2 and max(sizes) < 500


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group_matches_full_ranking(events, limit):
    keyed_df = events.filter("key IS NOT NULL")
    top_df = get_top_n_per_group(
        keyed_df, ["key"], [F.desc("value"), "step"], limit, "place", "size"
    )
    window = Window.partitionBy("key")
    rank = F.row_number().over(window.orderBy(F.desc("value"), "step"))
    ranked_df = keyed_df.withColumns({"place": rank, "size": F.count("*").over(window)})
    assert rows(top_df) == rows(ranked_df.filter(F.col("place") <= limit))


def test_small_top_n_limit_is_applied_before_shuffle(events):
    plan = get_physical_plan(
        get_top_n_per_group(events, ["key"], ["step"], 10, "place")
    )
    assert "row_number(), 10, Partial" in plan


def test_exact_median_matches_builtin_median(spark, events):
    edge_cases_df = create_df(
        spark, events.schema.toDDL(), [("even", 0, 1), ("even", 1, 4), ("one", 0, 7)]
    )
    keyed_df = events.filter("key IS NOT NULL").union(edge_cases_df)
    expected = rows(keyed_df.groupBy("key").agg(F.median("value")))
    assert_rows_equal(
        compute_exact_median(keyed_df, ["key"], "value", "median"), expected
    )


def test_shuffle_rows_returns_deterministic_permutation_per_seed(events):
    def get_positions(df, seed):
        return dict(rows(shuffle_rows(df, "step", seed, "place"), "step", "place"))

    positions = get_positions(events, 1)
    assert sorted(positions.values()) == list(range(1, ROW_COUNT + 1))
    assert (
        positions == get_positions(events.repartition(7), 1) != get_positions(events, 2)
    )
    assert abs(shuffle_rows(events, "step", 1, "place").corr("step", "place")) < 0.06


def test_sample_one_per_group_is_uniform_and_deterministic(spark):
    candidates_df = spark.range(6000).selectExpr(
        "id", "id div 3 AS draw", "id % 3 AS choice"
    )
    samples = rows(sample_one_per_group(candidates_df, "id", 5, within=["draw"]))
    assert all(
        600 < count < 730 for count in Counter(row[2] for row in samples).values()
    )
    assert samples == rows(
        sample_one_per_group(candidates_df.repartition(5), "id", 5, within=["draw"])
    )
    assert samples != rows(
        sample_one_per_group(candidates_df, "id", 6, within=["draw"])
    )
    assert rows(sample_one_per_group(candidates_df.filter("id < 0"), "id", 5)) == []
