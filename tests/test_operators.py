"""Tests for the generic operators against brute-force references and on skewed data."""

import itertools
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledger_lake.operators import graphs
from ledger_lake.operators.dedup import greatest_per_key
from ledger_lake.operators.frames import union_all
from ledger_lake.operators.graphs import (
    connected_components,
    earliest_arrivals,
    page_rank,
)
from ledger_lake.operators.lookup import fits_broadcast, filter_by_keys, lookup_join
from ledger_lake.operators.medians import split_by_group_size
from ledger_lake.operators.running import add_running_totals
from ledger_lake.operators.similarity import find_similar_pairs
from tests.bank import collect_multiset, expected_multiset


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: 1/3 have key 0 (all in the first partitions) and 1/6 have a null key."""
    row_id = F.col("id")
    key = F.when(row_id < 4000, 0).when(row_id >= 6000, row_id % 1500)
    return spark.range(12_000, numPartitions=6).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(1000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    expected = skewed.join(lookup_df, "key", how)
    assert collect_multiset(
        lookup_join(skewed, lookup_df, "key", how), *expected.columns
    ) == collect_multiset(expected)


def test_salted_lookup_spreads_hot_key_across_tasks(
    spark, skewed, no_broadcast, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "16")
    joined = lookup_join(skewed, spark.range(1000).toDF("key"), "key")
    rows_per_task = collect_multiset(joined.select(F.spark_partition_id()))
    assert max(rows_per_task.values()) < rows_per_task.total() / 6


def test_fits_broadcast_respects_size_threshold(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_lookup_join_rejects_unsupported_join_type_and_mismatched_key_types(skewed):
    with pytest.raises(ValueError, match="how must be"):
        lookup_join(skewed, skewed, "key", "full")
    with pytest.raises(TypeError, match="different types"):
        lookup_join(skewed, skewed.select(F.col("key").cast("int")), "key")


def test_greatest_per_key_keeps_whole_rows_and_ranks_nulls_lowest(bank):
    df = bank.frame(
        "key int, a int, b string", [(1, 1, "z"), (1, 2, None), (1, None, "y")] * 2
    )
    assert collect_multiset(
        greatest_per_key(df, ["key"], ["a", "b"])
    ) == expected_multiset((1, 2, None))


def test_greatest_per_key_deduplicates_before_shuffle(skewed, capsys):
    greatest_per_key(skewed, ["key"], ["id"]).explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("group", [["key"], []])
def test_running_totals_match_plain_window(skewed, group):
    df = skewed.withColumn("size", F.col("id") % 7 - 3)
    window = Window.partitionBy(*group)
    expected = df.select(
        "*",
        F.sum("size").over(window.orderBy("id")),
        F.sum("size").over(window).alias("total"),
    )
    assert collect_multiset(
        add_running_totals(df, group, ["id"], ["size"])
    ) == collect_multiset(expected)


def test_medians_of_large_and_small_groups_are_exact(bank):
    rng = random.Random(1)
    groups = {
        size: [rng.randrange(40) for _ in range(size)]
        for size in (1, 2, 9, 50, 51, 600)
    }
    df = bank.frame(
        "key int, value int", [(key, v) for key in groups for v in groups[key]]
    )
    splits = split_by_group_size(df, ["key"], rows_per_task=50)
    actual = union_all(
        add_median(split_df, ["key"], "value", "median")
        for split_df, add_median in splits
    )
    expected = {(n, n, sorted(values)[(n - 1) // 2]): n for n, values in groups.items()}
    assert len(splits) == 2
    assert collect_multiset(actual, "key", "group_size", "median") == expected


@cache
def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    return min(
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
        edit_distance(left[1:], right[1:]) + (left[0] != right[0]),
    )


def test_find_similar_pairs_matches_brute_force(bank):
    rng = random.Random(2)
    blocks = {
        size: {"".join(rng.choices("ab😀", k=rng.randrange(9))) for _ in range(size)}
        for size in (1, 30, 400)
    }
    df = bank.frame(
        "block int, text string", [(b, t) for b in blocks for t in blocks[b]] * 2
    )
    actual = Counter(
        (pair.block, frozenset((pair.text, pair.other_text)), pair.distance)
        for pair in find_similar_pairs(df, "block", "text").collect()
    )
    assert actual == Counter(
        (block, frozenset(pair), edit_distance(*pair))
        for block, texts in blocks.items()
        for pair in itertools.combinations(texts, 2)
        if edit_distance(*pair) <= 2
    )


def test_connected_components_handles_chains_and_hubs_spanning_tasks(bank, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    chain = [(node, node + 1) for node in range(299)]
    hub = [(1500, node) for node in range(1000, 1200)]
    edges = bank.frame("source int, target int", [*chain, *hub, *hub, (2000, 2000)])
    components = connected_components(edges, edges_in_memory=50)
    assert collect_multiset(
        components, "node", "component", "component_size"
    ) == expected_multiset(
        *((node, 0, 300) for node in range(300)),
        *((node, 1000, 201) for node in [*range(1000, 1200), 1500]),
        (2000, 2000, 1),
    )


def test_page_rank_matches_power_iteration(bank):
    edges = [
        (0, 1, 3),
        (0, 1, 1),
        (0, 2, 4),
        (1, 2, 1),
        (2, 0, 5),
        (2, 3, 1),
        (4, 3, 2),
    ]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] += weight
    weights[3] = 1
    scores = np.full(5, 0.2)
    for _ in range(3):
        scores = 0.03 + 0.85 * scores @ (weights / weights.sum(axis=1, keepdims=True))

    ranks = page_rank(bank.frame("source int, target int, weight int", edges), 3, 0.85)
    actual = ranks.orderBy("node").collect()
    assert [node.score for node in actual] == pytest.approx(scores)
    assert [node.sources for node in actual] == [1, 1, 2, 2, 0]


def test_earliest_arrivals_follows_only_time_respecting_paths(bank):
    edges = [("a", "b", 9), ("a", "c", 5), ("c", "b", 5), ("b", "d", 6), ("b", "e", 4)]
    arrivals = earliest_arrivals(
        bank.frame("source string, target string, time int", [*edges, ("d", "a", 7)]),
        bank.frame("node string, time int", [("a", 5), ("alone", 1)]),
    )
    assert collect_multiset(arrivals) == expected_multiset(
        ("a", 5), ("b", 5), ("c", 5), ("d", 6), ("alone", 1)
    )


def test_earliest_arrivals_traverses_reachable_part_of_long_chain_in_few_jobs(
    spark, bank
):
    edges = [(node, node + 1, 0 if node == 700 else node // 10) for node in range(800)]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "long chain")
    arrivals = earliest_arrivals(
        bank.frame("source int, target int, time int", edges),
        bank.frame("node int, time int", [(101, 10)]),
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert collect_multiset(arrivals) == expected_multiset(
        *((node + 1, node // 10) for node in range(100, 700))
    )
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup("long chain"))
        < 150
    )


def test_earlier_edges_from_unreachable_nodes_do_not_slow_convergence(
    bank, monkeypatch
):
    chain = [(node, node + 1, 10 + node) for node in range(40)]
    unreachable_edges = [(-1 - node, node + 1, 0) for node in range(40)]
    iterations, original_fn = [], graphs._useful
    monkeypatch.setattr(
        graphs, "_useful", lambda *args: iterations.append(1) or original_fn(*args)
    )
    arrivals = earliest_arrivals(
        bank.frame("source int, target int, time int", chain + unreachable_edges),
        bank.frame("node int, time int", [(0, 9)]),
    )
    assert collect_multiset(arrivals) == expected_multiset(
        *((node, 9 + node) for node in range(41))
    )
    assert len(iterations) <= 7


def test_filter_by_keys_has_no_false_negatives(spark, no_broadcast):
    df = spark.range(-5000, 5000).selectExpr(
        "string(id) AS name", "id % 7 AS part", "id"
    )
    keys = df.filter("id % 100 = 0").drop("id")
    assert collect_multiset(filter_by_keys(df, keys), "id") == expected_multiset(
        *range(-5000, 5000, 100)
    )
