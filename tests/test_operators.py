"""Test the generic operators against Python reference implementations on small, skewed inputs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.made_up import create_df, collect_sorted_rows
from tillhouse.operators.graph import connected_components, page_rank
from tillhouse.operators.itemsets import frequent_sets, count_frequent_pairs
from tillhouse.operators.joins import as_of_join, filter_with_parent, find_orphans
from tillhouse.operators.running import add_preceding_aggregates


def test_parent_filters_split_matched_and_orphan_rows_without_fan_out(spark):
    child_df = create_df(
        spark, "line int, owner bigint", (1, 7), (1, 7), (2, 8), (3, None)
    )
    parent_df = create_df(spark, "id bigint", (7,), (7,), (None,))
    assert collect_sorted_rows(
        filter_with_parent(child_df, parent_df, "owner", "id")
    ) == [(1, 7), (1, 7)]
    assert collect_sorted_rows(find_orphans(child_df, parent_df, "owner", "id")) == [
        (2, 8),
        (3, None),
    ]
    assert filter_with_parent(
        child_df, parent_df.filter("false"), "owner", "id"
    ).isEmpty()


def test_parent_filter_tolerates_malformed_join_key(spark):
    string_df = create_df(spark, "id string", ("7",), ("N/A",))
    bigint_df = create_df(spark, "id bigint", (7,), (8,))
    assert collect_sorted_rows(filter_with_parent(string_df, bigint_df, "id")) == [
        ("7",)
    ]
    assert collect_sorted_rows(filter_with_parent(bigint_df, string_df, "id")) == [(7,)]


def test_as_of_join_uses_latest_version_even_if_value_is_null(spark):
    versions_df = create_df(
        spark, "sku int, day int, cost int", (1, 10, 100), (1, 20, None), (1, 30, 300)
    )
    expected = [
        (1, 9, None),
        (1, 10, 100),
        (1, 19, 100),
        (1, 19, 100),
        (1, 25, None),
        (1, 99, 300),
        (2, 10, None),
    ]
    df = create_df(spark, "sku int, day int", (1, None), *[row[:2] for row in expected])
    assert collect_sorted_rows(as_of_join(df, versions_df, "sku", "day")) == [
        (1, None, None),
        *expected,
    ]


@pytest.mark.parametrize("group", [[], ["team"]])
def test_running_totals_carry_across_partitions(spark, configure, group):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows = [
        (
            step,
            rng.choice([None, None, 1, 1, 1, 2, step]),
            rng.choice([None, -3, 2, step]),
        )
        for step in range(400)
    ]
    expected, points_by_group = [], defaultdict(list)
    for step, team, points in reversed(rows):
        preceding = points_by_group[team if group else None]
        non_null = [value for value in preceding if value is not None]
        expected.append(
            (
                step,
                team,
                points,
                len(preceding),
                sum(non_null),
                max(non_null, default=None),
            )
        )
        preceding.append(points)

    df = create_df(spark, "step int, team int, points int", *rows)
    sums = {"rank": F.lit(1), "total": F.col("points")}
    maxima = {"best": F.col("points")}
    assert (
        collect_sorted_rows(
            add_preceding_aggregates(df, [F.desc("step")], sums, maxima, group)
        )
        == expected[::-1]
    )


def random_baskets(seed):
    rng = random.Random(seed)
    return [
        {0, *rng.sample(range(24), rng.choice([1, 2, 3, 4, 4, 9, 12]))}
        for _ in range(60)
    ] + [set(range(30))]


def members(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_df(spark, "basket bigint, item bigint", *rows)


def count_subsets(baskets, sizes, min_support):
    counts = Counter(
        subset
        for items in baskets
        for size in sizes
        for subset in combinations(sorted(items), size)
    )
    return {subset: count for subset, count in counts.items() if count >= min_support}


@pytest.mark.parametrize(("minimum", "block"), [(1, 5), (3, 5), (6, 2), (3, 100)])
def test_pair_counts_are_exact_for_any_block_size(spark, minimum, block):
    baskets = random_baskets(minimum)
    actual = collect_sorted_rows(
        count_frequent_pairs(members(spark, baskets), minimum, block)
    )
    assert actual == sorted(
        (*pair, count) for pair, count in count_subsets(baskets, [2], minimum).items()
    )


def test_large_baskets_are_counted_without_pair_explosion(spark):
    large_baskets_df = spark.range(400_000).selectExpr(
        "-1 - id div 200000 AS basket", "mod(id, 200000) AS item"
    )
    assert collect_sorted_rows(
        count_frequent_pairs(
            members(spark, [{1, 2}, {2, 3, 10**9}]).union(large_baskets_df), 3
        )
    ) == [(1, 2, 3), (2, 3, 3)]


@pytest.mark.parametrize("minimum", [4, 100])
def test_frequent_itemsets_are_exact(spark, minimum):
    baskets = random_baskets(0)
    actual = [
        (tuple(items), count)
        for items, count in frequent_sets(
            members(spark, baskets), minimum, 4, 8
        ).collect()
    ]
    assert sorted(actual) == sorted(count_subsets(baskets, [2, 3, 4], minimum).items())


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    chain = random.Random(2).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(599, leaf) for leaf in range(500, 599)],
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (9, 9),
    ]
    expected = {
        node: nodes[0]
        for nodes in (range(100, 400), range(500, 600), range(1, 4))
        for node in nodes
    }
    assert collect_sorted_rows(
        connected_components(create_df(spark, "a int, b int", *edges), "a", "b")
    ) == sorted(expected.items())


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 5), (0, 2, 1), (0, 3, 2), (2, 3, 7), (4, 5, 1)]
    weights = np.zeros((6, 6))
    for src, dst, weight in edges:
        weights[src, dst] = weights[dst, src] = weight
    scores = np.full(6, 1 / 6)
    for _ in range(7):
        scores = 0.2 / 6 + 0.8 * weights @ (scores / weights.sum(axis=0))
    ranks_df = page_rank(
        create_df(spark, "a int, b int, weight int", *edges), "a", "b", "weight", 7, 0.8
    )
    assert [row[-1] for row in collect_sorted_rows(ranks_df)] == pytest.approx(
        scores, rel=1e-12
    )
