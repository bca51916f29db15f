"""Tests that compare the distributed operators with plain Python on small random inputs."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tests.comparison import assert_same_rows
from tests.rows import make_df, to_sorted_tuples
from tillbook.operators import skew
from tillbook.operators.baskets import find_frequent_pairs
from tillbook.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from tillbook.operators.ordered import (
    max_before,
    sum_before,
    sum_over_group,
    with_running,
)
from tillbook.operators.quantiles import compute_exact_quantiles
from tillbook.operators.similar_sets import find_similar_sets


@pytest.fixture(params=[10_000, 20], ids=["whole groups", "split groups"])
def keyed_values(request, monkeypatch, configure) -> list[tuple]:
    """Return skewed (key, position, value) rows, about half of them with key 0."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", request.param)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(3)
    values = [None, *range(-20, 40)]
    return [(max(rng.randint(-20, 20), 0), n, rng.choice(values)) for n in range(300)]


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "overall"])
def test_running_aggregates_respect_sort_order(spark, keyed_values, keys):
    df = make_df(spark, "key int, position int, value int", keyed_values)
    result = with_running(
        df,
        keys,
        [desc("position")],
        so_far=sum_before("value"),
        highest=max_before("value"),
        in_all=sum_over_group("value"),
    )
    expected = []
    for key, position, value in keyed_values:
        group = [
            row
            for row in keyed_values
            if (row[0] == key or not keys) and row[2] is not None
        ]
        preceding = [row[2] for row in group if row[1] > position]
        group_total = sum(row[2] for row in group)
        expected.append(
            (
                key,
                position,
                value,
                sum(preceding),
                max(preceding, default=None),
                group_total,
            )
        )
    assert_same_rows(result.collect(), expected)


def test_quantiles_are_exact(spark, keyed_values):
    probabilities = {"least": 0.0, "quarter": 0.25, "median": 0.5, "greatest": 1.0}
    df = make_df(spark, "key int, position int, value double", keyed_values)
    values_by_key = defaultdict(list)
    for key, _, value in keyed_values:
        if value is not None:
            values_by_key[key].append(value)
    expected = [
        (key, *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in values_by_key.items()
    ]
    assert_same_rows(
        compute_exact_quantiles(df, ["key"], "value", probabilities).collect(), expected
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = Random(5).sample(range(1000), 200)
    star = list(range(1000, 1100))
    cycle = [-1, -2, -3]
    edges = [
        *pairwise(chain),
        *[(star[50], leaf) for leaf in star],
        *pairwise(cycle * 2),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in to_sorted_tuples(
        connected_components(make_df(spark, "a long, b long", edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [sorted(cycle), sorted(chain), star]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_shared_key_edge_count_is_bounded_by_node_count(spark):
    node_keys = make_df(
        spark, "node long, key string", [*[(n, "hot") for n in range(500)], (7, "lone")]
    )
    assert to_sorted_tuples(build_edges_by_shared_key(node_keys).filter("a != b")) == [
        (0, n) for n in range(1, 500)
    ]


def test_tiling_generates_each_pair_exactly_once(spark):
    members = {"crowded": range(30), "small": range(2), "lone": range(1)}
    rows = [
        (key, member, len(group)) for key, group in members.items() for member in group
    ]
    df = make_df(spark, "key string, member int, size int", rows)
    pairs = skew.generate_tiled_pairs(df, ["key"], col("member"), "size", tile_size=4)
    expected = [
        (key, *pair)
        for key, group in members.items()
        for pair in combinations(group, 2)
    ]
    assert to_sorted_tuples(pairs) == sorted(expected)


@pytest.mark.parametrize("large_basket", [3, 32])
def test_frequent_pairs_are_counted_in_baskets_of_every_size(spark, large_basket):
    rng = Random(7)
    names = [f"name {i:02}" for i in range(60)]
    baskets = [rng.choices(names[:18], k=rng.randint(1, 7)) for _ in range(60)]
    baskets += [names, names[:50], names[10:], names[15:]]
    rows = [
        (basket_id, name) for basket_id, basket in enumerate(baskets) for name in basket
    ]
    result = find_frequent_pairs(
        make_df(spark, "basket long, name string", rows), 4, large_basket
    )
    item_counts = Counter(name for basket in baskets for name in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    expected = [
        ((a, item_counts[a]), (b, item_counts[b]), n)
        for (a, b), n in pair_counts.items()
        if n >= 4
    ]
    assert to_sorted_tuples(result) == sorted(expected)


@pytest.mark.parametrize(
    "threshold, crowded", [(Fraction(7, 10), 2), (Fraction(1, 2), 32)]
)
def test_similar_sets_match_brute_force_jaccard_within_each_scope(
    spark, threshold, crowded
):
    rng = Random(11)
    sets = [set(rng.sample(range(11), rng.randint(1, 9))) for _ in range(150)]
    sets += [tokens | {1000 + i} for i, tokens in enumerate(sets[:20] * 3)]
    sets += [sets[0], sets[-1]] * 3
    sets += [set(range(300)), set(range(100, 140)), set(range(40, 310))]
    rows = [
        (n, n % 2, token) for n, tokens in enumerate(sets) for token in [*tokens, None]
    ]
    df = make_df(spark, "owner long, scope long, token long", rows * 2)
    expected = [
        (a, b, a % 2, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if a % 2 == b % 2
        and min(len(x), len(y)) >= 3
        and len(x & y) >= threshold * len(x | y)
    ]
    result = find_similar_sets(df, threshold, 3, crowded)
    assert_same_rows(result.pairs().collect(), expected)
    assert find_components(result.links().collect()) == find_components(expected)


def find_components(edges: list[tuple]) -> set[frozenset]:
    component_by_node = {}
    for a, b, *_ in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return {component for component in component_by_node.values() if len(component) > 1}


def test_sets_differing_only_by_a_unique_token_skip_pairwise_comparison(spark):
    templates = {"similar": range(-9, 0), "too short to be similar": range(-13, -10)}
    rows = [
        (owner, 0, token)
        for owner, template in enumerate([*templates.values()] * 3000)
        for token in (*template, owner)
    ]
    df = make_df(spark, "owner long, scope long, token long", rows)
    result = find_similar_sets(df, Fraction(7, 10), min_size=3)
    assert to_sorted_tuples(result.matches) == [(0, 0, 0, 9 / 11)]
    assert to_sorted_tuples(result.links().filter("a != b")) == [
        (0, owner) for owner in range(2, 6000, 2)
    ]
