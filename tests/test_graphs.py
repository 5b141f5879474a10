"""Tests for connected components, trade network PageRank and basket co-occurrence against brute force."""

import random
from collections import Counter
from datetime import datetime
from itertools import permutations

import numpy as np
import pytest

from stallbook.operators.baskets import bought_together
from stallbook.operators.graph import connected_components
from stallbook.plans.customers import trade_network_rank
from tests.builders import category, to_dataframe, order
from tests.comparison import collect_sorted_rows


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((1999, leaf) for leaf in range(1000, 1300))]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(110)]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )
    assert (
        collect_sorted_rows(
            connected_components(
                spark.createDataFrame(edges, "one bigint, other bigint")
            )
        )
        == expected
    )


def test_many_iterations_on_long_chain_do_not_stall_query_planner(spark):
    components_df = connected_components(spark.range(40_000).selectExpr("id", "id + 1"))
    assert collect_sorted_rows(components_df.groupBy("component").count()) == [
        (0, 40_001)
    ]


def test_trade_rank_matches_dense_power_iteration(spark, tables):
    rng = random.Random(0)
    # Low IDs only buy, high IDs only sell, one seller is a hot key, and some users buy from themselves.
    trades = [
        (rng.randint(-3, 30), rng.choice([25, rng.randint(20, 40)])) for _ in range(400)
    ]
    data_dir = tables(
        *(
            order(order_id, buyer_id=buyer, seller_id=seller)
            for order_id, (buyer, seller) in enumerate(trades)
        ),
        order(900, buyer_id=98, seller_id=98),
        order(901, buyer_id=99, status=None),
    )
    ids, endpoint_indices = np.unique(
        np.transpose([trade for trade in trades if len(set(trade)) == 2]),
        return_inverse=True,
    )
    weights = np.zeros((len(ids), len(ids)))
    np.add.at(weights, tuple(endpoint_indices.reshape(2, -1)), 1)
    out_weights = weights.sum(axis=1, keepdims=True)
    assert not out_weights.all()
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / len(ids)
    )
    expected_scores = np.full(len(ids), 1 / len(ids))
    for _ in range(20):
        expected_scores = 0.15 / len(ids) + 0.85 * expected_scores @ transition_matrix

    customer_ids, actual_scores, buyer_counts = zip(
        *collect_sorted_rows(trade_network_rank(spark, data_dir))
    )
    assert (
        list(customer_ids) == ids.tolist()
        and list(buyer_counts) == (weights > 0).sum(axis=0).tolist()
    )
    assert actual_scores == pytest.approx(expected_scores, rel=1e-9)


@pytest.mark.parametrize(("k", "min_shared"), [(3, 2), (5, 1)])
def test_bought_together_matches_brute_force_with_large_baskets(spark, k, min_shared):
    rng = random.Random(k)
    items = rng.sample(range(-20, 200), 120)
    popularity = [1 / rank for rank in range(1, 121)]
    months = [datetime(year, month, 1) for year in (2019, 2025) for month in (1, 5, 9)]
    baskets = {
        (buyer, month): set(
            rng.choices(items, popularity, k=90 if buyer < 2 else rng.randint(1, 9))
        )
        for buyer in range(12)
        for month in months
    }
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    expected = []
    for item in sorted(items):
        counts = {
            other: pair_counts[item, other]
            for other in items
            if pair_counts[item, other] >= min_shared
        }
        related_items = sorted(counts, key=lambda other: (-counts[other], other))
        expected += [
            (item, rank, other, counts[other])
            for rank, other in enumerate(related_items[:k], start=1)
        ]

    orders = []
    for (buyer, month), basket in baskets.items():
        for item in basket:
            orders.append(
                order(len(orders), buyer_id=buyer, created_at=month, item_id=item)
            )
    actual_df = bought_together(
        to_dataframe(spark, *orders), k, min_shared, narrow=7, block_items=8
    )
    assert collect_sorted_rows(actual_df.drop("confidence")) == expected
