"""Sales operators on hand-built baskets, checked against brute force."""

import itertools
import random
from collections import Counter

import pytest

from botica.operators import sales
from tests.test_plans import plan_text


def brute_force_pairs(baskets, min_orders):
    counts = Counter()
    for products in baskets.values():
        for a, b in itertools.combinations(sorted(set(products)), 2):
            counts[(a, b)] += 1
    return {pair: n for pair, n in counts.items() if n >= min_orders}


def basket_frame(spark, baskets):
    rows = [(order_id, product_id) for order_id, products in baskets.items() for product_id in set(products)]
    return spark.createDataFrame(rows, "order_id bigint, product_id bigint")


@pytest.mark.parametrize("chunk", [1, 2, 3, 1024])
def test_pairs_equal_brute_force_for_any_chunk_size(spark, chunk):
    rng = random.Random(11)
    baskets = {o: rng.sample(range(1, 16), rng.randint(0, 6)) for o in range(1, 120)}
    # one large order holding every product, and one order with a single product
    baskets[500] = list(range(1, 41))
    baskets[501] = [3]
    got = sales.frequently_bought_together(basket_frame(spark, baskets), min_orders=3, chunk=chunk)
    want = brute_force_pairs(baskets, 3)
    assert {(r.product_a, r.product_b): r.order_count for r in got.collect()} == want


def test_order_baskets_keep_distinct_products_of_known_orders(spark):
    orders = spark.createDataFrame([(1,), (2,)], "order_id bigint")
    lines = spark.createDataFrame(
        [(1, 1, 7), (2, 1, 7), (3, 1, None), (4, 2, 8), (5, 9, 7)], "line_id bigint, order_id bigint, product_id bigint"
    )
    got = sorted(tuple(r) for r in sales.order_baskets(orders, lines).collect())
    assert got == [(1, 7), (2, 8)]


def test_baskets_are_sorted_once_and_pairs_counted_after_they_are_dealt_out(spark):
    orders = spark.createDataFrame([(1,)], "order_id bigint")
    lines = spark.createDataFrame([(1, 1, 7)], "line_id bigint, order_id bigint, product_id bigint")
    plan = plan_text(sales.order_baskets(orders, lines))
    assert "SortMergeJoin" not in plan and "HashAggregate" not in plan
    pairs = plan_text(sales.frequently_bought_together(basket_frame(spark, {1: [7, 8]})))
    assert "HashAggregate" not in pairs.split("Exchange")[0]
    assert "Aggregate" not in pairs.split("Exchange")[1].split("SortMergeJoin")[0]
