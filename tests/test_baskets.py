"""Products bought together, over made-up orders."""

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from salesforge.operators import baskets
from salesforge.operators.baskets import products_bought_together, recommend_products

LINES = "l_orderkey long, l_partkey long"


def pairs_of(found):
    return {(r.part_a, r.part_b): r.orders_together for r in found}


def test_links_by_hand(spark):
    lines = [(1, 10), (1, 20), (1, 20), (2, 20), (2, 10), (2, None), (3, 10), (3, 30), (4, 20), (5, None), (None, 10), (None, 20)]
    parts = spark.createDataFrame([(10, "ring"), (20, None)], "p_partkey long, p_name string")
    found = products_bought_together(spark.createDataFrame(lines * 2, LINES), parts).collect()
    assert [tuple(r) for r in found] == [(10, 20, "ring", None, 2, 3, 3, 2 * 4 / 9)]
    assert products_bought_together(spark.createDataFrame([], LINES), parts).collect() == []


def test_large_orders_and_frequent_products(spark):
    """Two orders of thousands of products that share some, and one product in every order."""
    orders = {1: range(2500), 2: range(1000, 2600)} | {k: (0, k) for k in range(3, 3000)}
    lines = spark.createDataFrame([(o, p) for o, products in orders.items() for p in products], LINES)
    parts = spark.createDataFrame([], "p_partkey long, p_name string")
    want = Counter(pair for products in orders.values() for pair in combinations(sorted(set(products)), 2))
    assert pairs_of(products_bought_together(lines, parts).toLocalIterator()) == {pair: n for pair, n in want.items() if n > 1}


def test_tasks_share_the_pairs_of_an_order(spark, monkeypatch):
    monkeypatch.setattr(baskets, "TASK_PAIRS", 50_000)
    order = spark.createDataFrame([(1, part) for part in range(2000)], "order_id long, part long")
    tasks = baskets.order_pairs(order).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 2000 * 1999 // 2
    assert max(r["count"] for r in tasks) < 2000 * 1999 // 4


def test_recommendations_by_hand(spark):
    # Products 1 and 2 are in three orders together, 1 and 3 in two, 1 and 4 in one.
    lines = [(o, p) for o, products in {1: (1, 2), 2: (1, 2), 3: (1, 2, 3), 4: (1, 3), 5: (1, 4), 6: (1,), 7: (3,)}.items() for p in products]
    orders = spark.createDataFrame([(6, 100), (7, 200), (5, None), (99, 300), (1, 400), (4, 400)], "o_orderkey long, o_custkey long")
    found = recommend_products(orders, spark.createDataFrame(lines, LINES)).collect()
    assert sorted(tuple(r) for r in found) == [(100, 1, 2, 3), (100, 2, 3, 2), (200, 1, 1, 2)]
