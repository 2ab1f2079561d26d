"""Sales per customer over made-up orders."""

import datetime as dt
import random

from salesforge.operators.customers import cohort_retention, customer_sales, rfm_scores


def test_customer_sales(spark):
    day = dt.date(2023, 1, 5)
    orders = spark.createDataFrame(
        [(1, 1, 10.0, day), (2, 1, float("nan"), dt.date(2023, 2, 1)), (3, 9, 5.0, None), (4, None, None, day), (5, None, 7.0, day)],
        "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate date",
    )
    customers = spark.createDataFrame([(1, "a", "X", 1), (2, "b", "Y", None)], "c_custkey long, c_name string, c_mktsegment string, c_nationkey int")
    nations = spark.createDataFrame([(1, "N", 1)], "n_nationkey int, n_name string, n_regionkey int")
    regions = spark.createDataFrame([(1, "R")], "r_regionkey int, r_name string")
    got = {r[0]: tuple(r)[1:] for r in customer_sales(orders, customers, nations, regions).collect()}
    assert got == {
        1: ("a", "X", "N", "R", 2, 10.0, 10.0, dt.date(2023, 2, 1)),
        2: ("b", "Y", None, None, 0, 0.0, None, None),
        9: (None, None, None, None, 1, 5.0, 5.0, None),
        None: (None, None, None, None, 2, 7.0, 7.0, day),
    }


def test_cohort_retention(spark):
    buys = {1: ["2023-01-31", "2023-02-01", "2023-02-28", "2024-01-01"], 2: ["2023-01-05"], 3: ["2023-02-10", "2023-03-31"], None: ["2022-01-01"], 4: [None]}
    orders = spark.createDataFrame([(c, d and dt.datetime.fromisoformat(d)) for c, days in buys.items() for d in days], "o_custkey long, o_orderdate timestamp")
    january, february = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    assert sorted(tuple(r) for r in cohort_retention(orders).collect()) == [
        (january, 0, 2, 2, 100.0), (january, 1, 2, 1, 50.0), (january, 12, 2, 1, 50.0), (february, 0, 1, 1, 100.0), (february, 1, 1, 1, 100.0),
    ]
    assert cohort_retention(orders.limit(0)).collect() == []


def test_rfm_scores_by_plain_counting(spark):
    rnd = random.Random(3)
    prices = [0.0, 10.0, 10.005, 99.5, None, float("nan")]
    day = lambda: dt.datetime(2023, 1, 1 + rnd.randrange(28), rnd.randrange(24))
    rows = [(rnd.randrange(40), day(), rnd.choice(prices)) for _ in range(150)] + [(None, day(), 1.0), (99, None, 1.0)]
    orders = spark.createDataFrame(rows, "o_custkey long, o_orderdate timestamp, o_totalprice double")
    got = rfm_scores(orders).collect()
    assert len(got) == len({r[0] for r in rows[:150]}) and sum(r.num_orders for r in got) == 150
    for value, score in ((lambda r: -r.recency_days, "recency_score"), (lambda r: r.num_orders, "frequency_score"), (lambda r: r.total_spent, "monetary_score")):
        for r in got:
            assert r[score] == 1 + 5 * sum(value(other) < value(r) for other in got) // len(got)
    assert rfm_scores(orders.limit(0)).collect() == []
