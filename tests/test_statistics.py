import numpy as np
import pandas as pd
import pytest

from salesforge.operators import statistics


def brute_sigma_clip(values, k=3.0):
    kept = np.array(sorted(values), dtype=float)
    iterations = 0
    while True:
        m, s = kept.mean(), kept.std()
        keep = np.abs(kept - m) <= k * s + abs(m) * 1e-12
        if keep.all():
            return len(kept), m, s, iterations
        kept = kept[keep]
        iterations += 1


def test_sigma_clipping_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    # Made-up prices: a normal bulk, a few far outliers, a constant group, one row.
    data = [("A", float(x)) for x in rng.normal(50, 5, 400)] + [("A", 500.0), ("A", 900.0), ("A", -100.0)]
    data += [("B", 10.0)] * 5 + [("C", 7.5)]
    data += [("D", float(x)) for x in rng.exponential(20, 300)]
    df = spark.createDataFrame(data, "Product_Category string, Price double")
    got = {r.Product_Category: r for r in statistics.price_sigma_clipping(df).collect()}
    frame = pd.DataFrame(data, columns=["c", "p"])
    for cat, grp in frame.groupby("c"):
        n, m, s, it = brute_sigma_clip(grp.p.tolist())
        r = got[cat]
        assert r.kept_rows == n and r.dropped_rows == len(grp) - n and r.iterations == it
        assert r.mean_price == pytest.approx(m, rel=1e-9) and r.std_price == pytest.approx(s, rel=1e-6, abs=1e-9)


def test_regression_matches_numpy(spark):
    rng = np.random.default_rng(5)
    n = 500
    price, disc, spend = rng.uniform(1, 100, n), rng.uniform(0, 50, n), rng.uniform(0, 1000, n)
    units = (3 + 0.02 * spend - 0.05 * price + 0.1 * disc + rng.normal(0, 1, n)).round().astype(int)
    df = spark.createDataFrame(
        list(zip(price.tolist(), disc.tolist(), spend.tolist(), units.tolist())),
        "Price double, Discount double, Marketing_Spend double, Units_Sold int",
    )
    got = dict((r.term, r.value) for r in statistics.units_regression(df).collect())
    x = np.column_stack([np.ones(n), price, disc, spend])
    beta, *_ = np.linalg.lstsq(x, units, rcond=None)
    resid = units - x @ beta
    r2 = 1 - (resid @ resid) / ((units - units.mean()) @ (units - units.mean()))
    assert [got["intercept"], got["Price"], got["Discount"], got["Marketing_Spend"]] == pytest.approx(beta, rel=1e-7)
    assert got["r2"] == pytest.approx(r2, rel=1e-7)


def test_regression_singular_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0, 1), (2.0, 4.0, 5.0, 2), (3.0, 6.0, 5.0, 4)],
                               "Price double, Discount double, Marketing_Spend double, Units_Sold int")
    assert all(r.value is None for r in statistics.units_regression(df).collect())


def test_approximations_within_bounds(spark):
    rng = np.random.default_rng(9)
    cats = rng.choice(list("ABCDEFGHIJ"), p=[0.3, 0.2, 0.1, 0.1, 0.1, 0.05, 0.05, 0.04, 0.03, 0.03], size=5000)
    prices = rng.lognormal(3, 1, 5000).round(2)
    segs = rng.choice(["S1", "S2"], size=5000)
    df = spark.createDataFrame(list(zip(cats.tolist(), prices.tolist(), segs.tolist())),
                               "Product_Category string, Price double, Customer_Segment string")
    frame = pd.DataFrame({"c": cats, "p": prices, "s": segs})
    for r in statistics.approx_price_quantiles(df).collect():
        vals = np.sort(frame[frame.c == r.Product_Category].p.values)
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vals
            ranks = np.nonzero(vals == v)[0]
            assert np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1
    heavy = {r.Product_Category: r.est_rows for r in statistics.approx_heavy_categories(df).collect()}
    exact = frame.c.value_counts()
    for cat, cnt in exact.items():
        share = cnt / len(frame)
        if share >= 0.051:
            assert abs(heavy[cat] - cnt) <= 0.001 * len(frame)
        if share < 0.049:
            assert cat not in heavy
    distinct = {r.Customer_Segment: r.distinct_categories for r in
                statistics.approx_distinct_categories_by_segment(df).collect()}
    for seg, grp in frame.groupby("s"):
        assert abs(distinct[seg] - grp.c.nunique()) <= 0.05 * grp.c.nunique()
