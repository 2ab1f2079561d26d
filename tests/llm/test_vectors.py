"""Clusters and hard negatives of vectors against brute force."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesforge.llm.centroid_clusters import Pivots, cluster_vectors, nearest
from salesforge.llm.hard_negatives import hard_negatives
from salesforge.llm.vectors import products

VECTORS = "vec_id long, embedding array<float>, label int, cluster string"


def made_up(spark, count, size=64, seed=0):
    """Vectors around a few centres, with exact copies, and odd rows that must take no part."""
    random = np.random.default_rng(seed)
    centres = random.normal(0, 0.3, (5, size))
    vectors = (centres[random.integers(0, 5, count)] + random.normal(0, 0.05, (count, size))).astype(np.float32)
    vectors[10:40] = vectors[min(10, count - 1)]
    rows = [(i, v.tolist(), int(random.integers(0, 3)), "x") for i, v in enumerate(vectors)]
    nan, none, inf, short = ([*vectors[0].tolist()[:-1], odd] for odd in (float("nan"), None, float("-inf"), 0.5))
    odd = [(9000, nan, 1, "x"), (9100, none, 1, "x"), (9200, inf, 1, "x"), (9300, None, 1, "x"), (9500, short, None, "x")]
    return rows, spark.createDataFrame(rows + odd, VECTORS)


def clusters_by_brute_force(rows, k, rounds):
    whole = np.array([[int(np.floor(64.0 * x)) for x in v] for _, v, *_ in rows])
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest())
    centroids = whole[order[:k]]
    for final in [False] * rounds + [True]:
        distance = ((whole[:, None] - centroids[None]) ** 2).sum(2)
        cluster = distance.argmin(1)
        if not final:
            centroids = np.array([whole[cluster == c].sum(0) // max(1, (cluster == c).sum()) if (cluster == c).any() else centroids[c] for c in range(len(centroids))])
    best = distance.min(1)
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return {(row[0], c, d, best[cluster == c].sum(), best.sum(), digest(c)) for row, c, d in zip(rows, cluster, best)}


@pytest.mark.parametrize("count", [7, 600])
def test_clusters_equal_brute_force(spark, count):
    rows, vectors = made_up(spark, count)
    found = cluster_vectors(vectors.filter("vec_id <> 9500"))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert {tuple(r) for r in found.collect()} == clusters_by_brute_force(rows, 16, 3)


def test_no_vectors_make_no_clusters(spark):
    _, vectors = made_up(spark, 3)
    assert cluster_vectors(vectors.filter("vec_id between 9000 and 9300")).collect() == []
    assert cluster_vectors(vectors.limit(0)).collect() == []


def test_bounds_never_exceed_distances():
    """Also for vectors at a pivot, where the bound is the distance itself."""
    random = np.random.default_rng(1)
    for scale in (3, 1000, 2**26):
        whole = random.integers(-scale, scale, (400, 64))
        whole[50:60] = whole[0]
        centroids = np.concatenate([whole[:16], whole[100:110] + 1])
        pivots = Pivots(whole[:16])
        exact = ((whole[:, None] - centroids[None]) ** 2).sum(2)
        assert (pivots.least_squares(pivots.distances(whole), centroids) <= exact).all()
        cluster, distance = nearest(whole, pivots.distances(whole), pivots, centroids)
        assert (cluster == exact.argmin(1)).all() and (distance == exact.min(1)).all()


def test_products_are_exact_in_every_number_type():
    random = np.random.default_rng(2)
    for size in (100, 2**20, 2**27):
        a, b = random.integers(-size, size, (2, 20, 64))
        assert (products(a, b).astype(np.int64) == np.einsum("ij,kj->ik", a, b)).all()


def negatives_by_brute_force(rows, every):
    """Follows the definition window by window."""
    whole = np.array([[int(np.floor(256.0 * x)) for x in v] for _, v, *_ in rows])
    scores = whole @ whole.T
    found = set()
    for a, anchor in enumerate(rows):
        if anchor[0] % every:
            continue
        ranked = sorted((i for i in range(len(rows)) if i != a), key=lambda i: (-scores[a, i], rows[i][0]))
        for p in [i for i in ranked if rows[i][2] == anchor[2]][:5]:
            limit = scores[a, p]
            hard = [i for i in ranked if rows[i][2] != anchor[2] and 80 * limit <= 100 * scores[a, i] <= 100 * limit]
            found |= {(anchor[0], rows[p][0], r, rows[n][0], limit, scores[a, n]) for r, n in enumerate(hard[:5], 1)}
    return found


@pytest.mark.parametrize("count", [2, 500])
def test_hard_negatives_equal_brute_force(spark, count):
    rows, vectors = made_up(spark, count)
    found = hard_negatives(vectors.repartition(5), F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == negatives_by_brute_force(rows, 10)
    assert got or count == 2


def test_no_anchors_have_no_negatives(spark):
    _, vectors = made_up(spark, 20)
    assert hard_negatives(vectors, F.lit(False)).collect() == []
    assert hard_negatives(vectors.limit(0), F.lit(True)).collect() == []
