"""Clusters of vectors around moving centroids, with distances ruled out by Ptolemy's inequality.

For any vector x, centroid c and pivots p and s,
``d(x, c) * d(p, s) >= |d(x, p) * d(c, s) - d(x, s) * d(c, p)|``.
The distances between vectors and pivots are computed once and kept in the
table.  In every round they give a lower bound for each distance to a centroid;
only centroids that may be nearest are measured exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from salesforge.llm.tables import stored
from salesforge.llm.vectors import usable, whole_components

#: Starting centroids that also serve as pivots.
PIVOTS = 16
#: Room for rounding errors in bounds, as a share of the numbers that they are made of.
SLACK = 2.0**-44
#: Vectors that are measured at a time.
SLICE = 4096


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The cluster of each vector: ``id_col``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid_sha256``.

    Vectors of ``size`` finite components take part, as whole numbers
    ``floor(scale * x)``; others have no row.  The vectors with the smallest
    SHA-256 of ``seed:id`` are the first centroids.  Each round assigns all
    vectors to their nearest centroid (squared distance, ties to the smaller
    number), then moves each centroid to the floor of its vectors' mean; one
    without vectors stays.  Vectors are then assigned a last time.

    ``cluster_inertia`` and ``inertia`` are the distances summed over the cluster
    and over all vectors.  Rows that repeat an id are clustered one by one, and
    fewer vectors than ``clusters`` make as many centroids.
    """
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(usable(F.col("vector"), size))
    centroids = _first_centroids(kept, clusters, scale, seed)
    pivots = Pivots(centroids[:PIVOTS])
    measured = stored(kept.mapInArrow(_measurer(pivots, scale), _with_id(kept, "whole array<long>, to_pivots array<double>")), "vectors")
    for _ in range(rounds):
        centroids = _moved(measured, pivots, centroids)
    assigned = stored(measured.mapInArrow(_assigner(pivots, centroids), _with_id(kept, "cluster int, distance long")), "clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(i, n, sum(inertia.values()), digests[i]) for i, n in inertia.items()]
    known = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster.
    return assigned.join(F.broadcast(known), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _with_id(kept: DataFrame, columns: str) -> str:
    return f"id {kept.schema['id'].dataType.simpleString()}, {columns}"


def _first_centroids(kept: DataFrame, clusters: int, scale: int, seed: int) -> np.ndarray:
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    first = kept.orderBy(digest, "vector").limit(clusters).select("vector").toArrow()["vector"].combine_chunks()
    return whole_components(first, scale)


class Pivots:
    """Fixed pairs of vectors, and lower bounds of distances from them."""

    def __init__(self, points: np.ndarray):
        self.points = points
        between = self.distances(points)
        # Each pivot goes with the one farthest from it, as the bounds are divided by that distance.
        pairs = {(min(a, b), max(a, b)) for a, b in enumerate(between.argmax(1).tolist())} if len(points) else set()
        self.pairs = [(a, b, between[a, b]) for a, b in sorted(pairs) if between[a, b] > 0]

    def distances(self, whole: np.ndarray) -> np.ndarray:
        """Distances of all vectors to all pivots."""
        return np.sqrt(np.stack([squared_distances(whole, p) for p in self.points], 1)) if len(self.points) else np.zeros((len(whole), 0))

    def least_squares(self, to_pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """A lower bound of the squared distance of each vector to each centroid, rounded down."""
        centers = self.distances(centroids)
        least = np.zeros((len(to_pivots), len(centroids)))
        for a, b, apart in self.pairs:
            one = to_pivots[:, a, None] * centers[None, :, b]
            other = to_pivots[:, b, None] * centers[None, :, a]
            np.maximum(least, (np.abs(one - other) - SLACK * (one + other)) / apart, out=least)
        return least**2 * (1 - SLACK)


def squared_distances(whole: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = whole - point
    return np.einsum("ij,ij->i", apart, apart)


def nearest(whole: np.ndarray, to_pivots: np.ndarray, pivots: Pivots, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance; ties go to the smaller number."""
    least = pivots.least_squares(to_pivots, centroids)
    # The centroid with the smallest bound is measured first; most others are then out of reach.
    cluster = least.argmin(1)
    apart = whole - centroids[cluster]
    best = np.einsum("ij,ij->i", apart, apart)
    for number, centroid in enumerate(centroids):
        open_rows = np.flatnonzero((least[:, number] <= best) & (cluster != number))
        found = squared_distances(whole[open_rows], centroid)
        nearer = (found < best[open_rows]) | ((found == best[open_rows]) & (number < cluster[open_rows]))
        cluster[open_rows[nearer]], best[open_rows[nearer]] = number, found[nearer]
    return cluster, best


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy().astype(kind, copy=False).reshape(len(column), -1)


def _measurer(pivots: Pivots, scale: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            whole = whole_components(batch["vector"], scale)
            columns = [pa.FixedSizeListArray.from_arrays(m.ravel(), m.shape[1]) for m in (whole, pivots.distances(whole))]
            lists = [c.cast(pa.list_(c.type.value_type)) for c in columns]
            yield pa.RecordBatch.from_arrays([batch["id"], *lists], ["id", "whole", "to_pivots"])

    return measure


def _slices(batches: Iterator[pa.RecordBatch], pivots: Pivots, centroids: np.ndarray) -> Iterator[tuple]:
    """Ids, vectors, nearest centroids and distances, some thousand at a time."""
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            part = batch.slice(start, SLICE)
            whole = _matrix(part["whole"], np.int64)
            yield part["id"], whole, *nearest(whole, _matrix(part["to_pivots"], np.float64), pivots, centroids)


def _assigner(pivots: Pivots, centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _slices(batches, pivots, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["id", "cluster", "distance"])

    return assign


def _moved(measured: DataFrame, pivots: Pivots, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; tasks send one sum per cluster."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for _, whole, cluster, _ in _slices(batches, pivots, centroids):
            counts += np.bincount(cluster, minlength=len(centroids))
            np.add.at(sums, cluster, whole)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"]
        )

    parts = measured.mapInArrow(add_up, "cluster int, n long, sums array<long>")
    places = parts.select("cluster", "n", F.posexplode("sums").alias("place", "part"))
    totals = places.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for row in totals.collect():  # as many rows as the centroids have components
        moved[row.cluster, row.place] = int(row.total) // row.n
    return moved
