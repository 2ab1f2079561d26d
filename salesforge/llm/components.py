"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from salesforge.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) can reach.

    Returns ``node`` and ``component`` for every node that has an edge to another
    one.  This is union-find as joins: each round links the neighbours of every
    node to the smallest of them, first the larger neighbours, then the smaller
    ones, until each node points at its root.  Both steps keep the components,
    and no step gathers a node's neighbours in one place: those of the few nodes
    with very many get their smallest from a broadcast.  Edges with a null end and
    loops count for nothing.
    """
    edges = stored(_oriented(edges), "edges")
    before = _digest(edges)
    while before[0]:
        edges = stored(_link_smaller(_link_larger(edges, before[0]), before[0]), "edges")
        after = _digest(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    pair = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return pair.distinct()


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a))")).first())


def _with_lowest(edges: DataFrame, lowest: DataFrame, total: int) -> DataFrame:
    """``edges`` with the ``low`` of their ``a``, given per node with its number of edges (``degree``).

    At most 2,000 nodes can have more than a thousandth of ``total`` edges, each of
    which has two ends.  These are broadcast, so their edges stay where they are.
    """
    hub = F.col("degree") * 1000 > total
    marked = edges.join(F.broadcast(lowest.filter(hub).select("a", F.col("low").alias("hub_low"))), "a", "left")
    at_hubs = marked.filter("hub_low is not null").withColumnRenamed("hub_low", "low")
    return at_hubs.unionByName(marked.filter("hub_low is null").drop("hub_low").join(lowest.filter(~hub).drop("degree"), "a"))


def _link_larger(edges: DataFrame, total: int) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it, itself included."""
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count("*").alias("degree"))
    larger = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return _oriented(_with_lowest(larger, lowest, total).select(F.col("b").alias("a"), F.col("low").alias("b")))


def _link_smaller(edges: DataFrame, total: int) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    edges = stored(edges, "edges")
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("degree"))
    moved = _with_lowest(edges, lowest, total).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _oriented(moved.unionByName(lowest.select("a", F.col("low").alias("b"))))
