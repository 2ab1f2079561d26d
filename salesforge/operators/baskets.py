"""Products that customers buy together, over order lines.

A pair of products counts once for each order that holds both.  The number of
pairs grows with the square of an order's size, so products are first cut down to
those that can be in a result, and large orders are split into blocks whose pairs
are made by different tasks.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesforge.session import stored

#: Products of an order that one task pairs with as many others.
BLOCK_PRODUCTS = 500
#: Pairs that one task counts, so that its memory doesn't grow with the number of orders.
TASK_PAIRS = 4_000_000


def order_products(lines: DataFrame) -> DataFrame:
    """Each product (``part``) of each order (``order_id``) once, stored for several uses.

    Lines without an order or a product count for nothing.
    """
    keys = lines.select(F.col("l_orderkey").alias("order_id"), F.col("l_partkey").alias("part"))
    return stored(keys.filter("order_id is not null and part is not null").distinct(), "order-products")


def order_pairs(items: DataFrame) -> DataFrame:
    """Each pair of products (``part_a`` < ``part_b``) of each order, about ``TASK_PAIRS`` to a task.

    ``items`` is read several times, so it should be a stored table.
    """
    sizes = items.groupBy("order_id").agg(F.count("*").alias("products"))
    number = sizes.agg(F.sum(F.col("products") * (F.col("products") - 1.0) / 2)).first()[0] or 0
    tasks = max(items.sparkSession.sparkContext.defaultParallelism, ceil(number / TASK_PAIRS))
    large = sizes.select("order_id", F.ceil(F.col("products") / BLOCK_PRODUCTS).cast("int").alias("sides")).filter("sides > 1")
    sided = items.join(large, "order_id", "left").withColumn("sides", F.coalesce("sides", F.lit(1)))
    sided = sided.withColumn("side", F.pmod(F.xxhash64("part"), "sides").cast("int"))
    # Each side of an order meets every other one, and itself, in a block of its own.
    low, high = F.least("side", "other"), F.greatest("side", "other")
    copies = sided.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1))).select("order_id", "part", "side", low.alias("low"), high.alias("high"))
    # Without this, all blocks of an order would stay in the task that has the order.
    blocks = copies.repartition(tasks, "order_id", "low", "high").groupBy("order_id", "low", "high").agg(
        F.collect_list(F.when(F.col("side") == F.col("low"), F.col("part"))).alias("ones"),
        F.collect_list(F.when(F.col("side") == F.col("high"), F.col("part"))).alias("others"),
    )
    pairs = blocks.select("low", "high", F.explode("ones").alias("a"), "others").select("low", "high", "a", F.explode("others").alias("b"))
    return pairs.filter("low < high or a < b").select(F.least("a", "b").alias("part_a"), F.greatest("a", "b").alias("part_b"))


def linked_products(items: DataFrame, least_orders: int = 2) -> DataFrame:
    """Pairs of products (``part_a`` < ``part_b``) that at least ``least_orders`` orders hold, with their number."""
    # A product in fewer orders is in no such pair.
    frequent = items.groupBy("part").count().filter(F.col("count") >= least_orders).select("part")
    pairs = order_pairs(stored(items.join(frequent, "part", "left_semi"), "frequent-products"))
    return pairs.groupBy("part_a", "part_b").agg(F.count("*").alias("orders_together")).filter(F.col("orders_together") >= least_orders)


def products_bought_together(lines: DataFrame, parts: DataFrame, least_orders: int = 2) -> DataFrame:
    """Pairs of products that at least ``least_orders`` orders hold, with the strength of their link.

    ``lift`` compares the orders that hold both with those expected if the two were
    bought independently: above 1 they attract each other.  Products that ``parts``
    lacks have no name.
    """
    items = order_products(lines)
    orders = items.groupBy("part").agg(F.count("*").alias("orders"))
    named = orders.join(parts.select(F.col("p_partkey").alias("part"), F.col("p_name").alias("name")), "part", "left")
    known = lambda side: named.select(*[F.col(c).alias(f"{c}_{side}") for c in named.columns])
    total = items.agg(F.count_distinct("order_id").cast("double").alias("total"))
    linked = linked_products(items, least_orders).join(known("a"), "part_a").join(known("b"), "part_b").crossJoin(F.broadcast(total))  # one row
    return linked.select(
        "part_a", "part_b", "name_a", "name_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") * F.col("total") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


def recommend_products(orders: DataFrame, lines: DataFrame, most: int = 5) -> DataFrame:
    """Up to ``most`` products per customer that they lack, by how often these are bought with what they have.

    A product's score adds up, over the customer's products, the orders that hold
    both, if these are at least two.  Equal scores are ranked by product key.
    Customers without such products have no row.
    """
    items = order_products(lines)
    linked = linked_products(items)
    both_ways = linked.unionByName(linked.select(F.col("part_b").alias("part_a"), F.col("part_a").alias("part_b"), "orders_together"))
    buyers = orders.select("o_custkey", F.col("o_orderkey").alias("order_id")).filter("o_custkey is not null")
    owned = stored(buyers.join(items, "order_id").select("o_custkey", "part").distinct(), "owned-products")
    scores = owned.join(both_ways, F.col("part") == F.col("part_a")).groupBy("o_custkey", F.col("part_b").alias("part")).agg(F.sum("orders_together").alias("score"))
    best = Window.partitionBy("o_custkey").orderBy(F.desc("score"), "part")
    ranked = scores.join(owned, ["o_custkey", "part"], "left_anti").withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= most).select("o_custkey", "rank", F.col("part").alias("l_partkey"), "score")
