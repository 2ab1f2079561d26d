"""Sales per actual customer, how long customers stay and how much they are worth, over orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesforge.functions.expressions import money_sum, round_half_up
from salesforge.session import ensure_checkpoint_dir


def customer_sales(orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Purchases, revenue, average ticket and last purchase per customer key.

    Every key of either table has a row: customers without orders have 0 purchases
    and revenue, and keys that ``customers`` lacks have no name, segment, nation or
    region.  Orders without a key share one row.  A NULL or NaN price counts as a
    purchase but in neither revenue nor ticket.

    Orders are added up per key before the join, so a customer of any size is one
    row by then.
    """
    price = F.when(~F.isnan("o_totalprice"), F.col("o_totalprice"))
    sales = orders.groupBy(F.col("o_custkey").cast("bigint").alias("o_custkey")).agg(
        F.count(F.lit(1)).alias("Num_Compras"), F.sum(price).alias("Total_Ventas"), F.avg(price).alias("Ticket_Promedio"),
        F.max(F.to_date("o_orderdate")).alias("last_purchase"),
    )
    places = nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "left").select("n_nationkey", "n_name", "r_name")
    known = customers.select("c_custkey", "c_name", "c_mktsegment", "c_nationkey").join(
        places, F.col("c_nationkey") == F.col("n_nationkey"), "left"
    )
    return known.join(sales, F.col("c_custkey") == F.col("o_custkey"), "full_outer").select(
        F.coalesce("c_custkey", "o_custkey").cast("bigint").alias("c_custkey"), "c_name", "c_mktsegment", "n_name", "r_name",
        F.coalesce("Num_Compras", F.lit(0)).cast("bigint").alias("Num_Compras"),
        F.coalesce("Total_Ventas", F.lit(0.0)).alias("Total_Ventas"), "Ticket_Promedio", "last_purchase",
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months.

    One row per cohort (``cohort_month``) and month since then in which any of its
    customers ordered; month 0 is the first purchase and holds the whole cohort.
    Orders without customer or date count for nothing.

    Each customer becomes the set of their months, gathered map-side first, so a
    customer with any number of orders is one short row.
    """
    month = F.trunc(F.to_date("o_orderdate"), "month")
    dated = orders.filter("o_custkey is not null and o_orderdate is not null")
    customers = dated.groupBy("o_custkey").agg(F.collect_set(month).alias("months"), F.min(month).alias("cohort_month"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    active = customers.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", months_since.alias("months_since"))
    counts = active.agg(F.count("*").alias("active_customers"))
    # One row per cohort and month from here on.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (100.0 * F.col("active_customers") / F.col("cohort_size")).alias("retention_pct"),
    )


def rfm_scores(orders: DataFrame, scores: int = 5) -> DataFrame:
    """Every customer's recency, frequency and spending, each scored from 1 to ``scores`` (best).

    A score is 1 + floor(``scores`` * worse / all), where worse is the number of
    customers with a strictly worse value, so equal values have equal scores.
    Orders without customer or date count for nothing; a NULL or NaN price counts as 0.

    Customers are ranked by counting distinct values, cut into ranges that add up on
    their own.  What comes of it is the least value of each score, at most
    ``scores`` per measure, which every customer is then held against.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    price = F.when(~F.isnan("o_totalprice"), F.col("o_totalprice"))
    totals = orders.filter("o_custkey is not null and o_orderdate is not null").groupBy(F.col("o_custkey").cast("bigint").alias("o_custkey")).agg(
        F.max(F.to_date("o_orderdate")).alias("last_day"), F.count(F.lit(1)).alias("num_orders"),
        round_half_up(F.coalesce(money_sum(price), F.lit(0))).alias("total_spent"),
    ).checkpoint()
    latest = totals.agg(F.max("last_day").alias("latest"))
    customers = totals.crossJoin(F.broadcast(latest)).withColumn("recency_days", F.date_diff("latest", "last_day"))
    better = {"recency_score": -F.col("recency_days"), "frequency_score": F.col("num_orders"), "monetary_score": F.col("total_spent")}

    cuts = _least_values(customers, better, scores)

    def reached(name: str) -> Column:
        earned = F.filter(name, lambda cut: cut["value"] <= better[name])
        return F.array_max(F.transform(earned, lambda cut: cut["score"])).cast("int").alias(name)

    return customers.crossJoin(F.broadcast(cuts)).select("o_custkey", "recency_days", "num_orders", "total_spent", *map(reached, better))


def _least_values(customers: DataFrame, better: dict[str, Column], scores: int) -> DataFrame:
    """One row with an array per measure: each score and the least value that earns it."""
    measures = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, value in better.items()])
    counts = customers.select(F.inline(measures)).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    ranged = counts.repartitionByRange("measure", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    # One row per range and measure.
    before = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("measure", "range").agg(F.sum("n").alias("in_range")).select(
        "measure", "range", F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("before"),
        F.sum("in_range").over(Window.partitionBy("measure")).alias("all"),
    )
    smaller = Window.partitionBy("measure", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    worse = F.coalesce(F.sum("n").over(smaller), F.lit(0)) + F.col("before")
    scored = ranged.join(offsets, ["measure", "range"]).withColumn("worse", worse).withColumn("score", F.expr(f"1 + {scores} * worse div all"))
    least = scored.groupBy("measure", "score").agg(F.min("value").alias("value"))
    return least.agg(*[F.collect_list(F.when(F.col("measure") == name, F.struct("value", "score"))).alias(name) for name in better])
