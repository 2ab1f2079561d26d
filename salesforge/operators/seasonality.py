"""Sales over time: months, weekdays, days, years and running totals.

Every report aggregates first (map-side partial aggregation collapses hot
categories and days) and only then applies windows or joins, so windows run
over one row per day or month and never over raw transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesforge.functions.expressions import money_avg, money_sum, round_half_up
from salesforge.operators.kpis import revenue
from salesforge.schema import CATEGORY, DATE, SEGMENT, UNITS
from salesforge.session import ensure_checkpoint_dir


def _year_month(df: DataFrame):
    return [F.year(DATE).alias("year"), F.month(DATE).alias("month")]


def monthly_category_sales(df: DataFrame) -> DataFrame:
    """Per (year, month, category): revenue (2 places), units, transactions.

    Rows without a date form (NULL, NULL, category) groups.
    """
    return df.groupBy(*_year_month(df), CATEGORY).agg(
        round_half_up(money_sum(revenue()), 2).alias("Total_Ventas"),
        F.sum(UNITS).cast("bigint").alias("Unidades_Vendidas"),
        F.count(F.lit(1)).alias("Num_Transacciones"),
    )


def yearly_monthly_seasonality(df: DataFrame) -> DataFrame:
    """Per (year, month): sales count and units, NULL dates in one row, ascending."""
    return (
        df.groupBy(*_year_month(df))
        .agg(F.count(F.lit(1)).alias("num_ventas"), F.sum(UNITS).cast("bigint").alias("unidades_totales"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def weekday_seasonality(df: DataFrame) -> DataFrame:
    """Per weekday (1 = Monday ... 7 = Sunday): count, units and revenue."""
    return df.groupBy((F.weekday(DATE) + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("num_ventas"),
        F.sum(UNITS).cast("bigint").alias("unidades_totales"),
        round_half_up(money_sum(revenue()), 2).alias("Total_Ventas"),
    )


def average_ticket_by_month(df: DataFrame) -> DataFrame:
    """Per (year, month): transactions and revenue per transaction (2 places)."""
    return df.groupBy(*_year_month(df)).agg(
        F.count(F.lit(1)).alias("transactions"),
        round_half_up(money_avg(revenue()), 2).alias("Ticket_Promedio"),
    )


def top_categories_per_month(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue categories of each (year, month) with a date.

    Ranked on the unrounded monthly sums, ties by category; the window runs
    over one row per (month, category).
    """
    monthly = (
        df.filter(F.col(DATE).isNotNull())
        .groupBy(*_year_month(df), CATEGORY)
        .agg(money_sum(revenue()).alias("__rev"))
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("__rev").desc(), F.col(CATEGORY).asc_nulls_first())
    return (
        monthly.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("year", "month", "rank", CATEGORY, round_half_up("__rev", 2).alias("Total_Ventas"))
    )


def daily_revenue_moving_avg(df: DataFrame, days: int = 7) -> DataFrame:
    """Per date: revenue, units, transactions and the trailing ``days``-day
    average of daily revenue, days without rows counting as zero.

    Each day's revenue is sent to itself and the ``days - 1`` following days
    and summed per target day: a distributed sliding sum with no
    single-partition window.
    """
    daily = (
        df.filter(F.col(DATE).isNotNull())
        .groupBy(DATE)
        .agg(
            F.sum(revenue()).alias("revenue"),
            F.sum(UNITS).cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )
    spread = daily.select(
        DATE, F.col("revenue").alias("__rev"), F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("__lag")
    ).select(F.date_add(F.col(DATE), F.col("__lag")).alias(DATE), "__rev")
    window_sum = spread.groupBy(DATE).agg(F.sum("__rev").alias("__sum"))
    return daily.join(window_sum, DATE, "left").select(
        DATE, "revenue", "units", "transactions", (F.col("__sum") / float(days)).alias("revenue_7d_avg")
    )


def cumulative_units_by_category(df: DataFrame) -> DataFrame:
    """Per (category, date): units that day and the running total to that day."""
    daily = (
        df.filter(F.col(DATE).isNotNull())
        .groupBy(CATEGORY, DATE)
        .agg(F.sum(UNITS).cast("bigint").alias("units"))
    )
    w = Window.partitionBy(CATEGORY).orderBy(DATE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_units", F.sum("units").over(w).cast("bigint"))


def yoy_category_growth(df: DataFrame) -> DataFrame:
    """Per (category, year): revenue, the previous calendar year's revenue and
    growth in percent (2 places; NULL without a previous year or when it is 0)."""
    yearly = (
        df.filter(F.col(DATE).isNotNull())
        .groupBy(CATEGORY, F.year(DATE).alias("year"))
        .agg(F.sum(revenue()).alias("revenue"))
    )
    # The year before stands in the row before, so the sales rows are summed up once.
    by_year = Window.partitionBy(CATEGORY).orderBy("year")
    follows = F.lag("year").over(by_year) == F.col("year") - 1
    compared = yearly.withColumn("prev_revenue", F.when(follows, F.lag("revenue").over(by_year)))
    return compared.select(
        CATEGORY,
        "year",
        "revenue",
        "prev_revenue",
        round_half_up(
            F.try_divide((F.col("revenue") - F.col("prev_revenue")) * 100.0, F.col("prev_revenue")), 2
        ).alias("growth_pct"),
    )


def segment_share_by_category(df: DataFrame) -> DataFrame:
    """Per (category, segment): revenue and its share of the category's revenue."""
    pairs = df.groupBy(CATEGORY, SEGMENT).agg(F.sum(revenue()).alias("revenue"))
    totals = pairs.groupBy(F.col(CATEGORY).alias("__cat")).agg(F.sum("revenue").alias("__total"))
    return pairs.join(totals, F.col(CATEGORY).eqNullSafe(F.col("__cat")), "inner").select(
        CATEGORY,
        SEGMENT,
        "revenue",
        round_half_up(F.try_divide(F.col("revenue") * 100.0, F.col("__total")), 2).alias("share_pct"),
    )


def category_segment_matrix(df: DataFrame) -> DataFrame:
    """Per (category, segment) present: revenue (2 places), units, transactions."""
    return df.groupBy(CATEGORY, SEGMENT).agg(
        round_half_up(money_sum(revenue()), 2).alias("Total_Ventas"),
        F.sum(UNITS).cast("bigint").alias("Unidades_Vendidas"),
        F.count(F.lit(1)).alias("Num_Transacciones"),
    )


def sales_rollup_category_segment(df: DataFrame) -> DataFrame:
    """Revenue with subtotals: per (category, segment), per category and in total.

    A ``rollup``: one pass with map-side partial aggregation for all three
    levels.  ``grouping_id`` tells a subtotal from a NULL key.  The total row
    exists even for empty input.
    """
    rolled = df.rollup(CATEGORY, SEGMENT).agg(
        F.grouping_id().alias("__gid"),
        money_sum(revenue()).alias("__rev"),
        F.sum(UNITS).cast("bigint").alias("Unidades_Vendidas"),
        F.count(F.lit(1)).alias("Num_Transacciones"),
    )
    parts = rolled.filter(F.col("__gid") < 3).select(
        F.when(F.col("__gid") == 0, "detail").otherwise("category").alias("level"),
        CATEGORY,
        SEGMENT,
        "__rev",
        "Unidades_Vendidas",
        "Num_Transacciones",
    )
    # The grand total comes from a global aggregate over the category rows
    # (exact, as the sums are decimal), so it exists even for empty input.
    total = rolled.filter(F.col("__gid") == 1).agg(
        F.lit("total").alias("level"),
        F.lit(None).cast("string").alias(CATEGORY),
        F.lit(None).cast("string").alias(SEGMENT),
        F.sum("__rev").alias("__rev"),
        F.sum("Unidades_Vendidas").cast("bigint").alias("Unidades_Vendidas"),
        F.coalesce(F.sum("Num_Transacciones"), F.lit(0)).cast("bigint").alias("Num_Transacciones"),
    )
    return parts.unionByName(total).select(
        "level",
        CATEGORY,
        SEGMENT,
        round_half_up("__rev", 2).alias("Total_Ventas"),
        "Unidades_Vendidas",
        "Num_Transacciones",
    )


def revenue_pareto_categories(df: DataFrame, core_pct: float = 80.0) -> DataFrame:
    """Categories by revenue with cumulative share; ``core`` marks those that
    start below ``core_pct`` percent of the running total.

    Categories are cut into ranges of revenue.  Each range adds up its own, on top
    of the totals of the ranges before it, so no task sees all categories.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = [F.col("revenue").desc(), F.col(CATEGORY).asc_nulls_first()]
    per_cat = df.groupBy(CATEGORY).agg(F.sum(revenue()).alias("revenue"))
    ranged = per_cat.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("__range").agg(F.sum("revenue").alias("__sum"), F.count(F.lit(1)).alias("__n"))
    before_it = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__range",
        F.coalesce(F.sum("__sum").over(before_it), F.lit(0.0)).alias("__run_before"),
        F.coalesce(F.sum("__n").over(before_it), F.lit(0)).alias("__n_before"),
        F.sum("__sum").over(Window.partitionBy()).alias("__total"),
    )
    w = Window.partitionBy("__range").orderBy(*order)
    running = (
        ranged.join(offsets, "__range")
        .withColumn("position", F.row_number().over(w) + F.col("__n_before"))
        .withColumn("__run", F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("__run_before"))
    )
    pct = F.try_divide(F.col("__run") * 100.0, F.col("__total"))
    before = F.try_divide((F.col("__run") - F.col("revenue")) * 100.0, F.col("__total"))
    return running.select(
        CATEGORY,
        F.col("position").cast("int").alias("position"),
        "revenue",
        pct.alias("cumulative_pct"),
        F.coalesce(before < core_pct, F.lit(False)).alias("core"),
    )
