"""Gold KPIs over Silver rows.

Averages are per row, not weighted by units, and rounding to two places
(half up) is applied after aggregation.  Every grouped KPI is a hash
aggregate with a partial map-side step, so a category holding a large share of
the rows costs no more than any other.  Sorts run on the aggregated rows
only, and ties are broken by the group key so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.functions.expressions import money_avg, money_sum, pearson, round_half_up
from salesforge.schema import CATEGORY, DISCOUNT, PRICE, REVENUE, SEGMENT, SPEND, UNITS

# Labels for the strength of the spend/units correlation (exact text).
STRONG_POSITIVE = "Fuerte correlación positiva"
MODERATE_POSITIVE = "Correlación positiva moderada"
WEAK_POSITIVE = "Correlación positiva débil"
NEGATIVE = "Correlación negativa"
NO_CORRELATION = "Sin correlación"


def revenue() -> Column:
    """Revenue of a row: unit price times units, without the discount."""
    return F.col(PRICE) * F.col(UNITS)


def with_revenue(df: DataFrame) -> DataFrame:
    """Add ``Total_Sales = Price * Units_Sold``, unrounded."""
    return df.withColumn(REVENUE, revenue())


def _rev(df: DataFrame) -> Column:
    return F.col(REVENUE) if REVENUE in df.columns else revenue()


def total_sales(df: DataFrame) -> DataFrame:
    """One row: ``Total_Ventas``, revenue over all rows to 2 places (NULL if none)."""
    return df.agg(round_half_up(money_sum(_rev(df)), 2).alias("Total_Ventas"))


def _sales_measures(df: DataFrame) -> list[Column]:
    return [
        round_half_up(money_sum(_rev(df)), 2).alias("Total_Ventas"),
        round_half_up(money_avg(PRICE), 2).alias("Precio_Promedio"),
        F.sum(UNITS).cast("bigint").alias("Unidades_Vendidas"),
        F.count(F.lit(1)).alias("Num_Transacciones"),
    ]


def sales_by_key(df: DataFrame, key: str) -> DataFrame:
    """Revenue, average price, units and rows per ``key``, highest revenue first."""
    return (
        df.groupBy(key)
        .agg(*_sales_measures(df))
        .orderBy(F.col("Total_Ventas").desc_nulls_last(), F.col(key).asc_nulls_first())
    )


def sales_by_category(df: DataFrame) -> DataFrame:
    """Per category: Total_Ventas, Precio_Promedio, Unidades_Vendidas, Num_Transacciones."""
    return sales_by_key(df, CATEGORY)


def sales_by_customer(df: DataFrame, key: str = SEGMENT) -> DataFrame:
    """The category measures per customer key; the data has no customer id, so
    the default key is the customer segment."""
    return sales_by_key(df, key)


def discount_by_segment(df: DataFrame) -> DataFrame:
    """Per segment: average discount and price (2 places) and purchases."""
    return (
        df.groupBy(SEGMENT)
        .agg(
            round_half_up(money_avg(DISCOUNT), 2).alias("Descuento_Promedio_%"),
            round_half_up(money_avg(PRICE), 2).alias("Precio_Promedio"),
            F.count(F.lit(1)).alias("Num_Compras"),
        )
        .orderBy(F.col("Descuento_Promedio_%").desc_nulls_last(), F.col(SEGMENT).asc_nulls_first())
    )


def top_categories_by_units(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` categories with the most units; ties by category ascending.

    Planned as ``TakeOrderedAndProject``: each partition keeps its own top k,
    so no full sort happens.
    """
    return (
        df.groupBy(CATEGORY)
        .agg(F.sum(UNITS).cast("bigint").alias("Unidades_Vendidas"))
        .orderBy(F.col("Unidades_Vendidas").desc_nulls_last(), F.col(CATEGORY).asc_nulls_first())
        .limit(k)
    )


def marketing_correlation(df: DataFrame, x: str = SPEND, y: str = UNITS) -> DataFrame:
    """One row: Pearson's r between ``x`` and ``y`` to 4 places, NULL if undefined."""
    return df.agg(round_half_up(pearson(x, y), 4).alias("correlation"))


def strength_label(r: Column) -> Column:
    """Label for an unrounded correlation; NULL and 0 mean no correlation."""
    return (
        F.when(r > 0.5, STRONG_POSITIVE)
        .when(r > 0.3, MODERATE_POSITIVE)
        .when(r > 0, WEAK_POSITIVE)
        .when(r < 0, NEGATIVE)
        .otherwise(NO_CORRELATION)
    )


def correlation_strength(df: DataFrame, x: str = SPEND, y: str = UNITS) -> DataFrame:
    """One row: r to 4 places and the label of the unrounded r."""
    return df.agg(pearson(x, y).alias("r")).select(
        round_half_up("r", 4).alias("correlation"), strength_label(F.col("r")).alias("label")
    )


def dataset_summary(df: DataFrame) -> DataFrame:
    """One row: transactions, average price, discount and spend (2 places), units."""
    return df.agg(
        F.count(F.lit(1)).alias("Total_Transacciones"),
        round_half_up(money_avg(PRICE), 2).alias("Precio_Promedio"),
        round_half_up(money_avg(DISCOUNT), 2).alias("Descuento_Promedio_%"),
        round_half_up(money_avg(SPEND), 2).alias("Marketing_Spend_Promedio"),
        F.sum(UNITS).cast("bigint").alias("Total_Unidades_Vendidas"),
    )


def average_ticket(df: DataFrame) -> DataFrame:
    """One row: ``Ticket_Promedio``, revenue per transaction to 2 places."""
    return df.agg(
        round_half_up(money_avg(_rev(df)), 2).alias("Ticket_Promedio")
    )


def category_revenue_share(df: DataFrame) -> DataFrame:
    """Each category's revenue (2 places) and its share of all revenue in percent.

    The total is a one-row aggregate over the per-category rows, joined back as
    a broadcast; the per-category aggregate is computed once and reused.
    """
    per_cat = df.groupBy(CATEGORY).agg(money_sum(_rev(df)).alias("__rev"))
    total = per_cat.agg(F.sum("__rev").alias("__total"))
    return per_cat.crossJoin(F.broadcast(total)).select(
        CATEGORY,
        round_half_up("__rev", 2).alias("Total_Ventas"),
        round_half_up(F.try_divide(F.col("__rev") * 100.0, F.col("__total")), 2).alias("share_pct"),
    )
