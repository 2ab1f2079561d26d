"""Business questions asked in SQL over the published catalog tables.

Each question is a SQL text over ``{db}``; ``ask`` runs it on the session.
Ties are broken by the group key so the answers are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesforge.schema import SQL_DATABASE

# Which three categories earn the most?
TOP_CATEGORIES_BY_REVENUE = """
SELECT categoria_producto, total_ventas, unidades_vendidas, num_transacciones
FROM {db}.ventas_categoria_gold
ORDER BY total_ventas DESC NULLS LAST, categoria_producto ASC NULLS FIRST
LIMIT 3
"""

# Which segments get the deepest discounts?
SEGMENTS_BY_DISCOUNT = """
SELECT segmento_cliente, descuento_promedio, precio_promedio, num_compras
FROM {db}.descuentos_segmento_gold
ORDER BY descuento_promedio DESC NULLS LAST, segmento_cliente ASC NULLS FIRST
"""

# Which category sells the most units?
BEST_SELLING_CATEGORY = """
SELECT categoria_producto, unidades_vendidas
FROM {db}.top_categorias_gold
ORDER BY unidades_vendidas DESC NULLS LAST, categoria_producto ASC NULLS FIRST
LIMIT 1
"""

# Which categories are the most expensive on average?
CATEGORIES_BY_PRICE = """
SELECT categoria_producto, precio_promedio, unidades_vendidas
FROM {db}.ventas_categoria_gold
ORDER BY precio_promedio DESC NULLS LAST, categoria_producto ASC NULLS FIRST
"""

# How many units sell on average at each exact discount?
UNITS_BY_DISCOUNT = """
SELECT descuento, AVG(unidades_vendidas) AS unidades_promedio
FROM {db}.ventas_silver
GROUP BY descuento
ORDER BY descuento ASC NULLS FIRST
"""

# The business in one row, unrounded.
BUSINESS_SUMMARY = """
SELECT COUNT(*) AS total_transacciones,
       CAST(SUM(unidades_vendidas) AS BIGINT) AS total_unidades,
       AVG(precio) AS precio_promedio_general,
       AVG(descuento) AS descuento_promedio_general
FROM {db}.ventas_silver
"""

# Sales per calendar month, all years pooled (month = characters 4-5 of dd-MM-yyyy).
MONTHLY_SEASONALITY = """
SELECT SUBSTR(fecha, 4, 2) AS mes,
       COUNT(*) AS num_ventas,
       CAST(SUM(unidades_vendidas) AS BIGINT) AS unidades_totales
FROM {db}.ventas_silver
GROUP BY SUBSTR(fecha, 4, 2)
ORDER BY mes ASC NULLS FIRST
"""


def ask(spark: SparkSession, question: str, db: str = SQL_DATABASE) -> DataFrame:
    """Run one of the question texts above against database ``db``."""
    return spark.sql(question.format(db=f"`{db}`"))


def top_categories_by_revenue(spark: SparkSession, db: str = SQL_DATABASE) -> DataFrame:
    return ask(spark, TOP_CATEGORIES_BY_REVENUE, db)


def segments_by_discount(spark: SparkSession, db: str = SQL_DATABASE) -> DataFrame:
    return ask(spark, SEGMENTS_BY_DISCOUNT, db)


def best_selling_category(spark: SparkSession, db: str = SQL_DATABASE) -> DataFrame:
    return ask(spark, BEST_SELLING_CATEGORY, db)


def categories_by_price(spark: SparkSession, db: str = SQL_DATABASE) -> DataFrame:
    return ask(spark, CATEGORIES_BY_PRICE, db)


def units_by_discount(spark: SparkSession, db: str = SQL_DATABASE) -> DataFrame:
    return ask(spark, UNITS_BY_DISCOUNT, db)


def business_summary(spark: SparkSession, db: str = SQL_DATABASE) -> DataFrame:
    return ask(spark, BUSINESS_SUMMARY, db)


def monthly_seasonality(spark: SparkSession, db: str = SQL_DATABASE) -> DataFrame:
    return ask(spark, MONTHLY_SEASONALITY, db)
