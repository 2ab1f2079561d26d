"""Schemas, column names and default rules of the sales data."""

from __future__ import annotations

from pyspark.sql import types as T

DATE = "Date"
CATEGORY = "Product_Category"
PRICE = "Price"
DISCOUNT = "Discount"
SEGMENT = "Customer_Segment"
SPEND = "Marketing_Spend"
UNITS = "Units_Sold"
REVENUE = "Total_Sales"

# The raw layout of a sales record, in file order.
RAW_COLUMNS = [DATE, CATEGORY, PRICE, DISCOUNT, SEGMENT, SPEND, UNITS]

RAW_SCHEMA = T.StructType(
    [
        T.StructField(DATE, T.StringType()),
        T.StructField(CATEGORY, T.StringType()),
        T.StructField(PRICE, T.DoubleType()),
        T.StructField(DISCOUNT, T.DoubleType()),
        T.StructField(SEGMENT, T.StringType()),
        T.StructField(SPEND, T.DoubleType()),
        T.StructField(UNITS, T.IntegerType()),
    ]
)

# Silver keeps the raw columns, with Date parsed to a date.
SILVER_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.DateType() if f.name == DATE else f.dataType)
        for f in RAW_SCHEMA.fields
    ]
)

# Numeric columns whose missing values cleaning fills with the column mean.
NUMERIC_COLUMNS = [PRICE, DISCOUNT, SPEND, UNITS]
DOUBLE_COLUMNS = [PRICE, DISCOUNT, SPEND]
# Text columns that cleaning normalises.
TEXT_COLUMNS = [CATEGORY, SEGMENT]
# Columns whose missing text cleaning fills with the sentinel; the date is still text then.
FILLED_COLUMNS = [DATE, *TEXT_COLUMNS]

# Value written into missing text fields ("unknown").
UNKNOWN = "Desconocido"

# Text layout of a sales date.
DATE_FORMAT = "dd-MM-yyyy"
DATE_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"

# Bounds that cleaning clamps numeric columns to: (column, lower, upper).
# None leaves that side open.  Marketing spend is never clamped.
RANGE_RULES = [
    (PRICE, 0, None),
    (DISCOUNT, 0, 100),
    (UNITS, 0, None),
]

# Header line of every CSV drop file.
CSV_HEADER = ",".join(RAW_COLUMNS)

# Gold KPI dataset names, as stored in the Gold layer and exported as collections.
GOLD_CATEGORY = "ventas_categoria"
GOLD_SEGMENT = "descuento_segmento"
GOLD_TOP = "top_categorias"
GOLD_DETAIL = "datos_completos"

# SQL catalog: database, table names and the pipeline-to-SQL column names.
SQL_DATABASE = "ecommerce_db"
SQL_SILVER = "ventas_silver"
SQL_CATEGORY = "ventas_categoria_gold"
SQL_SEGMENT = "descuentos_segmento_gold"
SQL_TOP = "top_categorias_gold"

SILVER_SQL_NAMES = {
    DATE: "fecha",
    CATEGORY: "categoria_producto",
    PRICE: "precio",
    DISCOUNT: "descuento",
    SEGMENT: "segmento_cliente",
    SPEND: "gasto_marketing",
    UNITS: "unidades_vendidas",
}
CATEGORY_SQL_NAMES = {
    CATEGORY: "categoria_producto",
    "Total_Ventas": "total_ventas",
    "Precio_Promedio": "precio_promedio",
    "Unidades_Vendidas": "unidades_vendidas",
    "Num_Transacciones": "num_transacciones",
}
SEGMENT_SQL_NAMES = {
    SEGMENT: "segmento_cliente",
    "Descuento_Promedio_%": "descuento_promedio",
    "Precio_Promedio": "precio_promedio",
    "Num_Compras": "num_compras",
}
TOP_SQL_NAMES = {
    CATEGORY: "categoria_producto",
    "Unidades_Vendidas": "unidades_vendidas",
}

# Schemas of the three Gold KPI tables, used to read their CSV files back typed.
GOLD_CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField(CATEGORY, T.StringType()),
        T.StructField("Total_Ventas", T.DoubleType()),
        T.StructField("Precio_Promedio", T.DoubleType()),
        T.StructField("Unidades_Vendidas", T.LongType()),
        T.StructField("Num_Transacciones", T.LongType()),
    ]
)
GOLD_SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField(SEGMENT, T.StringType()),
        T.StructField("Descuento_Promedio_%", T.DoubleType()),
        T.StructField("Precio_Promedio", T.DoubleType()),
        T.StructField("Num_Compras", T.LongType()),
    ]
)
GOLD_TOP_SCHEMA = T.StructType(
    [
        T.StructField(CATEGORY, T.StringType()),
        T.StructField("Unidades_Vendidas", T.LongType()),
    ]
)
