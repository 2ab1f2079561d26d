"""Publishing Silver and Gold as external SQL tables.

Each table's data is written as Snappy Parquet under the SQL column names,
then registered with ``CREATE TABLE ... USING parquet LOCATION`` and a
comment.  Counts are 64-bit.  Re-publishing refreshes the table so that
readers see the new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.schema import (
    CATEGORY_SQL_NAMES,
    DATE,
    DATE_FORMAT,
    SEGMENT_SQL_NAMES,
    SILVER_SQL_NAMES,
    SQL_CATEGORY,
    SQL_DATABASE,
    SQL_SEGMENT,
    SQL_SILVER,
    SQL_TOP,
    TOP_SQL_NAMES,
)
from salesforge.sources.files import write_layer

TABLE_COMMENTS = {
    SQL_SILVER: "Cleaned sales transactions (Silver layer)",
    SQL_CATEGORY: "Sales KPIs per product category (Gold layer)",
    SQL_SEGMENT: "Discount KPIs per customer segment (Gold layer)",
    SQL_TOP: "Top five categories by units sold (Gold layer)",
}


def _renamed(df: DataFrame, names: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in names.items()])


def silver_sql_frame(silver: DataFrame) -> DataFrame:
    """Silver under its SQL names, with ``fecha`` as ``dd-MM-yyyy`` text."""
    return _renamed(silver.withColumn(DATE, F.date_format(F.col(DATE), DATE_FORMAT)), SILVER_SQL_NAMES)


def ensure_database(spark: SparkSession, db: str, root: str) -> None:
    """Create the database if absent, with its folder under ``root``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{root}/{db}.db'")


def _table_location(spark: SparkSession, db: str, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.`{name}`").filter(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def _same_location(a: str | None, b: str) -> bool:
    if a is None:
        return False
    return _plain_path(a) == _plain_path(b)


def _plain_path(p: str) -> str:
    return p.replace("file://", "").replace("file:", "").rstrip("/")


def register_table(spark: SparkSession, db: str, name: str, df: DataFrame, location: str) -> None:
    """Register ``location`` as external table ``db.name`` (created if absent)."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    comment = TABLE_COMMENTS.get(name, name).replace("'", "")
    if spark.catalog.tableExists(name, db) and not _same_location(_table_location(spark, db, name), location):
        spark.sql(f"DROP TABLE `{db}`.`{name}`")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{db}`.`{name}` ({columns}) USING parquet "
        f"OPTIONS (compression 'snappy') COMMENT '{comment}' LOCATION '{location}'"
    )
    spark.sql(f"REFRESH TABLE `{db}`.`{name}`")


def publish_table(spark: SparkSession, df: DataFrame, db: str, name: str, root: str) -> str:
    location = f"{root}/{name}"
    write_layer(df, location)
    register_table(spark, db, name, df, location)
    return f"{db}.{name}"


def publish_silver_table(spark: SparkSession, silver: DataFrame, root: str, db: str = SQL_DATABASE) -> str:
    """Write and register ``ventas_silver``."""
    ensure_database(spark, db, root)
    return publish_table(spark, silver_sql_frame(silver), db, SQL_SILVER, root)


def publish_gold_tables(
    spark: SparkSession, gold: dict[str, DataFrame], root: str, db: str = SQL_DATABASE
) -> list[str]:
    """Write and register the three Gold KPI tables.

    ``gold`` maps ``category``, ``segment`` and ``top`` to the KPI DataFrames
    under their pipeline names.
    """
    ensure_database(spark, db, root)
    specs = [
        ("category", SQL_CATEGORY, CATEGORY_SQL_NAMES),
        ("segment", SQL_SEGMENT, SEGMENT_SQL_NAMES),
        ("top", SQL_TOP, TOP_SQL_NAMES),
    ]
    out = []
    for key, name, names in specs:
        if key in gold:
            out.append(publish_table(spark, _renamed(gold[key], names), db, name, root))
    return out


def table_row_counts(spark: SparkSession, tables: list[str]) -> DataFrame:
    """(table_name, row_count) for each qualified table, one job for all."""
    parts = [
        spark.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t.split(".")[-1]).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def list_tables(spark: SparkSession, db: str = SQL_DATABASE) -> DataFrame:
    """(database, table_name) for each persistent table of ``db``."""
    return (
        spark.sql(f"SHOW TABLES IN `{db}`")
        .filter(~F.col("isTemporary"))
        .select(F.lit(db).alias("database"), F.lower(F.col("tableName")).alias("table_name"))
    )
