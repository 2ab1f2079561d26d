"""Intermediate tables in the shared folder that the session names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from salesforge.session import new_run_dir


#: Bytes of rows that Spark hands to Python at a time: texts can be long, and
#: several tasks share an executor's memory.
BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A source table, with the session's batches for Python sized for texts."""
    size_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def size_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of bounded size instead of a fixed number of rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    This cuts lineage, survives lost executors, and lets Spark plan later joins
    with the table's true size.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` with a unique number for each row in ``key``, stored so that it stays the same."""
    return stored(df.withColumn(key, F.monotonically_increasing_id()), "keyed_rows")
