"""Hourly arrival counts of drop-file deliveries, as a stream.

A delivery is all lines with one (file_name, arrived_at).  Each micro-batch writes
its distinct lines, without their text, to a folder of its own.  Windows are counted
over all batches, so deliveries may land in any order and spread over batches, and
no delivery is held in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.sources import drops
from salesforge.streaming.drops import BATCH, lines_stream

WINDOW_START = "window_start"


def run_arrival_windows(
    spark: SparkSession,
    source_dir: str,
    root: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> str:
    """Run the stream over the landed files; returns the output folder."""
    out = f"{root}/arrivals"

    def sink(batch: DataFrame, batch_id: int) -> None:
        seen = batch.select(drops.FILE, drops.ARRIVED, drops.LINE_NO, drops.is_data_line().alias("data_line")).distinct()
        seen.write.mode("overwrite").parquet(f"{out}/{BATCH}={batch_id}")

    query = (
        lines_stream(spark, source_dir, file_glob, max_files_per_trigger)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/_checkpoint_arrivals")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out


def arrival_windows(spark: SparkSession, out: str, window: str = "1 hour") -> DataFrame:
    """(window_start, deliveries, data_lines) over all batches."""
    seen = spark.read.parquet(out).select(drops.FILE, drops.ARRIVED, drops.LINE_NO, "data_line").distinct()
    deliveries = seen.groupBy(drops.FILE, drops.ARRIVED).agg(F.count_if("data_line").alias("data_lines"))
    return deliveries.groupBy(F.window(drops.ARRIVED, window).start.alias(WINDOW_START)).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("data_lines").cast("bigint").alias("data_lines")
    )
