"""User visits over an event log that is read as a stream.

Each micro-batch writes its events to a folder of its own, so a repeated batch
replaces its own output.  Visits are made over all batches: a late event may join
two visits, or repeat an event of an earlier batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesforge.operators.events import EVENT_COLUMNS, user_sessions
from salesforge.streaming.drops import BATCH, landed_stream


def run_events(spark: SparkSession, source_dir: str, root: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> str:
    """Run the stream over the landed event files; returns the output folder."""
    out = f"{root}/events"
    source = landed_stream(spark, EVENT_COLUMNS, source_dir, file_glob, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{out}/{BATCH}={batch_id}")

    query = source.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/_checkpoint_events").trigger(availableNow=True).start()
    query.awaitTermination()
    return out


def sessions(spark: SparkSession, out: str, gap_minutes: int = 30) -> DataFrame:
    """Visits over all batches so far."""
    return user_sessions(spark.read.schema(EVENT_COLUMNS).parquet(out), gap_minutes)
