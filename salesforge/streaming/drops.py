"""Streaming ingestion of CSV drop files.

Drop-file lines land continuously (``file_name``, ``line_no``, ``line``,
``arrived_at``).  A delivery, all lines with one (file_name, arrived_at), may be
spread over landed files and micro-batches, may land out of order, and may hold
stored copies of its lines.  So no batch decides what a file's records are:

* ``records/batch_id=N`` holds the parsed records of batch N with their delivery;
* ``deliveries/batch_id=N`` holds its deliveries, also those without records.

Readers choose one delivery per file over all batches, the first or the latest, and
count a line once.  A batch leaves out lines of deliveries that an earlier batch has
already ruled out.  A replayed batch (after a crash or restart) overwrites its own
folders with the same content, and no batch reads or rewrites earlier records.

The lateness rule is deterministic: a record counts only if its file first
arrived before 00:00 UTC of its event date plus ``late_after_days`` days,
whatever the batch boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesforge.functions.expressions import normalize_text, strict_date, utc_midnight
from salesforge.schema import CATEGORY, DATE, RAW_COLUMNS, UNITS
from salesforge.sources import drops

LINES_SCHEMA = T.StructType(
    [
        T.StructField(drops.FILE, T.StringType()),
        T.StructField(drops.LINE_NO, T.IntegerType()),
        T.StructField(drops.LINE, T.StringType()),
        T.StructField(drops.ARRIVED, T.TimestampType()),
    ]
)

FIRST_ARRIVAL = "first_arrival"
EVENT_DATE = "event_date"
BATCH = "batch_id"
CHOSEN = "chosen_arrival"


def landed_stream(
    spark: SparkSession, schema: T.StructType | str, source_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files that land in ``source_dir``, as a stream.

    ``file_glob`` picks entries of ``source_dir`` by name.  An entry may be a file or a
    folder of files, as Spark writes a table.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Braces make any name a pattern: a stream takes a plain path for a folder.
    return reader.parquet(f"{source_dir}/{{{file_glob}}}" if file_glob else source_dir)


def lines_stream(
    spark: SparkSession, source_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed lines as a stream of Parquet files from ``source_dir``."""
    return landed_stream(spark, LINES_SCHEMA, source_dir, file_glob, max_files_per_trigger)


@dataclass(frozen=True)
class DeliveryLog:
    """Output folders of a stream of deliveries; ``which`` one of a file counts: ``first`` or ``latest``."""

    root: str
    which: str = "first"

    @property
    def records(self) -> str:
        return f"{self.root}/records"

    @property
    def deliveries(self) -> str:
        return f"{self.root}/deliveries"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def chosen(self, deliveries: DataFrame) -> DataFrame:
        """(file_name, chosen_arrival): the delivery that counts for each file."""
        pick = {"first": F.min, "latest": F.max}[self.which]
        return deliveries.groupBy(drops.FILE).agg(pick(drops.ARRIVED).alias(CHOSEN))

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of landed lines to folders of its own."""
        spark = batch.sparkSession
        batch.select(drops.FILE, drops.ARRIVED).distinct().write.mode("overwrite").parquet(f"{self.deliveries}/{BATCH}={batch_id}")
        known = self.chosen(spark.read.parquet(self.deliveries).filter(F.col(BATCH) <= batch_id))
        lines = batch.join(known, drops.FILE).filter(F.col(drops.ARRIVED) == F.col(CHOSEN))
        records = drops.parse_records(drops.unique_lines(lines), keep=(drops.FILE, drops.LINE_NO, drops.ARRIVED))
        records.write.mode("overwrite").parquet(f"{self.records}/{BATCH}={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Every record of the chosen deliveries once, with its file, line number and arrival."""
        chosen = self.chosen(spark.read.parquet(self.deliveries))
        records = spark.read.parquet(self.records).join(chosen, drops.FILE).filter(F.col(drops.ARRIVED) == F.col(CHOSEN))
        return records.dropDuplicates([drops.FILE, drops.LINE_NO]).select(drops.FILE, drops.LINE_NO, drops.ARRIVED, *RAW_COLUMNS)


def event_date() -> F.Column:
    return strict_date(F.col(DATE))


def is_late(late_after_days: int) -> F.Column:
    """The file landed at or after 00:00 UTC of event date + ``late_after_days``."""
    return F.col(FIRST_ARRIVAL) >= utc_midnight(F.col(EVENT_DATE), late_after_days)


def run_deliveries(
    spark: SparkSession,
    source_dir: str,
    log: DeliveryLog,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    after_batch=None,
) -> DeliveryLog:
    """Run the stream until every landed file is in the log.

    Running it again later resumes from the checkpoint and picks up only new
    files.  ``after_batch(batch_id)`` is called after each micro-batch has been
    written; if it raises, the query stops there as an interrupted run would.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    query = (
        lines_stream(spark, source_dir, file_glob, max_files_per_trigger)
        .writeStream.foreachBatch(step)
        .option("checkpointLocation", log.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log


def bronze_records(spark: SparkSession, log: DeliveryLog) -> DataFrame:
    """The records of each file's chosen delivery: file_name, line_no and the seven Bronze columns."""
    return log.read(spark).select(drops.FILE, drops.LINE_NO, *RAW_COLUMNS)


def _dated(spark: SparkSession, log: DeliveryLog) -> DataFrame:
    records = log.read(spark).withColumnRenamed(drops.ARRIVED, FIRST_ARRIVAL).withColumn(EVENT_DATE, event_date())
    return records.filter(F.col(EVENT_DATE).isNotNull())


def daily_category_units(spark: SparkSession, log: DeliveryLog, late_after_days: int = 4) -> DataFrame:
    """(event_date, Product_Category, records, units) of the records that landed in time."""
    on_time = _dated(spark, log).filter(~is_late(late_after_days))
    return on_time.groupBy(EVENT_DATE, normalize_text(CATEGORY).alias(CATEGORY)).agg(
        F.count(F.lit(1)).alias("records"), F.sum(UNITS).cast("bigint").alias("units")
    )


def late_records(spark: SparkSession, log: DeliveryLog, late_after_days: int = 4) -> DataFrame:
    """Records set aside as late: file_name, line_no, event_date, first_arrival."""
    return _dated(spark, log).filter(is_late(late_after_days)).select(drops.FILE, drops.LINE_NO, EVENT_DATE, FIRST_ARRIVAL)
