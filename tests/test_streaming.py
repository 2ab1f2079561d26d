"""Streams equal their batch counterparts, also across an interrupted run."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salesforge.functions.expressions import normalize_text, strict_date, utc_midnight
from salesforge.plans import reports
from salesforge.schema import CATEGORY, DATE, UNITS
from salesforge.sources import drops
from salesforge.streaming import arrivals
from salesforge.streaming import drops as stream
from tests.compare import diff_rows


class Interrupted(Exception):
    pass


def split_source(spark, data_dir, target, parts=4):
    """Land the lines as several files that split deliveries, in no order of arrival."""
    lines = spark.read.parquet(os.path.join(data_dir, "txn_csv_lines.parquet"))
    stored_again = lines.filter("line_no % 50 = 2")
    part = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(parts))
    copy = F.pmod(part + 1, F.lit(parts))  # a stored copy lands with another file
    landed = lines.withColumn("part", part).unionByName(stored_again.withColumn("part", copy))
    for i in range(parts):
        landed.filter(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(target)
    return target


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory, small_dir):
    return split_source(spark, small_dir, str(tmp_path_factory.mktemp("landing") / "lines"))


@pytest.mark.parametrize("which", ["first", "latest"])
def test_deliveries_survive_splits_and_interruption(spark, source, scratch_dir, which):
    log = stream.DeliveryLog(scratch_dir, which)

    def stop_after_second(batch_id):
        if batch_id == 1:
            raise Interrupted()

    with pytest.raises(Exception):
        stream.run_deliveries(spark, source, log, max_files_per_trigger=1, after_batch=stop_after_second)
    stream.run_deliveries(spark, source, log, max_files_per_trigger=1)
    want = rows(drops.bronze_records(spark.read.parquet(source), which))
    assert not diff_rows(rows(stream.bronze_records(spark, log)), want)
    # Every delivery once more, as a run without the old checkpoint would see them.
    log.append(spark.read.parquet(source), 99)
    assert not diff_rows(rows(stream.bronze_records(spark, log)), want)


def test_daily_units_and_late_records(spark, source, scratch_dir):
    log = stream.run_deliveries(spark, source, stream.DeliveryLog(scratch_dir), max_files_per_trigger=2)
    lines = spark.read.parquet(source)
    first = lines.groupBy("file_name").agg(F.min("arrived_at").alias("first_arrival"))
    recs = (
        drops.bronze_records(lines, "first")
        .join(first, "file_name")
        .withColumn("event_date", strict_date(F.col(DATE)))
        .filter(F.col("event_date").isNotNull())
    )
    late = F.col("first_arrival") >= utc_midnight(F.col("event_date"), 4)
    want_daily = recs.filter(~late).groupBy("event_date", normalize_text(CATEGORY).alias(CATEGORY)).agg(
        F.count(F.lit(1)), F.sum(UNITS).cast("bigint")
    )
    assert not diff_rows(rows(stream.daily_category_units(spark, log)), rows(want_daily))
    want_late = recs.filter(late).select("file_name", "line_no", "event_date", "first_arrival")
    assert not diff_rows(rows(stream.late_records(spark, log)), rows(want_late))


def test_redelivery_without_records_empties_a_file(spark, scratch_dir):
    # Made-up lines: the second delivery of the file has only a header.
    day = [dt.datetime(2023, 1, d) for d in (2, 3)]
    schema = "file_name string, line_no int, line string, arrived_at timestamp"
    log = stream.DeliveryLog(scratch_dir, "latest")
    log.append(spark.createDataFrame([("f", 1, "Date", day[0]), ("f", 2, "01-01-2023,A,1,1,S,1,1", day[0])], schema), 0)
    assert stream.bronze_records(spark, log).count() == 1
    log.append(spark.createDataFrame([("f", 1, "Date", day[1])], schema), 1)
    assert stream.bronze_records(spark, log).count() == 0


def test_arrival_windows_match_batch(spark, source, scratch_dir):
    out = arrivals.run_arrival_windows(spark, source, scratch_dir, max_files_per_trigger=1)
    lines = drops.unique_lines(spark.read.parquet(source))
    per_delivery = lines.groupBy(F.window("arrived_at", "1 hour").start.alias("w"), "file_name", "arrived_at").agg(
        F.count_if(drops.is_data_line()).alias("n")
    )
    want = per_delivery.groupBy("w").agg(F.count(F.lit(1)), F.sum("n").cast("bigint"))
    assert not diff_rows(rows(arrivals.arrival_windows(spark, out)), rows(want))


@pytest.fixture(scope="module")
def folder_tables(spark, tmp_path_factory):
    """A made-up table of lines, stored as a folder of files: 3 deliveries with 19 records each."""
    root = str(tmp_path_factory.mktemp("tables"))
    lines = [(f"f{i % 3}", i // 3 + 1, f"0{i % 9 + 1}-01-2023,A,1,1,S,1,1", dt.datetime(2023, 1, 7, 10, i % 3)) for i in range(60)]
    spark.createDataFrame(lines, stream.LINES_SCHEMA).repartition(4).write.parquet(f"{root}/txn_csv_lines.parquet")
    return root


def test_files_of_a_folder_are_ingested(spark, folder_tables):
    assert reports.ingest_drops_stream(spark, folder_tables).count() == 57


def test_files_of_a_folder_are_counted_by_arrival(spark, folder_tables):
    assert [tuple(r)[1:] for r in reports.stream_arrival_windows(spark, folder_tables).collect()] == [(3, 57)]


def test_records_of_a_folder_are_summed_by_day(spark, folder_tables):
    days = reports.stream_daily_category_units(spark, folder_tables).collect()
    assert {r.event_date.day for r in days} == {4, 5, 6, 7, 8, 9} and all(r.records == r.units > 0 for r in days)


def test_late_records_of_a_folder_are_set_aside(spark, folder_tables):
    assert {r.event_date.day for r in reports.stream_late_records(spark, folder_tables).collect()} == {1, 2, 3}


def test_deliveries_of_a_folder_are_merged(spark, folder_tables):
    assert reports.upsert_bronze_by_file(spark, folder_tables).count() == 57
