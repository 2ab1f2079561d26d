"""Records of large CSV files whose quoted fields may hold line breaks.

Whether a line break ends a record depends on all quotes before it, so Spark reads
a file with such fields in one task.  Here files are read as lines by many tasks:

1. Each task counts quotes from the start of its byte range and notes for each line
   where its record began, both if the range starts outside quotes and if inside.
2. The quotes of all ranges, added up in file order, tell which of the two it was.
3. Most lines are a record of their own.  Only the lines of longer records are
   sent to be joined.

This needs quotes to be used only around fields, with inner ones doubled.  A file
that breaks this rule is found by the first line that does, and read in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesforge.session import stored

CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# A line that leaves a quoted field open: whole fields, then a quote that is not closed.
_OPENS_FIELD = r'^(?:(?:"(?:[^"]++|"")*+"|[^",]*+),)*+"(?:[^"]++|"")*+$'


def read_fields(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """The records of a CSV file or folder as text columns; the first record of each file is its header.

    Lines end with ``\\n``, or with ``\\r\\n`` if the file's first line does; line breaks
    inside fields then become ``\\n``.  Blank lines are skipped, missing fields are
    NULL and further ones are dropped.
    """
    lines = stored(_marked_lines(spark, path), "csv-lines")
    ranges = _ranges(lines)
    # One row per byte range, so the lines stay where they are.
    placed = lines.join(F.broadcast(ranges.select("file", "block", "quoted", "open_record", "header", "crlf", "regular")), ["file", "block"])
    began = F.when(F.col("quoted") == 0, F.col("began_outside")).otherwise(F.col("began_inside"))
    records = placed.filter("regular").withColumn("record", F.coalesce(began, "open_record")).filter("record <> header")
    alone = (F.col("record") == F.col("line")) & (F.col("odd") == 0)
    joined = records.filter(~alone).groupBy("file", "record", "crlf").agg(F.sort_array(F.collect_list(F.struct("block", "line", "value"))).alias("parts"))
    text = records.filter(alone).select("value", "crlf").unionByName(joined.select(F.array_join("parts.value", "\n").alias("value"), "crlf"))
    plain = F.rtrim(F.replace(F.concat("value", F.lit("\n")), F.lit("\r\n"), F.lit("\n")), F.lit("\n"))
    text = text.select(F.when(F.col("crlf"), plain).otherwise(F.col("value")).alias("value")).filter("value <> ''")

    schema = StructType([StructField(name, StringType()) for name in names])
    fields = text.select(F.from_csv("value", F.lit(schema.toDDL()), CSV_OPTIONS).alias("fields")).select("fields.*")
    irregular = [unquote(r.file) for r in ranges.filter("not regular").select("file").distinct().collect()]
    if not irregular:
        return fields
    return fields.unionByName(spark.read.options(header="true", **CSV_OPTIONS).schema(schema).csv(irregular))


def _marked_lines(spark: SparkSession, path: str) -> DataFrame:
    """Each line with its byte range (``file``, ``block``), whether its quotes are ``odd``, and where its record began."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"), "value"
    )

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, inside, began = None, 0, [-1, -1]
        for batch in filter(len, batches):
            odd = pc.count_substring(batch["value"], '"').to_numpy() % 2
            line = batch["line"].to_numpy()
            files, blocks = batch["file"].dictionary_encode().indices.to_numpy(), batch["block"].to_numpy()
            starts = np.flatnonzero(np.diff(files, prepend=-1).astype(bool) | np.diff(blocks, prepend=-1).astype(bool))
            marks = np.empty((2, len(batch)), np.int64)
            for a, b in zip(starts, [*starts[1:], len(batch)]):
                if place != (place := (batch["file"][a].as_py(), blocks[a])):
                    inside, began = 0, [-1, -1]
                # Quotes before each line, from the start of the range.
                before = (inside + np.cumsum(odd[a:b]) - odd[a:b]) % 2
                for state in (0, 1):
                    marks[state, a:b] = np.maximum.accumulate(np.where(before == state, line[a:b], began[state]))
                inside, began = (inside + odd[a:b].sum()) % 2, marks[:, b - 1].tolist()
            lists = [pc.if_else(pc.less(pa.array(m), 0), None, pa.array(m)) for m in marks]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(odd, pa.int32()), *lists], [*batch.schema.names, "odd", "began_outside", "began_inside"])

    return lines.mapInArrow(mark, "file string, block long, line long, value string, odd int, began_outside long, began_inside long")


def _ranges(lines: DataFrame) -> DataFrame:
    """One row per byte range: whether it starts inside quotes, the record open there, its file's header record, and if the file is ``regular``."""
    filled = F.when((F.col("block") == 0) & ~F.col("value").isin("", "\r"), F.col("line"))
    # An odd line opens a field, or closes one, depending on the range's start.
    opens = F.col("value").rlike(_OPENS_FIELD)
    wrong = lambda began: F.max((F.col("odd") == 1) & (F.col(began) == F.col("line")) & ~opens)
    ranges = lines.groupBy("file", "block").agg(
        F.sum("odd").alias("odd"), F.min(filled).alias("first_line"), F.min_by(F.col("value").endswith("\r"), "line").alias("crlf"), F.max("began_outside").alias("last_outside"), F.max("began_inside").alias("last_inside"),
        wrong("began_outside").alias("wrong_outside"), wrong("began_inside").alias("wrong_inside"),
    )
    in_order = Window.partitionBy("file").orderBy("block")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("quoted", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2)
    choose = lambda name: F.when(F.col("quoted") == 0, F.col(f"{name}_outside")).otherwise(F.col(f"{name}_inside"))
    whole_file = Window.partitionBy("file")
    broken = F.max(F.coalesce(choose("wrong"), F.lit(False))).over(whole_file)
    return ranges.withColumn("last_record", choose("last")).select(
        "file", "block", "quoted", F.last("last_record", ignorenulls=True).over(before).alias("open_record"),
        F.coalesce(F.min("first_line").over(whole_file), F.lit(-1)).alias("header"), F.min_by("crlf", "block").over(whole_file).alias("crlf"),
        (~broken & (F.sum("odd").over(whole_file) % 2 == 0)).alias("regular"),
    )
