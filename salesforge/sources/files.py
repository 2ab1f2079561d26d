"""Layer storage: raw CSV in, Snappy Parquet layers, CSV KPI reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from pyspark.sql.utils import AnalysisException

from salesforge.functions.expressions import parse_number
from salesforge.schema import RAW_SCHEMA
from salesforge.sources.quoted_csv import read_fields


class MissingLayerError(FileNotFoundError):
    """An input layer or folder that a job needs does not exist."""

    def __init__(self, layer: str, path: str):
        super().__init__(f"{layer} layer not found at {path}")
        self.layer = layer
        self.path = path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop URI)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def require_path(spark: SparkSession, path: str, layer: str) -> None:
    if not path_exists(spark, path):
        raise MissingLayerError(layer, path)


def read_raw_csv(spark: SparkSession, path: str, schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Read a plain CSV export with a header and RFC 4180 quoting.

    Text is kept exactly, an empty field is NULL, and a numeric field that is not a
    number of its type is NULL.  Large files are read by many tasks, also if quoted
    fields hold line breaks.
    """
    require_path(spark, path, "raw CSV")
    text = read_fields(spark, path, schema.names)
    typed = lambda f: F.col(f.name) if isinstance(f.dataType, StringType) else parse_number(F.col(f.name), f.dataType)
    return text.select(*[F.when(F.col(f.name) != "", typed(f)).alias(f.name) for f in schema.fields])


def write_layer(df: DataFrame, path: str) -> None:
    """Replace a layer with Snappy Parquet."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def read_layer(spark: SparkSession, path: str, layer: str = "input") -> DataFrame:
    """Scan a Parquet layer; a missing layer is an error naming it."""
    require_path(spark, path, layer)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise MissingLayerError(layer, path) from exc


# CSV options for KPI reports: RFC 4180 quoting, text kept exactly, line breaks
# included, and ``\N`` for NULL.  Text that begins with a backslash gets one more,
# so that no text reads as NULL.
REPORT_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": "\\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _text_columns(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else f.name for f in df.schema.fields])


def write_report_csv(df: DataFrame, path: str) -> None:
    """Replace a KPI table with a CSV that has a header."""
    marked = _text_columns(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    marked.write.mode("overwrite").options(**REPORT_CSV_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a KPI CSV.  Without ``schema`` every column is text."""
    reader = spark.read.options(**REPORT_CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return _text_columns(reader.csv(path), lambda c: F.when(c.startswith("\\"), F.substr(c, F.lit(2))).otherwise(c))
