"""CSV drop files stored as a table of lines.

The landing table holds one row per physical line per delivery:
``file_name``, ``line_no`` (1-based, line 1 is the header), ``line`` (without
its newline) and ``arrived_at``.  A delivery is all lines sharing one
(file_name, arrived_at); a file may be delivered more than once.

Parsing is per line and JVM-side (``from_csv``): fields are comma-separated,
a double-quoted field may hold commas, a doubled quote stands for one quote,
empty fields are NULL, missing trailing fields are NULL and fields past the
seventh are dropped.  A trailing carriage return is not data, blank lines
and the header yield no record, and a byte-order mark can only precede the
header.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesforge.functions.expressions import parse_number
from salesforge.schema import DOUBLE_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, UNITS

FILE = "file_name"
LINE_NO = "line_no"
LINE = "line"
ARRIVED = "arrived_at"

# Parser options: RFC 4180 quoting, empty field = NULL, partial results for
# short, long or badly typed rows instead of dropping the row.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "uneven_line",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Every field as text.  The parser also keeps a line whose fields are not seven.
UNEVEN = "uneven_line"
TEXT_DDL = ", ".join(f"{c} string" for c in [*RAW_COLUMNS, UNEVEN])

DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"


def line_text(c: str | Column = LINE) -> Column:
    """The line without a trailing carriage return."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"\r\z", "")


def is_data_line() -> Column:
    """Neither the header (line 1) nor blank."""
    return (F.col(LINE_NO) > 1) & (line_text() != "")


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, arrived_at, line_no); stored copies collapse."""
    return lines.dropDuplicates([FILE, ARRIVED, LINE_NO])


def pick_delivery(lines: DataFrame, which: str = "latest") -> DataFrame:
    """The lines of one delivery per file: the ``latest`` or the ``first``.

    The choice is an aggregate over (file_name, arrived_at) with a map-side
    partial step, semi-joined back to the lines; adaptive execution broadcasts
    the chosen deliveries when they are small and splits skewed files when not.
    """
    pick = {"latest": F.max, "first": F.min}[which]
    chosen = lines.groupBy(FILE).agg(pick(ARRIVED).alias(ARRIVED))
    return unique_lines(lines).join(chosen, [FILE, ARRIVED], "left_semi")


def parse_fields(text: Column) -> Column:
    """A line's seven fields as text, unquoted, and whether their number was another."""
    return F.from_csv(text, F.lit(TEXT_DDL), CSV_OPTIONS)


def typed_field(fields: str, name: str) -> Column:
    """One Bronze value of a column of parsed fields."""
    value, dtype = F.col(f"{fields}.{name}"), RAW_SCHEMA[name].dataType
    return value if isinstance(dtype, T.StringType) else parse_number(value, dtype)


def parse_records(lines: DataFrame, keep: tuple[str, ...] = (FILE, LINE_NO)) -> DataFrame:
    """One typed record per data line, with the ``keep`` columns in front.

    Numbers that are not numbers of their type become NULL; ``NaN`` is NaN.
    Text is kept exactly, spaces and case included.
    """
    rec = "__rec"
    return (
        lines.filter(is_data_line())
        .select(*keep, parse_fields(line_text()).alias(rec))
        .select(*keep, *[typed_field(rec, c).alias(c) for c in RAW_COLUMNS])
    )


def bronze_records(lines: DataFrame, which: str = "latest", keep=(FILE, LINE_NO)) -> DataFrame:
    """Records of one delivery per file, with their file and line number."""
    return parse_records(pick_delivery(lines, which), keep)


def bronze_rows(lines: DataFrame, which: str = "latest") -> DataFrame:
    """The Bronze layer built from drop files: the seven raw columns only."""
    return bronze_records(lines, which, keep=()).select(*RAW_COLUMNS)


def checked_lines(lines: DataFrame) -> DataFrame:
    """The data lines of each file's first delivery, parsed once, with a ``reason``.

    ``reason`` is ``field_count`` or ``bad_number`` for a malformed line, else NULL.
    Fields are counted by the parser itself.
    """
    fields = "__fields"

    def bad_number(name: str) -> Column:
        v = F.col(f"{fields}.{name}")
        ok = v.rlike(INTEGER_PATTERN) if name == UNITS else v.rlike(DECIMAL_PATTERN) | (v == "NaN")
        return v.isNotNull() & ~ok

    numbers = functools.reduce(operator.or_, [bad_number(c) for c in (*DOUBLE_COLUMNS, UNITS)])
    reason = F.when(F.col(f"{fields}.{UNEVEN}").isNotNull(), "field_count").when(numbers, "bad_number")
    first = pick_delivery(lines, "first").filter(is_data_line())
    parsed = first.select(FILE, LINE_NO, LINE, ARRIVED, parse_fields(line_text()).alias(fields))
    return parsed.select(FILE, LINE_NO, LINE, ARRIVED, reason.alias("reason"))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines: file_name, line_no, line (as stored), reason."""
    return checked_lines(lines).filter(F.col("reason").isNotNull()).drop(ARRIVED)


def well_formed_lines(lines: DataFrame) -> DataFrame:
    """Data lines of each file's first delivery that pass validation."""
    return checked_lines(lines).filter(F.col("reason").isNull()).drop("reason")


def business_day(c: str | Column = FILE) -> Column:
    """The business day named in a drop file name ``ventas_<yyyymmdd>_...``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(F.regexp_extract(c, r"_([0-9]{8})_", 1), "yyyyMMdd")
