"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never crosses into Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesforge.schema import DATE_FORMAT, DATE_PATTERN


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Money is stored as double; sums and averages that are reported rounded are
# accumulated as decimals so that exact ties (80.825) round half up as written,
# whatever order the partitions are combined in.
MONEY = T.DecimalType(38, 10)


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round half up to ``places`` decimals, as a double (Spark's ``round`` is HALF_UP)."""
    return F.round(col(c), places).cast("double")


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum of a double money column."""
    return F.sum(col(c).cast(MONEY))


def money_avg(c: str | Column) -> Column:
    """Exact decimal average of a double column."""
    return F.avg(col(c).cast(MONEY))


def is_missing(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """NULL, or NaN for floating point columns."""
    c = col(c)
    if dtype is None or isinstance(dtype, (T.DoubleType, T.FloatType)):
        if dtype is None:
            return c.isNull()
        return c.isNull() | F.isnan(c)
    return c.isNull()


def clamp(c: str | Column, lower=None, upper=None) -> Column:
    """Limit a value to [lower, upper]; NULL stays NULL.

    Written as a conditional rather than ``greatest``/``least``, because
    ``greatest(NULL, 0)`` is 0 and a clamp must not invent values.
    """
    c = col(c)
    expr = None
    if lower is not None:
        expr = F.when(c < lower, F.lit(lower))
    if upper is not None:
        expr = F.when(c > upper, F.lit(upper)) if expr is None else expr.when(c > upper, F.lit(upper))
    return c if expr is None else expr.otherwise(c)


def normalize_text(c: str | Column) -> Column:
    """Full Unicode upper case (``ß`` becomes ``SS``), then strip outer U+0020.

    Spark's ``trim`` removes only the ASCII space, so tabs, no-break spaces and
    inner spaces survive, as the cleaning rules require.
    """
    return F.trim(F.upper(col(c)))


def strict_date(c: str | Column, fmt: str = DATE_FORMAT, pattern: str = DATE_PATTERN) -> Column:
    """Date of text that is exactly ``dd-MM-yyyy`` and names a real day, else NULL.

    The regular expression rejects near misses such as ``5-3-2023``, ``05-03-23``
    or surrounding spaces; the cast rejects impossible days such as ``31-02-2023``.
    Neither raises, whatever the ANSI setting.  Casting year, month and day takes
    about half the time of a date format, which other values of ``fmt`` need.
    """
    c = col(c)
    if fmt == DATE_FORMAT:
        iso = F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 4, 2), F.substring(c, 1, 2))
        return F.when(c.rlike(pattern), iso.try_cast("date"))
    return F.when(c.rlike(pattern), F.try_to_date(c, fmt))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson's r as an aggregate, NULL when undefined.

    ``corr`` divides by zero on a constant column under ANSI mode; this form
    gives NULL for fewer than two rows or a constant column.
    """
    x, y = col(x), col(y)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


def utc_midnight(d: str | Column, plus_days: int = 0) -> Column:
    """The instant of 00:00 UTC on date ``d`` plus ``plus_days`` days."""
    return F.timestamp_seconds((F.unix_date(col(d)) + plus_days).cast("long") * 86400)


DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def parse_number(text: Column, dtype: T.DataType) -> Column:
    """A field's text as a number: NULL unless it is a finite number of that type, or NaN for a double.

    Plain casts also accept type suffixes, hexadecimal floats and infinities.
    """
    if not isinstance(dtype, T.DoubleType):
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast(dtype))
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))
    return F.when(text == "NaN", F.lit(float("nan"))).when(F.abs(value) < float("inf"), value)
