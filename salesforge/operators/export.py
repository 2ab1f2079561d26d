"""Shaping Gold data for the dashboard export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesforge.operators.quality import ordered_by_all
from salesforge.schema import DATE


def dates_to_text(df: DataFrame, c: str = DATE) -> DataFrame:
    """Render a date column as ISO ``yyyy-MM-dd`` text; NULL stays NULL."""
    if c not in df.columns or not isinstance(df.schema[c].dataType, (T.DateType, T.TimestampType)):
        return df
    return df.withColumn(c, F.date_format(F.col(c), "yyyy-MM-dd"))


def detail_extract(detail: DataFrame, limit: int | None = 1000) -> DataFrame:
    """The fixed slice of the Gold detail that the dashboard carries.

    Sorted on every column ascending (NULLs first), the first ``limit`` rows
    kept (all when ``limit`` is None), then dates rendered as ISO text.  A
    top-k with a total order, so every run exports the same rows; planned as
    ``TakeOrderedAndProject`` with a per-partition top ``limit``.
    """
    ordered = detail.orderBy(*ordered_by_all(detail))
    if limit is not None:
        ordered = ordered.limit(limit)
    return dates_to_text(ordered)
