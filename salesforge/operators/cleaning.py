"""Bronze to Silver cleaning steps.

The steps run in a fixed order and the order changes results:

1. drop rows NULL in every column;
2. fill missing numbers (NULL or NaN) with the column mean of the remaining
   rows, duplicates and out-of-range values included; integer means are
   truncated toward zero;
3. fill missing date, category and segment text with the sentinel ``Desconocido``;
4. keep one copy of rows equal in every column;
5. upper-case and space-trim category and segment;
6. parse ``dd-MM-yyyy`` dates, invalid text becoming NULL;
7. clamp price, discount and units to their valid ranges.

Rows that only become equal in steps 5-7 are all kept.  Every step skips
columns that the input does not have.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesforge.functions.expressions import clamp, is_missing, normalize_text, strict_date
from salesforge.schema import (
    DATE,
    DATE_FORMAT,
    FILLED_COLUMNS,
    NUMERIC_COLUMNS,
    RANGE_RULES,
    TEXT_COLUMNS,
    UNKNOWN,
)


def _present(df: DataFrame, cols) -> list[str]:
    return [c for c in cols if c in df.columns]


def all_null(cols) -> Column:
    """True when every one of ``cols`` is NULL (NaN counts as a value)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])


def drop_empty_rows(df: DataFrame, cols=None) -> DataFrame:
    """Step 1: drop rows in which every column is NULL."""
    cols = list(cols or df.columns)
    return df.filter(~all_null(cols))


def missing(df: DataFrame, c: str) -> Column:
    """NULL, or NaN in a floating point column."""
    return is_missing(c, df.schema[c].dataType)


def mean_columns(df: DataFrame, cols=NUMERIC_COLUMNS) -> list[Column]:
    """Aggregates: the mean of each column over its non-missing values."""
    return [F.avg(F.when(~missing(df, c), F.col(c))).alias(c) for c in _present(df, cols)]


def column_means(df: DataFrame, cols=NUMERIC_COLUMNS) -> DataFrame:
    """One row: the mean of each column over its non-missing values."""
    return df.agg(*mean_columns(df, cols))


def impute_mean(df: DataFrame, cols=NUMERIC_COLUMNS, means: Mapping | None = None) -> DataFrame:
    """Step 2: replace NULL and NaN by the column mean, or 0 when there is none.

    The means come from one aggregate over all columns, joined back as a
    one-row broadcast, so the step adds one scan and no shuffle of the data.
    Filling one column never changes another's mean, so a single aggregate is
    the same as filling the columns one after another.  A caller that knows the
    ``means`` by column saves that scan.
    """
    cols = _present(df, cols)
    if not cols:
        return df
    if means is None:
        found = column_means(df, cols).select(*[F.col(c).alias(f"__mean_{c}") for c in cols])
        joined = df.crossJoin(F.broadcast(found))
    else:
        joined = df.withColumns({f"__mean_{c}": F.lit(means[c]) for c in cols})
    out = []
    for c in df.columns:
        if c in cols:
            dtype = df.schema[c].dataType
            fill = F.coalesce(F.col(f"__mean_{c}"), F.lit(0.0))
            if isinstance(dtype, T.IntegralType):
                # Casting truncates toward zero: 2.9 -> 2, -2.9 -> -2.
                fill = fill.cast(dtype)
            out.append(F.when(missing(df, c), fill).otherwise(F.col(c)).cast(dtype).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def fill_unknown(df: DataFrame, cols=FILLED_COLUMNS, value: str = UNKNOWN) -> DataFrame:
    """Step 3: NULL text in ``cols`` becomes the sentinel.

    A missing date becomes text like any other, so rows that differ only in a
    NULL and a ``Desconocido`` date are repeats.  Columns of other types stay.
    """
    cols = _present(df, cols)
    return df.na.fill(value, subset=cols) if cols else df


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Step 4: keep one copy of rows equal in every column.

    NULL matches NULL and NaN matches NaN.  Planned as a hash aggregate with a
    map-side partial step, so heavily repeated rows collapse before the shuffle.
    """
    return df.distinct()


def normalize_text_columns(df: DataFrame, cols=TEXT_COLUMNS) -> DataFrame:
    """Step 5: full Unicode upper case, then strip outer spaces."""
    cols = _present(df, cols)
    return df.withColumns({c: normalize_text(c) for c in cols}) if cols else df


def parse_dates(df: DataFrame, c: str = DATE, fmt: str = DATE_FORMAT) -> DataFrame:
    """Step 6: text ``dd-MM-yyyy`` to a date; anything else becomes NULL.

    A column that already holds dates is left as it is.
    """
    if c not in df.columns or isinstance(df.schema[c].dataType, T.DateType):
        return df
    return df.withColumn(c, strict_date(F.col(c), fmt))


def clamp_ranges(df: DataFrame, rules=RANGE_RULES) -> DataFrame:
    """Step 7: clamp each ruled column to its bounds, keeping the row."""
    rules = [r for r in rules if r[0] in df.columns]
    if not rules:
        return df
    return df.withColumns({c: clamp(c, lo, hi).cast(df.schema[c].dataType) for c, lo, hi in rules})


def out_of_range(c: str, lower=None, upper=None) -> Column:
    """True when ``c`` lies strictly outside [lower, upper]."""
    conds = []
    if lower is not None:
        conds.append(F.col(c) < lower)
    if upper is not None:
        conds.append(F.col(c) > upper)
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def prepare_for_dedup(df: DataFrame, means: Mapping | None = None) -> DataFrame:
    """Steps 1-3: the rows as deduplication sees them.  ``means``: see ``impute_mean``."""
    return fill_unknown(impute_mean(drop_empty_rows(df), means=means))


def before_clamp(df: DataFrame) -> DataFrame:
    """Steps 1-4: the rows as the range checks see them."""
    return drop_duplicate_rows(prepare_for_dedup(df))


def finish_cleaning(df: DataFrame, rules=RANGE_RULES) -> DataFrame:
    """Steps 5-7, applied to deduplicated rows."""
    return clamp_ranges(parse_dates(normalize_text_columns(df)), rules)


def clean_sales(df: DataFrame, rules=RANGE_RULES) -> DataFrame:
    """All seven cleaning steps: Bronze rows in, Silver rows out."""
    return finish_cleaning(before_clamp(df), rules)
