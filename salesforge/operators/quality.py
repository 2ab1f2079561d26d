"""Data quality reports: profiles, missing values, ranges, duplicates, dates,
text variants and drop-file health.

Each report is one aggregate (with a map-side partial step) over the data,
reshaped into rows with ``inline`` over a literal array, so it costs one scan
however many columns it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.functions.expressions import is_missing, normalize_text, strict_date, utc_date
from salesforge.operators import cleaning
from salesforge.schema import DATE, RANGE_RULES, RAW_COLUMNS, TEXT_COLUMNS
from salesforge.sources import drops


def _rows(*structs: Column) -> Column:
    return F.inline(F.array(*structs))


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, data_type, row_count, column_count."""
    fields = df.schema.fields
    n_cols = len(fields)
    return df.agg(F.count(F.lit(1)).alias("__rows")).select(
        _rows(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col("__rows").alias("row_count"),
                    F.lit(n_cols).alias("column_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )


def null_counts(df: DataFrame, cols=None) -> DataFrame:
    """(column_name, null_count) for every column; NaN counts as missing in doubles.

    The cleaning step measures this after dropping empty rows; pass such rows.
    """
    cols = list(cols or df.columns)
    agg = df.agg(*[F.count_if(cleaning.missing(df, c)).alias(f"__n{i}") for i, c in enumerate(cols)])
    return agg.select(
        _rows(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
                for i, c in enumerate(cols)
            ]
        )
    )


def range_violations(df: DataFrame, rules=RANGE_RULES) -> DataFrame:
    """(column_name, violations): values strictly outside each rule's bounds."""
    rules = [r for r in rules if r[0] in df.columns]
    agg = df.agg(
        *[F.count_if(cleaning.out_of_range(c, lo, hi)).alias(f"__v{i}") for i, (c, lo, hi) in enumerate(rules)]
    )
    return agg.select(
        _rows(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"__v{i}").alias("violations"))
                for i, (c, _, _) in enumerate(rules)
            ]
        )
    )


def audit_row(rows_in: Column, empty_rows: Column, rows_out: Column, column_count: int) -> list[Column]:
    """The cleaning audit columns from the three stage counts."""
    dup = rows_in - empty_rows - rows_out
    return [
        rows_in.cast("bigint").alias("rows_in"),
        empty_rows.cast("bigint").alias("empty_rows"),
        dup.cast("bigint").alias("duplicate_rows"),
        rows_out.cast("bigint").alias("rows_out"),
        (rows_in - rows_out).cast("bigint").alias("rows_removed"),
        F.lit(column_count).cast("int").alias("column_count"),
        F.round(F.try_divide(rows_out.cast("decimal(20,0)") * 100, rows_in.cast("decimal(20,0)")), 2)
        .cast("double")
        .alias("pct_retained"),
    ]


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: rows in, empty rows, duplicates removed, rows out, removed, %
    retained.  Law: rows_in = empty_rows + duplicate_rows + rows_out.

    Two aggregates (raw counts, and rows after deduplication) joined as one-row
    broadcasts.  Steps 5-7 never drop rows, so the deduplicated count is the
    Silver count.
    """
    cols = list(raw.columns)
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(cleaning.all_null(cols)).alias("empty_rows")
    )
    out = cleaning.before_clamp(raw).agg(F.count(F.lit(1)).alias("rows_out"))
    return counts.crossJoin(F.broadcast(out)).select(
        *audit_row(F.col("rows_in"), F.col("empty_rows"), F.col("rows_out"), len(cols))
    )


def ordered_by_all(df: DataFrame, cols=None) -> list[Column]:
    """Ascending on every column, NULLs first (strings by code point)."""
    return [F.col(c).asc_nulls_first() for c in (cols or df.columns)]


def preview_rows(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """The first ``n`` rows in a fixed order (all columns ascending by default)."""
    return df.orderBy(*ordered_by_all(df, order_by)).limit(n)


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Rows occurring more than once, with ``copies``; NULL and NaN match themselves."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def invalid_date_values(df: DataFrame, c: str = DATE) -> DataFrame:
    """Distinct non-NULL date texts that do not parse as ``dd-MM-yyyy``, with ``rows``."""
    return (
        df.filter(F.col(c).isNotNull() & strict_date(F.col(c)).isNull())
        .groupBy(c)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def text_variant_groups(df: DataFrame, cols=TEXT_COLUMNS) -> DataFrame:
    """Normalised text values reached by at least two distinct raw spellings.

    Two aggregates: raw texts first (rows per spelling), then their
    normalised forms, so hot values are combined map-side.
    """
    cols = [c for c in cols if c in df.columns]
    raw = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in cols]))
    ).filter(F.col("raw").isNotNull())
    per_text = raw.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_text.groupBy(F.col("column_name"), normalize_text("raw").alias("normalized_value"))
        .agg(F.count(F.lit(1)).alias("raw_variants"), F.sum("rows").cast("bigint").alias("rows"))
        .filter(F.col("raw_variants") >= 2)
    )


def null_counts_by_file(lines: DataFrame) -> DataFrame:
    """(file_name, column_name, records, null_count) for each file's first delivery.

    One aggregate per file over its lines (header and blank lines included, so
    files without records still appear with zero counts), then seven rows each.
    """
    first = drops.pick_delivery(lines, "first").withColumn("__rec", drops.parse_fields(drops.line_text()))
    data = drops.is_data_line()
    agg = first.groupBy(drops.FILE).agg(
        F.count_if(data).alias("__records"),
        *[
            F.count_if(data & is_missing(drops.typed_field("__rec", c), drops.RAW_SCHEMA[c].dataType)).alias(f"__n{i}")
            for i, c in enumerate(RAW_COLUMNS)
        ],
    )
    return agg.select(
        drops.FILE,
        _rows(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col("__records").alias("records"),
                    F.col(f"__n{i}").alias("null_count"),
                )
                for i, c in enumerate(RAW_COLUMNS)
            ]
        ),
    )


def file_delivery_audit(lines: DataFrame) -> DataFrame:
    """Per drop file: deliveries, first and last arrival, data lines of the first
    delivery and lateness in whole days from its business day to the UTC date of
    first arrival."""
    per_delivery = (
        drops.unique_lines(lines)
        .groupBy(drops.FILE, drops.ARRIVED)
        .agg(F.count_if(drops.is_data_line()).alias("data_lines"))
    )
    per_file = per_delivery.groupBy(drops.FILE).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(drops.ARRIVED).alias("first_arrival"),
        F.max(drops.ARRIVED).alias("last_arrival"),
        F.min_by("data_lines", drops.ARRIVED).cast("bigint").alias("data_lines"),
    )
    return per_file.select(
        drops.FILE,
        "deliveries",
        "first_arrival",
        "last_arrival",
        "data_lines",
        F.datediff(utc_date("first_arrival"), drops.business_day()).cast("int").alias("lateness_days"),
    )
