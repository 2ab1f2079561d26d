"""What deliveries of the same drop file change, in records and in revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesforge.functions.expressions import strict_date, utc_date
from salesforge.schema import DATE, PRICE, RAW_COLUMNS, UNITS
from salesforge.sources.drops import ARRIVED, FILE, parse_records, unique_lines

PREVIOUS = "previous_arrived_at"


def _deliveries(lines: DataFrame) -> DataFrame:
    """Each delivery with the ones just before and after it."""
    in_order = Window.partitionBy(FILE).orderBy(ARRIVED)
    return lines.select(FILE, ARRIVED).distinct().select(FILE, ARRIVED, F.lag(ARRIVED).over(in_order).alias(PREVIOUS), F.lead(ARRIVED).over(in_order).alias("next"))


def record_changes(lines: DataFrame) -> DataFrame:
    """Copies of each record in a redelivery (``after``) and in the delivery before it (``before``).

    Records are equal if all columns are, NULL and NaN included.  Each delivery is
    counted once for itself and once for its successor, so nothing is compared in pairs.
    """
    redelivered = _deliveries(lines).filter(F.col(PREVIOUS).isNotNull() | F.col("next").isNotNull())
    records = parse_records(unique_lines(lines), keep=(FILE, ARRIVED)).join(redelivered, [FILE, ARRIVED])
    own = F.when(F.col(PREVIOUS).isNotNull(), F.struct(F.col(ARRIVED).alias(ARRIVED), F.lit(0).alias("before"), F.lit(1).alias("after")))
    successor = F.when(F.col("next").isNotNull(), F.struct(F.col("next").alias(ARRIVED), F.lit(1).alias("before"), F.lit(0).alias("after")))
    counted = records.select(FILE, *RAW_COLUMNS, F.explode(F.array_compact(F.array(own, successor))).alias("c")).select(FILE, "c.*", *RAW_COLUMNS)
    return counted.groupBy(FILE, ARRIVED, *RAW_COLUMNS).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))


def redelivery_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Per redelivery, how many records were added, removed and left unchanged.

    ``changes`` is a result of ``record_changes``.  Deliveries without records have
    a row of zeros.
    """
    same = F.least("before", "after")
    totals = changes.groupBy(FILE, ARRIVED).agg(
        F.sum("before").alias("records_before"), F.sum("after").alias("records_after"), F.sum(same).alias("unchanged"),
        F.sum(F.col("after") - same).alias("added"), F.sum(F.col("before") - same).alias("removed"),
    )
    pairs = _deliveries(lines).filter(F.col(PREVIOUS).isNotNull()).select(FILE, ARRIVED, PREVIOUS)
    figures = [F.coalesce(c, F.lit(0)).alias(c) for c in totals.columns[2:]]
    return pairs.join(totals, [FILE, ARRIVED], "left").select(FILE, ARRIVED, PREVIOUS, *figures)


def revenue_restatements(lines: DataFrame) -> DataFrame:
    """Each sales month's records and revenue as known at the end of every arrival month.

    Known is the latest delivery of each file so far.  Months are those of UTC in which
    anything arrived; records without a date are left out.  A missing or negative
    price or number of units adds no revenue.

    Each delivery is added up once per sales month, and then counts for all arrival
    months until its successor's.
    """
    arrived = F.trunc(utc_date(ARRIVED), "month")
    spans = _deliveries(lines).select(FILE, ARRIVED, arrived.alias("since"), F.trunc(utc_date("next"), "month").alias("until"))
    factor = lambda c: F.when((F.col(c) > 0) & ~F.isnan(F.col(c).cast("double")), F.col(c)).otherwise(0)
    sold = parse_records(unique_lines(lines), keep=(FILE, ARRIVED)).withColumn("sales_month", F.trunc(strict_date(DATE), "month"))
    per_delivery = sold.filter("sales_month is not null").groupBy(FILE, ARRIVED, "sales_month").agg(
        F.count(F.lit(1)).alias("records"), F.sum(factor(PRICE) * factor(UNITS)).alias("revenue")
    )
    # One row, as long as the calendar of arrivals.
    months = lines.agg(F.collect_set(arrived).alias("months"))
    counts_in = F.filter("months", lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    known = per_delivery.join(spans, [FILE, ARRIVED]).groupBy("since", "until", "sales_month").agg(F.sum("records").alias("records"), F.sum("revenue").alias("revenue"))
    return (
        known.crossJoin(F.broadcast(months))
        .select(F.explode(counts_in).alias("known_month"), "sales_month", "records", "revenue")
        .groupBy("known_month", "sales_month").agg(F.sum("records").alias("records"), F.sum("revenue").alias("revenue"))
    )
