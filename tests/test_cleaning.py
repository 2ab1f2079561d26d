import datetime as dt
import math

from pyspark.sql import functions as F

from salesforge.functions.expressions import strict_date
from salesforge.operators import cleaning, kpis, quality, seasonality
from salesforge.plans import layers
from salesforge.schema import RAW_SCHEMA
from tests.fixtures import tiny

D = dt.date


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_tiny_silver_rows(spark):
    got = sorted(rows(cleaning.clean_sales(tiny(spark))), key=lambda r: (r[0] is not None, r[0] or D(1, 1, 1), r[1], r[2]))
    assert got == [
        (None, "FASHION", 25.0, 20.0, "OCCASIONAL", 400.0, 0),
        (None, "FASHION", 50.0, 18.0, "OCCASIONAL", 500.0, 7),
        (D(2023, 1, 5), "TOYS", 10.0, 5.0, "REGULAR", 100.0, 2),
        (D(2023, 1, 5), "TOYS", 10.0, 5.0, "REGULAR", 100.0, 2),
        (D(2023, 2, 10), "SPORTS", 20.0, 10.0, "PREMIUM", 200.0, 4),
        (D(2023, 2, 11), "SPORTS", 0.0, 100.0, "PREMIUM", 300.0, 6),
        (D(2023, 3, 15), "DESCONOCIDO", 40.0, 0.0, "DESCONOCIDO", 250.0, 3),
        (D(2024, 1, 20), "BOOKS", 20.0, 0.0, "REGULAR", 300.0, 9),
    ]


def test_tiny_quality_reports(spark):
    raw = tiny(spark)
    assert dict(rows(quality.null_counts(cleaning.drop_empty_rows(raw)))) == {c: 1 for c in raw.columns}
    assert rows(quality.range_violations(cleaning.before_clamp(raw))) == [
        ("Price", 1), ("Discount", 2), ("Units_Sold", 1)
    ]
    assert rows(quality.cleaning_audit(raw)) == [(10, 1, 1, 8, 2, 7, 80.0)]


def test_tiny_kpis(spark):
    silver = cleaning.clean_sales(tiny(spark))
    assert rows(kpis.total_sales(silver)) == [(770.0,)]
    assert rows(kpis.sales_by_category(silver)) == [
        ("FASHION", 350.0, 37.5, 7, 2), ("BOOKS", 180.0, 20.0, 9, 1), ("DESCONOCIDO", 120.0, 40.0, 3, 1),
        ("SPORTS", 80.0, 10.0, 10, 2), ("TOYS", 40.0, 10.0, 4, 2),
    ]
    assert rows(kpis.discount_by_segment(silver)) == [
        ("PREMIUM", 55.0, 10.0, 2), ("OCCASIONAL", 19.0, 37.5, 2), ("REGULAR", 3.33, 13.33, 3),
        ("DESCONOCIDO", 0.0, 40.0, 1),
    ]
    assert rows(kpis.top_categories_by_units(silver)) == [
        ("SPORTS", 10), ("BOOKS", 9), ("FASHION", 7), ("TOYS", 4), ("DESCONOCIDO", 3)
    ]
    assert rows(kpis.marketing_correlation(silver)) == [(0.3716,)]
    assert rows(kpis.correlation_strength(silver)) == [(0.3716, kpis.MODERATE_POSITIVE)]
    assert rows(kpis.dataset_summary(silver)) == [(8, 21.88, 19.75, 268.75, 33)]
    assert rows(kpis.average_ticket(silver)) == [(96.25,)]


def test_tiny_monthly_pooled(spark):
    silver = cleaning.clean_sales(tiny(spark))
    got = rows(seasonality.yearly_monthly_seasonality(silver))
    assert got == [(None, None, 2, 7), (2023, 1, 2, 4), (2023, 2, 2, 10), (2023, 3, 1, 3), (2024, 1, 1, 9)]


def test_empty_input(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    silver = cleaning.clean_sales(empty)
    assert silver.count() == 0
    assert rows(kpis.total_sales(silver)) == [(None,)]
    assert rows(kpis.sales_by_category(silver)) == []
    assert rows(kpis.marketing_correlation(silver)) == [(None,)]
    assert rows(kpis.correlation_strength(silver)) == [(None, kpis.NO_CORRELATION)]
    assert rows(quality.cleaning_audit(empty)) == [(0, 0, 0, 0, 0, 7, None)]
    assert rows(kpis.average_ticket(silver)) == [(None,)]
    total = rows(seasonality.sales_rollup_category_segment(silver))
    assert total == [("total", None, None, None, None, 0)]


def test_all_null_numeric_column_fills_zero(spark):
    df = spark.createDataFrame(
        [("01-01-2023", "A", None, 1.0, "S", 1.0, 1), ("02-01-2023", "B", None, 2.0, "S", 2.0, 2)], RAW_SCHEMA
    )
    assert [r.Price for r in cleaning.clean_sales(df).collect()] == [0.0, 0.0]


def test_nan_is_missing_and_filled(spark):
    df = spark.createDataFrame(
        [("01-01-2023", "A", float("nan"), float("nan"), "S", 1.0, 1), ("02-01-2023", "A", 4.0, 150.0, "S", 3.0, 2)],
        RAW_SCHEMA,
    )
    assert dict(rows(quality.null_counts(df)))["Price"] == 1
    out = sorted(rows(cleaning.clean_sales(df)))
    assert out[0][2] == 4.0 and out[0][3] == 100.0
    assert not any(isinstance(v, float) and math.isnan(v) for r in out for v in r)


def test_integer_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame(
        [("01-01-2023", "A", 1.0, 1.0, "S", 1.0, -2), ("02-01-2023", "A", 1.0, 1.0, "S", 1.0, -3),
         ("03-01-2023", "A", 1.0, 1.0, "S", 1.0, None)],
        RAW_SCHEMA,
    )
    filled = cleaning.impute_mean(df)
    assert sorted(r.Units_Sold for r in filled.collect()) == [-3, -2, -2]


def test_dates_strict(spark):
    texts = ["Desconocido", "31-02-2023", "2023-03-05", "5-3-2023", "05-03-23", " 12-04-2023", "12/04/2023",
             "", "12-04-2023", "29-02-2024", "12-04-2023\n"]
    df = spark.createDataFrame([(t,) for t in texts], "Date string")
    got = [r.Date for r in cleaning.parse_dates(df).collect()]
    assert got == [None] * 8 + [D(2023, 4, 12), D(2024, 2, 29), None]


def test_dates_name_real_days(spark):
    texts = [f"{d:02}-{m:02}-{y}" for y in (1900, 2000, 2023, 2024) for m in range(14) for d in range(33)]
    days = {f"{d:%d-%m-%Y}" for y in (1900, 2000, 2023, 2024) for d in (dt.date(y, 1, 1) + dt.timedelta(n) for n in range(366)) if d.year == y}
    found = spark.createDataFrame([(t,) for t in texts], "Date string").select("Date", strict_date("Date").alias("day")).collect()
    assert {r.Date for r in found if r.day} == days and all(f"{r.day:%d-%m-%Y}" == r.Date for r in found if r.day)


def test_known_means_save_a_scan(spark):
    df = spark.createDataFrame([(1.0, 3), (None, None), (2.0, 4)], "Price double, Units_Sold int")
    filled = cleaning.impute_mean(df, means=df.agg(*cleaning.mean_columns(df)).first().asDict())
    assert sorted(tuple(r) for r in filled.collect()) == sorted(tuple(r) for r in cleaning.impute_mean(df).collect()) == [(1.0, 3), (1.5, 3), (2.0, 4)]
    none = cleaning.impute_mean(df, means={"Price": None, "Units_Sold": None})
    assert (0.0, 0) in [tuple(r) for r in none.collect()]


def test_date_column_already_dates(spark):
    df = spark.createDataFrame([(D(2023, 1, 1),), (None,)], "Date date")
    assert rows(cleaning.parse_dates(df)) == [(D(2023, 1, 1),), (None,)]


def test_clamps_keep_nulls_and_bounds(spark):
    df = spark.createDataFrame([(None, None, None), (0.0, 0.0, 0), (-1.0, 100.0, -1), (5.0, 101.0, 3)],
                               "Price double, Discount double, Units_Sold int")
    assert rows(cleaning.clamp_ranges(df)) == [(None, None, None), (0.0, 0.0, 0), (0.0, 100.0, 0), (5.0, 100.0, 3)]
    assert rows(quality.range_violations(df)) == [("Price", 1), ("Discount", 1), ("Units_Sold", 1)]


def test_negative_spend_unchanged_and_text_rules(spark):
    df = spark.createDataFrame(
        [("01-01-2023", "   ", 1.0, 1.0, "straße\t", -7.0, 1), ("01-01-2023", " x", 1.0, 1.0, "a  b", 1.0, 1)],
        RAW_SCHEMA,
    )
    got = rows(cleaning.clean_sales(df).orderBy("Marketing_Spend"))
    assert got[0][1] == "" and got[0][4] == "STRASSE\t" and got[0][5] == -7.0
    assert got[1][1] == " X" and got[1][4] == "A  B"


def test_missing_column_skips_rule(spark):
    df = spark.createDataFrame([("x", -1.0)], "Product_Category string, Price double")
    assert rows(cleaning.clean_sales(df)) == [("X", 0.0)]


def test_correlation_labels_at_band_edges(spark):
    r = F.col("r")
    df = spark.createDataFrame([(0.5,), (0.3,), (0.0,), (None,), (-0.1,), (0.51,)], "r double")
    labels = [x[0] for x in df.select(kpis.strength_label(r)).collect()]
    assert labels == [kpis.MODERATE_POSITIVE, kpis.WEAK_POSITIVE, kpis.NO_CORRELATION, kpis.NO_CORRELATION,
                      kpis.NEGATIVE, kpis.STRONG_POSITIVE]


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 3), (1.0, 4)], "Marketing_Spend double, Units_Sold int")
    assert rows(kpis.correlation_strength(df)) == [(None, kpis.NO_CORRELATION)]


def test_rows_in_law_and_dedup_equality(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [(None, "a", nan, 1.0, None, 1.0, 1), (None, "a", nan, 1.0, None, 1.0, 1), ("x", "A", 1.0, 1.0, "s", 1.0, 1)],
        RAW_SCHEMA,
    )
    assert cleaning.drop_duplicate_rows(df).count() == 2
    audit = quality.cleaning_audit(df).collect()[0]
    assert audit.rows_in == audit.empty_rows + audit.duplicate_rows + audit.rows_out


def test_a_missing_date_equals_an_unknown_one(spark, scratch_dir):
    """Rows that differ only in a NULL and a ``Desconocido`` date are repeats."""
    rest = ("Toys", 10.0, 5.0, "Regular", 100.0, 2)
    raw = spark.createDataFrame([(None, *rest), ("Desconocido", *rest), ("05-01-2023", *rest)], RAW_SCHEMA)
    want = [(None, "TOYS", 10.0, 5.0, "REGULAR", 100.0, 2), (D(2023, 1, 5), "TOYS", 10.0, 5.0, "REGULAR", 100.0, 2)]
    by_date = lambda df: sorted(rows(df), key=lambda r: r[0] or D.min)
    assert by_date(cleaning.clean_sales(raw)) == want
    assert rows(quality.cleaning_audit(raw)) == [(3, 0, 1, 2, 1, 7, 66.67)]
    raw.write.parquet(f"{scratch_dir}/bronze")
    stored = layers.build_silver(spark, f"{scratch_dir}/bronze", f"{scratch_dir}/silver")
    assert by_date(stored.output) == want
    assert rows(stored.reports["null_counts"])[0] == ("Date", 1)
