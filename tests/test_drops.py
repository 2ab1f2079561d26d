import datetime as dt

from pyspark.sql import functions as F

from salesforge.operators import quality
from salesforge.sources import drops

T0 = dt.datetime(2023, 1, 2, 3, 0, 0)
T1 = dt.datetime(2023, 1, 9, 3, 0, 0)
HEADER = "Date,Product_Category,Price,Discount,Customer_Segment,Marketing_Spend,Units_Sold"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, arrived_at timestamp")


def made_up_lines(spark):
    # Made-up drop file lines covering the quoting and defect rules.
    f = "ventas_20230101_p000_000001.csv"
    body = [
        "﻿" + HEADER,
        '01-01-2023,"Candles, ""Scented""",10.5,5.0,Retail,100.0,2',
        "01-01-2023,Toys,N/A,abc,Retail,12,3",
        "",
        "02-01-2023,Toys,1.0,2.0,Retail,3.0,4\r",
        "\r",
        "short,x",
        "a,b,1,2,c,3,4,extra,more",
        'a," sp ",NaN,1,"",3,3.5',
        "TOTAL,,,,,,",
        "01-01-2023,Toys,1.0,2.0,Retail,3.0,4",
        "01-01-2023,Toys,1.0,2.0,Retail,3.0,4",
    ]
    rows = [(f, i + 1, text, T0) for i, text in enumerate(body)]
    rows.append((f, 2, body[1], T0))  # a stored copy of one line
    return lines_df(spark, rows)


def test_parse_records(spark):
    recs = drops.bronze_records(made_up_lines(spark), "first").orderBy("line_no").collect()
    got = [tuple(r) for r in recs]
    assert [r[1] for r in got] == [2, 3, 5, 7, 8, 9, 10, 11, 12]
    assert got[0][2:] == ("01-01-2023", 'Candles, "Scented"', 10.5, 5.0, "Retail", 100.0, 2)
    assert got[1][4:6] == (None, None) and got[1][7:] == (12.0, 3)
    assert got[2][2:] == ("02-01-2023", "Toys", 1.0, 2.0, "Retail", 3.0, 4)
    assert got[3][2:] == ("short", "x", None, None, None, None, None)
    assert got[4][2:] == ("a", "b", 1.0, 2.0, "c", 3.0, 4)
    assert got[5][3] == " sp " and got[5][4] != got[5][4] and got[5][6] is None and got[5][8] is None
    assert got[6][2:] == ("TOTAL", None, None, None, None, None, None)
    assert got[7] == got[8][:1] + (11,) + got[8][2:]


def test_latest_and_first_delivery(spark):
    f = "ventas_20230101_p000_000002.csv"
    rows = [(f, 1, HEADER, T0), (f, 2, "01-01-2023,A,1,1,S,1,1", T0),
            (f, 1, HEADER, T1), (f, 2, "01-01-2023,B,1,1,S,1,1", T1), (f, 3, "01-01-2023,C,1,1,S,1,1", T1)]
    df = lines_df(spark, rows)
    assert sorted(r.Product_Category for r in drops.bronze_rows(df, "latest").collect()) == ["B", "C"]
    assert [r.Product_Category for r in drops.bronze_rows(df, "first").collect()] == ["A"]
    audit = quality.file_delivery_audit(df).collect()[0]
    assert (audit.deliveries, audit.data_lines, audit.lateness_days) == (2, 1, 1)


def test_quarantine_reasons(spark):
    bad = drops.quarantine_lines(made_up_lines(spark)).orderBy("line_no").collect()
    got = [(r.line_no, r.reason) for r in bad]
    assert got == [(3, "bad_number"), (7, "field_count"), (8, "field_count"), (9, "bad_number")]
    good = drops.well_formed_lines(made_up_lines(spark))
    assert good.count() == 5


def test_null_counts_by_file(spark):
    got = {r.column_name: (r.records, r.null_count) for r in quality.null_counts_by_file(made_up_lines(spark)).collect()}
    assert got["Date"] == (9, 0)
    assert got["Price"] == (9, 4)
    assert got["Units_Sold"] == (9, 3)


def test_fields_are_counted_by_the_parser(spark):
    # Made-up lines: a quote inside a field is text, one at its start opens it.
    f = "ventas_20230101_p000_000003.csv"
    body = ['a,5" pipe,1,2,c,3,4', 'a,"b,c",1,2,c,3,4', 'a,5" pipe,1,2,c,3,4,5', "a,b,1,2,c,3,", "a,b,1,2,c,3"]
    bad = drops.quarantine_lines(lines_df(spark, [(f, i + 2, text, T0) for i, text in enumerate(body)])).collect()
    assert sorted((r.line_no, r.reason) for r in bad) == [(4, "field_count"), (6, "field_count")]


def test_only_real_numbers_count(spark):
    f = "ventas_20230101_p000_000004.csv"
    texts = ["12d", "0x1p3", "Inf", "Infinity", "1e999", "NaN", "-2.5", "1e3", "7"]
    df = lines_df(spark, [(f, i + 2, f"a,b,{t},1,c,1,{t}", T0) for i, t in enumerate(texts)])
    got = [(r.Price, r.Units_Sold) for r in drops.bronze_records(df, "first").orderBy("line_no").collect()]
    assert got[:5] == [(None, None)] * 5 and got[5][0] != got[5][0]
    assert got[6:] == [(-2.5, None), (1000.0, None), (7.0, 7)]
    nulls = {r.column_name: r.null_count for r in quality.null_counts_by_file(df).collect()}
    assert nulls["Units_Sold"] == 8
