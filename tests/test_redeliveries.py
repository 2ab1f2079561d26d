"""Changes between deliveries of made-up drop files."""

import datetime as dt

from salesforge.operators.redeliveries import record_changes, redelivery_changes, revenue_restatements
from salesforge.schema import CSV_HEADER


def test_changes_by_hand(spark):
    a, b, c, nan = "01-01-2023,A,1,1,S,1,1", "01-01-2023,B,,1,S,1,1", "01-01-2023,C,1,1,S,1,1", "01-01-2023,D,NaN,1,S,1,1"
    deliveries = {("f", 1): [a, a, b, nan], ("f", 2): [nan, b, a, a, a, c], ("f", 5): [], ("f", 7): [a], ("once", 1): [a], ("same", 1): [a, b], ("same", 3): [b, a]}
    lines = [(file, n, line, dt.datetime(2023, 1, day)) for (file, day), records in deliveries.items() for n, line in enumerate([CSV_HEADER, *records], 1)]
    landed = spark.createDataFrame(lines + lines[:3], "file_name string, line_no int, line string, arrived_at timestamp")
    changes = record_changes(landed)
    got = sorted((r[0], r[1].day, r[2].day, *tuple(r)[3:]) for r in redelivery_changes(landed, changes).collect())
    assert got == [("f", 2, 1, 4, 6, 4, 2, 0), ("f", 5, 2, 6, 0, 0, 0, 6), ("f", 7, 5, 0, 1, 0, 1, 0), ("same", 3, 1, 2, 2, 2, 0, 0)]
    second = {r.Product_Category: (r.before, r.after) for r in changes.filter("file_name = 'f' and day(arrived_at) = 2").collect()}
    assert second == {"A": (2, 3), "B": (1, 1), "C": (0, 1), "D": (1, 1)}


def test_restatements_by_hand(spark):
    january, february = "31-01-2023,A,{},1,S,1,{}", "01-02-2023,A,{},1,S,1,{}"
    deliveries = {
        ("f", "2023-02-01"): [january.format(2, 3), january.format(2, 3), january.format(-5, 9)],
        ("f", "2023-02-28"): [january.format(4, 1), "31-02-2023,A,9,1,S,1,9"],  # replaces the one before within the month
        ("f", "2023-05-01"): [],
        ("g", "2023-03-31"): [february.format("NaN", 2), february.format(1.5, 2), january.format(1, "")],
    }
    lines = [(file, n, line, dt.datetime.fromisoformat(day)) for (file, day), records in deliveries.items() for n, line in enumerate([CSV_HEADER, *records], 1)]
    landed = spark.createDataFrame(lines + lines[:3], "file_name string, line_no int, line string, arrived_at timestamp")
    got = sorted((r.known_month.month, r.sales_month.month, r.records, r.revenue) for r in revenue_restatements(landed).collect())
    assert got == [(2, 1, 1, 4.0), (3, 1, 2, 4.0), (3, 2, 2, 3.0), (5, 1, 1, 0.0), (5, 2, 2, 3.0)]
    assert revenue_restatements(landed.limit(0)).collect() == []
