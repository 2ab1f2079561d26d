"""Time and share reports over a few made-up sales, with results worked out by hand."""

import datetime as dt

import pytest

from salesforge.operators import seasonality

SALES = [  # revenue: 10, 20, 50, 10, 10
    (dt.date(2022, 12, 31), "A", 10.0, "X", 1),
    (dt.date(2023, 1, 1), "A", 10.0, "X", 2),
    (dt.date(2023, 1, 3), "B", 5.0, "Y", 10),
    (dt.date(2023, 1, 3), "A", 10.0, "Y", 1),
    (dt.date(2023, 1, 9), "B", 5.0, "X", 2),
]


@pytest.fixture()
def sales(spark):
    return spark.createDataFrame(SALES, "Date date, Product_Category string, Price double, Customer_Segment string, Units_Sold int")


def test_moving_average_counts_missing_days_as_zero(sales):
    got = {r["Date"]: r["revenue_7d_avg"] for r in seasonality.daily_revenue_moving_avg(sales).collect()}
    assert got == pytest.approx(
        {dt.date(2022, 12, 31): 10 / 7, dt.date(2023, 1, 1): 30 / 7, dt.date(2023, 1, 3): 90 / 7, dt.date(2023, 1, 9): 70 / 7}
    )


def test_yearly_growth(sales):
    got = {tuple(r) for r in seasonality.yoy_category_growth(sales).collect()}
    assert got == {("A", 2022, 10.0, None, None), ("A", 2023, 30.0, 10.0, 200.0), ("B", 2023, 60.0, None, None)}


def test_yearly_growth_over_gaps_reads_sales_once(spark):
    rows = spark.range(4).selectExpr("make_date(cast(2020 + id + id div 2 as int), 5, 1) as Date", "if(id < 9, null, 'A') as Product_Category", "10D as Price", "cast(id + 1 as int) as Units_Sold")
    growth = seasonality.yoy_category_growth(rows)
    assert {tuple(r)[1:] for r in growth.collect()} == {(2020, 10.0, None, None), (2021, 20.0, 10.0, 100.0), (2023, 30.0, None, None), (2024, 40.0, 30.0, 33.33)}
    assert growth._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1


def test_pareto(sales):
    got = {tuple(r) for r in seasonality.revenue_pareto_categories(sales, core_pct=50.0).collect()}
    assert got == {("B", 1, 60.0, 60.0, True), ("A", 2, 40.0, 100.0, False)}


def test_rollup(sales):
    got = {(*r[:3], float(r[3]), *r[4:]) for r in seasonality.sales_rollup_category_segment(sales).collect()}
    assert got == {
        ("detail", "A", "X", 30.0, 3, 2),
        ("detail", "A", "Y", 10.0, 1, 1),
        ("detail", "B", "X", 10.0, 2, 1),
        ("detail", "B", "Y", 50.0, 10, 1),
        ("category", "A", None, 40.0, 4, 3),
        ("category", "B", None, 60.0, 12, 2),
        ("total", None, None, 100.0, 16, 5),
    }
