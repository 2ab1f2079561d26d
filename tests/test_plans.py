"""Physical plan checks: built-in expressions only, pruned scans, one full-row shuffle."""

import re

from salesforge.operators import quality
from salesforge.plans import reports


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_has_no_python_and_one_row_shuffle(spark, data_dir):
    p = plan(reports.silver(spark, data_dir))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert p.count("Exchange hashpartitioning(") == 1


def test_preceding_columns_are_pruned(spark, data_dir):
    read = spark.read.parquet(f"{data_dir}/txn_bronze.parquet")
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan(quality.invalid_date_values(read)))
    assert schemas == ["Date:string"]


def test_top_k_avoids_full_sort(spark, data_dir):
    assert "TakeOrderedAndProject" in plan(reports.top_categories_by_units(spark, data_dir))
    assert "TakeOrderedAndProject" in plan(reports.detail_extract(spark, data_dir))


def test_pareto_does_not_gather_categories(spark, data_dir):
    p = plan(reports.revenue_pareto_categories(spark, data_dir))
    categories, totals = "Window [row_number()", "Exchange SinglePartition"
    assert categories in p and totals not in p[: p.index(categories)]
