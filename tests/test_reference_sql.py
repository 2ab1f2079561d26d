"""Every report that has reference SQL returns what the SQL states (DuckDB)."""

import os

import pytest

from salesforge.operators.sql import available, reference_sql
from salesforge.plans import reports
from tests.compare import diff_rows, duckdb_rows

# Reports whose output order is part of their meaning.
ORDERED = {
    "sales_by_category", "sales_by_customer", "top_categories_by_units", "yearly_monthly_seasonality",
    "units_by_discount", "monthly_seasonality", "top_categories_by_revenue", "segments_by_discount",
    "categories_by_price", "best_selling_category", "table_profile",
}


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, d) for d in ("sf0.01", "odd") if os.path.isdir(os.path.join(root, d))]


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", available())
def test_report_matches_reference_sql(spark, name, folder):
    df = getattr(reports, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(folder, reference_sql(name))
    assert list(df.columns) == cols
    problems = diff_rows(got, want, ordered=name in ORDERED)
    assert not problems, problems
