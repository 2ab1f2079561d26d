"""Compare Spark results with DuckDB results of reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("txn_bronze", "txn_csv_lines", "kpi_collections", "orders", "lineitem", "part", "events")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"  # equal to itself, and not to NULL
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v if not isinstance(v, float) else round(v, 6)) for v in row)


def values_close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def diff_rows(spark_rows: list[tuple], ref_rows: list[tuple], ordered: bool = False, rel=1e-9, abs_=1e-6) -> list[str]:
    """Differences between two row lists; empty when they match."""
    problems = []
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row count {len(spark_rows)} != {len(ref_rows)}")
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in ref_rows]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(values_close(p, q, rel, abs_) for p, q in zip(x, y)):
            problems.append(f"row {i}: {x} != {y}")
            if len(problems) > 5:
                break
    return problems
