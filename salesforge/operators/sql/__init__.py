"""Reference SQL (DuckDB dialect) stating what each fully determined report returns.

These texts are independent statements of the reports' semantics over the
same source tables registered as views under their names; the test suite runs them in DuckDB and compares with the
Spark results.  ``{silver}`` and ``{deduplicated}`` expand to the cleaned rows
and to the rows after deduplication, before normalisation and clamping.
"""

from __future__ import annotations

from importlib import resources

_TEMPLATES = ("silver_rows", "deduplicated_rows")


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()


def reference_sql(name: str) -> str:
    """The reference SQL for report ``name``, with the row templates expanded."""
    sql = _text(name)
    sql = sql.replace("{silver}", f"(\n{_text('silver_rows')}\n)")
    sql = sql.replace("{deduplicated}", f"(\n{_text('deduplicated_rows')}\n)")
    return sql


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    names = [
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] not in _TEMPLATES
    ]
    return sorted(names)
