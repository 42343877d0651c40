"""DuckDB reference queries that define the expected output of the jobs.

Each query is named after its job and stored in the adjacent `sql` directory. The queries favour readability,
using the self-joins and full per-key windows that the jobs avoid. Tests compare job output against them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

# Views available to every query, in dependency order: each may reference earlier ones.
_SHARED_VIEWS = {
    "listed_shops": "ordertrail.operators",
    "parsed_events": "ordertrail.operators",
    "timed_events": "ordertrail.operators",
    "customer_events": "ordertrail.operators",
    "first_bills": "ordertrail.operators",
    "csv_lines": "ordertrail.sources",
    "csv_headers": "ordertrail.sources",
    "csv_records": "ordertrail.sources",
    "funnel_by_bill": "ordertrail.plans",
    "funnel_by_order": "ordertrail.plans",
    "order_items": "ordertrail.plans",
    "bill_amount": "ordertrail.plans",
    "combine_date_time": "ordertrail.plans",
}


def read_sql_statement(package: str, name: str) -> str | None:
    """Read the named SQL statement from a package, or return None if it does not exist."""
    resource = files(package) / "sql" / f"{name}.sql"
    return resource.read_text(encoding="utf-8") if resource.is_file() else None


def with_shared_views(sql: str) -> str:
    """Prepend the referenced shared views as CTEs so that the query depends only on the raw tables."""
    ctes: list[str] = []
    for name, package in reversed(_SHARED_VIEWS.items()):
        if any(re.search(rf"(FROM|JOIN) {name}\b", query) for query in (sql, *ctes)):
            ctes.insert(0, f"{name} AS (\n{read_sql_statement(package, name)})")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql


def get_expected_sql(job: Callable) -> str | None:
    """Return a job's self-contained reference query, or None for estimates and models, which have no exact result."""
    package = job.__module__.rpartition(".")[0]
    sql = read_sql_statement(package, job.__name__) if package else None
    return sql and with_shared_views(sql)
