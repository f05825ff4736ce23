"""Reference SQL for validating query results against a second engine.

Each package stores its statements in ``sql/<function name>.sql``. They are written for DuckDB, run against views
named after the input tables, and can use these shared definitions:

``$layers``
    The bronze, silver and gold tables derived from the load history.
``$layers_before(2023-01-01)``
    The same tables, using only rows loaded before the given date.
``$cleaning``
    Silver and gold only, for statements that define their own ``bronze_<feed>`` tables.
``$stages``
    The rows of each feed remaining after each cleaning stage. Must follow one of the above.
``$keyed_rows``
    The union of all silver and keyed gold tables. Must follow ``$layers`` or ``$cleaning``.
``$deliveries``
    The uploaded files split into lines and fields, with each file's validation result.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

from tillhouse.feeds import FEEDS, LOAD_TIME

_SQL_DEFINITIONS = {
    "$cleaning": "clean_tables",
    "$stages": "cleaning_stages",
    "$keyed_rows": "keyed_rows",
    "$deliveries": "split_deliveries",
}


def load_expected_sql(query: Callable) -> str | None:
    """Return a query's expanded reference SQL, or None if it has no exact result (e.g. estimates and models)."""
    package = query.__module__.rpartition(".")[0]
    statement = _read_sql_file(package, query.__name__) if package else None
    return statement and expand_definitions(statement)


def expand_definitions(statement: str) -> str:
    """Replace the placeholders in a statement with their shared SQL definitions."""
    statement = re.sub(
        r"\$layers(?:_before\(([0-9-]+)\))?",
        lambda match: _build_layer_ctes(match[1]),
        statement,
    )
    for placeholder, file_stem in _SQL_DEFINITIONS.items():
        statement = statement.replace(
            placeholder, _read_sql_file("tillhouse.plans", file_stem)
        )
    return statement


def _build_layer_ctes(cutoff_date: str | None) -> str:
    where_clause = f" WHERE {LOAD_TIME} < '{cutoff_date}'" if cutoff_date else ""
    return (
        "".join(
            f"bronze_{name} AS (FROM raw_{name}{where_clause}),\n" for name in FEEDS
        )
        + "$cleaning"
    )


def _read_sql_file(package: str, name: str) -> str | None:
    path = files(package) / "sql" / f"{name}.sql"
    return path.read_text(encoding="utf-8").strip() if path.is_file() else None
