"""Reference implementations of the queries in DuckDB SQL, over views named after the input tables.

The statements favour clear correctness over performance, and the tests compare query results against
them. Rounding uses exact integer arithmetic for prices with up to six decimal places. A statement can
declare dependencies on others with two header directives:

- ``-- uses: a, b`` makes the statements ``a`` and ``b`` available as CTEs with those names.
- ``-- prices: a`` substitutes the result of ``a`` for ``raw_prices``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _parse_header(sql: str, directive: str) -> list[str]:
    return [
        name
        for names in re.findall(rf"^-- {directive}: (.+)$", sql, re.MULTILINE)
        for name in names.split(", ")
    ]


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the statements that ``sql`` depends on, keyed by name in topological order."""
    dependencies: dict[str, str] = {}
    for name in _parse_header(sql, "uses"):
        body = _read_sql_file(name)
        dependencies |= (
            {name: inline_dependencies(body)}
            if _parse_header(body, "prices")
            else _resolve_dependencies(body) | {name: body}
        )
    return dependencies


def inline_dependencies(sql: str) -> str:
    """Return ``sql`` as a self-contained statement with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})"
        for name, body in _resolve_dependencies(sql).items()
    )
    statement = f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
    for name in _parse_header(sql, "prices"):
        subquery = f"WITH raw_prices AS (FROM stand_in) FROM (\n{statement})"
        statement = f"WITH stand_in AS MATERIALIZED (\n{load_statement(name)})\nFROM ({subquery})"
    return statement


def load_statement(name: str) -> str:
    """Load the self-contained reference SQL for the query ``name``."""
    return inline_dependencies(_read_sql_file(name))
