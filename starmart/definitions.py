"""Reference implementations of the jobs in plain DuckDB SQL over the landing tables.

Each package keeps these statements in its `sql` directory. They favour readability over scalability, and the
tests compare the Spark jobs' output with them. A statement may select from any other by its file name, and may
parse a raw string column with `read_number`, `read_id`, `read_count` or `read_moment`. `later(name)` evaluates
the named statement against the later snapshot.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_IS_NUMBER = (
    r"regexp_full_match({0}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
)
_DECIMAL_CAST = "TRY_CAST(trim({0}) AS DECIMAL(38,19))"
_WHOLE_NUMBER_CAST = f"CASE WHEN {_IS_NUMBER} AND {_DECIMAL_CAST} = trunc({_DECIMAL_CAST}) THEN {_DECIMAL_CAST} END"
_IS_TIMESTAMP = r"regexp_full_match({0}, ' *\d\d\d\d-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')"
_PARSER_TEMPLATES = {
    "number": f"CASE WHEN {_IS_NUMBER} THEN TRY_CAST(round({_DECIMAL_CAST}, 4) AS DECIMAL(18,4)) END",
    "id": f"TRY_CAST({_WHOLE_NUMBER_CAST} AS BIGINT)",
    "count": f"TRY_CAST({_WHOLE_NUMBER_CAST} AS INTEGER)",
    "moment": f"CASE WHEN {_IS_TIMESTAMP} AND trim({{0}}) >= '1753' THEN TRY_CAST(trim({{0}}) AS TIMESTAMP) END",
}


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def list_definition_names() -> list[str]:
    return sorted(_load_statements())


def get_sql_definition(name: str) -> str:
    """Return the named statement as a self-contained query."""
    if name not in _load_statements():
        raise KeyError(f"There is no SQL definition of {name}")
    return inline_dependencies(f"SELECT * FROM {name}")


def inline_dependencies(statement: str) -> str:
    """Prepend the dependencies of `statement` as CTEs and expand the `later` and `read_*` macros."""
    sorter = TopologicalSorter()
    pending = _find_dependencies(statement)
    while pending:
        name = pending.pop()
        dependencies = _find_dependencies(_load_statements()[name])
        sorter.add(name, *dependencies)
        pending += dependencies
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})" for name in sorter.static_order()
    ]
    cte_sql = ",\n".join([*ctes, f"result AS (\n{statement}\n)"])
    cte_sql = re.sub(
        r"\blater\((\w+)\)",
        lambda match: _rewrite_for_later_snapshot(match[1]),
        cte_sql,
    )
    expanded_sql = re.sub(
        r"\bread_(\w+)\(([\w.]+)\)",
        lambda match: _PARSER_TEMPLATES[match[1]].format(match[2]),
        cte_sql,
    )
    return f"WITH {expanded_sql}\nSELECT * FROM result"


def _rewrite_for_later_snapshot(name: str) -> str:
    """Return the named statement as a subquery in which each `snapshot_<table>` shadows its landing table."""
    snapshot_names = (
        statement_name
        for statement_name in _load_statements()
        if statement_name.startswith("snapshot_")
    )
    cte_sql = ",\n".join(
        f"{statement_name.removeprefix('snapshot_')} AS (\n{_load_statements()[statement_name]})"
        for statement_name in snapshot_names
    )
    return f"(WITH {cte_sql}\nSELECT * FROM ({get_sql_definition(name)}))"


def _find_dependencies(statement: str) -> list[str]:
    return sorted(
        set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement, re.IGNORECASE))
        & _load_statements().keys()
    )
