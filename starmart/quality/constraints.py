"""Validate the constraints that a database would enforce but Parquet does not.

All tables are checked together, with one pass over each. Facts are checked against their dimensions' key sets, so only
dimensions are shuffled, to detect duplicate keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starmart.operators.conform import union_all
from starmart.operators.integrity import flag_orphans
from starmart.operators.keysets import KeySet, build_key_sets
from starmart.operators.numbering import PARTITION_ID_EXPR, MONOTONIC_ID_COLUMN
from starmart.plans.measures import LINES, Measure, count_lines_where
from starmart.plans.views import FactView, TableView
from starmart.schema import Dimension, Fact, Table
from starmart.session import create_local_dataframe

# A (rule, column name) pair.
Check = tuple[str, str]


@dataclass(frozen=True)
class AuditResult:
    """A table's violation count per check, including zeros, and the number of `bad_rows` failing any row-level rule.

    Facts that have `MONOTONIC_ID_COLUMN` are counted per partition, which is enough to assign their surrogate keys.
    """

    violations: dict[Check, int]
    bad_rows: int
    partition_rows: dict[int, int]

    @property
    def rows(self) -> int:
        return sum(self.partition_rows.values())


def build_row_rules(table: Table) -> dict[Check, str]:
    """Build the row-level `not_null` and `length` rules as SQL conditions that match violations."""
    value_columns = table.columns[1:]
    return {
        **{
            ("not_null", c.name): f"{c.name} IS NULL"
            for c in value_columns
            if c.required
        },
        **{
            ("length", c.name): f"length({c.name}) > {c.max_length}"
            for c in value_columns
            if c.max_length
        },
    }


def build_bad_row_condition(table: Table) -> str:
    """Build a SQL condition that matches rows violating any row-level rule."""
    return f"({' OR '.join(build_row_rules(table).values())}) IS TRUE"


def audit(
    tables: Mapping[Table, DataFrame | FactView],
    keys_only: bool = False,
    members: Mapping[Dimension, KeySet] | None = None,
) -> dict[Table, AuditResult]:
    """Check all constraints, or only primary and foreign keys if `keys_only` is true.

    Each fact is checked against its dimensions that appear in `tables`, whose key sets may be passed as
    `members`. Its surrogate key is not checked. If a fact is passed as a view, its lines may be counted before
    the header join, and `bad_rows` is left at 0.
    """
    dimensions = (table for table in tables if isinstance(table, Dimension))
    members = members or build_key_sets(
        {dim: tables[dim].select(dim.key) for dim in dimensions}
    )
    checks = {table: _build_checks(table, members, keys_only) for table in tables}
    counts = union_all(
        _count_violations(table, tables[table], checks[table], members, keys_only)
        for table in tables
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in counts.columns if name.startswith("n_")
    ]
    key_counts = counts.groupBy("table_name", "partition", "member").agg(*sum_exprs)
    pk_violations_expr = expr(
        "sum(if(member IS NULL OR n_rows > 1, n_rows, 0)) AS n_repeated"
    )
    partition_counts = (
        key_counts.groupBy("table_name", "partition")
        .agg(*sum_exprs, pk_violations_expr)
        .collect()
    )
    return {
        table: _build_audit_result(
            table,
            checks[table],
            [row for row in partition_counts if row[0] == table.name],
        )
        for table in tables
    }


def build_violations_table(
    spark: SparkSession, results: Mapping[Table, AuditResult]
) -> DataFrame:
    """Build a DataFrame of violation counts per table, rule and column."""
    rows = [
        (table.name, *check, count)
        for table in results
        for check, count in results[table].violations.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "table_name string, rule string, column_name string, violations bigint",
    )


def format_violations(results: Mapping[Table, AuditResult]) -> list[str]:
    """Return one message per failed check."""
    return [
        f"{count} rows break the {rule} {table.name}.{column}"
        for table, result in results.items()
        for (rule, column), count in result.violations.items()
        if count
    ]


def _build_checks(
    table: Table, members: Mapping[Dimension, KeySet], keys_only: bool
) -> dict[Check, str]:
    dimensions = (
        (dim for dim in table.dimensions if dim in members)
        if isinstance(table, Fact)
        else ()
    )
    foreign_key_checks = {
        ("foreign_key", dim.foreign_key): f"unknown_{dim.role}" for dim in dimensions
    }
    return (
        foreign_key_checks if keys_only else build_row_rules(table) | foreign_key_checks
    )


def _count_violations(
    table: Table,
    data: DataFrame | FactView,
    checks: Mapping[Check, str],
    members: Mapping[Dimension, KeySet],
    keys_only: bool,
) -> DataFrame:
    """Return partial counts whose `n_` columns sum to the table's total rows, bad rows and violations per check."""

    def build_violation_measure(column: str | None, condition: str) -> Measure:
        return count_lines_where(column, lambda _: expr(condition))

    def add_orphan_flags(view: TableView) -> TableView:
        flagged_df = view.rows
        for dim in (dim for dim in members if dim.foreign_key in view.columns):
            flagged_df = flag_orphans(
                flagged_df, dim.foreign_key, members[dim], f"unknown_{dim.role}"
            )
        return view.over(flagged_df)

    measures = {
        f"n_{index}": build_violation_measure(check[1], checks[check])
        for index, check in enumerate(checks)
    }
    if isinstance(data, DataFrame):
        data = TableView(None, data, "")
        measures["n_bad"] = build_violation_measure(
            None, "false" if keys_only else build_bad_row_condition(table)
        )
    primary_key = table.key if isinstance(table, Dimension) else None
    grain = [
        name for name in (primary_key, MONOTONIC_ID_COLUMN) if name in data.columns
    ]
    return (
        data.each_table(add_orphan_flags)
        .contributions(grain, measures | {"n_rows": LINES})
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{PARTITION_ID_EXPR if MONOTONIC_ID_COLUMN in grain else 0} AS partition",
            f"bigint({primary_key or 'NULL'}) AS member",
            "n_rows",
            *measures,
        )
    )


def _build_audit_result(
    table: Table, checks: Mapping[Check, str], partition_counts: list[Row]
) -> AuditResult:
    def sum_column(name: str) -> int:
        return sum(row[name] or 0 for row in partition_counts)

    violations = {check: sum_column(f"n_{index}") for index, check in enumerate(checks)}
    if isinstance(table, Dimension):
        violations["primary_key", table.key] = sum_column("n_repeated")
    return AuditResult(
        violations,
        sum_column("n_bad"),
        {row.partition: row.n_rows for row in partition_counts},
    )
