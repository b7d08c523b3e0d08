"""Full refresh: conform both systems, repair keys, validate, and replace the stored tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starmart.concurrency import map_concurrently, run_concurrently
from starmart.errors import StarmartError
from starmart.functions.aggregates import total
from starmart.operators.numbering import assign_keys_from_counts, with_places
from starmart.plans.dimensions import MEMBER_EXPORTS, build_member_keys
from starmart.plans.feeds import get_feeds
from starmart.plans.star import StarPlan, build_landing_star
from starmart.quality.constraints import (
    AuditResult,
    audit,
    format_violations,
    build_violations_table,
)
from starmart.schema import (
    DIMENSIONS,
    FACT_PURCHASES,
    FACT_SALES,
    FACTS,
    TABLES,
    Fact,
    Table,
)
from starmart.scratch import checkpoint, stage
from starmart.session import create_local_dataframe
from starmart.sources.csv_folders import open_csv_sources
from starmart.sources.exports import Sources
from starmart.sources.layouts import EXPORTS, Export
from starmart.sources.store import Snapshot, TableStore, Transaction, open_store
from starmart.warehouse.tables import (
    ensure_warehouse,
    load_table,
    get_row_counts,
    summarize_sales_load,
    get_key_offsets,
    read_star_snapshot,
)

log = logging.getLogger(__name__)

SALES_STAR = (*FACT_SALES.dimensions, FACT_SALES)
LOADED_EXPORTS = "loaded_exports"

_OUTCOME_SCHEMA = (
    "table_name string, source_rows bigint, prepared_rows bigint, bad_rows bigint, status string, "
    "stored_rows bigint, missing_column string"
)


class RebuildError(StarmartError):
    """Raised when a partial rebuild would leave orphaned fact rows."""


@dataclass(frozen=True)
class RefreshReport:
    """The results of a full refresh.

    `tables` has one row per table: `source_rows` read, `prepared_rows` after repair, `bad_rows` that violate a
    not-null or length constraint, `status` (`loaded`, `empty`, `blocked`, or `skipped` for a `missing_column`) and
    `stored_rows` read back. `violations` lists the violated constraints and `exports` the row count per export.
    `sales` holds the prepared sales lines, whether or not they were stored.
    """

    blocked: bool
    tables: DataFrame
    violations: DataFrame
    exports: DataFrame
    sales: DataFrame


def refresh_warehouse(sources: Sources, store: TableStore) -> RefreshReport:
    """Rebuild all six tables. If any of them violates a constraint, the existing tables are left unchanged.

    The tables and the row counts per export are committed atomically, so an interrupted run is safe to
    retry. If a purchases export lacks a required column, purchases are skipped and their fact table ends up empty.
    """
    if not any(map(sources.has, EXPORTS)):
        raise StarmartError(
            "Not one export was found, so the warehouse is left as it is."
        )
    spark, plan = sources.spark, StarPlan(sources)
    ensure_warehouse(store)
    inventory, _ = run_concurrently(spark, sources.inventory, lambda: plan.keys)
    # Materialize each table once, so that the rows written are exactly the rows that were validated.
    materializers = {
        table: with_places if table in FACTS else checkpoint for table in TABLES
    }
    prepared = map_concurrently(
        spark,
        lambda table: materializers[table](_get_planned_rows(plan, table)),
        TABLES,
    )
    audit_results = audit(prepared)
    prepared |= {
        fact: assign_keys_from_counts(
            prepared[fact], fact.key, audit_results[fact].partition_rows
        )
        for fact in FACTS
    }
    _log_data_quality_warnings(sources, audit_results)

    blocked = bool(format_violations(audit_results))
    if not blocked:
        with store.transaction() as transaction:
            run_concurrently(
                spark,
                lambda: transaction.replace(LOADED_EXPORTS, inventory.coalesce(1)),
                lambda: _replace(transaction, plan, DIMENSIONS, prepared.get),
            )
            _replace(transaction, plan, FACTS, prepared.get)

    return RefreshReport(
        blocked,
        tables=create_local_dataframe(
            spark,
            _iter_table_outcomes(
                sources, audit_results, get_row_counts(store.snapshot())
            ),
            _OUTCOME_SCHEMA,
        ),
        violations=build_violations_table(spark, audit_results).where("violations > 0"),
        exports=inventory,
        sales=prepared[FACT_SALES],
    )


def refresh_from_csv(
    spark: SparkSession,
    folder_a: str | None,
    folder_b: str | None,
    location: str,
    encoding: str = "UTF-8",
    date_formats: Sequence[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Refresh the warehouse at `location` from the systems' CSV folders and return the `summarize_refresh` result."""
    store = TableStore(spark, location)
    sources = open_csv_sources(spark, folder_a, folder_b, encoding, (), multi_line)
    return summarize_refresh(
        store, refresh_warehouse(sources.with_date_formats(date_formats), store)
    )


def load_drifted_exports(
    spark: SparkSession,
    folder_a: str | None,
    folder_b: str | None,
    location: str,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Refresh from CSV exports with possible schema or date format drift and return the `summarize_drift` result."""
    sources = open_csv_sources(spark, folder_a, folder_b).with_date_formats(
        date_formats
    )
    return summarize_drift(refresh_warehouse(sources, TableStore(spark, location)))


def summarize_refresh(store: TableStore, report: RefreshReport) -> DataFrame:
    """One row on the stored warehouse after a refresh: its status, table sizes and sales totals."""
    row_counts = {row.table_name: row.stored_rows for row in report.tables.collect()}
    prefixes = {
        **{dim: dim.role for dim in DIMENSIONS},
        FACT_SALES: "sales",
        FACT_PURCHASES: "purchase",
    }
    return summarize_sales_load(read_star_snapshot(store).view(FACT_SALES)).select(
        lit("blocked" if report.blocked else "loaded").alias("status"),
        *(
            lit(row_counts[table.name]).cast("bigint").alias(f"{prefix}_rows")
            for table, prefix in prefixes.items()
        ),
        "total_revenue",
        "avg_revenue",
        "taxed_lines",
    )


def summarize_drift(report: RefreshReport) -> DataFrame:
    """Return each table's outcome and missing columns, plus parsed date statistics and revenue for sales."""
    revenue_by_date = report.sales.groupBy("order_date").agg(
        F.sum("total_revenue").alias("revenue")
    )
    sales_stats = revenue_by_date.select(
        lit(FACT_SALES.name).alias("table_name"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        count("*").alias("distinct_dates"),
        total("revenue").alias("revenue"),
    )
    outcomes = report.tables.select(
        "table_name", "status", "missing_column", "prepared_rows", "stored_rows"
    )
    return outcomes.join(stage(sales_stats), "table_name", "left")


def get_or_create_warehouse(
    spark: SparkSession,
    landing_dir: str,
    location: str | None,
    tables: Sequence[Table] = TABLES,
) -> TableStore:
    """Return the store at `location`, building any missing `tables` from the landing folder.

    Existing tables are never replaced. If none is missing, the landing folder is not opened.
    """
    store = open_store(spark, location)
    snapshot = store.snapshot()
    missing = [table for table in tables if not snapshot.has(table.name)]
    return (
        rebuild_tables(build_landing_star(spark, landing_dir), store, missing)
        if missing
        else store
    )


def rebuild_tables(
    plan: StarPlan, store: TableStore, tables: Sequence[Table] = TABLES
) -> TableStore:
    """Atomically replace `tables`, skipping not-null and length checks, and return `store`.

    Key offsets are reused from the other loaded tables. If a fact row would still be orphaned, nothing is replaced.
    """
    with store.transaction() as transaction:
        retained = [
            table
            for table in TABLES
            if table not in tables and get_key_offsets(transaction, [table])
        ]
        if retained:
            plan = StarPlan(
                plan.sources,
                build_member_keys(plan.sources, get_key_offsets(transaction, retained)),
            )
        order_exports = [
            export
            for fact in FACTS
            if fact in tables
            for feed in get_feeds(fact)
            for export in feed.exports
        ]
        run_concurrently(
            plan.spark, lambda: plan.sources.census(order_exports), lambda: plan.keys
        )
        _replace(transaction, plan, tables, partial(_get_planned_rows, plan))
        _check_referential_integrity(transaction, tables, retained)
    return store


def get_fact_load_state(plan: StarPlan, fact: Fact) -> dict[str, dict[str, int]]:
    """Return the state that later loads resume from: the fact's key offsets and each system's highest order id."""
    offsets = {dim.name: plan.keys.offsets[dim] for dim in fact.dimensions}
    return {
        "key_offsets": offsets,
        "last_order_ids": last_order_ids(plan.sources, fact),
    }


def last_order_ids(sources: Sources, fact: Fact) -> dict[str, int]:
    """Return the fact's highest order id per system, omitting systems with no orders or no readable line export."""
    headers = {
        feed.system: feed.headers
        for feed in get_feeds(fact)
        if sources.has(feed.details)
    }
    export_stats = sources.census(list(headers.values()))
    max_ids = {
        system: export_stats[export].last_order_id for system, export in headers.items()
    }
    return {
        system: order_id for system, order_id in max_ids.items() if order_id is not None
    }


def _get_planned_rows(plan: StarPlan, table: Table) -> DataFrame:
    return plan.fact(table) if isinstance(table, Fact) else plan.traced(table)


def _replace(
    transaction: Transaction,
    plan: StarPlan,
    tables: Sequence[Table],
    get_rows: Callable[[Table], DataFrame],
) -> None:
    """Overwrite tables concurrently and record the state that later loads resume from."""
    map_concurrently(
        plan.spark,
        lambda table: load_table(transaction, table, get_rows(table)),
        tables,
    )
    for table in tables:
        load_state = (
            get_fact_load_state(plan, table)
            if isinstance(table, Fact)
            else {"key_offset": plan.keys.offsets[table]}
        )
        transaction.marks(table.name).update(load_state)


def _check_referential_integrity(
    warehouse: Snapshot, rebuilt: Sequence[Table], retained: Sequence[Table]
) -> None:
    references = ({fact, dimension} for fact in FACTS for dimension in fact.dimensions)
    affected = {
        table
        for pair in references
        if pair & set(rebuilt) and pair & set(retained)
        for table in pair
    }
    if affected:
        if violations := format_violations(
            audit(
                {table: warehouse.read(table.name) for table in affected},
                keys_only=True,
            )
        ):
            raise RebuildError(
                f"Nothing was replaced, since then {'; '.join(violations)}. Refresh or catch up instead."
            )


def _log_data_quality_warnings(
    sources: Sources, audit_results: Mapping[Table, AuditResult]
) -> None:
    for violation in format_violations(audit_results):
        log.warning("Refresh blocked: %s.", violation)
    for fact in FACTS:
        if (source_count := _count_source_rows(sources, fact)) and not audit_results[
            fact
        ].rows:
            log.warning(
                "None of the %d lines offered to %s was kept. Check their dates and keys.",
                source_count,
                fact.name,
            )


def _iter_table_outcomes(
    sources: Sources,
    audit_results: Mapping[Table, AuditResult],
    stored_counts: Mapping[str, int],
) -> Iterator[tuple]:
    """Yield the rows of `RefreshReport.tables`."""
    for table, result in audit_results.items():
        feeds = get_feeds(table) if isinstance(table, Fact) else ()
        missing = ", ".join(
            name
            for feed in feeds
            for export in feed.exports
            for name in sources.missing_columns(export)
        )
        status = (
            "skipped"
            if missing
            else (
                "blocked"
                if format_violations(audit_results)
                else "loaded" if result.rows else "empty"
            )
        )
        counts = _count_source_rows(sources, table), result.rows, result.bad_rows
        yield table.name, *counts, status, stored_counts[table.name], missing or None


def _count_source_rows(sources: Sources, table: Table) -> int:
    exports: Sequence[Export] = MEMBER_EXPORTS.get(table) or [
        feed.details for feed in get_feeds(table)
    ]
    return sum(stats.rows for stats in sources.census(exports).values())
