"""Data quality reports, built directly from a folder of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.star import build_landing_sales_view, build_landing_star
from starmart.quality import coercion, constraints, labels, orphans, rejects
from starmart.schema import DIMENSIONS, FACTS
from starmart.sources.landing import read_landing_table
from starmart.sources.store import open_store


def coercion_losses(spark: SparkSession, landing: str) -> DataFrame:
    """Count the values silently coerced to null in each raw column that the load parses."""
    tables = {
        name: read_landing_table(spark, landing, name)
        for name in coercion.CONVERTED_COLUMNS
    }
    return coercion.count_coercion_losses(tables)


def orphan_keys(spark: SparkSession, landing: str) -> DataFrame:
    """Return each foreign key value that matches no dimension member, with the number of affected lines."""
    return orphans.find_orphan_keys(build_landing_star(spark, landing))


def orphan_report(spark: SparkSession, landing: str) -> DataFrame:
    """Summarize each of the six foreign key repairs: orphan count, ten smallest orphans, lines dropped and kept."""
    return orphans.build_orphan_report(build_landing_star(spark, landing))


def dimension_key_errors(spark: SparkSession, landing: str) -> DataFrame:
    """Count the null, duplicate and missing keys that would stop cube processing without the load's repairs."""
    return orphans.count_dimension_key_errors(build_landing_star(spark, landing))


def rejected_lines(
    spark: SparkSession, landing: str, location: str | None = None
) -> DataFrame:
    """Quarantine every raw line that the load drops, with its rejection reason, and return the stored table."""
    return rejects.quarantine_rejected_lines(
        build_landing_star(spark, landing), open_store(spark, location)
    )


def load_reconciliation(spark: SparkSession, landing: str) -> DataFrame:
    """Reconcile raw line counts with fact row counts for each feed."""
    return rejects.reconcile_load(build_landing_star(spark, landing))


def constraint_violations(spark: SparkSession, landing: str) -> DataFrame:
    """Count the violations of each key, not-null and length constraint in the unrepaired tables."""
    plan = build_landing_star(spark, landing)
    tables = {dim: plan.members(dim) for dim in DIMENSIONS} | {
        fact: plan.unrepaired(fact) for fact in FACTS
    }
    results = constraints.audit(
        tables, members={dim: plan.keys.of(dim) for dim in DIMENSIONS}
    )
    return constraints.build_violations_table(spark, results)


def spelling_variants(spark: SparkSession, landing: str) -> DataFrame:
    """Return names that reports group separately only because of case or spacing, with their most frequent spelling."""
    return labels.find_spelling_variants(build_landing_star(spark, landing))


def order_status_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Return the line count and revenue per order status, flagging statuses misclassified as delivered."""
    return labels.audit_order_statuses(build_landing_sales_view(spark, landing))
