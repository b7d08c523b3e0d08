"""Entry points for loading the warehouse from a folder of landing tables.

Each load writes its tables to `location`, or to a new scratch folder if none is given. Loads that only require a
warehouse to exist reuse the stored one and build only its missing tables.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.star import build_landing_sales_view, build_landing_star
from starmart.schema import (
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    DIM_SUPPLIER,
    FACT_PURCHASES,
    FACT_SALES,
    Table,
)
from starmart.sources.landing import open_landing_sources
from starmart.sources.snapshots import open_snapshot_sources
from starmart.sources.store import open_store
from starmart.warehouse import tables
from starmart.warehouse.catch_up import sync_warehouse
from starmart.warehouse.refresh import (
    rebuild_tables,
    refresh_warehouse,
    get_or_create_warehouse,
)


def warehouse_full_refresh(
    spark: SparkSession, landing_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild, validate and store the whole star schema, and report the outcome per table."""
    return refresh_warehouse(
        open_landing_sources(spark, landing_dir), open_store(spark, location)
    ).tables.drop("missing_column")


def warehouse_catch_up(
    spark: SparkSession, landing_dir: str, location: str | None = None
) -> DataFrame:
    """Sync the warehouse with the newer snapshot, preserving existing keys, and report the changes per member."""
    return sync_warehouse(
        open_snapshot_sources(spark, landing_dir),
        get_or_create_warehouse(spark, landing_dir, location),
    )


def dim_product(
    spark: SparkSession, landing_dir: str, location: str | None = None
) -> DataFrame:
    """Store and return both product catalogues as one dimension, with B's categories decoded."""
    return _rebuild_and_read(spark, landing_dir, location, DIM_PRODUCT)


def dim_customer(
    spark: SparkSession, landing_dir: str, location: str | None = None
) -> DataFrame:
    """Store and return both systems' customers as one dimension, with B's contact names split."""
    return _rebuild_and_read(spark, landing_dir, location, DIM_CUSTOMER)


def dim_supplier(
    spark: SparkSession, landing_dir: str, location: str | None = None
) -> DataFrame:
    """Store and return both systems' suppliers as one dimension, with B's contact names split."""
    return _rebuild_and_read(spark, landing_dir, location, DIM_SUPPLIER)


def dim_employee(
    spark: SparkSession, landing_dir: str, location: str | None = None
) -> DataFrame:
    """Store and return both systems' employees, plus a placeholder for each employee found only in orders."""
    return _rebuild_and_read(spark, landing_dir, location, DIM_EMPLOYEE)


def fact_sales(
    spark: SparkSession, landing_dir: str, location: str | None = None
) -> DataFrame:
    """Store and return the sales fact: both systems' order lines with repaired keys, numbered from 1."""
    return _rebuild_and_read(spark, landing_dir, location, FACT_SALES)


def fact_purchases(
    spark: SparkSession, landing_dir: str, location: str | None = None
) -> DataFrame:
    """Store and return the purchases fact: the purchase lines with repaired keys, numbered from 1."""
    return _rebuild_and_read(spark, landing_dir, location, FACT_PURCHASES)


def export_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report which of the sixteen exports were delivered, with their row counts."""
    return open_landing_sources(spark, landing_dir).inventory()


def sales_load_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return control totals for the sales that a load would store: line count, revenue and taxed line count."""
    return tables.summarize_sales_load(build_landing_sales_view(spark, landing_dir))


def _rebuild_and_read(
    spark: SparkSession, landing_dir: str, location: str | None, table: Table
) -> DataFrame:
    store = rebuild_tables(
        build_landing_star(spark, landing_dir), open_store(spark, location), [table]
    )
    return store.read(table.name).selectExpr(*table.column_names)
