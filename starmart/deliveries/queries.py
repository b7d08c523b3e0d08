"""Jobs that process the delivered files in a directory of landing tables.

Jobs that persist tables write to `location`, or to a new scratch directory if none is given.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starmart.deliveries import customers, extract, orders, products
from starmart.operators.skew import repartition_for_parallelism
from starmart.schema import DIM_CUSTOMER
from starmart.sources.landing import open_landing_sources, read_landing_table
from starmart.sources.layouts import A_PRODUCTS
from starmart.sources.store import open_store
from starmart.warehouse.refresh import get_or_create_warehouse

log = logging.getLogger(__name__)

INCOMPLETE_FILES = "incomplete_product_files"


def extract_export_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the status, header and record count of every delivered file."""
    return extract.build_file_report(_read_export_files(spark, landing_dir))


def extract_export_fields(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return all readable files, regardless of their headers, as one staging table of raw field values."""
    return extract.explode_fields(_read_export_files(spark, landing_dir))


def conform_order_exports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Conform system B's order files to one typed schema, handling header drift."""
    return orders.conform_order_records(_read_export_files(spark, landing_dir))


def conform_product_exports(
    spark: SparkSession, landing_dir: str, location: str | None = None
) -> DataFrame:
    """Conform both systems' product files to the dimension schema. Store a report of A's files that lack columns."""
    store = open_store(spark, location)
    skipped_count = store.replace(
        INCOMPLETE_FILES, incomplete_product_exports(spark, landing_dir)
    ).count()
    if skipped_count:
        log.warning(
            "%d product files lack columns; see %s in %s.",
            skipped_count,
            INCOMPLETE_FILES,
            store.location,
        )
    return _read_product_records(spark, landing_dir).drop("exported_at")


def incomplete_product_exports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return system A's product files that cannot be conformed, with their missing required columns."""
    return extract.find_incomplete_files(
        _read_export_files(spark, landing_dir), A_PRODUCTS
    )


def product_export_load_gate(
    spark: SparkSession, landing_dir: str, location: str | None = None
) -> DataFrame:
    """Validate and atomically stage each product file, and report which were loaded or blocked."""
    return products.load_valid_files(
        _read_product_records(spark, landing_dir), open_store(spark, location)
    )


def product_price_history(
    spark: SparkSession, landing_dir: str, location: str | None = None
) -> DataFrame:
    """Store and return the SCD Type 2 list price history built from the product files."""
    history_df = products.build_price_history(_read_product_records(spark, landing_dir))
    return open_store(spark, location).replace(products.PRICE_HISTORY, history_df)


def customer_dimension_upsert(
    spark: SparkSession, landing_dir: str, location: str | None = None
) -> DataFrame:
    """Create the customer dimension if it does not exist, upsert system B's incremental files, and return it."""
    store = get_or_create_warehouse(spark, landing_dir, location, [DIM_CUSTOMER])
    return customers.merge_customer_files(_read_export_files(spark, landing_dir), store)


def _read_export_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_landing_table(spark, landing_dir, "export_files"), "file_id"
    )


def _read_product_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    return products.conform_product_records(
        _read_export_files(spark, landing_dir), open_landing_sources(spark, landing_dir)
    )
