"""The landing zone: one Parquet table `<name>.parquet` per raw table, with source values unmodified."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starmart.files import Folder, get_total_size_bytes
from starmart.sources.exports import Sources
from starmart.sources.layouts import Export

LANDING_SCHEMAS = {
    "a_products": (
        "id bigint, product_code string, product_name string, category string, standard_cost string, "
        "list_price string, reorder_level string, target_level string, supplier_ids string, "
        "quantity_per_unit string, discontinued string, description string"
    ),
    "a_contacts": (
        "id bigint, kind string, company string, last_name string, first_name string, email_address string, "
        "job_title string, business_phone string, address string, city string, country_region string, "
        "notes string"
    ),
    "a_orders": (
        "order_id bigint, employee_id bigint, customer_id bigint, order_date string, shipped_date string, "
        "shipper_id bigint, ship_city string, ship_country_region string, shipping_fee string, "
        "payment_type string, tax_rate string, status_id bigint, notes string"
    ),
    "a_order_details": (
        "id bigint, order_id bigint, product_id bigint, quantity string, unit_price string, discount string, "
        "status_id bigint, date_allocated string"
    ),
    "a_purchase_orders": (
        "purchase_order_id bigint, supplier_id bigint, created_by bigint, creation_date string, "
        "expected_date string, status_id bigint, shipping_fee string, notes string"
    ),
    "a_purchase_details": (
        "id bigint, purchase_order_id bigint, product_id bigint, quantity string, unit_cost string, "
        "date_received string, posted_to_inventory string"
    ),
    "b_products": (
        "product_id bigint, product_name string, supplier_id string, category_id bigint, "
        "quantity_per_unit string, unit_price string, units_in_stock string, reorder_level string, "
        "discontinued string"
    ),
    "b_contacts": (
        "id string, kind string, company_name string, contact_name string, first_name string, "
        "last_name string, title string, address string, city string, country string, phone string, "
        "reports_to string, notes string"
    ),
    "b_orders": (
        "order_id bigint, customer_id string, employee_id string, order_date string, freight string, "
        "status string"
    ),
    "b_order_details": (
        "order_id bigint, product_id bigint, unit_price string, quantity string, discount string"
    ),
    "code_lists": "code bigint, list_name string, label string, description string",
    "export_files": (
        "file_id bigint, source_system string, table_name string, exported_at timestamp_ntz, content string"
    ),
    "later_products": (
        "row_id bigint, table_name string, id bigint, b_product_id bigint, product_code string, "
        "product_name string, category string, category_id bigint, standard_cost string, list_price string, "
        "unit_price string, reorder_level string"
    ),
    "later_contacts": (
        "row_id bigint, table_name string, id bigint, b_id string, kind string, company string, "
        "company_name string, contact_name string, last_name string, first_name string, job_title string, "
        "title string, city string, country_region string, country string"
    ),
    "later_orders": (
        "row_id bigint, table_name string, order_id bigint, purchase_order_id bigint, b_order_id bigint, "
        "employee_id bigint, customer_id bigint, supplier_id bigint, created_by bigint, b_customer_id string, "
        "b_employee_id string, order_date string, creation_date string, shipping_fee string, freight string, "
        "status_id bigint, status string"
    ),
    "later_lines": (
        "row_id bigint, table_name string, id bigint, purchase_line_id bigint, order_id bigint, "
        "purchase_order_id bigint, b_order_id bigint, product_id bigint, b_product_id bigint, quantity string, "
        "unit_price string, unit_cost string, discount string"
    ),
}


def read_landing_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema, which avoids scanning files for schema inference."""
    return spark.read.schema(LANDING_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def open_landing_sources(spark: SparkSession, folder: str) -> Sources:
    """Open the exports stored in the landing tables in `folder`."""
    landing = Folder(spark, folder)
    if not landing.exists():
        raise FileNotFoundError(f"There is no landing folder {folder}")

    @cache
    def open_table(name: str) -> DataFrame | None:
        return (
            read_landing_table(spark, folder, name)
            if landing.has(f"{name}.parquet")
            else None
        )

    def open_export(export: Export) -> DataFrame | None:
        df = open_table(export.landing_table)
        return (
            df.where(export.landing_filter)
            if df is not None and export.landing_filter
            else df
        )

    line_table_paths = (
        landing.path(f"{name}.parquet")
        for name in LANDING_SCHEMAS
        if name.endswith("_details")
    )
    return Sources(spark, open_export, get_total_size_bytes(spark, line_table_paths))
