"""Conform system B's delivered order files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmart.deliveries.extract import conform_records
from starmart.functions.money import freight_tax_rate
from starmart.sources.layouts import B_ORDERS


def conform_order_records(files_df: DataFrame) -> DataFrame:
    """Conform order records to one typed schema regardless of file headers, keeping system B's source ids."""
    return conform_records(files_df, B_ORDERS).select(
        "file_id",
        "record_no",
        "order_id",
        expr("customer_key AS customer_id"),
        expr("employee_key AS employee_id"),
        "order_date",
        "freight_cost",
        freight_tax_rate("freight_cost").alias("tax_rate"),
        "order_status",
    )
