"""Upsert system B's delivered customer files into the stored customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from starmart.deliveries.extract import conform_records, latest_first_ordering
from starmart.operators.conform import drop_incomplete, shift_keys
from starmart.operators.ranking import first_per_key
from starmart.schema import DIM_CUSTOMER, Table
from starmart.sources.layouts import B_CUSTOMERS
from starmart.sources.store import TableStore
from starmart.warehouse.tables import load_table

CUSTOMER_CHANGES = "customer_changes"


def merge_customer_files(files_df: DataFrame, store: TableStore) -> DataFrame:
    """Upsert customers into the dimension; the latest record overwrites the whole row (SCD Type 1).

    Each customer's latest record is kept in a state table, so the merge is idempotent and independent of file
    arrival order. Returns the stored dimension with the `action` that this run applied to each row.
    """
    key = DIM_CUSTOMER.key
    records_df = drop_incomplete(
        conform_records(files_df, B_CUSTOMERS, DIM_CUSTOMER.column_names), [key]
    )
    with store.transaction() as transaction:
        existing_df = transaction.read(DIM_CUSTOMER.name)
        metadata = transaction.marks(DIM_CUSTOMER.name)
        if transaction.has(CUSTOMER_CHANGES):
            records_df = records_df.unionByName(transaction.read(CUSTOMER_CHANGES))
        latest_df = transaction.replace(
            CUSTOMER_CHANGES, first_per_key(records_df, [key], latest_first_ordering())
        )
        changes_df = drop_incomplete(
            shift_keys(DIM_CUSTOMER.typed(latest_df), {key: metadata["key_offset"]}),
            [key],
        )
        merged_df = load_table(
            transaction,
            DIM_CUSTOMER,
            existing_df.join(changes_df, key, "left_anti").unionByName(changes_df),
        )
        transaction.marks(DIM_CUSTOMER.name).update(metadata)
    return with_merge_actions(existing_df, merged_df, DIM_CUSTOMER)


def with_merge_actions(
    before_df: DataFrame, after_df: DataFrame, table: Table
) -> DataFrame:
    """Add an `action` column to `after_df` by comparing it with `before_df`: `inserted`, `updated` or `unchanged`."""
    values = struct(*table.value_names)
    joined_df = after_df.join(
        before_df.select(table.key, values.alias("before")), table.key, "left"
    )
    action = (
        when(isnull("before"), "inserted")
        .when(col("before") == values, "unchanged")
        .otherwise("updated")
    )
    return joined_df.select(*table.column_names, action.alias("action"))
