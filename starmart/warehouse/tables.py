"""The six stored warehouse tables: creating, loading, emptying and summarising them."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when, year

from starmart.files import get_total_size_bytes
from starmart.functions.aggregates import safe_ratio, total
from starmart.operators.conform import union_all
from starmart.operators.numbering import assign_surrogate_keys
from starmart.plans.dimensions import LINEAGE_COLUMNS, OVERFLOW_KEY_OFFSET
from starmart.plans.measures import LINES, REVENUE, count_lines_where
from starmart.plans.views import FactView, TableView
from starmart.schema import (
    DIMENSIONS,
    FACT_SALES,
    FACTS,
    MONEY_TOTAL,
    TABLES,
    Dimension,
    Fact,
    Table,
)
from starmart.session import (
    tune_shuffle_partitions,
    get_shuffle_partitions,
    create_local_dataframe,
)
from starmart.sources.store import Snapshot, TableStore, Transaction

# Each task writes one file per year. Coalescing several partitions avoids small files without a shuffle.
PARTITIONS_PER_WRITER = 8
# Each write task first sorts its rows by year, and would spill with many more rows than this.
ROWS_PER_WRITER = 2_000_000


class StoredStar:
    """A star schema of materialized tables, fetched by name with `read`. `get_years` gives a fact's years, if known."""

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        get_years: Callable[[str], set[int] | None] = lambda name: None,
    ) -> None:
        self.read = read
        self._years_of = get_years

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self.read(dimension.name)

    def members(self, dimension: Dimension) -> DataFrame:
        return self.read(dimension.name)

    def fact(self, fact: Fact) -> DataFrame:
        return self.read(fact.name)

    def view(self, fact: Fact) -> TableView:
        return TableView(
            self, self.fact(fact), fact.date_column, self._years_of(fact.name)
        )


def read_star_snapshot(store: TableStore) -> StoredStar:
    """Return a snapshot of the warehouse, isolated from loads that commit later."""
    snapshot = store.snapshot()
    if snapshot.has(FACT_SALES.name):
        tune_shuffle_partitions(
            store.spark,
            get_total_size_bytes(store.spark, snapshot.folders(FACT_SALES.name)),
        )
    return StoredStar(cache(snapshot.read), snapshot.partition_values)


def create_table(transaction: Transaction, table: Table) -> None:
    """Create or replace `table` as an empty table.

    Facts are partitioned by `year`, which nearly every report filters on. Dimensions get hidden lineage columns.
    """
    if isinstance(table, Fact):
        transaction.create(table.name, f"{table.ddl}, year int", partition_by="year")
    else:
        transaction.create(
            table.name,
            f"{table.ddl}, source_system string, source_id bigint",
            hidden=LINEAGE_COLUMNS,
        )


def ensure_warehouse(store: TableStore) -> list[Table]:
    """Create and return the missing tables, leaving existing ones unchanged."""
    with store.transaction() as transaction:
        missing = [table for table in TABLES if not transaction.has(table.name)]
        for table in missing:
            create_table(transaction, table)
    return missing


def clear_warehouse(store: TableStore) -> dict[str, int]:
    """Truncate the facts and then the dimensions, and return the number of rows removed per table."""
    with store.transaction() as transaction:
        removed = get_row_counts(transaction)
        for table in (*FACTS, *DIMENSIONS):
            create_table(transaction, table)
    return removed


def reset_warehouse(store: TableStore) -> DataFrame:
    """Create missing tables and truncate all tables. Return `action`, `rows_removed` and `rows_left` per table."""
    created = ensure_warehouse(store)
    removed = clear_warehouse(store)
    remaining = get_row_counts(store.snapshot())
    rows = [
        (
            t.name,
            "created" if t in created else "kept",
            removed[t.name],
            remaining[t.name],
        )
        for t in TABLES
    ]
    schema = "table_name string, action string, rows_removed bigint, rows_left bigint"
    return create_local_dataframe(store.spark, rows, schema)


def load_table(
    transaction: Transaction, table: Table, df: DataFrame, append: bool = False
) -> DataFrame:
    """Overwrite or append to `table` using its declared types, and return the written rows as stored.

    Fact rows without a key column get surrogate keys that continue from the last one assigned. Dimension lineage
    columns are stored when present.
    """
    if not (append and transaction.has(table.name)):
        create_table(transaction, table)
    if not isinstance(table, Fact):
        null_lineage = {
            name: lit(None) for name in LINEAGE_COLUMNS if name not in df.columns
        }
        return transaction.append(table.name, df.withColumns(null_lineage)).drop(
            *LINEAGE_COLUMNS
        )
    last_key = get_last_fact_key(transaction, table)
    if table.key not in df.columns:
        df = assign_surrogate_keys(df, table.key, after=last_key)
    spark = transaction.spark
    num_writers = max(
        spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark) // PARTITIONS_PER_WRITER,
    )
    num_writers = max(num_writers, df.count() // ROWS_PER_WRITER)
    written = transaction.append(
        table.name, df.withColumn("year", year(table.date_column)).coalesce(num_writers)
    )
    if append:
        transaction.marks(table.name)["last_key"] = max(
            last_key, _compute_max_key(written, table)
        )
    return written


def read_dimension_members(warehouse: Snapshot, dimension: Dimension) -> DataFrame:
    """Read a stored dimension with its lineage columns, inferring missing lineage from the key."""
    key = col(dimension.key)
    offset = get_key_offsets(warehouse, [dimension])[dimension]
    members = warehouse.read(dimension.name, with_hidden=True)
    is_system_b = key.between(offset, OVERFLOW_KEY_OFFSET - 1)
    inferred_lineage = {
        "source_system": when(is_system_b, "B").otherwise("A"),
        "source_id": key
        - when(is_system_b, offset)
        .when(key >= OVERFLOW_KEY_OFFSET, OVERFLOW_KEY_OFFSET)
        .otherwise(0),
    }
    return members.withColumns(
        {name: coalesce(name, value) for name, value in inferred_lineage.items()}
    )


def get_key_offsets(
    warehouse: Snapshot, tables: Iterable[Table]
) -> dict[Dimension, int]:
    """Return the offsets applied to B's ids when `tables` were built, ignoring tables that are not loaded."""
    offsets = {}
    for table in (table for table in tables if warehouse.has(table.name)):
        metadata = warehouse.marks(table.name)
        offsets |= metadata.get("key_offsets", {table.name: metadata.get("key_offset")})
    return {
        dim: offsets[dim.name]
        for dim in DIMENSIONS
        if offsets.get(dim.name) is not None
    }


def get_last_fact_key(snapshot: Snapshot, fact: Fact) -> int:
    """Return the highest surrogate key assigned, or 0. Appends record it in table metadata to avoid a later scan."""
    recorded_key = snapshot.marks(fact.name).get("last_key")
    if recorded_key is not None or not snapshot.folders(fact.name):
        return recorded_key or 0
    return _compute_max_key(snapshot.read(fact.name), fact)


def _compute_max_key(df: DataFrame, table: Table) -> int:
    return df.agg(F.max(table.key)).collect()[0][0] or 0


def get_row_counts(snapshot: Snapshot) -> dict[str, int]:
    """Return the row counts of the six tables by name, using a single job that reads no columns."""
    names = [table.name for table in TABLES]
    tagged_rows = union_all(
        snapshot.read(name).select(lit(index).alias("place"))
        for index, name in enumerate(names)
    )
    counts = dict(tagged_rows.groupBy("place").count().collect())
    return {name: counts.get(index, 0) for index, name in enumerate(names)}


def summarize_tables(read: Callable[[str], DataFrame]) -> DataFrame:
    """Return each table's `row_count`, `min_key`, `max_key` and, for facts, total `amount`."""

    def summarize_table(table: Table) -> DataFrame:
        amount = (
            total(table.amount)
            if isinstance(table, Fact)
            else lit(None).cast(MONEY_TOTAL)
        )
        return read(table.name).select(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(table.key).alias("min_key"),
            F.max(table.key).alias("max_key"),
            amount.alias("amount"),
        )

    return union_all(map(summarize_table, TABLES))


def summarize_sales_load(sales: FactView) -> DataFrame:
    """Return a one-row sales summary: line count, total and average revenue, and count of lines with freight tax."""
    measures = {
        "sales_rows": LINES,
        "total_revenue": REVENUE,
        "priced_lines": count_lines_where("total_revenue", isnotnull),
        "taxed_lines": count_lines_where("tax_rate", lambda rate: col(rate) > 0),
    }
    avg_revenue = safe_ratio(col("total_revenue"), col("priced_lines")).alias(
        "avg_revenue"
    )
    return sales.totals([], measures).select(
        "sales_rows", "total_revenue", avg_revenue, "taxed_lines"
    )
