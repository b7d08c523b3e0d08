"""Read a later snapshot: a second full export of both systems, combined into four landing tables.

Each row has a unique `row_id` and a `table_name` identifying its original landing table. There are no change
flags: unchanged rows are exported again and deleted rows are absent. The code lists are not re-exported.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, max_by, struct, when, xxhash64

from starmart.concurrency import map_concurrently
from starmart.files import Folder, get_total_size_bytes
from starmart.operators.hot_keys import repeat_rows
from starmart.operators.keysets import build_key_set
from starmart.scratch import stage
from starmart.sources.exports import Sources
from starmart.sources.landing import open_landing_sources, read_landing_table
from starmart.sources.layouts import Export

_LINES_TABLE = "later_lines"


@dataclass(frozen=True)
class _SnapshotTableSpec:
    """A landing table's `columns` (id first) in the combined table `stack`, with any aliases there in `renamed`."""

    stack: str
    columns: str
    renamed: dict[str, str] = field(default_factory=dict)

    @property
    def stacked_names(self) -> dict[str, str]:
        return {name: self.renamed.get(name, name) for name in self.columns.split()}


_SNAPSHOT_TABLE_SPECS = {
    "a_products": _SnapshotTableSpec(
        "later_products",
        "id product_code product_name category standard_cost list_price reorder_level",
    ),
    "b_products": _SnapshotTableSpec(
        "later_products",
        "product_id product_name category_id unit_price reorder_level",
        {"product_id": "b_product_id"},
    ),
    "a_contacts": _SnapshotTableSpec(
        "later_contacts",
        "id kind company last_name first_name job_title city country_region",
    ),
    "b_contacts": _SnapshotTableSpec(
        "later_contacts",
        "id kind company_name contact_name first_name last_name title city country",
        {"id": "b_id"},
    ),
    "a_orders": _SnapshotTableSpec(
        "later_orders",
        "order_id employee_id customer_id order_date shipping_fee status_id",
    ),
    "a_purchase_orders": _SnapshotTableSpec(
        "later_orders", "purchase_order_id supplier_id created_by creation_date"
    ),
    "b_orders": _SnapshotTableSpec(
        "later_orders",
        "order_id customer_id employee_id order_date freight status",
        {
            "order_id": "b_order_id",
            "customer_id": "b_customer_id",
            "employee_id": "b_employee_id",
        },
    ),
    "a_order_details": _SnapshotTableSpec(
        _LINES_TABLE, "id order_id product_id quantity unit_price discount"
    ),
    "a_purchase_details": _SnapshotTableSpec(
        _LINES_TABLE,
        "id purchase_order_id product_id quantity unit_cost",
        {"id": "purchase_line_id"},
    ),
    "b_order_details": _SnapshotTableSpec(
        _LINES_TABLE,
        "order_id product_id unit_price quantity discount",
        {"order_id": "b_order_id", "product_id": "b_product_id"},
    ),
}
_KEEP_DUPLICATES_TABLE = "b_orders"


def open_snapshot_sources(spark: SparkSession, folder: str) -> Sources:
    """Open the exports of the later snapshot in a landing folder.

    All order lines are kept. Dimension members and headers with a null id are dropped, and the rest are deduplicated
    by id, keeping the highest `row_id`. System B's headers retain their duplicate count, as they do elsewhere.
    """
    table_names = {spec.stack for spec in _SNAPSHOT_TABLE_SPECS.values()}
    if missing := sorted(
        name for name in table_names if not Folder(spark, folder).has(f"{name}.parquet")
    ):
        raise FileNotFoundError(
            f"The snapshot in {folder} is incomplete: it lacks {', '.join(missing)}"
        )
    tables = map_concurrently(
        spark,
        lambda name: _read_latest_rows(spark, folder, name),
        table_names - {_LINES_TABLE},
    )
    tables[_LINES_TABLE] = read_landing_table(spark, folder, _LINES_TABLE)
    code_lists = open_landing_sources(spark, folder)

    def open_export(export: Export) -> DataFrame | None:
        spec = _SNAPSHOT_TABLE_SPECS.get(export.landing_table)
        if spec is None:
            return code_lists.raw(export) if code_lists.has(export) else None
        df = tables[spec.stack].where(col("table_name") == export.landing_table)
        if export.landing_table == _KEEP_DUPLICATES_TABLE:
            df = repeat_rows(df, "copies")
        df = df.select(*spec.stacked_names.values()).toDF(*spec.stacked_names)
        return df.where(export.landing_filter) if export.landing_filter else df

    return Sources(
        spark,
        open_export,
        get_total_size_bytes(spark, [f"{folder}/{_LINES_TABLE}.parquet"]),
    )


def _read_latest_rows(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Return the latest row per export, kind and id in a combined table, with each key's row count in `copies`.

    Most ids are unique, so their rows need no shuffle. Duplicates are detected by hash, then grouped by the full key.
    """
    df = read_landing_table(spark, folder, table)
    id_cols = {
        name: next(iter(spec.stacked_names.values()))
        for name, spec in _SNAPSHOT_TABLE_SPECS.items()
        if spec.stack == table
    }
    id_expr = coalesce(
        *(
            when(col("table_name") == name, col(id_cols[name]).cast("string"))
            for name in id_cols
        )
    )
    key_cols = [
        "table_name",
        "own_id",
        *(name for name in df.columns if name == "kind"),
    ]
    keyed_df = (
        df.withColumn("own_id", id_expr)
        .dropna(subset=key_cols)
        .withColumn("id_hash", xxhash64(*key_cols))
    )

    def deduplicate(input_df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.columns), "row_id").alias("latest")
        return (
            input_df.groupBy(*key_cols)
            .agg(latest_row, count("*").alias("copies"))
            .select("latest.*", "copies")
        )

    duplicate_hashes = build_key_set(
        stage(keyed_df.groupBy("id_hash").count().where("count > 1"))
    )
    if not duplicate_hashes.is_broadcast:
        return stage(deduplicate(keyed_df), partition_by="table_name")
    unique_df = duplicate_hashes.drop(keyed_df, "id_hash").selectExpr(
        *df.columns, "1L AS copies"
    )
    return stage(
        unique_df.union(deduplicate(duplicate_hashes.keep(keyed_df, "id_hash"))),
        partition_by="table_name",
    )
