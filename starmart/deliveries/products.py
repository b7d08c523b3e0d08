"""Process both systems' product files: conforming, validated staging, price history and the product master.

A delivered product is keyed by `source_system` and `source_id`, its natural key in that system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
)

from starmart.deliveries.extract import (
    RECORD_VERSION,
    conform_records,
    latest_first_ordering,
)
from starmart.functions.aggregates import total
from starmart.operators.conform import drop_incomplete, union_all
from starmart.operators.ranking import first_per_key
from starmart.plans.dimensions import lookup_category, read_b_members
from starmart.quality.constraints import build_row_rules
from starmart.schema import DIM_PRODUCT
from starmart.scratch import cached, checkpoint
from starmart.sources.exports import Sources
from starmart.sources.layouts import A_PRODUCTS, B_PRODUCTS
from starmart.sources.ranges import RangePartitionedTable
from starmart.sources.store import TableStore, Transaction

PRODUCT_KEY = ("source_system", "source_id")
STAGED_PRODUCTS = "staged_products"
PRICE_HISTORY = "product_price_history"
PRODUCT_MASTER = "product_master"


def conform_product_records(files_df: DataFrame, sources: Sources) -> DataFrame:
    """Conform records with a parseable id to the product dimension schema. `sources` provides B's categories."""
    system_b_df = lookup_category(conform_records(files_df, B_PRODUCTS), sources)
    return _with_source_key(
        {"A": conform_records(files_df, A_PRODUCTS), "B": system_b_df}, *RECORD_VERSION
    )


def _with_source_key(
    products_by_system: dict[str, DataFrame], *leading_exprs: str
) -> DataFrame:
    keyed_df = union_all(
        df.selectExpr(
            *leading_exprs,
            f"'{system}' AS source_system",
            "product_id AS source_id",
            *DIM_PRODUCT.value_names,
        )
        for system, df in products_by_system.items()
    )
    return drop_incomplete(keyed_df, ["source_id"])


def validate_files(records_df: DataFrame) -> DataFrame:
    """Count each file's records, duplicate-key rows and rows exceeding a length limit, and derive its `status`."""
    exceeds_max_length = expr(" OR ".join(build_row_rules(DIM_PRODUCT).values()))
    key_counts_df = records_df.groupBy("file_id", "source_id").agg(
        count("*").alias("copies"), count_if(exceeds_max_length).alias("too_long")
    )
    file_counts_df = key_counts_df.groupBy("file_id").agg(
        total("copies", "bigint").alias("record_count"),
        total(expr("if(copies > 1, copies, 0)"), "bigint").alias("duplicate_key_rows"),
        total("too_long", "bigint").alias("too_long_rows"),
    )
    return file_counts_df.withColumn(
        "status",
        expr("if(duplicate_key_rows + too_long_rows > 0, 'blocked', 'loaded')"),
    )


def load_valid_files(records_df: DataFrame, store: TableStore) -> DataFrame:
    """Append valid files to the staging table. Any violation of the dimension's constraints rejects the whole file.

    Files that are already staged are skipped. Returns the `validate_files` report with each file's
    `stored_rows`, counted by reading back the staging table.
    """
    records_df = checkpoint(records_df)
    validation_df = checkpoint(validate_files(records_df))
    with store.transaction() as transaction:
        if not transaction.has(STAGED_PRODUCTS):
            transaction.create(STAGED_PRODUCTS, records_df.schema)
        staged_files_df = transaction.read(STAGED_PRODUCTS).select("file_id").distinct()
        pending_files_df = validation_df.where("status = 'loaded'").join(
            staged_files_df, "file_id", "left_anti"
        )
        transaction.append(
            STAGED_PRODUCTS, records_df.join(pending_files_df, "file_id", "left_semi")
        )
    stored_counts_df = (
        transaction.read(STAGED_PRODUCTS)
        .groupBy("file_id")
        .agg(count("*").alias("stored_rows"))
    )
    return validation_df.join(stored_counts_df, "file_id", "left").fillna(
        {"stored_rows": 0}
    )


def build_price_history(records_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 list price history, with each version valid from its export time until the next version.

    Price changes are detected in windows partitioned by product and day. Cross-day state comes from one summary
    row per day, which limits skew: even a product present in every file never has its full history in one window.
    """
    day_key = [*PRODUCT_KEY, "day"]
    intraday_window = Window.partitionBy(*day_key).orderBy("exported_at")
    prices_df = first_per_key(
        records_df.where("list_price IS NOT NULL"),
        [*PRODUCT_KEY, "exported_at"],
        latest_first_ordering(),
    )
    price_changes_df = checkpoint(
        prices_df.selectExpr(
            *PRODUCT_KEY, "date(exported_at) AS day", "exported_at", "list_price"
        )
        .withColumn("before", lag("list_price").over(intraday_window))
        .where("NOT list_price <=> before")
        .withColumns(
            {
                "step": row_number().over(intraday_window),
                "next_step_at": lead("exported_at").over(intraday_window),
            }
        )
    )
    return (
        price_changes_df.join(
            _summarize_daily_price_versions(price_changes_df), day_key
        )
        .where("step > carried_over")
        .selectExpr(
            *PRODUCT_KEY,
            "int(earlier_versions + step - carried_over) AS version_no",
            "list_price",
            "exported_at AS valid_from",
            "coalesce(next_step_at, next_version_at) AS valid_to",
        )
    )


def _summarize_daily_price_versions(price_changes_df: DataFrame) -> DataFrame:
    """For each product and day, count the `earlier_versions` and find when the first version on a later day starts.

    `carried_over` is 1 if the day's opening price equals the previous closing price, otherwise 0.
    """
    product_window = Window.partitionBy(*PRODUCT_KEY).orderBy("day")
    daily_df = price_changes_df.groupBy(*PRODUCT_KEY, "day").agg(
        count("*").alias("steps"),
        min_by("list_price", "step").alias("opening_price"),
        max_by("list_price", "step").alias("closing_price"),
        F.min("exported_at").alias("first_step_at"),
        F.min("next_step_at").alias("second_step_at"),
    )
    carried_over = (
        lag("closing_price")
        .over(product_window)
        .eqNullSafe(col("opening_price"))
        .cast("int")
    )
    version_count = expr("steps - carried_over")
    first_version_at = expr("if(carried_over = 1, second_step_at, first_step_at)")
    later_days_window = (
        Window.partitionBy(*PRODUCT_KEY)
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_df.withColumn("carried_over", carried_over).withColumns(
        {
            "earlier_versions": F.sum(version_count).over(product_window)
            - version_count,
            "next_version_at": F.min(first_version_at).over(later_days_window),
        }
    )


def initialize_product_master(transaction: Transaction, sources: Sources) -> None:
    """Seed the product master from the catalogues if it does not exist. Any delivery supersedes the seed rows."""
    if transaction.has(PRODUCT_MASTER):
        return
    system_b_df = read_b_members(sources, DIM_PRODUCT, DIM_PRODUCT.column_names)
    null_version_exprs = (
        "CAST(NULL AS timestamp_ntz) exported_at",
        "bigint(NULL) file_id",
        "int(NULL) record_no",
    )
    seed_df = _with_source_key(
        {"A": sources.read(A_PRODUCTS), "B": system_b_df}, *null_version_exprs
    )
    RangePartitionedTable.like(
        seed_df, transaction, PRODUCT_MASTER, "source_id"
    ).lay_out(seed_df)


def merge_into_master(transaction: Transaction, records_df: DataFrame) -> None:
    """Upsert each product's latest record. Stored versions stop late-arriving files from overwriting newer data.

    Only products in `records_df` are ranked, and only the id range partitions containing them are rewritten.
    """
    with cached(
        first_per_key(records_df, PRODUCT_KEY, latest_first_ordering())
    ) as changes_df:

        def upsert_changes(existing_df: DataFrame) -> DataFrame:
            candidates_df = existing_df.join(
                changes_df, list(PRODUCT_KEY), "left_semi"
            ).unionByName(changes_df)
            unaffected_df = existing_df.join(changes_df, list(PRODUCT_KEY), "left_anti")
            return unaffected_df.unionByName(
                first_per_key(candidates_df, PRODUCT_KEY, latest_first_ordering())
            )

        RangePartitionedTable(transaction, PRODUCT_MASTER, "source_id").change(
            changes_df, upsert_changes
        )
