"""Bring the stored warehouse up to a later, complete export of both systems, without re-keying it.

A full refresh would move B's keys whenever A has grown, and number all lines anew. Here members are matched by
their system and id, and lines by their members and values. What matches keeps its key, so extracts and reports
that were made earlier still point at the same things.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from starmart.concurrency import map_concurrently, run_concurrently
from starmart.errors import StarmartError
from starmart.functions.aggregates import total
from starmart.functions.money import line_revenue, purchase_cost
from starmart.operators.conform import union_all
from starmart.operators.differences import compare_copies, find_surplus_keys
from starmart.operators.hot_keys import (
    MIN_COUNTED_HOT_ROWS,
    repeat_rows,
    measure_salt_factors,
    salted_join,
)
from starmart.operators.keysets import KeySet, anti_join_in_parts
from starmart.plans.dimensions import (
    LINEAGE_COLUMNS,
    OVERFLOW_KEY_OFFSET,
    map_a_id_to_key,
    placeholder_employee,
)
from starmart.plans.feeds import get_feeds
from starmart.plans.star import StarPlan
from starmart.quality.constraints import build_bad_row_condition
from starmart.schema import (
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_PURCHASES,
    FACT_SALES,
    FACTS,
    MONEY,
    Dimension,
    Fact,
)
from starmart.scratch import stage
from starmart.sources.exports import Sources
from starmart.sources.store import Snapshot, TableStore, Transaction
from starmart.warehouse.incremental import (
    MONTHLY_SALES,
    read_stored_offsets,
    raise_if_streamed,
    update_monthly_totals,
)
from starmart.warehouse.refresh import last_order_ids
from starmart.warehouse.tables import (
    get_last_fact_key,
    load_table,
    read_dimension_members,
)

log = logging.getLogger(__name__)

MEMBER_CHANGES = "member_changes"

_AMOUNT_LABELS = {FACT_SALES: "revenue", FACT_PURCHASES: "purchase_cost"}


class BadRowsError(StarmartError):
    """Raised when the incoming export has rows that violate a not-null or length constraint."""


def sync_warehouse(
    sources: Sources, store: TableStore, block_on_bad_rows: bool = False
) -> DataFrame:
    """Update the six stored tables to match `sources`, preserving existing keys, and return `member_changes`.

    Bad rows are reported before any write, and are loaded unless `block_on_bad_rows` is set. All changes are
    committed atomically, so a failed run changes nothing and reruns are idempotent.
    """
    spark, plan = sources.spark, StarPlan(sources)
    with store.transaction() as transaction:
        offsets = read_stored_offsets(transaction, DIMENSIONS)
        for fact in FACTS:
            raise_if_streamed(transaction, fact)
        run_concurrently(spark, sources.census, lambda: plan.keys)
        members = map_concurrently(
            spark,
            lambda dim: _diff_members(transaction, plan, dim, offsets[dim]),
            DIMENSIONS,
        )
        lines = map_concurrently(
            spark,
            lambda fact: _diff_fact_lines(transaction, plan, fact, members, offsets),
            FACTS,
        )
        _report_bad_rows(members, lines, block_on_bad_rows)

        map_concurrently(
            spark,
            lambda dim: _merge_members(transaction, dim, members[dim]),
            DIMENSIONS,
        )
        map_concurrently(
            spark,
            lambda fact: _apply_fact_changes(transaction, fact, lines[fact]),
            FACTS,
        )
        for fact in FACTS:
            transaction.marks(fact.name)["last_order_ids"] = last_order_ids(
                sources, fact
            )
        if transaction.has(MONTHLY_SALES):
            transaction.marks(FACT_SALES.name).pop("totalled_through_key", None)
            update_monthly_totals(transaction)
        return transaction.replace(
            MEMBER_CHANGES, member_changes(transaction, members, lines)
        )


def member_changes(
    warehouse: Snapshot,
    members: Mapping[Dimension, DataFrame],
    lines: Mapping[Fact, DataFrame],
) -> DataFrame:
    """Return one row per member present before or after a sync, by `dimension`, `source_system` and `source_id`.

    Each row has the `action` taken, the `kept_key` of a retained member, `lines_added` and `lines_removed`, plus
    the `name`, `line_count`, `revenue` and `purchase_cost` read back from the warehouse.
    """

    def unpivot_foreign_keys(
        fact: Fact, df: DataFrame, *metric_exprs: str
    ) -> DataFrame:
        stack_args = ", ".join(
            f"'{dim.name}', {dim.foreign_key}" for dim in fact.dimensions
        )
        return df.selectExpr(
            f"stack({len(fact.dimensions)}, {stack_args}) AS (dimension, member_key)",
            *metric_exprs,
        )

    def describe_members(dimension: Dimension) -> DataFrame:
        name_col = "product_name" if dimension is DIM_PRODUCT else "company"
        stored = warehouse.read(dimension.name).selectExpr(
            dimension.key, f"{dimension.key} kept", f"{name_col} AS name"
        )
        return (
            members[dimension]
            .join(stored, dimension.key, "left")
            .selectExpr(
                f"'{dimension.name}' AS dimension",
                f"{dimension.key} AS member_key",
                *LINEAGE_COLUMNS,
                "action",
                "if(action = 'inserted', NULL, kept) AS kept_key",
                "name",
            )
        )

    deltas = [
        unpivot_foreign_keys(
            fact, lines[fact], "missing AS lines_added", "surplus AS lines_removed"
        )
        for fact in FACTS
    ]
    current_lines = [
        unpivot_foreign_keys(
            fact,
            warehouse.read(fact.name),
            "1L AS line_count",
            f"{fact.amount} AS {label}",
        )
        for fact, label in _AMOUNT_LABELS.items()
    ]
    counts = (
        total(name, "bigint").alias(name)
        for name in ("lines_added", "lines_removed", "line_count")
    )
    amounts = (total(label).alias(label) for label in _AMOUNT_LABELS.values())
    join_keys = ["dimension", "member_key"]
    metrics = (
        union_all([*deltas, *current_lines]).groupBy(*join_keys).agg(*counts, *amounts)
    )
    changes = union_all(map(describe_members, DIMENSIONS)).join(
        metrics, join_keys, "left"
    )
    return changes.withColumns(
        {name: coalesce(name, lit(0)) for name in metrics.columns[2:]}
    ).drop("member_key")


def _diff_members(
    warehouse: Snapshot, plan: StarPlan, dimension: Dimension, offset: int
) -> DataFrame:
    """Return each stored or incoming member with its stable key, incoming values, `later_key` and merge `action`."""
    key = dimension.key
    values = struct(*dimension.value_names)
    stored = read_dimension_members(warehouse, dimension)
    previous = stored.select(
        *LINEAGE_COLUMNS, col(key).alias("stored_key"), values.alias("before")
    )
    joined = (
        plan.traced(dimension)
        .withColumnRenamed(key, "later_key")
        .join(previous, LINEAGE_COLUMNS, "full")
    )

    # A full load can map an unmatched id into the other system's key range, where its placeholder keeps that key.
    occupied_keys = KeySet(
        stage(stored.where(col(key) != _derive_default_key(offset)).select(key))
    )
    joined = occupied_keys.flag(
        joined.withColumn("usual_key", _derive_default_key(offset)),
        "usual_key",
        "is_taken",
    )
    unused_key = col("usual_key") + when(
        col("is_taken"), -2 * OVERFLOW_KEY_OFFSET
    ).otherwise(0)
    keyed = joined.withColumn(key, coalesce("stored_key", unused_key))
    if dimension is DIM_EMPLOYEE:
        placeholder_name = when(
            col("is_placeholder"), placeholder_employee(col(key))["last_name"]
        )
        keyed = keyed.withColumn("last_name", coalesce(placeholder_name, "last_name"))

    action = (
        when(isnull("stored_key"), "inserted")
        .when(isnull("later_key"), "deleted")
        .when(col("before") == values, "unchanged")
        .otherwise("updated")
    )
    return stage(
        keyed.select(
            *dimension.column_names,
            *LINEAGE_COLUMNS,
            "later_key",
            action.alias("action"),
        )
    )


def _derive_default_key(offset: int) -> Column:
    """Derive a member's default key, which is unique per source system and source id."""
    b_key = expr(
        f"try_add(source_id, if(source_id < 0, -{OVERFLOW_KEY_OFFSET}, {offset:d}))"
    )
    return when(
        col("source_system") == "A", map_a_id_to_key("source_id", offset)
    ).otherwise(b_key)


def _diff_fact_lines(
    warehouse: Snapshot,
    plan: StarPlan,
    fact: Fact,
    members: Mapping[Dimension, DataFrame],
    offsets: Mapping[Dimension, int],
) -> DataFrame:
    """Diff stored and incoming fact rows with `compare_copies`, keeping those that differ or violate a constraint."""
    incoming = plan.fact(fact)
    for dim in fact.dimensions:
        incoming = _remap_foreign_key(
            incoming, dim, members[dim], plan.keys.offsets[dim], offsets[dim]
        )
    stored = warehouse.read(fact.name)
    sides = (
        _strip_derivable_amounts(df, fact)
        for df in (stored, incoming.select(*fact.value_names))
    )
    diff = _restore_derivable_amounts(
        compare_copies(
            *sides, fact.key, _choose_order_grouping_columns(stored, plan, fact)
        ),
        fact,
    )
    return stage(
        diff.where(f"missing + surplus > 0 OR {build_bad_row_condition(fact)}")
    )


def _strip_derivable_amounts(lines: DataFrame, fact: Fact) -> DataFrame:
    """Replace amounts that can be recomputed exactly from other columns with a flag, to reduce shuffle size."""
    flagged = lines.withColumn(
        "is_usual", col(fact.amount).eqNullSafe(_derive_amount(fact))
    )
    return flagged.withColumn(fact.amount, when(~col("is_usual"), col(fact.amount)))


def _restore_derivable_amounts(lines: DataFrame, fact: Fact) -> DataFrame:
    amount = when(col("is_usual"), _derive_amount(fact)).otherwise(col(fact.amount))
    return lines.withColumn(fact.amount, amount).drop("is_usual")


def _derive_amount(fact: Fact) -> Column:
    if fact is FACT_PURCHASES:
        return purchase_cost("unit_cost", "quantity")
    return line_revenue("unit_price", "quantity", f"try_cast(discount AS {MONEY})")


def _choose_order_grouping_columns(
    stored: DataFrame, plan: StarPlan, fact: Fact
) -> list[str]:
    """Return columns shared by all lines of an order, or an empty list if partitioning by them would cause skew."""
    if any(
        salt_factors is not None
        for feed in get_feeds(fact)
        for salt_factors in plan.hot_orders(feed)
    ):
        return []
    columns = [fact.date_column, fact.party.foreign_key]
    combined = union_all(
        df.select(*columns) for df in (stored, *map(plan.headers, get_feeds(fact)))
    )
    return (
        columns
        if measure_salt_factors(combined.dropna(), columns, MIN_COUNTED_HOT_ROWS)
        is None
        else []
    )


def _remap_foreign_key(
    lines: DataFrame,
    dimension: Dimension,
    members: DataFrame,
    incoming_offset: int,
    stored_offset: int,
) -> DataFrame:
    """Remap a foreign key from the incoming offset to the stored one, joining only for keys that a shift gets wrong."""

    def shift_key(key: str) -> Column:
        return when(
            col(key) >= incoming_offset, col(key) - incoming_offset + stored_offset
        ).otherwise(map_a_id_to_key(key, stored_offset))

    key = dimension.foreign_key
    exceptions = members.where(col(dimension.key) != shift_key("later_key"))
    if exceptions.isEmpty():
        return lines.withColumn(key, shift_key(key))
    key_overrides = stage(
        exceptions.selectExpr(f"later_key AS {key}", f"{dimension.key} AS lasting_key")
    )
    joined = salted_join(lines, key_overrides, [key], struct(*lines.columns), "left")
    return joined.withColumn(key, coalesce("lasting_key", shift_key(key))).drop(
        "lasting_key"
    )


def _report_bad_rows(
    members: Mapping[Dimension, DataFrame],
    lines: Mapping[Fact, DataFrame],
    block_on_bad_rows: bool,
) -> None:
    diffs = {
        dim: df.withColumn("wanted", lit(1)) for dim, df in members.items()
    } | dict(lines)
    bad_rows = union_all(
        df.where(build_bad_row_condition(table)).select(
            lit(table.name).alias("table_name"), "wanted"
        )
        for table, df in diffs.items()
    )
    counts = sorted(
        bad_rows.where("wanted > 0").groupBy("table_name").sum("wanted").collect()
    )
    if counts:
        summary = ", ".join(f"{count} in {name}" for name, count in counts)
        if block_on_bad_rows:
            raise BadRowsError(
                f"The warehouse is left as it is, because the later export has bad rows: {summary}."
            )
        log.warning("The later export has bad rows: %s.", summary)


def _merge_members(
    transaction: Transaction, dimension: Dimension, members: DataFrame
) -> None:
    metadata = transaction.marks(dimension.name)
    load_table(transaction, dimension, members.where("action <> 'deleted'"))
    transaction.marks(dimension.name).update(metadata)


def _apply_fact_changes(transaction: Transaction, fact: Fact, diff: DataFrame) -> None:
    """Apply deletes and inserts, rewriting only the year partitions with deletes. Deleted keys are never reused."""
    transaction.marks(fact.name)["last_key"] = get_last_fact_key(transaction, fact)
    years_with_deletes = (
        diff.where("surplus > 0").select(F.year(fact.date_column)).distinct()
    )
    if years := {year for (year,) in years_with_deletes.collect()}:
        stored = transaction.read_partitions(fact.name, years)
        deleted_keys = stage(find_surplus_keys(stored, diff, fact.key))
        transaction.replace_partitions(
            fact.name, years, *anti_join_in_parts(stored, fact.key, deleted_keys)
        )
    load_table(
        transaction,
        fact,
        repeat_rows(diff.select(*fact.value_names, "missing"), "missing"),
        append=True,
    )
