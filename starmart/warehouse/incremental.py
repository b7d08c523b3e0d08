"""Incrementally load new orders into the stored fact tables.

New orders are detected by id rather than by date, because orders may arrive more than a year late.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.concurrency import map_concurrently
from starmart.errors import StarmartError
from starmart.operators.keysets import (
    compute_key_stats_by_table,
    build_key_sets,
    build_key_set_from_stats,
)
from starmart.plans.dimensions import OVERFLOW_KEY_OFFSET, MemberKeys, build_member_keys
from starmart.plans.feeds import get_feeds
from starmart.plans.measures import LINES, REVENUE, add_up
from starmart.plans.star import StarPlan
from starmart.schema import DIM_EMPLOYEE, FACT_SALES, Dimension, Fact, Table
from starmart.sources.exports import Sources
from starmart.sources.store import Snapshot, TableStore, Transaction
from starmart.warehouse.refresh import last_order_ids
from starmart.warehouse.tables import (
    StoredStar,
    create_table,
    get_last_fact_key,
    load_table,
    get_key_offsets,
)

MONTHLY_SALES = "monthly_sales"

_MONTHLY_MEASURES = {"line_count": LINES, "revenue": REVENUE}


def read_stored_offsets(
    warehouse: Snapshot, dimensions: Sequence[Dimension]
) -> dict[Dimension, int]:
    """Return the key offsets that the stored dimensions were built with.

    Recomputed offsets would shift whenever A gains a member, attributing B's sales to the wrong members.
    """
    offsets = get_key_offsets(warehouse, dimensions)
    if len(offsets) < len(dimensions):
        raise StarmartError(
            f"The dimensions in {warehouse.location} are not loaded; run a full refresh first."
        )
    return offsets


def read_stored_keys(
    warehouse: Snapshot, dimensions: Sequence[Dimension]
) -> MemberKeys:
    """Return the member keys of the stored dimensions."""
    offsets = read_stored_offsets(warehouse, dimensions)
    members = {dim: warehouse.read(dim.name) for dim in dimensions}
    key_stats = compute_key_stats_by_table(members)
    key_sets = {
        dim: build_key_set_from_stats(key_stats[dim], members[dim])
        for dim in dimensions
    }
    return MemberKeys(
        offsets,
        key_sets.get,
        [
            dim
            for dim in dimensions
            if (key_stats[dim].highest or 0) >= OVERFLOW_KEY_OFFSET
        ],
    )


def raise_if_streamed(warehouse: Snapshot, fact: Fact) -> None:
    if "last_batch" in warehouse.marks(fact.name):
        raise StarmartError(
            f"A stream feeds {fact.name}; loading it from exports too would double its lines."
        )


def append_new_members(
    transaction: Transaction, sources: Sources, dimensions: Sequence[Dimension]
) -> None:
    """Append the members in `sources` that are missing from the stored dimensions."""
    plan = StarPlan(
        sources,
        build_member_keys(sources, read_stored_offsets(transaction, dimensions)),
    )
    stored_keys = build_key_sets(
        {dim: transaction.read(dim.name) for dim in dimensions}
    )
    _append_in_parallel(
        transaction,
        {dim: stored_keys[dim].drop(plan.members(dim), dim.key) for dim in dimensions},
    )


def append_lines(transaction: Transaction, plan: StarPlan, fact: Fact) -> None:
    """Append the plan's rows for `fact` and a placeholder per unknown employee. `plan` must use the stored keys."""
    _append_in_parallel(
        transaction,
        {DIM_EMPLOYEE: plan.placeholders(get_feeds(fact)), fact: plan.fact(fact)},
    )
    transaction.marks(fact.name)["key_offsets"] = {
        dim.name: plan.keys.offsets[dim] for dim in fact.dimensions
    }


def _append_in_parallel(
    transaction: Transaction, rows_by_table: Mapping[Table, DataFrame]
) -> None:
    def append(table: Table) -> None:
        load_table(transaction, table, rows_by_table[table], append=True)

    map_concurrently(transaction.spark, append, rows_by_table)


def load_new_orders(
    sources: Sources, store: TableStore, facts: Sequence[Fact] = (FACT_SALES,)
) -> DataFrame:
    """Load new members and orders above each system's order id high-water mark. Return the monthly sales totals.

    The dimensions of `facts` must already be loaded. Fact rows, totals and the new high-water marks are
    committed atomically, so rerunning a completed or failed load is idempotent.
    """
    with store.transaction() as transaction:
        for fact in facts:
            _append_new_orders(transaction, sources, fact)
        update_monthly_totals(transaction)
    return transaction.read(MONTHLY_SALES)


def _append_new_orders(transaction: Transaction, sources: Sources, fact: Fact) -> None:
    if not transaction.has(fact.name):
        create_table(transaction, fact)
    raise_if_streamed(transaction, fact)
    watermarks = transaction.marks(fact.name).setdefault("last_order_ids", {})
    source_max_ids = last_order_ids(sources, fact)
    new_watermarks = {
        system: max_id
        for system, max_id in source_max_ids.items()
        if system not in watermarks or max_id > watermarks[system]
    }
    if new_watermarks:
        append_new_members(transaction, sources, fact.dimensions)
        keys = read_stored_keys(transaction, fact.dimensions)
        append_lines(
            transaction,
            StarPlan(_filter_new_orders(sources, fact, watermarks), keys),
            fact,
        )
        watermarks.update(new_watermarks)


def _filter_new_orders(
    sources: Sources, fact: Fact, watermarks: Mapping[str, int]
) -> Sources:
    """Filter out the headers and lines of already loaded orders. The predicate is pushed down to the scans."""
    filtered_exports = {
        export: sources.raw(export).where(
            sources.field(export, "order_id") > watermarks[feed.system]
        )
        for feed in get_feeds(fact)
        if feed.system in watermarks
        for export in feed.exports
    }
    return sources.replacing(filtered_exports)


def update_monthly_totals(transaction: Transaction) -> None:
    """Merge sales rows not yet aggregated into the monthly totals. After a full reload, recompute all totals."""
    metadata = transaction.marks(FACT_SALES.name)
    last_aggregated_key = metadata.get("totalled_through_key")
    last_key = get_last_fact_key(transaction, FACT_SALES)
    if last_aggregated_key == last_key:
        return
    sales = StoredStar(transaction.read).view(FACT_SALES)
    new_lines = sales.where(
        FACT_SALES.key, col(FACT_SALES.key) > (last_aggregated_key or 0)
    )
    totals = new_lines.totals(["month_start"], _MONTHLY_MEASURES)
    if last_aggregated_key:
        totals = add_up(
            totals.unionByName(transaction.read(MONTHLY_SALES)),
            ["month_start"],
            list(_MONTHLY_MEASURES),
        )
    transaction.replace(MONTHLY_SALES, totals)
    metadata["totalled_through_key"] = last_key
