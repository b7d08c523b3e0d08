"""Build the product, customer, supplier and employee dimensions from both source systems.

The systems assign IDs independently, so B's IDs are offset to avoid collisions with A's. There is no entity
resolution across systems: a company that exists in both remains two members.

A persisted warehouse keeps the offsets from its initial load. IDs from A that reach an offset are mapped to an
overflow range far above B's keys. Every key can thus be derived from its source system and ID without a lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, lit

from starmart.operators.conform import (
    drop_incomplete,
    inline_label,
    union_with_key_offset,
)
from starmart.operators.keysets import KeySet, compute_key_stats_by_table, build_key_set
from starmart.operators.ranking import first_per_key
from starmart.schema import (
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    DIM_SUPPLIER,
    DIMENSIONS,
    Dimension,
)
from starmart.sources import layouts
from starmart.sources.exports import Sources

KEY_GAP = 1000
OVERFLOW_KEY_OFFSET = 10**18
UNKNOWN = "Unknown"
# The natural key, which identifies a member independently of its warehouse key.
LINEAGE_COLUMNS = ["source_system", "source_id"]

MEMBER_EXPORTS = {
    DIM_PRODUCT: (layouts.A_PRODUCTS, layouts.B_PRODUCTS),
    DIM_CUSTOMER: (layouts.A_CUSTOMERS, layouts.B_CUSTOMERS),
    DIM_SUPPLIER: (layouts.A_SUPPLIERS, layouts.B_SUPPLIERS),
    DIM_EMPLOYEE: (layouts.A_EMPLOYEES, layouts.B_EMPLOYEES),
}


@dataclass(frozen=True)
class MemberKeys:
    """The offset added to B's IDs (`offsets`) and the set of member keys (`of`) for each dimension.

    `outgrown` lists the dimensions in which A's IDs have reached the offset.
    """

    offsets: Mapping[Dimension, int]
    of: Callable[[Dimension], KeySet]
    outgrown: Collection[Dimension] = ()

    def staged(self) -> MemberKeys:
        """Return a copy that materializes each key set on first use, for reuse across jobs."""
        return replace(self, of=cache(lambda dimension: self.of(dimension).staged()))

    def with_set(self, target_dimension: Dimension, keys: KeySet) -> MemberKeys:
        return replace(
            self,
            of=lambda dimension: (
                keys if dimension is target_dimension else self.of(dimension)
            ),
        )


def build_member_keys(
    sources: Sources, existing_offsets: Mapping[Dimension, int] | None = None
) -> MemberKeys:
    """Build the member keys from `sources`. A new offset is A's maximum ID plus a gap, or 0 if A has no IDs.

    Statistics for A's IDs are computed once, so downstream plans use literals instead of joining to a maximum.
    """
    a_ids = {dim: sources.read(MEMBER_EXPORTS[dim][0], dim.key) for dim in DIMENSIONS}
    a_stats = compute_key_stats_by_table(a_ids)
    offsets = {
        dim: stats.highest + KEY_GAP if stats.count else 0
        for dim, stats in a_stats.items()
    } | (existing_offsets or {})

    @cache
    def get_key_set(dimension: Dimension) -> KeySet:
        b_ids = sources.read(MEMBER_EXPORTS[dimension][1], dimension.key)
        keys = _merged(a_ids[dimension], b_ids, dimension.key, offsets[dimension])
        # If A has only a few members, B is unlikely to have many, so computing statistics is not worth a job.
        return (
            KeySet(keys)
            if a_stats[dimension].count and a_stats[dimension].is_small
            else build_key_set(keys)
        )

    overflowed_dimensions = [
        dim
        for dim, stats in a_stats.items()
        if stats.count and stats.highest >= offsets[dim]
    ]
    return MemberKeys(offsets, get_key_set, overflowed_dimensions)


def map_a_id_to_key(source_id: str, offset: int) -> Column:
    """Map a system A ID to its warehouse key."""
    return expr(
        f"if({source_id} < {offset:d}, {source_id}, try_add({source_id}, {OVERFLOW_KEY_OFFSET}))"
    )


def build_dimension(
    sources: Sources, dimension: Dimension, offset: int, columns: Sequence[str] = ()
) -> DataFrame:
    """Union the members of both systems, selecting `columns` (by default, the dimension's columns)."""
    return build_dimension_with_lineage(sources, dimension, offset, columns).drop(
        *LINEAGE_COLUMNS
    )


def build_dimension_with_lineage(
    sources: Sources, dimension: Dimension, offset: int, columns: Sequence[str] = ()
) -> DataFrame:
    """Like `build_dimension`, but include `LINEAGE_COLUMNS`. Rows without a parseable ID are dropped."""
    column_names = list(columns) or dimension.column_names
    members_by_system = {
        "A": sources.read(MEMBER_EXPORTS[dimension][0], *column_names),
        "B": read_b_members(sources, dimension, column_names),
    }
    a_members, b_members = (
        members.selectExpr(
            "*", f"'{system}' AS source_system", f"{dimension.key} AS source_id"
        )
        for system, members in members_by_system.items()
    )
    return drop_incomplete(
        _merged(a_members, b_members, dimension.key, offset), [dimension.key]
    )


def _merged(
    a_members: DataFrame, b_members: DataFrame, key: str, offset: int
) -> DataFrame:
    return union_with_key_offset(
        a_members.withColumn(key, map_a_id_to_key(key, offset)), b_members, key, offset
    )


def read_b_members(
    sources: Sources, dimension: Dimension, columns: Sequence[str]
) -> DataFrame:
    """Read system B's members with their source IDs.

    B's contact IDs are strings, so `30` and `0030` can both occur. Deduplication keeps the lexicographically smallest.
    """
    export = MEMBER_EXPORTS[dimension][1]
    if dimension is DIM_PRODUCT:
        return lookup_category(sources.read(export), sources).selectExpr(*columns)
    contacts = drop_incomplete(
        sources.read(export, *columns, "id_text"), [dimension.key]
    )
    return first_per_key(contacts, [dimension.key], ["id_text"]).drop("id_text")


def lookup_category(products: DataFrame, sources: Sources) -> DataFrame:
    """Look up the `category` name for B's products that have a category code. Unknown codes resolve to null.

    If there is no category export, products keep their original category name, or `Unknown`.
    """
    if sources.has(layouts.B_CATEGORIES):
        labelled = inline_label(products, sources.read(layouts.B_CATEGORIES))
        products = labelled.withColumn(
            "category", expr("if(category_is_coded, category_label, category)")
        )
    return products.drop("category_id", "category_is_coded", "category_label")


def placeholder_employee(key: Column) -> dict[str, Column]:
    """Return placeholder columns for an employee referenced by orders but missing from both systems."""
    unknown = lit(UNKNOWN)
    last_name = concat(lit("ID_"), key.cast("string"))
    return {
        "company": unknown,
        "first_name": unknown,
        "last_name": last_name,
        "job_title": unknown,
    }
