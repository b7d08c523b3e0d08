"""Materialize the cube: dimensions, calendar, leaf cells of both measure groups, and coarser aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit

from starmart.concurrency import map_concurrently
from starmart.cube.calendar import DIM_DATE, HIERARCHY, dim_date
from starmart.cube.members import UNKNOWN_KEY, StarWithUnknowns
from starmart.cube.model import MEASURE_GROUPS, MeasureGroup
from starmart.cube.requests import CubeRequest, CubeRequestError, ProcessedCube
from starmart.errors import StarmartError
from starmart.functions.aggregates import total
from starmart.operators.conform import union_all
from starmart.plans.views import Star
from starmart.quality.constraints import audit, format_violations
from starmart.schema import DIMENSIONS, FACTS
from starmart.session import create_local_dataframe
from starmart.sources.store import Snapshot, TableStore, Transaction
from starmart.warehouse.tables import StoredStar


class CubeKeyError(StarmartError):
    """Raised when a null, duplicate or missing dimension key would make the cube's totals incorrect."""


def process_cube(
    star: Star, store: TableStore, aggregations: Sequence[Sequence[str]] = ()
) -> DataFrame:
    """Atomically rebuild the stored cube from `star` and return leaf cell totals per measure group and year.

    There are nearly as many leaf cells as fact rows. Each entry in `aggregations` lists attributes to
    pre-aggregate by, for every measure group that has them, so that common requests scan far fewer rows.
    """
    aggregation_specs = [
        (group, tuple(by))
        for by in aggregations
        for group in _get_groups_with_attributes(by)
    ]
    validate_keys(star)
    star_with_unknowns = StarWithUnknowns(star)
    leaf_tables = {
        group.name: leaf_cells(star_with_unknowns, group) for group in MEASURE_GROUPS
    }
    tables = leaf_tables | {
        dim.name: star_with_unknowns.dimension(dim) for dim in DIMENSIONS
    }
    with store.transaction() as transaction:

        def write_table(name: str) -> None:
            transaction.replace(
                _cube_table_name(name),
                tables[name],
                "year" if name in leaf_tables else None,
            )

        map_concurrently(store.spark, write_table, tables)
        summary = summarize_leaf_cells(transaction)
        local_summary = create_local_dataframe(
            store.spark, summary.collect(), summary.schema
        )
        date_bounds = local_summary.coalesce(1).select(
            explode(array("first_day", "last_day"))
        )
        transaction.replace(_cube_table_name(DIM_DATE), dim_date(date_bounds))
        map_concurrently(
            store.spark,
            lambda spec: _store_aggregation(transaction, *spec),
            aggregation_specs,
        )
    return local_summary.drop("first_day", "last_day")


def open_cube(store: TableStore) -> ProcessedCube:
    """Load the processed cube from the store's current snapshot."""
    return _load_cube_from_snapshot(store.snapshot())


def validate_keys(star: Star) -> None:
    tables = {dim: star.dimension(dim) for dim in DIMENSIONS} | {
        fact: star.fact(fact) for fact in FACTS
    }
    if errors := format_violations(audit(tables, keys_only=True)):
        raise CubeKeyError(f"The cube was not processed: {'; '.join(errors)}.")


def leaf_cells(star: Star, group: MeasureGroup) -> DataFrame:
    """Aggregate all measures in the group by date and dimension keys."""
    return star.view(group.fact).totals(
        [HIERARCHY["date"], *group.keys, "year"], group.measures
    )


def summarize_leaf_cells(snapshot: Snapshot) -> DataFrame:
    """Return cell counts (overall and Unknown employee), totals and date range per measure group and year."""
    return union_all(
        snapshot.read(_cube_table_name(group.name))
        .groupBy(lit(group.name).alias("measure_group"), "year")
        .agg(
            count("*").alias("leaf_cells"),
            count_if(col("employee_key") == UNKNOWN_KEY).alias("unknown_member_cells"),
            total(group.line_count, "bigint").alias("line_count"),
            total(group.quantity, "bigint").alias("quantity"),
            total(group.fact.amount).alias("amount"),
            F.min(HIERARCHY["date"]).alias("first_day"),
            F.max(HIERARCHY["date"]).alias("last_day"),
        )
        for group in MEASURE_GROUPS
    )


def _get_groups_with_attributes(attributes: Sequence[str]) -> list[MeasureGroup]:
    groups = [
        group for group in MEASURE_GROUPS if group.attributes.issuperset(attributes)
    ]
    if not groups:
        raise CubeRequestError(
            f"No measure group can be aggregated by {', '.join(attributes)}."
        )
    return groups


def _store_aggregation(
    transaction: Transaction, group: MeasureGroup, by: Sequence[str]
) -> None:
    """Write an aggregate table and register its row count in the leaf table's metadata (`marks`).

    Tracking aggregations there means that replacing the leaf table also invalidates them.
    """
    table_name = _cube_table_name(f"{group.name}_by_{'_'.join(by)}")
    totals = _load_cube_from_snapshot(transaction).answer(
        CubeRequest(list(group.measures), by)
    )
    row_count = transaction.replace(table_name, totals).count()
    transaction.marks(_cube_table_name(group.name)).setdefault("aggregation_sizes", {})[
        table_name
    ] = row_count


def _load_cube_from_snapshot(snapshot: Snapshot) -> ProcessedCube:
    def read_tables_by_size(group: MeasureGroup) -> list[DataFrame]:
        leaf_table_name = _cube_table_name(group.name)
        row_counts = dict(snapshot.marks(leaf_table_name).get("aggregation_sizes", {}))
        return [
            snapshot.read(name)
            for name in (*sorted(row_counts, key=row_counts.get), leaf_table_name)
        ]

    dimensions = StoredStar(lambda name: snapshot.read(_cube_table_name(name)))
    return ProcessedCube(
        dimensions, {group: read_tables_by_size(group) for group in MEASURE_GROUPS}
    )


def _cube_table_name(name: str) -> str:
    """Prefix the table name so that the cube can share a location with the warehouse."""
    return f"cube_{name}"
