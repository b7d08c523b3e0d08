"""Stored tables that are range-partitioned by an id, so a batch reads and rewrites only the affected partitions.

Ids increase monotonically, so the rows of one batch usually fall into a few ranges. The number of ranges grows with
the square root of the row count, which keeps both partition size and partition count small. A table is repartitioned
once its changes outnumber its rows at the last repartitioning, so the amortized cost is low.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit, percentile_approx

from starmart.files import Folder
from starmart.scratch import new_scratch_path
from starmart.sources.store import Transaction

RANGE_COLUMN = "id_range"
MAX_RANGES = 4096
MIN_RANGE_ROWS = 64


class RangePartitionedTable:
    """The table `name` in a transaction, range-partitioned by its `key` column."""

    def __init__(self, tables: Transaction, name: str, key: str) -> None:
        self.tables = tables
        self.name = name
        self.key = key

    @classmethod
    def like(
        cls, df: DataFrame, tables: Transaction, name: str, key: str
    ) -> RangePartitionedTable:
        """Open the table, creating it empty with the schema of `df` if it does not exist."""
        if not tables.has(name):
            tables.create(
                name,
                df.withColumn(RANGE_COLUMN, lit(0)).schema,
                partition_by=RANGE_COLUMN,
            )
            tables.marks(name)["layout"] = {"width": 1, "ranges": 1, "changes_left": 0}
        return cls(tables, name, key)

    @classmethod
    def staged(cls, df: DataFrame, key: str) -> RangePartitionedTable:
        """Stage `df` as a temporary lookup table that is deleted when the application exits."""
        spark = df.sparkSession
        scratch = Transaction(spark, new_scratch_path(spark, "ranges"), {})
        table = cls.like(df, scratch, "rows", key)
        table.lay_out(df)
        Folder(spark, scratch.location).remove_on_exit()
        return table

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Read every partition whose range covers a `key` value in `keys_df`."""
        return self._rows_of(self._touched_by(keys_df))

    def change(
        self, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions covering `keys_df` using `transform`, which may only add rows with those keys."""
        counts_by_range = self._touched_by(keys_df)
        self._layout["changes_left"] -= sum(counts_by_range.values())
        if self._layout["changes_left"] < 0:
            self.lay_out(transform(self.tables.read(self.name).drop(RANGE_COLUMN)))
        elif counts_by_range:
            self._replace(counts_by_range, transform(self._rows_of(counts_by_range)))

    def lay_out(self, df: DataFrame) -> None:
        """Overwrite the table with `df` and recompute the ranges, leaving room for the id span to double."""
        row_count, key_bounds = df.agg(
            count("*"), percentile_approx(self.key, [0.01, 0.99], 200)
        ).first()
        lower, upper = key_bounds or (0, 0)
        used_ranges = min(isqrt(row_count // MIN_RANGE_ROWS) + 1, MAX_RANGES // 2)
        previous_ranges = range(self._layout["ranges"])
        self._layout.update(
            width=(upper - lower) // used_ranges + 1,
            ranges=2 * used_ranges,
            changes_left=row_count,
        )
        self._replace(previous_ranges, df)

    @property
    def _layout(self) -> dict[str, int]:
        return self.tables.marks(self.name)["layout"]

    def _range(self) -> Column:
        """Return the partition expression. Ids past the last range wrap around, so outliers add no extra partitions."""
        return expr(
            "int(pmod(coalesce({key}, 0) DIV {width}, {ranges}))".format(
                key=self.key, **self._layout
            )
        )

    def _touched_by(self, keys_df: DataFrame) -> dict[int, int]:
        return dict(keys_df.groupBy(self._range()).count().collect())

    def _rows_of(self, ranges: Collection[int]) -> DataFrame:
        return self.tables.read_partitions(self.name, ranges).drop(RANGE_COLUMN)

    def _replace(self, ranges: Collection[int], df: DataFrame) -> None:
        partitioned_df = df.withColumn(RANGE_COLUMN, self._range()).hint(
            "rebalance", RANGE_COLUMN
        )
        self.tables.replace_partitions(self.name, ranges, partitioned_df)
