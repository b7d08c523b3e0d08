"""Format-independent access to the source exports available to a job."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from starmart.functions.parsing import lenient_timestamp
from starmart.operators.conform import (
    Field,
    MissingColumnError,
    resolve_column,
    resolve_columns,
    union_all,
)
from starmart.operators.hot_keys import (
    MIN_COUNTED_HOT_ROWS,
    SaltFactors,
    derive_salt_factors,
    hash_bucket,
)
from starmart.session import (
    tune_shuffle_partitions,
    create_local_dataframe,
    enable_skew_join_optimization,
)
from starmart.sources.layouts import EXPORTS, TIMESTAMP, Export

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportStats:
    """An export's row count and, if it contains orders, its maximum order ID and the salt factors for hot orders."""

    rows: int
    last_order_id: int | None
    hot_orders: SaltFactors


class Sources:
    """Lazily opened exports of both source systems. Missing or skipped exports are logged and treated as empty.

    `open_export` returns an export's raw DataFrame, or None if it is missing. `size` is the approximate on-disk
    size of the order lines in bytes, used to tune shuffle partitions. `date_formats` are Spark datetime
    patterns accepted in addition to the two defaults.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_export: Callable[[Export], DataFrame | None],
        size: int = 0,
        date_formats: Sequence[str] = (),
    ) -> None:
        enable_skew_join_optimization(spark)
        tune_shuffle_partitions(spark, size)
        self.spark = spark
        self._open = cache(open_export)
        self._date_formats = tuple(date_formats)
        self._stand_ins: dict[Export, DataFrame] = {}
        self._censuses: dict[Export, ExportStats] = {}

    def has(self, export: Export) -> bool:
        return self.status(export) == "read"

    def status(self, export: Export) -> str:
        """Return `missing`, `read`, or `skipped` if the export is skippable and lacks a required column."""
        if self._open(export) is None:
            return "missing"
        return (
            "skipped" if export.skippable and self.missing_columns(export) else "read"
        )

    def missing_columns(self, export: Export) -> list[str]:
        """Return the required columns that the export lacks, or an empty list if the export itself is missing."""
        raw_df = self._open(export)
        required_fields = (
            field for field in export.fields if field.required and raw_df is not None
        )
        return [
            " or ".join(field.headers)
            for field in required_fields
            if not field.found_in(raw_df.columns)
        ]

    def raw(self, export: Export) -> DataFrame:
        """Return the export's raw rows, or an empty DataFrame if it is missing or skipped."""
        return self._open(export) if self.has(export) else self._stand_in(export)

    def read(
        self, export: Export, *names: str, extra: Iterable[Field] = ()
    ) -> DataFrame:
        """Read the named fields (all by default) as typed columns, followed by the `extra` fields."""
        fields = map(export.field, names) if names else export.fields
        try:
            return resolve_columns(
                self.raw(export), [*map(self._as_declared, fields), *extra]
            )
        except MissingColumnError as error:
            raise MissingColumnError(f"Export {export}: {error}") from None

    def field(self, export: Export, name: str) -> Column:
        """Return a typed column expression for one field of the export's raw DataFrame."""
        return resolve_column(
            dict(self.raw(export).dtypes), self._as_declared(export.field(name))
        )

    def replacing(self, overrides: Mapping[Export, DataFrame | None]) -> Sources:
        """Return a copy that overrides the raw DataFrames of the given exports; None marks an export as missing."""

        def open_export(export: Export) -> DataFrame | None:
            return overrides[export] if export in overrides else self._open(export)

        return Sources(self.spark, open_export, date_formats=self._date_formats)

    def with_date_formats(self, date_formats: Sequence[str]) -> Sources:
        """Return a copy that accepts `date_formats` in addition to the default formats."""
        return Sources(self.spark, self._open, date_formats=date_formats)

    def only_system(self, system: str) -> Sources:
        """Return a copy restricted to `system`, with all other exports treated as missing."""
        return self.replacing(
            {export: None for export in EXPORTS if export.system != system}
        )

    def census(self, exports: Sequence[Export] = EXPORTS) -> dict[Export, ExportStats]:
        """Return statistics for each export. A single job scans the order IDs of all exports without cached statistics."""
        if uncached := [export for export in exports if export not in self._censuses]:
            ids_df = union_all(
                self._order_ids(export).withColumn("place", lit(i))
                for i, export in enumerate(uncached)
            )
            buckets_df = ids_df.groupBy(
                "place", hash_bucket(self.spark, ["order_id"])
            ).agg(F.count("*"), F.max("order_id"))
            bucket_stats = buckets_df.collect()
            for index, export in enumerate(uncached):
                bucket_counts = {
                    bucket: count for i, bucket, count, _ in bucket_stats if i == index
                }
                max_order_id = max(
                    (
                        max_id
                        for i, _, _, max_id in bucket_stats
                        if i == index and max_id is not None
                    ),
                    default=None,
                )
                salt_factors = (
                    None
                    if max_order_id is None
                    else derive_salt_factors(
                        self.spark, ["order_id"], bucket_counts, MIN_COUNTED_HOT_ROWS
                    )
                )
                self._censuses[export] = ExportStats(
                    sum(bucket_counts.values()), max_order_id, salt_factors
                )
        return {export: self._censuses[export] for export in exports}

    def inventory(self, exports: Sequence[Export] = EXPORTS) -> DataFrame:
        """Return one row per export with its `source_system`, `export_name`, `status` and `row_count`."""
        stats = self.census(exports)
        rows = [
            (export.system, export.title, self.status(export), stats[export].rows)
            for export in exports
        ]
        schema = (
            "source_system string, export_name string, status string, row_count bigint"
        )
        return create_local_dataframe(self.spark, rows, schema)

    def _order_ids(self, export: Export) -> DataFrame:
        """Return one `order_id` per source row, which is null if the export has no such field or cannot be read."""
        if any(
            field.name == "order_id" for field in export.fields
        ) and not self.missing_columns(export):
            return self.read(export, "order_id")
        df = (
            self._stand_in(export) if self._open(export) is None else self._open(export)
        )
        return df.selectExpr("bigint(NULL) AS order_id")

    def _as_declared(self, field: Field) -> Field:
        if field.reading is not TIMESTAMP:
            return field
        return replace(
            field,
            reading=replace(
                TIMESTAMP, parse=partial(lenient_timestamp, formats=self._date_formats)
            ),
        )

    def _stand_in(self, export: Export) -> DataFrame:
        if export not in self._stand_ins:
            missing_columns = ", ".join(self.missing_columns(export))
            log.warning(
                "Export %s %s and is skipped.",
                export,
                f"lacks {missing_columns}" if missing_columns else "is missing",
            )
            headers = dict.fromkeys(field.headers[0] for field in export.fields)
            schema = StructType(
                [StructField(header, StringType()) for header in headers]
            )
            self._stand_ins[export] = create_local_dataframe(self.spark, [], schema)
        return self._stand_ins[export]
