"""A store of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and overwriting a table in place loses it if the job fails midway. Every
write therefore goes to a new subfolder, and a small JSON version file lists the subfolders that make up each
table. Until that file is committed, readers see the previous version, complete and unchanged:

    <location>/fact_sales/write=<id>/year=2024/part-*.parquet
    <location>/_versions/0000000007.json

Each table also has metadata (`marks`), such as the last order or micro-batch loaded, so progress is committed
atomically with the data. Only one job at a time may write to a location. This module never deletes files;
`TableStore.superseded_folders` lists the folders that a retention policy can remove.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.concurrency import run_concurrently
from starmart.errors import StarmartError
from starmart.files import Folder
from starmart.scratch import new_scratch_path
from starmart.session import create_local_dataframe, enable_skew_join_optimization

# Compact a table's small folders once appends push its folder count above this limit.
MAX_APPENDED_FOLDERS = 32
# Default compression codec, used unless the session configures one.
CODEC = "zstd"


class MissingTableError(StarmartError):
    """The requested table does not exist in the store."""


class ConcurrentWriteError(StarmartError):
    """Another job changed the store while a transaction was open."""


class Snapshot:
    """A view of all tables as of one version, isolated from later writes."""

    def __init__(
        self, spark: SparkSession, location: str, tables: dict[str, dict[str, Any]]
    ) -> None:
        self.spark = spark
        self.location = location
        self._tables = tables

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        return name in self._tables

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name)["schema"])

    def marks(self, name: str) -> dict[str, Any]:
        """Return the table's metadata as small JSON values. Replacing or truncating the table clears them."""
        return self._table(name)["marks"]

    def folders(self, name: str) -> list[str]:
        return [
            f"{self.location}/{name}/{folder}"
            for folder in self._table(name)["folders"]
        ]

    def read(self, name: str, with_hidden: bool = False) -> DataFrame:
        df = self._rows_in(name, self._table(name)["folders"])
        hidden = self._table(name).get("hidden")
        return df.drop(*hidden) if hidden and not with_hidden else df

    def partition_values(self, name: str) -> set[int]:
        """Return the distinct partition values without scanning any rows."""
        return set(self._partitions(name).values())

    def read_partitions(self, name: str, values: Collection[int]) -> DataFrame:
        """Read the partitions with the given values, without listing the files of other partitions."""
        return self._rows_in(
            name,
            [
                folder
                for folder, value in self._partitions(name).items()
                if value in values
            ],
        )

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name, for use from SQL."""
        for name in self._tables:
            self.read(name).createOrReplaceTempView(name)

    def _table(self, name: str) -> dict[str, Any]:
        if not self.has(name):
            raise MissingTableError(f"There is no table {name} in {self.location}")
        return self._tables[name]

    def _rows_in(self, name: str, folders: list[str]) -> DataFrame:
        schema = self.schema(name)
        base_path = f"{self.location}/{name}"
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(
            *(f"{base_path}/{folder}" for folder in folders)
        ).selectExpr(*schema.names)

    def _partitions(self, name: str) -> dict[str, int]:
        """Map active partition folders to their values. A table may list whole writes or individual partitions."""
        table, paths = self._table(name), []
        for folder in table["folders"]:
            if "/" in folder:
                paths.append(folder)
            else:
                entries = Folder(self.spark, f"{self.location}/{name}/{folder}").names()
                paths += [
                    f"{folder}/{entry}"
                    for entry in entries
                    if entry.startswith(f"{table['partition_by']}=")
                ]
        return {path: int(path.rpartition("=")[2]) for path in paths}


class Transaction(Snapshot):
    """A mutable snapshot that reads its own writes. Different tables may be written concurrently."""

    def create(
        self,
        name: str,
        schema: StructType | str,
        partition_by: str | None = None,
        hidden: Collection[str] = (),
    ) -> None:
        """Create an empty table, replacing any of the same name. Reads omit `hidden` columns by default."""
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        definition = {
            "schema": struct.toNullable().jsonValue(),
            "partition_by": partition_by,
            "hidden": list(hidden),
        }
        self._tables[name] = {**definition, "folders": [], "marks": {}}

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df`, cast to the table's schema, and return the written rows. Create the table if needed."""
        if not self.has(name):
            self.create(name, df.schema)
        folders = self._table(name)["folders"]
        folder = self._write(name, df)
        written_df = self._rows_in(name, [folder])
        if not folders or not written_df.isEmpty():
            folders.append(folder)
        if len(folders) > MAX_APPENDED_FOLDERS:
            self._merge_small_folders(name)
        return written_df

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `df`, which may be derived from the table's current contents."""
        self.create(name, df.schema, partition_by)
        return self.append(name, df)

    def replace_partitions(
        self, name: str, values: Collection[int], *dfs: DataFrame
    ) -> None:
        """Overwrite the partitions in `values` with `dfs`, leaving all other files untouched."""
        table = self._table(name)
        retained = [
            folder
            for folder, value in self._partitions(name).items()
            if value not in values
        ]
        table["folders"] = [
            *retained,
            *run_concurrently(
                self.spark, *(partial(self._write, name, df) for df in dfs)
            ),
        ]
        table["folders"] = list(self._partitions(name))

    def compact(self, name: str, start_index: int = 0) -> None:
        """Compact the table's folders from `start_index` onward into one, leaving older folders untouched."""
        folders = self._table(name)["folders"]
        folders[start_index:] = [
            self._write(name, self._rows_in(name, folders[start_index:]))
        ]

    def _merge_small_folders(self, name: str) -> None:
        """Compact from the first folder no larger than all newer ones combined, to limit write amplification."""
        sizes = [Folder(self.spark, folder).size() for folder in self.folders(name)]
        candidate_indices = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        self.compact(name, next(candidate_indices, len(sizes) - 2))

    def _write(self, name: str, df: DataFrame) -> str:
        folder = f"write=w{uuid.uuid4().hex}"
        typed_df = df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) {f.name}"
                for f in self.schema(name)
            )
        )
        writer = typed_df.write.option(
            "compression",
            self.spark.conf.get("spark.sql.parquet.compression.codec", CODEC),
        )
        writer.parquet(
            f"{self.location}/{name}/{folder}",
            partitionBy=self._table(name)["partition_by"],
        )
        return folder


class TableStore:
    def __init__(self, spark: SparkSession, location: str) -> None:
        enable_skew_join_optimization(spark)
        self.spark = spark
        self.location = location.rstrip("/")
        self._versions = Folder(spark, f"{self.location}/_versions")
        file_stems = (name.removesuffix(".json") for name in self._versions.names())
        self._last_seen = max(
            (int(stem) for stem in file_stems if stem.isdigit()), default=0
        )

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.location, self._latest()[1])

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite one table in its own transaction and return the written rows."""
        with self.transaction() as transaction:
            return transaction.replace(name, df, partition_by)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all changes made in the block as one new version. Nothing is committed if the block raises."""
        version, original_tables = self._latest()
        updated_tables = copy.deepcopy(original_tables)
        yield Transaction(self.spark, self.location, updated_tables)
        if updated_tables != original_tables:
            try:
                self._versions.create_text(
                    _version_file_name(version + 1),
                    json.dumps(updated_tables, indent=1),
                )
            except FileExistsError:
                raise ConcurrentWriteError(
                    f"{self.location} changed meanwhile; run the job again."
                ) from None

    def superseded_folders(self) -> list[str]:
        """List the data folders not referenced by the latest version. Call only while no job is writing."""
        latest = self.snapshot()
        unused = []
        for name in latest.table_names():
            unused += self._unused_in(
                f"{self.location}/{name}", set(latest.folders(name))
            )
        return unused

    def _unused_in(self, location: str, used_paths: set[str]) -> Iterator[str]:
        folder = Folder(self.spark, location)
        parent_paths = {path.rpartition("/")[0] for path in used_paths}
        for path in (folder.path(name) for name in folder.names() if "=" in name):
            if path in parent_paths:
                yield from self._unused_in(path, used_paths)
            elif path not in used_paths:
                yield path

    def _latest(self) -> tuple[int, dict[str, Any]]:
        version = self._last_seen
        while self._versions.has(_version_file_name(version + 1)):
            version += 1
        self._last_seen = version
        return version, (
            json.loads(self._versions.read_text(_version_file_name(version)))
            if version
            else {}
        )


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def open_store(spark: SparkSession, location: str | None = None) -> TableStore:
    """Open the store at `location`, defaulting to a new store in the shared scratch folder for trial runs."""
    return TableStore(spark, location or new_scratch_path(spark, "tables"))
