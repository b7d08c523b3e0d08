"""Read folders of CSV exports. Each export is a file, or a folder of part files, named `<title>.csv`."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from starmart.concurrency import map_concurrently
from starmart.files import Folder, get_total_size_bytes
from starmart.operators.conform import quoted
from starmart.sources.csv_files import read_source_csv
from starmart.sources.exports import Sources
from starmart.sources.layouts import EXPORTS, ID, TEXT, Export


def open_csv_sources(
    spark: SparkSession,
    folder_a: str | None,
    folder_b: str | None,
    encoding: str = "UTF-8",
    null_markers: Sequence[str] = (),
    multi_line: bool = True,
) -> Sources:
    """Open the CSV exports of both source systems. Pass None as the folder of a system that has no exports.

    A load reads most exports several times, so the columns it uses are parsed once and staged as Parquet.
    """
    folders = {"A": folder_a, "B": folder_b}
    for folder in filter(None, folders.values()):
        if not Folder(spark, folder).exists():
            raise FileNotFoundError(f"There is no export folder {folder}")

    def stage_export(export: Export) -> DataFrame | None:
        if folders[export.system] is None:
            return None
        path = f"{folders[export.system]}/{export.title}.csv"
        return read_source_csv(
            spark,
            path,
            encoding,
            null_markers,
            multi_line,
            partial(_select_used_columns, export),
        )

    return Sources(
        spark,
        map_concurrently(spark, stage_export, EXPORTS).get,
        get_total_size_bytes(spark, filter(None, folders.values())),
    )


def _select_used_columns(export: Export, headers: Sequence[str]) -> list[Column]:
    """Select each field's source column under its first header alias, so part files may use different aliases.

    ID columns are parsed here because every join needs them; other columns remain raw strings.
    """
    columns = {}
    for field in export.fields:
        if source_column := field.found_in(headers):
            is_id_only = all(
                other.reading is ID
                for other in export.fields
                if other.headers == field.headers
            )
            columns[field.headers[0]] = (ID if is_id_only else TEXT).parse(
                quoted(source_column)
            )
    return [column.alias(name) for name, column in columns.items()]
