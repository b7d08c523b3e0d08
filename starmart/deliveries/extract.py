"""Parse delivered CSV files. Missing or unreadable files are reported without blocking the others.

`files_df` always has one row per file: `file_id`, `source_system`, `table_name`, `exported_at` and `content`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    expr,
    isnull,
    size,
    when,
)

from starmart.functions.csv_text import field_value, split_records, unquote_all
from starmart.operators.conform import Field, add_pushdown_barrier
from starmart.sources.layouts import Export

# Columns that identify a delivered record and order its versions. The record that sorts last is the latest.
RECORD_VERSION = ("exported_at", "file_id", "record_no")


def latest_first_ordering() -> list[Column]:
    return [desc(name) for name in RECORD_VERSION]


def filter_export_files(files_df: DataFrame, export: Export) -> DataFrame:
    return files_df.where(
        (col("source_system") == export.system) & (col("table_name") == export.title)
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each file, adding its `status` and, for `ok` files, `had_index`, `column_names` and `records`."""
    split_df = add_pushdown_barrier(
        files_df.withColumn("lines", split_records("content")), "lines"
    )
    status_sql = """CASE
        WHEN content IS NULL THEN 'missing'
        WHEN size(lines) > 0 AND forall(lines, line -> array_size(line) <= array_size(lines[0])) THEN 'ok'
        ELSE 'unreadable'
    END"""
    status_df = split_df.withColumn("status", expr(status_sql))
    return status_df.withColumn(
        "header", unquote_all("if(status = 'ok', lines[0], NULL)")
    ).selectExpr(
        "* EXCEPT (content, lines, header)",
        "header[0] = '' AS had_index",
        "slice(header, if(header[0] = '', 2, 1), size(header)) AS column_names",
        "if(status = 'ok', slice(lines, 2, size(lines)), NULL) AS records",
    )


def build_file_report(files_df: DataFrame) -> DataFrame:
    """Return each file's status (`ok`, `missing` or `unreadable`), plus its header and record count if `ok`."""
    columns = ("file_id", "status", "had_index", "column_names")
    return parse_files(files_df).selectExpr(
        *columns, "CAST(array_size(records) AS bigint) AS record_count"
    )


def _explode_records(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode to one row per record, numbered from 1, with `fields` aligned to the file's `column_names`."""
    records_df = parsed_df.selectExpr(
        *passthrough_cols,
        "had_index",
        "posexplode(coalesce(records, array())) AS (place, raw)",
    )
    return records_df.selectExpr(
        *passthrough_cols,
        "place + 1 AS record_no",
        "slice(raw, if(had_index, 2, 1), size(raw)) AS fields",
    )


def explode_fields(files_df: DataFrame) -> DataFrame:
    """Explode readable files to one row per field. Null markers and missing trailing fields become null."""
    fields_df = _explode_records(
        parse_files(files_df), "file_id", "column_names"
    ).selectExpr(
        "file_id",
        "record_no",
        "posexplode(arrays_zip(column_names, fields)) AS (place, cell)",
    )
    return fields_df.select(
        "file_id",
        "record_no",
        expr("place + 1 AS column_no"),
        expr("cell.column_names AS column_name"),
        field_value("cell.fields").alias("field_value"),
    )


def conform_records(
    files_df: DataFrame, export: Export, field_names: Sequence[str] = ()
) -> DataFrame:
    """Parse one export's files into typed records: `RECORD_VERSION`, then `field_names` (all fields by default).

    Each field maps to the first of its header aliases present in the file, or falls back to its default. Headers
    are resolved once per file. Files missing a required field yield no records; see `find_incomplete_files`.
    """
    fields = [export.field(name) for name in field_names] or export.fields
    positions = {f"_place_of_{field.name}": _place(field) for field in fields}
    has_required_headers = (size("column_names") > 0) & (
        size(_missing_headers(export)) == 0
    )
    parsed_df = parse_files(filter_export_files(files_df, export)).withColumns(
        {**positions, "records": when(has_required_headers, col("records"))}
    )
    raw_values = {
        field.name: field_value(f"try_element_at(fields, {position_col})")
        for field, position_col in zip(fields, positions)
    }
    records_df = add_pushdown_barrier(
        _explode_records(parsed_df, "exported_at", "file_id", *positions).withColumns(
            raw_values
        ),
        *raw_values,
    )

    def parse_field(field: Field, position_col: str) -> Column:
        value = field.reading.parse(field.name)
        if not field.required:
            value = when(isnull(position_col), field.default_value()).otherwise(value)
        return value.alias(field.name)

    return records_df.select(*RECORD_VERSION, *map(parse_field, fields, positions))


def find_incomplete_files(files_df: DataFrame, export: Export) -> DataFrame:
    """Return the export's readable files that are skipped for lacking required headers, with `missing_columns`."""
    parsed_df = parse_files(filter_export_files(files_df, export)).where(
        "status = 'ok'"
    )
    missing_columns = _missing_headers(export).alias("missing_columns")
    return parsed_df.select("file_id", missing_columns).where(
        "size(missing_columns) > 0"
    )


def _place(field: Field) -> Column:
    """Return the 1-based position in `column_names` of the field's first matching header, or null if none match."""
    positions_sql = ", ".join(
        f"nullif(array_position(column_names, '{header}'), 0)"
        for header in field.headers
    )
    return expr(f"int(coalesce({positions_sql}))")


def _missing_headers(export: Export) -> Column:
    required_fields = (field for field in export.fields if field.required)
    missing_headers = array(
        *(when(_place(field).isNull(), field.headers[0]) for field in required_fields)
    )
    return array_compact(missing_headers.cast("array<string>"))
