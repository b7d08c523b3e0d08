"""Read a CSV file or a folder of part files by column name, with consistent parsing at any input size.

Spark maps all part files by position to a single header, and its line ending detection alters line breaks inside
values. Part files are therefore grouped by header and line ending, and both are passed to Spark explicitly.
"""

from __future__ import annotations

import codecs
import csv
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    regexp_count,
    regexp_replace,
    when,
)

from starmart.concurrency import map_concurrently
from starmart.errors import StarmartError
from starmart.files import Folder, read_first_bytes
from starmart.operators.conform import quoted, union_all
from starmart.scratch import stage

MAX_HEADER_BYTES = 1 << 16

# Maps a header's column names to the expressions that select and convert the output columns.
Selector = Callable[[Sequence[str]], Sequence[Column]]

_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
# Maps Python's canonical codec names to Spark's charset names where they differ.
_CHARSETS = {
    "iso8859-1": "iso-8859-1",
    "ascii": "us-ascii",
    "utf-16-le": "utf-16le",
    "utf-16-be": "utf-16be",
}
_FIRST_RECORD = re.compile(r'\ufeff?[\r\n]*((?:"[^"]*"|[^\r\n])*)(\r\n?|\n|\Z)')
_FAULT, _RAW = "_fault", "_raw"
_TOO_MANY_FIELDS_ERROR = (
    "has a record with more fields than its header, or mixes its line ends"
)
_UNCLOSED_QUOTE_ERROR = (
    "has a quoted field that is not closed; one that spans lines needs multi_line"
)
_MIXED_LINE_ENDINGS_ERROR = "mixes its line ends"


class CsvError(StarmartError):
    """Raised when a CSV file cannot be read without losing or altering values."""


@dataclass(frozen=True)
class _CsvHeader:
    """A file's column names and line ending. Unnamed columns and duplicates of an earlier name are None in `names`."""

    names: tuple[str | None, ...]
    line_end: str


def read_source_csv(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    null_markers: Sequence[str] = (),
    multi_line: bool = True,
    selector: Selector | None = None,
) -> DataFrame | None:
    """Parse an export once into a scratch table of string columns. Return None if it is missing or has no header.

    Unnamed columns, such as a leading index, and blank lines are dropped. Empty fields, `null_markers` and missing
    trailing fields become null. With `multi_line`, quoted fields may contain line breaks and each file is read by
    one task. Without it they may not, and Spark can split a single file across tasks. All part files must produce
    the same columns, in any order.
    """

    def select_columns(df: DataFrame) -> DataFrame:
        names = df.columns[:-1]
        normalized_df = df.replace(list(null_markers), None) if null_markers else df
        return normalized_df.select(
            *(selector(names) if selector else map(quoted, names)), _FAULT
        )

    files = spark.read.text(path).inputFiles() if Folder(spark, path).exists() else []
    files_by_header = defaultdict(list)
    for file, header in map_concurrently(
        spark, lambda file: _read_header(spark, file, encoding), sorted(files)
    ).items():
        if any(header.names):
            files_by_header[header].append(file)
    if not files_by_header:
        return None
    group_dfs = [
        select_columns(_read_records(spark, uris, header, encoding, multi_line))
        for header, uris in files_by_header.items()
    ]
    if mismatched_columns := {
        name for df in group_dfs for name in set(df.columns) ^ set(group_dfs[0].columns)
    }:
        raise CsvError(
            f"Only some parts of {path} have the columns {', '.join(sorted(mismatched_columns))}."
        )
    staged_df = stage(union_all(group_dfs))
    _raise_on_malformed_records(staged_df, path)
    return staged_df.drop(_FAULT)


def _read_header(spark: SparkSession, file: str, encoding: str) -> _CsvHeader:
    first_bytes = read_first_bytes(spark, file, MAX_HEADER_BYTES)
    header_text, line_end = _FIRST_RECORD.match(
        first_bytes.decode(encoding, "replace")
    ).groups()
    if not line_end and len(first_bytes) == MAX_HEADER_BYTES:
        raise CsvError(f"{file} does not begin with a header.")
    names = next(csv.reader([header_text]))
    deduplicated_names = (
        name if name and name not in names[:index] else None
        for index, name in enumerate(names)
    )
    return _CsvHeader(tuple(deduplicated_names), line_end or "\n")


def _read_records(
    spark: SparkSession,
    files: list[str],
    header: _CsvHeader,
    encoding: str,
    multi_line: bool,
) -> DataFrame:
    """Read the named columns of files that share a header, recording any parse error in the `_FAULT` column."""
    fields = [f"_field{index}" for index in range(len(header.names))]
    codec_name = codecs.lookup(encoding).name
    reader = spark.read.schema(", ".join(f"{name} string" for name in [*fields, _RAW]))
    reader = reader.options(
        **_DIALECT, columnNameOfCorruptRecord=_RAW, columnPruning=False
    )
    if multi_line or codec_name.startswith(("utf-16", "utf-32")):
        reader = reader.option("lineSep", header.line_end)
    df = reader.csv(
        _uris_to_escaped_paths(files),
        multiLine=multi_line,
        encoding=_CHARSETS.get(codec_name, codec_name),
    )

    # The corrupt record column is only populated when a record's field count differs from the header's.
    corrupt_record = col(_RAW)
    last_field = col(fields[-1])
    unquoted_text = regexp_replace(
        corrupt_record, r'(?<![^,\r\n])"[^"]*+(?:""[^"]*+)*+"', ""
    )
    parse_error = (
        when(
            unquoted_text.rlike(r'(?<![^,\r\n])"|"(?![^,\r\n])'), _UNCLOSED_QUOTE_ERROR
        )
        .when(
            regexp_count(unquoted_text, lit(",")) >= len(fields), _TOO_MANY_FIELDS_ERROR
        )
        .when(
            last_field.endswith("\r") & lit(header.line_end == "\n"),
            _MIXED_LINE_ENDINGS_ERROR,
        )
    )
    named_columns = (
        col(field).alias(name) for field, name in zip(fields, header.names) if name
    )
    return df.where(corrupt_record.isNull() | corrupt_record.rlike(r"\S")).select(
        *named_columns, parse_error.alias(_FAULT)
    )


def _uris_to_escaped_paths(uris: list[str]) -> list[str]:
    """Decode URIs and escape glob characters, because Spark lists files as URIs but reads paths as glob patterns."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]


def _raise_on_malformed_records(df: DataFrame, path: str) -> None:
    error_counts = dict(df.where(isnotnull(_FAULT)).groupBy(_FAULT).count().collect())
    if _MIXED_LINE_ENDINGS_ERROR in error_counts:
        # A trailing carriage return is valid if the last field is quoted, which can only be checked on the raw lines.
        lines_df = df.sparkSession.read.text(path, lineSep="\n")
        error_counts[_MIXED_LINE_ENDINGS_ERROR] -= lines_df.where(
            col("value").rlike(r'\r\x00*"\x00*\z')
        ).count()
    for error, count in sorted(error_counts.items()):
        if count > 0:
            raise CsvError(f"{path} {error}.")
