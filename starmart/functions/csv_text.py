"""Parse a string column in which each value is an entire CSV file.

`from_csv` parses one record with a known schema, but each of these files has its own header and many
records. All regex quantifiers for repetition are possessive, so matching takes linear time and constant stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Field values that are treated as null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "NaN")

_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_UNQUOTED_FIELD = r'(?!")[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
_FIELD = f"(?:{_QUOTED_FIELD}|{_UNQUOTED_FIELD})"
_LINE_END = r"\r?\n|\z"
# Match a record, trying a line without quotes first. If malformed, consume the remaining text with an empty capture.
_RECORD = (
    rf'(?!{_LINE_END})(?:([^"\r\n]++|{_FIELD}(?:,{_FIELD})*+)(?={_LINE_END})|(?s:.++))'
)


def split_records(content: str) -> Column:
    """Split a file into records, each an array of fields with their quotes preserved. Empty lines are skipped.

    If a quoted field is unterminated or has text after its closing quote, the remainder becomes one null record.
    """
    return expr(
        f"""transform(regexp_extract_all({content}, r'{_RECORD}'), record -> CASE
        WHEN contains(record, '"') THEN regexp_extract_all(concat(',', record), r',({_FIELD})')
        WHEN record <> '' THEN split(record, ',')
    END)"""
    )


def _unquote_sql(field: str) -> str:
    return f"""if(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def unquote_all(fields: str) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in an array of fields."""
    return expr(f"transform({fields}, field -> {_unquote_sql('field')})")


def field_value(field: str) -> Column:
    """Return the unquoted field value, or null if it is a quoted or unquoted null marker."""
    null_literals = ", ".join(
        f"""'{marker}', '"{marker}"'""" for marker in NULL_MARKERS
    )
    return expr(f"if({field} IN ({null_literals}), NULL, {_unquote_sql(field)})")
