"""Conform tables to a common schema: resolve columns, join order headers, look up labels and offset keys."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, expr, lit, try_element_at

from starmart.errors import StarmartError
from starmart.operators.hot_keys import SaltFactors, two_sided_salted_join

REQUIRED = object()
MAX_INLINED_CODES = 100


class MissingColumnError(StarmartError):
    """Raised when a table is missing a column that has no default."""


@dataclass(frozen=True)
class FieldParser:
    """Parser that converts exported text to `dtype`. `parse` takes the text as a SQL expression."""

    dtype: str
    parse: Callable[[str], Column]


@dataclass(frozen=True)
class Field:
    """A conformed column and its candidate source columns.

    `headers` lists its names in exported files, in priority order. `landed` is its name in the Parquet
    landing table, if different from `name`. `default` is used when none of these columns exists.
    """

    name: str
    reading: FieldParser
    headers: tuple[str, ...]
    default: object = REQUIRED
    landed: str | None = None

    @property
    def required(self) -> bool:
        return self.default is REQUIRED

    @property
    def landed_name(self) -> str:
        return self.landed or self.name

    def found_in(self, columns: Collection[str]) -> str | None:
        """Return the first candidate column name present in `columns`, or None."""
        return next(
            (name for name in (*self.headers, self.landed_name) if name in columns),
            None,
        )

    def default_value(self) -> Column:
        return lit(self.default).cast(self.reading.dtype)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def select_renamed(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a mapping of source names to target names."""
    missing = [name for name in mapping if name not in df.columns]
    if missing:
        raise MissingColumnError(f"Missing columns: {', '.join(missing)}")
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for old, new in mapping.items())
    )


def resolve_column(dtypes: Mapping[str, str], field: Field) -> Column:
    """Return a typed expression for `field` from its first candidate column present in `dtypes`.

    Resolution is based on the schema, not on row values: nulls do not fall back to the next candidate.
    """
    source_col = field.found_in(dtypes)
    if source_col is None:
        if field.required:
            raise MissingColumnError(
                f"None of the columns {field.headers} is among {list(dtypes)}"
            )
        return field.default_value()
    if dtypes[source_col] == "string":
        return field.reading.parse(quoted(source_col))
    if dtypes[source_col] == field.reading.dtype:
        return expr(quoted(source_col))
    return field.reading.parse(f"string({quoted(source_col)})")


def resolve_columns(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Select one typed column per field using `resolve_column`."""
    dtypes = dict(df.dtypes)
    return df.select(
        *(resolve_column(dtypes, field).alias(field.name) for field in fields)
    )


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent Spark from recomputing `columns` in every downstream filter and join condition.

    Predicate pushdown inlines a column's expression regardless of cost. Generator output is not inlined, so the
    columns are passed through a generator that emits exactly one row per input row.
    """
    column_list = ", ".join(columns)
    return df.selectExpr(
        f"* EXCEPT ({column_list})", f"stack(1, {column_list}) AS ({column_list})"
    )


def drop_incomplete(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column."""
    return df.where(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))


def join_lines_to_headers(
    lines: DataFrame,
    headers: DataFrame,
    key: str,
    header_key: str | None = None,
    hot: tuple[SaltFactors, SaltFactors] = (None, None),
    size: int = 0,
) -> DataFrame:
    """Inner join order lines to their headers. Unmatched lines are dropped; duplicate headers fan out their lines.

    Non-key columns present on both sides get the suffixes `_detail` and `_order`.

    Both sides grow with sales but compress so well that Spark would underestimate their size and broadcast one.
    A sort-merge join is used instead because it can spill to disk. `hot` holds the salt factors for skewed order
    keys in the lines and headers, respectively. `size` is the row count across both sides, if known.
    """
    if header_key:
        headers = headers.withColumnRenamed(header_key, key)
    shared_cols = set(lines.columns) & set(headers.columns) - {key}
    if shared_cols:
        lines = lines.withColumnsRenamed(
            {name: f"{name}_detail" for name in shared_cols}
        )
        headers = headers.withColumnsRenamed(
            {name: f"{name}_order" for name in shared_cols}
        )
    return two_sided_salted_join(lines, headers, key, hot, size=size)


def lookup_label(df: DataFrame, labels: DataFrame, code_col: str) -> DataFrame:
    """Replace `code_col` with the other columns of `labels`, which are null for unmatched codes.

    Duplicate codes are resolved to their minimum label. This also tells Spark that the join cannot fan out, so it
    can eliminate the join when no label column is used.
    """
    deduped_df = labels.groupBy(code_col).agg(
        *(F.min(name).alias(name) for name in labels.columns if name != code_col)
    )
    return df.join(deduped_df, code_col, "left").drop(code_col)


def inline_label(
    df: DataFrame, labels: DataFrame, max_codes: int = MAX_INLINED_CODES
) -> DataFrame:
    """Like `lookup_label` for a (code, label) table, but eagerly collect a small table into a map literal.

    After a join, Spark estimates a dimension to be larger than the order lines and would broadcast those instead.
    """
    (code_col, code_type), (label_col, label_type) = labels.dtypes
    label_rows = labels.dropna().take(max_codes + 1)
    if len(label_rows) > max_codes:
        return lookup_label(df, labels, code_col)
    entries = chain.from_iterable(dict(sorted(label_rows, reverse=True)).items())
    label_map = create_map(*map(lit, entries)).cast(f"map<{code_type},{label_type}>")
    return df.withColumn(label_col, try_element_at(label_map, code_col)).drop(code_col)


def shift_keys(df: DataFrame, offsets: Mapping[str, int]) -> DataFrame:
    """Add each offset to its key column, if present in `df`. Keys that overflow become null."""
    columns = df.columns
    shifted = {
        key: expr(f"try_add({key}, {offset:d})")
        for key, offset in offsets.items()
        if offset and key in columns
    }
    return df.withColumns(shifted) if shifted else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_key_offset(
    first: DataFrame, second: DataFrame, key: str, offset: int
) -> DataFrame:
    """Union `first` and `second` after adding `offset` to the keys of `second`."""
    return first.unionByName(shift_keys(second, {key: offset}))
