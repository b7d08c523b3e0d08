"""Find and repair orphans: non-null foreign keys with no matching dimension member."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from starmart.operators.conform import drop_incomplete
from starmart.operators.keysets import KeySet


def find_orphans(fact: DataFrame, foreign_key: str, member_keys: KeySet) -> DataFrame:
    """Return the rows with an orphaned foreign key."""
    return member_keys.drop(drop_incomplete(fact, [foreign_key]), foreign_key)


def flag_orphans(
    fact: DataFrame, foreign_key: str, member_keys: KeySet, flag_col: str
) -> DataFrame:
    """Add a boolean column `flag_col` that marks rows with an orphaned foreign key."""
    return member_keys.flag(fact, foreign_key, flag_col).withColumn(
        flag_col, expr(f"{flag_col} IS FALSE")
    )


def drop_orphans(
    fact: DataFrame, foreign_key: str, member_keys: KeySet, keep_null: bool = True
) -> DataFrame:
    """Drop rows with an orphaned foreign key. Rows with a null key are kept unless `keep_null` is false."""
    if keep_null:
        return (
            flag_orphans(fact, foreign_key, member_keys, "_orphan")
            .where("NOT _orphan")
            .drop("_orphan")
        )
    return member_keys.keep(fact, foreign_key)


def build_placeholder_members(
    orphans: DataFrame,
    foreign_key: str,
    primary_key: str,
    template: Callable[[Column], Mapping[str, Column]],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Build one placeholder dimension member for each distinct foreign key in `orphans`.

    `template` derives the other columns from the key, and `aggregates` adds columns computed from the orphaned rows.
    """
    template_cols = (
        value.alias(name) for name, value in template(col(primary_key)).items()
    )
    return (
        orphans.withColumnRenamed(foreign_key, primary_key)
        .groupBy(primary_key)
        .agg(*template_cols, *aggregates)
    )
