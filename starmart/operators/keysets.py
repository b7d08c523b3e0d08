"""Integer key sets for filtering and flagging the rows of other tables by key membership."""

from __future__ import annotations

import copy
from collections.abc import Mapping
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, shiftright

from starmart.operators.conform import union_all
from starmart.operators.skew import prepare_for_skew_join
from starmart.scratch import stage
from starmart.session import get_broadcast_threshold

Name = TypeVar("Name")

KEYS_PER_WORD = 64
# Size of one key or bitmap word in a broadcast hash table.
BYTES_PER_ENTRY = 48
# Up to this many keys, building a bitmap costs more time than it saves.
MAX_PLAIN_KEYS = 200_000
# Each key range opens every file of a table. Beyond this many ranges, a single shuffle is cheaper.
MAX_KEY_RANGES = 64


@dataclass(frozen=True)
class KeyStats:
    """Count, minimum and maximum of a table's non-null keys, and an upper bound on their bitmap size in words."""

    count: int = 0
    lowest: int | None = None
    highest: int | None = None
    max_words: int = 0

    @property
    def is_small(self) -> bool:
        return self.count <= MAX_PLAIN_KEYS


def compute_key_stats_by_table(
    tables: Mapping[Name, DataFrame],
) -> dict[Name, KeyStats]:
    """Compute key statistics for the first column of each table in a single job.

    Keys are grouped by their most significant byte, so dense ranges that are far apart still count as dense.
    """
    keys = union_all(
        table.selectExpr(
            f"{table_index} AS place", f"bigint({table.columns[0]}) AS key"
        )
        for table_index, table in enumerate(tables.values())
    )
    range_stats = (
        keys.groupBy("place", shiftright("key", 56))
        .agg(F.count("key"), F.min("key"), F.max("key"))
        .collect()
    )

    def merge_range_stats(table_index: int) -> KeyStats:
        ranges = [
            (count, min_key, max_key)
            for index, _, count, min_key, max_key in range_stats
            if index == table_index and count
        ]
        if not ranges:
            return KeyStats()
        counts, min_keys, max_keys = zip(*ranges)
        max_words = sum(
            min(count, (max_key - min_key) // KEYS_PER_WORD + 2)
            for count, min_key, max_key in ranges
        )
        return KeyStats(sum(counts), min(min_keys), max(max_keys), max_words)

    return {
        name: merge_range_stats(table_index) for table_index, name in enumerate(tables)
    }


def compute_key_stats(table: DataFrame) -> KeyStats:
    return compute_key_stats_by_table({"only": table})["only"]


class KeySet:
    """The set of values in the first column of `keys`, which may contain duplicates and nulls.

    Enable `broadcast` only when the size is known, as in `build_key_set`. Otherwise Spark chooses the join
    strategy, and the join remains eligible for its skew optimization.
    """

    def __init__(self, keys: DataFrame, broadcast: bool = False) -> None:
        self._plain_entries = self._entries_for(
            keys.selectExpr(f"{keys.columns[0]} AS _entry")
        )
        self.is_broadcast = broadcast

    def staged(self) -> KeySet:
        """Return a copy of this set, materialized in the shared directory for reuse across jobs."""
        staged_set = copy.copy(self)
        staged_set._plain_entries = stage(self._plain_entries)
        return staged_set

    def keep(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose `key` is in the set."""
        return df.join(self._entries, self._entry_holds(key), "left_semi")

    def drop(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose `key` is null or not in the set."""
        return df.join(self._entries, self._entry_holds(key), "left_anti")

    def flag(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add a boolean column `flag_col` indicating whether `key` is in the set. It is null for a null key."""
        is_member = expr(f"if({key} IS NULL, NULL, _entry IS NOT NULL)")
        joined = df.join(self._unique_entries(), self._entry_holds(key), "left")
        return joined.withColumn(flag_col, is_member).drop(*self._plain_entries.columns)

    @property
    def _entries(self) -> DataFrame:
        return (
            F.broadcast(self._plain_entries)
            if self.is_broadcast
            else self._plain_entries
        )

    def _entries_for(self, keys: DataFrame) -> DataFrame:
        return keys

    def _entry_holds(self, key: str) -> Column:
        return expr(f"{key} = _entry")

    def _unique_entries(self) -> DataFrame:
        return prepare_for_skew_join(self._entries.distinct(), "_entry")


class BitmapKeySet(KeySet):
    """A key set stored as a bitmap of 64-bit words.

    IDs are sequential, so most words hold close to 64 keys. This allows broadcasting the keys of a table that is
    itself far too large to broadcast, so membership is checked map-side without a shuffle.
    """

    def _entries_for(self, keys: DataFrame) -> DataFrame:
        bit_masks = keys.selectExpr(
            f"{_word_index_sql('_entry')} AS _entry",
            f"{_bit_mask_sql('_entry')} AS _bit",
        )
        return prepare_for_skew_join(
            bit_masks.groupBy("_entry").agg(expr("bit_or(_bit) AS _bits")), "_entry"
        )

    def _entry_holds(self, key: str) -> Column:
        return expr(
            f"{_word_index_sql(key)} = _entry AND (_bits & {_bit_mask_sql(key)}) <> 0"
        )

    def _unique_entries(self) -> DataFrame:
        return self._entries


def build_key_sets(tables: Mapping[Name, DataFrame]) -> dict[Name, KeySet]:
    """Like `build_key_set` for several tables, computing all of their statistics in a single job."""
    return {
        name: build_key_set_from_stats(stats, tables[name])
        for name, stats in compute_key_stats_by_table(tables).items()
    }


def build_key_set(keys: DataFrame) -> KeySet:
    """Build a key set from the first column of `keys`, choosing its representation by size."""
    return build_key_set_from_stats(compute_key_stats(keys), keys)


def prefilter_for_join(df: DataFrame, key: str, filter_keys: DataFrame) -> DataFrame:
    """Prefilter a large table before joining it on `key` to the first column of the much smaller `filter_keys`.

    A range predicate on the key lets the scan skip files and row groups. If the key set can be broadcast, a
    semi-join also removes the remaining unmatched rows. The large table is not shuffled.
    """
    stats = compute_key_stats(filter_keys)
    in_range = df.where(col(key).between(stats.lowest, stats.highest))
    keys = build_key_set_from_stats(stats, filter_keys)
    return keys.keep(in_range, key) if keys.is_broadcast else in_range


def anti_join_in_parts(
    df: DataFrame, key: str, excluded_keys: DataFrame
) -> list[DataFrame]:
    """Anti-join `df` on `key` to the first column of `excluded_keys`, returning parts to compute sequentially.

    Intended for tables stored roughly in key order. A key set that is too large to broadcast is split into
    broadcastable ranges. Each part skips the row groups of the other ranges, and `df` is not shuffled.
    """
    stats = compute_key_stats(excluded_keys)
    full_key_set = build_key_set_from_stats(stats, excluded_keys)
    range_width = (
        get_broadcast_threshold(df.sparkSession) // BYTES_PER_ENTRY - 1
    ) * KEYS_PER_WORD
    if (
        full_key_set.is_broadcast
        or range_width <= 0
        or stats.highest - stats.lowest >= MAX_KEY_RANGES * range_width
    ):
        return [full_key_set.drop(df, key)]

    def filter_to_range(table: DataFrame, key_col: str, start: int) -> DataFrame:
        if start + range_width <= stats.highest:
            table = table.where((col(key_col) < start + range_width) | isnull(key_col))
        return table.where(col(key_col) >= start) if start > stats.lowest else table

    return [
        BitmapKeySet(
            filter_to_range(excluded_keys, excluded_keys.columns[0], start),
            broadcast=True,
        ).drop(filter_to_range(df, key, start), key)
        for start in range(stats.lowest, stats.highest + 1, range_width)
    ]


def build_key_set_from_stats(stats: KeyStats, keys: DataFrame) -> KeySet:
    """Build a key set from the first column of `keys`, choosing its representation from precomputed `stats`."""
    max_broadcast_entries = (
        get_broadcast_threshold(keys.sparkSession) // BYTES_PER_ENTRY
    )
    if stats.is_small and stats.count <= max_broadcast_entries:
        return KeySet(keys, broadcast=True)
    return BitmapKeySet(keys, broadcast=stats.max_words <= max_broadcast_entries)


def _word_index_sql(key: str) -> str:
    return f"shiftright({key}, 6)"


def _bit_mask_sql(key: str) -> str:
    return f"shiftleft(1L, int({key} & 63))"
