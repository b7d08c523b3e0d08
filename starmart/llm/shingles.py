"""Compute the word shingles of each distinct text and keep those shared with another text.

Most shingles occur in only one text. They count towards its set size but never appear in an intersection, so a
similarity join needs only the shared ones, and most texts have too few of those to match anything. To find them,
texts are hash-partitioned into groups. Each group sends its partial shingle counts to shards, which sum them and
return the document frequencies above one. This pre-aggregation limits skew: a shingle costs one packed entry per
group that contains it, even if it occurs in a third of all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from starmart.llm.arrays import (
    to_list_array,
    chunks,
    lengths_to_offsets,
    offsets_to_row_indices,
    release_memory,
    row_sums,
    splitmix64,
)
from starmart.llm.tallies import BLOCK_SCHEMA, KeyCounts, encode_blocks, decode_blocks
from starmart.llm.words import ROLLING_BASE, hash_strings, split_words
from starmart.session import get_shuffle_partitions

HASH_BITS = 63
# Bounds on text bytes per group. Within them, there is one group per shuffle partition.
MIN_GROUP_BYTES = 256 << 10
MAX_GROUP_BYTES = 32 << 20
# Frequencies are keyed by a hash prefix this many bits longer than the bit length of the corpus size in bytes.
# A collision only overestimates a shingle's frequency, which adds a little work but never drops a match.
SPARE_KEY_BITS = 4


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated shingle hashes of each text and their offsets."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.distinct)[words.codes]
    remaining_words = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(
        len(word_hashes)
    )
    rolling_hashes = word_hashes.copy()
    for step in range(1, shingle_size):
        np.copyto(
            rolling_hashes[:-step],
            rolling_hashes[:-step] * ROLLING_BASE + word_hashes[step:],
            where=remaining_words[:-step] > step,
        )

    is_shingle_start = remaining_words >= shingle_size
    is_shingle_start[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    hashes = (splitmix64(rolling_hashes[is_shingle_start]) >> (64 - HASH_BITS)).view(
        np.int64
    )
    offsets = lengths_to_offsets(is_shingle_start)[words.offsets]
    for shingle_set in np.split(hashes, offsets[1:-1]):
        shingle_set.sort()
    dup_indices = np.setdiff1d(np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, offsets)
    return np.delete(hashes, dup_indices), offsets - np.searchsorted(
        dup_indices, offsets
    )


def find_shared_shingles(
    docs: DataFrame, text_bytes: int, shingle_size: int, min_share: Fraction
) -> DataFrame:
    """Return the shared shingles of each text, with one row per distinct `digest`.

    `docs` must have `digest` and `text` columns, and `text_bytes` is the total size of the texts.

    `size` is the text's shingle count. `shared` lists the shingles that may occur in other texts, in a global order
    of ascending frequency, or is null if they make up less than `min_share` of `size`. `prefix_frequency` and
    `prefix_squares` sum the frequencies and their squares over the prefix used for prefix filtering at `min_share`.
    """
    num_partitions = min(
        get_shuffle_partitions(docs.sparkSession), ceil(text_bytes / MIN_GROUP_BYTES)
    )
    num_groups = max(num_partitions, ceil(text_bytes / MAX_GROUP_BYTES), 1)
    counter = _ShingleCounter(
        shingle_size,
        min_share,
        num_groups,
        min(text_bytes.bit_length() + SPARE_KEY_BITS, HASH_BITS - 1),
    )

    compressed_df = docs.select("digest", "text").mapInArrow(
        _deduplicate_and_compress, "digest binary, text binary"
    )
    bucketed_df = compressed_df.withColumn(
        "group", pmod(xxhash64("digest"), lit(num_groups))
    )
    counts_schema = f"{BLOCK_SCHEMA}, group bigint"
    partial_counts_df = bucketed_df.groupBy("group").applyInArrow(
        lambda rows: counter.count(rows), counts_schema
    )
    frequencies_df = partial_counts_df.groupBy("shard").applyInArrow(
        lambda blocks: counter.answer(blocks), counts_schema
    )
    cogrouped = (
        bucketed_df.toDF(*bucketed_df.columns)
        .groupBy("group")
        .cogroup(frequencies_df.groupBy("group"))
    )
    output_schema = "digest binary, size bigint, shared array<bigint>, prefix_frequency double, prefix_squares double"
    return cogrouped.applyInArrow(
        lambda rows, blocks: counter.reduce(rows, blocks), output_schema
    )


def _deduplicate_and_compress(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate and compress texts within a task, so heavily duplicated texts do not inflate the shuffle."""
    compress = zstandard.ZstdCompressor(level=1).compress
    seen = set()
    for batch in batches:
        new_texts = {}
        for digest, text in zip(batch["digest"].to_pylist(), batch["text"]):
            if digest not in seen:
                seen.add(digest)
                new_texts[digest] = compress(text.as_buffer())
        yield pa.record_batch(
            [
                pa.array(new_texts, pa.binary()),
                pa.array(new_texts.values(), pa.binary()),
            ],
            ["digest", "text"],
        )


@dataclass(frozen=True)
class _ShingleCounter:
    words: int
    min_share: Fraction
    shards: int
    key_bits: int

    def count(self, rows: pa.Table) -> pa.Table:
        """Count the texts in a group that contain each shingle key, and partition the counts by shard."""
        key_counts = KeyCounts.of(
            np.concatenate([self._keys(hashes) for _, hashes, _ in self._sets(rows)])
        )
        blocks = key_counts.blocks((1 << self.key_bits) // self.shards + 1)
        return pa.table(blocks).append_column(
            "group", pa.repeat(rows["group"][0], len(blocks))
        )

    def answer(self, blocks: pa.Table) -> pa.Table:
        """Sum a shard's partial counts and return, per group, the totals of its keys that occur in multiple texts."""
        keys, counts, offsets = decode_blocks(blocks)
        totals = KeyCounts.of_counted(keys, counts)
        totals = totals[totals.counts > 1]
        counts = totals.counts_of(keys, 1)
        shared_indices = np.flatnonzero(counts > 1)
        offsets = np.searchsorted(shared_indices, offsets)
        frequency_blocks = encode_blocks(
            blocks["shard"].to_numpy(),
            keys[shared_indices],
            counts[shared_indices],
            offsets,
        )
        return (
            pa.table(frequency_blocks)
            .append_column("group", blocks["group"])
            .filter(np.diff(offsets) > 0)
        )

    def reduce(self, rows: pa.Table, blocks: pa.Table) -> pa.Table:
        shared_counts = KeyCounts.of_counted(*decode_blocks(blocks)[:2])
        result = pa.concat_tables(
            self._reduced(*shingle_sets, shared_counts)
            for shingle_sets in self._sets(rows)
        )
        release_memory()
        return result

    def _reduced(
        self,
        digests: list[bytes],
        hashes: np.ndarray,
        offsets: np.ndarray,
        shared_counts: KeyCounts,
    ) -> pa.Table:
        sizes = np.diff(offsets)
        row_indices = offsets_to_row_indices(offsets)
        frequencies = shared_counts.counts_of(self._keys(hashes), 1)
        shared_sizes = row_sums(frequencies > 1, offsets)
        overlap_slack = (
            shared_sizes
            + sizes * -self.min_share.numerator // self.min_share.denominator
        )
        is_candidate = (overlap_slack >= 0) & (sizes > 0)

        shared_indices = np.flatnonzero((frequencies > 1) & is_candidate[row_indices])
        shared_indices = shared_indices[
            np.lexsort((frequencies[shared_indices], row_indices[shared_indices]))
        ]
        shared_offsets = lengths_to_offsets(shared_sizes * is_candidate)
        prefix_indices = shared_indices[
            np.arange(len(shared_indices))
            <= (shared_offsets[:-1] + overlap_slack)[row_indices[shared_indices]]
        ]
        weights = frequencies[prefix_indices].astype(float)
        return pa.table(
            {
                "digest": digests,
                "size": sizes,
                "shared": pc.if_else(
                    is_candidate,
                    to_list_array(hashes[shared_indices], shared_offsets),
                    None,
                ),
                "prefix_frequency": np.bincount(
                    row_indices[prefix_indices], weights, len(sizes)
                ).astype(float),
                "prefix_squares": np.bincount(
                    row_indices[prefix_indices], weights**2, len(sizes)
                ).astype(float),
            }
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> (HASH_BITS - self.key_bits)

    def _sets(
        self, rows: pa.Table
    ) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
        texts_by_digest = dict(
            zip(rows["digest"].to_pylist(), rows["text"].to_pylist())
        )
        texts = pa.array(
            map(zstandard.ZstdDecompressor().decompress, texts_by_digest.values()),
            pa.large_string(),
        )
        digests = iter(texts_by_digest)
        for chunk in chunks([texts]):
            yield [next(digests) for _ in range(len(chunk))], *compute_shingle_sets(
                chunk, self.words
            )
