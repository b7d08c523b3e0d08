"""Quality rules based on repetition within a document.

Rolling hashes of word n-grams are extended one word at a time. An n-gram can repeat only if its prefix does, so
each length checks only the positions that repeated at the previous length, and typical prose costs little more
than the bigram pass. Each text is evaluated independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from starmart.llm.arrays import (
    lengths_to_offsets,
    get_offsets,
    offsets_to_row_indices,
    row_sums,
    find_run_starts,
    splitmix64,
    utf8_bytes,
)
from starmart.llm.columns import (
    as_struct,
    apply_in_chunks,
    sanitize_text,
    with_struct_fields,
)
from starmart.llm.words import ROLLING_BASE, split_words

SYMBOLS = b"#*$%&|<>"
# Maximum fraction of characters in duplicate n-grams, keyed by length in words (Rae et al., 2021, table A1).
MAX_DUP_NGRAM_FRACTIONS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds for the repetition rules. A metric equal to its threshold passes."""

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    max_line_share: float = 0.20
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=MAX_DUP_NGRAM_FRACTIONS.copy
    )


def judge_repetition(
    docs: DataFrame, rules: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Compute repetition metrics for each text and evaluate them against `rules`. Adds these columns:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`);
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line;
    - `n_repeat_words`: words in repeated windows of `window_words` words, including the first occurrence;
    - `dup_line_share` and one `dup_<n>gram_share` per length: the fraction of word characters in a
      second or later occurrence of a line or n-gram, counting each character once;
    - `base_failed`: whether the text has too few words, or too many in repeated windows;
    - `failed_rule`: the first rule that failed, or null;
    - `kept`: whether all rules passed.

    Matching is case-sensitive, and n-grams span line breaks. Null or empty texts get all-zero metrics and fail the
    minimum word count. Repeats are detected at any distance, even in very long texts. Duplicate rows get identical
    results, empty input gives empty output, and existing columns with the output names are overwritten.
    """
    lengths = sorted(rules.max_ngram_shares)
    if min([rules.window_words, *lengths]) < 2:
        raise ValueError("Windows and n-grams need at least two words")
    thresholds = {"dup_line_share": rules.max_line_share}
    thresholds |= {
        f"dup_{length}gram_share": rules.max_ngram_shares[length] for length in lengths
    }
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in _COUNT_COLUMNS),
            *(f"{name} double" for name in thresholds),
        ]
    )
    compute_metrics = partial(
        _compute_repetition_metrics, window=rules.window_words, lengths=lengths
    )
    metrics_df = with_struct_fields(
        docs, apply_in_chunks(lambda: compute_metrics, sanitize_text(), schema)
    )

    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    violations = {"n_words": too_short, "n_repeat_words": too_repetitive}
    violations |= {
        name: col(name) > threshold for name, threshold in thresholds.items()
    }
    failed_rule = coalesce(
        *(when(condition, name) for name, condition in violations.items())
    )
    return metrics_df.withColumns(
        {
            "base_failed": too_short | too_repetitive,
            "failed_rule": failed_rule,
            "kept": failed_rule.isNull(),
        }
    )


def _compute_repetition_metrics(
    texts: pa.Array, window: int, lengths: Sequence[int]
) -> pa.StructArray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_offsets = get_offsets(line_lists)
    words = split_words(lines)
    word_offsets = words.offsets[line_offsets]
    char_offsets = lengths_to_offsets(
        pc.utf8_length(words.distinct).to_numpy()[words.codes]
    )
    word_chars = np.diff(char_offsets[word_offsets])
    line_chars = np.diff(char_offsets[words.offsets])
    is_dup_line = _flag_duplicate_lines(lines, line_offsets) & (line_chars > 0)

    dup_chars = {"dup_line_share": row_sums(line_chars * is_dup_line, line_offsets)}
    for length, starts, is_duplicate in _find_duplicate_ngrams(
        words.codes, word_offsets, max([window, *lengths])
    ):
        if length == window:
            repeat_words = _sum_covered_weights(
                starts, length, np.arange(len(char_offsets)), word_offsets
            )
        if length in lengths:
            dup_chars[f"dup_{length}gram_share"] = _sum_covered_weights(
                starts[is_duplicate], length, char_offsets, word_offsets
            )

    counts = (
        np.diff(word_offsets),
        word_chars,
        _count_symbols(texts),
        row_sums(is_dup_line, line_offsets),
        repeat_words,
    )
    dup_fractions = {
        name: chars / np.maximum(word_chars, 1) for name, chars in dup_chars.items()
    }
    return as_struct(dict(zip(_COUNT_COLUMNS, counts)) | dup_fractions)


def _count_symbols(texts: pa.Array) -> np.ndarray:
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return np.diff(
        np.searchsorted(
            np.flatnonzero(is_symbol[utf8_bytes(texts)]), get_offsets(texts)
        )
    )


def _flag_duplicate_lines(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    dedup_keys = (
        offsets_to_row_indices(offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(dedup_keys, return_index=True)[1]] = False
    return is_duplicate


def _find_duplicate_ngrams(
    codes: np.ndarray, offsets: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Find n-grams that repeat within a text, for each length from 2 to `max_length`.

    Yields the length, the start positions of all occurrences, and a mask of the occurrences after the first.
    """
    row_indices = offsets_to_row_indices(offsets)
    word_hashes = splitmix64(row_indices << 32 | codes)
    starts = np.arange(len(codes))
    hashes = word_hashes
    remaining_words = offsets[row_indices + 1] - starts
    for length in range(2, max_length + 1):
        in_bounds = remaining_words[starts] >= length
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * ROLLING_BASE + word_hashes[starts + length - 1]

        order = np.argsort(hashes)
        group_starts = find_run_starts(hashes[order])
        first_indices = np.minimum.reduceat(order, group_starts)
        is_duplicate = np.ones(len(starts), bool)
        is_duplicate[first_indices] = False
        has_duplicates = is_duplicate.copy()
        has_duplicates[first_indices[np.diff(group_starts, append=len(order)) > 1]] = (
            True
        )
        starts = starts[has_duplicates]
        hashes = hashes[has_duplicates]
        yield length, starts, is_duplicate[has_duplicates]


def _sum_covered_weights(
    starts: np.ndarray, length: int, prefix_sums: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the weights of the words covered by n-grams in each text, counting overlaps once. `starts` must be sorted."""
    ends = starts + length
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return row_sums(
        prefix_sums[ends] - prefix_sums[starts], np.searchsorted(starts, offsets)
    )
