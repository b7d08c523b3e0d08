"""Fuzzy-join strings within a Levenshtein distance of 1, without comparing all pairs.

Two such strings are equal once the edited position is removed from both. Each string is hashed with each position
deleted in turn. Joining on these signatures yields a small set of candidates, and only those are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# For longer strings, delete segments instead of single characters to keep the cost linear in string length.
MAX_SPLITS = 128


def find_pairs_within_one_edit(
    left: DataFrame, right: DataFrame, max_splits: int = MAX_SPLITS
) -> DataFrame:
    """Return distinct matching pairs as `block`, `left_text`, `right_text` and `distance` (0 or 1).

    Both inputs must have non-null `block` and `text` columns. Strings are matched only within the same block.
    """
    left_signatures = _build_edit_signatures(left, max_splits).toDF(
        "cut", "block", "left_text"
    )
    right_signatures = _build_edit_signatures(right, max_splits).toDF(
        "cut", "block", "right_text"
    )
    # Force a sort-merge join: the signatures are much larger than Spark estimates and must not be broadcast.
    candidates = (
        left_signatures.join(right_signatures.hint("merge"), ["cut", "block"])
        .drop("cut")
        .distinct()
    )
    # `levenshtein` returns -1 when the distance exceeds the threshold.
    matches = candidates.where(
        "left_text = right_text OR levenshtein(left_text, right_text, 1) = 1"
    )
    return matches.withColumn("distance", expr("int(left_text <> right_text)"))


def _build_edit_signatures(texts: DataFrame, max_splits: int) -> DataFrame:
    """Build deletion signatures for each distinct string, as both the longer (or equal) and shorter side of a pair.

    `span` is the length of the longer string. Both keep the same number of characters before and after the deletion.
    """
    variants = texts.select("block", "text").distinct()
    variants = variants.selectExpr(
        "*", "explode(array(length(text), length(text) + 1)) AS span"
    )
    variants = variants.selectExpr(
        "*", f"greatest(int(ceil(span / {max_splits})), 1) AS width"
    )
    no_deletion_sql = "width = 1 AND span > length(text)"
    starts_sql = f"explode(sequence(0, if({no_deletion_sql}, 0, greatest(span - 1, 0)), width)) AS start"
    remaining_text_sql = "concat(left(text, start), right(text, span - start - width))"
    return variants.selectExpr("*", starts_sql).selectExpr(
        f"xxhash64(span, {remaining_text_sql}) AS cut", "block", "text"
    )
