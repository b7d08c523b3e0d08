"""Score texts with a class-based bigram model (Brown et al., 1992).

P(word | previous word) = P(class | previous class) * P(word | class). Each text is tokenised into
ASCII-lowercased words followed by an end token. Every word in the corpus has its own count. For clustering, each
frequent word is its own unit. Rare words have too few bigrams to cluster reliably and are grouped by
suffix, which also gives out-of-vocabulary words a class.

The vocabulary is a table of unbounded size. Its head (the most frequent words) is serialised with the scoring
tasks, and only the remaining tail words are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from starmart.llm.arrays import (
    to_list_array,
    chunks,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from starmart.llm.columns import (
    as_struct,
    apply_in_chunks,
    flatten_struct,
    sanitize_text,
)
from starmart.llm.exchange import BigramTable, build_bigram_shards, exchange_clustering
from starmart.llm.tallies import BLOCK_SCHEMA, KeyCounts
from starmart.llm.words import SegmentedTexts, hash_strings, split_words
from starmart.operators.hot_keys import salted_join, make_unique_column_name
from starmart.scratch import stage

# End-of-text token. It is whitespace, so it cannot collide with a word.
END = "\n"
SUFFIX_CHARS = 3
SUFFIX_UNITS = 1 << 13
MIN_UNIT_COUNT = 8
# Longer words are excluded from the vocabulary head to bound its size.
MAX_HEAD_WORD_BYTES = 64
# Above this many buffered word counts, a task merges them, then flushes if that frees too little space.
MAX_HELD_WORDS = 600_000


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary head: `END`, then words by descending count. The first `own_units` are clustering units."""

    words: pa.Array
    counts: np.ndarray
    own_units: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's clustering unit and count. The count is 0 for words outside the head."""
        ranks = _lookup_word_indices(words, self.words)
        suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_CHARS).dictionary_encode()
        suffix_units = self.own_units + (
            hash_strings(suffixes.dictionary) % SUFFIX_UNITS
        ).astype(np.int64)
        units = np.where(
            (0 <= ranks) & (ranks < self.own_units),
            ranks,
            suffix_units[suffixes.indices.to_numpy()],
        )
        return units, np.where(ranks >= 0, self.counts[ranks], 0)

    def units_only(self) -> Lexicon:
        return Lexicon(
            self.words.take(np.arange(self.own_units)),
            self.counts[: self.own_units],
            self.own_units,
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained model. `vocabulary` has the `count` of every `word`; `pairs[a, b]` counts class b after class a."""

    vocabulary: DataFrame
    lexicon: Lexicon
    classes: np.ndarray
    pairs: np.ndarray
    class_types: np.ndarray
    smoothing: float

    @property
    def tokens(self) -> int:
        return int(self.pairs.sum())

    def log_steps(self) -> np.ndarray:
        """Return log10(P(class b | class a) / smoothed count of b), a token's score without its word count term.

        Both distributions use additive smoothing. Each class reserves probability mass for one unseen word.
        """
        smoothed = self.pairs + self.smoothing
        class_mass = self.pairs.sum(axis=0) + self.smoothing * (self.class_types + 1)
        # An empty class would give its unseen word probability 1, so use the lowest of any class instead.
        class_mass[self.class_types == 0] = class_mass.max()
        return np.log10(smoothed / smoothed.sum(axis=1, keepdims=True) / class_mass)


def train_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    sweeps: int = 8,
    smoothing: float = 0.5,
    max_own_units: int = 1 << 15,
    max_head_words: int = 1 << 18,
) -> ClassModel:
    """Train on all texts in full. A null text contributes only its end token; duplicate rows count each time.

    `max_own_units` limits how many words are clustered individually. `max_head_words` only affects how much
    data is joined during scoring. Neither limit splits words with equal counts, and a word stays in its class
    unless another is strictly better. Empty input produces a model with an empty vocabulary.
    """
    if n_classes < 2 or smoothing <= 0 or not 1 <= max_own_units <= max_head_words:
        raise ValueError(
            "A model needs two classes, positive smoothing, and a head that holds its units"
        )
    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word string, count bigint")
    vocabulary = stage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    lexicon = _build_head_lexicon(vocabulary, max_head_words, max_own_units)
    unit_lexicon = lexicon.units_only()
    table = BigramTable(lexicon.own_units + SUFFIX_UNITS)

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return table.blocks(
            unit_lexicon.look_up(tokens.distinct)[0][tokens.codes]
            for tokens in _tokenise_batches(batches)
        )

    shards = build_bigram_shards(texts.mapInArrow(count_bigrams, BLOCK_SCHEMA), table)
    classes, pairs = exchange_clustering(shards, table, n_classes, sweeps)
    class_types = _count_word_types_per_class(
        vocabulary, unit_lexicon, classes, n_classes
    )
    return ClassModel(vocabulary, lexicon, classes, pairs, class_types, smoothing)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each text. Return all input columns except `text`, plus:

    - `n_tokens` and `n_known`: the number of tokens, and how many of them were seen in training;
    - `score` and `perplexity`: the text's log10 probability and per-token perplexity;
    - `base_score`: the log10 probability under a baseline unigram model with add-one smoothing.

    A null or empty text has only the end token, and long texts are not truncated. Duplicate rows get equal
    scores, empty input gives empty output, and result columns overwrite input columns of the same name.
    """
    row_id_col = make_unique_column_name("_row", docs)
    stats_col = make_unique_column_name("_figures", docs)
    score = partial(
        _score_head, model.lexicon, model.classes, model.log_steps(), model.smoothing
    )
    schema = "n_tokens bigint, known bigint, base double, score double, rest array<struct<word: string, times: int>>"
    head_scores = docs.withColumns(
        {stats_col: apply_in_chunks(lambda: score, sanitize_text(), schema)}
    )
    head_scores = stage(
        head_scores.withColumn(row_id_col, monotonically_increasing_id()).drop("text")
    )

    tail_words = head_scores.select(row_id_col, inline(col(stats_col)["rest"]))
    matches_by_row = salted_join(
        tail_words, model.vocabulary, ["word"], row_id_col
    ).groupBy(row_id_col)
    term_freq = col("times")
    count = col("count")
    tail_col = make_unique_column_name("_rest", head_scores)
    tail_exprs = {
        "known": term_freq,
        "base": term_freq * F.log10(count + 1),
        "score": term_freq * F.log10(count / model.smoothing + 1),
    }
    tail_scores = matches_by_row.agg(
        struct(*(F.sum(expr).alias(name) for name, expr in tail_exprs.items())).alias(
            tail_col
        )
    )

    n_known, base_score, score = (
        col(stats_col)[name] + coalesce(col(tail_col)[name], lit(0))
        for name in tail_exprs
    )
    n_tokens = col(stats_col)["n_tokens"]
    result = struct(
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        (
            base_score
            - n_tokens * log10(model.tokens + int(model.class_types.sum()) + 1)
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )
    return flatten_struct(
        head_scores.join(tail_scores, row_id_col, "left")
        .withColumn(stats_col, result)
        .drop(row_id_col, tail_col),
        stats_col,
    )


def _tokenise(texts: pa.Array) -> SegmentedTexts:
    words = split_words(pc.ascii_lower(texts))
    distinct = pa.concat_arrays([words.distinct.cast(pa.string()), pa.array([END])])
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return SegmentedTexts(
        distinct, codes, lengths_to_offsets(np.diff(words.offsets) + 1)
    )


def _tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[SegmentedTexts]:
    return map(_tokenise, chunks(batch["text"] for batch in batches))


def _lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in `vocabulary`, or -1 if absent. `words` must be distinct."""
    matches = pc.index_in(vocabulary, words)
    positions = np.full(len(words), -1)
    positions[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    return positions


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.rename_columns({"count_sum": "count"}).filter(
            pc.field("count") > 0
        )

    buffer = []
    for tokens in _tokenise_batches(batches):
        buffer.append(
            pa.table({"word": tokens.distinct, "count": np.bincount(tokens.codes)})
        )
        if sum(map(len, buffer)) > MAX_HELD_WORDS:
            buffer = [merge_counts(buffer)]
            if len(buffer[0]) > 0.75 * MAX_HELD_WORDS:
                yield from buffer.pop().to_batches(1 << 16)
    if buffer:
        yield from merge_counts(buffer).to_batches(1 << 16)


def _build_head_lexicon(
    vocabulary: DataFrame, max_head_words: int, max_own_units: int
) -> Lexicon:
    """Build the head using the lowest count cutoff that fits `max_head_words`, so that ties are never split."""
    short_words = vocabulary.where(
        (octet_length("word") <= MAX_HEAD_WORD_BYTES) & (col("word") != END)
    )
    # Safe to collect: a corpus of N tokens has fewer than sqrt(2N) distinct counts.
    histogram = (
        short_words.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    cumulative_words = lengths_to_offsets(histogram["words"].to_numpy())
    counts = np.append(histogram["count"].to_numpy(), 0)
    head_cutoff, unit_cutoff = (
        counts[np.searchsorted(cumulative_words, limit) - 1]
        for limit in (max_head_words, max_own_units)
    )

    head = short_words.where(col("count") > int(head_cutoff)).toArrow()
    head = head.sort_by([("count", "descending"), ("word", "ascending")])
    end_token_count = (
        vocabulary.where(col("word") == END).agg(F.sum("count")).first()[0] or 0
    )
    own_units = 1 + int(
        (head["count"].to_numpy() > max(unit_cutoff, MIN_UNIT_COUNT - 1)).sum()
    )
    words = pa.concat_arrays([pa.array([END]), *head["word"].cast(pa.string()).chunks])
    return Lexicon(
        words, np.append(end_token_count, head["count"].to_numpy()), own_units
    )


def _count_word_types_per_class(
    vocabulary: DataFrame, lexicon: Lexicon, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the number of distinct words in each class."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        type_counts = np.zeros(n_classes, np.int64)
        for batch in batches:
            type_counts += np.bincount(
                classes[lexicon.look_up(batch["word"].cast(pa.string()))[0]],
                minlength=n_classes,
            )
        yield pa.record_batch({"class": np.arange(n_classes), "types": type_counts})

    totals = (
        vocabulary.select("word")
        .mapInArrow(count_partition, "class bigint, types bigint")
        .groupBy("class")
        .sum("types")
    )
    counts_by_class = dict(totals.collect())
    return np.array([counts_by_class.get(class_id, 0) for class_id in range(n_classes)])


def _score_head(
    lexicon: Lexicon,
    classes: np.ndarray,
    log_steps: np.ndarray,
    smoothing: float,
    texts: pa.Array,
) -> pa.StructArray:
    """Score texts treating all words outside the head as unseen, and return those tail words in `rest`."""
    tokens = _tokenise(texts)
    units, counts = lexicon.look_up(tokens.distinct)
    token_classes = classes[units][tokens.codes]
    in_head = (counts > 0)[tokens.codes]
    sum_per_text = partial(np.add.reduceat, indices=tokens.offsets[:-1])

    tail = KeyCounts.of(
        (offsets_to_row_indices(tokens.offsets) * len(counts) + tokens.codes)[~in_head]
    )
    tail_row_indices, tail_codes = np.divmod(tail.keys, len(counts))
    tail_words = as_struct(
        {
            "word": tokens.distinct.take(tail_codes),
            "times": tail.counts.astype(np.int32),
        }
    )
    return as_struct(
        {
            "n_tokens": np.diff(tokens.offsets),
            "known": row_sums(in_head, tokens.offsets),
            "base": sum_per_text(np.log10(counts + 1)[tokens.codes]),
            "score": sum_per_text(
                log_steps[np.roll(token_classes, 1), token_classes]
                + np.log10(counts + smoothing)[tokens.codes]
            ),
            "rest": to_list_array(
                tail_words, np.searchsorted(tail_row_indices, np.arange(len(texts) + 1))
            ),
        }
    )
