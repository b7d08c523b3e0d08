"""Test repetition metrics against a pure-Python reference that counts lines and n-grams."""

import random
from collections import Counter

from starmart.llm.queries import repetition_verdicts
from starmart.llm.repetition import RepetitionThresholds, judge_repetition
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
METRIC_COLUMNS = [
    *COUNT_COLUMNS,
    "dup_line_share",
    "dup_5gram_share",
    "dup_10gram_share",
]


def counted(text: str | None) -> tuple:
    words = split_words(text)
    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    word_chars = sum(map(len, words))

    def ngrams(length: int) -> list[tuple]:
        return list(zip(*(words[start:] for start in range(length))))

    def dup_ngram_share(length: int) -> float:
        first_seen, covered = {}, set()
        for start, ngram in enumerate(ngrams(length)):
            if first_seen.setdefault(ngram, start) != start:
                covered.update(range(start, start + length))
        return sum(len(words[position]) for position in covered) / max(word_chars, 1)

    window_counts = Counter(ngrams(8))
    repeated_positions = {
        start + offset
        for start, window in enumerate(ngrams(8))
        if window_counts[window] > 1
        for offset in range(8)
    }
    dup_line_chars = sum(
        (count - 1) * len("".join(split_words(line)))
        for line, count in line_counts.items()
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        word_chars,
        n_symbols,
        line_counts.total() - len(line_counts),
        len(repeated_positions),
    )
    return (
        *counts,
        dup_line_chars / max(word_chars, 1),
        dup_ngram_share(5),
        dup_ngram_share(10),
    )


def make_numbered_words(count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i:03d}" for i in range(count))


def test_metrics_match_reference_implementation(spark, texts):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "é ", "a\n"], k=rng.randint(0, 120)))
        for _ in range(150)
    ]
    corpus = [*texts, *repetitive_texts]
    assert collect_by_doc_id(
        judge_repetition(documents(spark, corpus)), *METRIC_COLUMNS
    ) == list(map(counted, corpus))


def test_rule_thresholds(spark):
    cases = {
        make_numbered_words(19): "n_words",
        make_numbered_words(20): None,
        f"{make_numbered_words(15, 'r')} {make_numbered_words(70)} {make_numbered_words(15, 'r')}": "dup_6gram_share",
        f"{make_numbered_words(15, 'r')} {make_numbered_words(69)} {make_numbered_words(15, 'r')}": "n_repeat_words",
        "".join(
            f"same same\n{make_numbered_words(2, letter)}\n" for letter in "abcdef"
        ): "dup_line_share",
        None: "n_words",
    }
    expected = [
        (rule, rule in ("n_words", "n_repeat_words"), rule is None)
        for rule in cases.values()
    ]
    assert (
        collect_by_doc_id(
            judge_repetition(documents(spark, list(cases))),
            "failed_rule",
            "base_failed",
            "kept",
        )
        == expected
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, ["a b"]), "KEPT", "n_words")
    result_df = judge_repetition(docs.union(docs), RepetitionThresholds(min_words=2))
    assert (
        collect_by_doc_id(result_df, "kept", "n_words", "_fields", "`odd.name`")
        == [(True, 2, "theirs", "theirs")] * 2
    )
    assert judge_repetition(documents(spark, [])).collect() == []


def test_keeps_high_quality_sample_documents(spark, sample_data):
    data_dir = sample_data("sf0.01")
    labeled_df = repetition_verdicts(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    assert (
        labeled_df.where("quality = 1 AND NOT base_failed")
        .selectExpr("avg(int(kept))")
        .first()[0]
        > 0.98
    )
