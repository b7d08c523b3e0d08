"""Test class model scoring against a count-based reference, and word clustering on a synthetic grammar."""

import random
from collections import Counter
from itertools import chain, pairwise
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.class_model import END, score_texts, train_class_model
from starmart.llm.exchange import BigramTable, _ExchangeState, log_likelihood
from starmart.llm.queries import class_model_scores
from starmart.llm.tallies import KeyCounts, iter_decoded_blocks
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)

WORD_CLASSES = [
    [f"{prefix}{i}" for i in range(6)] for prefix in ("the", "big", "cat", "ran")
]


def test_scores_match_count_based_reference_for_learned_classes(spark, texts):
    train_texts = texts[1:]
    held_out_texts = [None, generate_text(random.Random(11), 300, "zé dho ka lo")]
    model = train_class_model(
        documents(spark, train_texts),
        n_classes=5,
        sweeps=1,
        max_own_units=20,
        max_head_words=200,
    )
    sequences = [
        [*split_lowercase_words(text), END] for text in train_texts + held_out_texts
    ]
    vocabulary = sorted(set(chain(*sequences)))
    class_by_word = dict(
        zip(
            vocabulary,
            model.classes[model.lexicon.look_up(pa.array(vocabulary))[0]].tolist(),
        )
    )
    train_tokens = list(chain(*sequences[: len(train_texts)]))
    word_counts = Counter(train_tokens)
    bigram_counts = Counter(pairwise(map(class_by_word.get, [END, *train_tokens])))
    tokens_per_class = Counter(map(class_by_word.get, train_tokens))
    types_per_class = Counter(map(class_by_word.get, word_counts))

    def compute_expected_scores(sequence: list[str]) -> tuple:
        transitions = zip(pairwise(map(class_by_word.get, [END, *sequence])), sequence)
        score = sum(
            log10(
                (bigram_counts[prev_class, word_class] + 0.5)
                / (tokens_per_class[prev_class] + 0.5 * 5)
            )
            + log10(
                (word_counts[word] + 0.5)
                / (
                    tokens_per_class[word_class]
                    + 0.5 * (types_per_class[word_class] + 1)
                )
            )
            for (prev_class, word_class), word in transitions
        )
        base_score = sum(
            log10((word_counts[word] + 1) / (len(train_tokens) + len(word_counts) + 1))
            for word in sequence
        )
        return (
            len(sequence),
            sum(word in word_counts for word in sequence),
            base_score,
            score,
            10 ** (-score / len(sequence)),
        )

    scores_df = score_texts(documents(spark, train_texts + held_out_texts), model)
    actual = collect_by_doc_id(
        scores_df, "n_tokens", "n_known", "base_score", "score", "perplexity"
    )
    assert model.tokens == len(train_tokens)
    assert actual == [
        pytest.approx(compute_expected_scores(sequence), rel=1e-9)
        for sequence in sequences
    ]


def test_move_selects_maximum_likelihood_class():
    rng = np.random.default_rng(0)
    table = BigramTable(12)
    sequence = np.append(rng.zipf(1.4, 400) % 12, 0)
    classes = np.array([0, *rng.integers(1, 4, 11)])

    def count_class_bigrams(assignment: np.ndarray) -> np.ndarray:
        return np.histogram2d(
            assignment[np.roll(sequence, 1)], assignment[sequence], range(5)
        )[0]

    state = _ExchangeState(classes, count_class_bigrams(classes))
    shard = KeyCounts.total(
        block
        for batch in table.blocks([sequence])
        for block in iter_decoded_blocks(batch)
    )
    for unit, neighbours, counts in table.neighbourhoods(shard):
        candidates = [
            np.where(np.arange(12) == unit, target, classes) for target in (1, 2, 3)
        ]
        classes[unit] = state.move(unit, neighbours, counts)
        assert (state.pairs == count_class_bigrams(classes)).all()
        assert log_likelihood(state.pairs) == pytest.approx(
            max(
                log_likelihood(count_class_bigrams(candidate))
                for candidate in candidates
            )
        )


def test_words_with_similar_contexts_share_a_class(spark):
    rng = random.Random(12)
    sentences = [
        " ".join(rng.choice(words) for words in WORD_CLASSES * 3) for _ in range(300)
    ]
    model = train_class_model(documents(spark, sentences), n_classes=5, sweeps=6)
    classes = [
        set(model.classes[model.lexicon.look_up(pa.array(words))[0]].tolist())
        for words in WORD_CLASSES
    ]
    assert sorted(map(sorted, classes)) == [[1], [2], [3], [4]]


def test_handles_empty_training_set_duplicate_rows_and_conflicting_columns(spark):
    model = train_class_model(documents(spark, []), n_classes=10, sweeps=1)
    docs = with_conflicting_columns(
        documents(spark, ["a b"]), "score", "word", "count", "_row", "_figures", "_rest"
    )
    actual = collect_by_doc_id(
        score_texts(docs.union(docs), model),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
        "_row",
        "word",
    )
    assert actual == [(3, 0, 0, pytest.approx(-3), "theirs", "theirs")] * 2
    assert score_texts(documents(spark, []), model).isEmpty()


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_data
):
    held_out_df = class_model_scores(spark, sample_data("sf0.01")).where("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.1
    )
