"""Test token counts against the tokenizers library's Unigram model, which builds the full Viterbi path."""

import random
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from starmart.llm.queries import read_table, unigram_token_counts
from starmart.llm.token_counts import count_model_tokens, count_tokens
from tests.llm.corpus import collect_by_doc_id, documents, with_conflicting_columns


def test_breaks_score_ties_by_longest_last_piece(spark):
    char_scores = dict.fromkeys("abcd", -1.0)
    docs = documents(spark, ["abcd"])
    assert collect_by_doc_id(
        count_tokens(docs, char_scores | {"abc": -3.0, "cd": -2.0}),
        "n_tokens",
        "path_score",
    ) == [(3, -4.0)]
    assert collect_by_doc_id(
        count_tokens(docs, char_scores | {"abc": -2.5, "cd": -2.0}),
        "n_tokens",
        "path_score",
    ) == [(2, -3.5)]


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_ties_and_unknown_characters(spark, byte_fallback):
    rng = random.Random(4)
    pieces = [
        "".join(letters)
        for length in (2, 3, 4)
        for letters in product("abcé", repeat=length)
    ]
    scores = {
        piece: -float(rng.randint(1, 4)) for piece in [*"abc", *rng.sample(pieces, 60)]
    }
    corpus = [
        "".join(rng.choices("aaabbbccé?😀", k=rng.randint(1, 40))) for _ in range(1000)
    ]
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    reference = Unigram(
        [*((piece, 0.0) for piece in reserved), *scores.items()], 0, byte_fallback
    )
    counts = collect_by_doc_id(
        count_tokens(documents(spark, corpus), scores, byte_fallback), "n_tokens"
    )
    assert counts == [len(reference.tokenize(text)) for text in corpus]


def test_counts_match_reference_with_sentencepiece_vocabulary(
    spark, sample, texts, piece_model
):
    model = SentencePieceProcessor(model_proto=piece_model)
    reference = Unigram(
        [
            (model.id_to_piece(index), model.get_score(index))
            for index in range(len(model))
        ],
        0,
        True,
    )

    def expected_counts(corpus: list) -> list[int]:
        return [
            len(reference.tokenize(model.normalize(text))) if text else 0
            for text in corpus
        ]

    # The reference tokenizer would treat literal names of reserved pieces in the text as those pieces.
    plain_texts = [text for text in texts if "<unk>" not in (text or "")]
    assert collect_by_doc_id(
        count_model_tokens(documents(spark, plain_texts), piece_model), "n_tokens"
    ) == expected_counts(plain_texts)
    assert collect_by_doc_id(
        unigram_token_counts(spark, sample), "n_tokens"
    ) == expected_counts(collect_by_doc_id(read_table(spark, sample), "text"))


def test_handles_duplicate_rows_conflicting_columns_and_empty_input_or_vocabulary(
    spark,
):
    docs = with_conflicting_columns(documents(spark, ["abc", None]), "n_tokens")
    assert collect_by_doc_id(count_tokens(docs.union(docs), {}), "n_tokens") == [
        1,
        1,
        0,
        0,
    ]
    assert count_tokens(documents(spark, []), {"a": -1.0}).collect() == []
