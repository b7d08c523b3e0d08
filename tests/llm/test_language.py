"""Test language identification on held-out documents and on two synthetic languages."""

import random

import pytest

from starmart.errors import StarmartError
from starmart.llm.language import MAX_MODEL_BYTES, identify_language, learn_dictionaries
from starmart.llm.queries import language_predictions, read_table
from starmart.session import create_local_dataframe
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {"north": "ka lo mi nu pe ra", "south": "zé dho bri gü sth aux"}


def generate_language_text(language: str, n_words: int, seed: int = 99) -> str:
    return generate_text(random.Random(seed), n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def labelled(spark):
    train_records = [
        (generate_language_text(language, 200, seed), language)
        for language in SYLLABLES
        for seed in range(20)
    ]
    invalid_records = [(None, "east"), ("123", "west"), ("unlabelled", None)]
    return create_local_dataframe(
        spark, train_records + invalid_records, "text string, lang string"
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return learn_dictionaries(labelled, dictionary_bytes=16_000)


def test_predicts_language_of_held_out_documents(spark, sample_data):
    folder = sample_data("sf0.01")
    predictions_df = (
        language_predictions(spark, folder)
        .join(read_table(spark, folder), "doc_id")
        .where("held_out")
    )
    accuracy, rejection_rate = predictions_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.96 and rejection_rate < 0.04


def test_dictionaries_are_invariant_to_row_order_and_duplicates(labelled, dictionaries):
    assert {language: len(content) for language, content in dictionaries.items()} == {
        "north": 16_000,
        "south": 16_000,
    }
    assert (
        learn_dictionaries(
            labelled.union(labelled).repartition(5), dictionary_bytes=16_000
        )
        == dictionaries
    )


def test_scores_full_text_and_rejects_low_margin_predictions(spark, dictionaries):
    cases = {
        generate_language_text("south", 30).upper(): ("south", False),
        f"{generate_language_text('north', 3000)} {generate_language_text('south', 300_000)}": (
            "south",
            False,
        ),
        "qqq xjw ffy": ("north", True),
        "12 + 34!": ("und", True),
        "": ("und", True),
        None: ("und", True),
    }
    actual = collect_by_doc_id(
        identify_language(documents(spark, list(cases)), dictionaries),
        "lang_pred",
        "rejected",
        "score",
    )
    assert [row[:2] for row in actual] == list(cases.values())
    assert all(
        (score == 0) if rejected else (0 < score < 1) for _, rejected, score in actual
    )


def test_passage_repeated_in_training_data_does_not_bias_predictions(spark, labelled):
    passage = " ".join(
        "".join(random.Random(n).choices("cfjqvwy", k=4)) for n in range(120)
    )
    records_with_passage = [
        (f"{generate_language_text('north', 200 + seed, seed)} {passage}", "north")
        for seed in range(200)
    ]
    dictionaries = learn_dictionaries(
        labelled.union(
            create_local_dataframe(spark, records_with_passage, labelled.schema)
        ),
        2000,
        16_000,
    )
    docs = documents(spark, [f"{passage} {generate_language_text('south', 60)}"])
    assert collect_by_doc_id(
        identify_language(docs, dictionaries), "lang_pred", "rejected"
    ) == [("south", False)]


def test_handles_single_language_and_empty_models(spark, labelled, dictionaries):
    docs = documents(spark, [generate_language_text("north", 50), "qqq xjw ffy"])
    assert collect_by_doc_id(
        identify_language(docs, {"north": dictionaries["north"]}), "rejected"
    ) == [False, True]
    assert collect_by_doc_id(
        identify_language(docs, learn_dictionaries(labelled.limit(0))), "lang_pred"
    ) == ["und", "und"]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(
    spark, dictionaries
):
    docs = with_conflicting_columns(
        documents(spark, [generate_language_text("north", 50)]),
        "score",
        "rejected",
        "lang",
    )
    actual = collect_by_doc_id(
        identify_language(docs.union(docs), dictionaries),
        "lang_pred",
        "rejected",
        "lang",
    )
    assert actual == [("north", False, "theirs")] * 2
    assert identify_language(documents(spark, []), dictionaries).collect() == []


def test_raises_when_dictionaries_exceed_max_model_size(labelled):
    with pytest.raises(StarmartError, match="smaller"):
        learn_dictionaries(labelled, dictionary_bytes=MAX_MODEL_BYTES)
