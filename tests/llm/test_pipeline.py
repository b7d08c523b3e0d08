"""Test the corpus pipeline stages with injected bad documents and edge cases."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import concat
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from starmart.scratch import stage
from starmart.session import create_local_dataframe
from tests.comparing import rows
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns

CONFLICTING_COLUMNS = (
    "kept",
    "rejected",
    "score",
    "row",
    "size",
    "copies",
    "component_id",
    "ids",
    "n_tokens",
)


def test_each_stage_removes_exactly_its_injected_bad_documents(
    spark, texts, piece_model
):
    rng = random.Random(13)
    clean_texts = [*(generate_text(rng, 150) for _ in range(40)), texts[-1]]
    bad_texts_by_stage = {
        "language_id": [None, "", "1 2 3 " * 30, generate_text(rng, 80, "qx zj fh")],
        "quality_rules": [generate_text(rng, 10), f"{generate_text(rng, 15)}\n" * 9],
        "near_duplicates": [
            clean_texts[0],
            clean_texts[1].upper(),
            f"{clean_texts[2]} kalo mi",
        ],
    }
    corpus = [(None, text) for text in clean_texts] + [
        (name, text) for name, cases in bad_texts_by_stage.items() for text in cases
    ]
    sources = ["a", "b", None]
    records = [
        (n, text, None if name else "xx", sources[n % 3], None)
        for n, (name, text) in enumerate(corpus)
    ]
    input_df = with_conflicting_columns(
        create_local_dataframe(spark, [*records, records[3]], DOCUMENT_SCHEMA),
        *CONFLICTING_COLUMNS,
    )

    docs, expected_counts = input_df, Counter([*range(len(corpus)), 3])
    for name, run_stage in corpus_pipeline.STAGES[:3]:
        docs = stage(run_stage(spark, docs, ""))
        expected_counts = Counter(
            {
                doc_id: 1 if name == "near_duplicates" else count
                for doc_id, count in expected_counts.items()
                if corpus[doc_id][0] != name
            }
        )
        assert (
            Counter(row.doc_id for row in docs.select("doc_id").collect())
            == expected_counts
        )

    mixed_df = stage(corpus_pipeline.mix_sources(spark, docs, ""))
    assert (
        mixed_df.dtypes == input_df.dtypes
        and mixed_df.where(
            concat(*CONFLICTING_COLUMNS) != "theirs" * len(CONFLICTING_COLUMNS)
        ).isEmpty()
    )
    encoded_rows = corpus_pipeline.encode(spark, mixed_df, "").collect()
    assert (
        len(encoded_rows) == mixed_df.count()
        and max(Counter(row.doc_id for row in encoded_rows).values()) == 2
    )
    reference = SentencePieceProcessor(model_proto=piece_model)
    assert all(
        row.ids == reference.encode(corpus[row.doc_id][1], add_eos=True)
        for row in encoded_rows
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [1, 1, None]),
        ("quality_rules", [1, 1, None]),
        ("near_duplicates", [1, 2, 3, None, None]),
        ("source_mix", [1, 1, None, None]),
        ("sentencepiece", [1, 1, 2, 3, None, None]),
    ],
)
def test_each_stage_handles_nulls_and_duplicate_rows_in_isolation(spark, name, ids):
    first_text, second_text = (
        generate_text(random.Random(seed), 100) for seed in (1, 2)
    )
    records = [
        *[(1, first_text, "xx", "a", 1)] * 2,
        (2, "", "xx", "b", 0),
        (3, None, "xx", "b", None),
    ]
    records += [(None, second_text, None, None, None), (None, None, None, "b", None)]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, records, DOCUMENT_SCHEMA), *CONFLICTING_COLUMNS
    )
    assert rows(
        dict(corpus_pipeline.STAGES)[name](spark, docs, "").select("doc_id")
    ) == list(zip(ids))


def test_handles_empty_corpus(spark, tmp_path):
    create_local_dataframe(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
