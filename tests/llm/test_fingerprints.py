"""Test the algebraic properties of the multiset hash."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, col, when

from starmart.llm import columns
from starmart.llm.fingerprints import (
    LANES,
    fingerprint,
    fingerprint_similarity,
    updated,
    with_fingerprints,
)
from starmart.session import create_local_dataframe
from tests.comparing import rows
from tests.llm.corpus import collect_by_doc_id, documents, with_conflicting_columns


def make_paragraphs(start: int, stop: int) -> str:
    return "\n".join(f"paragraph {i}" for i in range(start, stop))


def test_fingerprints_are_equal_iff_multisets_are_equal(spark, texts):
    rng = random.Random(6)
    corpus = [
        *texts,
        *(
            "\n".join(rng.choices(["a", "A", "a ", "", " "], k=rng.randint(0, 5)))
            for _ in range(300)
        ),
    ]
    actual = collect_by_doc_id(
        with_fingerprints(documents(spark, corpus)), "fingerprint", "fingerprint_digest"
    )
    multisets = [
        tuple(sorted(filter(bytes.strip, (text or "").encode().split(b"\n"))))
        for text in corpus
    ]
    assert len(set(zip(actual, multisets))) == len(set(actual)) == len(set(multisets))
    assert actual[0][0] == bytes(2 * LANES)


def test_incremental_update_matches_recomputed_fingerprint(spark):
    edits = [
        ("a\nb\nb", "c", "b", "b\nc\na"),
        (
            "a b c d e f g h i j\nk l m n o p q r s t",
            None,
            "a b c d e f g h i j",
            "k l m n o p q r s t",
        ),
        (None, "x", None, "x"),
        ("x", None, "x", ""),
        ("a\n" * 70_000, "b", "a\n" * 69_999, "a\nb"),
        (
            make_paragraphs(0, 3000),
            make_paragraphs(3000, 3100),
            make_paragraphs(0, 1500),
            make_paragraphs(1500, 3100),
        ),
    ]
    df = create_local_dataframe(
        spark, edits, "before string, inserted string, deleted string, after string"
    )
    stored_fingerprint = when(col("before").isNotNull(), fingerprint("before"))
    assert rows(
        df.select(
            updated(stored_fingerprint, "inserted", "deleted") == fingerprint("after")
        )
    ) == [(True,)] * len(edits)


def test_similarity_estimates_paragraph_and_phrase_overlap(spark):
    single_paragraph_texts = [
        " ".join(f"word{i}" for i in range(start, start + 200)) for start in (0, 100)
    ]
    expected_by_pair = {
        tuple(single_paragraph_texts): pytest.approx(1 / 3, abs=0.1),
        ("a\nb", "b\na"): 1,
        (None, ""): 1,
        ("a", None): 0,
        ("a\nb", "b\nc"): pytest.approx(1 / 3),
        (make_paragraphs(0, 3000), make_paragraphs(1000, 4000)): pytest.approx(
            0.5, abs=0.1
        ),
        (make_paragraphs(0, 3000), make_paragraphs(3000, 6000)): pytest.approx(
            0, abs=0.1
        ),
    }
    df = create_local_dataframe(
        spark,
        [(n, *pair) for n, pair in enumerate(expected_by_pair)],
        "doc_id int, one string, other string",
    )
    similarity_df = df.withColumn(
        "near", fingerprint_similarity(fingerprint("one"), fingerprint("other"))
    )
    assert collect_by_doc_id(similarity_df, "near") == list(expected_by_pair.values())


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, ["a"]), "fingerprint")
    first, second = collect_by_doc_id(
        with_fingerprints(docs.union(docs)), "fingerprint"
    )
    assert first == second and len(first) == 2 * LANES
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_fingerprints_of_multiple_columns_share_one_python_worker(spark):
    df = create_local_dataframe(spark, [("a", "b")], "one string, other string").select(
        *map(fingerprint, ("one", "other"))
    )
    assert (
        df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    )


def test_arrow_batch_size_is_limited_only_during_staging(spark):
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    texts_df = spark.range(0, 2000, numPartitions=1).selectExpr(
        "lpad(string(id), 1000) AS text"
    )
    batch_sizes_df = texts_df.select(arrow_udf(batch_bytes, "bigint")("text"))
    assert max(rows(columns.stage_in_chunks(batch_sizes_df, 100_000))) < (110_000,)
    assert min(rows(batch_sizes_df)) > (2_000_000,)
