"""Corpus pipeline from raw documents to token IDs: language ID, quality filtering, deduplication, mixing and encoding.

Each stage consumes the full output of the previous stage. Results are written as Parquet to the shared directory
and read back, so losing an executor only recomputes part of one stage.

Every stage processes very long texts without truncation and returns an empty table for empty input. All but the last
pass their input columns through unchanged, even if they contain nulls or share a name with an operator's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.columns import filter_by_operator
from starmart.llm.jaccard import JaccardJoin
from starmart.llm.language import identify_language, learn_dictionaries
from starmart.llm.pieces import encode_pieces
from starmart.llm.queries import PIECE_MODEL, read_table, standard_mix
from starmart.llm.repetition import judge_repetition
from starmart.llm.segments import read_model
from starmart.scratch import stage


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that unambiguously match one of the languages learned from the labelled documents.

    Null texts, texts without letters and ties between languages are dropped. A null `lang` only excludes the row
    from training. Duplicate rows are either all kept or all dropped.
    """
    dictionaries = learn_dictionaries(docs)
    return filter_by_operator(
        docs, lambda texts: identify_language(texts, dictionaries), "NOT rejected"
    )


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the repetition rules. A document exactly at a threshold passes.

    Null, empty and very short texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_operator(docs, judge_repetition, "kept")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of duplicate rows, identical texts and near-duplicate texts.

    The row with the smallest ID is kept (nulls last). Null texts and texts without words never match and are kept.
    """
    return JaccardJoin(docs).one_per_component()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target weight. Upsampled copies keep their ID.

    Null and empty texts have zero weight. Rows with the same ID, or with a null ID, are sampled together.
    """
    return standard_mix(docs).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `n_tokens` and SentencePiece `ids` for each row, including duplicates.

    A null or empty text encodes to just the end-of-sequence ID. Other columns are dropped.
    """
    encoded = encode_pieces(docs, read_model(PIECE_MODEL), add_end=True)
    return encoded.selectExpr(
        "doc_id", "source", "lang", "bigint(size(ids)) AS n_tokens", "ids"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", keep_unrepetitive),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents.parquet` in a folder. An empty table gives an empty result."""
    docs = read_table(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
