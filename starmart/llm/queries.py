"""Ready-made runs of the operators over the table `documents.parquet` in a folder."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, sha2, size

from starmart.files import Folder
from starmart.llm.arrays import get_offsets
from starmart.llm.class_model import score_texts, train_class_model
from starmart.llm.columns import as_struct, apply_in_chunks, in_fold, with_struct_fields
from starmart.llm.jaccard import JaccardJoin
from starmart.llm.language import identify_language, learn_dictionaries
from starmart.llm.mixing import MixPlan, plan_mix, round_robin_weights
from starmart.llm.pieces import encode_pieces
from starmart.llm.repetition import judge_repetition
from starmart.llm.segments import read_model
from starmart.llm.token_counts import count_model_tokens
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.token_ids import make_encoder_factory
from starmart.scratch import new_scratch_path
from starmart.session import tune_shuffle_partitions

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a corpus table and tune shuffle partitions to its size, unless the session sets them explicitly."""
    path = f"{folder}/{name}.parquet"
    tune_shuffle_partitions(spark, Folder(spark, path).size())
    return spark.read.parquet(path)


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5x the corpus size, with round-robin source weights 3, 1, 2 and at most two passes per document."""
    return plan_mix(docs, round_robin_weights([3, 1, 2]), budgets=[1.5], max_passes=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document, with its source's size and target."""
    docs = read_table(spark, folder)
    mix_df = standard_mix(docs).annotate(docs)
    return mix_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    metrics_df = judge_repetition(
        read_table(spark, folder).select("doc_id", "text")
    ).drop("text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return metrics_df.select(
        *leading_cols,
        *(name for name in metrics_df.columns if name not in leading_cols),
    )


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a class model trained with one seventh of the documents held out."""
    docs = read_table(spark, folder).select(
        "doc_id", "text", in_fold(7, 2).alias("held_out")
    )
    model = train_class_model(docs.where("NOT held_out"))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def piece_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids (including EOS) and of the decoded text."""
    model = read_model(PIECE_MODEL, tokenizer_folder)
    return encode_pieces(
        read_table(spark, folder), model, add_end=True, decode=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    return JaccardJoin(read_table(spark, folder)).components()


def unigram_token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count each document's tokens with a unigram tokenizer built from the SentencePiece vocabulary and scores."""
    counts_df = count_model_tokens(
        read_table(spark, folder), read_model(PIECE_MODEL, tokenizer_folder)
    )
    return counts_df.select("doc_id", "n_tokens", "path_score")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using dictionaries trained with one fifth of the documents held out."""
    docs = read_table(spark, folder).withColumn("held_out", in_fold(5, 0))
    predictions_df = identify_language(
        docs, learn_dictionaries(docs.where("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def token_file_round_trip(
    spark: SparkSession,
    folder: str,
    output_path: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's position, length and checksum.

    If `output_path` is omitted, the files go to the shared scratch folder and are deleted when the application exits.
    """
    target_path = output_path or new_scratch_path(spark, "token-files")
    tokenizer = read_model(WORD_TOKENIZER, tokenizer_folder)
    write_token_files(
        read_table(spark, folder), target_path, make_encoder_factory(tokenizer, END_ID)
    )
    if not output_path:
        Folder(spark, target_path).remove_on_exit()
    checksums = apply_in_chunks(
        lambda: _compute_checksums, col("ids"), "n_tokens bigint, ids_crc32 bigint"
    )
    return with_struct_fields(read_token_files(spark, target_path), checksums).drop(
        "ids"
    )


def _compute_checksums(lists: pa.Array) -> pa.StructArray:
    offsets = get_offsets(lists)
    ids_per_doc = np.split(lists.flatten().to_numpy().astype("<u4"), offsets[1:-1])
    return as_struct(
        {
            "n_tokens": np.diff(offsets),
            "ids_crc32": pa.array(map(zlib.crc32, ids_per_doc), pa.int64()),
        }
    )
