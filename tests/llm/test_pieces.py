"""Test SentencePiece encoding and decoding against the sentencepiece library."""

import hashlib
import random

import pytest
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from starmart.llm.pieces import decode_pieces, encode_pieces, merge_symbols
from starmart.llm.queries import piece_round_trip, read_table
from starmart.session import create_local_dataframe
from tests.llm.corpus import collect_by_doc_id, documents, with_conflicting_columns

# These protobuf fields override a model's settings when appended to its file.
AS_UNIGRAM = b"\x12\x02\x18\x01"
WITHOUT_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
UNREACHABLE_THRESHOLD = 10**9


def test_merges_best_ranked_pair_first_and_breaks_ties_leftmost():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("aaaaa", {"aa": 1}) == ["aa", "aa", "a"]
    assert merge_symbols("abcd", {"bc": 1, "cd": 3, "abc": 2, "abcd": 4}) == ["abcd"]
    assert merge_symbols("", {}) == []


@pytest.mark.parametrize("setting", [b"", WITHOUT_DUMMY_PREFIX])
def test_token_ids_and_decoded_texts_match_sentencepiece(
    spark, texts, piece_model, setting
):
    rng = random.Random(2)
    reference = SentencePieceProcessor(model_proto=piece_model + setting)
    random_texts = [
        "".join(rng.choices("  ▁\nthein.=-*é😀龘", k=rng.randint(0, 60)))
        for _ in range(500)
    ]
    corpus = [*texts[: -1 if setting else None], *random_texts]
    encoded_df = encode_pieces(
        documents(spark, corpus),
        piece_model + setting,
        True,
        True,
        decode=True,
        check_every=UNREACHABLE_THRESHOLD,
    )
    expected = [
        reference.encode(text or "", add_bos=True, add_eos=True) for text in corpus
    ]
    assert collect_by_doc_id(encoded_df, "ids", "decoded") == [
        (ids, reference.decode(ids)) for ids in expected
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, piece_model):
    rng = random.Random(3)
    reference = SentencePieceProcessor(model_proto=piece_model)
    id_pool = [
        0,
        1,
        2,
        *reference.piece_to_id(["▁", "▁▁", "▁the", "in"]),
        *(3 + byte for byte in " é€😀".encode()),
    ]
    id_sequences = [rng.choices(id_pool, k=rng.randint(1, 8)) for _ in range(3000)]
    encoded_df = create_local_dataframe(
        spark,
        enumerate([*id_sequences, None, [], [None, 272]]),
        "doc_id bigint, ids array<bigint>",
    )
    decoded = collect_by_doc_id(
        decode_pieces(encoded_df, piece_model, check_every=UNREACHABLE_THRESHOLD),
        "decoded",
    )
    assert decoded == [*map(reference.decode, id_sequences), "", "", "the"]


def test_validation_rejects_unigram_model(spark, texts, piece_model):
    with pytest.raises(PythonException, match="not a plain merge model"):
        encode_pieces(
            documents(spark, texts[:-1], 1), piece_model + AS_UNIGRAM, check_every=1
        ).collect()


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, piece_model):
    docs = with_conflicting_columns(documents(spark, ["the"]), "ids")
    assert (
        collect_by_doc_id(
            encode_pieces(docs.union(docs), piece_model), "ids", "_fields"
        )
        == [([272], "theirs")] * 2
    )
    assert encode_pieces(documents(spark, []), piece_model).collect() == []


def test_sample_digests_match_sentencepiece(spark, sample, piece_model):
    reference = SentencePieceProcessor(model_proto=piece_model)

    def compute_expected_digests(text: str) -> tuple:
        ids = reference.encode(text, add_eos=True)
        hash_inputs = " ".join(map(str, ids)), reference.decode(ids)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    actual = collect_by_doc_id(
        piece_round_trip(spark, sample), "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert actual == list(
        map(
            compute_expected_digests,
            collect_by_doc_id(read_table(spark, sample), "text"),
        )
    )
