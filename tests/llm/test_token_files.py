"""Round-trip tests for token IDs, PFOR block encoding and token files."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.errors import StarmartError
from starmart.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from starmart.llm.queries import (
    END_ID,
    WORD_TOKENIZER,
    read_table,
    token_file_round_trip,
)
from starmart.llm.segments import read_model
from starmart.llm.token_files import (
    TokenFile,
    serialize_token_file,
    read_token_files,
    write_token_files,
)
from starmart.llm.token_ids import encode_ids, make_encoder_factory
from starmart.session import create_local_dataframe
from tests.llm.corpus import collect_by_doc_id, documents, with_conflicting_columns

ENCODED_SCHEMA = "doc_id bigint, ids array<int>"


@pytest.mark.parametrize("percentile", [0.1, 50, 90, 100])
@pytest.mark.parametrize("bits", [0, 1, 8, 16, 17, 32])
@pytest.mark.parametrize("count", [0, 1, 128, 1000])
def test_block_encoding_round_trip(percentile, bits, count):
    rng = np.random.default_rng(count)
    values = (
        rng.integers(0, 1 << bits, count) >> rng.integers(0, bits + 1, count)
    ).astype(np.uint32)
    assert (
        decode_blocks(encode_blocks(values, percentile))[:count].tolist()
        == values.tolist()
    )


def test_stores_outliers_as_exceptions_without_increasing_bit_width():
    values = 1000 + np.arange(BLOCK_SIZE) % 8
    values[[5, 77]] = 60_000
    blocks = encode_blocks(values)
    assert blocks.index.tolist() == [(1000, 0, 0), (0, 3, 2)]
    assert (blocks.exception_positions.tolist(), blocks.exception_bits.tolist()) == (
        [5, 77],
        [59_000 >> 3] * 2,
    )


def test_token_file_supports_random_access_and_detects_truncation():
    ids = np.random.default_rng(0).zipf(1.3, 700).clip(max=2**31 - 1).tolist()
    content = serialize_token_file(
        pa.array([7]), pa.array([ids], pa.list_(pa.int32())), 90
    )
    file = TokenFile(pa.BufferReader(content))
    for start, stop in [
        (0, 0),
        (0, 700),
        (127, 129),
        (128, 256),
        (300, 300),
        (699, 700),
    ]:
        assert file.ids(start, stop).tolist() == ids[start:stop]
    with pytest.raises(ValueError, match="incomplete"):
        TokenFile(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_ids_match_reference_tokenizer(spark, texts, name):
    reference = Tokenizer.from_buffer(read_model(name))
    rng = random.Random(14)
    pieces = [
        *"  aAsZ'.1éİıΣς×ǅ\u0301\u00a0\u037e",
        "'ll",
        "<|endoftext|>",
        "<|EndOfText|>",
        "</w>",
    ]
    random_texts = [
        "".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(500)
    ]
    texts = [
        *texts,
        *random_texts,
        " ".join(f"{chr(n)} a{chr(n)}b." for n in range(0x600)),
    ]
    expected = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert (
        collect_by_doc_id(
            encode_ids(
                with_conflicting_columns(documents(spark, texts), "ids"),
                read_model(name),
                2,
            ),
            "ids",
        )
        == expected
    )


def test_writes_documents_in_order_and_ignores_orphan_files(spark, tmp_path):
    rng = random.Random(5)
    output_dir = tmp_path / "token files"
    id_lists = [
        [rng.randrange(50_000) for _ in range(rng.choice([0, 3, 40, 900]))]
        for _ in range(300)
    ]
    edge_cases = [
        (None, [4]),
        (-(2**63), [8]),
        (-9, None),
        (-7, [1, None, 2]),
        (-7, [1, None, 2]),
        (-7, [3]),
    ]
    input_rows = [*edge_cases, *((2**53 + i, ids) for i, ids in enumerate(id_lists))]
    encoded_df = with_conflicting_columns(
        create_local_dataframe(
            spark, rng.sample(input_rows, len(input_rows)), ENCODED_SCHEMA
        ),
        "range",
        "start",
    )
    manifest = write_token_files(
        encoded_df, str(output_dir), tokens_per_file=2000
    ).collect()
    assert max(file.n_tokens for file in manifest) <= 2000
    (output_dir / "ids-of-a-lost-task.pfor").write_bytes(b"cut off")

    non_null_ids = [
        [value for value in ids or [] if value is not None] for _, ids in input_rows
    ]
    expected = [
        (row[0], start, ids)
        for row, start, ids in zip(
            input_rows, accumulate(map(len, non_null_ids), initial=0), non_null_ids
        )
    ]
    assert sorted(
        map(tuple, read_token_files(spark, str(output_dir)).collect()), key=repr
    ) == sorted(expected, key=repr)
    with pytest.raises(StarmartError, match="already"):
        write_token_files(encoded_df, str(output_dir))


def test_tokenizes_text_on_write(spark, texts, tmp_path):
    tokenizer = read_model(WORD_TOKENIZER)
    docs = with_conflicting_columns(documents(spark, texts), "ids", "range")
    write_token_files(docs, str(tmp_path), make_encoder_factory(tokenizer, END_ID))
    assert collect_by_doc_id(
        read_token_files(spark, str(tmp_path)), "ids"
    ) == collect_by_doc_id(encode_ids(docs, tokenizer, END_ID), "ids")


def test_handles_empty_input(spark, tmp_path):
    assert write_token_files(
        create_local_dataframe(spark, [], ENCODED_SCHEMA), str(tmp_path)
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_sample_checksums_match_reference(spark, sample):
    reference = Tokenizer.from_buffer(read_model(WORD_TOKENIZER))
    corpus = collect_by_doc_id(read_table(spark, sample), "text")
    id_arrays = [
        np.array([*reference.encode(text, add_special_tokens=False).ids, END_ID], "<u4")
        for text in corpus
    ]
    expected = [
        (start, len(ids), zlib.crc32(ids))
        for start, ids in zip(accumulate(map(len, id_arrays), initial=0), id_arrays)
    ]
    assert (
        collect_by_doc_id(
            token_file_round_trip(spark, sample), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )
