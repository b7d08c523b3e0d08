"""Encode text as token ids with the `tokenizers` library.

The library spends most of its time tokenizing repeated words. If a tokenizer lowercases text and splits it into
runs of letters, encoding each distinct run only once produces the same ids many times faster.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starmart.llm.arrays import (
    to_binary_array,
    chunks,
    lengths_to_offsets,
    get_offsets,
    utf8_bytes,
)
from starmart.llm.columns import ChunkFunction, apply_in_chunks, sanitize_text
from starmart.llm.segments import build_id_lists, concat_segment_ids
from starmart.llm.words import split_words

# Words are deduplicated within text chunks of this size.
TEXT_CHUNK_BYTES = 16 << 20

# The pipeline required for word-level encoding, as it appears in the tokenizer's JSON file.
_WORD_LEVEL_PIPELINE = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# The Latin, Greek and Cyrillic Unicode blocks, in which no letter combines with the preceding one.
_ALPHABET_CODE_POINTS = range(0x500)
# Byte-level encoding maps these bytes to themselves and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode_ids(
    docs: DataFrame, tokenizer_json: bytes, end_id: int | None = None
) -> DataFrame:
    """Tokenize each text with the serialized tokenizer into an `ids` column, appending `end_id` if given.

    No special tokens, padding or truncation are applied. Null text is treated as empty. Duplicate rows get
    identical ids, and empty input produces empty output.
    """
    return docs.withColumn(
        "ids",
        apply_in_chunks(
            make_encoder_factory(tokenizer_json, end_id),
            sanitize_text(),
            "array<int>",
            TEXT_CHUNK_BYTES,
        ),
    )


def make_encoder_factory(
    tokenizer_json: bytes, end_id: int | None = None
) -> Callable[[], ChunkFunction]:
    """Return a factory that each task calls to create the encoder used by `encode_ids`."""
    use_word_encoder = _supports_word_level_encoding(json.loads(tokenizer_json))

    def create_encoder() -> ChunkFunction:
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return (
            _WordEncoder(tokenizer, end_id)
            if use_word_encoder
            else partial(_encode_texts, tokenizer, end_id)
        )

    return create_encoder


def _supports_word_level_encoding(config: dict) -> bool:
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    return (
        all(
            config.get(step) == expected
            for step, expected in _WORD_LEVEL_PIPELINE.items()
        )
        and bool(model.get("end_of_word_suffix"))
        and not model.get("dropout")
        and all(
            token["content"].split() == [token["content"]] and not token["single_word"]
            for token in added_tokens
        )
        and not any(token["content"][0].isalpha() for token in added_tokens)
    )


def _encode_texts(
    library: Tokenizer, end_id: int | None, texts: pa.Array
) -> pa.ListArray:
    encodings = (
        library.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    id_lists = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
    return build_id_lists(
        id_lists.flatten().to_numpy(), get_offsets(id_lists), None, end_id
    )


class _WordEncoder:
    """Encoder that splits each word into a stem (its leading letters) and a tail (the remainder).

    Stems are passed directly to the tokenizer's model. Only tails need the full tokenizer pipeline.
    """

    def __init__(self, library: Tokenizer, end_id: int | None) -> None:
        self.library, self.end_id = library, end_id
        letters = list(filter(str.isalpha, map(chr, _ALPHABET_CODE_POINTS)))
        case_pairs = zip(letters, pc.utf8_lower(pa.array(letters)).to_pylist())
        self.letters = "".join(
            char
            for char, lower in case_pairs
            if library.normalizer.normalize_str(char) == lower
        )
        substitutes = map(chr, range(0x100, 0x200))
        self.byte_characters = pa.array(
            [chr(n) if n in _PRINTABLE_BYTES else next(substitutes) for n in range(256)]
        )
        vocabulary = library.get_vocab()
        suffix = library.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        word_chunks = [split_words(chunk) for chunk in chunks([texts])]
        stems, tails = zip(
            *(self._stems_and_tails(words.distinct) for words in word_chunks)
        )
        stems, tails = (
            pa.concat_arrays(parts).dictionary_encode() for parts in (stems, tails)
        )
        id_lookup = pa.concat_arrays(
            [
                *map(self._stem_ids, chunks([stems.dictionary])),
                self._tail_ids(tails.dictionary),
            ]
        )
        lookup_indices = np.column_stack(
            [stems.indices, tails.indices.to_numpy() + len(stems.dictionary)]
        )

        id_lists = []
        for words, chunk_indices in zip(
            word_chunks,
            np.split(
                lookup_indices,
                np.cumsum([len(words.distinct) for words in word_chunks]),
            ),
        ):
            stem_tail_ids = id_lookup.take(chunk_indices.ravel())
            word_ids = to_binary_array(
                utf8_bytes(stem_tail_ids), get_offsets(stem_tail_ids)[::2].copy()
            )
            id_lists.append(
                build_id_lists(*concat_segment_ids(words, word_ids), None, self.end_id)
            )
        return pa.concat_arrays(id_lists)

    def _stems_and_tails(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Split each word into a lowercased stem and a tail.

        A stem must end the word or be followed by ASCII, since other characters might continue its run of letters.
        """
        data = utf8_bytes(words)
        offsets = get_offsets(words)
        starts, stops = offsets[:-1], offsets[1:]
        stem_ends = (
            stops - pc.binary_length(pc.utf8_ltrim(words, self.letters)).to_numpy()
        )
        can_split = (stem_ends == stops) | (
            np.append(data, np.uint8(0))[stem_ends] < 0x80
        )
        split_offsets = np.append(
            np.column_stack([starts, np.where(can_split, stem_ends, starts)]), len(data)
        )
        parts = to_binary_array(data, split_offsets).view(pa.large_string())
        return pc.utf8_lower(parts[::2]), parts[1::2]

    def _stem_ids(self, stems: pa.Array) -> pa.Array:
        """Return the 32-bit token ids of each stem, packed as bytes."""
        characters = self.byte_characters.take(utf8_bytes(stems))
        mapped_stems = to_binary_array(
            utf8_bytes(characters), get_offsets(characters)[get_offsets(stems)]
        )
        tokens = map(
            self.library.model.tokenize,
            mapped_stems.view(pa.large_string()).to_numpy(zero_copy_only=False),
        )
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.int32)
        word_offsets = np.append(0, np.flatnonzero(self.ends_word[ids]) + 1)
        return _ids_to_binary(
            ids, word_offsets[lengths_to_offsets(np.diff(get_offsets(stems)) > 0)]
        )

    def _tail_ids(self, tails: pa.Array) -> pa.Array:
        id_lists = _encode_texts(self.library, None, tails)
        return _ids_to_binary(id_lists.flatten().to_numpy(), get_offsets(id_lists))


def _ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(ids.view(np.uint8), ids.itemsize * offsets)
