"""Split a chunk of texts into dictionary-encoded words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starmart.llm.arrays import get_offsets

# Odd multiplier shared by all rolling hashes, which wrap around at 64 bits.
ROLLING_BASE = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class SegmentedTexts:
    """Dictionary-encoded text segments. Text `i` consists of `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> SegmentedTexts:
    """Split non-null texts on ASCII whitespace. `distinct` may contain an unreferenced empty string."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
    offsets = get_offsets(word_lists)
    codes = np.delete(encoded.indices.to_numpy(), empty_indices)
    return SegmentedTexts(
        encoded.dictionary, codes, offsets - np.searchsorted(empty_indices, offsets)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )
