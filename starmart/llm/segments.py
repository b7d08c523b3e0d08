"""Shared tokenizer utilities: model loading, text segmentation and per-segment caching."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa

from starmart.errors import StarmartError
from starmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_offsets,
    utf8_bytes,
)
from starmart.llm.words import SegmentedTexts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_CACHE_ENTRIES = 400_000
MAX_CACHED_SEGMENT_CHARS = 48


def read_model(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from `folder` (default `$TOKENIZER_DIR`). Its bytes are sent to executors with the job."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise StarmartError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name).read_bytes()


class TextSegmenter:
    """Splits texts at boundaries that no vocabulary piece can span.

    A character boundary is safe if the bytes on either side are never adjacent in any piece. The segments, mostly
    words, can then be tokenised independently with exactly the same result as tokenising the whole text.
    """

    def __init__(self, pieces: Iterable[str]) -> None:
        # 0xFF never occurs in UTF-8, so it is a safe delimiter.
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in pieces), np.uint8
        )
        self.may_cut = np.ones((256, 256), bool)
        self.may_cut[vocab_bytes[:-1], vocab_bytes[1:]] = False
        self.may_cut[:, 0x80:0xC0] = False

    def __call__(self, texts: pa.Array) -> SegmentedTexts:
        data = utf8_bytes(texts)
        offsets = get_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, boundaries).dictionary_encode()
        return SegmentedTexts(
            encoded.dictionary.cast(pa.string()),
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )


class SegmentCache:
    """A bounded cache for the per-segment results of a batch function. Only short segments are cached."""

    def __init__(self, compute: Callable[[list[str]], Iterable]) -> None:
        self.compute = compute
        self.known: dict[str, object] = {}

    def __call__(self, distinct_segments: pa.Array) -> list:
        segments = distinct_segments.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self.known.get, segments))
        cache_misses = [index for index, result in enumerate(results) if result is None]
        for index, result in zip(
            cache_misses,
            self.compute([segments[index] for index in cache_misses]),
            strict=True,
        ):
            results[index] = result
            if len(segments[index]) <= MAX_CACHED_SEGMENT_CHARS:
                self.known[segments[index]] = result
        if len(self.known) > MAX_CACHE_ENTRIES:
            # Frequent segments tend to appear early, so evict the newest entries.
            self.known = dict(islice(self.known.items(), 3 * MAX_CACHE_ENTRIES // 4))
        return results


def concat_segment_ids(
    segments: SegmentedTexts, ids_per_segment: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Build flat token ids and per-text offsets from the packed 32-bit ids of each distinct segment."""
    packed_ids = ids_per_segment.take(segments.codes)
    return (
        utf8_bytes(packed_ids).view(np.int32),
        get_offsets(packed_ids)[segments.offsets] // 4,
    )


def build_id_lists(
    ids: np.ndarray, offsets: np.ndarray, bos_id: int | None, eos_id: int | None
) -> pa.ListArray:
    """Build one token id list per text, prepending `bos_id` and appending `eos_id` if given."""
    for special_id, offset_slice in (
        (bos_id, slice(None, -1)),
        (eos_id, slice(1, None)),
    ):
        if special_id is not None:
            ids = np.insert(ids, offsets[offset_slice], special_id)
            offsets = lengths_to_offsets(np.diff(offsets) + 1)
    return to_list_array(ids, offsets)
