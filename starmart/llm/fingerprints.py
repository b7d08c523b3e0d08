"""Homomorphic document fingerprints, computed as the sum of per-paragraph hash vectors.

Each paragraph is hashed to a wide vector of 16-bit lanes, and the vectors are added modulo 2^16 (Bellare and
Micciancio, 1997; the 1,024 lanes follow Lewi et al., 2019). Documents with the same multiset of paragraphs
therefore have equal fingerprints, and a stored fingerprint can be updated incrementally without the original text.

The first 1,024 lanes hold pseudorandom hash output and are used for equality checks. The other 512 are a count
sketch: each paragraph, and each short phrase within it, adds 1 or -1 to one lane. The sketch is used to estimate
the overlap between two documents, even when their paragraphs differ slightly.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, sha2

from starmart.llm.arrays import (
    to_binary_array,
    chunk_slices,
    get_offsets,
    splitmix64,
    utf8_bytes,
)
from starmart.llm.columns import sanitize_text

EQUALITY_LANES = 1024
SKETCH_LANES = 512
LANES = EQUALITY_LANES + SKETCH_LANES
PHRASE_BYTES = 16
_LANE = np.dtype("<u2")
# Vectors are wide, so limit the number of documents or paragraphs processed at once.
_VECTOR_BATCH_SIZE = 128


def with_fingerprints(docs: DataFrame, separator: str = "\n") -> DataFrame:
    """Add a full-text `fingerprint` column and `fingerprint_digest`, a compact key for joins and grouping.

    Null or empty text gets an all-zero fingerprint, and long text is never truncated. Duplicate rows get equal
    fingerprints, empty input gives empty output, and existing columns with the output names are overwritten.
    """
    fingerprinted = docs.withColumn("fingerprint", fingerprint("text", separator))
    return fingerprinted.withColumn("fingerprint_digest", digest("fingerprint"))


def fingerprint(text: Column | str, separator: str = "\n") -> Column:
    """Return the binary fingerprint of a text, split into paragraphs on `separator`.

    Paragraphs are compared byte by byte, and those containing only ASCII whitespace are ignored. Text with no
    remaining paragraphs, including null or empty text, gets an all-zero fingerprint.
    """
    return _apply_arrow_udf(
        partial(_compute_fingerprints, separator=separator.encode()),
        "binary",
        sanitize_text(text),
    )


def updated(
    stored: Column | str,
    inserted: Column | str,
    deleted: Column | str,
    separator: str = "\n",
) -> Column:
    """Return the `stored` fingerprint with the paragraphs in `inserted` added and those in `deleted` removed.

    Nulls are treated as having no paragraphs. Updates are commutative, so a delete may arrive before its insert.
    """
    update_fn = partial(_update_fingerprints, separator=separator.encode())
    return _apply_arrow_udf(
        update_fn, "binary", stored, sanitize_text(inserted), sanitize_text(deleted)
    )


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """Estimate the phrase-level Tanimoto similarity of two fingerprints, from 0 to 1.

    Only equal fingerprints score 1. Null is treated as the fingerprint of an empty text.
    """
    return _apply_arrow_udf(_estimate_similarity, "double", one, other)


def digest(stored: Column | str) -> Column:
    """Return the hex SHA-256 digest of a fingerprint. It supports equality checks but not incremental updates."""
    return sha2(stored, 256)


def _apply_arrow_udf(
    func: Callable[..., pa.Array], dtype: str, *args: Column | str
) -> Column:
    """Apply `func` in small batches as a scalar Arrow UDF.

    Scalar UDFs share one Python worker, whereas each iterator UDF needs its own.
    """

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        batches = (
            slice(start, start + _VECTOR_BATCH_SIZE)
            for start in range(0, len(columns[0]), _VECTOR_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [func(*(column[batch] for column in columns)) for batch in batches]
        )

    return arrow_udf(apply_in_batches, dtype)(*args)


def _compute_fingerprints(texts: pa.Array, separator: bytes) -> pa.Array:
    return _vectors_to_arrow(_compute_fingerprint_vectors(texts, separator))


def _update_fingerprints(
    stored: pa.Array, inserted: pa.Array, deleted: pa.Array, separator: bytes
) -> pa.Array:
    vectors = _compute_fingerprint_vectors(inserted, separator)
    vectors -= _compute_fingerprint_vectors(deleted, separator)
    vectors += _arrow_to_vectors(stored)
    return _vectors_to_arrow(vectors)


def _compute_fingerprint_vectors(texts: pa.Array, separator: bytes) -> np.ndarray:
    vectors = np.zeros((len(texts), LANES), _LANE)
    for vector, text in zip(vectors, texts.cast(pa.large_binary())):
        paragraph_counts = iter(
            Counter(filter(bytes.strip, text.as_py().split(separator))).items()
        )
        while batch := dict(islice(paragraph_counts, _VECTOR_BATCH_SIZE)):
            # One extra lane of hash output selects the paragraph's sketch lane and sign.
            hash_bytes = b"".join(
                hashlib.shake_128(paragraph).digest(2 * EQUALITY_LANES + 2)
                for paragraph in batch
            )
            hash_lanes = np.frombuffer(hash_bytes, _LANE).reshape(len(batch), -1)
            counts = np.array(list(batch.values())).astype(_LANE)
            selectors = hash_lanes[:, -1]
            vector[:EQUALITY_LANES] += (hash_lanes[:, :-1] * counts[:, None]).sum(
                axis=0, dtype=_LANE
            )
            np.add.at(
                vector,
                EQUALITY_LANES + selectors % SKETCH_LANES,
                np.where(selectors >> 15, counts, -counts),
            )
    for chunk in chunk_slices(get_offsets(texts)):
        rows, hashes = _hash_phrases(texts[chunk], separator)
        signs = (hashes >> 63).astype(_LANE) * 2 - 1
        np.add.at(
            vectors[chunk].ravel(),
            rows * LANES + EQUALITY_LANES + (hashes % SKETCH_LANES).astype(int),
            signs,
        )
    return vectors


def _hash_phrases(texts: pa.Array, separator: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every phrase.

    A phrase is a window of `PHRASE_BYTES` bytes within one paragraph, starting at the space before a word.
    """
    paragraphs = pc.split_pattern(texts, separator)
    data = utf8_bytes(paragraphs.flatten())
    offsets = get_offsets(paragraphs.flatten())
    starts = np.flatnonzero((data[:-1] == ord(" ")) & (data[1:] > ord(" ")))
    starts = starts[
        starts + PHRASE_BYTES <= offsets[np.searchsorted(offsets, starts, "right")]
    ]
    halves = sliding_window_view(np.pad(data, (0, PHRASE_BYTES)), PHRASE_BYTES)[
        starts
    ].view("<u8")
    rows = np.searchsorted(offsets[get_offsets(paragraphs)], starts, "right") - 1
    return rows, splitmix64(splitmix64(halves[:, 0]) ^ halves[:, 1])


def _estimate_similarity(one: pa.Array, other: pa.Array) -> pa.Array:
    left, right = (
        _arrow_to_vectors(column)[:, EQUALITY_LANES:].view("<i2")
        for column in (one, other)
    )
    row_dot = partial(np.einsum, "ij,ij->i", dtype=np.int64)
    intersection = row_dot(left, right)
    estimate = intersection / np.maximum(
        row_dot(left, left) + row_dot(right, right) - intersection, 1
    )
    is_equal = (_arrow_to_vectors(one) == _arrow_to_vectors(other)).all(axis=1)
    return pa.array(
        np.where(is_equal, 1.0, np.clip(estimate, 0.0, 1 - 1 / SKETCH_LANES))
    )


def _arrow_to_vectors(column: pa.Array) -> np.ndarray:
    filled = (
        column.fill_null(bytes(LANES * _LANE.itemsize)) if column.null_count else column
    )
    return utf8_bytes(filled).view(_LANE).reshape(len(column), LANES)


def _vectors_to_arrow(vectors: np.ndarray) -> pa.Array:
    offsets = np.arange(len(vectors) + 1) * LANES * _LANE.itemsize
    return to_binary_array(vectors.view(np.uint8).ravel(), offsets).cast(pa.binary())
