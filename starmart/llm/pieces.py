"""SentencePiece encoding and decoding for byte-pair encoding (BPE) models.

Each segment starts as single characters. Adjacent pairs that form a vocabulary piece go into a priority queue,
and the highest-scoring pair (leftmost on ties) is merged until none remain. The sentencepiece library provides
the vocabulary and normalisation, and validates every uncached segment in each Arrow batch.
"""

from __future__ import annotations

from array import array
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from starmart.llm.arrays import to_binary_array, get_offsets, utf8_bytes
from starmart.llm.columns import (
    as_struct,
    apply_in_chunks,
    sanitize_text,
    with_struct_fields,
)
from starmart.llm.segments import (
    TextSegmenter,
    SegmentCache,
    build_id_lists,
    concat_segment_ids,
)

SPACE_MARK = "▁"
# Protobuf fields appended to a serialised model to disable its character map, dummy prefix and whitespace trimming.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_ENCODING_MISMATCH_MESSAGE = (
    "The library encodes a text differently: the model is not a plain merge model"
)
# Maps Python's surrogate escapes for undecodable bytes to the Unicode replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class PieceModel:
    """The vocabulary of a SentencePiece model, with space markers replaced by plain spaces."""

    def __init__(self, model: bytes) -> None:
        self.library = processor = SentencePieceProcessor(model_proto=model)
        all_ids = list(range(processor.get_piece_size()))
        self.spellings = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(all_ids)
        ]
        self.is_byte = np.array(processor.is_byte(all_ids))
        self.is_control = np.array(processor.is_control(all_ids))
        is_reserved = (
            self.is_byte
            | self.is_control
            | processor.is_unknown(all_ids)
            | processor.is_unused(all_ids)
        )
        self.ids = {
            self.spellings[index]: index
            for index in np.flatnonzero(~is_reserved).tolist()
        }
        self.scores = dict(zip(self.ids, processor.get_score(list(self.ids.values()))))
        self.byte_ids = {
            int(self.spellings[index][1:-1], 16): index
            for index in np.flatnonzero(self.is_byte).tolist()
        }

    def normalised(self, texts: pa.Array) -> pa.Array:
        normalised_texts = map(self.library.normalize, texts.to_pylist())
        return pa.array(
            [text.replace(SPACE_MARK, " ") for text in normalised_texts],
            pa.large_string(),
        )


def encode_pieces(
    docs: DataFrame,
    model: bytes,
    add_start: bool = False,
    add_end: bool = False,
    decode: bool = False,
    check_every: int = 16,
) -> DataFrame:
    """Tokenise each text with the serialised `model`, adding `ids` and optionally the `decoded` text.

    Every distinct segment is validated against the sentencepiece library. To validate segmentation, the first text
    in each batch and every `check_every`-th after it are also compared in full; use 1 to check all texts. Any
    mismatch fails the job, which rejects unigram models and user-defined symbols.

    Null or empty texts produce only the requested BOS and EOS ids, and long texts are not truncated. Duplicate rows
    get identical ids, empty input gives empty output, and existing columns with the output names are overwritten.
    """

    def create_encoder():
        piece_model = PieceModel(model)
        encoder = _Encoder(piece_model, add_start, add_end, check_every)
        if not decode:
            return lambda texts: as_struct({"ids": encoder(texts)})
        decoder = _Decoder(piece_model, check_every)
        return lambda texts: as_struct(
            {"ids": (ids := encoder(texts)), "decoded": decoder(ids)}
        )

    schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return with_struct_fields(
        docs, apply_in_chunks(create_encoder, sanitize_text(), schema)
    )


def decode_pieces(
    encoded_df: DataFrame, model: bytes, check_every: int = 16
) -> DataFrame:
    """Decode `ids` into a `decoded` column, validating a sample of rows as `encode_pieces` does.

    Control ids and nulls are skipped, and a null or empty list decodes to an empty string. Each invalid UTF-8
    byte becomes U+FFFD. An id outside the vocabulary raises an error.
    """
    ids = coalesce(array_compact(col("ids").cast("array<int>")), F.array())
    return encoded_df.withColumn(
        "decoded",
        apply_in_chunks(
            lambda: _Decoder(PieceModel(model), check_every), ids, "string"
        ),
    )


def merge_symbols(segment: str, costs: dict[str, float]) -> list[str]:
    """Apply BPE merges to a segment, lowest cost first. `costs` maps each piece to its negated score."""
    end = len(segment)
    symbols = [*segment, ""]
    prev_pos = list(range(-1, end))
    heap = [
        (costs[pair], left, pair)
        for left, pair in enumerate(map(add, segment, segment[1:]))
        if pair in costs
    ]
    heapify(heap)
    while heap:
        _, left, merged = heappop(heap)
        # Symbols are stored at the index of their first character. A heap entry is stale if either symbol has changed.
        right = left + len(symbols[left])
        next_pos = left + len(merged)
        if not left < right < next_pos or right + len(symbols[right]) != next_pos:
            continue
        symbols[left], symbols[right], prev_pos[next_pos] = merged, "", left
        if left and (pair := symbols[prev_pos[left]] + merged) in costs:
            heappush(heap, (costs[pair], prev_pos[left], pair))
        if next_pos < end and (pair := merged + symbols[next_pos]) in costs:
            heappush(heap, (costs[pair], left, pair))
    return list(filter(None, symbols))


class _Encoder:
    def __init__(
        self, model: PieceModel, add_start: bool, add_end: bool, check_every: int
    ) -> None:
        self.model, self.check_every = model, check_every
        self.first = model.library.bos_id() if add_start else None
        self.last = model.library.eos_id() if add_end else None
        self.cut = TextSegmenter(model.ids)
        self.ids_of = SegmentCache(_Merger(model))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        segments = self.cut(self.model.normalised(texts))
        ids, offsets = concat_segment_ids(
            segments, pa.array(self.ids_of(segments.distinct), pa.large_binary())
        )
        if not self.model.byte_ids:
            ids, offsets = _collapse_repeated_id(
                self.model.library.unk_id(), ids, offsets
            )
        for row in range(0, len(texts), self.check_every):
            if ids[
                offsets[row] : offsets[row + 1]
            ].tolist() != self.model.library.encode(texts[row].as_py()):
                raise ValueError(_ENCODING_MISMATCH_MESSAGE)
        return build_id_lists(ids, offsets, self.first, self.last)


class _Merger:
    """Encodes each segment as packed 32-bit token ids and validates them against the sentencepiece library."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.unknown = model.library.unk_id()
        self.costs = {piece: -score for piece, score in model.scores.items()}
        self.library = SentencePieceProcessor(
            model_proto=model.library.serialized_model_proto() + _NO_NORMALISATION
        )

    def __call__(self, segments: list[str]) -> list[bytes]:
        encoded = list(map(self._ids, segments))
        if segments and encoded != [
            array("i", ids).tobytes()
            for ids in self.library.encode(segments, num_threads=1)
        ]:
            raise ValueError(_ENCODING_MISMATCH_MESSAGE)
        return encoded

    def _ids(self, segment: str) -> bytes:
        ids = array("i")
        vocab = self.model.ids
        byte_ids = self.model.byte_ids
        for symbol in merge_symbols(segment, self.costs):
            if symbol in vocab:
                ids.append(vocab[symbol])
            elif byte_ids:
                ids.extend(byte_ids[byte] for byte in symbol.encode())
            elif self.unknown not in ids[-1:]:
                ids.append(self.unknown)
        return ids.tobytes()


def _collapse_repeated_id(
    token_id: int, ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    dup_indices = np.setdiff1d(
        np.flatnonzero((ids[1:] == token_id) & (ids[:-1] == token_id)) + 1, offsets
    )
    return np.delete(ids, dup_indices), offsets - np.searchsorted(dup_indices, offsets)


class _Decoder:
    def __init__(self, model: PieceModel, check_every: int) -> None:
        self.model, self.check_every = model, check_every
        piece_bytes = [
            b"" if is_control else piece.encode()
            for piece, is_control in zip(model.spellings, model.is_control)
        ]
        piece_bytes[model.library.unk_id()] = model.library.decode(
            [model.library.unk_id()]
        ).encode()
        for byte, index in model.byte_ids.items():
            piece_bytes[index] = bytes([byte])
        # Strip the dummy prefix space that normalisation adds to the first piece of a text.
        first_piece_bytes = list(piece_bytes)
        if model.library.normalize("a").startswith(SPACE_MARK):
            for index in model.ids.values():
                first_piece_bytes[index] = piece_bytes[index].removeprefix(b" ")
        self.surfaces = pa.array(piece_bytes + first_piece_bytes, pa.large_binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        offsets = get_offsets(id_lists)
        vocab_size = len(self.model.spellings)
        if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
            raise ValueError(f"Ids must lie between 0 and {vocab_size - 1}")
        non_control_indices = np.append(
            np.flatnonzero(~self.model.is_control[ids]), len(ids)
        )
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        surface_ids = ids.copy()
        surface_ids[first_indices[first_indices < offsets[1:]]] += vocab_size
        surfaces = self.surfaces.take(surface_ids)
        text_bytes = to_binary_array(
            utf8_bytes(surfaces), get_offsets(surfaces)[offsets]
        ).to_pylist()

        # A control id emits no text but ends a run of byte tokens, so affected rows are decoded one run at a time.
        boundaries = np.flatnonzero(self.model.is_control[ids[:-1]]) + 1
        rows_to_split = set(
            (
                np.searchsorted(
                    offsets, boundaries[self.model.is_byte[ids[boundaries]]], "right"
                )
                - 1
            ).tolist()
        )
        texts = list(map(_decode_utf8, text_bytes))
        for row in rows_to_split:
            pieces = surfaces[offsets[row] : offsets[row + 1]].to_numpy(
                zero_copy_only=False
            )
            texts[row] = "".join(
                _decode_utf8(b"".join(run))
                for run in np.split(pieces, np.flatnonzero(pieces == b""))
            )
        for row in range(0, len(id_lists), self.check_every):
            if texts[row] != (
                self.model.library.decode(ids[offsets[row] : offsets[row + 1]].tolist())
                or ""
            ):
                raise ValueError(
                    "The library decodes a list of ids differently: the model is not supported"
                )
        return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
