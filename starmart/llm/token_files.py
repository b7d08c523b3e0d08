"""Store token ids in compact binary files that support random access during training.

A folder contains `.pfor` files and a Parquet `manifest` table that lists each file with its offset in the global
token stream. Executors write files under unique names and the manifest is written last, so orphaned files from
failed or retried tasks are never read. All numbers are little-endian. File layout:

| Section | Content |
|---|---|
| header | `HEADER`: the magic bytes and the sizes of the other sections |
| documents | one `DOCUMENT_ENTRY` per document: its id, a validity flag and its end token offset |
| block index, planes, exception positions, exception bits | the fields of `pfor.EncodedBlocks` |
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.errors import StarmartError
from starmart.files import Folder
from starmart.llm.arrays import to_list_array, chunk_slices, get_offsets
from starmart.llm.columns import ChunkFunction, sanitize_text
from starmart.llm.id_ranges import find_range_index, compute_range_starts
from starmart.llm.pfor import (
    BLOCK_SIZE,
    INDEX_ENTRY,
    PLANE,
    EncodedBlocks,
    decode_blocks,
    encode_blocks,
)
from starmart.llm.token_ids import TEXT_CHUNK_BYTES
from starmart.operators.numbering import with_running_total
from starmart.scratch import stage
from starmart.session import get_shuffle_partitions

MAGIC = b"PFORIDS1"
# Magic bytes; document, index entry, plane and exception counts; bytes per exception.
HEADER = "<8s5Q"
DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])
MANIFEST = "manifest"


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder_factory: Callable[[], ChunkFunction] | None = None,
    percentile: float = 90.0,
    tokens_per_file: int = 1 << 23,
) -> DataFrame:
    """Write the `ids` of all rows in ascending `doc_id` order and return the manifest.

    If `encoder_factory` is given (see `make_encoder_factory`), `text` is tokenized in the write tasks, because text
    is cheaper to shuffle than token ids.

    `folder` must be accessible to executors through pyarrow and must not already contain a manifest. Documents are
    never split, so a very long one can make its file exceed `tokens_per_file`. Null lists and null elements produce
    no ids, and null text is treated as empty. Rows with a null `doc_id` sort first. Rows with a duplicate `doc_id`
    are all written, ordered by content. Other columns are ignored regardless of name. Empty input produces an empty
    manifest.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.has(MANIFEST):
        raise StarmartError(f"{folder} holds token files already")
    content_col = (
        sanitize_text().alias("text")
        if encoder_factory
        else col("ids").cast("array<int>")
    )
    input_df = docs.select(col("doc_id").cast("bigint"), content_col)
    bucketed_df = input_df.withColumn(
        "range", find_range_index(compute_range_starts(input_df), col("doc_id"))
    )
    sorted_df = bucketed_df.repartition(
        get_shuffle_partitions(spark), "range"
    ).sortWithinPartitions("range", *input_df.columns)
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_files(
            _add_token_ids(batches, encoder_factory) if encoder_factory else batches,
            uri,
            percentile,
            tokens_per_file,
        )

    schema = "range int, part int, file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
    files_df = with_running_total(
        stage(sorted_df.mapInArrow(write_partition, schema)),
        "n_tokens",
        ["range", "part"],
    )
    start_offset = (col("running_total") - col("n_tokens")).alias("start")
    manifest_df = files_df.select(
        "rank", "file", start_offset, "n_documents", "n_tokens", "n_bytes"
    )
    manifest_df.write.parquet(target.path(MANIFEST))
    return spark.read.parquet(target.path(MANIFEST))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document: `doc_id`, `start` (its global token offset) and `ids`."""
    source = Folder(spark, folder)
    manifest_df = spark.read.parquet(source.path(MANIFEST)).select("file", "start")
    partitioned_df = manifest_df.repartition(get_shuffle_partitions(spark), "file")
    return partitioned_df.mapInArrow(
        partial(_read_files, folder=source.uri()),
        "doc_id bigint, start bigint, ids array<int>",
    )


class TokenFile:
    """Random-access reader for an open token file. Reads only the requested blocks."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        offset = struct.calcsize(HEADER)
        magic, n_documents, n_entries, n_planes, n_exceptions, bytes_per_exception = (
            struct.unpack(HEADER, source.read_at(offset, 0))
        )
        if magic != MAGIC:
            raise ValueError("This is not a token file")
        self.sections = {}
        for name, dtype, count in (
            ("documents", DOCUMENT_ENTRY, n_documents),
            ("index", INDEX_ENTRY, n_entries),
            ("planes", PLANE, n_planes),
            ("positions", np.dtype("u1"), n_exceptions),
            ("bits", np.dtype(f"<u{bytes_per_exception}"), n_exceptions),
        ):
            self.sections[name] = (offset, dtype)
            offset += count * dtype.itemsize
        if offset != source.size():
            raise ValueError("The token file is incomplete")
        self.documents = self._items("documents", 0, n_documents)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions `[start, stop)` in this file."""
        first_block, block_offset = divmod(start, BLOCK_SIZE)
        index = self._items("index", first_block, -(-stop // BLOCK_SIZE) + 1)
        plane_range, exception_range = (
            index[name][[0, -1]].tolist() for name in ("first_plane", "first_exception")
        )
        exceptions = self._items("positions", *exception_range), self._items(
            "bits", *exception_range
        )
        return decode_blocks(
            EncodedBlocks(index, self._items("planes", *plane_range), *exceptions)
        )[block_offset : block_offset + stop - start]

    def _items(self, section: str, start: int, stop: int) -> np.ndarray:
        section_offset, dtype = self.sections[section]
        data = self.source.read_at(
            (stop - start) * dtype.itemsize, section_offset + start * dtype.itemsize
        )
        return np.frombuffer(data, dtype)


def serialize_token_file(
    doc_ids: pa.Array, id_lists: pa.Array, percentile: float
) -> bytes:
    """Serialize documents and their token id lists to the token file format."""
    ids = id_lists.flatten()
    end_offsets = get_offsets(id_lists)[1:]
    if ids.null_count:
        end_offsets = end_offsets - np.searchsorted(
            np.flatnonzero(ids.is_null()), end_offsets
        )
    documents = np.empty(len(doc_ids), DOCUMENT_ENTRY)
    documents["doc_id"], documents["has_id"], documents["end"] = (
        doc_ids.fill_null(0),
        doc_ids.is_valid(),
        end_offsets,
    )
    blocks = encode_blocks(ids.drop_null().to_numpy(), percentile)
    sections = (
        documents,
        blocks.index,
        blocks.planes,
        blocks.exception_positions,
        blocks.exception_bits,
    )
    header = struct.pack(
        HEADER, MAGIC, *map(len, sections[:-1]), blocks.exception_bits.itemsize
    )
    return b"".join([header, *(section.tobytes() for section in sections)])


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path. Their URI schemes differ only for S3."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))


def _add_token_ids(
    batches: Iterator[pa.RecordBatch], encoder_factory: Callable[[], ChunkFunction]
) -> Iterator[pa.RecordBatch]:
    encode = None
    for batch in batches:
        encode = encode or encoder_factory()
        for chunk in chunk_slices(get_offsets(batch["text"]), TEXT_CHUNK_BYTES):
            yield batch[chunk].drop_columns("text").append_column(
                "ids", encode(batch["text"][chunk])
            )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    percentile: float,
    tokens_per_file: int,
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    fs.create_dir(root)
    for part, batch in enumerate(_rebatch_by_file(batches, tokens_per_file)):
        content = serialize_token_file(batch["doc_id"], batch["ids"], percentile)
        file_name = (
            f"ids-{batch['range'][0].as_py():06d}-{part:05d}-{uuid.uuid4().hex}.pfor"
        )
        with fs.open_output_stream(f"{root}/{file_name}") as stream:
            stream.write(content)
        ids = batch["ids"].flatten()
        stats = {
            "n_documents": [len(batch)],
            "n_tokens": [len(ids) - ids.null_count],
            "n_bytes": [len(content)],
        }
        location = {
            "range": batch["range"][:1],
            "part": pa.array([part], pa.int32()),
            "file": [file_name],
        }
        yield pa.record_batch(location | stats)


def _rebatch_by_file(
    batches: Iterator[pa.RecordBatch], tokens_per_file: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into one batch per file, splitting at a new range or before exceeding `tokens_per_file`."""
    buffer, n_tokens, current_range = [], 0, None
    for batch in batches:
        start = 0
        for i, (row_range, row_tokens) in enumerate(
            zip(batch["range"].to_pylist(), np.diff(get_offsets(batch["ids"])))
        ):
            if current_range is not None and (
                row_range != current_range or n_tokens + row_tokens > tokens_per_file
            ):
                yield pa.concat_batches([*buffer, batch[start:i]])
                buffer, n_tokens, start = [], 0, i
            n_tokens = n_tokens + row_tokens
            current_range = row_range
        buffer.append(batch[start:])
    if current_range is not None:
        yield pa.concat_batches(buffer)


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
        with fs.open_input_file(f"{root}/{manifest_entry['file']}") as source:
            token_file = TokenFile(source)
            offsets = np.append(0, token_file.documents["end"])
            for chunk in chunk_slices(offsets):
                documents, chunk_offsets = (
                    token_file.documents[chunk],
                    offsets[chunk.start : chunk.stop + 1],
                )
                ids = token_file.ids(
                    int(chunk_offsets[0]), int(chunk_offsets[-1])
                ).view(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": manifest_entry["start"] + chunk_offsets[:-1],
                        "ids": to_list_array(ids, chunk_offsets - chunk_offsets[0]),
                    }
                )
