"""Compression-based language identification: text compresses best with a dictionary of its own language.

Each language is modelled as a zstandard raw-content dictionary of concatenated phrases. A document is compressed
with every dictionary and assigned the language with the smallest output. The prediction is rejected if the margin
over the runner-up is too small.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
    shiftrightunsigned,
    xxhash64,
)

from starmart.errors import StarmartError
from starmart.llm.arrays import get_offsets, utf8_bytes
from starmart.llm.columns import (
    as_struct,
    apply_in_chunks,
    sanitize_text,
    with_struct_fields,
)

UNDETERMINED = "und"
# Limit on the combined size of the dictionaries, since they are sent to every executor.
MAX_MODEL_BYTES = 128 << 20
# Up to three words, or three character chunks for scripts written without spaces.
_PHRASE_PATTERN = r"(?:\S{1,16}\s?){1,3}"
# Long text would mostly match itself instead of the dictionary, so it is compressed in windows of this size.
WINDOW_BYTES = 4096
MIN_MATCH_BYTES = 5
_LETTER_PATTERN = r"\p{L}"


def learn_dictionaries(
    labelled: DataFrame, sample_documents: int = 2000, dictionary_bytes: int = 512 << 10
) -> dict[str, bytes]:
    """Build one dictionary per `lang` value from a sample of up to roughly `sample_documents` texts each.

    Sampled texts are split into short phrases, which are deduplicated and added to the dictionary in hash order.
    The result depends only on the texts and labels, and cannot be dominated by duplicates or boilerplate such as
    licence text. Rows with no label or no letters are ignored; if none remain, the result is empty.
    """
    valid_docs = labelled.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    valid_docs = valid_docs.where(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    max_languages = MAX_MODEL_BYTES // dictionary_bytes
    counts = (
        valid_docs.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise StarmartError(
            f"More than {max_languages} languages need a smaller dictionary_bytes"
        )
    if not counts:
        return {}

    rates = create_map(
        *(
            lit(item)
            for lang, count in counts
            for item in (lang, sample_documents / max(count, 1))
        )
    )
    sample_hash = shiftrightunsigned(xxhash64("text"), 11) / float(1 << 53)
    phrase = explode(regexp_extract_all("text", lit(_PHRASE_PATTERN), 0)).alias(
        "phrase"
    )
    phrases = (
        valid_docs.where(sample_hash < rates[col("lang")])
        .select("lang", phrase)
        .distinct()
    )
    lang_window = Window.partitionBy("lang").orderBy(xxhash64("phrase"), "phrase")
    # Normalisation shortens the phrases, so collect more than would fit at their raw size.
    with_offsets = phrases.withColumn(
        "end", F.sum(octet_length("phrase")).over(lang_window)
    )
    fetched = (
        with_offsets.where(col("end") <= 1.25 * dictionary_bytes)
        .toArrow()
        .sort_by("end")
    )
    return {
        lang: _normalise_texts(
            fetched.filter(pc.field("lang") == lang)["phrase"].combine_chunks()
        )[0][:dictionary_bytes]
        for lang, _ in sorted(counts)
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.03
) -> DataFrame:
    """Predict each document's language from its full text, ignoring all other columns. Adds:

    - `lang_pred`: the language that compresses the text best, with ties going to the first by name;
    - `score`: the relative reduction in compressed size over the runner-up, from 0 to 1. With only one
      language, the baseline is compression without a dictionary;
    - `rejected`: whether the score is below `min_margin`.

    Text that is null or has no letters is labelled `und`, scores 0 and is rejected, as is all text if there are no
    dictionaries. Long text is processed in windows and never truncated. Duplicate rows get equal results, empty
    input gives empty output, and existing columns with the output names are overwritten.
    """
    schema = "lang_pred string, score double"
    classified = with_struct_fields(
        docs,
        apply_in_chunks(
            partial(_Classifier, dict(dictionaries)), sanitize_text(), schema
        ),
    )
    return classified.withColumn(
        "rejected", (col("score") < min_margin) | (col("lang_pred") == UNDETERMINED)
    )


class _Classifier:
    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.languages = sorted(dictionaries)
        contents = [dictionaries[lang] for lang in self.languages]
        self.compressors = [
            _build_compressor(content)
            for content in contents + [b""] * (len(contents) == 1)
        ]

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        labels = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        if self.languages:
            normalised, offsets = _normalise_texts(texts)
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, _LETTER_PATTERN)
            ).to_pylist():
                labels[row], scores[row] = self._classify(
                    normalised[offsets[row] : offsets[row + 1]]
                )
        return as_struct({"lang_pred": pa.array(labels, pa.string()), "score": scores})

    def _classify(self, text: bytes) -> tuple[str, float]:
        windows = [
            text[start : start + WINDOW_BYTES]
            for start in range(0, len(text), WINDOW_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(window)) for window in windows)
            for compressor in self.compressors
        ]
        best_idx = min(range(len(self.languages)), key=sizes.__getitem__)
        best_size = sizes.pop(best_idx)
        return self.languages[best_idx], max(0.0, 1 - best_size / min(sizes))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with minimal framing and uncompressed literals, so output size reflects only matches."""
    window_log = (len(content) + WINDOW_BYTES).bit_length()
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=MIN_MATCH_BYTES,
        window_log=window_log,
        hash_log=window_log - 2,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalise_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Lowercase the texts, collapse each run of ASCII non-letters to one space, and return the bytes and offsets."""
    lowercased = pc.utf8_lower(texts)
    data = utf8_bytes(lowercased)
    offsets = get_offsets(lowercased)
    is_separator = (data < ord("a")) | ((data > ord("z")) & (data < 0x80))
    drop_indices = np.flatnonzero(is_separator[1:] & is_separator[:-1]) + 1
    drop_indices = drop_indices[~np.isin(drop_indices, offsets)]
    with_spaces = np.where(is_separator, np.uint8(ord(" ")), data)
    return np.delete(with_spaces, drop_indices).tobytes(), offsets - np.searchsorted(
        drop_indices, offsets
    )
