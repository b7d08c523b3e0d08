"""Count the tokens of a unigram tokenizer without materialising them.

An Aho-Corasick automaton finds every vocabulary piece in a segment, ordered by end position. The Viterbi pass
stores only the best score and its token count at each position, so it needs no lattice, back pointers or ids.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.arrays import offsets_to_row_indices, row_sums
from starmart.llm.columns import (
    as_struct,
    apply_in_chunks,
    sanitize_text,
    with_struct_fields,
)
from starmart.llm.pieces import PieceModel
from starmart.llm.segments import TextSegmenter, SegmentCache

# Unigram tokenizers score an unknown character as the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
_SCHEMA = "n_tokens bigint, path_score double"


def count_tokens(
    docs: DataFrame, scores: Mapping[str, float], byte_fallback: bool = False
) -> DataFrame:
    """Add `n_tokens` and `path_score` for the highest-scoring tokenisation of each text.

    Follows unigram tokenizer rules. Scores are summed in double precision. Ties between paths to a position are
    broken in favour of the longest final piece. A character outside the vocabulary is unknown: with `byte_fallback`
    it counts as one token per UTF-8 byte; otherwise consecutive unknown characters count as a single token.

    Null or empty texts have no tokens and score 0, and long texts are not truncated. Duplicate rows get identical
    counts, empty input gives empty output, and existing columns with the output names are overwritten.
    """
    create_counter = partial(
        _TokenCounter, dict(scores), byte_fallback, lambda texts: texts
    )
    return with_struct_fields(
        docs, apply_in_chunks(create_counter, sanitize_text(), _SCHEMA)
    )


def count_model_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """Count tokens like `count_tokens`, using a SentencePiece model's pieces, scores, normalisation and byte fallback.

    The scores of a BPE model are also treated as unigram scores. The counts then match a unigram tokenizer
    with the same vocabulary and differ slightly from the model's own BPE token counts.
    """

    def create_counter() -> _TokenCounter:
        piece_model = PieceModel(model)
        return _TokenCounter(
            piece_model.scores, bool(piece_model.byte_ids), piece_model.normalised
        )

    return with_struct_fields(
        docs, apply_in_chunks(create_counter, sanitize_text(), _SCHEMA)
    )


class _Viterbi:
    def __init__(self, scores: dict[str, float], byte_fallback: bool) -> None:
        self.byte_fallback = byte_fallback
        self.unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.alphabet = {piece for piece in scores if len(piece) == 1}
        automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        self.matches = automaton.iter if len(automaton) else lambda segment: ()

    def __call__(self, segment: str) -> tuple[float, int, bool, bool]:
        """Return the best path's score and token count, and whether it starts and ends with an unknown character."""
        if not self.alphabet.issuperset(segment):
            return self._with_unknowns(segment)
        # Entry i covers the prefix ending at character i; the sentinel at index -1 represents the empty prefix.
        best_scores = [-inf] * len(segment) + [0.0]
        counts = [0] * (len(segment) + 1)
        for end, (length, score) in self.matches(segment):
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end], counts[end] = score, counts[end - length] + 1
        return best_scores[-2], counts[-2], False, False

    def _with_unknowns(self, segment: str) -> tuple[float, int, bool, bool]:
        paths = [(-inf, 0, False, False)] * len(segment) + [(0.0, 0, False, False)]
        matches = iter(self.matches(segment))
        match = next(matches, None)
        for end, character in enumerate(segment):
            while match and match[0] == end:
                length, score = match[1]
                prefix_score, count, starts_unknown, _ = paths[end - length]
                if prefix_score + score > paths[end][0]:
                    paths[end] = (
                        prefix_score + score,
                        count + 1,
                        starts_unknown,
                        False,
                    )
                match = next(matches, None)
            prefix_score, count, starts_unknown, ends_unknown = paths[end - 1]
            if (
                character not in self.alphabet
                and prefix_score + self.unknown_score > paths[end][0]
            ):
                count += (
                    len(character.encode()) if self.byte_fallback else not ends_unknown
                )
                paths[end] = (
                    prefix_score + self.unknown_score,
                    count,
                    starts_unknown or end == 0,
                    True,
                )
        return paths[-2]


class _TokenCounter:
    def __init__(
        self,
        scores: dict[str, float],
        byte_fallback: bool,
        normalise: Callable[[pa.Array], pa.Array],
    ) -> None:
        self.normalise = normalise
        self.byte_fallback = byte_fallback
        self.cut = TextSegmenter(scores)
        self.best_paths = SegmentCache(partial(map, _Viterbi(scores, byte_fallback)))

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        segments = self.cut(self.normalise(texts))
        fields = [
            ("score", float),
            ("count", int),
            ("opens_unknown", bool),
            ("ends_unknown", bool),
        ]
        paths = np.array(self.best_paths(segments.distinct), fields)
        counts = paths["count"][segments.codes]
        row_indices = offsets_to_row_indices(segments.offsets)
        if not self.byte_fallback:
            continues_unknown_run = (
                paths["ends_unknown"][segments.codes[:-1]]
                & paths["opens_unknown"][segments.codes[1:]]
            )
            counts[1:] -= continues_unknown_run & (row_indices[1:] == row_indices[:-1])
        scores = np.bincount(
            row_indices, paths["score"][segments.codes], len(texts)
        ).astype(float)
        return as_struct(
            {"n_tokens": row_sums(counts, segments.offsets), "path_score": scores}
        )
