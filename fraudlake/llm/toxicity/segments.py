"""Score tokens against a lexicon and find all maximal scoring segments in each text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fraudlake.llm.arrays import TokenizedTexts

SEGMENTS_SCHEMA = (
    "n_tokens long, segments array<struct<start: long, end: long, log_odds: double>>"
)
# A term is a whole token or a token prefix followed by STEM_MARK. Stems generalize to rare word forms.
STEM_LENGTHS, STEM_MARK = (3, 4, 5, 7), "*"

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_ASCII_PUNCTUATION = "«»‹›„“”‚‘’…–—¡¿\u00a0"
_SEGMENTS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()})
)


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Split texts on whitespace and punctuation, and lowercase the vocabulary."""
    words = TokenizedTexts(texts, _SEPARATORS)
    words.vocabulary = pc.utf8_lower(
        pc.utf8_trim(words.vocabulary, _NON_ASCII_PUNCTUATION)
    )
    return words


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms with their positive log-odds, and a negative background log-odds for all other tokens."""

    terms: Sequence[str]
    log_odds: Sequence[float]
    background: float

    def segments(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token count and maximal segments, with start and end offsets in code points."""
        words = tokenize_texts(texts)
        word_log_odds = self._log_odds_of(words.vocabulary)
        hits = np.flatnonzero((word_log_odds > 0)[words.codes])
        segments_by_text = [[] for _ in texts]
        for text_index, (start, end) in enumerate(
            pairwise(np.searchsorted(hits, words.word_offsets).tolist())
        ):
            if start < end:
                scored_hits = zip(
                    hits[start:end].tolist(),
                    word_log_odds[words.codes[hits[start:end]]].tolist(),
                )
                segments_by_text[text_index] = _to_code_point_offsets(
                    find_maximal_segments(scored_hits, self.background),
                    words,
                    text_index,
                )
        columns = [
            np.diff(words.word_offsets),
            pa.array(segments_by_text, _SEGMENTS_ARROW_TYPE),
        ]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "segments"])

    def _log_odds_of(self, tokens: pa.Array) -> np.ndarray:
        """Return the maximum log-odds over each token and its stems, or 0 if none is in the lexicon."""
        stems = [pc.utf8_slice_codeunits(tokens, 0, length) for length in STEM_LENGTHS]
        forms = pa.concat_arrays(
            [
                tokens,
                *[pc.binary_join_element_wise(stem, STEM_MARK, "") for stem in stems],
            ]
        )
        term_indices = (
            pc.index_in(forms, pa.array(self.terms, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        return (
            np.append(self.log_odds, 0.0)[term_indices]
            .reshape(1 + len(stems), len(tokens))
            .max(axis=0)
        )


class _Candidate(NamedTuple):
    total_before: float
    total_after: float
    first: int
    last: int
    nearest_lower: int


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], background: float
) -> list[tuple[int, int, float]]:
    """Return (first token, last token, score) for each maximal segment in linear time (Ruzzo and Tompa, 1999).

    ``hits`` holds the (position, score) pairs of positive-scoring tokens. Tokens between them score ``background``.
    """
    stack: list[_Candidate] = []
    for last, score in hits:
        total_before = (
            stack[-1].total_after + background * (last - stack[-1].last - 1)
            if stack
            else 0.0
        )
        total_after = total_before + score
        first = last
        stack_index = len(stack) - 1
        while stack_index >= 0:
            candidate = stack[stack_index]
            if candidate.total_before < total_before:
                if candidate.total_after >= total_after:
                    break
                total_before = candidate.total_before
                first = candidate.first
                del stack[stack_index:]
            stack_index = candidate.nearest_lower
        stack.append(_Candidate(total_before, total_after, first, last, stack_index))
    return [
        (segment.first, segment.last, segment.total_after - segment.total_before)
        for segment in stack
    ]


def _to_code_point_offsets(
    segments: list[tuple[int, int, float]], words: TokenizedTexts, text_index: int
) -> list[tuple[int, int, float]]:
    byte_start, byte_end = words.text_offsets[text_index : text_index + 2]
    character_starts = byte_start + np.flatnonzero(
        np.frombuffer(words.data[byte_start:byte_end], np.uint8) & 0xC0 != 0x80
    )
    first_indices, last_indices, scores = map(list, zip(*segments))
    starts, ends = np.searchsorted(
        character_starts, [words.starts[first_indices], words.ends[last_indices]]
    ).tolist()
    return list(zip(starts, ends, scores))
