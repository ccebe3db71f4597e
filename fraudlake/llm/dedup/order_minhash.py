"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019), and the alignment that verifies its candidates.

Each text is represented as a sequence of word shingles. Similarity is the sequence identity of the best alignment
using insertions and deletions: matched shingles divided by alignment length. This equals Jaccard similarity when
the shared shingles appear in the same order, and decreases as they are reordered.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fraudlake.llm.arrays import (
    TokenizedTexts,
    hash_strings,
    find_run_starts,
    splitmix64_mix,
)

# Odd multipliers used both as hash functions and as positional weights when hashing a sequence.
_HASH_MULTIPLIERS = splitmix64_mix(np.arange(1, 1025, dtype=np.uint64)) | np.uint64(1)
_RANKS_PER_BATCH = 1 << 20
_STRIP_ROWS = 1024
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Texts with similarity ``s`` collide in a given table with probability about ``s ** sampled_shingles``. With the
    defaults, the false negative rate at the threshold is 1 in 20 million, or 1 in 1,000 for nine-word texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sampled_shingles: int = 4
    tables: int = 32

    def __post_init__(self):
        sizes = (self.shingle_words, self.sampled_shingles, self.tables)
        if not 0 < self.threshold <= 1 or not all(
            1 <= size <= len(_HASH_MULTIPLIERS) for size in sizes
        ):
            raise ValueError(
                f"the threshold must be in (0, 1], and the sizes from 1 to {len(_HASH_MULTIPLIERS)}: {self}"
            )

    def allowed_edits(self, combined_length: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum insertions and deletions between near duplicates with this combined shingle count."""
        return np.int64(
            combined_length * (1 - self.threshold) / (1 + self.threshold)
            + _ROUNDING_TOLERANCE
        )


def shingle_sequences(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's case-insensitive shingle hashes in order. A text shorter than a shingle yields one hash."""
    words = TokenizedTexts(texts)
    hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    for doc_hashes in np.split(hashes, words.word_offsets[1:-1]):
        yield (
            np.correlate(
                doc_hashes, _HASH_MULTIPLIERS[: min(shingle_words, len(doc_hashes))]
            )
            if len(doc_hashes)
            else np.zeros(1, np.uint64)
        )


def occurrence_labelled(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index, so that repeated shingles become distinct."""
    run_starts = find_run_starts(np.sort(shingles))
    if len(run_starts) == len(shingles):
        return splitmix64_mix(shingles + _HASH_MULTIPLIERS[-1])
    occurrence = np.empty(len(shingles), np.uint64)
    ranks = np.arange(len(shingles)) - np.repeat(
        run_starts, np.diff(run_starts, append=len(shingles))
    )
    occurrence[np.argsort(shingles, kind="stable")] = ranks
    return splitmix64_mix(shingles + (occurrence + 1) * _HASH_MULTIPLIERS[-1])


def order_minhash(labelled: np.ndarray, config: SimilarityConfig) -> np.ndarray:
    """Return one LSH bucket per table: the hash of that table's lowest-ranked shingles, taken in text order."""
    multipliers = _HASH_MULTIPLIERS[: config.tables]
    sample_size = min(config.sampled_shingles, len(labelled))
    positions = np.empty((len(multipliers), sample_size), np.int64)
    batch_size = max(1, _RANKS_PER_BATCH // len(labelled))
    for start in range(0, len(multipliers), batch_size):
        ranks = multipliers[start : start + batch_size, None] * labelled
        for column in range(sample_size):
            positions[start : start + batch_size, column] = min_positions = (
                ranks.argmin(axis=1)
            )
            ranks[np.arange(len(ranks)), min_positions] = (1 << 64) - 1
    positions.sort(axis=1)
    return (labelled[positions] @ _HASH_MULTIPLIERS[:sample_size] + multipliers).view(
        np.int64
    )


def parity_bitmap(labelled: np.ndarray) -> bytes:
    """Build a bitmap with two to four bits per shingle, in which each shingle flips one bit.

    The Hamming distance of two bitmaps is a lower bound on the texts' edit distance, even after XOR-folding in half.
    """
    num_bits = max(64, 2 << (len(labelled) - 1).bit_length())
    return np.packbits(
        np.bincount(labelled.view(np.int64) & (num_bits - 1), minlength=num_bits) & 1
        > 0
    ).tobytes()


def prefilter_pairs(
    lengths: np.ndarray, bitmaps: Sequence[bytes], config: SimilarityConfig
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(min_edits, i, j)`` for pairs that pass the length and bitmap filters. Texts must be sorted by length."""
    search_ends = np.searchsorted(
        lengths, lengths / config.threshold + _ROUNDING_TOLERANCE, side="right"
    )
    for bitmap_size, indices in groupby(
        range(len(lengths) - 1), lambda index: len(bitmaps[index])
    ):
        indices = list(indices)
        start, end = indices[0], search_ends[indices[-1]]
        stacked = (
            np.frombuffer(bitmap, np.uint64).reshape(-1, bitmap_size // 8)
            for bitmap in bitmaps[start:end]
        )
        folded = np.array([np.bitwise_xor.reduce(segments) for segments in stacked])
        for index in indices:
            candidates = folded[index + 1 - start : search_ends[index] - start]
            min_edits = np.bitwise_count(candidates ^ folded[index - start]).sum(axis=1)
            passing = np.flatnonzero(
                min_edits
                <= config.allowed_edits(
                    lengths[index] + lengths[index + 1 : search_ends[index]]
                )
            )
            yield from zip(
                min_edits[passing].tolist(),
                repeat(index),
                (index + 1 + passing).tolist(),
            )


def meets_similarity_threshold(
    left: np.ndarray, right: np.ndarray, config: SimilarityConfig
) -> bool:
    """Return whether two shingle sequences meet the similarity threshold."""
    shorter, longer = sorted([left.tolist(), right.tolist()], key=len)
    max_edits = int(config.allowed_edits(len(left) + len(right)))
    slack = max_edits - (len(longer) - len(shorter))
    return (
        slack >= 0
        and len(left)
        + len(right)
        - 2 * count_banded_matches(shorter, longer, slack // 2)
        <= max_edits
    )


def count_banded_matches(
    shorter: Sequence[int], longer: Sequence[int], margin: int
) -> int:
    """Return the LCS length, or a lower bound if the best alignment is not within ``margin`` of the diagonals.

    Each DP row is a bit vector, with a bit set for every column where the match count does not increase (Hyyrö,
    2004). Rows are processed in strips, each covering only the columns in its part of the band.
    """
    matches_before_band = band_start = increments = 0
    for strip_start in range(0, len(shorter), _STRIP_ROWS):
        rows = shorter[strip_start : strip_start + _STRIP_ROWS]
        shift = max(0, strip_start - margin) - band_start
        matches_before_band += (increments & ((1 << shift) - 1)).bit_count()
        band_start += shift
        columns = longer[
            band_start : strip_start + len(rows) + len(longer) - len(shorter) + margin
        ]
        match_masks = dict.fromkeys(rows, 0)
        for column, shingle in enumerate(columns):
            if shingle in match_masks:
                match_masks[shingle] |= 1 << column
        band_mask = (1 << len(columns)) - 1
        row_bits = band_mask ^ (increments >> shift)
        for shingle in rows:
            match_bits = row_bits & match_masks[shingle]
            row_bits = ((row_bits + match_bits) | (row_bits - match_bits)) & band_mask
        increments = band_mask ^ row_bits
    return matches_before_band + increments.bit_count()
