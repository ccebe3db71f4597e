"""Array-backed word windows, and a compact encoding for shuffling them.

A corpus has one window per word. One row per window would take several times the size of the text, so each
task packs all its windows for a bucket into a single row, at about ten bytes per window.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from fraudlake.llm.arrays import (
    TokenizedTexts,
    hash_strings,
    to_bytes_and_offsets,
    sizes_to_offsets,
    find_run_starts,
    splitmix64_mix,
    from_bytes_and_offsets,
)

PACKED_WINDOWS_SCHEMA = "bucket int, places binary, names binary"

# A window's duplicate state: unique so far, first of several occurrences, or duplicate of an earlier window.
ONLY, FIRST, LATER = 0, 1, 2

_NAME_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_ROUTE_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class Windows:
    """Equal-length windows, each with a start position, a 64-bit fingerprint (``name``) and a duplicate state."""

    doc_id: np.ndarray
    start: np.ndarray
    name: np.ndarray
    state: np.ndarray

    @classmethod
    def single_words(cls, batch: pa.RecordBatch) -> Windows:
        """Build one-word windows from a batch of ``doc_id`` and ``text``, sorted by document and start position."""
        batch = batch.sort_by("doc_id")
        words = TokenizedTexts(batch["text"])
        word_counts = np.diff(words.word_offsets)
        start = np.arange(len(words.codes)) - np.repeat(
            words.word_offsets[:-1], word_counts
        )
        fingerprints = hash_strings(words.vocabulary)[words.codes]
        doc_id = np.repeat(batch["doc_id"].to_numpy(), word_counts)
        return cls(
            doc_id,
            start.astype(np.int32),
            fingerprints,
            np.full(len(fingerprints), ONLY, np.uint8),
        )

    @classmethod
    def concatenate(cls, parts: Iterable[Windows]) -> Windows:
        """Concatenate one or more sets of windows in order."""
        return cls(
            *map(
                np.concatenate,
                zip(
                    *[
                        (part.doc_id, part.start, part.name, part.state)
                        for part in parts
                    ]
                ),
            )
        )

    @classmethod
    def unpack(cls, batch: pa.RecordBatch) -> Windows:
        """Decode the windows in a batch of packed rows."""
        fingerprints, fingerprint_offsets = to_bytes_and_offsets(batch["names"])
        doc_deltas, start_state_deltas = (
            _decode_varints(to_bytes_and_offsets(batch["places"])[0]).reshape(-1, 2).T
        )
        row_starts = fingerprint_offsets[:-1] // 8
        start_state = _delta_decode(
            start_state_deltas, _find_document_starts(doc_deltas, row_starts)
        )
        doc_id = _delta_decode(doc_deltas, row_starts).view(np.int64)
        return cls(
            doc_id,
            (start_state >> 2).astype(np.int32),
            np.frombuffer(fingerprints, np.uint64),
            (start_state & 3).astype(np.uint8),
        )

    def __len__(self) -> int:
        return len(self.name)

    def take(self, indexer: np.ndarray) -> Windows:
        """Select windows by index array or boolean mask."""
        return Windows(
            self.doc_id[indexer],
            self.start[indexer],
            self.name[indexer],
            self.state[indexer],
        )

    def in_reading_order(self) -> Windows:
        """Return the windows sorted by document and start position."""
        return self.take(np.lexsort((self.start, self.doc_id)))

    def extended(self, extra_words: int) -> tuple[Windows, np.ndarray]:
        """Extend windows sorted by document and start position by ``extra_words``, at most doubling their length.

        An extended window exists only if all its subwindows do, and its fingerprint combines those of the first
        and last. Also returns a second, independent hash per window to use as its partition key.
        """
        is_contiguous = (self.doc_id[extra_words:] == self.doc_id[:-extra_words]) & (
            self.start[extra_words:] - self.start[:-extra_words] == extra_words
        )
        indices = np.flatnonzero(is_contiguous)
        prefix_hash = self.name[indices]
        suffix_hash = self.name[indices + extra_words]
        fingerprints = splitmix64_mix(prefix_hash * _NAME_FACTOR + suffix_hash)
        states = np.full(len(indices), ONLY, np.uint8)
        return Windows(
            self.doc_id[indices], self.start[indices], fingerprints, states
        ), prefix_hash ^ (suffix_hash * _ROUTE_FACTOR)

    def compared(self) -> Windows:
        """Return a copy with repeated windows marked as ``FIRST`` or ``LATER``."""
        order = np.argsort(self.name)
        equals_next = np.diff(self.name[order]) == 0
        is_repeated = np.zeros(len(self), bool)
        is_repeated[order[1:][equals_next]] = is_repeated[order[:-1][equals_next]] = (
            True
        )
        repeated = np.flatnonzero(is_repeated)
        repeated = repeated[
            np.lexsort(
                (self.start[repeated], self.doc_id[repeated], self.name[repeated])
            )
        ]
        state = np.full(len(self), ONLY, np.uint8)
        state[repeated] = LATER
        state[repeated[find_run_starts(self.name[repeated])]] = FIRST
        return replace(self, state=np.maximum(self.state, state))

    def pack(self, partition_keys: np.ndarray, buckets: int) -> pa.RecordBatch:
        """Encode the windows as one row per non-empty bucket. Equal ``partition_keys`` map to the same bucket."""
        bucket = (
            splitmix64_mix(partition_keys.view(np.uint64)) % np.uint64(buckets)
        ).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket, kind="stable")
        windows, bucket = self.take(order), bucket[order]
        row_starts = find_run_starts(bucket)
        doc_deltas = _delta_encode(windows.doc_id.view(np.uint64), row_starts)
        start_state_deltas = _delta_encode(
            windows.start.astype(np.uint64) << 2 | windows.state,
            _find_document_starts(doc_deltas, row_starts),
        )
        positions, position_offsets = _encode_varints(
            np.column_stack([doc_deltas, start_state_deltas]).ravel()
        )
        row_offsets = np.append(row_starts, len(self))
        return pa.record_batch(
            {
                "bucket": bucket[row_starts].astype(np.int32),
                "places": from_bytes_and_offsets(
                    positions, position_offsets[2 * row_offsets], pa.binary()
                ),
                "names": from_bytes_and_offsets(
                    windows.name, 8 * row_offsets, pa.binary()
                ),
            }
        )


def _find_document_starts(doc_deltas: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    is_start = doc_deltas != 0
    is_start[row_starts] = True
    return np.flatnonzero(is_start)


def _delta_encode(values: np.ndarray, restart_points: np.ndarray) -> np.ndarray:
    """Encode each value as its difference from the previous one, storing absolute values at ``restart_points``."""
    deltas = np.diff(values, prepend=np.uint64(0))
    deltas[restart_points] = values[restart_points]
    return deltas


def _delta_decode(deltas: np.ndarray, restart_points: np.ndarray) -> np.ndarray:
    totals = np.cumsum(deltas)
    return totals - np.repeat(
        totals[restart_points] - deltas[restart_points],
        np.diff(restart_points, append=len(deltas)),
    )


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return big-endian base-128 varints and their offsets. All but a value's last byte have the top bit set."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[1:] - 1
    continuation_bit = 0
    while len(values):
        data[positions] = values.astype(np.uint8) & 127 | continuation_bit
        remaining = np.flatnonzero(values > 127)
        values = values[remaining] >> 7
        positions = positions[remaining] - 1
        continuation_bit = 128
    return data, offsets


def _decode_varints(encoded: bytes) -> np.ndarray:
    data = np.frombuffer(b"\0" + encoded, np.uint8)
    positions = np.flatnonzero(data < 128)[1:]
    values = data[positions].astype(np.uint64)
    value_indices = np.arange(len(positions))
    shift = 0
    while len(positions):
        remaining = np.flatnonzero(data[positions - 1] > 127)
        value_indices = value_indices[remaining]
        positions = positions[remaining] - 1
        shift = shift + 7
        values[value_indices] |= (data[positions] & 127).astype(np.uint64) << shift
    return values
