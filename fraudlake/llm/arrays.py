"""Vectorized helpers for processing Arrow batches in tasks without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

WHITESPACE = b" \t\n\v\f\r"
# The arrays derived from a chunk use about 30 times as much memory as its text.
CHUNK_BYTES = 2 << 20


def chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> list[slice]:
    """Split items into consecutive slices, each totalling at most ``limit`` plus the size of its last item."""
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(sizes)])]


def release_memory_after(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's batches, then release unused memory to the operating system.

    Spark reuses Python workers across tasks, and an idle worker's allocators would otherwise retain their peak memory.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``target_bytes`` of ``text``. Individual texts are never split."""
    for batch in release_memory_after(batches):
        for row_slice in chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield one iterator of batches per value of the integer column ``key``. The input must be sorted by it."""
    sub_batches = (
        batch[start:end]
        for batch in release_memory_after(batches)
        for start, end in pairwise(
            [*find_run_starts(batch[key].to_numpy()).tolist(), len(batch)]
        )
    )
    return (
        group
        for _, group in groupby(
            sub_batches, lambda sub_batch: sub_batch[key][0].as_py()
        )
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def from_bytes_and_offsets(
    data: bytes | np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets. Inverse of :func:`to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Compute the 64-bit XXH3 hash of each value."""
    encoded = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class TokenizedTexts:
    """A batch of texts split into dictionary-encoded words on ASCII ``separators``.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and also ``vocabulary[codes[i]]``. Text ``t`` starts at byte
    ``text_offsets[t]`` and at word ``word_offsets[t]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        self.data, self.text_offsets = to_bytes_and_offsets(texts)
        separator_table = bytes(byte in separators for byte in range(256))
        is_sep = np.frombuffer(
            b"\1" + self.data.translate(separator_table) + b"\1", bool
        )
        is_boundary = is_sep[:-1] != is_sep[1:]
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary & ~is_sep[1:])
        self.ends = np.flatnonzero(is_boundary & ~is_sep[:-1])
        self.word_offsets = np.searchsorted(self.starts, self.text_offsets)
        words = from_bytes_and_offsets(
            self.data.translate(None, separators),
            sizes_to_offsets(self.ends - self.starts),
            pa.string(),
        )
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
