"""Substring deduplication: find repeated passages by prefix doubling, extending only the windows that repeat."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    find_run_starts,
    iter_sorted_groups,
    from_bytes_and_offsets,
    iter_text_chunks,
)
from fraudlake.llm.corpus import select_texts, workspace
from fraudlake.llm.dedup.windows import FIRST, LATER, PACKED_WINDOWS_SCHEMA, Windows
from fraudlake.session import task_count
from fraudlake.storage import materialize

Batches = Iterator[pa.RecordBatch]

_PASSAGES_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 20, **tuning_options: int
) -> DataFrame:
    """Remove what :func:`find_repeated_passages` finds, returning ``doc_id``, ``text``, ``n_words`` and ``n_removed``.

    Words are removed with their trailing whitespace; all other text is preserved. Null text is treated as empty,
    and texts shorter than a window are unchanged. Rows with a null ``doc_id`` are dropped, rows sharing a
    ``doc_id`` count as one document, and other columns are ignored. Empty input produces empty output.
    """
    corpus = select_texts(docs)
    with_passages = corpus.join(
        find_repeated_passages(corpus, window_words, **tuning_options), "doc_id", "left"
    )
    return with_passages.mapInArrow(
        _remove_passages, "doc_id long, text string, n_words long, n_removed long"
    )


def find_repeated_passages(
    corpus: DataFrame,
    window_words: int = 20,
    first_level_words: int = 5,
    bucket_text_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``doc_id`` and ``passages`` (word index ranges) for each document that repeats earlier text.

    A passage is covered by windows of ``window_words`` words that each also occur earlier, either in a document
    with a smaller id or earlier in the same document. ``corpus`` must have one ``text`` per ``doc_id``.

    A window can only repeat if all its subwindows do, so only the first level compares every window. Each later
    level combines the repeated windows into windows of twice the length, until the full length is reached or
    none remain. The text is read once, because later levels combine the previous level's fingerprints. Windows
    are considered equal if they share both a 64-bit fingerprint and an independently hashed bucket.

    A task holds one bucket at a time, with the windows for about ``bucket_text_bytes`` of text. A bucket receives
    each distinct window once per chunk, so even a passage shared by every document does not cause skew.
    """
    if window_words < 2:
        raise ValueError(f"a window needs at least two words, not {window_words}")
    first_level, *remaining_levels = _plan_window_growth(
        window_words, first_level_words
    )
    num_tasks = task_count(corpus.sparkSession)
    [text_bytes] = corpus.agg(F.sum(F.octet_length("text"))).first()
    buckets = num_tasks * math.ceil((text_bytes or 1) / (num_tasks * bucket_text_bytes))

    def apply_per_bucket(
        parcels: DataFrame,
        work: Callable[[Batches], Batches],
        schema: str = PACKED_WINDOWS_SCHEMA,
    ) -> DataFrame:
        partitioned = parcels.repartitionById(num_tasks, "bucket").sortWithinPartitions(
            "bucket"
        )
        return partitioned.mapInArrow(partial(_map_buckets, work), schema)

    def find_repeats(candidates: DataFrame, is_last: bool) -> DataFrame:
        return materialize(
            apply_per_bucket(
                candidates,
                partial(
                    _emit_repeated_windows, buckets=buckets, with_first=not is_last
                ),
            )
        )

    with workspace(corpus.sparkSession) as persist_result:
        candidates = corpus.mapInArrow(
            partial(_build_first_level, growth=first_level, buckets=buckets),
            PACKED_WINDOWS_SCHEMA,
        )
        repeats = find_repeats(candidates, is_last=not remaining_levels)
        while remaining_levels and not repeats.isEmpty():
            candidates = apply_per_bucket(
                repeats,
                partial(
                    _build_next_level, growth=remaining_levels.pop(0), buckets=buckets
                ),
            )
            repeats = find_repeats(candidates, is_last=not remaining_levels)
        return persist_result(
            apply_per_bucket(
                repeats,
                partial(_merge_windows_into_passages, length=window_words),
                f"doc_id long, passages {_PASSAGES_TYPE}",
            )
        )


def _plan_window_growth(window_words: int, first_level_words: int) -> list[list[int]]:
    """Return each level's window length increments, in words. Only the first level needs more than one."""
    lengths = [window_words]
    while lengths[0] > 1:
        lengths.insert(0, math.ceil(lengths[0] / 2))
    levels = []
    for shorter, longer in pairwise(lengths):
        if not levels or shorter >= first_level_words:
            levels.append([])
        levels[-1].append(longer - shorter)
    return levels


def _map_buckets(work: Callable[[Batches], Batches], batches: Batches) -> Batches:
    for bucket_batches in iter_sorted_groups(batches, "bucket"):
        yield from work(bucket_batches)


def _build_first_level(
    batches: Batches, growth: Sequence[int], buckets: int
) -> Batches:
    for chunk in iter_text_chunks(batches):
        yield _extend_and_bucket_windows(Windows.single_words(chunk), growth, buckets)


def _build_next_level(parcels: Batches, growth: Sequence[int], buckets: int) -> Batches:
    yield _extend_and_bucket_windows(
        Windows.concatenate(map(Windows.unpack, parcels)).in_reading_order(),
        growth,
        buckets,
    )


def _extend_and_bucket_windows(
    windows: Windows, growth: Sequence[int], buckets: int
) -> pa.RecordBatch:
    """Extend the windows of complete documents and hash-partition them so that equal windows share a bucket."""
    for extra_words in growth:
        windows, partition_keys = windows.extended(extra_words)
    windows = windows.compared()
    # Known duplicates need no further comparison, so they can go to any bucket.
    known_duplicates = np.flatnonzero(windows.state == LATER)
    partition_keys[known_duplicates] = known_duplicates // 16
    return windows.pack(partition_keys, buckets)


def _emit_repeated_windows(parcels: Batches, buckets: int, with_first: bool) -> Batches:
    """Emit a bucket's repeated windows keyed by document, buffering only the earliest window per fingerprint."""
    earliest = []
    for batch in parcels:
        windows = Windows.concatenate([*earliest, Windows.unpack(batch)]).compared()
        duplicates = windows.take(windows.state == LATER)
        earliest = [windows.take(windows.state != LATER)]
        yield duplicates.pack(duplicates.doc_id, buckets)
    if with_first:
        first_occurrences = windows.take(windows.state == FIRST)
        yield first_occurrences.pack(first_occurrences.doc_id, buckets)


def _merge_windows_into_passages(parcels: Batches, length: int) -> Batches:
    """Merge overlapping or adjacent windows into passages."""
    windows = Windows.concatenate(map(Windows.unpack, parcels)).in_reading_order()
    is_boundary = (np.diff(windows.doc_id) != 0) | (np.diff(windows.start) > length)
    first_windows = windows.take(np.append(True, is_boundary))
    last_windows = windows.take(np.append(is_boundary, True))
    passages = pa.StructArray.from_arrays(
        [first_windows.start, last_windows.start + length], ["start", "end"]
    )
    doc_starts = find_run_starts(first_windows.doc_id)
    passages_by_doc = pa.ListArray.from_arrays(
        np.append(doc_starts, len(first_windows)), passages
    )
    yield pa.record_batch(
        {"doc_id": first_windows.doc_id[doc_starts], "passages": passages_by_doc}
    )


def _remove_passages(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        passage_counts = pc.list_value_length(chunk["passages"]).fill_null(0).to_numpy()
        doc_indices, passage_offsets = np.repeat(
            np.arange(len(chunk)), passage_counts
        ), sizes_to_offsets(passage_counts)
        start_word, end_word = [
            words.word_offsets[doc_indices] + bound.to_numpy()
            for bound in chunk["passages"].flatten().flatten()
        ]
        word_starts = np.append(words.starts, len(words.data))
        start_byte, end_byte = word_starts[start_word], np.minimum(
            word_starts[end_word], words.text_offsets[doc_indices + 1]
        )
        retained_bytes = b"".join(
            words.data[start:stop]
            for start, stop in zip([0, *end_byte], [*start_byte, None])
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": from_bytes_and_offsets(
                    retained_bytes,
                    words.text_offsets
                    - sizes_to_offsets(end_byte - start_byte)[passage_offsets],
                    pa.string(),
                ),
                "n_words": np.diff(words.word_offsets),
                "n_removed": np.diff(
                    sizes_to_offsets(end_word - start_word)[passage_offsets]
                ),
            }
        )
