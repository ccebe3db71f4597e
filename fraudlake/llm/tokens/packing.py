"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.arrays import (
    sizes_to_offsets,
    from_bytes_and_offsets,
    iter_text_chunks,
)
from fraudlake.llm.corpus import SMALL_BATCH_CONF, sanitized_text
from fraudlake.llm.layout import with_shuffled_offsets
from fraudlake.llm.tokens.bin_slack import plan_bins
from fraudlake.llm.tokens.encoding import ENCODER_CHUNK_BYTES, make_encoder_factory
from fraudlake.session import session_settings
from fraudlake.storage import materialize

_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long"
)
_ALLOCATION_COLUMNS = (
    "_length",
    "_first_position",
    "_end_position",
    "_first_sequence",
    "_per_sequence",
    "_first_offset",
)


def tokenize_into_pieces(
    docs_df: DataFrame,
    end_id: int,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` within the document, ``length``, ``ids``
    (little-endian uint16 if the vocabulary fits, otherwise uint32) and ``ids_crc32`` (checksum of the IDs as uint32).
    When a document is split, only its first piece may be short, so the end of the document keeps full context.

    Null or empty text produces one piece containing only ``end_id``. Rows are not deduplicated, because data
    mixtures repeat documents intentionally. Rows with a null ``doc_id`` are dropped and other columns are ignored.
    Empty input produces empty output.
    """
    get_encoder = make_encoder_factory(docs_df.sparkSession, end_id, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, ENCODER_CHUNK_BYTES):
            yield _split_into_pieces(
                chunk["doc_id"], *get_encoder().encode(chunk["text"]), capacity
            )

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    ).dropna()
    return texts_df.mapInArrow(encode_partition, _PIECE_SCHEMA)


def pack(pieces_df: DataFrame, capacity: int = 1024) -> DataFrame:
    """Bin-pack rows by ``length`` with the minimum bin slack heuristic, adding ``sequence_id`` and ``offset``.

    A global packing plan is computed from the histogram of piece lengths, which has at most ``capacity`` rows.
    Pieces of each length are then numbered using salted partitions and assigned to the planned slots.
    Assignment among pieces of equal length is arbitrary. Pieces within a sequence are contiguous.

    Other columns are preserved and empty input produces empty output. A length outside 1 to ``capacity`` is an error.
    """
    nested_df = pieces_df.drop("sequence_id", "offset").select(
        F.col("length").cast("long"), F.struct("*").alias("piece")
    )
    with session_settings(pieces_df.sparkSession, SMALL_BATCH_CONF):
        indexed_df = materialize(
            nested_df.withColumn("serial", F.monotonically_increasing_id())
        )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(indexed_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}"
        )
    # Each bin pattern at least halves the remaining count of some length, so capacity also bounds the broadcast size.
    allocations_df = F.broadcast(
        pieces_df.sparkSession.createDataFrame(
            _plan_allocations(length_counts, capacity)
        )
    )
    join_condition = F.expr(
        "length = _length AND _position >= _first_position AND _position < _end_position"
    )
    assigned_df = with_shuffled_offsets(
        indexed_df, "length", "serial", extent=F.lit(1)
    ).join(allocations_df, join_condition)
    return assigned_df.selectExpr(
        "piece.*",
        "_first_sequence + (_position - _first_position) DIV _per_sequence AS sequence_id",
        "_first_offset + (_position - _first_position) % _per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-np.diff(offsets) // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
    )
    bounds = np.append(
        0,
        offsets[doc_indices + 1]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity,
    )
    ids_uint32 = ids.astype("<u4")
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": bounds[:-1] - offsets[doc_indices],
            "length": np.diff(bounds),
            "ids": from_bytes_and_offsets(ids, bounds * ids.itemsize, pa.binary()),
            "ids_crc32": [
                zlib.crc32(ids_uint32[start:end])
                for start, end in pairwise(bounds.tolist())
            ],
        }
    )


def _plan_allocations(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Return one row per bin pattern and piece length, mapping a range of pieces to sequences and offsets."""
    allocations = []
    n_assigned = dict.fromkeys(length_counts, 0)
    sequence_id = 0
    for pattern, n_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, count in pattern.items():
            allocations.append(
                (
                    length,
                    n_assigned[length],
                    n_assigned[length] + n_bins * count,
                    sequence_id,
                    count,
                    offset,
                )
            )
            n_assigned[length] += n_bins * count
            offset += length * count
        sequence_id += n_bins
    return pa.table(
        list(np.array(allocations, np.int64).reshape(-1, len(_ALLOCATION_COLUMNS)).T),
        names=_ALLOCATION_COLUMNS,
    )
