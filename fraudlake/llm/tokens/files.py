"""Read and write a corpus as binary files of token IDs, sorted by ``doc_id``.

Each file starts with the concatenated token IDs of its documents as unsigned little-endian integers, so a
trainer can memory-map it directly. Two Elias-Fano lists follow, holding the document boundaries and ``doc_id``
values (about two bytes per document combined), then a footer. A ``manifest`` table next to the files lists them.
"""

from __future__ import annotations

import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlake.errors import StorageError
from fraudlake.llm.arrays import (
    chunk_slices,
    sizes_to_offsets,
    from_bytes_and_offsets,
    iter_text_chunks,
)
from fraudlake.llm.corpus import SMALL_BATCH_CONF, select_texts
from fraudlake.llm.tokens.elias_fano import EliasFano, encode_elias_fano
from fraudlake.llm.tokens.encoding import (
    ENCODER_CHUNK_BYTES,
    Encoder,
    make_encoder_factory,
)
from fraudlake.session import session_settings, task_count
from fraudlake.storage import has_glob_match, make_folder, qualify_path

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
# Footer fields: bytes per token ID, first doc_id, byte sizes of the three sections, and magic bytes.
_FOOTER, _MAGIC = "<QqQQQ8s", b"TOKENEF1"
_FOOTER_SIZE = struct.calcsize(_FOOTER)
_MAX_DOCUMENTS_PER_FILE = 1 << 20
_READ_DOCUMENTS, _READ_IDS = 1 << 12, 1 << 20


def write_token_files(
    docs_df: DataFrame,
    location: str,
    end_id: int,
    tokenizer_path: str | None = None,
    file_tokens: int = 1 << 28,
) -> None:
    """Tokenize each document, append ``end_id``, and write files of up to roughly ``file_tokens`` tokens.

    Each task streams one ``doc_id`` range to its own files. File names are unique per attempt, and only files
    in the manifest committed by Spark are read, so failed or retried tasks do not affect the result.
    ``location`` must be new or empty, and on a file system that PyArrow can access from every executor.

    Null or empty text is encoded as just ``end_id``. Rows with a null ``doc_id`` are dropped, rows are
    deduplicated by ``doc_id``, and other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs_df.sparkSession
    get_encoder = make_encoder_factory(spark, end_id, tokenizer_path)
    if has_glob_match(spark, location, "*"):
        raise StorageError(f"{location} is not empty")
    make_folder(spark, location)
    base_uri = qualify_path(spark, location)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_text_chunks(batches, ENCODER_CHUNK_BYTES)
        for first_chunk in chunks:
            yield _write_file(
                base_uri, chain([first_chunk], chunks), get_encoder(), file_tokens
            )

    sorted_df = (
        select_texts(docs_df)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    with session_settings(spark, SMALL_BATCH_CONF):
        sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{location}/manifest"
        )


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per file with its ``doc_id`` range, counts, and token offset in the corpus (``start``)."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{location}/manifest")
    return manifest_df.withColumn(
        "start",
        F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - F.col("n_tokens"),
    )


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""
    base_uri = qualify_path(spark, location)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{base_uri}/{entry['file']}") as file:
                yield from file.documents(entry["start"])

    manifest_df = read_manifest(spark, location).repartition(task_count(spark))
    return manifest_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access token file reader that needs no Spark. Holds only the two encoded Elias-Fano lists in memory."""

    def __init__(self, uri: str):
        file_system, path = FileSystem.from_uri(uri)
        self._file = file_system.open_input_file(path)
        footer = self._file.read_at(
            _FOOTER_SIZE, max(0, self._file.size() - _FOOTER_SIZE)
        )
        if len(footer) < _FOOTER_SIZE or not footer.endswith(_MAGIC):
            self._file.close()
            raise ValueError(f"{uri} is not a complete token file")
        bytes_per_id, self._first_doc_id, ids_size, boundaries_size, doc_ids_size, _ = (
            struct.unpack(_FOOTER, footer)
        )
        self._id_type = np.dtype(f"<u{bytes_per_id}")
        self._boundaries = EliasFano(self._file.read_at(boundaries_size, ids_size))
        self._doc_ids = EliasFano(
            self._file.read_at(doc_ids_size, ids_size + boundaries_size)
        )

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._file.close()

    def __len__(self) -> int:
        return len(self._doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token IDs of the document at ``index``."""
        return self._ids(*self._boundaries.between(index, index + 2).tolist())

    def find(self, doc_id: int) -> np.ndarray:
        """Return the token IDs of the document with this ``doc_id``."""
        index = bisect_left(self._doc_ids, doc_id - self._first_doc_id)
        if index == len(self) or self._first_doc_id + self._doc_ids[index] != doc_id:
            raise KeyError(doc_id)
        return self[index]

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches of bounded size, adding ``start`` to their token offsets."""
        for batch_start in range(0, len(self), _READ_DOCUMENTS):
            batch_end = min(batch_start + _READ_DOCUMENTS, len(self))
            doc_ids = (
                self._doc_ids.between(batch_start, batch_end).view(np.int64)
                + self._first_doc_id
            )
            boundaries = self._boundaries.between(batch_start, batch_end + 1).view(
                np.int64
            )
            for row_slice in chunk_slices(np.diff(boundaries), _READ_IDS):
                bounds = boundaries[row_slice.start : row_slice.stop + 1]
                ids = self._ids(bounds[0], bounds[-1]).astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[row_slice],
                        "start": start + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": from_bytes_and_offsets(
                            ids, 4 * (bounds - bounds[0]), pa.binary()
                        ),
                    }
                )

    def _ids(self, start: int, stop: int) -> np.ndarray:
        bytes_per_id = self._id_type.itemsize
        return np.frombuffer(
            self._file.read_at((stop - start) * bytes_per_id, start * bytes_per_id),
            self._id_type,
        )


def _write_file(
    base_uri: str, chunks: Iterable[pa.RecordBatch], encoder: Encoder, file_tokens: int
) -> pa.RecordBatch:
    """Write chunks to a new file until it reaches the token or document limit, and return its manifest row."""
    file_name = f"tokens-{uuid.uuid4().hex}.bin"
    file_system, path = FileSystem.from_uri(f"{base_uri}/{file_name}")
    doc_id_parts = []
    length_parts = []
    n_documents = 0
    n_tokens = 0
    with file_system.open_output_stream(path) as file:
        for chunk in chunks:
            ids, offsets = encoder.encode(chunk["text"])
            file.write(ids)
            doc_id_parts.append(chunk["doc_id"].to_numpy().copy())
            length_parts.append(np.diff(offsets))
            n_documents, n_tokens = n_documents + len(chunk), n_tokens + len(ids)
            if n_tokens >= file_tokens or n_documents >= _MAX_DOCUMENTS_PER_FILE:
                break
        doc_ids = np.concatenate(doc_id_parts)
        bytes_per_id = encoder.id_type.itemsize
        boundaries_size = file.write(
            encode_elias_fano(
                sizes_to_offsets(np.concatenate(length_parts)).view(np.uint64)
            )
        )
        doc_ids_size = file.write(
            encode_elias_fano((doc_ids - doc_ids[0]).view(np.uint64))
        )
        file.write(
            struct.pack(
                _FOOTER,
                bytes_per_id,
                doc_ids[0],
                n_tokens * bytes_per_id,
                boundaries_size,
                doc_ids_size,
                _MAGIC,
            )
        )
    entry = {"file": file_name, "first_doc_id": doc_ids[0], "last_doc_id": doc_ids[-1]}
    return pa.RecordBatch.from_pylist(
        [{**entry, "n_documents": n_documents, "n_tokens": n_tokens}]
    )
