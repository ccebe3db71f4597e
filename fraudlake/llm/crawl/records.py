"""Read WARC files into a DataFrame of records."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HEADERS_TYPE = "array<struct<name: string, value: string>>"
_COLUMN_TYPES = {
    "record_id": "string",
    "warc_type": "string",
    "target_uri": "string",
    "warc_date": "timestamp",
    "profile": "string",
    "truncated": "string",
    "http_status": "int",
    "http_headers": HEADERS_TYPE,
    "payload": "binary",
}
RECORD_COLUMNS = list(_COLUMN_TYPES)
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _COLUMN_TYPES.items()
)

_WARC_FIELDS = (
    "warc-record-id",
    "warc-type",
    "warc-target-uri",
    "warc-date",
    "warc-profile",
    "warc-truncated",
)
_BATCH_BYTES = 8 << 20


def read_warc(spark: SparkSession, input_path: str) -> DataFrame:
    """Read the records of the ``.warc`` and ``.warc.gz`` files at a path. Each task streams one file at a time.

    HTTP response blocks are split into status, headers and raw payload. Any other block is stored whole as the
    payload. Unparseable dates become null, and incomplete records are marked as ``truncated``.
    """
    raw_schema = StructType.fromDDL(
        RECORD_SCHEMA.replace("warc_date timestamp", "warc_date string")
    )
    arrow_schema = to_arrow_schema(raw_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
            file_system, path = FileSystem.from_uri(uri)
            with io.BufferedReader(file_system.open_input_stream(path)) as stream:
                rows, buffered_bytes = [], 0
                for fields, block in _records(stream):
                    rows.append(
                        dict(
                            zip(
                                RECORD_COLUMNS,
                                [
                                    *map(fields.get, _WARC_FIELDS),
                                    *_parse_http_response(block),
                                ],
                            )
                        )
                    )
                    if (buffered_bytes := buffered_bytes + len(block)) >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_path)
    )
    records_df = files_df.select("_metadata.file_path").mapInArrow(
        read_partition, raw_schema
    )
    stripped_uri = F.regexp_replace("target_uri", "^<(.*)>$", "$1")
    return records_df.withColumns(
        {"warc_date": F.try_to_timestamp("warc_date"), "target_uri": stripped_uri}
    )


def _records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    for line in stream:
        if line.startswith(b"WARC/"):
            fields = {name.lower(): value for name, value in _parse_headers(stream)}
            length = (
                int(fields["content-length"])
                if fields.get("content-length", "").isdecimal()
                else None
            )
            block = stream.read(length or 0)
            if len(block) != length:
                fields.setdefault("warc-truncated", "unspecified")
            yield fields, block


def _parse_http_response(
    block: bytes,
) -> tuple[int | None, list[tuple[str, str]] | None, bytes]:
    stream = io.BytesIO(block)
    status_match = re.match(rb"HTTP/\S+ +([0-9]{3})", stream.readline())
    return (
        (int(status_match[1]), _parse_headers(stream), stream.read())
        if status_match
        else (None, None, block)
    )


def _parse_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    """Parse name-value pairs up to the next blank line. An indented line continues the previous header."""
    headers = []
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t" and headers:
            line = "{}:{} {}".format(*headers.pop(), line.strip())
        name, _, value = line.partition(":")
        headers.append((name.strip(), value.strip()))
    return headers
