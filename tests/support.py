"""Shared test helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudlake.sources.tables import SCHEMAS, table_path

START = datetime(2026, 1, 5, 12)


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from ``START``, a Monday at noon."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in rows],
        arrow_schema,
    )


def table(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def make_event(**changes) -> dict:
    """Build a valid synthetic topic event. Set a field to ``...`` to omit it."""
    defaults = {
        "event_id": "123",
        "user_id": "user_1",
        "amount": 100.0,
        "device_type": "mobile",
        "country": "USA",
        "timestamp": "2026-04-19T12:00:00",
    }
    return {
        name: value
        for name, value in {**defaults, **changes}.items()
        if value is not ...
    }


def make_message(
    offset: int, arrived_at: datetime = START, partition: int = 0, **changes
) -> tuple:
    """Build a ``topic_messages`` row containing a synthetic event."""
    event = make_event(**{"event_id": f"e{partition}-{offset}", **changes})
    return partition, offset, "key", json.dumps(event).encode(), arrived_at


def make_transaction(
    ingest_id: int, event_ts: datetime | None = START, **changes
) -> dict:
    """Build a valid ``card_events`` row whose ``received_at`` increases with ``ingest_id``."""
    fields = make_event(event_id=f"e{ingest_id}", timestamp=...)
    return {
        **fields,
        "ingest_id": ingest_id,
        "received_at": at(seconds=ingest_id),
        "event_ts": event_ts,
        **changes,
    }


def make_bronze_write(
    version: int, name: str, day: int = 5, lane: str = "enriched", **changes
) -> dict:
    """Build a ``bronze_objects`` row containing a synthetic enriched event."""
    return {
        "version_id": version,
        "object_key": f"bronze/{lane}/year=2026/month=01/day={day:02}/{name}.json",
        "written_at": at(seconds=version),
        "body": json.dumps(
            make_event(**{"event_id": name, "fraud_score": 0.1, **changes})
        ),
    }


def silver_row(event_id: str | None, loaded_at: datetime = START, **changes) -> dict:
    """Build a valid ``silver_events`` row."""
    derived_fields = {
        "event_time": "2026-01-05T10:00:00",
        "risk_score": 0.5,
        "is_high_value": False,
    }
    return {
        **make_event(event_id=event_id, timestamp=...),
        **derived_fields,
        "loaded_at": loaded_at,
        **changes,
    }


def make_request(request_id: int, requested_at: datetime = START, **changes) -> dict:
    """Build a valid ``score_requests`` row."""
    return {
        **make_event(),
        "request_id": request_id,
        "requested_at": requested_at,
        **changes,
    }


def write_landing_file(directory: Path, schema: str, rows: list) -> str:
    """Simulate an upstream writer by adding a Parquet file to a directory, and return the directory path."""
    directory.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows),
        directory / f"part-{len(list(directory.iterdir())):03}.parquet",
    )
    return str(directory)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def as_dict(df: DataFrame, key_column: str, *value_columns: str) -> dict:
    """Collect rows into a dict, asserting that keys are unique. Multiple value columns become tuples."""
    rows = df.select(key_column, *value_columns).collect()
    result = {
        row[0]: row[1] if len(value_columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(result) == len(rows)
    return result


def collect_column(df: DataFrame, column: str, order_by: str | None = None) -> list:
    """Collect a column's values, sorted by ``order_by`` if given and otherwise by the column itself."""
    return [row[column] for row in df.orderBy(order_by or column).collect()]


def list_data_files(directory: Path) -> dict[str, int]:
    """Map the relative path of each data file under a directory to its modification time."""
    return {
        str(file.relative_to(directory)): file.stat().st_mtime_ns
        for file in directory.rglob("part-*")
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order and float rounding."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        arrow_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = arrow_table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
