"""Tests for reading and writing tables, bronze layouts, training files, the Kafka topic and scratch storage.

The broker address and the corrupted bytes are synthetic test data.
"""

import json
import math
import os
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fraudlake import storage
from fraudlake.errors import MissingColumnsError, StorageError
from fraudlake.functions.times import utc_now
from fraudlake.plans.bronze import summarize_folders
from fraudlake.plans.monitoring import partition_lag
from fraudlake.session import session_settings
from fraudlake.sources import tables
from fraudlake.sources.broker import (
    OffsetRecorder,
    Subscription,
    records_to_messages,
    stream_message_lines,
)
from fraudlake.sources.bronze import get_enriched_objects, read_bronze, read_lane_lines
from fraudlake.sources.key_index import KeyIndex
from fraudlake.sources.replay import replay
from fraudlake.sources.versions import publish_version, read_current
from tests.support import (
    START,
    as_dict,
    collect_column,
    make_event,
    write_landing_file,
    table,
)


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_scratch_scope_uses_shared_checkpoint_dir_and_cleans_up_on_exit(
    spark, tmp_path
):
    (tmp_path / "another job").mkdir()
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        storage.CHECKPOINT_DIR: str(tmp_path),
    }
    with session_settings(spark, settings), storage.scratch_scope(spark):
        assert storage.materialize(spark.range(3)).count() == 3
        assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["another job"]


def test_overwrite_rejects_non_table_directory(spark, tmp_path):
    write_file(tmp_path / "notes" / "plan.txt", "keep me")
    with pytest.raises(StorageError, match="not replaced"):
        tables.overwrite_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes" / "plan.txt").read_text() == "keep me"


def test_publish_is_atomic_and_cleans_up_stale_versions(spark, tmp_path):
    root = str(tmp_path)
    failing_df = spark.range(99).filter("id < 90 OR raise_error('disk full') IS NULL")
    for num_rows in range(1, 5):
        with pytest.raises(Exception, match="disk full"):
            publish_version(failing_df, root)
        assert (read_current(spark, root) or spark.range(0)).count() == num_rows - 1
        publish_version(spark.range(num_rows), root)
    assert len(list(tmp_path.iterdir())) == 3


def test_key_index_returns_only_keys_from_earlier_steps_regardless_of_state(
    spark, tmp_path
):
    df = spark.range(700).withColumn("step", F.expr("id DIV 100"))
    tables.overwrite_table(df.filter("step <> 2"), f"{tmp_path}/rows", ["step"])
    index = KeyIndex(
        f"{tmp_path}/it's an index", "id bigint", "id", {f"{tmp_path}/rows": "step="}
    )
    for step, stride in [(0, 1), (1, 50), (3, 2), (3, 50), (4, 2), (7, 2)]:
        matched_ids = collect_column(
            index.look_up(spark.range(0, 800, stride), step), "id"
        )
        assert matched_ids == [n for n in range(0, 100 * step, stride) if n // 100 != 2]


@pytest.mark.parametrize("layout", ["log", "objects", "lines", "upgraded"])
def test_read_bronze_raises_when_data_is_missing(spark, tmp_path, layout):
    with pytest.raises(StorageError):
        read_bronze(spark, str(tmp_path), layout)


def test_reads_only_requested_date_partitions(spark, tmp_path):
    df = table(
        spark,
        "n int, day date",
        [(1, date(2026, 1, 1)), (2, date(2026, 1, 2)), (3, None)],
    )
    tables.overwrite_table(df, str(tmp_path), ["day"])
    partitions_df = table(
        spark, "day date", [(date(2026, 1, 2),), (date(2026, 1, 9),), (None,)]
    )
    result_df = tables.read_partitions(str(tmp_path), "n int, day date", partitions_df)
    assert as_dict(result_df, "n", "day") == {2: date(2026, 1, 2), 3: None}
    assert len(result_df.inputFiles()) == 2


def test_read_mixed_parquet_merges_schemas(spark, tmp_path):
    write_landing_file(tmp_path, "a int, b string", [(1, "x")])
    write_landing_file(tmp_path, "c double, a int", [(0.5, 2)])
    write_file(tmp_path / "notes.txt", "not a table")
    merged_df = tables.read_mixed_parquet(spark, str(tmp_path), required=["a", "c"])
    assert as_dict(merged_df, "a", "b", "c") == {1: ("x", None), 2: (None, 0.5)}
    with pytest.raises(MissingColumnsError, match="d, e"):
        tables.read_mixed_parquet(spark, str(tmp_path), required=["a", "d", "e"])


def test_read_bronze_with_one_object_per_file(spark, tmp_path):
    day = "year=2026/month=04/day=19"
    body = json.dumps(make_event(), indent=2)
    for path in (
        f"enriched/{day}/a b+%.json",
        f"enriched/{day}/c.json.tmp",
        f"dlq/{day}/d.json",
        f"old/{day}/e.json",
    ):
        write_file(tmp_path / path, body)
    objects_df = get_enriched_objects(read_bronze(spark, str(tmp_path), "objects"))
    assert as_dict(objects_df, "object_key", "body") == {
        f"bronze/enriched/{day}/a b+%.json": body
    }


def test_read_bronze_excludes_data_before_start_date(spark, tmp_path):
    for day in (18, 19):
        path = tmp_path / f"enriched/year=2026/month=04/day={day}/{day}.json"
        write_file(path, json.dumps(make_event(event_id=str(day))))
        os.utime(path, (0, datetime(2026, 4, day, tzinfo=timezone.utc).timestamp()))
    for layout in ("lines", "objects"):
        recent_df = read_bronze(spark, str(tmp_path), layout, since=date(2026, 4, 19))
        assert collect_column(recent_df, "object_key") == [
            "bronze/enriched/year=2026/month=04/day=19/19.json"
        ]


def test_read_lane_lines_derives_partitions_from_path_and_tolerates_malformed_lines(
    spark, tmp_path
):
    # The truncated line is synthetic test data.
    lines = [
        json.dumps(make_event()),
        json.dumps(make_event(amount="5")),
        '{"event_id": "cut',
        "[]",
    ]
    write_file(tmp_path / "enriched/year=2026/month=04/day=09/a.json", "\n".join(lines))
    write_file(
        tmp_path / "enriched/year=2026/month=04/day=09/a.json.bak", "\n".join(lines)
    )
    [summary] = summarize_folders(read_lane_lines(spark, str(tmp_path))).collect()
    assert tuple(summary) == ("enriched", 2026, 4, 9, 4, 2, 1, 100.0)


def test_replay_is_ordered_and_splits_duplicates_across_batches(
    spark, tmp_path, progress
):
    df = spark.read.parquet(
        write_landing_file(
            tmp_path / "rows",
            "n int",
            [(n,) for n in [*range(200, 0, -1), *[50] * 200]],
        )
    )
    batches = []
    progress.run(
        replay(df, ["n"], batches=4),
        lambda batch_df, _: batches.append(collect_column(batch_df, "n")),
    )
    assert sum(batches, []) == collect_column(df, "n")
    assert [len(batch) for batch in batches] == [100] * 4


def test_small_replay_matches_batch_count_of_large_replay(spark, progress):
    large_df = spark.range(3_000_000 * spark.sparkContext.defaultParallelism)
    sizes = []
    progress.run(
        replay(spark.range(90), ["id"], in_step_with=large_df),
        lambda batch_df, _: sizes.append(batch_df.count()),
    )
    assert sizes == [30] * 3


def test_stream_message_lines_preserves_raw_bytes(spark, tmp_path, progress):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.jsonl").write_bytes(
        '{"a": "é"}\r\n\n'.encode() + b"\xff\x85\n"
    )
    messages = {}
    stream = stream_message_lines(spark, str(tmp_path / "inbox"))
    progress.run(
        stream,
        lambda batch_df, _: messages.update(as_dict(batch_df, "msg_offset", "payload")),
    )
    assert messages == {0: '{"a": "é"}'.encode(), 2: b"\xff\x85"}


def test_stream_message_lines_splits_large_file_across_tasks_and_preserves_order(
    spark, tmp_path, progress
):
    lines = [b"%d" % n for n in range(30_000)]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.jsonl").write_bytes(b"\n".join(lines))
    stream = stream_message_lines(spark, str(tmp_path / "inbox")).withColumn(
        "task", F.spark_partition_id()
    )
    messages = {}
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "64KB"}):
        progress.run(
            stream,
            lambda batch_df, _: messages.update(
                as_dict(batch_df, "msg_offset", "payload", "task")
            ),
        )
    payloads, task_ids = zip(*[messages[offset] for offset in sorted(messages)])
    assert (list(payloads), len(set(task_ids))) == (lines, 3)


def test_subscription_starts_at_earliest_offset_and_limits_batch_size():
    options = Subscription(
        "broker.example:9092", "events", max_messages_per_batch=100
    ).options()
    assert options["subscribe"] == "events"
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "earliest",
        "100",
    )


def test_converts_kafka_records_to_topic_messages(spark):
    records_df = table(
        spark,
        "key binary, value binary, partition int, offset bigint",
        [(b"u\xff", b"\xff", 2, 2**31)],
    )
    df = records_df.withColumn(
        "timestamp", F.to_timestamp(F.lit("2026-01-05 12:00:00Z"))
    )
    create_time_df, append_time_df = [
        records_to_messages(df.withColumn("timestampType", F.lit(ts_type)))
        for ts_type in (0, 1)
    ]
    assert abs(create_time_df.first().arrived_at - utc_now()) < timedelta(minutes=5)
    assert append_time_df.dtypes == table(spark, "topic_messages", []).dtypes
    assert tuple(append_time_df.first()) == (2, 2**31, "u�", b"\xff", START)


def test_offset_recorder_converts_query_progress_to_offset_snapshots(spark, tmp_path):
    snapshots = []
    recorder = OffsetRecorder(
        spark, Subscription("broker.example:9092", "events"), snapshots.append
    )
    for end_offset, latest_offset in (
        ("None", "None"),
        ('{"events": {"0": 40}}', '{"events": {"0": 100, "1": 7}}'),
    ):
        source = SimpleNamespace(endOffset=end_offset, latestOffset=latest_offset)
        query_progress = SimpleNamespace(
            timestamp="2026-01-05T12:00:00.000Z", sources=[source]
        )
        recorder.onQueryProgress(SimpleNamespace(progress=query_progress))
    [lag_df] = map(partition_lag, snapshots)
    assert as_dict(lag_df, "partition_no", "sampled_at", "lag_messages") == {
        0: (START, 60),
        1: (START, None),
    }
