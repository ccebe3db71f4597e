"""Tests for the silver layer: rebuilds, incremental loads, upserts and the quality gate."""

import json

import pytest
from pyspark.sql import functions as F

from fraudlake.errors import MissingColumnsError, QualityGateError, SchemaMismatchError
from fraudlake.plans import bronze, quality, silver, silver_loads
from fraudlake.queries import silver as queries
from fraudlake.queries import silver_sql
from fraudlake.sources.bronze import read_bronze
from fraudlake.sources.versions import publish_version, read_current
from tests import hostile_tables
from tests.support import (
    as_dict,
    assert_matches_sql,
    at,
    make_bronze_write,
    collect_column,
    list_data_files,
    write_landing_file,
    silver_row,
    table,
)

# A synthetic bronze object with a truncated JSON body.
MALFORMED_WRITE = {**make_bronze_write(99, "broken"), "body": '{"event_id": "bro'}


def test_rebuild_overwrites_silver_and_quarantines_malformed_bodies(spark, tmp_path):
    def rebuild(*writes):
        return silver.rebuild_silver(
            table(spark, "bronze_objects", writes),
            f"{tmp_path}/silver",
            f"{tmp_path}/bad",
        )

    rebuild(make_bronze_write(1, "old"))
    silver_df = rebuild(
        make_bronze_write(1, "a", amount=1),
        make_bronze_write(2, "a", amount="300.5", country="Russia"),
        make_bronze_write(3, "a", day=6, amount=3),
        make_bronze_write(4, "deleted"),
        {**make_bronze_write(5, "deleted"), "body": None},
        make_bronze_write(6, "alert", lane="fraud_alerts"),
        MALFORMED_WRITE,
    )
    assert as_dict(
        silver_df,
        "event_id",
        "amount",
        "risk_score",
        "is_high_value",
        *silver.FEATURE_COLUMNS,
    ) == {"a": (300.5, 0.1, True, 0.3, 1)}
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad")
    assert as_dict(quarantined_df, "object_key", "body") == {
        MALFORMED_WRITE["object_key"]: MALFORMED_WRITE["body"]
    }


@pytest.fixture
def load(spark, tmp_path):
    def run(writes, day=0, checkpoint="checkpoint", **options):
        paths = [f"{tmp_path}/{name}" for name in ("silver", checkpoint, "bad")]
        bronze_df = table(spark, "bronze_objects", writes)
        return collect_column(
            silver_loads.load_new_objects(bronze_df, *paths, at(days=day), **options),
            "event_id",
        )

    return run


def test_load_appends_only_new_objects(spark, tmp_path, load):
    writes = [make_bronze_write(1, "a"), MALFORMED_WRITE]
    assert load(writes) == ["a"]
    assert collect_column(spark.read.parquet(f"{tmp_path}/bad"), "object_key") == [
        MALFORMED_WRITE["object_key"]
    ]

    files_before = list_data_files(tmp_path)
    assert load([*writes, make_bronze_write(2, "a", amount=2)], day=1) == []
    assert list_data_files(tmp_path) == files_before

    writes += [make_bronze_write(3, "a", day=6), make_bronze_write(4, "b")]
    assert load(writes, day=1) == ["a", "b"]
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/silver/year=2026/month=01/day=06"), "event_id"
    ) == ["a", "b"]
    assert load(
        [*writes, make_bronze_write(5, "b", day=7), make_bronze_write(6, "c")],
        skip_known_events=True,
    ) == ["c"]


def test_crash_between_write_and_checkpoint_creates_no_duplicates(
    spark, tmp_path, load, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(silver_loads, "mark_loaded", simulate_crash)
        load([make_bronze_write(1, "a")])
    load([make_bronze_write(1, "a"), make_bronze_write(2, "b")], day=1)
    assert collect_column(spark.read.parquet(f"{tmp_path}/silver"), "event_id") == [
        "a",
        "b",
    ]


def test_previous_loads_survive_checkpoint_loss(spark, tmp_path, load):
    load([make_bronze_write(1, "since expired from bronze")])
    load([make_bronze_write(2, "new")], checkpoint="another")
    assert collect_column(spark.read.parquet(f"{tmp_path}/silver"), "event_id") == [
        "new",
        "since expired from bronze",
    ]


def test_load_fails_when_required_field_is_missing_from_all_records(tmp_path, load):
    missing_fields = {"amount": ..., "country": ...}
    with pytest.raises(MissingColumnsError, match="columns: amount, country$"):
        load(
            [
                make_bronze_write(1, "a", **missing_fields, user_id=...),
                make_bronze_write(2, "b", **missing_fields),
            ]
        )
    assert list_data_files(tmp_path) == {}


def test_upsert_updates_matched_events_and_leaves_table_unchanged_on_failure(
    spark, tmp_path, monkeypatch
):
    silver_path = f"{tmp_path}/silver"
    rejects_path = f"{tmp_path}/unidentified"

    def make_source(*rows):
        return table(spark, silver.EVENT_SCHEMA, rows)

    silver.upsert_silver(
        make_source(silver_row("a"), silver_row("b")), silver_path, rejects_path
    )
    merged_df = silver.upsert_silver(
        make_source(silver_row("b", amount=None), silver_row("")),
        silver_path,
        rejects_path,
    )
    assert as_dict(merged_df, "event_id", "amount", "merge_action") == {
        "a": (100.0, "kept"),
        "b": (None, "updated"),
    }
    assert collect_column(spark.read.parquet(rejects_path), "event_id") == [""]

    with pytest.raises(SchemaMismatchError, match="amount, country"):
        silver.upsert_silver(
            make_source().drop("country").withColumn("amount", F.lit("1")),
            silver_path,
            rejects_path,
        )
    monkeypatch.setattr(
        silver,
        "merge_events",
        lambda _, df: df.filter(F.raise_error("disk full").isNull()),
    )
    with pytest.raises(Exception, match="disk full"):
        silver.upsert_silver(make_source(silver_row("c")), silver_path, rejects_path)
    assert collect_column(read_current(spark, silver_path), "event_id") == ["a", "b"]


def test_upsert_rewrites_only_files_with_matched_events(spark, tmp_path):
    path = f"{tmp_path}/silver"
    before_df = publish_version(
        table(spark, silver.EVENT_SCHEMA, list(map(silver_row, "abcd"))).repartition(4),
        path,
    )
    for event_id in "ae":
        source_df = table(
            spark, silver.EVENT_SCHEMA, [silver_row(event_id, amount=1.0)]
        )
        silver.upsert_silver(source_df, path, f"{tmp_path}/unidentified")
    after_df = read_current(spark, path)
    assert collect_column(after_df, "amount", "event_id") == [1, 100, 100, 100, 1]
    assert (
        len(set(before_df.inputFiles()) - set(after_df.inputFiles()))
        == 1
        < len(before_df.inputFiles())
    )


@pytest.mark.usefixtures("either_plan")
def test_history_matches_hourly_rebuilds(spark, tmp_path):
    writes = hostile_tables.build()["bronze_objects"]
    staggered_writes = [
        {**write, "written_at": at(30 * (write["version_id"] % 40))} for write in writes
    ]
    input_dir = hostile_tables.write(tmp_path, {"bronze_objects": staggered_writes})
    assert_matches_sql(
        queries.silver_history_from_bronze(spark, input_dir),
        silver_sql.EVENT_HISTORY,
        input_dir,
    )


def test_rewrite_by_event_date_is_idempotent(spark, tmp_path):
    event_times = [
        "2026-04-19T12:00:00",
        "2026-04-19T23:30:00-01:00",
        "junk",
        "9999-12-31T23:59:59-01:00",
    ]
    events_df = table(
        spark,
        "silver_events",
        [silver_row("a", event_time=event_time) for event_time in event_times],
    )
    silver.rewrite_by_event_date(events_df, str(tmp_path))
    assert silver.rewrite_by_event_date(events_df, str(tmp_path)).count() == 4
    assert sorted(path.rpartition("/")[0] for path in list_data_files(tmp_path)) == [
        "year=2026/month=04/day=19",
        "year=2026/month=04/day=20",
        "year=unreadable/month=unreadable/day=unreadable",
    ]


def test_quality_gate_reports_all_failed_rules(spark, tmp_path):
    path = write_landing_file(
        tmp_path,
        "silver_events",
        [silver_row("", amount=None), silver_row("a", amount=float("nan"))],
    )
    assert quality.run_quality_gate(spark, path).rows_checked == 2
    write_landing_file(tmp_path, "silver_events", [silver_row(None, amount=0.0)])
    with pytest.raises(QualityGateError) as exc_info:
        quality.run_quality_gate(spark, path)
    assert exc_info.value.broken_rules == [
        "Null event_id found",
        "Invalid amount values",
    ]


def test_quality_gate_skips_missing_table_with_warning(spark, tmp_path, caplog):
    assert quality.run_quality_gate(spark, f"{tmp_path}/missing") is None
    assert "skipped" in caplog.text


def test_upgrade_preserves_extra_fields_and_is_idempotent(spark, tmp_path):
    write = make_bronze_write(
        1, "a", amount="450", fraud_score=0.9, note={"tags": [1, None, "é"]}, empty=None
    )
    first_run_df = bronze.upgrade_enriched(
        table(spark, "bronze_objects", [write]), f"{tmp_path}/first"
    )
    record = json.loads(spark.read.text(f"{tmp_path}/first").first().value)["record"]
    assert record == {
        **json.loads(write["body"]),
        "risk_score": 0.9,
        "risk_label": "HIGH",
        "is_high_value": True,
    }

    second_run_df = bronze.upgrade_enriched(
        read_bronze(spark, f"{tmp_path}/first", "upgraded"), f"{tmp_path}/second"
    )
    assert second_run_df.first().asDict() == {
        **first_run_df.first().asDict(),
        "upgraded": False,
    }


def test_load_of_recent_days_skips_already_loaded_boundary_key(spark, tmp_path):
    def load(*writes):
        paths = [
            f"{tmp_path}/{name}" for name in ("silver", "checkpoint", "unreadable")
        ]
        return collect_column(
            silver_loads.load_new_objects(
                table(spark, "bronze_objects", writes), *paths
            ),
            "event_id",
        )

    old = make_bronze_write(1, "a", day=4)
    recent = make_bronze_write(2, "b")
    new = make_bronze_write(3, "c")
    assert load(old, recent) == ["a", "b"]
    assert load(recent, new) == ["c"]
    assert load(old, recent, new) == []
