"""Building gold, alone and as part of the scheduled run."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from fraudlake import runs
from fraudlake.errors import RunFailedError
from fraudlake.ml.models import ModelStore
from fraudlake.plans import gold
from tests.support import (
    as_dict,
    at,
    make_bronze_write,
    list_data_files,
    write_landing_file,
    silver_row,
    table,
)


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_country_metrics_round_trip_through_storage(spark, tmp_path, fmt):
    schema = "country string, amount bigint, event_id string, risk_score double, is_high_value boolean"
    rows = [
        ("US", 100, "e1", 0.5, True),
        ("US", 200, "e2", 0.7, False),
        ("IN", 300, "e3", 0.9, True),
    ]
    table(spark, schema, rows).write.save(f"{tmp_path}/silver", fmt)
    gold_df = gold.rebuild_gold(spark, f"{tmp_path}/silver", f"{tmp_path}/gold", fmt)
    assert as_dict(gold_df, "country", *gold.metrics()) == {
        "US": (300, 2, 0.6, 1),
        "IN": (300, 1, 0.9, 1),
    }


def test_empty_silver_leaves_gold_untouched(spark, tmp_path, caplog):
    gold.rebuild_gold(
        spark,
        write_landing_file(tmp_path / "full", "silver_events", [silver_row("a")]),
        f"{tmp_path}/gold",
    )
    files_before = list_data_files(tmp_path / "gold")
    for silver_path in (
        write_landing_file(tmp_path / "empty", "silver_events", []),
        f"{tmp_path}/missing",
    ):
        assert gold.rebuild_gold(spark, silver_path, f"{tmp_path}/gold") is None
    assert list_data_files(tmp_path / "gold") == files_before
    assert caplog.text.count("gold stays as it is") == 2


def test_rebuild_logs_and_propagates_errors(spark, tmp_path, caplog):
    with pytest.raises(AnalysisException):
        gold.rebuild_gold(
            spark,
            write_landing_file(tmp_path / "silver", "country string", [("US",)]),
            f"{tmp_path}/gold",
        )
    assert "Building gold" in caplog.text


def test_snapshot_overwrites_only_its_run_date_partition(spark, tmp_path):
    rows = [silver_row("a"), silver_row("b", at(days=1))]
    assert gold.backfill_snapshots(
        table(spark, "silver_events", rows), str(tmp_path)
    ) == date(2026, 1, 6)
    first_day_files = list_data_files(tmp_path / "year=2026/month=01/day=05")

    rows += [silver_row("c", at(days=1)), silver_row("later", at(days=2))]
    gold.write_snapshot(
        table(spark, "silver_events", rows), str(tmp_path), date(2026, 1, 6)
    )
    gold.write_snapshot(
        table(spark, "silver_events", []), str(tmp_path), date(2026, 1, 7)
    )
    snapshots_df = gold.read_snapshots(spark, str(tmp_path))
    assert as_dict(snapshots_df, "run_date", "transaction_count") == {
        date(2026, 1, 5): 1,
        date(2026, 1, 6): 3,
    }
    assert (
        first_day_files
        and list_data_files(tmp_path / "year=2026/month=01/day=05") == first_day_files
    )


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    initial_rows = [
        silver_row("a", event_time="2026-01-04"),
        silver_row("b", risk_score=0.25),
        silver_row("c", country=None),
    ]
    gold.merge_loads(table(spark, "silver_events", initial_rows), str(tmp_path))
    unaffected_files = list_data_files(tmp_path / "event_date=2026-01-04")

    new_rows = [
        silver_row("d", at(60), risk_score=0.75),
        silver_row("e", at(60), event_time=""),
    ]
    new_df = table(spark, "silver_events", new_rows)
    gold.merge_loads(new_df, str(tmp_path))
    files_before = list_data_files(tmp_path)
    gold.merge_loads(new_df, str(tmp_path))
    assert list_data_files(tmp_path) == files_before
    assert (
        unaffected_files
        and list_data_files(tmp_path / "event_date=2026-01-04") == unaffected_files
    )

    merged_rows = gold.read_daily_metrics(spark, str(tmp_path)).collect()
    assert {
        (row.event_date, row.country): (row.transaction_count, row.avg_risk_score)
        for row in merged_rows
    } == {
        (date(2026, 1, 4), "USA"): (1, 0.5),
        (date(2026, 1, 5), "USA"): (2, 0.5),
        (date(2026, 1, 5), None): (1, 0.5),
        (None, "USA"): (1, 0.5),
    }


def test_late_arriving_load_is_merged_once(spark, tmp_path):
    late_load = [silver_row("b", at(0)), silver_row("c", at(0), country="IN")]
    for load in ([silver_row("a", at(60))], late_load, late_load):
        gold.merge_loads(table(spark, "silver_events", load), str(tmp_path))
    assert as_dict(
        gold.read_daily_metrics(spark, str(tmp_path)), "country", "transaction_count"
    ) == {"USA": 2, "IN": 1}


def get_statuses_and_counts(results):
    return [(result.status, result.row_count) for result in results]


def test_hourly_run_quarantines_invalid_rows_or_fails_quality_gate(spark, tmp_path):
    lake = runs.Lake.under(str(tmp_path))
    rows = [
        make_bronze_write(1, "a"),
        make_bronze_write(2, "b", amount=900),
        make_bronze_write(3, "c", amount=0, country=None),
    ]
    bronze_df = table(spark, "bronze_objects", rows)

    results = runs.run_hourly(bronze_df, lake, quarantine=True)
    assert get_statuses_and_counts(results) == [
        ("success", 2),
        ("success", 0),
        ("success", 1),
        ("success", 2),
    ]
    quarantined_df = spark.read.parquet(lake.quarantine)
    assert as_dict(quarantined_df, "event_id", "broken_rules") == {
        "c": "Invalid amount values,Null country found"
    }
    assert ModelStore(spark, lake.models).load().weights[0] > 0

    published_files = list_data_files(tmp_path / "gold"), list_data_files(
        tmp_path / "models"
    )
    results = runs.run_hourly(bronze_df, lake)
    assert get_statuses_and_counts(results) == [
        ("success", 3),
        ("failed", 1),
        ("blocked", None),
        ("blocked", None),
    ]
    assert (
        list_data_files(tmp_path / "gold"),
        list_data_files(tmp_path / "models"),
    ) == published_files
    with pytest.raises(RunFailedError, match="gate"):
        runs.require_success(results)


def test_skipped_gold_step_does_not_block_training(spark, tmp_path):
    results = runs.run_hourly(
        table(spark, "bronze_objects", []), runs.Lake.under(str(tmp_path))
    )
    assert get_statuses_and_counts(results) == [
        ("success", 0),
        ("success", 0),
        ("skipped", None),
        ("failed", 0),
    ]


def test_incremental_runs_match_full_rebuild_even_after_failed_run(spark, tmp_path):
    lake = runs.IncrementalLake.under(str(tmp_path))
    writes = []

    def append_and_run(*new_writes):
        writes.extend(new_writes)
        return get_statuses_and_counts(
            runs.run_incremental(table(spark, "bronze_objects", writes), lake)
        )

    single_class_results = append_and_run(
        make_bronze_write(1, "a"), make_bronze_write(2, "free", amount=0)
    )
    assert single_class_results == [
        ("success", 1),
        ("success", 0),
        ("success", 1),
        ("failed", 1),
    ]
    assert append_and_run(
        make_bronze_write(3, "a", day=6, amount=5),
        make_bronze_write(4, "b", amount=900),
    )[-1] == ("success", 2)
    resent_write = make_bronze_write(7, "free", day=6, amount=50)
    assert append_and_run(
        make_bronze_write(5, "c"),
        make_bronze_write(6, "d", amount=250, is_high_value=True),
        resent_write,
    )[-1] == ("success", 4)
    files_before = list_data_files(tmp_path)
    assert append_and_run() == [
        ("success", 0),
        ("success", 0),
        ("skipped", None),
        ("skipped", None),
    ]
    assert list_data_files(tmp_path) == files_before
    assert as_dict(spark.read.parquet(lake.quarantined_loads), "event_id", "load") == {
        "free": 1
    }

    rebuilt_lake = runs.Lake.under(str(tmp_path))
    runs.run_hourly(
        table(spark, "bronze_objects", writes),
        rebuilt_lake,
        quarantine=True,
        version="rebuilt",
    )
    gold_dfs = gold.read_daily_metrics(spark, lake.daily_gold), gold.read_gold(
        spark, rebuilt_lake.gold
    )
    assert [as_dict(df, "country", *gold.metrics()) for df in gold_dfs] == [
        {"USA": (1350, 4, 0.1, 2)}
    ] * 2
    incremental_model, rebuilt_model = ModelStore(spark, lake.models).load_all()
    assert incremental_model.weights == pytest.approx(rebuilt_model.weights, abs=1e-5)


def test_corrupt_silver_file_leaves_gold_untouched(spark, tmp_path):
    silver_path = write_landing_file(
        tmp_path / "silver", "silver_events", [silver_row("a")]
    )
    gold.rebuild_gold(spark, silver_path, f"{tmp_path}/gold")
    files_before = list_data_files(tmp_path / "gold")
    # Simulate a corrupt Parquet file.
    (tmp_path / "silver" / "part-999.parquet").write_text("cut off")
    with pytest.raises(Exception, match="part-999"):
        gold.rebuild_gold(spark, silver_path, f"{tmp_path}/gold")
    assert list_data_files(tmp_path / "gold") == files_before
