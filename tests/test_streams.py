"""Tests for streaming jobs across restarts. Each run recovers its state only from the checkpoint.

The malformed payloads and bodies are synthetic test data.
"""

import base64
import json
import os
import time
from datetime import timedelta
from pathlib import Path

import pytest

from fraudlake.errors import StorageError
from fraudlake.functions.scoring import FraudRule
from fraudlake.ml.models import LogisticModel, ModelStore
from fraudlake.plans.monitoring import (
    detect_alert_episodes,
    compute_hourly_outcome_shares,
)
from fraudlake.sources.replay import stream_table
from fraudlake.sources.tables import read_table
from fraudlake.streaming import (
    enforcement,
    lag_gauges,
    layers,
    metrics,
    scoring,
    transactions,
)
from fraudlake.streaming.ingest import Ingest, read_lanes
from fraudlake.streaming.ingest_metrics import IngestMetrics
from fraudlake.streaming.runtime import StreamConfig
from tests.support import (
    as_dict,
    at,
    make_bronze_write,
    collect_column,
    list_data_files,
    make_event,
    write_landing_file,
    make_message,
    make_request,
    silver_row,
    table,
    make_transaction,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes rows to a table's landing directory and opens a new stream over it."""
    return lambda name, *rows: stream_table(
        spark, write_landing_file(tmp_path / name, name, rows), name
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def simulate_crash_before_commit(progress):
    """Delete the checkpoint's latest commit so the batch is reprocessed, as if the job crashed after writing it."""
    commits_dir = Path(progress.checkpoint, "query", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def read_json_lines(directory):
    return [
        json.loads(line)
        for file in directory.rglob("*.json")
        for line in file.read_text().splitlines()
    ]


def test_ingest_preserves_velocity_and_totals_across_restart(
    spark, tmp_path, arrive, output, progress
):
    ingest_metrics = IngestMetrics(f"{tmp_path}/metrics")

    def run(*messages):
        job = Ingest(
            output, progress, FraudRule(velocity_threshold=2), metrics=ingest_metrics
        )
        return job.run(arrive("topic_messages", *messages))

    counts = run(
        make_message(0, at(0)), make_message(1, at(5)), (0, 2, "key", b"\xff{", at(5))
    )
    assert (counts["processed"], counts["failed"], counts["dead_lettered"]) == (2, 1, 1)
    simulate_crash_before_commit(progress)
    run(make_message(3, at(9)), make_message(4, at(15)))

    assert collect_column(
        read_lanes(spark, output).filter("lane = 'enriched'"), "velocity", "msg_offset"
    ) == [1, 2, 3, 2]
    [alert] = read_json_lines(
        Path(output, "lane=fraud_alerts/year=2026/month=01/day=05")
    )
    assert (
        alert.items()
        >= {**make_event(event_id="e0-3"), "fraud_score": 0.9, "velocity": 3}.items()
    )
    assert alert.keys() >= {"fraud_reason", "processed_at"}
    [dlq_record] = read_json_lines(Path(output, "lane=dlq"))
    assert (base64.b64decode(dlq_record["payload"]), dlq_record["error_codes"]) == (
        b"\xff{",
        "undecodable",
    )

    totals = as_dict(
        ingest_metrics.latest(spark).filter("label_value = ''"),
        "metric_name",
        "reading",
    )
    assert (totals["dlq_events_total"], totals["user_velocity_10min_sum"]) == (1, 8)
    since_first_scrape_df = compute_hourly_outcome_shares(
        read_table(spark, ingest_metrics.location, "metric_samples")
    )
    assert as_dict(since_first_scrape_df, "label_value", "events") == {
        "success": 2,
        "unknown": 0,
    }


def test_ingest_retains_state_for_lagging_partition(
    spark, tmp_path, arrive, output, progress
):
    first_batch = [
        make_message(0, at(0)),
        make_message(1, at(60)),
        make_message(0, at(1), partition=1, user_id="other"),
    ]
    Ingest(output, progress).run(arrive("topic_messages", *first_batch))
    Ingest(output, progress).run(arrive("topic_messages", make_message(2, at(90))))
    stream = arrive("topic_messages", make_message(1, at(2), partition=1))
    Ingest(output, progress).run(stream)
    assert as_dict(read_lanes(spark, output), "event_id", "velocity")["e1-1"] == 2

    files_before = list_data_files(tmp_path)
    assert Ingest(output, progress).run(stream)["processed"] == 0
    assert list_data_files(tmp_path) == files_before


def test_routes_late_rows_separately_and_evicts_expired_state(
    spark, arrive, output, progress
):
    def run(*rows):
        stream = arrive("card_events", *rows)
        return transactions.route_by_event_time(
            stream, output, progress, FraudRule(5), timedelta(minutes=20)
        )

    run(
        make_transaction(1, at(0)),
        make_transaction(2, at(36)),
        make_transaction(3, at(60)),
    )
    simulate_crash_before_commit(progress)
    routed_df = run(
        make_transaction(4, at(39)),
        make_transaction(5, at(40)),
        make_transaction(6, at(59)),
        make_transaction(7, None),
    )
    assert as_dict(routed_df, "ingest_id", "lane", "velocity") == {
        **dict.fromkeys([1, 2, 3, 6], ("enriched", 1)),
        4: ("late", None),
        5: ("enriched", 2),
        7: ("dlq", None),
    }
    run(make_transaction(8, user_id="other"))
    assert collect_column(
        spark.read.parquet(f"{progress.checkpoint}/users/steps-2"), "ingest_id"
    ) == [2, 3, 5, 6]


def test_small_batch_writes_incremental_state_and_retains_other_users(
    spark, arrive, output, progress
):
    def run(users, minute):
        rows = [
            make_transaction(1000 * minute + user, at(minute), user_id=f"u{user}")
            for user in users
        ]
        return transactions.route_by_event_time(
            arrive("card_events", *rows), output, progress
        )

    for minute, users in enumerate([range(300), range(150), range(10)], start=60):
        run(users, minute)
    full_state_files = list_data_files(Path(progress.checkpoint, "users/steps-2"))
    assert as_dict(run([299], 0), "ingest_id", "lane")[299] == "late"
    assert spark.read.parquet(f"{progress.checkpoint}/users/steps-1").count() == 10
    assert (
        full_state_files
        and list_data_files(Path(progress.checkpoint, "users/steps-2"))
        == full_state_files
    )


def test_late_row_in_backfilled_file_is_counted_exactly_once(
    tmp_path, arrive, output, progress
):
    metrics.track_event_rate(
        arrive("card_events", make_transaction(0), make_transaction(86_400)),
        output,
        progress,
    )
    backfill = arrive("card_events", make_transaction(1))
    os.utime(
        tmp_path / "card_events" / "part-001.parquet", (0, time.time() - 8 * 86_400)
    )
    metrics.track_event_rate(backfill, output, progress)
    simulate_crash_before_commit(progress)
    assert (
        collect_column(
            metrics.track_event_rate(backfill, output, progress), "processed"
        )
        == [1] * 10 + [2] * 10
    )


def test_new_checkpoint_cannot_overwrite_existing_output(
    tmp_path, arrive, output, progress
):
    stream = arrive("topic_messages", make_message(0))
    Ingest(output, progress).run(stream)
    with pytest.raises(StorageError, match="which is new"):
        Ingest(output, StreamConfig(f"{tmp_path}/another")).run(stream)


def test_later_snapshot_corrects_gauge_and_retracts_alerts_across_hour_boundary(
    arrive, output, progress
):
    def run(*snapshots):
        rows = [
            ("group", partition, at(minute), 1, 1 + lag)
            for minute, partition, lag in snapshots
        ]
        samples_df = lag_gauges.publish_lag_gauges(
            arrive("offset_snapshots", *rows), output, progress
        )
        lag_df, alerts_df = [
            samples_df.filter(f"metric_name = '{name}'")
            for name in ("consumer_lag", "ALERTS")
        ]
        return collect_column(lag_df, "reading", "scraped_at"), collect_column(
            alerts_df, "scraped_at"
        )

    assert run((54, 0, 20_000), (58, 0, 20_000)) == (
        [20_000] * 2,
        [at(59 + n / 2) for n in range(8)],
    )
    simulate_crash_before_commit(progress)
    assert run((58, 0, 20_000), (58, 1, 30_000), (59.5, 0, 5)) == (
        [20_000, 30_000, 5],
        [at(59)],
    )


def test_ingest_gauges_trigger_lag_alert(spark, tmp_path, arrive, output, progress):
    ingest_metrics = IngestMetrics(f"{tmp_path}/metrics")
    Ingest(output, progress, metrics=ingest_metrics).run(
        arrive("topic_messages", make_message(0))
    )
    for minute in (0, 3):
        ingest_metrics.publish_poll(
            table(
                spark,
                "offset_snapshots",
                [("ingest", 0, at(minute), 1, 20_001 + minute)],
            )
        )
    assert collect_column(
        detect_alert_episodes(
            read_table(spark, ingest_metrics.location, "metric_samples")
        ),
        "fired_at",
    ) == [at(5)]
    assert collect_column(
        ingest_metrics.latest(spark).filter("metric_name LIKE 'consumer%'"), "reading"
    ) == [20_003, 20_004]


def test_dropped_redelivery_resets_deduplication_ttl(spark, arrive, output, progress):
    def run(*deliveries):
        rows = [
            make_transaction(minute, event_id=event_id, received_at=at(minute))
            for event_id, minute in deliveries
        ]
        return transactions.drop_redeliveries(
            arrive("card_events", *rows), output, progress
        )

    run(("a", 0), ("b", 1), ("", 2), ("a", 50))
    simulate_crash_before_commit(progress)
    assert collect_column(
        run(("", 51), ("b", 61), ("a", 100), ("a", 160)), "ingest_id"
    ) == [0, 1, 2, 51, 61, 160]
    assert collect_column(
        progress.carried_rows("event_id string").before(spark, 2), "event_id"
    ) == ["a"]


def test_counters_do_not_double_count_after_restart(arrive, output, progress):
    def run(*rows):
        totals_df = metrics.publish_counters(
            arrive("card_events", *rows), output, progress
        )
        return as_dict(totals_df, "label_value", "total")

    assert run(make_transaction(1)) == {"USA": 1, "mobile": 1, "success": 1}
    simulate_crash_before_commit(progress)
    totals = run(make_transaction(2, country="IN"), make_transaction(3, amount=-1.0))
    assert totals == {
        "USA": 1,
        "IN": 1,
        "mobile": 2,
        "success": 2,
        "schema_validation": 1,
    }


def test_pending_and_firing_alerts_survive_restarts(arrive, output, progress):
    def run(*lags):
        snapshots = [("group", 0, at(minute), 1, 1 + lag) for minute, lag in lags]
        notifications_df = metrics.notify_lag_changes(
            arrive("offset_snapshots", *snapshots), output, progress
        )
        return as_dict(notifications_df, "changed_at", "alert_state", "pending_since")

    assert run((0, 10_000), (1, 10_001), (5.5, 20_000)) == {}
    assert run((6, 20_000)) == {at(6): ("firing", at(1))}
    simulate_crash_before_commit(progress)
    notifications = run((6, 20_000), (7, 20_000), (8, 10_000), (9, 20_000), (10, 0))
    assert notifications == {at(6): ("firing", at(1)), at(8): ("resolved", at(1))}


def test_silver_deduplicates_events_regardless_of_lateness(
    spark, tmp_path, arrive, output, progress
):
    def run(*writes):
        return layers.append_to_silver(
            arrive("bronze_objects", *writes), output, f"{tmp_path}/rejects", progress
        )

    run(
        make_bronze_write(1, "a"),
        make_bronze_write(2, "nameless", event_id=""),
        {**make_bronze_write(3, "b"), "body": "{"},
    )
    simulate_crash_before_commit(progress)
    silver_df = run(
        {**make_bronze_write(4, "a"), "written_at": at(days=900)},
        make_bronze_write(5, "b"),
    )
    assert as_dict(silver_df, "event_id", "version_id") == {"a": 1, "b": 5}
    assert {path.partition("/batch")[0] for path in list_data_files(Path(output))} == {
        "year=2026/month=01/day=05"
    }
    rejected_df = spark.read.parquet(f"{tmp_path}/rejects")
    assert as_dict(rejected_df, "version_id", "reason") == {
        2: "no_event_id",
        3: "unreadable",
    }


def test_gold_upsert_rewrites_only_countries_in_batch(arrive, output, progress):
    def run(*rows):
        return layers.upsert_gold(arrive("silver_events", *rows), output, progress)

    run(
        silver_row("a", risk_score=0.0),
        silver_row("b", country=None),
        silver_row("c", country=""),
    )
    files_before = list_data_files(Path(output))
    run(silver_row("d", risk_score=0.75), silver_row("e", risk_score=0.75))
    simulate_crash_before_commit(progress)
    gold_df = run()
    assert as_dict(gold_df, "country", "transaction_count", "avg_risk_score") == {
        "USA": (3, 0.5),
        None: (1, 0.5),
        "": (1, 0.5),
    }
    assert len(files_before.items() & list_data_files(Path(output)).items()) == 2


def test_rollout_uses_new_model_version_without_rescoring_requests(
    spark, tmp_path, arrive, output, progress
):
    def run(*requests):
        return scoring.score_with_rollout(
            arrive("score_requests", *requests), f"{tmp_path}/models", output, progress
        )

    store = ModelStore(spark, f"{tmp_path}/models")
    store.save(LogisticModel("v1", at(0), (), (), -9.0))
    run(
        make_request(1, at(20)),
        make_request(2, at(days=9)),
        make_request(3, at(20), user_id=None),
    )

    store.save(LogisticModel("v2", at(10), ("amount",), (1.0,), 0.0))
    store.save(LogisticModel("v3", at(15), ("account_age",), (1.0,), 0.0))
    responses_df = run(
        make_request(1, at(20)), make_request(4, at(20)), make_request(5, at(-1))
    )
    assert as_dict(responses_df, "request_id", "model_version", "decision") == {
        1: ("v1", "ALLOW"),
        2: ("v1", "ALLOW"),
        4: ("v2", "BLOCK"),
        5: (None, None),
    }
    rejected_df = spark.read.parquet(output).filter("outcome = 'rejected'")
    assert as_dict(rejected_df, "request_id", "rejection_reason") == {
        3: "missing:user_id"
    }


def test_scoring_waits_for_retrained_versions_and_preserves_live_model(
    spark, tmp_path, arrive, output, progress
):
    def run(day, examples, **options):
        training_rows = [
            silver_row("e", at(days=day), amount=amount, is_high_value=label)
            for amount, label in examples
        ]
        request = make_request(day, at(days=day + 1), amount=400.0)
        streams = arrive("silver_events", *training_rows), arrive(
            "score_requests", request
        )
        responses_df = scoring.retrain_and_score(
            *streams, f"{tmp_path}/models", output, progress, **options
        )
        return as_dict(responses_df, "request_id", "model_version", "decision")

    store = ModelStore(spark, f"{tmp_path}/models")
    live_model = LogisticModel("v1", at(0), (), (), -9.0)
    store.save(live_model)
    assert run(0, [(10.0, False)]) == {}
    assert run(1, [(350.0, True)]) == {0: ("v1", "ALLOW")}
    simulate_crash_before_commit(progress)
    assert run(2, [(400.0, False)] * 20, loads_have_ended=True) == {
        0: ("v1", "ALLOW"),
        1: ("retrained-2026-01-07T000000", "BLOCK"),
        2: ("retrained-2026-01-08T000000", "ALLOW"),
    }
    assert store.load() == live_model

    fresh_config = StreamConfig(f"{tmp_path}/without_silver")
    rescored_df = scoring.score_with_rollout(
        arrive("score_requests"),
        f"{tmp_path}/models",
        f"{tmp_path}/again",
        fresh_config,
    )
    assert collect_column(rescored_df, "risk_score") == collect_column(
        spark.read.parquet(output), "risk_score"
    )


@pytest.fixture
def match_charges(arrive, output, progress):
    """Return a function that matches new requests and charges, using a model that blocks amounts above about 50."""

    def run(requests, charges):
        streams = arrive("score_requests", *requests), arrive("card_events", *charges)
        model = LogisticModel("v1", at(0), ("amount",), (1.0,), -50.0)
        findings_df = enforcement.find_blocked_but_charged(
            *streams, model, output, progress
        )
        return as_dict(
            findings_df, "request_id", "matches", "first_charged_at", "is_final"
        )

    return run


def test_lagging_charge_stream_does_not_grow_state_or_rewrite_output(
    spark, match_charges, output, progress
):
    allowed_requests = [
        make_request(request_id, at(200 + request_id), amount=1.0)
        for request_id in range(2, 30)
    ]
    match_charges(
        [make_request(1, at(200)), *allowed_requests], [make_transaction(1, at(0))]
    )
    assert collect_column(
        progress.carried_rows("request_id bigint").before(spark, 1).dropna(),
        "request_id",
    ) == [1, 29]

    assert match_charges([], [make_transaction(2, at(139), received_at=at(139))]) == {
        1: (0, None, False)
    }
    assert match_charges([], [make_transaction(3, at(205), received_at=at(140))]) == {
        1: (1, at(205), False)
    }
    assert collect_column(spark.read.parquet(output), "batch") == [0, 2]


def test_blocked_request_is_finalized_only_after_both_streams_pass_its_window(
    spark, match_charges, progress
):
    findings = match_charges(
        [make_request(1, at(0))], [make_transaction(1, at(10), received_at=at(-60))]
    )
    assert findings == {1: (1, at(10), False)}
    charges = [
        make_transaction(2, at(3), received_at=at(60)),
        make_transaction(3, at(1), received_at=at(61)),
    ]
    charges.append(make_transaction(4, at(500), received_at=at(500)))
    findings = match_charges([make_request(2, at(500), amount=1.0)], charges)
    assert findings == {1: (2, at(3), True)}
    assert progress.carried_rows("user_id string").before(spark, 2).count() == 2
