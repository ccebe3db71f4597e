"""End-to-end tests for CLI commands, chained as a scheduler would run them."""

import json
from pathlib import Path

import pytest

from fraudlake.cli import main
from fraudlake.commands.reports import QUERIES
from fraudlake.plans import gold
from fraudlake.queries import (
    monitoring_sql,
    silver_sql,
    streams_sql,
    training_sql,
    transactions_sql,
)
from fraudlake.queries.shared_sql import VALID_TRANSACTIONS
from fraudlake.sources.replay import stream_table
from fraudlake.sources.versions import read_current
from fraudlake.streaming.ingest import read_lanes
from tests.support import (
    as_dict,
    assert_matches_sql,
    at,
    make_bronze_write,
    collect_column,
    list_data_files,
    make_event,
    write_landing_file,
    make_message,
    make_request,
    run_sql,
    make_transaction,
)


@pytest.fixture
def run(spark, tmp_path, hostile_dir):
    """Return a CLI runner that expands ``~`` to the test's temp directory and ``$`` to the input table directory."""
    dir_aliases = {"~": str(tmp_path), "$": hostile_dir}
    return lambda line: main(
        [dir_aliases.get(arg[0], arg[0]) + arg[1:] for arg in line.split()]
    )


def test_pipeline_runs_from_json_lines_to_scored_requests(spark, tmp_path, run, caplog):
    events = [
        make_event(event_id=name, amount=amount)
        for name, amount in (("a", 1), ("a", 10), ("b", 900), ("zero", 0))
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "events.jsonl").write_text("\n".join(map(json.dumps, events)))
    assert (
        run(
            "ingest --messages ~/inbox --message-format lines --bronze ~/bronze --checkpoint ~/progress"
        )
        == 0
    )
    assert "processed: 4, failed: 0" in caplog.text

    assert run("hourly-run --root ~") == 1
    assert run("gate --silver ~/silver") == 1
    assert (
        "gate failed: silver fails the quality gate: Invalid amount values"
        in caplog.text
    )
    assert run("hourly-run --root ~ --quarantine") == 0
    assert as_dict(
        gold.read_gold(spark, f"{tmp_path}/gold"), "country", "total_amount"
    ) == {"USA": 910.0}

    write_landing_file(
        tmp_path / "requests",
        "score_requests",
        [make_request(1, amount=5.0), make_request(2, amount=5000.0)],
    )
    assert (
        run(
            "score --requests ~/requests --models ~/models --output ~/responses --version v2"
        )
        == 1
    )
    assert (
        run("score --requests ~/requests --models ~/models --output ~/responses") == 0
    )
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/responses"), "decision", "request_id"
    ) == ["ALLOW", "BLOCK"]


def test_ingest_broker_reads_subscribed_topic(spark, tmp_path, run, monkeypatch):
    # The broker address is a placeholder; each topic is stubbed with a local directory.
    def fake_subscribe(_spark, subscription):
        return stream_table(spark, f"{tmp_path}/{subscription.topic}", "topic_messages")

    monkeypatch.setattr("fraudlake.commands.streams.subscribe", fake_subscribe)
    write_landing_file(
        tmp_path / "payments",
        "topic_messages",
        [make_message(0, country="India"), make_message(1, country="Germany")],
    )
    topic_args = "--bootstrap-servers broker.example:9092 --topic payments"
    assert (
        run(
            f"ingest-broker {topic_args} --bronze ~/bronze --checkpoint ~/progress --max-country-length 5"
        )
        == 0
    )
    assert collect_column(
        read_lanes(spark, f"{tmp_path}/bronze"), "lane", "msg_offset"
    ) == ["enriched", "dlq"]


def test_dlq_replay_delivers_repaired_messages_to_gold_exactly_once(
    spark, tmp_path, run
):
    messages = [
        make_message(0),
        make_message(1, at(1), country=" India", amount="7.5"),
        make_message(2, at(2), user_id=..., note="x"),
    ]
    write_landing_file(tmp_path / "topic", "topic_messages", messages)
    assert run("topic-to-gold --messages ~/topic --root ~") == 0
    for _ in range(2):
        assert (
            run(
                "dlq-replay --bronze ~/bronze --messages ~/topic/replayed --rejects ~/dead"
            )
            == 0
        )
    assert run("topic-to-gold --messages ~/topic --root ~") == 0

    assert collect_column(
        read_lanes(spark, f"{tmp_path}/bronze").filter("lane = 'enriched'"),
        "msg_offset",
    ) == [0, 1]
    assert as_dict(
        gold.read_gold(spark, f"{tmp_path}/gold"), "country", "total_amount"
    ) == {"USA": 100.0, "IN": 7.5}
    rejected_df = spark.read.parquet(f"{tmp_path}/dead")
    assert as_dict(rejected_df, "msg_offset", "payload", "error_codes") == {
        2: (messages[2][3], "missing:user_id")
    }


def test_incremental_silver_feeds_all_gold_tables(spark, tmp_path, run):
    write_landing_file(
        tmp_path / "bronze",
        "bronze_objects",
        [make_bronze_write(1, "a"), make_bronze_write(2, "b", amount=900)],
    )
    for line in (
        "silver-load --bronze ~/bronze --layout log --silver ~/silver --checkpoint ~/loaded --rejects ~/rejects",
        "gate --silver ~/silver",
        "gold-rebuild --silver ~/silver --gold ~/rebuilt",
        "gold-snapshot --silver ~/silver --gold ~/snapshots --run-date 2999-01-02",
        "gold-merge --silver ~/silver --gold ~/daily",
        "stream-gold --silver ~/silver --gold ~/live --checkpoint ~/progress",
        "train --silver ~/silver --models ~/models --version v7",
    ):
        assert run(line) == 0
    for name in ("rebuilt", "snapshots/year=2999/month=01/day=02", "daily", "live"):
        assert collect_column(
            read_current(spark, f"{tmp_path}/{name}"), "total_amount"
        ) == [1000.0]
    assert list_data_files(tmp_path / "models" / "model_version=v7")


def test_gold_rebuild_reads_current_version_of_upserted_silver(spark, tmp_path, run):
    for version, amount in enumerate((1, 2)):
        write_landing_file(
            tmp_path / "bronze",
            "bronze_objects",
            [make_bronze_write(version, "a", amount=amount)],
        )
        assert (
            run(
                "silver-upsert --bronze ~/bronze --layout log --silver ~/silver --rejects ~/rejects"
            )
            == 0
        )
    assert run("gold-rebuild --silver ~/silver --gold ~/gold") == 0
    assert collect_column(
        gold.read_gold(spark, f"{tmp_path}/gold"), "total_amount"
    ) == [2.0]


def test_cli_options_configure_fraud_and_validation_rules(spark, tmp_path, run):
    rows = [
        make_transaction(1, at(0)),
        make_transaction(2, at(30)),
        make_transaction(3, device_type="watch", country="India"),
    ]
    write_landing_file(tmp_path / "events", "card_events", rows)
    for options in ("", "--window-minutes 60 --velocity-threshold 1"):
        assert (
            run(f"backfill --transactions ~/events --output ~/backfill {options}") == 0
        )
    assert (
        run(
            "validate --transactions ~/events --output ~/checked --devices watch web --max-country-length 9"
        )
        == 0
    )

    output_dirs = (
        "backfill/scored",
        "backfill/alerts",
        "backfill/dead_letters",
        "checked/verdict=accepted",
    )
    ingest_ids = [
        collect_column(spark.read.parquet(f"{tmp_path}/{name}"), "ingest_id")
        for name in output_dirs
    ]
    assert ingest_ids == [[1, 2], [2], [3], [3]]


def test_random_forest_trained_from_csv_scores_requests(spark, tmp_path, run):
    lines = ["id,amount,fraud", *[f"{n},{n * 10},{n // 50}" for n in range(100)]]
    (tmp_path / "cases.csv").write_text("\n".join(lines))
    write_landing_file(
        tmp_path / "requests",
        "score_requests",
        [make_request(1, amount=5.0), make_request(2, amount=5000.0)],
    )
    assert (
        run("train-forest --labelled ~/cases.csv --target label --model ~/forest") == 1
    )
    assert (
        run(
            "train-forest --labelled ~/cases.csv --target fraud --model ~/forest --key id --trees 3"
        )
        == 0
    )
    assert (
        run("score-forest --requests ~/requests --model ~/forest --output ~/responses")
        == 0
    )
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/responses"), "decision", "request_id"
    ) == ["ALLOW", "BLOCK"]


def test_hourly_run_writes_silver_and_gold_in_requested_format(spark, tmp_path, run):
    write_landing_file(
        tmp_path / "bronze",
        "bronze_objects",
        [make_bronze_write(1, "a"), make_bronze_write(2, "b", amount=900)],
    )
    assert run("hourly-run --root ~ --layout log --table-format orc") == 0
    assert collect_column(
        gold.read_gold(spark, f"{tmp_path}/gold", "orc"), "total_amount"
    ) == [1000.0]
    assert all(name.endswith(".orc") for name in list_data_files(tmp_path / "silver"))


@pytest.mark.parametrize(
    "command, layout", [("bronze-upgrade", "upgraded"), ("bronze-compact", "log")]
)
def test_rewritten_bronze_feeds_silver(spark, tmp_path, run, command, layout):
    write_landing_file(
        tmp_path / "topic",
        "topic_messages",
        [
            make_message(0),
            make_message(1, at(days=1), amount=7),
            make_message(2, at(days=1)),
        ],
    )
    assert (
        run("ingest --messages ~/topic --bronze ~/bronze --checkpoint ~/progress") == 0
    )
    assert run(f"{command} --bronze ~/bronze --layout lines --output ~/new") == 0
    bronze_args = f"--bronze ~/new --layout {layout} --rejects ~/rejects"
    assert run(f"silver-rebuild {bronze_args} --silver ~/all --quarantine") == 0
    assert (
        run(
            f"silver-load {bronze_args} --silver ~/recent --checkpoint ~/loaded --since 2026-01-06"
        )
        == 0
    )
    assert (
        run(
            "silver-rebuild --bronze ~/new --layout objects --silver ~/all --rejects ~/rejects"
        )
        == 1
    )
    amounts = [
        collect_column(read_current(spark, f"{tmp_path}/{name}"), "amount")
        for name in ("all", "recent")
    ]
    assert amounts == [[7, 100, 100], [7, 100]]


def test_incremental_run_skips_days_before_since_date(spark, tmp_path, run):
    recent_writes = [
        {**make_bronze_write(n, f"{n}", amount=n), "written_at": at(days=1)}
        for n in (7, 900)
    ]
    write_landing_file(
        tmp_path / "bronze",
        "bronze_objects",
        [make_bronze_write(1, "old"), *recent_writes],
    )
    assert run("incremental-run --root ~ --layout log --since 2026-01-06") == 0
    assert collect_column(
        gold.read_daily_metrics(spark, f"{tmp_path}/daily_gold"), "total_amount"
    ) == [907.0]


def test_silver_as_of_returns_point_in_time_snapshot(spark, tmp_path, run):
    later_write = {**make_bronze_write(2, "a", amount=2), "written_at": at(hours=5)}
    write_landing_file(
        tmp_path / "bronze",
        "bronze_objects",
        [make_bronze_write(1, "a", amount=1), later_write],
    )
    assert run("silver-history --bronze ~/bronze --history ~/history") == 0
    for as_of_time, amounts in {"12:59": [], "16:59": [1], "17:00": [2]}.items():
        assert (
            run(
                f"silver-as-of --history ~/history --at 2026-01-05T{as_of_time} --output ~/past"
            )
            == 0
        )
        assert (
            collect_column(spark.read.parquet(f"{tmp_path}/past"), "amount") == amounts
        )


def test_training_split_supports_profiling_and_hyperparameter_search(
    spark, tmp_path, run
):
    assert (
        run(
            "split --labelled $/labelled_events.parquet --target is_fraud --key case_id --output ~/split"
        )
        == 0
    )
    input_args = (
        "--labelled ~/split/subset=train --input-format parquet --target is_fraud"
    )
    assert run(f"profile-input {input_args} --output ~/profile") == 0
    assert (
        run(
            f"search-forest {input_args} --key case_id --model ~/forest --output ~/tried --max-training-rows 150"
        )
        == 0
    )
    amount_profile = (
        spark.read.parquet(f"{tmp_path}/profile")
        .filter("column_name = 'amount'")
        .first()
    )
    assert (
        amount_profile.row_count
        == spark.read.parquet(f"{tmp_path}/split").count() * 4 // 5
    )
    [best_trial] = spark.read.parquet(f"{tmp_path}/tried").filter("is_best").collect()
    assert (
        best_trial.train_rows + best_trial.test_rows
        == amount_profile.row_count - amount_profile.missing_count
    )
    assert best_trial.roc_area > 0.8


STREAM_ARGS = "--output ~/out --checkpoint ~/progress"
USABLE_CASES_SQL = (
    "(SELECT * FROM labelled_events WHERE isfinite(amount) AND is_fraud IS NOT NULL)"
)
EXPECTED_SQL_BY_COMMAND = {
    "silver-dedup --silver $/silver_events.parquet --output ~/out": silver_sql.DEDUPLICATED_SILVER,
    "silver-by-date --silver $/silver_events.parquet --output ~/out": (
        f"SELECT event_id, event_ts FROM ({silver_sql.EVENT_DATE_PARTITIONS})"
    ),
    "republish-events --transactions $/card_events.parquet --output ~/out": (
        f"SELECT user_id AS msg_key FROM {VALID_TRANSACTIONS}"
    ),
    "encode --labelled $/labelled_events.parquet --target is_fraud --key case_id --output ~/out --exclude user_id": (
        f"SELECT case_id, country_indicator, country_position FROM ({training_sql.ONE_HOT_POSITIONS})"
    ),
    "train-weekly --silver $/silver_events.parquet --models ~/models --output ~/out": """
        SELECT date_trunc('week', loaded_at)::DATE AS week_start, count(*) AS test_rows FROM silver_events
        WHERE isfinite(amount) AND is_high_value IS NOT NULL GROUP BY 1 ORDER BY 1 OFFSET 1""",
    "train-serving --labelled $/labelled_events.parquet --models ~/models --version v2 --output ~/out": (
        f"SELECT case_id, is_fraud FROM {USABLE_CASES_SQL} QUALIFY occurred_at > max(occurred_at) OVER () - INTERVAL 7 DAY"
    ),
    "train-countries --labelled $/labelled_events.parquet --output ~/out": f"""
        SELECT country, count(*) AS rows, count(*) FILTER (is_fraud) AS positives FROM {USABLE_CASES_SQL}
        WHERE country IS NOT NULL GROUP BY country HAVING count(DISTINCT is_fraud) = 2""",
    "record-rate --samples $/metric_samples.parquet --output ~/out": monitoring_sql.PROCESSED_RATE,
    "lag-alerts --samples $/metric_samples.parquet --output ~/out": monitoring_sql.ALERT_GROUPS,
    "report --query silver_quality_gate --data-dir $ --output ~/out": silver_sql.GATE_REPORT,
    "stream-silver --bronze $/bronze_objects.parquet --silver ~/out --rejects ~/bad --checkpoint ~/progress": (
        streams_sql.FIRST_WRITES
    ),
    f"stream-velocity --transactions $/card_events.parquet {STREAM_ARGS}": streams_sql.EVENT_TIME_LANES,
    f"stream-dedup --transactions $/card_events.parquet {STREAM_ARGS}": streams_sql.DEDUPLICATED_TRANSACTIONS,
    f"stream-counters --transactions $/card_events.parquet {STREAM_ARGS}": transactions_sql.COUNTERS,
    f"stream-rate --transactions $/card_events.parquet {STREAM_ARGS}": streams_sql.EVENT_RATE,
    f"stream-heavy-users --transactions $/card_events.parquet {STREAM_ARGS}": """
        SELECT received_at::DATE AS received_date, user_id, count(*) AS estimated_events FROM card_events
        WHERE user_id <> '' GROUP BY 1, 2
        QUALIFY count(*) >= (0.01 - 1 / 800) * sum(count(*)) OVER (PARTITION BY received_date)""",
    f"stream-lag-notices --offsets $/offset_snapshots.parquet {STREAM_ARGS}": streams_sql.LAG_NOTICES,
    "stream-lag-gauges --offsets $/offset_snapshots.parquet --samples ~/out --checkpoint ~/progress": (
        monitoring_sql.GAUGES_AND_ALERTS
    ),
    f"stream-score --requests $/score_requests.parquet --models $/model_versions.parquet {STREAM_ARGS}": (
        streams_sql.ROLLOUT_RESPONSES
    ),
    f"""stream-blocked-charges --requests $/score_requests.parquet --transactions $/card_events.parquet
        --models $/model_versions.parquet {STREAM_ARGS}""": streams_sql.BLOCKED_BUT_CHARGED,
}
RESULT_FOLDERS = {
    "encode": "features",
    "lag-alerts": "groups",
    "stream-score": "*/outcome=scored/*",
}


@pytest.mark.parametrize(
    "line", EXPECTED_SQL_BY_COMMAND, ids=lambda line: line.split()[0]
)
def test_command_output_matches_reference_sql(spark, tmp_path, hostile_dir, run, line):
    assert run(line) == 0
    output_df = spark.read.parquet(
        f"{tmp_path}/out/{RESULT_FOLDERS.get(line.split()[0], '')}"
    )
    sql = EXPECTED_SQL_BY_COMMAND[line]
    assert_matches_sql(
        output_df.select(run_sql(sql, hostile_dir).column_names), sql, hostile_dir
    )


@pytest.mark.parametrize(
    "source, output",
    [("~/a", "~/a/"), ("~/a/b", "~/a"), ("s3a://lake/a/b", "s3a://lake/a")],
)
def test_rejects_output_path_that_would_overwrite_input(run, capsys, source, output):
    with pytest.raises(SystemExit):
        run(f"validate --transactions {source} --output {output}")
    assert "must lie outside" in capsys.readouterr().err


def test_reports_are_listed_with_descriptions(run, capsys):
    assert run("report") == 0
    assert "top_alerted_users                 The ten users" in capsys.readouterr().out
    assert run("report --query no_such_query") == 1


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
