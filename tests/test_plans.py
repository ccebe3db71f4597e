"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from fraudlake.functions.scoring import FraudRule
from fraudlake.functions.times import time_literal
from fraudlake.operators.crowding import SKEWED_GROUP_ROWS_KEY
from fraudlake.operators.joins import lookup_join
from fraudlake.operators.ordered import OrderedGroups, sum_before
from fraudlake.operators.velocity import with_velocity, with_velocity_on_arrival
from fraudlake.queries import bronze, ingest, monitoring, silver, transactions
from fraudlake.session import session_settings
from fraudlake.sources.bronze import get_enriched_objects, read_bronze
from fraudlake.sources.key_index import KeyIndex
from tests.support import START, collect_column


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (ingest.message_error_codes, 0),
        (transactions.risk_lookup_enrichment, 0),
        (bronze.enriched_contract_check, 1),
        (bronze.alert_lane_reconciliation, 1),
        (silver.silver_quality_gate, 1),
        (transactions.velocity_histogram, 2),
        (transactions.velocity_rule_backtest, 2),
        (monitoring.consumer_stall_episodes, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_shuffle_count(spark, sample_dir, plan, query, shuffles):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange", plan(query(spark, sample_dir)), re.MULTILINE
            )
        )
        == shuffles
    )


@pytest.mark.parametrize(
    "query", [ingest.dlq_daily_reasons, bronze.alert_lane_reconciliation]
)
def test_json_is_parsed_once(spark, sample_dir, plan, query):
    assert plan(query(spark, sample_dir)).count("parseJson") == 1


def test_predicate_pushdown_and_column_pruning(spark, sample_dir, plan):
    assert "StringStartsWith(object_key,bronze/enriched/)" in plan(
        bronze.enriched_contract_check(spark, sample_dir)
    )
    assert "EqualTo(metric_name,consumer_lag)" in plan(
        monitoring.lag_alert_episodes(spark, sample_dir)
    )
    assert "struct<event_id:string,amount:double,country:string>" in plan(
        silver.silver_quality_gate(spark, sample_dir)
    )


def test_bronze_lines_read_prunes_partitions_and_parses_json_once(
    spark, tmp_path, plan
):
    for lane in ("enriched", "dlq"):
        partition_dir = tmp_path / f"lane={lane}/year=2026/month=01/day=05"
        partition_dir.mkdir(parents=True)
        (partition_dir / "part-0.json").write_text("{}")
    plan_text = plan(
        get_enriched_objects(
            read_bronze(spark, str(tmp_path), "lines", since=START.date())
        )
    )
    assert "PartitionFilters: [" in plan_text
    assert (plan_text.count(") Scan text"), plan_text.count("from_json")) == (1, 1)


@pytest.mark.usefixtures("crowded")
def test_chained_scans_of_skewed_key_add_no_shuffles(spark, plan):
    groups = OrderedGroups.of(
        spark.range(900).selectExpr("id", "id % 3 * id AS key"), ["key"], ["id"]
    )
    shuffles = []
    for input_col, output_col in zip(["id", *"ab"], "abc"):
        groups = groups.scan(**{output_col: sum_before(input_col)})
        shuffles.append(
            len(re.findall(r"^\(\d+\) Exchange", plan(groups.rows), re.MULTILINE))
        )
    assert shuffles == [4, 4, 4]


def test_key_index_shuffles_only_lookup_keys(spark, tmp_path, plan):
    spark.range(3000).withColumn("step", F.expr("id % 3")).write.partitionBy(
        "step"
    ).parquet(f"{tmp_path}/rows")
    index = KeyIndex(
        f"{tmp_path}/index", "id bigint", "id", {f"{tmp_path}/rows": "step="}
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        bulk_plan, point_plan = [
            plan(index.look_up(spark.range(num_keys), before_step=2))
            for num_keys in (500, 1)
        ]
    assert (
        "Bucketed: true" in bulk_plan
        and len(re.findall(r"^\(\d+\) Exchange", bulk_plan, re.MULTILINE)) == 1
    )
    assert "EqualTo(id,0)" in point_plan and "Exchange" not in point_plan


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, plan):
    assert "row_number(), 10, Partial" in plan(
        transactions.top_alerted_users(spark, sample_dir)
    )


def test_lookup_join_uses_skew_join_when_lookup_cannot_be_broadcast(spark, plan):
    skewed_df = spark.range(90_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 500)")
    )
    lookup_df = skewed_df.groupBy("key").count()
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    }
    with session_settings(spark, skew_settings):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"])
        assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in plan(joined_df)


@pytest.mark.parametrize("count_velocity", [with_velocity, with_velocity_on_arrival])
def test_velocity_distributes_skewed_key_across_tasks(spark, count_velocity):
    user_id = F.expr("if(id % 3 = 0, -1, id)")
    events_df = spark.range(60_000).withColumns(
        {"user_id": user_id, "ts": time_literal(START)}
    )
    settings = {
        SKEWED_GROUP_ROWS_KEY: "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        df = count_velocity(events_df, "ts", ["id"], FraudRule().window).withColumn(
            "task", F.spark_partition_id()
        )
        per_task_df = df.groupBy("task").agg(
            F.count_if(F.expr("user_id = -1 AND velocity = id / 3 + 1")).alias("n")
        )
        correct_rows_per_task = collect_column(per_task_df, "n")
    assert sum(correct_rows_per_task) == 20_000
    assert max(correct_rows_per_task) < 10_000
