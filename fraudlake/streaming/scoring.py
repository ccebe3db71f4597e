"""Score streaming requests with model rollout and periodic retraining."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.functions.features import (
    PROFILES,
    TRAINING_FEATURES,
    build_serving_features,
)
from fraudlake.functions.scoring import build_scoring_response
from fraudlake.functions.times import (
    format_iso_timestamp,
    ceil_period_index,
    period_start,
)
from fraudlake.functions.values import is_true
from fraudlake.ml.grouped_logistic import fit_per_prefix
from fraudlake.ml.models import ModelStore, sigmoid, with_metadata
from fraudlake.ml.training import POINT_SCHEMA, SILVER_LABEL, build_silver_points
from fraudlake.operators.joins import asof_join
from fraudlake.plans.serving import SCORED, deduplicate_requests, with_outcome
from fraudlake.sources.tables import SCHEMAS, read_partitions, read_or_empty
from fraudlake.storage import materialize
from fraudlake.streaming.runtime import (
    BATCH,
    StreamConfig,
    exclude_written_keys,
    write_batch,
)

LOAD_COLUMNS = ("amount", "device_type", "country", SILVER_LABEL, "loaded_at")

# Sentinel period index under which training points from all closed periods are aggregated.
_CLOSED_PERIODS = -1
_RESPONSE_SCHEMA = "request_id bigint, model_version string, risk_score double, risk_label string, decision string"


def score_with_rollout(
    requests: DataFrame, models_path: str, output_path: str, progress: StreamConfig
) -> DataFrame:
    """Score each request once, using the latest usable model version as of its request time.

    Versions are reloaded in every micro-batch, so saving a version deploys it. The number of versions is unlimited.
    Returns the responses written so far; invalid requests go to the ``outcome=rejected`` partition of the same output.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _score_and_write_batch(
            batch_df,
            ModelStore(batch_df.sparkSession, models_path),
            output_path,
            batch_id,
        )

    progress.run(requests, process_batch, appends_to=[output_path])
    return _read_responses(requests.sparkSession, output_path)


def retrain_and_score(
    silver_df: DataFrame,
    requests: DataFrame,
    models_path: str,
    output_path: str,
    progress: StreamConfig,
    retrain_interval: timedelta = timedelta(days=1),
    loads_have_ended: bool = False,
) -> DataFrame:
    """Score requests while retraining on all silver data at the end of each period that had a load.

    Version ``retrained-<time>`` is timestamped at the period end and trained on all loads up to then. Training runs
    once a later load closes the period. Requests are buffered until no further version can apply to their request
    time, so responses are independent of micro-batch boundaries. With ``loads_have_ended``, the final period is
    also closed once the input is exhausted, and all pending requests are flushed.

    Late loads are assigned to the open period. No version is trained while silver has only one label class, and
    existing versions are never overwritten. State consists of the distinct training points and pending requests.
    """
    training_state = progress.carried_rows(f"period bigint, {POINT_SCHEMA}")
    pending_state = progress.carried_rows(SCHEMAS["score_requests"], "waiting")
    is_load = F.col("loaded_at").isNotNull()
    period = F.col("period")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = ModelStore(batch_df.sparkSession, models_path)
        history_df = training_state.before(batch_df.sparkSession, batch_id)
        assigned_period = F.greatest(
            ceil_period_index("loaded_at", retrain_interval),
            _get_open_period(history_df),
        )
        new_points_df = build_silver_points(
            batch_df.filter(is_load).withColumn("period", assigned_period),
            keys=["period"],
        )
        points_df = materialize(history_df.unionByName(new_points_df))
        open_period = _get_open_period(points_df)
        _retrain(points_df.filter(period < open_period), store, retrain_interval)
        merged_df = points_df.withColumn(
            "period", F.when(period < open_period, _CLOSED_PERIODS).otherwise(period)
        )
        aggregated_df = merged_df.groupBy("period", *TRAINING_FEATURES, "label").agg(
            F.sum("weight").alias("weight")
        )
        training_state.keep(aggregated_df, batch_id)

        pending_df = pending_state.with_batch(
            batch_df.filter(~is_load), batch_id
        ).select(*requests.columns)
        is_ready = is_true(
            F.col("requested_at") < period_start(open_period, retrain_interval)
        )
        _score_and_write_batch(
            pending_df.filter(is_ready), store, output_path, batch_id
        )
        pending_state.keep(pending_df.filter(~is_ready), batch_id)

    combined_df = requests.unionByName(
        silver_df.select(*LOAD_COLUMNS), allowMissingColumns=True
    )
    progress.run(combined_df, process_batch, appends_to=[output_path])
    spark = requests.sparkSession
    if loads_have_ended:
        store = ModelStore(spark, models_path)
        num_batches = progress.finished_batches(spark)
        _retrain(training_state.before(spark, num_batches), store, retrain_interval)
        # Stream batch IDs are never negative, so these responses are preserved if the stream is later resumed.
        _score_and_write_batch(
            pending_state.before(spark, num_batches), store, output_path, -num_batches
        )
    return _read_responses(spark, output_path)


def _get_open_period(points_df: DataFrame) -> Column:
    return F.lit(points_df.agg(F.max("period")).first()[0]).cast("bigint")


def _retrain(
    points_df: DataFrame, store: ModelStore, retrain_interval: timedelta
) -> None:
    """Train and save model versions for periods missing from the store. Periods are indexed by their end time."""
    period_end = period_start("period", retrain_interval)
    version_name = F.concat(
        F.lit("retrained-"), F.translate(format_iso_timestamp(period_end), ":", "")
    ).alias("model_version")
    periods_df = (
        points_df.filter(F.col("period") != _CLOSED_PERIODS)
        .select("period")
        .distinct()
        .select("period", version_name)
    )
    missing_df = materialize(
        periods_df.join(store.table(), "model_version", "left_anti")
    )
    if not missing_df.isEmpty():
        models_df = fit_per_prefix(
            points_df, "period", TRAINING_FEATURES, wanted=missing_df
        )
        versions_df = with_metadata(
            models_df.select(version_name, "period", "weights", "intercept"),
            TRAINING_FEATURES,
            "training",
        )
        store.save_rows(versions_df.withColumn("trained_at", period_end).drop("period"))


def _score_and_write_batch(
    requests: DataFrame, store: ModelStore, output_path: str, batch_id: int
) -> None:
    if requests.isEmpty():
        return

    # Duplicate requests share the original's timestamp, so only this batch's date partitions need to be scanned.
    dated_df = requests.withColumn("request_date", F.col("requested_at").cast("date"))
    existing_df = read_partitions(
        output_path,
        f"request_id bigint, {BATCH} bigint",
        dated_df.select("request_date"),
    )
    new_df = exclude_written_keys(
        deduplicate_requests(dated_df), existing_df, "request_id", batch_id
    )

    versions_df = store.usable().select(
        "trained_at", "model_version", "profile", "weights", "intercept"
    )
    joined_df = asof_join(new_df, ["requested_at", "request_id"], versions_df, "_live")
    response_cols = {
        "model_version": F.col("_live.model_version"),
        **build_scoring_response(sigmoid(_margin(F.col("_live")))),
    }
    write_batch(
        with_outcome(joined_df, response_cols).drop("_live"),
        output_path,
        batch_id,
        ["request_date", "outcome"],
    )


def _margin(version: Column) -> Column:
    """Compute a request's log-odds for a ``ModelStore.usable`` version, using its training feature profile."""
    margins = []
    for name, profile in PROFILES.items():
        terms = (
            version["weights"][i] * value
            for i, value in enumerate(build_serving_features(profile).values())
        )
        margins.append(
            F.when(version["profile"] == name, sum(terms, version["intercept"]))
        )
    return F.coalesce(*margins)


def _read_responses(spark: SparkSession, output_path: str) -> DataFrame:
    responses_df = read_or_empty(
        spark, output_path, f"{_RESPONSE_SCHEMA}, outcome string"
    )
    return responses_df.filter(F.col("outcome") == SCORED).drop("outcome")
