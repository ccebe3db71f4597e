"""End-to-end pipeline runs. Scheduling is external, and every run is safe to repeat."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.errors import RunFailedError, TrainingDataError
from fraudlake.functions.features import TRAINING_FEATURES
from fraudlake.functions.scoring import FraudRule, is_high_value
from fraudlake.ml.logistic import fit_points
from fraudlake.ml.models import DEFAULT_VERSION, ModelStore
from fraudlake.ml.training import POINT_SCHEMA, extend_points, train_fraud_model
from fraudlake.operators.dedup import last_per_key
from fraudlake.plans import gold, quality, silver, silver_loads
from fraudlake.sources.bronze import ENRICHED
from fraudlake.sources.tables import read_or_empty, overwrite_table
from fraudlake.sources.versions import read_current
from fraudlake.streaming.ingest import TOPIC_ORDER, Ingest, read_lanes
from fraudlake.streaming.runtime import StreamConfig

log = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"
BLOCKED = "blocked"

# A step's status and its row count.
_Outcome = tuple[str, int | None]


@dataclass(frozen=True)
class _LayerLocations:
    @classmethod
    def under(cls, root: str) -> Self:
        """Create an instance with each layer located at ``<root>/<layer name>``."""
        return cls(**{layer.name: f"{root}/{layer.name}" for layer in fields(cls)})


@dataclass(frozen=True)
class Lake(_LayerLocations):
    """Storage locations for a lake whose silver and gold layers are fully rebuilt."""

    bronze: str
    ingest_checkpoint: str
    silver: str
    unreadable: str
    quarantine: str
    gold: str
    models: str


@dataclass(frozen=True)
class IncrementalLake(_LayerLocations):
    """Storage locations for an incrementally loaded lake. It may share its root with a :class:`Lake`."""

    bronze: str
    load_checkpoint: str
    silver_loads: str
    unreadable_loads: str
    quarantined_loads: str
    daily_gold: str
    training_points: str
    models: str


@dataclass(frozen=True)
class StepResult:
    """The result of one pipeline step. ``row_count`` is None for a step that did not run."""

    step_no: int
    step_name: str
    status: str
    row_count: int | None


def run_hourly(
    writes_df: DataFrame,
    lake: Lake,
    quarantine: bool = False,
    version: str = DEFAULT_VERSION,
    fmt: str = "parquet",
) -> list[StepResult]:
    """Rebuild silver from bronze, run the quality gate, rebuild gold and train the fraud model.

    Each step reads the persisted upstream output. Silver and gold are replaced atomically, in the format
    ``fmt``. A failed step blocks all downstream steps; a skipped step does not.

    With ``quarantine``, rows that would fail the quality gate are removed from silver first. The steps
    report these row counts, in order: silver rows, invalid silver rows, gold rows and usable training rows.
    """
    spark = writes_df.sparkSession

    def build_silver() -> _Outcome:
        quarantine_location = lake.quarantine if quarantine else None
        return (
            SUCCESS,
            silver.rebuild_silver(
                writes_df, lake.silver, lake.unreadable, quarantine_location, fmt
            ).count(),
        )

    def validate_silver() -> _Outcome:
        return _run_quality_step(read_current(spark, lake.silver, fmt))

    def build_gold() -> _Outcome:
        gold_df = gold.rebuild_gold(spark, lake.silver, lake.gold, fmt)
        return (SKIPPED, None) if gold_df is None else (SUCCESS, gold_df.count())

    def train_model() -> _Outcome:
        silver_df = read_current(spark, lake.silver, fmt)
        return (
            SUCCESS,
            train_fraud_model(silver_df, ModelStore(spark, lake.models), version).rows,
        )

    return _run_steps(
        {
            "silver": build_silver,
            "gate": validate_silver,
            "gold": build_gold,
            "training": train_model,
        }
    )


def run_incremental(
    writes_df: DataFrame, lake: IncrementalLake, version: str = DEFAULT_VERSION
) -> list[StepResult]:
    """Incrementally update a lake too large to rebuild, reading only an ID index of historical silver data.

    New events are appended and invalid ones are quarantined. Unpublished loads then go through the quality gate,
    are merged into gold by event date, and extend the stored training points, which gives the same model as
    training on all of silver. Loads are marked as published only after that, so the next run recovers from a
    failed one. Row counts are as in :func:`run_hourly`, except that the first counts only the appended rows.
    """
    spark = writes_df.sparkSession
    checkpoint = lake.load_checkpoint

    def read_unpublished() -> DataFrame:
        return silver_loads.read_unpublished_rows(spark, lake.silver_loads, checkpoint)

    def append_silver() -> _Outcome:
        appended_df = silver_loads.load_new_objects(
            writes_df,
            lake.silver_loads,
            checkpoint,
            lake.unreadable_loads,
            skip_known_events=True,
            quarantine_location=lake.quarantined_loads,
        )
        return SUCCESS, appended_df.count()

    def merge_gold() -> _Outcome:
        unpublished_df = read_unpublished()
        if unpublished_df.isEmpty():
            return SKIPPED, None
        gold.merge_loads(unpublished_df, lake.daily_gold)
        return SUCCESS, gold.read_daily_metrics(spark, lake.daily_gold).count()

    def retrain_model() -> _Outcome:
        last_published, last_finished = silver_loads.read_load_progress(
            spark, checkpoint
        )
        if last_published == last_finished:
            return SKIPPED, None
        existing_points_df = read_or_empty(
            spark, f"{lake.training_points}/up_to={last_published}", POINT_SCHEMA
        )
        points_df = overwrite_table(
            extend_points(existing_points_df, read_unpublished()),
            f"{lake.training_points}/up_to={last_finished}",
        )
        fit = fit_points(points_df, TRAINING_FEATURES)
        ModelStore(spark, lake.models).save(fit.as_model(version, "training"))
        silver_loads.mark_published(spark, checkpoint, last_finished)
        return SUCCESS, fit.rows

    steps = {
        "silver": append_silver,
        "gate": lambda: _run_quality_step(read_unpublished()),
        "gold": merge_gold,
        "training": retrain_model,
    }
    return _run_steps(steps)


def require_success(results: list[StepResult]) -> None:
    """Raise ``RunFailedError`` if any step failed, so that the scheduler detects the failure."""
    for result in results:
        if result.status == FAILED:
            raise RunFailedError(f"step {result.step_no}, {result.step_name}, failed")


def run_from_topic(
    messages_df: DataFrame,
    lake: Lake,
    rule: FraudRule = FraudRule(),
    in_arrival_order: bool = False,
) -> None:
    """Ingest new messages from the stream, then rebuild silver and gold from the enriched lane."""
    spark = messages_df.sparkSession
    Ingest(
        lake.bronze,
        StreamConfig(lake.ingest_checkpoint),
        rule,
        in_arrival_order=in_arrival_order,
    ).run(messages_df)

    enriched_df = read_lanes(spark, lake.bronze).filter(F.col("lane") == ENRICHED)
    silver_columns = {
        "event_time": F.col("timestamp"),
        "risk_score": F.col("fraud_score"),
        "is_high_value": is_high_value(),
    }
    events_df = enriched_df.withColumns(silver_columns).select(
        *silver.EVENT_COLUMNS, "lane_date", *TOPIC_ORDER
    )
    # Deduplicate by event ID, keeping the latest delivery from the event's earliest day.
    deduplicated_df = last_per_key(
        events_df, ["event_id"], [-F.unix_date("lane_date"), *TOPIC_ORDER]
    )
    silver.publish_silver(deduplicated_df, lake.silver, lake.quarantine)

    quality.run_quality_gate(spark, lake.silver)
    gold.rebuild_gold(spark, lake.silver, lake.gold)


def _run_quality_step(df: DataFrame) -> _Outcome:
    result = quality.check_quality(df)
    if result.bad_rows:
        log.error("Silver fails the quality gate: %s", result.violations)
    return FAILED if result.bad_rows else SUCCESS, result.bad_rows


def _run_steps(steps: Mapping[str, Callable[[], _Outcome]]) -> list[StepResult]:
    results, status = [], SUCCESS
    for step_no, (name, step) in enumerate(steps.items(), start=1):
        status, row_count = (
            (BLOCKED, None)
            if status in (FAILED, BLOCKED)
            else _try_run_step(name, step)
        )
        results.append(StepResult(step_no, name, status, row_count))
        log.info("Step %s: %s", name, status)
    return results


def _try_run_step(name: str, step: Callable[[], _Outcome]) -> _Outcome:
    try:
        return step()
    except Exception as error:
        log.exception("Step %s failed", name)
        return FAILED, (
            error.usable_rows if isinstance(error, TrainingDataError) else None
        )
