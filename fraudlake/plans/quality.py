"""Data quality rules that silver must pass before downstream jobs run, and load health metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlake.errors import QualityGateError
from fraudlake.functions.times import period_index
from fraudlake.functions.values import (
    has_text,
    is_true,
    concat_true_condition_names,
    null_as_zero,
    explode_records,
)
from fraudlake.operators.velocity import with_trailing_sums
from fraudlake.sources.versions import read_current
from fraudlake.storage import materialize

log = logging.getLogger(__name__)


def violations() -> dict[str, Column]:
    """Map each rule name to its violation condition. The conditions never evaluate to null."""
    return {
        "Null event_id found": F.col("event_id").isNull(),
        "Invalid amount values": is_true(F.col("amount") <= 0),
        "Null country found": F.col("country").isNull(),
    }


def violates_any_rule() -> Column:
    """Return whether a row violates any rule."""
    return reduce(Column.__or__, violations().values())


def broken_rules() -> Column:
    """Return the comma-separated names of the rules that a row violates."""
    return concat_true_condition_names(violations())


@dataclass(frozen=True)
class QualityCheckResult:
    """Row and violation counts from a quality check of silver."""

    rows_checked: int
    bad_rows: int
    violations: dict[str, int]

    def enforce(self) -> None:
        """Raise ``QualityGateError`` listing the violated rules if any row is invalid."""
        if self.bad_rows:
            raise QualityGateError(
                rule for rule, count in self.violations.items() if count
            )


def check_quality(silver: DataFrame) -> QualityCheckResult:
    """Count the violations of all rules in a single scan."""
    rules = violations()
    row_count, bad_count, *counts = silver.agg(
        F.count("*"), F.count_if(violates_any_rule()), *map(F.count_if, rules.values())
    ).first()
    return QualityCheckResult(row_count, bad_count, dict(zip(rules, counts)))


def run_quality_gate(
    spark: SparkSession, silver_location: str, fmt: str = "parquet"
) -> QualityCheckResult | None:
    """Raise if the stored silver table violates a rule. Warn and skip the check if the table does not exist yet."""
    silver = read_current(spark, silver_location, fmt)
    if silver is None:
        log.warning("No silver at %s; the quality gate is skipped", silver_location)
        return None
    result = check_quality(silver)
    result.enforce()
    log.info(
        "All %d rows of %s pass the quality gate", result.rows_checked, silver_location
    )
    return result


def build_gate_report(silver: DataFrame) -> DataFrame:
    """Return one row per rule with its violation count, whether or not the gate passes."""
    rules = violations()
    totals = silver.agg(
        F.count("*").alias("rows_checked"),
        F.array(*map(F.count_if, rules.values())).alias("counts"),
    )
    counts = F.col("counts")
    report = [
        {
            "rule_name": name,
            "violations": counts[index],
            "rows_checked": F.col("rows_checked"),
            "rule_passed": counts[index] == 0,
            "gate_passed": F.array_max(counts) == 0,
        }
        for index, name in enumerate(rules)
    ]
    return totals.select(explode_records(*report))


def compute_quality_by_load(silver: DataFrame) -> DataFrame:
    """Compute each load's rule violations, rows repeated from earlier loads and trailing 24-hour bad row share."""
    names = ("null_event_ids", "invalid_amounts", "null_countries")
    loads = silver.groupBy("loaded_at").agg(
        F.count("*").alias("row_count"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in zip(names, violations().values())
        ],
        F.count_if(violates_any_rule()).alias("bad_rows"),
        F.count_if(has_text("event_id")).alias("identified"),
    )
    # Counting first-seen rows avoids joining every row back to its event's first load.
    first_seen = (
        silver.filter(has_text("event_id"))
        .groupBy("event_id", "loaded_at")
        .count()
        .groupBy("event_id")
        .agg(
            F.min("loaded_at").alias("loaded_at"),
            F.min_by("count", "loaded_at").alias("count"),
        )
        .groupBy("loaded_at")
        .agg(F.sum("count").alias("first_seen"))
    )
    loads = materialize(loads.join(first_seen, "loaded_at", "left"))
    trailing_sums = {"day_bad": "bad_rows", "day_rows": "row_count"}
    return with_trailing_sums(
        loads, [], "loaded_at", [], timedelta(hours=24), trailing_sums
    ).select(
        "loaded_at",
        "row_count",
        *names,
        "bad_rows",
        (F.col("bad_rows") == 0).alias("gate_passed"),
        (F.col("identified") - null_as_zero("first_seen")).alias("reloaded_rows"),
        (F.col("day_bad") / F.col("day_rows")).alias("bad_share_24h"),
    )


def find_missed_loads(
    silver: DataFrame, load_interval: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find gaps in which scheduled loads added no rows, with the row count of the first period after each gap."""
    periods = silver.groupBy(
        period_index("loaded_at", load_interval).alias("period")
    ).agg(
        F.min("loaded_at").alias("resumed_at"),
        F.max("loaded_at").alias("last"),
        F.count("*").alias("catch_up_rows"),
    )
    # An unpartitioned window is safe here: there is one row per period, regardless of data volume.
    period_window = Window.orderBy("period")
    gaps = periods.select(
        F.lag("last").over(period_window).alias("last_loaded_at"),
        "resumed_at",
        (F.col("period") - F.lag("period").over(period_window) - 1).alias(
            "missed_loads"
        ),
        "catch_up_rows",
    )
    return gaps.filter(F.col("missed_loads") > 0)
