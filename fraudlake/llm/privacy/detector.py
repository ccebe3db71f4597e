"""Classify candidate PII spans with gradient-boosted trees and redact the detected spans."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from fraudlake.functions.values import null_as_zero
from fraudlake.llm.corpus import select_texts, workspace
from fraudlake.llm.privacy.candidates import extract_candidate_spans, features
from fraudlake.llm.privacy.examples import generate_synthetic_examples
from fraudlake.llm.privacy.generators import PII_KINDS
from fraudlake.storage import materialize

_CALIBRATION_SHARE = 0.25
_POINTS_PER_TASK = 100_000
_SCORE_STEPS = 100


@dataclass(frozen=True)
class PiiDetector:
    """A fitted PII model, stored as a log-odds SQL expression and a minimum score for each PII kind.

    In both methods, null or empty text has no spans. Rows with a null ``doc_id`` are dropped, the rest are
    deduplicated by ``doc_id``, and extra columns are ignored. Empty input gives an empty result.
    """

    log_odds_sql: str
    thresholds: Mapping[str, float]

    def spans(self, docs: DataFrame) -> DataFrame:
        """Detect PII in full texts. Returns ``doc_id``, ``kind``, ``start``, ``end``, ``is_proven`` and ``score``.

        Offsets are in code points and ``end`` is exclusive. Spans that pass format validation are always kept, even
        if they overlap. Others are kept if they reach their kind's threshold and are not contained in another span.
        """
        threshold = F.coalesce(
            *[
                F.when(F.col("kind") == kind, min_score)
                for kind, min_score in self.thresholds.items()
            ]
        )
        scored = extract_candidate_spans(select_texts(docs)).withColumn(
            "score", _log_odds_to_probability(self.log_odds_sql)
        )
        accepted = scored.filter(F.col("is_proven") | (F.col("score") >= threshold))
        deduplicated = accepted.withColumn(
            "covered_to", _max_preceding_span_end()
        ).filter("is_proven OR end > covered_to")
        return deduplicated.select(
            "doc_id", "kind", "start", "end", "is_proven", "score"
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``text`` with each span replaced by a placeholder for its kind, e.g. ``<EMAIL>``."""
        redactions = (
            self.spans(docs)
            .withColumn("kept_from", _max_preceding_span_end())
            .filter("end > kept_from")
            .groupBy("doc_id")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("end", "start", "kept_from", "kind"))
                ).alias("cuts")
            )
        )

        def redact_segment(span: Column) -> Column:
            prefix = F.substr(
                "text",
                span["kept_from"] + 1,
                F.greatest(span["start"] - span["kept_from"], F.lit(0)),
            )
            return F.concat(prefix, F.lit("<"), F.upper(span["kind"]), F.lit(">"))

        suffix = F.substr("text", F.array_max("cuts.end") + 1)
        redacted = F.concat(
            F.array_join(F.transform("cuts", redact_segment), ""), suffix
        )
        return (
            select_texts(docs)
            .join(redactions, "doc_id", "left")
            .select("doc_id", F.coalesce(redacted, "text").alias("text"))
        )


def fit_detector(
    docs: DataFrame,
    annotations: DataFrame,
    n_trees: int = 12,
    max_depth: int = 6,
    false_negative_cost: float = 2.0,
    seed: int = 0,
) -> PiiDetector:
    """Fit a detector on documents whose PII spans are listed in ``annotations`` as ``doc_id, kind, start, end``.

    A candidate is labelled positive if it matches an annotation exactly. A quarter of the documents is held out to
    find each kind's minimum-cost threshold, where a false negative costs ``false_negative_cost`` false positives.
    """
    join_keys = ["doc_id", "kind", "start", "end"]
    feature_names = list(features())
    ground_truth = (
        annotations.select(*join_keys).distinct().withColumn("label", F.lit(1))
    )
    labelled = (
        extract_candidate_spans(select_texts(docs))
        .join(ground_truth, join_keys, "left")
        .fillna({"label": 0})
    )
    is_held_out = (
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(100)) < 100 * _CALIBRATION_SHARE
    )
    with workspace(docs.sparkSession):
        samples = materialize(
            labelled.groupBy(
                is_held_out.alias("is_held_out"), "kind", "label", *feature_names
            ).count()
        )
        log_odds_sql = _fit_gbt_as_sql(
            samples.filter("NOT is_held_out"), feature_names, n_trees, max_depth, seed
        )
        score_bucket = F.floor(
            _log_odds_to_probability(log_odds_sql) * _SCORE_STEPS
        ).alias("step")
        held_out = samples.filter("is_held_out").groupBy("kind", score_bucket, "label")
        histogram = held_out.agg(F.sum("count").alias("spans")).collect()
    thresholds = {
        kind: _find_min_cost_threshold(
            [row for row in histogram if row.kind == kind], false_negative_cost
        )
        for kind in PII_KINDS
    }
    return PiiDetector(log_odds_sql, thresholds)


def fit_default_detector(spark: SparkSession) -> PiiDetector:
    """Fit a detector on synthetic sentences, for use when no annotations are available."""
    with workspace(spark):
        examples = materialize(generate_synthetic_examples(spark))
        return fit_detector(examples, annotations=examples)


def _max_preceding_span_end() -> Column:
    """Return the maximum end offset of the document's preceding spans in start order, or 0 if there are none."""
    window = Window.partitionBy("doc_id").orderBy(
        "start", *map(F.desc, ("end", "is_proven", "score", "kind"))
    )
    return null_as_zero(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _log_odds_to_probability(log_odds_sql: str) -> Column:
    return 1 / (1 + F.exp(-F.expr(log_odds_sql)))


def _fit_gbt_as_sql(
    samples: DataFrame,
    feature_names: Sequence[str],
    n_trees: int,
    max_depth: int,
    seed: int,
) -> str:
    """Fit a ``GBTClassifier`` on distinct, count-weighted samples and return its log-odds as a SQL expression.

    With no samples the log-odds are ``-inf``, so only format-validated spans are detected.
    """
    n_partitions = math.ceil(samples.count() / _POINTS_PER_TASK)
    if not n_partitions:
        return "double('-inf')"
    sorted_samples = samples.repartition(n_partitions).sortWithinPartitions(
        "label", *feature_names
    )
    classifier = GBTClassifier(
        weightCol="count", maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, seed=seed
    )
    model = classifier.fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            sorted_samples
        )
    )
    terms = [
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_names)
        for tree in model.trees
    ]
    return " + ".join(
        f"{2 * weight}D * {term}" for weight, term in zip(model.treeWeights, terms)
    )


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert the next subtree in ``toDebugString`` output to SQL. PySpark exposes fitted trees in no other form."""
    line = next(lines).strip()
    if leaf := re.fullmatch(r"Predict: (\S+)", line):
        return f"{leaf[1]}D"
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    _else = next(lines)
    right_sql = _tree_to_sql(lines, feature_names)
    return f"if({feature_names[int(feature_index)]} <= {threshold}D, {left_sql}, {right_sql})"


def _find_min_cost_threshold(
    histogram: Sequence[Row], false_negative_cost: float
) -> float:
    """Return the threshold with the lowest misclassification cost, breaking ties by distance from 0.5."""

    def compute_cost(step: int) -> float:
        return sum(
            row.spans
            * (
                false_negative_cost * (row.step < step)
                if row.label
                else row.step >= step
            )
            for row in histogram
        )

    return (
        min(
            range(1, _SCORE_STEPS + 1),
            key=lambda step: (compute_cost(step), abs(2 * step - _SCORE_STEPS)),
        )
        / _SCORE_STEPS
    )
