"""Request scoring with a saved model, and monitoring of the model's inputs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.features import TRAINING_PROFILE, build_serving_features
from fraudlake.functions.record_rules import EventRules
from fraudlake.functions.scoring import (
    is_high_risk,
    linear_risk_score,
    build_scoring_response,
)
from fraudlake.functions.values import (
    is_finite,
    alias_columns,
    concat_true_condition_names,
    null_as_zero,
    explode_records,
)
from fraudlake.ml.models import (
    DEFAULT_VERSION,
    LogisticModel,
    ModelStore,
    iter_servable_model_batches,
)
from fraudlake.operators.distributions import percentile_from_ranks, compute_value_ranks
from fraudlake.operators.velocity import with_trailing_sums
from fraudlake.sources.tables import overwrite_table
from fraudlake.storage import create_scratch_folder

SCORED, REJECTED = "scored", "rejected"

_DRIFT_BINS = 10


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Keep one row per ``request_id``."""
    return requests.dropDuplicates(["request_id"])


def rejection_reason() -> Column:
    """Return a request's comma-separated validation errors, or an empty string if it can be scored."""
    null_checks = {
        f"missing:{name}": F.col(name).isNull()
        for name in ("user_id", "amount", "device_type", "country")
    }
    return concat_true_condition_names(
        {
            **null_checks,
            "not_finite:amount": F.col("amount").isNotNull() & ~is_finite("amount"),
        }
    )


def get_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the deduplicated requests that can be scored."""
    return deduplicate_requests(requests.filter(rejection_reason() == ""))


def with_outcome(
    requests: DataFrame, response_columns: Mapping[str, Column]
) -> DataFrame:
    """Add ``outcome``, plus ``response_columns`` for valid requests and ``rejection_reason`` for invalid ones."""
    validated = requests.withColumn(
        "rejection_reason", F.nullif(rejection_reason(), F.lit(""))
    )
    is_valid = F.col("rejection_reason").isNull()
    responses = validated.withColumns(
        {name: F.when(is_valid, value) for name, value in response_columns.items()}
    )
    return responses.withColumn("outcome", F.when(is_valid, SCORED).otherwise(REJECTED))


def score_requests(
    requests: DataFrame, model: LogisticModel, location: str
) -> DataFrame:
    """Write each request to the ``outcome=scored`` or ``outcome=rejected`` partition and return scored responses."""
    responses = with_outcome(
        deduplicate_requests(requests), build_scoring_response(model.probability())
    )
    scored = overwrite_table(responses, location, ["outcome"]).filter(
        F.col("outcome") == SCORED
    )
    return scored.select(
        "request_id", "user_id", "risk_score", "risk_label", "decision"
    )


def compute_linear_scores(requests: DataFrame) -> DataFrame:
    """Compute the fallback score, which needs no model and never rejects a request."""
    return deduplicate_requests(
        requests.select(
            "request_id", "user_id", linear_risk_score().alias("linear_score")
        )
    )


def build_feature_table(requests: DataFrame) -> DataFrame:
    """Compute each valid request's features under both the serving and the training definitions."""
    training_features = {
        f"training_{name}": value for name, value in TRAINING_PROFILE.features().items()
    }
    return get_valid_requests(requests).select(
        "request_id",
        *alias_columns(build_serving_features()),
        *alias_columns(training_features),
    )


def compute_feature_skew(requests: DataFrame, model: LogisticModel) -> DataFrame:
    """Measure the effect of training-serving skew on scores and decisions, per device type and country."""
    scored = get_valid_requests(requests).withColumns(
        {
            "serving": model.probability(build_serving_features()),
            "training": model.probability(build_serving_features(TRAINING_PROFILE)),
        }
    )
    serving_blocks = is_high_risk("serving")
    training_blocks = is_high_risk("training")
    return scored.groupBy("device_type", "country").agg(
        F.count("*").alias("requests"),
        F.avg("serving").alias("avg_serving"),
        F.avg("training").alias("avg_training"),
        F.count_if(serving_blocks & training_blocks).alias("blocked_both"),
        F.count_if(serving_blocks & ~training_blocks).alias("blocked_serving_only"),
        F.count_if(~serving_blocks & training_blocks).alias("blocked_training_only"),
    )


def compare_versions(
    requests: DataFrame, store: ModelStore, live_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Compare each model version's decisions with the live version's, scoring a batch of versions per scan.

    A version that is incompatible with the serving features gets a row of nulls rather than failing the job.
    """
    scored = get_valid_requests(requests).withColumn(
        "live_blocks", is_high_risk(store.load(live_version).probability())
    )

    def summarize(version: str, probability: Column) -> dict[str, object]:
        blocks = is_high_risk(probability)
        live_blocks = F.col("live_blocks")
        return {
            "model_version": version,
            "usable": True,
            "requests": F.count("*"),
            "avg_probability": F.avg(probability),
            "blocked": F.count_if(blocks),
            "newly_blocked": F.count_if(blocks & ~live_blocks),
            "newly_allowed": F.count_if(~blocks & live_blocks),
        }

    results_location = create_scratch_folder(requests.sparkSession, "comparison")
    for models in iter_servable_model_batches(store.load_all()):
        predictions = scored.withColumn(
            "probabilities", F.array(*[model.probability() for model in models])
        )
        summaries = [
            summarize(model.version, F.col("probabilities")[index])
            for index, model in enumerate(models)
        ]
        predictions.select(explode_records(*summaries)).write.parquet(
            results_location, mode="append"
        )
    comparison = requests.sparkSession.read.parquet(results_location)
    return (
        store.table()
        .select("model_version")
        .join(comparison, "model_version", "left")
        .fillna({"usable": False})
    )


def compute_observed_velocity(
    requests: DataFrame,
    transactions: DataFrame,
    window: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Compare each request's caller-reported velocity with the velocity of transactions received by request time.

    Requests are unioned into each user's transaction timeline as rows that add nothing to the sums. This
    gives the result of an as-of range join without joining requests to transactions.
    """

    def build_timeline(request_df: DataFrame, transaction_df: DataFrame) -> DataFrame:
        payments = transaction_df.select(
            "user_id", F.col("received_at").alias("at"), "ingest_id", "amount"
        )
        request_rows = request_df.select(
            "user_id", F.col("requested_at").alias("at"), "request_id", "velocity_10min"
        )
        return payments.withColumn("payments", F.lit(1)).unionByName(
            request_rows, allowMissingColumns=True
        )

    timeline = build_timeline(
        deduplicate_requests(requests), transactions.filter(EventRules().is_valid())
    )
    sums = {"observed_velocity": "payments", "observed_amount": "amount"}
    # Payments have a null request_id, so they sort before requests with the same timestamp.
    observed = with_trailing_sums(
        timeline,
        ["user_id"],
        "at",
        ["request_id", "ingest_id"],
        window,
        sums,
        build_timeline(requests, transactions),
    )
    claimed = null_as_zero("velocity_10min")
    understated = (claimed < F.col("observed_velocity")).alias("understated")
    request_velocities = observed.dropna(subset="request_id")
    return request_velocities.select(
        "request_id", claimed.alias("claimed_velocity"), *sums, understated
    )


def compute_amount_drift(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute the daily population stability index (PSI) of request amounts against silver's exact deciles."""
    deciles = range(100 // _DRIFT_BINS, 100, 100 // _DRIFT_BINS)
    bin_edges, cumulative_counts, baseline_total = (
        compute_value_ranks(silver.filter(is_finite("amount")), "amount")
        .agg(
            F.array(*[percentile_from_ranks("amount", percent) for percent in deciles]),
            F.array(
                *[
                    null_as_zero(percentile_from_ranks("at_or_below", percent))
                    for percent in deciles
                ]
            ),
            null_as_zero(F.max("total")),
        )
        .first()
    )
    rank_bounds = [0, *cumulative_counts, baseline_total]
    baseline = [
        _smoothed_share(upper - lower, baseline_total)
        for lower, upper in zip(rank_bounds, rank_bounds[1:])
    ]

    amount_bin = sum(
        (
            null_as_zero((F.lit(edge) < F.col("amount")).cast("int"))
            for edge in bin_edges
        ),
        F.lit(0),
    )
    binned = requests.filter(is_finite("amount")).select(
        "request_id",
        F.col("requested_at").cast("date").alias("request_date"),
        amount_bin.alias("bin"),
    )
    shares = [
        _smoothed_share(F.count_if(F.col("bin") == index), F.count("*"))
        for index in range(_DRIFT_BINS)
    ]
    psi = sum(
        (share - expected) * F.log(share / expected)
        for share, expected in zip(shares, baseline)
    )
    daily = deduplicate_requests(binned).groupBy("request_date")
    return daily.agg(F.count("*").alias("requests"), psi.alias("stability_index"))


def _smoothed_share(count, total):
    """Return a bin's share with additive smoothing of 0.5 per bin, which avoids log(0) for empty bins."""
    return (count + 0.5) / (total + 0.5 * _DRIFT_BINS)
