"""Logistic regression fraud models and their versioned store.

Each version is stored as one row of coefficients and metadata. Scoring is therefore a column expression
that works on both batch and streaming DataFrames, and loading a model requires no unpickling.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fraudlake.errors import ModelError
from fraudlake.functions.features import (
    PROFILES,
    SERVING_FEATURES,
    SERVING_PROFILE,
    ProfileName,
    build_serving_features,
)
from fraudlake.functions.times import time_literal, utc_now
from fraudlake.functions.values import is_finite, is_true
from fraudlake.sources.tables import (
    SCHEMAS,
    create_literal_df,
    read_or_empty,
    overwrite_partitions,
)

MODEL_NAME = "fraud_model"
DEFAULT_VERSION = "v1"

# Maximum number of model versions that a job compiles into its query plan for one pass over the data.
_VERSIONS_PER_PASS = 50


def sigmoid(margin: Column) -> Column:
    """Convert a margin (log-odds) to a probability. Overflow saturates to exactly 0 or 1."""
    return 1 / (1 + F.exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the log loss of a margin against a boolean label. Stays finite for extreme margins."""
    signed_margin = F.when(label, -margin).otherwise(margin)
    return F.greatest(signed_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


@dataclass(frozen=True)
class LogisticModel:
    """A model version: one weight per named feature, an intercept, and the profile that defines the features."""

    version: str
    trained_at: datetime
    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float
    name: str = MODEL_NAME
    profile: ProfileName = "serving"

    def fits(self, available_features: Collection[str]) -> bool:
        """Return whether the model is valid and all of its features are available."""
        return self._fault(available_features) is None

    def margin(self, features: Mapping[str, Column] | None = None) -> Column:
        """Return the log-odds of fraud, using the serving features of the model's profile by default.

        Raises ``ModelError`` if the model is invalid or requires an unavailable feature.
        """
        features = features or build_serving_features(
            PROFILES.get(self.profile, SERVING_PROFILE)
        )
        validation_error = self._fault(features)
        if validation_error:
            raise ModelError(
                f"model version {self.version} is unusable: {validation_error}"
            )
        terms = (
            features[name] * weight for name, weight in zip(self.features, self.weights)
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self, features: Mapping[str, Column] | None = None) -> Column:
        """Return the predicted probability of fraud."""
        return sigmoid(self.margin(features))

    def _fault(self, available_features: Collection[str]) -> str | None:
        if self.profile not in PROFILES:
            return f"it has the unknown profile {self.profile}"
        if len(self.features) != len(self.weights):
            return (
                f"it has {len(self.weights)} weights for {len(self.features)} features"
            )
        if not all(
            value is not None and math.isfinite(value)
            for value in (*self.weights, self.intercept)
        ):
            return "not all of its coefficients are finite"
        unknown_features = [
            str(name) for name in self.features if name not in available_features
        ]
        return (
            f"it needs unknown features {', '.join(unknown_features)}"
            if unknown_features
            else None
        )


class ModelStore:
    """Reads and writes the model versions at a location, with one partition per version."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location

    def table(self) -> DataFrame:
        """Return one row per version. A missing ``profile`` defaults to the serving profile."""
        versions_df = read_or_empty(
            self._spark, self._location, f"{SCHEMAS['model_versions']}, profile string"
        )
        return versions_df.fillna({"profile": "serving"})

    def usable(self) -> DataFrame:
        """Return the versions that can score requests, with ``weights`` aligned to ``SERVING_FEATURES``."""
        terms = F.arrays_zip("features", "weights")
        is_valid = F.forall(
            terms,
            lambda t: is_true(t["features"].isin(*SERVING_FEATURES))
            & is_finite(t["weights"]),
        )

        def get_weight(feature_name: Column) -> Column:
            matching_terms = F.filter(
                terms, lambda term: term["features"] == feature_name
            )
            return F.aggregate(
                matching_terms, F.lit(0.0), lambda acc, term: acc + term["weights"]
            )

        valid_df = self.table().filter(
            is_valid & is_finite("intercept") & F.col("profile").isin(*PROFILES)
        )
        return valid_df.withColumn(
            "weights", F.transform(F.lit(list(SERVING_FEATURES)), get_weight)
        ).drop("features")

    def load(self, version: str = DEFAULT_VERSION) -> LogisticModel:
        """Load a model version. Raises ``ModelError`` if it does not exist."""
        row = self.table().filter(F.col("model_version") == version).first()
        if row is None:
            raise ModelError(f"no model version {version} at {self._location}")
        return _model_from_row(row)

    def load_all(self) -> Iterator[LogisticModel]:
        """Lazily load all model versions, oldest first."""
        return map(
            _model_from_row,
            self.table().orderBy("trained_at", "model_version").toLocalIterator(),
        )

    def save(self, model: LogisticModel) -> None:
        """Save a model, overwriting only the partition for its version."""
        row = {
            "model_version": model.version,
            "model_name": model.name,
            "trained_at": time_literal(model.trained_at),
            "features": F.lit(list(model.features)).cast("array<string>"),
            "weights": F.lit(list(model.weights)).cast("array<double>"),
            "intercept": float(model.intercept),
            "profile": model.profile,
        }
        self.save_rows(create_literal_df(self._spark, row))

    def save_rows(self, versions_df: DataFrame) -> None:
        """Save multiple versions from a DataFrame with the same schema as :meth:`table`."""
        overwrite_partitions(versions_df, self._location, ["model_version"])


def iter_servable_model_batches(
    models: Iterable[LogisticModel],
) -> Iterator[list[LogisticModel]]:
    """Yield the models that can score requests, in batches of bounded size."""
    servable_models = (model for model in models if model.fits(SERVING_FEATURES))
    while batch := list(islice(servable_models, _VERSIONS_PER_PASS)):
        yield batch


def with_metadata(
    fits_df: DataFrame, features: Sequence[str], profile: ProfileName
) -> DataFrame:
    """Add model metadata columns to fitted coefficients, with ``trained_at`` set to the current time."""
    metadata = {
        "model_name": MODEL_NAME,
        "features": list(features),
        "profile": profile,
    }
    return fits_df.withColumns(
        {
            "trained_at": time_literal(utc_now()),
            **{k: F.lit(v) for k, v in metadata.items()},
        }
    )


def _model_from_row(row: Row) -> LogisticModel:
    coefficients = tuple(row.features), tuple(row.weights), row.intercept
    return LogisticModel(
        row.model_version, row.trained_at, *coefficients, row.model_name, row.profile
    )
