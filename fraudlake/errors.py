"""Application exceptions raised explicitly by jobs, as distinct from underlying Spark or storage failures."""

from __future__ import annotations

from collections.abc import Iterable


class FraudLakeError(Exception):
    """Base exception for invalid job input or configuration."""


class StorageError(FraudLakeError):
    """A path does not exist, is not configured, or contains unexpected data."""


class MissingColumnsError(FraudLakeError):
    """The input is missing required columns or JSON fields."""

    def __init__(self, input_name: str, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__(
            f"{input_name} lacks required columns: {', '.join(self.missing)}"
        )


class SchemaMismatchError(FraudLakeError):
    """The data does not match the target table's schema."""


class QualityGateError(FraudLakeError):
    """Silver failed data quality checks, so downstream steps must not run."""

    def __init__(self, broken_rules: Iterable[str]):
        self.broken_rules = list(broken_rules)
        super().__init__(
            f"silver fails the quality gate: {'; '.join(self.broken_rules)}"
        )


class TrainingDataError(FraudLakeError):
    """The training data cannot be used to fit a model."""

    def __init__(self, message: str, usable_rows: int | None = None):
        self.usable_rows = usable_rows
        super().__init__(message)


class ModelError(FraudLakeError):
    """A model version is missing or cannot score the given features."""


class RunFailedError(FraudLakeError):
    """A step of the scheduled run failed."""
