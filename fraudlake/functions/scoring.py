"""Rule-based fraud scores, and the risk labels and decisions derived from any score."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlake.functions.values import as_column, is_finite, is_true, null_as_zero

# Business thresholds (inclusive) for high-value payments and high-risk scores.
HIGH_VALUE_AMOUNT = 300
HIGH_RISK_SCORE = 0.8

# Rule-based score: fixed for high-velocity payments, otherwise proportional to the amount up to a cap.
HIGH_VELOCITY_SCORE = 0.9
SCORE_PER_UNIT = 0.001
MAX_AMOUNT_SCORE = 0.5
HIGH_VELOCITY_REASON = "High velocity: %d transactions in %dm"
AMOUNT_REASON = "Amount-based scoring"


@dataclass(frozen=True)
class FraudRule:
    """Velocity rule that flags more than ``velocity_threshold`` payments by one user within the window as a burst."""

    window_minutes: int = 10
    velocity_threshold: int = 5
    alert_threshold: float = HIGH_RISK_SCORE

    def __post_init__(self) -> None:
        if self.window_minutes <= 0:
            raise ValueError(
                f"window_minutes must be positive, not {self.window_minutes}"
            )

    @property
    def window(self) -> timedelta:
        """The lookback window for a user's payment velocity."""
        return timedelta(minutes=self.window_minutes)

    def is_burst(self, velocity: Column | str = "velocity") -> Column:
        """Return whether the velocity exceeds the threshold."""
        return as_column(velocity) > self.velocity_threshold

    def score(self, velocity: Column | str = "velocity") -> Column:
        """Compute a payment's fraud score. A null amount is treated as 0."""
        amount_score = F.least(
            null_as_zero("amount") * SCORE_PER_UNIT, F.lit(MAX_AMOUNT_SCORE)
        )
        return F.when(self.is_burst(velocity), HIGH_VELOCITY_SCORE).otherwise(
            amount_score
        )

    def verdict(self) -> dict[str, Column]:
        """Build the ``fraud_score``, ``fraud_reason`` and ``is_alert`` columns from amount and velocity."""
        score = self.score()
        burst_reason = F.format_string(
            HIGH_VELOCITY_REASON, "velocity", F.lit(self.window_minutes)
        )
        return {
            "fraud_score": score,
            "fraud_reason": F.when(self.is_burst(), burst_reason).otherwise(
                AMOUNT_REASON
            ),
            "is_alert": score >= self.alert_threshold,
        }


def linear_risk_score(
    amount: Column | str = "amount", velocity: Column | str = "velocity_10min"
) -> Column:
    """Score 0.5 per 1,000 spent plus 0.5 per five recent payments. Nulls and non-finite amounts count as 0."""
    finite_amount = F.when(is_finite(amount), as_column(amount)).otherwise(0.0)
    return finite_amount / 1000 * 0.5 + null_as_zero(velocity) / 5 * 0.5


def is_high_value(amount: Column | str = "amount") -> Column:
    """Return whether the amount meets the high-value threshold, or false if it is null."""
    return is_true(as_column(amount) >= HIGH_VALUE_AMOUNT)


def is_high_risk(score: Column | str) -> Column:
    """Return whether a score or probability meets the blocking threshold, or null if it is null."""
    return as_column(score) >= HIGH_RISK_SCORE


def risk_label(score: Column | str) -> Column:
    """Map a score to ``HIGH`` or ``LOW``, preserving nulls."""
    return F.when(is_high_risk(score), "HIGH").when(~is_high_risk(score), "LOW")


def risk_decision(score: Column | str) -> Column:
    """Map a score to ``BLOCK`` or ``ALLOW``, preserving nulls."""
    return F.when(is_high_risk(score), "BLOCK").when(~is_high_risk(score), "ALLOW")


def build_scoring_response(probability: Column | str) -> dict[str, Column]:
    """Build the scoring response columns. Rounding is for display only; the decision uses the unrounded score."""
    return {
        "risk_score": F.round(probability, 4),
        "risk_label": risk_label(probability),
        "decision": risk_decision(probability),
    }
