"""Model features. Silver and the scoring service define the device and country features differently."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlake.functions.scoring import is_high_value
from fraudlake.functions.values import null_as_zero

TRAINING_FEATURES = ("amount", "device_risk_score", "country_risk_flag")
SERVING_FEATURES = (
    "amount",
    "velocity_10min",
    "device_risk_score",
    "country_risk_flag",
    "is_high_value",
)


@dataclass(frozen=True)
class RiskProfile:
    """Device and country risk lookup tables, with defaults for unknown or null keys."""

    devices: Mapping[str, float]
    other_device: float
    countries: Mapping[str, int]
    other_country: int

    def features(self) -> dict[str, Column]:
        """Return the ``device_risk_score`` and ``country_risk_flag`` expressions, keyed by name."""
        return {
            "device_risk_score": _look_up(
                "device_type", self.devices, self.other_device
            ),
            "country_risk_flag": _look_up(
                "country", self.countries, self.other_country
            ),
        }


# Risk lookups for silver (used for model training) and for the scoring service.
TRAINING_PROFILE = RiskProfile(
    devices={"mobile": 0.3, "desktop": 0.1, "tablet": 0.2},
    other_device=0.2,
    countries={"Nigeria": 1, "Russia": 1},
    other_country=0,
)
SERVING_PROFILE = RiskProfile(
    devices={"mobile": 0.8, "web": 0.3, "tablet": 0.5},
    other_device=0.5,
    countries={"USA": 0, "India": 0, "Germany": 0},
    other_country=1,
)
ProfileName = Literal["training", "serving"]
PROFILES: Mapping[ProfileName, RiskProfile] = {
    "training": TRAINING_PROFILE,
    "serving": SERVING_PROFILE,
}


def build_serving_features(profile: RiskProfile = SERVING_PROFILE) -> dict[str, Column]:
    """Build the five feature expressions for a scoring request, in ``SERVING_FEATURES`` order."""
    return {
        "amount": F.col("amount"),
        "velocity_10min": null_as_zero("velocity_10min"),
        **profile.features(),
        "is_high_value": is_high_value().cast("int"),
    }


def _look_up(column: str, mapping: Mapping[str, float], default: float) -> Column:
    return F.coalesce(
        *[F.when(F.col(column) == key, value) for key, value in mapping.items()],
        F.lit(default),
    )
