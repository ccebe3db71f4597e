"""Event validation rules for JSON topic messages, decoded rows and enriched records."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlake.functions.json_values import json_boolean, json_number, json_string
from fraudlake.functions.values import has_text, is_finite, concat_true_condition_names

EVENT_FIELDS = ("event_id", "user_id", "amount", "device_type", "country", "timestamp")


@dataclass(frozen=True)
class FieldSpec:
    """A required JSON field, with its parser and its validation checks keyed by error code."""

    name: str
    read: Callable[[Column], Column]
    checks: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)

    def accepts(self, value: Column) -> Column:
        """Return whether the value is non-null and passes every check. The result is never null."""
        return reduce(
            and_, [check(value) for check in self.checks.values()], value.isNotNull()
        )

    def was_sent(self) -> Column:
        """Return whether the field is present in the record, regardless of its type."""
        return F.map_contains_key("members", self.name)

    def error_code(self) -> Column:
        """Return the field's first validation error code, such as ``missing:amount``, or null if it is valid."""
        value = F.col(self.name)
        code = F.when(
            value.isNull(),
            F.when(self.was_sent(), f"type:{self.name}").otherwise(
                f"missing:{self.name}"
            ),
        )
        for rule, check in self.checks.items():
            code = code.when(~check(value), f"{rule}:{self.name}")
        return code


def record_error_codes(schema: Sequence[FieldSpec], *, allow_extra: bool) -> Column:
    """Return a JSON object's comma-separated error codes in schema order, or an empty string if it is valid.

    Requires a ``members`` column and one typed column per field; see ``operators.json_records``.
    """
    codes = [spec.error_code() for spec in schema]
    if not allow_extra:
        known_field_count = sum(spec.was_sent().cast("int") for spec in schema)
        codes.append(F.when(F.size("members") > known_field_count, "unknown_field"))
    return F.concat_ws(",", *codes)


@dataclass(frozen=True)
class EventRules:
    """Event schema and validation rules. ``max_country_length=None`` allows full country names."""

    devices: tuple[str, ...] = ("mobile", "web", "tablet")
    min_country_length: int = 2
    max_country_length: int | None = 3

    def schema(self) -> list[FieldSpec]:
        """Return the field specs for an event on the topic."""
        return [
            FieldSpec("event_id", json_string, {"min_length": has_text}),
            FieldSpec("user_id", json_string, {"min_length": has_text}),
            FieldSpec(
                "amount",
                json_number,
                {"type": is_finite, "minimum": lambda amount: amount >= 0},
            ),
            FieldSpec(
                "device_type",
                json_string,
                {"enum": lambda device: device.isin(*self.devices)},
            ),
            FieldSpec("country", json_string, {"length": self._country_fits}),
            FieldSpec("timestamp", json_string),
        ]

    def is_valid(self) -> Column:
        """Return whether a decoded transaction passes every check. The result is never null."""
        return reduce(and_, self._column_checks().values())

    def failed_fields(self) -> Column:
        """Return the comma-separated names of the columns that fail validation in a decoded transaction."""
        return concat_true_condition_names(
            {name: ~check for name, check in self._column_checks().items()}
        )

    def _column_checks(self) -> dict[str, Column]:
        specs_by_column = {
            "event_ts" if spec.name == "timestamp" else spec.name: spec
            for spec in self.schema()
        }
        return {
            name: spec.accepts(F.col(name)) for name, spec in specs_by_column.items()
        }

    def _country_fits(self, country: Column) -> Column:
        if self.max_country_length is None:
            return F.length(country) >= self.min_country_length
        return F.length(country).between(
            self.min_country_length, self.max_country_length
        )


# Enriched record schema expected by silver and the models. Extra fields are allowed.
ENRICHED_SCHEMA_VERSION = "v2"
ENRICHED_SCHEMA = (
    FieldSpec("event_id", json_string),
    FieldSpec("user_id", json_string),
    FieldSpec("amount", json_number),
    FieldSpec("device_type", json_string),
    FieldSpec("country", json_string),
    FieldSpec("timestamp", json_string),
    FieldSpec("risk_score", json_number),
    FieldSpec("risk_label", json_string),
    FieldSpec("is_high_value", json_boolean),
)
