"""Column predicates and conversions for consistent handling of nulls, NaNs and empty strings."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return whether a number is not null, NaN or infinite. Never returns null, and supports predicate pushdown."""
    value = as_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def has_text(value: Column | str) -> Column:
    """Return whether a string is neither null nor empty. Never returns null."""
    value = as_column(value)
    return value.isNotNull() & (value != "")


def is_true(condition: Column | str) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def null_as_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.when(~F.isnan(value), as_column(value))


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or an empty string if there are none."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in a mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(*records: Mapping[str, object]) -> Column:
    """Build a generator column that emits one row per record. Record values may be columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))
