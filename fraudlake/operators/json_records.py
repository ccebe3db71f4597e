"""Strict JSON parsing and event validation using native Spark expressions. Malformed input never raises.

Each JSON string is parsed once and each field is extracted once; all rules then run on plain columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.record_rules import EventRules, FieldSpec, record_error_codes
from fraudlake.functions.values import as_column, explode_records

SUCCESS = "success"
FAILURE_TYPES = ("schema_validation", "json_decode", "unknown")


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    The optimizer inlines a projected expression into every downstream filter that references it, but a
    generator acts as an optimization barrier. This also keeps generated methods small enough for the JVM to compile.
    """
    return df.select(
        *[name for name in df.columns if name not in columns], explode_records(columns)
    )


def with_json_fields(df: DataFrame, json_col: Column | str) -> DataFrame:
    """Add ``is_json`` and ``members``, a map of field name to variant that is null unless the JSON is an object.

    Spark's variant parser rejects NaN, duplicate keys and non-standard syntax, but stops reading after the
    first value. To detect trailing content, the input is parsed as the first element of an array whose
    second element, a sentinel, must equal the hash of the input.
    """
    json_col = as_column(json_col)
    sentinel = F.xxhash64(json_col)
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    parsed_df = df.withColumn("_sealed", wrapped_json)
    parsed_df = parsed_df.withColumn(
        "_whole", F.try_variant_get("_sealed", "$[1]", "bigint").eqNullSafe(sentinel)
    )
    fields = F.when(
        F.col("_whole"), F.try_variant_get("_sealed", "$[0]", "map<string,variant>")
    )
    return compute_once(
        parsed_df, {"is_json": F.col("_whole"), "members": fields}
    ).drop("_sealed", "_whole")


def with_typed_fields(df: DataFrame, schema: Sequence[FieldSpec]) -> DataFrame:
    """Add a typed column for each schema field; null where the field is missing or has the wrong JSON type."""
    return compute_once(
        df, {field.name: field.read(F.col("members")[field.name]) for field in schema}
    )


def validate_messages(
    messages_df: DataFrame, rules: EventRules = EventRules()
) -> DataFrame:
    """Validate each message's binary ``payload`` against the event schema, in a batch or streaming DataFrame.

    Adds ``members``, the six event fields, ``error_codes`` (all failed rules, comma-separated),
    ``is_valid`` and ``outcome``, which is ``SUCCESS`` or one of ``FAILURE_TYPES``.
    """
    decoded_df = messages_df.withColumn(
        "_text", F.try_validate_utf8(F.col("payload").cast("string"))
    )
    typed_df = with_typed_fields(with_json_fields(decoded_df, "_text"), rules.schema())
    error_expr = (
        F.when(F.col("_text").isNull(), "undecodable")
        .when(~F.col("is_json"), "json_decode")
        .when(F.col("members").isNull(), "not_object")
        .otherwise(record_error_codes(rules.schema(), allow_extra=False))
    )
    errors = F.col("error_codes")
    outcome = (
        F.when(errors == "", SUCCESS)
        .when(errors == "undecodable", "unknown")
        .when(errors == "json_decode", "json_decode")
        .otherwise("schema_validation")
    )
    validated_df = compute_once(typed_df, {"error_codes": error_expr}).withColumns(
        {"is_valid": errors == "", "outcome": outcome}
    )
    return validated_df.drop("_text", "is_json")
