"""Exact duplicate detection using most-significant-digit (MSD) radix partitioning on the text bytes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.corpus import collapse_whitespace, select_texts, workspace
from fraudlake.operators.joins import lookup_join
from fraudlake.storage import materialize

_MAX_DIGIT_BYTES = 1 << 28


def find_exact_duplicates(
    docs_df: DataFrame, first_digit_bytes: int = 64, digit_growth: int = 32
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the lowest id with the same text), ``group_size`` and ``kept`` per document.

    Texts are compared byte for byte after collapsing whitespace. They are first bucketed by length.
    Each level then splits the buckets on the next bytes (the radix digit) until a bucket has one member
    or its texts are fully compared. No hashes are compared, so a collision cannot drop a document. The digit
    width grows at each level, which keeps the number of levels logarithmic in the maximum text length, and
    the first level resolves most documents from a short prefix. Buckets are counted with partial aggregation
    and joined back in a way that lets Spark split skewed partitions, so duplicate groups can be any size.

    Null text is treated as empty. Rows are deduplicated by ``doc_id``, and null ids are dropped.
    Extra columns are ignored, and empty input produces empty output.
    """
    if first_digit_bytes < 1 or digit_growth < 1:
        raise ValueError("a digit needs at least one byte, and must not shrink")
    key = collapse_whitespace("text").cast("binary")
    with workspace(docs_df.sparkSession) as persist_result:
        texts_df = select_texts(docs_df)
        width = bytes_compared = first_digit_bytes
        prefixes_df = texts_df.select(
            "doc_id",
            F.length(key).alias("length"),
            F.substring(key, 1, width).alias("digit"),
        )
        level_df = materialize(prefixes_df).withColumn("bucket", F.col("length"))
        resolved_dfs = []
        while True:
            members_df = materialize(_split_buckets(level_df))
            is_unresolved = (F.col("group_size") > 1) & (
                F.col("length") > bytes_compared
            )
            resolved_dfs.append(
                members_df.filter(~is_unresolved).select(
                    "doc_id", "keep_id", "group_size"
                )
            )
            unresolved_df = members_df.filter(is_unresolved)
            if unresolved_df.isEmpty():
                groups_df = reduce(DataFrame.unionByName, resolved_dfs)
                return persist_result(groups_df).withColumn(
                    "kept", F.col("doc_id") == F.col("keep_id")
                )
            if "rest" not in unresolved_df.columns:
                suffixes_df = unresolved_df.join(texts_df, "doc_id").withColumn(
                    "rest", F.substr(key, F.lit(bytes_compared + 1))
                )
                unresolved_df = materialize(suffixes_df.drop("text"))
            width = min(width * digit_growth, _MAX_DIGIT_BYTES)
            level_df, bytes_compared = (
                _extract_next_digits(unresolved_df, width),
                bytes_compared + width,
            )


def _split_buckets(level_df: DataFrame) -> DataFrame:
    """Split each bucket by digit, identifying each sub-bucket by its lowest ``doc_id``."""
    buckets_df = level_df.groupBy("bucket", "digit").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    members_df = lookup_join(
        level_df, buckets_df.filter(F.col("group_size") > 1), ["bucket", "digit"]
    ).drop("bucket", "digit")
    return members_df.withColumn("keep_id", F.coalesce("keep_id", "doc_id")).fillna(
        {"group_size": 1}
    )


def _extract_next_digits(unresolved_df: DataFrame, width: int) -> DataFrame:
    return unresolved_df.select(
        "doc_id",
        "length",
        F.col("keep_id").alias("bucket"),
        F.substring("rest", 1, width).alias("digit"),
        F.substr("rest", F.lit(width + 1)).alias("rest"),
    )
