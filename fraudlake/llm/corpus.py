"""Corpus table schemas and helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.session import session_settings
from fraudlake.sources.tables import require_columns, table_path
from fraudlake.storage import scratch_scope

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

# Each batch sent to Python has several off-heap copies, and tasks process smaller chunks anyway.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_STEP_SPARK_CONF = {
    **SMALL_BATCH_CONF,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Intermediate results grow with the corpus. Disable auto-broadcast so trial runs get the same plan as full runs.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a corpus table from a data directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def deduplicate_by_key(df: DataFrame, key: str, greatest: str) -> DataFrame:
    """Return one row per non-null ``key``, keeping the row with the maximum value in the ``greatest`` column.

    Duplicates are rare, so this checks for them first, which shuffles only the keys.
    """
    keyed_df = require_columns(df, [key, greatest], "the input").filter(
        F.col(key).isNotNull()
    )
    if not keyed_df.groupBy(key).count().filter(F.col("count") > 1).count():
        return keyed_df
    struct_df = keyed_df.select(F.struct("*").alias("row"))
    sort_key = F.struct(F.col("row")[greatest], F.md5(F.to_json("row")))
    return (
        struct_df.groupBy(F.col("row")[key])
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def documents(docs_df: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id``, preserving all columns.

    Rows with a null ``doc_id`` are dropped. If several rows share a ``doc_id``, the one whose text
    sorts last is kept.
    """
    return deduplicate_by_key(docs_df, "doc_id", greatest="text")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` from :func:`documents`, to avoid column name collisions."""
    return documents(docs_df.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    )


def filter_kept_documents(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the :func:`documents`, excluding those for which ``kept`` is false in ``decisions_df``."""
    return documents(docs_df).join(
        decisions_df.filter("NOT kept"), "doc_id", "left_anti"
    )


def replace_texts(docs_df: DataFrame, rewritten_df: DataFrame) -> DataFrame:
    """Replace the ``text`` of the :func:`documents` with that of ``rewritten_df``, inner-joined on ``doc_id``."""
    joined_df = (
        documents(docs_df)
        .select("doc_id", F.struct("*").alias("row"))
        .join(rewritten_df, "doc_id")
    )
    return joined_df.select(
        document_struct_with_text(docs_df, F.col("row"), F.col("text")).alias("row")
    ).select("row.*")


def document_struct_with_text(docs_df: DataFrame, row: Column, text: Column) -> Column:
    """Replace ``text`` in a document struct, and recompute ``n_chars`` if ``docs_df`` has that column."""
    updated_row = row.withField("text", text)
    if "n_chars" not in docs_df.columns:
        return updated_row
    return updated_row.withField(
        "n_chars", F.length(text).cast(docs_df.schema["n_chars"].dataType)
    )


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, r"[\t-\r]\s*| \s+", " ")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Set up Spark settings and scratch storage for an operator, and yield a function that persists its result.

    Each step is materialized to shared storage, so its shuffle files are cleaned up as soon as it finishes.
    Intermediate results are deleted when the context exits.
    """
    with session_settings(spark, _STEP_SPARK_CONF), scratch_scope(
        spark
    ) as persist_result:
        yield persist_result
