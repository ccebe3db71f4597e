"""Named ``(spark, data_dir)`` queries that run each operator on full tables with its production settings.

The results are per-document counts and hashes for auditing or comparing runs. Call the operators directly to get
the texts, spans and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.functions.values import null_as_zero
from fraudlake.llm import settings
from fraudlake.llm.corpus import load_table, collapse_whitespace, select_texts
from fraudlake.llm.dedup.exact import find_exact_duplicates
from fraudlake.llm.dedup.near import cluster_near_duplicates
from fraudlake.llm.dedup.substrings import remove_repeated_passages
from fraudlake.llm.mixing import mix_sources, assign_cyclic_weights
from fraudlake.llm.privacy.detector import fit_default_detector
from fraudlake.llm.privacy.generators import PII_KINDS
from fraudlake.llm.search.top_k import quantize_vector, find_top_inner_products
from fraudlake.llm.tokens.files import read_token_files, write_token_files
from fraudlake.llm.tokens.packing import pack, tokenize_into_pieces
from fraudlake.llm.toxicity.model import fit_toxicity_model, is_held_out
from fraudlake.storage import create_scratch_folder


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id retained from its exact-duplicate group and a hash of the normalized text."""
    docs = load_table(spark, data_dir, "documents")
    text_hashes = select_texts(docs).select(
        "doc_id", F.sha2(collapse_whitespace("text"), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(text_hashes, "doc_id")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return cluster_near_duplicates(
        load_table(spark, data_dir, "documents"), settings.NEAR_DEDUP_CONFIG
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words that repeat an earlier passage of 20 or more words and hash the rest."""
    cleaned = remove_repeated_passages(
        load_table(spark, data_dir, "documents"), settings.REPEATED_WINDOW_WORDS
    )
    remaining_text = F.trim(collapse_whitespace("text"))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count and hash the format-validated PII spans and list all spans to redact."""
    docs = load_table(spark, data_dir, "documents")
    spans = fit_default_detector(spark).spans(docs)
    is_proven = F.col("is_proven")
    return (
        select_texts(docs)
        .select("doc_id")
        .join(spans, "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            *[
                F.count_if(is_proven & (F.col("kind") == kind)).alias(f"n_{kind}")
                for kind in PII_KINDS
            ],
            F.sha2(_format_spans(is_proven), 256).alias("base_sha256"),
            _format_spans(is_proven.isNotNull()).alias("spans"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of the 25% holdout set."""
    docs = load_table(spark, data_dir, "documents")
    labels = load_table(spark, data_dir, "labels")
    scored = fit_toxicity_model(docs, labels.filter(~is_held_out())).score(docs)
    predicted = (
        (F.col("score") >= settings.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    n_passages = F.size("passages").alias("n_passages")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, n_passages
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target word counts, and the words sampled from it."""
    docs = load_table(spark, data_dir, "documents")
    mixture = mix_sources(
        docs,
        assign_cyclic_weights(docs, settings.SOURCE_WEIGHTS),
        settings.MIXTURE_CONFIG,
    )
    sampled_counts = mixture.pieces.groupBy("doc_id").agg(
        F.sum("n_words").alias("taken")
    )
    sources = mixture.sources.withColumnRenamed("source", "origin")
    summary = mixture.documents.join(sources, F.expr("source <=> origin")).join(
        sampled_counts, "doc_id", "left"
    )
    return summary.select(
        "doc_id", "size", "source_size", "target", null_as_zero("taken").alias("taken")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece to a training sequence and a position within it."""
    docs = load_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, settings.SEQUENCE_END_ID, settings.SEQUENCE_TOKENS
    )
    return pack(pieces.drop("ids"), settings.SEQUENCE_TOKENS)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to binary token files, then read back each one's offset, token count and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    write_token_files(
        load_table(spark, data_dir, "documents"), output_dir, settings.FILE_END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, find the 20 others with the highest inner product after integer quantization."""
    embeddings = load_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", settings.EMBEDDING_SCALE).alias("vector")
    )
    return find_top_inner_products(
        vectors.filter(F.col("vec_id") % settings.QUERY_STRIDE == 0),
        vectors,
        settings.NEIGHBOURS,
    )


def _format_spans(condition: Column) -> Column:
    """Aggregate spans matching ``condition`` into comma-separated ``kind:start:end``, sorted by kind, then start."""
    formatted = F.concat_ws(":", "kind", "start", "end").alias("written")
    span = F.struct(
        F.array_position(F.lit(list(PII_KINDS)), F.col("kind")),
        "start",
        "end",
        formatted,
    )
    return F.array_join(
        F.sort_array(F.collect_list(F.when(condition, span)))["written"], ","
    )
