"""CLI entry points. Each reads its input, runs one operator and writes the result to a path that must not exist."""

from __future__ import annotations

from pyspark.sql import SparkSession

from fraudlake.llm import settings
from fraudlake.llm.corpus import filter_kept_documents, replace_texts
from fraudlake.llm.crawl.records import read_warc
from fraudlake.llm.crawl.revisits import resolve_revisits
from fraudlake.llm.dedup.exact import find_exact_duplicates
from fraudlake.llm.dedup.near import cluster_near_duplicates
from fraudlake.llm.dedup.order_minhash import SimilarityConfig
from fraudlake.llm.dedup.substrings import remove_repeated_passages
from fraudlake.llm.mixing import MixtureConfig, mix_sources, build_mixed_documents
from fraudlake.llm.privacy.detector import fit_default_detector
from fraudlake.llm.search.top_k import quantize_vector, find_top_inner_products
from fraudlake.llm.tokens.files import write_token_files
from fraudlake.llm.tokens.packing import pack, assemble_sequences, tokenize_into_pieces
from fraudlake.llm.toxicity.model import fit_toxicity_model
from fraudlake.storage import materialize

LOCATION_HELP = {
    "archives": "folder of .warc and .warc.gz files",
    "docs": "table of documents, with doc_id and text",
    "embeddings": "table of vec_id and embedding to search in",
    "labels": "table of doc_id and toxic (0 or 1) for some of the documents",
    "output": "new location to write to",
    "weights": "table of source and weight",
}
OPTION_HELP = {
    **LOCATION_HELP,
    "end_id": "token id that closes a document",
    "k": "hits per query",
    "max_epochs": "most passes over any one source",
    "queries": "table of vec_id and embedding to search for; may be that of --embeddings",
    "scale": "components are multiplied by this and rounded down",
    "seed": "seed of every random choice",
    "sequence_tokens": "length of a training sequence",
    "similarity": "similarity of five-word shingles from which texts are near copies",
    "tokenizer": "file of the tokenizers library; by default byte_bpe_50k.json in $TOKENIZER_DIR",
    "total_share": "words to take, as a multiple of all words",
    "toxic_score": "score from which a document goes",
    "window_words": "shortest passage that counts as repeated",
}


def drop_copies(spark: SparkSession, docs: str, output: str) -> None:
    """Remove exact duplicates, keeping the first document for each distinct text."""
    docs_df = spark.read.parquet(docs)
    filter_kept_documents(docs_df, find_exact_duplicates(docs_df)).write.parquet(output)


def drop_near_copies(
    spark: SparkSession,
    docs: str,
    output: str,
    similarity: float = SimilarityConfig.threshold,
) -> None:
    """Remove near-duplicates, keeping the first document in each cluster."""
    docs_df = spark.read.parquet(docs)
    filter_kept_documents(
        docs_df, cluster_near_duplicates(docs_df, SimilarityConfig(similarity))
    ).write.parquet(output)


def cut_repeats(
    spark: SparkSession,
    docs: str,
    output: str,
    window_words: int = settings.REPEATED_WINDOW_WORDS,
) -> None:
    """Remove repeated passages from the texts, keeping the first occurrence."""
    docs_df = spark.read.parquet(docs)
    replace_texts(
        docs_df, remove_repeated_passages(docs_df, window_words)
    ).write.parquet(output)


def redact(spark: SparkSession, docs: str, output: str) -> None:
    """Replace email addresses, IP addresses, card numbers and phone numbers with their PII type."""
    docs_df = spark.read.parquet(docs)
    replace_texts(docs_df, fit_default_detector(spark).redact(docs_df)).write.parquet(
        output
    )


def drop_toxic(
    spark: SparkSession,
    docs: str,
    labels: str,
    output: str,
    toxic_score: float = settings.TOXICITY_THRESHOLD,
) -> None:
    """Train a toxicity model on the labelled documents, and keep all documents that score below the threshold."""
    docs_df = spark.read.parquet(docs)
    fit_toxicity_model(docs_df, spark.read.parquet(labels)).without_toxic(
        docs_df, toxic_score
    ).write.parquet(output)


def restore_revisits(spark: SparkSession, archives: str, output: str) -> None:
    """Resolve each not-modified revisit record in WARC files to its original response."""
    resolve_revisits(materialize(read_warc(spark, archives))).write.parquet(output)


def search(
    spark: SparkSession,
    queries: str,
    embeddings: str,
    output: str,
    k: int = settings.NEIGHBOURS,
    scale: float = settings.EMBEDDING_SCALE,
) -> None:
    """Find the top-k embeddings by inner product for each query."""
    vector = quantize_vector("embedding", scale).alias("vector")
    vector_dfs = [
        spark.read.parquet(path).select("vec_id", vector)
        for path in (queries, embeddings)
    ]
    find_top_inner_products(*vector_dfs, k).write.parquet(output)


def mix(
    spark: SparkSession,
    docs: str,
    weights: str,
    output: str,
    total_share: float = settings.MIXTURE_CONFIG.total_share,
    max_epochs: float = settings.MIXTURE_CONFIG.max_epochs,
    seed: int = MixtureConfig.seed,
) -> None:
    """Repeat, truncate or drop documents so that each source's share of the words matches its weight."""
    docs_df = spark.read.parquet(docs)
    config = MixtureConfig(total_share, max_epochs, seed=seed)
    build_mixed_documents(
        docs_df, mix_sources(docs_df, spark.read.parquet(weights), config)
    ).write.parquet(output)


def pack_sequences(
    spark: SparkSession,
    docs: str,
    output: str,
    sequence_tokens: int = settings.SEQUENCE_TOKENS,
    end_id: int = settings.SEQUENCE_END_ID,
    tokenizer: str | None = None,
) -> None:
    """Tokenize the documents and pack them into training sequences."""
    pieces_df = tokenize_into_pieces(
        spark.read.parquet(docs), end_id, sequence_tokens, tokenizer
    )
    assemble_sequences(pack(pieces_df, sequence_tokens)).write.parquet(output)


def write_tokens(
    spark: SparkSession,
    docs: str,
    output: str,
    end_id: int = settings.FILE_END_ID,
    tokenizer: str | None = None,
) -> None:
    """Tokenize the documents and write binary token files."""
    write_token_files(spark.read.parquet(docs), output, end_id, tokenizer)
