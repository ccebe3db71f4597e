"""Build packed training sequences from raw documents: filter toxicity, deduplicate, mix sources and pack.

    python corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every stage except the
last preserves its input schema, including extra columns. All stages treat null text as empty, drop rows with a
null ``doc_id``, and return no rows for empty input. Up to the mixing stage, rows sharing a ``doc_id`` count as one
document. Mixing then intentionally upsamples documents, and every row it outputs is packed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from fraudlake.llm import settings
from fraudlake.llm.corpus import load_table, filter_kept_documents, workspace
from fraudlake.llm.dedup.exact import find_exact_duplicates
from fraudlake.llm.dedup.near import cluster_near_duplicates
from fraudlake.llm.mixing import (
    mix_sources,
    build_mixed_documents,
    assign_cyclic_weights,
)
from fraudlake.llm.tokens.packing import pack, tokenize_into_pieces
from fraudlake.llm.toxicity.model import fit_toxicity_model, is_held_out
from fraudlake.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the ``labels`` table."""
    model = fit_toxicity_model(
        docs, load_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return model.without_toxic(docs, settings.TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the lowest id."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest id in each cluster."""
    return filter_kept_documents(
        docs, cluster_near_duplicates(docs, settings.NEAR_DEDUP_CONFIG)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source meets its target word count."""
    return build_mixed_documents(
        docs,
        mix_sources(
            docs,
            assign_cyclic_weights(docs, settings.SOURCE_WEIGHTS),
            settings.MIXTURE_CONFIG,
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into chunks and assign each chunk a training sequence and a position within it."""
    return pack(
        tokenize_into_pieces(docs, settings.SEQUENCE_END_ID, settings.SEQUENCE_TOKENS),
        settings.SEQUENCE_TOKENS,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with workspace(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new location for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output
    )
