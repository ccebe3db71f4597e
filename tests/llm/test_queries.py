"""Tests for the named queries, run on the sample corpus."""

import re
from collections import Counter

import duckdb
import pytest

from fraudlake.llm import queries, queries_sql
from fraudlake.llm.corpus import SCHEMAS
from fraudlake.sources.tables import table_path
from tests.llm.samples import split_words
from tests.support import as_dict, read_rows

REFERENCE_SQL = {
    queries.exact_dedup: queries_sql.EXACT_DEDUP_SQL,
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP_SQL,
    queries.top_k_search: queries_sql.TOP_INNER_PRODUCTS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(sample_dir, name)).create_view(name)
        expected = connection.sql(REFERENCE_SQL[query])
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_near_dedup_clusters_agree_with_jaccard_similarity(spark, sample_dir):
    words_by_doc = {
        row["doc_id"]: split_words(row["text"].lower())
        for row in read_rows(sample_dir, "documents")
    }
    shingles_by_doc = {
        doc_id: set(zip(*[words[i:] for i in range(5)])) or {tuple(words)}
        for doc_id, words in words_by_doc.items()
    }
    cluster_ids = as_dict(queries.near_dedup(spark, sample_dir), "doc_id", "class_id")
    cluster_sizes = Counter(cluster_ids.values())
    for doc_id, shingles in shingles_by_doc.items():
        overlaps = {
            other_id: len(shingles & other)
            for other_id, other in shingles_by_doc.items()
            if other_id != doc_id
        }
        jaccard = {
            other_id: overlap
            / (len(shingles) + len(shingles_by_doc[other_id]) - overlap)
            for other_id, overlap in overlaps.items()
        }
        assert all(
            cluster_ids[other_id] == cluster_ids[doc_id]
            for other_id in jaccard
            if jaccard[other_id] >= 0.82
        )
        assert cluster_sizes[cluster_ids[doc_id]] == 1 or max(jaccard.values()) >= 0.3


def test_source_mixture_meets_targets_without_python_udfs(spark, sample_dir, capsys):
    mixture_df = queries.source_mixture(spark, sample_dir)
    sampled_words = Counter()
    rows = mixture_df.collect()
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source_size, row.target] += row.taken
    doc_sizes = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_rows(sample_dir, "documents")
    }
    assert {row.doc_id: row.size for row in rows} == doc_sizes
    assert all(
        abs(n_words - target) <= 0.5 and target <= 2 * size
        for (size, target), n_words in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(doc_sizes.values())
    )
    mixture_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.usefixtures("tokenizer_files")
def test_packing_and_token_files_agree_on_every_document_length(spark, sample_dir):
    packed_df = (
        queries.sequence_packing(spark, sample_dir).groupBy("doc_id").sum("length")
    )
    stored_df = queries.token_files(spark, sample_dir)
    assert as_dict(packed_df, "doc_id", "sum(length)") == as_dict(
        stored_df, "doc_id", "n_tokens"
    )
