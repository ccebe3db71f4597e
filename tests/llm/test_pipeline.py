"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fraudlake.llm.corpus import SCHEMAS
from fraudlake.llm.tokens.encoding import read_vocabulary
from fraudlake.storage import materialize
from tests.llm.samples import replace_words, odd_corpus, generate_text, split_words
from tests.llm.test_toxicity import generate_toxic_text
from tests.support import write_landing_file

pytestmark = pytest.mark.usefixtures("tokenizer_files")

CLEAN = {doc_id: generate_text(doc_id, 100) for doc_id in range(120)}
TOXIC = {doc_id: generate_toxic_text(doc_id) for doc_id in range(200, 260)}
DUPLICATES = {
    300: CLEAN[0].replace(" ", "\n"),
    301: replace_words(CLEAN[1], 50),
    302: replace_words(CLEAN[1], 0, 50, 99),
}


@pytest.fixture
def tables(tmp_path):
    def write_tables(texts):
        rows = [
            (doc_id, text, "en", "ab"[doc_id % 2], len(text))
            for doc_id, text in texts.items()
        ]
        write_landing_file(tmp_path / "documents.parquet", SCHEMAS["documents"], rows)
        write_landing_file(
            tmp_path / "labels.parquet",
            SCHEMAS["labels"],
            [(n, None, int(n in TOXIC)) for n in texts if n % 7],
        )
        return str(tmp_path)

    return write_tables


def test_packs_only_clean_deduplicated_documents_at_target_word_counts(spark, tables):
    pieces = corpus_pipeline.run(
        spark, tables({**CLEAN, **TOXIC, **DUPLICATES})
    ).collect()
    tokenizer = Tokenizer.from_str(read_vocabulary())
    words_per_source = Counter()
    sequence_lengths = Counter()
    for piece in pieces:
        *token_ids, eos_id = np.frombuffer(piece.ids, "<u2").tolist()
        assert eos_id == 2 and tokenizer.decode(token_ids) in CLEAN[piece.doc_id]
        words_per_source["ab"[piece.doc_id % 2]] += len(
            split_words(tokenizer.decode(token_ids))
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert words_per_source == {"a": 2 * 6000, "b": 6000}
    assert max(sequence_lengths.values()) <= 1024


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tables):
    input_dir = tables({})
    docs = odd_corpus(spark)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs, input_dir))
        assert name == "packing" or result_df.dtypes == docs.dtypes
        ids_by_stage[name] = {
            row.doc_id for row in result_df.select("doc_id").collect()
        }
    assert (
        ids_by_stage["toxicity"]
        == ids_by_stage["packing"]
        == {-(2**63), *range(7), 2**63 - 1}
    )
    assert ids_by_stage["exact_dedup"] == {-(2**63), 1, 2, 3, 4, 5, 6}
    assert ids_by_stage["near_dedup"] == {-(2**63), 2, 3, 4, 5, 6}
    assert ids_by_stage["mixing"] == {2, 3, 4, 5, 6, 2**63 - 1}


def test_empty_input_produces_no_sequences(spark, tables):
    assert corpus_pipeline.run(spark, tables({})).isEmpty()
