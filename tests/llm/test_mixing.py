"""Test source mixing targets against iterative redistribution, and check invariants of the sampled blocks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fraudlake.llm.mixing import (
    MixtureConfig,
    mix_sources,
    build_mixed_documents,
    permute_index,
    assign_cyclic_weights,
)
from fraudlake.session import SHUFFLE_PARTITIONS, session_settings
from tests.llm.samples import EDGE_CASE_TEXTS, empty_corpus, odd_corpus, split_words
from tests.support import as_dict, collect_column, table

RECIPE = MixtureConfig(total_share=1.5, max_epochs=2, block_words=16, shard_blocks=100)
WEIGHTS = {"": 3, "Z": 1, "a": 2, "é": 3, None: 1}
_rng = random.Random(0)
ROWS = [
    (doc_id, " ".join(f"{doc_id}.{i}" for i in range(_rng.randrange(70))), source, 0)
    for doc_id, source in enumerate(
        _rng.choices(list(WEIGHTS), [1, 10, 5, 3, 4], k=300)
    )
]
SOURCE_WORD_COUNTS = {
    source: sum(len(split_words(row[1])) for row in ROWS if row[2] == source)
    for source in WEIGHTS
}


def compute_expected_targets():
    capped = {}
    while True:
        uncapped = WEIGHTS.keys() - capped
        scale = (1.5 * sum(SOURCE_WORD_COUNTS.values()) - sum(capped.values())) / sum(
            map(WEIGHTS.get, uncapped)
        )
        newly_capped = {
            source: 2 * SOURCE_WORD_COUNTS[source]
            for source in uncapped
            if scale * WEIGHTS[source] > 2 * SOURCE_WORD_COUNTS[source]
        }
        if not newly_capped:
            return {
                **capped,
                **{source: scale * WEIGHTS[source] for source in uncapped},
            }
        capped.update(newly_capped)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, "doc_id long, text string, source string, n_chars long", ROWS)


@pytest.fixture(scope="module")
def mixture(docs):
    return mix_sources(docs, assign_cyclic_weights(docs, (3, 1, 2)), RECIPE)


@pytest.fixture(scope="module")
def pieces(mixture):
    return mixture.pieces.collect()


def count_sampled_words(pieces):
    return Counter(
        f"{piece.doc_id}.{piece.first_word + i}"
        for piece in pieces
        for i in range(piece.n_words)
    )


def test_sources_meet_targets_within_max_epochs(mixture, pieces):
    assert as_dict(mixture.sources, "source", "weight") == WEIGHTS
    assert as_dict(mixture.sources, "source", "target") == pytest.approx(
        compute_expected_targets()
    )
    sampled_counts = {
        source: sum(piece.n_words for piece in pieces if piece.source == source)
        for source in WEIGHTS
    }
    assert sampled_counts == pytest.approx(compute_expected_targets(), abs=0.5)
    assert set(count_sampled_words(pieces).values()) == {1, 2}


def test_blocks_are_full_and_shards_approximate_target_proportions(pieces):
    block_sizes, block_sources = Counter(), {}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == block_sizes[piece.shard, piece.slot]
        assert (
            block_sources.setdefault((piece.shard, piece.slot), piece.source)
            == piece.source
        )
        block_sizes[piece.shard, piece.slot] += piece.n_words
    assert max(block_sizes.values()) == 16
    assert sum(num_words < 16 for num_words in block_sizes.values()) <= 2 * len(WEIGHTS)
    z_block_counts = Counter(
        shard for (shard, _), source in block_sources.items() if source == "Z"
    )
    z_proportion = compute_expected_targets()["Z"] / sum(
        compute_expected_targets().values()
    )
    assert [z_block_counts[shard] for shard in range(6)] == pytest.approx(
        [100 * z_proportion] * 6, abs=15
    )
    assert len({z_block_counts[shard] for shard in range(6)}) > 1


def test_mixing_is_deterministic_across_partitionings(spark, docs, pieces, either_plan):
    with session_settings(spark, {SHUFFLE_PARTITIONS: "3"}):
        rerun_pieces = mix_sources(
            docs.repartition(5), assign_cyclic_weights(docs, (3, 1, 2)), RECIPE
        ).pieces.collect()
    assert set(rerun_pieces) == set(pieces)


def test_mixed_documents_contain_exactly_the_sampled_words(docs, mixture, pieces):
    mixed_df = build_mixed_documents(docs, mixture)
    rows = mixed_df.collect()
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(
        word for row in rows for word in split_words(row.text)
    ) == count_sampled_words(pieces)
    excerpts = [row for row in rows if row.text != ROWS[row.doc_id][1]]
    assert excerpts and all(
        row.text in ROWS[row.doc_id][1] and row.n_chars == len(row.text)
        for row in excerpts
    )


@pytest.mark.parametrize("size", [1, 2, 97])
def test_permute_index_produces_key_dependent_permutation(spark, size):
    permuted_df = spark.range(size).withColumns(
        {key: permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in "ab"}
    )
    assert (
        collect_column(permuted_df, "a")
        == collect_column(permuted_df, "b")
        == list(range(size))
    )
    assert permuted_df.filter("a = b OR a = id").count() <= max(2, size / 10)


def test_handles_edge_case_rows_and_missing_source_weights(spark):
    docs = odd_corpus(spark)
    weights_df = table(
        spark,
        "source string, weight int",
        [("web", 1), ("web", 1), (None, 1), ("", None), ("other", 9)],
    )
    mixed_df = build_mixed_documents(
        docs, mix_sources(docs, weights_df, MixtureConfig(total_share=9, max_epochs=2))
    )
    assert mixed_df.columns == docs.columns
    expected = {(doc_id, EDGE_CASE_TEXTS[doc_id]): 2 for doc_id in (2, 5, 6, 2**63 - 1)}
    assert Counter((row.doc_id, row.text) for row in mixed_df.collect()) == expected


def test_handles_empty_input(spark):
    docs = empty_corpus(spark)
    assert build_mixed_documents(
        docs, mix_sources(docs, assign_cyclic_weights(docs, [1]))
    ).isEmpty()
