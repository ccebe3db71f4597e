"""Tests for encoding, sequence packing and token files, using full-text tokenization as the reference."""

import json
import math
import random
import zlib
from collections import Counter
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fraudlake.errors import StorageError
from fraudlake.llm.tokens.bin_slack import find_min_slack_combination, plan_bins
from fraudlake.llm.tokens.elias_fano import EliasFano, encode_elias_fano
from fraudlake.llm.tokens.encoding import Encoder, read_vocabulary
from fraudlake.llm.tokens.files import (
    TokenFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from fraudlake.llm.tokens.packing import pack, assemble_sequences, tokenize_into_pieces
from fraudlake.session import session_settings
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_corpus,
    empty_corpus,
    odd_corpus,
    generate_text,
)
from tests.support import as_dict, collect_column, table

pytestmark = pytest.mark.usefixtures("tokenizer_files")

FRAGMENTS = [
    *"  \n\t\r\v.,'!<|s1é",
    "the",
    "'ll",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u2003",
    "\u3000",
    "語😀",
    "<|endoftext|>",
]
tricky_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
    min_size=1,
    max_size=12,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_vocabulary())
    return lambda text, end_id: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.fixture(scope="module")
def forgetful_encoder():
    return Encoder(read_vocabulary(), end_id=2, remembered_words=30)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, database=None, max_examples=400)
@given(tricky_texts)
def test_per_word_encoding_matches_full_text_encoding(forgetful_encoder, ids_of, texts):
    assert encode_to_lists(forgetful_encoder, texts) == [
        ids_of(text, 2) for text in texts
    ]


def test_normalizing_tokenizer_encodes_full_texts_and_large_ids_use_four_bytes(ids_of):
    lowercase_config = json.dumps(
        {**json.loads(read_vocabulary()), "normalizer": {"type": "Lowercase"}}
    )
    assert encode_to_lists(Encoder(lowercase_config, 70_000), ["Two  WORDS", ""]) == [
        ids_of("two  words", 70_000),
        [70_000],
    ]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 4), max_size=4),
    st.integers(0, 60),
)
def test_min_slack_combination_is_optimal(available, capacity):
    sums = [
        np.dot(list(available), counts)
        for counts in product(*[range(n + 1) for n in available.values()])
    ]
    combination = find_min_slack_combination(available, capacity)
    assert Counter(combination) <= Counter(available)
    assert sum(Counter(combination).elements()) == max(
        total for total in sums if total <= capacity
    )


def test_min_slack_combination_prefers_first_length_on_ties():
    assert find_min_slack_combination({9: 1, 5: 2, 1: 1}, 10) == {9: 1, 1: 1}
    assert find_min_slack_combination({5: 2, 9: 1, 1: 1}, 10) == {5: 2}


def test_bin_plan_beats_best_fit_and_does_not_grow_with_item_count():
    assert plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10) == [
        ({5: 1, 2: 1, 3: 1}, 1),
        ({4: 1, 3: 2}, 1),
    ]
    available = {length: 10**12 // (50 + length) for length in range(1, 257)}
    plan = plan_bins(available, 256)
    assert len(plan) < 3 * 256
    assert (
        sum(n_bins for _, n_bins in plan)
        < 1.001 * sum(length * count for length, count in available.items()) / 256
    )


def test_packs_pieces_into_sequences_without_gaps(spark):
    rng = random.Random(1)
    lengths = [rng.choice([64, 7, rng.randint(1, 64)]) for _ in range(900)]
    pieces_df = table(
        spark,
        "serial long, length int, offset string",
        [(*piece, "clash") for piece in enumerate(lengths)],
    )
    packed = pack(pieces_df, 64).orderBy("offset").collect()
    sequence_lengths = Counter()
    for piece in packed:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted((piece.serial, piece.length) for piece in packed) == list(
        enumerate(lengths)
    )
    assert max(sequence_lengths.values()) == 64
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(lengths) / 64)


def test_packing_preserves_edge_case_rows_and_splits_only_over_capacity(spark, ids_of):
    expected = Counter()
    for doc_id, text, _ in EDGE_CASE_ROWS[1:]:
        ids = ids_of(text, 2)
        bounds = [0, *reversed(range(len(ids), 0, -1024))]
        expected.update(
            (doc_id, n, start, tuple(ids[start:end]))
            for n, (start, end) in enumerate(pairwise(bounds))
        )
    packed_df = pack(tokenize_into_pieces(odd_corpus(spark), end_id=2))
    sequences = as_dict(assemble_sequences(packed_df), "sequence_id", "ids")
    actual = Counter()
    for piece in packed_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id], "<u2")[
            piece.offset : piece.offset + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(ids.astype("<u4"))
        actual[piece.doc_id, piece.piece, piece.start, tuple(ids.tolist())] += 1
    assert actual == expected


def test_document_at_exact_capacity_is_not_split(spark):
    pieces_df = tokenize_into_pieces(
        make_corpus(spark, [" a" * 7, " a" * 8, " a" * 15]), end_id=2, capacity=8
    )
    assert [row.length for row in pieces_df.orderBy("doc_id", "piece").collect()] == [
        8,
        1,
        8,
        8,
        8,
    ]


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack(tokenize_into_pieces(empty_corpus(spark), end_id=2)).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack(table(spark, "length int", [(0,), (None,), (9,), (8,)]), 8)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), min_size=1).map(sorted))
def test_elias_fano_round_trip(values):
    decoded = EliasFano(encode_elias_fano(np.array(values, np.uint64)))
    assert list(decoded) == decoded.between(0, len(values)).tolist() == values


def test_elias_fano_has_near_optimal_size_and_decodes_across_sample_boundaries():
    values = np.cumsum(
        np.random.default_rng(0).integers(1, 2000, 256 * 40), dtype=np.uint64
    )
    encoded = encode_elias_fano(values)
    assert 8 * len(encoded) / len(values) < 2.2 + math.log2(values[-1] / len(values))
    for start, stop in [
        (0, 0),
        (255, 257),
        (256, 512),
        (700, 9000),
        (len(values) - 1, len(values)),
    ]:
        assert (
            EliasFano(encoded).between(start, stop).tolist()
            == values[start:stop].tolist()
        )


def assert_round_trip(spark, location, texts, tokenize):
    ids_by_doc = {doc_id: tokenize(texts[doc_id], 0) for doc_id in sorted(texts)}
    offsets = dict(
        zip(ids_by_doc, accumulate(map(len, ids_by_doc.values()), initial=0))
    )
    expected = {
        doc_id: (offsets[doc_id], len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, ids in ids_by_doc.items()
    }
    assert (
        as_dict(read_token_files(spark, location), "doc_id", "start", "n_tokens", "ids")
        == expected
    )


def test_multi_file_round_trip_ignores_files_not_in_manifest(spark, tmp_path, ids_of):
    texts = {
        doc_id: generate_text(doc_id, doc_id % 9)
        for doc_id in random.Random(2).sample(range(-(10**6), 10**6), 700)
    }
    output_dir = tmp_path / "with space"
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        write_token_files(
            make_corpus(spark, texts), str(output_dir), end_id=0, file_tokens=2500
        )
    # Simulate a partial file left behind by a lost executor.
    (output_dir / "tokens-lost.bin").write_bytes(b"cut off")
    assert_round_trip(spark, str(output_dir), texts, ids_of)

    first_file, *other_files = collect_column(
        read_manifest(spark, str(output_dir)), "file", "start"
    )
    min_doc_id, second_doc_id = sorted(texts)[:2]
    with TokenFile((output_dir / first_file).as_uri()) as file:
        assert other_files and file.find(second_doc_id).tolist() == file[
            1
        ].tolist() == ids_of(texts[second_doc_id], 0)
        assert np.fromfile(
            output_dir / first_file, "<u2", len(file[0])
        ).tolist() == ids_of(texts[min_doc_id], 0)
        with pytest.raises(KeyError):
            file.find(min_doc_id - 1)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile((output_dir / "tokens-lost.bin").as_uri())
    with pytest.raises(StorageError, match="not empty"):
        write_token_files(make_corpus(spark, texts), str(output_dir), end_id=0)


@pytest.mark.parametrize(
    "rows, texts",
    [(odd_corpus, EDGE_CASE_TEXTS), (empty_corpus, {})],
    ids=["odd", "empty"],
)
def test_token_files_round_trip_edge_case_rows_and_empty_input(
    spark, tmp_path, ids_of, rows, texts
):
    write_token_files(rows(spark), str(tmp_path), end_id=0)
    assert_round_trip(spark, str(tmp_path), texts, ids_of)
