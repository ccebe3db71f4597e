"""Encode text as token IDs using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from fraudlake.errors import StorageError
from fraudlake.llm.arrays import (
    WHITESPACE,
    to_bytes_and_offsets,
    sizes_to_offsets,
    from_bytes_and_offsets,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# The lookup cost per chunk grows with the word cache size, so use larger chunks than elsewhere to amortize it.
ENCODER_CHUNK_BYTES = 4 << 20

_WORDS_PER_CALL = 512
_SPACE = 1
_BREAK = 2
_VISIBLE = 4
_LETTER = 8
_PUNCTUATION = 16
# UTF-8 leading bytes that never start a whitespace character. 0xC2 and 0xE1 to 0xE3 can, so they are excluded.
_VISIBLE_FIRST_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer file, by default from ``$TOKENIZER_DIR``. Executors do not need access to the file."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise StorageError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
        )
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


class Encoder:
    """Encodes texts to the same IDs as the tokenizer, without special tokens, and appends ``end_id`` to each.

    A byte-level tokenizer never merges across words, and most words in a corpus repeat. Each distinct word is
    therefore tokenized once and texts are assembled from the cached IDs, which is several times faster.
    Other tokenizers fall back to encoding each text in full.
    """

    def __init__(self, vocabulary: str, end_id: int, remembered_words: int = 1 << 19):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._end_id = end_id
        self._remembered_words = remembered_words
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        token_to_id = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self.id_type = np.dtype(
            "<u2" if max(len(self._token_bytes) - 1, end_id) < 1 << 16 else "<u4"
        )
        self._byte_classes = _byte_classes(self._tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, self.id_type)
        self._id_offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, in the narrowest dtype that fits, and the offsets of the texts."""
        ids, offsets = (
            self._by_word(texts) if self._byte_classes else self._whole(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, self.id_type) for encoding in encodings]
        return np.concatenate(ids), sizes_to_offsets(np.array(list(map(len, ids))))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_bytes_and_offsets(texts)
        boundaries = _find_word_boundaries(
            np.frombuffer(data.translate(self._byte_classes), np.uint8), text_offsets
        )
        cache_indices = self._look_up(
            from_bytes_and_offsets(data, boundaries, pa.string())
        )
        starts = self._id_offsets[cache_indices]
        token_counts = self._id_offsets[cache_indices + 1] - starts
        offsets = sizes_to_offsets(token_counts)
        ids = self._ids[
            np.repeat(starts - offsets[:-1], token_counts) + np.arange(offsets[-1])
        ]
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, tokenizing and caching any new words."""
        # Frequent words tend to appear early, so evict the most recently added entries.
        n_cached = min(len(self._words), self._remembered_words)
        encoded = pa.concat_arrays([self._words[:n_cached], words]).dictionary_encode()
        self._words, new_words = encoded.dictionary, encoded.dictionary[n_cached:]
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = np.concatenate([self._ids[:0], *map(self._tokenize_words, batches)])
        ends = np.searchsorted(
            sizes_to_offsets(self._token_bytes[new_ids]),
            np.cumsum(pc.binary_length(new_words).to_numpy()),
        )
        n_cached_ids = self._id_offsets[n_cached]
        self._ids = np.concatenate([self._ids[:n_cached_ids], new_ids])
        self._id_offsets = np.concatenate(
            [self._id_offsets[: n_cached + 1], n_cached_ids + ends]
        )
        return encoded.indices.to_numpy()[n_cached:]

    def _tokenize_words(self, words: pa.Array) -> np.ndarray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        [encoding] = self._tokenizer.encode_batch_fast(
            [word_list], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type)


def make_encoder_factory(
    spark: SparkSession, end_id: int, tokenizer_path: str | None = None
) -> Callable[[], Encoder]:
    """Return an encoder factory for tasks. Tasks on the same Python worker share one encoder and its cache."""
    # A worker reuses its copy of a broadcast value across tasks and releases it when the job ends.
    broadcast_state = spark.sparkContext.broadcast(
        {"vocabulary": read_vocabulary(tokenizer_path)}
    )

    def get_or_create_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["vocabulary"], end_id
            )
        return broadcast_state.value["encoder"]

    return get_or_create_encoder


def _byte_classes(tokenizer: Tokenizer) -> bytes | None:
    """Return the class bitmask of each byte value, or None if splitting into words is unsafe for this tokenizer."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    reserved_bytes = sorted(
        {byte for token in added_tokens for byte in token.content.encode()}
    )
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and tokenizer.normalizer is None
    )
    if (
        not is_byte_level
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
    ):
        return None
    if any(tokenizer.token_to_id(byte) is None for byte in pre_tokenizer.alphabet()):
        return None
    if any(t.lstrip or t.rstrip or t.single_word for t in added_tokens) or not all(
        0x21 <= b < 0x7F for b in reserved_bytes
    ):
        return None
    classes = np.zeros(256, np.uint8)
    classes[list(WHITESPACE)] = _BREAK
    classes[ord(" ")] = _SPACE
    classes[
        np.setdiff1d(
            _VISIBLE_FIRST_BYTES, [ord(token.content[0]) for token in added_tokens]
        )
    ] = _VISIBLE
    classes[list(string.ascii_letters.encode())] |= _LETTER
    classes[
        np.setdiff1d(list(string.punctuation.encode()), reserved_bytes)
    ] |= _PUNCTUATION
    return classes.tobytes()


def _find_word_boundaries(classes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the byte-level regex always splits, regardless of surrounding context.

    Splits occur before the last whitespace character preceding a word, also after that character unless it is
    a space, and between a letter and following punctuation.
    """
    left, right = classes[:-1], classes[1:]
    is_boundary = np.zeros(len(classes) + 1, bool)
    is_boundary[text_offsets] = True
    precedes_word = (right & _VISIBLE > 0) & ~is_boundary[1:-1]
    is_boundary[:-2] |= precedes_word & (left & (_SPACE | _BREAK) > 0)
    is_boundary[1:-1] |= precedes_word & (left == _BREAK) | (left & _LETTER > 0) & (
        right & _PUNCTUATION > 0
    )
    return np.flatnonzero(is_boundary)
