"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import functions as F

from tests.support import table

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "keep_id",
        "kept",
        "group_size",
        "length",
        "bucket",
        "digit",
        "rest",
        "node",
        "class_id",
        "passages",
        "row",
    ),
    *(
        "score",
        "scan",
        "fold",
        "toxic",
        "size",
        "origin",
        "weight",
        "epoch",
        "count",
        "start",
        "end",
        "kind",
        "a.b",
    ),
)


def generate_text(seed, num_words=60):
    """Generate random text that shares no passage with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfgé", k=2) + rng.choices("aeiou", k=2))
        for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def replace_words(text, *positions):
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"new{i}" if i in positions else word
        for i, word in enumerate(split_words(text))
    )


LONG_TEXT = generate_text("long", 120_000)
EDGE_CASE_ROWS = [
    (None, generate_text("no id"), "web"),
    (-(2**63), None, None),
    (0, "", "web"),
    (1, " \t\n", ""),
    *[(2, generate_text("repeated row"), "web")] * 3,
    (3, "a text that loses to the other of its id", "web"),
    (3, "the greater text of its id", "books"),
    (4, LONG_TEXT, "books"),
    (5, "x" * 100_000, None),
    (6, "日本語 😀 naïve\u00a0café\r\n", "web"),
    (2**63 - 1, LONG_TEXT, "web"),
]
# Expected text per document ID after the operators normalize EDGE_CASE_ROWS.
EDGE_CASE_TEXTS = {
    doc_id: text or "" for doc_id, text, _ in EDGE_CASE_ROWS if doc_id is not None
}


def make_corpus(spark, texts):
    """Create a documents DataFrame from an ID-to-text dict or a list of texts."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return table(spark, "doc_id long, text string", list(rows))


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def odd_corpus(spark):
    """Create a corpus with nulls, empty and very long texts, extreme and duplicate IDs, and clashing column names."""
    return with_clashing_columns(
        table(spark, "doc_id long, text string, source string", EDGE_CASE_ROWS)
    )


def empty_corpus(spark):
    return table(spark, "doc_id long, text string, source string", [])
