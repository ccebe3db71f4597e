"""End-to-end tests for the corpus CLI commands. The email address is fictitious."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from fraudlake.llm.__main__ import main
from fraudlake.llm.corpus import SCHEMAS
from fraudlake.llm.tokens.encoding import read_vocabulary
from fraudlake.llm.tokens.files import read_token_files
from tests.llm.samples import replace_words, generate_text
from tests.llm.test_revisits import NOT_MODIFIED, make_warc_record
from tests.support import as_dict, collect_column, write_landing_file


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the command's output path."""

    def run_command(command_line):
        argv = command_line.replace("~", str(tmp_path)).split()
        assert main(argv) == 0
        return argv[argv.index("--output") + 1]

    return run_command


@pytest.mark.usefixtures("tokenizer_files")
def test_chained_commands_produce_sequences_and_token_files(spark, tmp_path, run):
    base_text = generate_text(0, 100)
    texts = [
        base_text,
        base_text,
        replace_words(base_text, 50),
        f"Mail jo@example.org. {base_text[:200]}",
    ]
    write_landing_file(
        tmp_path / "raw",
        SCHEMAS["documents"],
        [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)],
    )
    write_landing_file(tmp_path / "labels", SCHEMAS["labels"], [(0, 1, 0)])
    write_landing_file(
        tmp_path / "weights", "source string, weight double", [("web", 1.0)]
    )
    docs_path = run("drop-toxic --docs ~/raw --labels ~/labels --output ~/polite")
    for command in ("drop-copies", "drop-near-copies", "cut-repeats", "redact"):
        docs_path = run(f"{command} --docs {docs_path} --output ~/{command}")
    cleaned = as_dict(
        spark.read.parquet(docs_path), "doc_id", "text", "lang", "n_chars"
    )
    assert cleaned == {
        0: (base_text, "en", len(base_text)),
        3: ("Mail <EMAIL>. ", "en", 14),
    }

    mixed_path = run(
        f"mix --docs {docs_path} --weights ~/weights --total-share 2 --output ~/mixed"
    )
    [sequence] = spark.read.parquet(
        run(f"pack-sequences --docs {mixed_path} --output ~/sequences")
    ).collect()
    decoded = Tokenizer.from_str(read_vocabulary()).decode(
        np.frombuffer(sequence.ids, "<u2").tolist()
    )
    assert (sequence.doc_ids, decoded) == (
        [0, 0, 3, 3],
        f"{base_text}#" * 2 + "Mail <EMAIL>. #" * 2,
    )
    tokens_df = read_token_files(
        spark, run(f"write-tokens --docs {docs_path} --output ~/tokens")
    )
    assert as_dict(tokens_df, "doc_id", "start") == {0: 0, 3: sequence.offsets[1]}


def test_search_returns_nearest_embeddings(spark, tmp_path, run):
    write_landing_file(
        tmp_path / "vectors",
        SCHEMAS["embeddings"],
        [(n, [x], 0) for n, x in enumerate([0.5, 1.0, -1.0])],
    )
    hits_df = spark.read.parquet(
        run(
            "search --queries ~/vectors --embeddings ~/vectors --k 1 --scale 2 --output ~/hits"
        )
    )
    assert as_dict(hits_df, "query_id", "vec_id", "score") == {
        0: (1, 2),
        1: (0, 2),
        2: (0, -2),
    }


def test_restore_revisits_recovers_original_payload(spark, tmp_path, run):
    response = make_warc_record("page", "response", 1, b"HTTP/1.1 200\r\n\r\nbody")
    revisit = make_warc_record(
        "again",
        "revisit",
        2,
        b"HTTP/1.1 304\r\n\r\n",
        f"WARC-Profile: {NOT_MODIFIED}\r\n",
    )
    (tmp_path / "crawl.warc").write_bytes(response + revisit)
    restored_df = spark.read.parquet(
        run("restore-revisits --archives ~/crawl.warc --output ~/pages")
    )
    assert collect_column(restored_df, "payload") == [b"body"]
