"""Additional fixtures for the corpus operator tests."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_files():
    """Skip unless ``TOKENIZER_DIR`` is set, since the public vocabularies are not included in the repository."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizer files")
