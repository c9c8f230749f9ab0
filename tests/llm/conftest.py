"""Helpers for tests of the corpus operators. All texts in these tests are made up."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts or (doc_id, text) pairs, with columns whose names clash with the operators' own."""

    def make(rows):
        pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
        full = [(doc_id, text, "en", "host", 0, 1, "x") for doc_id, text in pairs]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, shard int, spans string")

    return make


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return os.path.join(folder, "word_bpe_49k.json")
