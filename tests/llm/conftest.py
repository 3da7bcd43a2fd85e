from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("set TOKENIZER_DIR to the folder holding the tokenizer files")
    return folder


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; ids count from 1."""

    def build(texts, sources=None):
        sources = sources or [f"s{i}" for i in range(len(texts))]
        rows = [(i + 1, t, "en", s, len(t or "")) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build
