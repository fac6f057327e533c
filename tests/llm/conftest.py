"""Fixtures of the corpus operators: tokenizer files and a cluster-like work folder."""

from __future__ import annotations

import os

import pytest

from airlake.llm.tokenizer_files import TokenizerFile


@pytest.fixture(scope="session")
def tokenizer_json() -> TokenizerFile:
    return TokenizerFile.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents with odd content: null, empty, long, repeated, special strings."""
    return [(1, "It's a test, isn't it? I'll say 'so'."), (2, None), (3, ""), (4, "  \n\t "),
            (5, "x" * 30000), (6, "a <|endoftext|> b"), (7, "naïve café 漢字 😀 ٣٤"),
            (7, "naïve café 漢字 😀 ٣٤"), (8, " " * 25000 + "end"), (None, "no id"),
            (9, "word " * 4000), (10, "''s 're\n's  'll! 12's"), (10, "same id, other text")]
