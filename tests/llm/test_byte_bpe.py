import os
import random

import pytest
import tiktoken

from airlake.llm.byte_bpe import Codec, Ranks, encode_documents, scan_states, segments, _step
from airlake.llm.tokenizer_files import SPLIT_PATTERN


@pytest.fixture(scope="module")
def ranks() -> Ranks:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return Ranks.parse(file.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={t: i for i, t in enumerate(ranks.tokens)})


def test_scan_equals_step_by_step():
    import numpy as np
    kinds = np.random.default_rng(0).integers(0, 11, 5000).astype(np.uint8)
    state, expected = 0, []
    for kind in kinds.tolist():
        state = _step(state, kind)
        expected.append(state)
    assert scan_states(kinds).tolist() == expected


def test_ids_and_offsets_equal_the_tiktoken_library(ranks, library):
    codec, draw = Codec(ranks), random.Random(1)
    letters = [*"'strevlmd1é!a漢😀S", " ", " ", " ", "\n", "\t", " "]
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 15))) for _ in range(3000)]
    texts += ["a" * 3000, "'" * 900, "".join(draw.choices("abcdef", k=9000)), "", " " * 700 + "x"]
    ids, offsets, at = codec.encode(texts)
    for i, text in enumerate(texts):
        own = ids[at[i]:at[i + 1]]
        assert own.tolist() == library.encode_ordinary(text)
        assert codec.decode(own) == text.encode()
        starts = [0]
        for token in own.tolist():
            starts.append(starts[-1] + len(codec.tokens[token]))
        assert offsets[at[i]:at[i + 1]].tolist() == starts[:-1]


def test_segments_keep_the_ids(ranks, library):
    text = "It's  a   long text, isn't it?\n\n 12 apples " * 50
    parts = segments(text, 37)
    assert len(parts) > 20 and "".join(parts) == text
    assert [i for p in parts for i in library.encode_ordinary(p)] == library.encode_ordinary(text)


def test_documents(spark, odd_texts, ranks, library):
    docs = spark.createDataFrame([(i, t, 0) for i, t in odd_texts], "doc_id long, text string, ids int")
    got = sorted((r.doc_id or 0, list(r.ids)) for r in encode_documents(docs, ranks).collect())
    assert got == sorted((i or 0, library.encode_ordinary(t or "")) for i, t in odd_texts)
    assert encode_documents(docs.limit(0), ranks).collect() == []
