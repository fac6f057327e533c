from collections import Counter

import pytest
from tokenizers import Tokenizer

from airlake.llm.token_counts import token_counts

SCHEMA = "doc_id long, text string, digest string, n_tokens string"


@pytest.fixture
def docs(spark, odd_texts):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in odd_texts], SCHEMA)


def test_counts_equal_the_tokenizers_library(docs, odd_texts, tokenizer_json, tmp_path):
    library = Tokenizer.from_str(tokenizer_json.content.decode())
    expected = Counter((i, len((t or "").encode()),
                        len(library.encode(t or "", add_special_tokens=False).ids))
                       for i, t in odd_texts)
    got = token_counts(docs, tokenizer_json, str(tmp_path))
    assert Counter(map(tuple, got.collect())) == expected


def test_second_run_encodes_only_new_texts(spark, docs, tokenizer_json, tmp_path):
    token_counts(docs, tokenizer_json, str(tmp_path)).collect()
    folder = f"{tmp_path}/tokenizer={tokenizer_json.version}"
    before = spark.read.parquet(folder).count()
    more = docs.unionByName(spark.createDataFrame([(99, "a new text", "", "")], SCHEMA))
    assert token_counts(more, tokenizer_json, str(tmp_path)).count() == docs.count() + 1
    assert spark.read.parquet(folder).count() == before + 1


def test_empty_table(spark, tokenizer_json, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    assert token_counts(empty, tokenizer_json, str(tmp_path)).collect() == []
