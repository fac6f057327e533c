import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from airlake.llm.training_shards import read_sequences, slots, write_training_shards

SMALL = {"sequence_tokens": 16, "shard_sequences": 50}


@pytest.mark.parametrize("total", [1, 2, 3, 64, 1000, 4097])
def test_slots_are_a_keyed_permutation(total):
    one, other = (slots(np.arange(total), total, key) for key in (1, 2))
    assert sorted(one.tolist()) == list(range(total))
    assert total < 64 or (one != other).mean() > 0.9


def test_shards_hold_every_token_once(spark, odd_texts, tokenizer_json, tmp_path):
    docs = spark.createDataFrame([(i, t, 1) for i, t in odd_texts] * 3, "slot long, text string, shard int")
    rows = sorted(write_training_shards(docs, tokenizer_json, str(tmp_path), **SMALL).collect())
    assert [r.slot for r in rows] == list(range(len(rows)))
    read = list(read_sequences(str(tmp_path), 0, len(rows), **SMALL))
    assert [zlib.crc32(r.tobytes()) for r in read] == [r.crc32 for r in rows]
    library = Tokenizer.from_str(tokenizer_json.content.decode())
    ids = [i for _, t in odd_texts * 3 for i in [*library.encode(t or "", add_special_tokens=False).ids, 0]]
    kept = np.concatenate([r[:row.n_tokens] for r, row in zip(read, rows)])
    assert sorted(kept.tolist()) == sorted(ids)
    again = [r.tolist() for r in read_sequences(str(tmp_path), 77, 60, **SMALL)]
    assert again == [r.tolist() for r in read[77:137]]


def test_empty_table(spark, tokenizer_json, tmp_path):
    assert write_training_shards(spark.createDataFrame([], "text string"), tokenizer_json, str(tmp_path)).collect() == []


def test_ids_must_fit_their_type(spark, tokenizer_json, tmp_path):
    docs = spark.createDataFrame([("token ids of many words",)], "text string")
    with pytest.raises(Exception, match="doesn't fit the id_type u1"):
        write_training_shards(docs, tokenizer_json, str(tmp_path), id_type="u1", **SMALL)
