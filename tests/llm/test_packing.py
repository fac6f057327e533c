import numpy as np
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from airlake.llm.packing import pack, pack_documents, piece_cost


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 60), max_size=40))
def test_every_token_has_one_place(lengths):
    capacity = 16
    pieces = pack(lengths, capacity)
    tokens = sorted((p.document, p.start + i) for p in pieces for i in range(p.length))
    assert tokens == [(d, i) for d, n in enumerate(lengths) for i in range(n)]
    places = sorted((p.sequence, p.offset + i) for p in pieces for i in range(p.length))
    used: dict[int, int] = {}
    for sequence, offset in places:
        assert offset == used.get(sequence, 0)
        used[sequence] = offset + 1
    assert max(used.values(), default=0) <= capacity
    assert len(used) == -(-sum(lengths) // capacity)


def test_sequences_cost_about_the_same():
    lengths = np.random.default_rng(0).integers(20, 1000, 2000).tolist()
    costs: dict[int, float] = {}
    for p in pack(lengths, 1024):
        costs[p.sequence] = costs.get(p.sequence, 0) + piece_cost(p.length, 1024)
    values = np.array(list(costs.values()))
    assert values.std() / values.mean() < 0.2


def test_documents(spark, odd_texts, tokenizer_json):
    docs = spark.createDataFrame([(i, t, 1) for i, t in odd_texts], "doc_id long, text string, length int")
    library = Tokenizer.from_str(tokenizer_json.content.decode())
    rows = pack_documents(docs.filter("doc_id not in (7, 10)").coalesce(1), tokenizer_json, capacity=64).collect()
    texts = {i: t for i, t in odd_texts if i is not None}
    for doc_id in {r.doc_id for r in rows}:
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert {r.doc_tokens for r in own} == {len(ids)}
    assert pack_documents(docs, tokenizer_json).agg({"length": "sum"}).first()[0] > 0
    assert pack_documents(docs.limit(0), tokenizer_json).collect() == []
