import numpy as np
from pyspark.sql import functions as F

from airlake.llm import neighbour_graph
from airlake.llm.neighbour_graph import Graph, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def clustered(count: int, seed: int) -> np.ndarray:
    draw = np.random.default_rng(seed)
    return (draw.normal(0, 1, (30, 24))[draw.integers(0, 30, count)] + draw.normal(0, 0.4, (count, 24))).astype(np.float32)


def brute_force(rows: dict[int, np.ndarray], query: int, k: int) -> list[tuple[int, float]]:
    scores = [(-float(rows[query].astype(float) @ v.astype(float)), i) for i, v in rows.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_graph_recall():
    vectors = clustered(6000, 1)
    vectors = np.hstack([vectors, np.sqrt((vectors ** 2).sum(1).max() - (vectors ** 2).sum(1, keepdims=True) + 1e-6)])
    graph = Graph.build(vectors)
    assert [len(layer) for layer in graph.layers] == [6000, 375]
    queries = np.pad(clustered(200, 2), ((0, 0), (0, 1)))
    found = graph.search(queries)[:, :20]
    true = np.argsort(-(queries @ vectors.T), axis=1)[:, :20]
    assert np.mean([len(set(f) & set(t)) / 20 for f, t in zip(found.tolist(), true.tolist())]) > 0.95


def test_neighbours_over_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "SHARD_VECTORS", 700)
    rows = dict(enumerate(clustered(2000, 3)))
    rows |= {i: rows[40] for i in range(2000, 2100)}            # a hundred equal vectors
    data = [(i, v.tolist(), None) for i, v in rows.items()]
    odd = [[0.0] * 24, None, [float("nan")] * 24, [None] * 24, [float("inf")] * 24, [1.0], []]
    data += [(5000 + i * 20, v, "odd") for i, v in enumerate(odd)] + [(None, [1.0] * 24, "no id")]
    found = nearest_neighbours(spark.createDataFrame(data, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    by_query: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(by_query) == {i for i in rows if i % 20 == 0}
    hits = 0
    for query, got in by_query.items():
        assert len(got) == 20 and got == sorted(got, key=lambda x: (-x[1], x[0]))
        hits += len({i for i, _ in got} & {i for i, _ in brute_force(rows, query, 20)})
        for i, score in got:
            assert abs(score - rows[query].astype(float) @ rows[i].astype(float)) < 1e-9
    assert hits / (20 * len(by_query)) > 0.95


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(20, [1.0, 2.0], ""), (1, [3.0, 1.0], ""), (2, [1.0, 0.0], "")], SCHEMA)
    found = nearest_neighbours(few, F.col("vec_id") % 20 == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(20, 1, 1, 5.0), (20, 2, 2, 1.0)]
    assert nearest_neighbours(few.limit(0), F.col("vec_id") % 20 == 0).collect() == []
