"""Approximate nearest neighbours by inner product: a layered small-world graph for each shard.

Vectors are dealt to shards by hash, and each shard gets a graph of its own. Upper layers
hold ever fewer vectors, and each layer links a vector to near ones in different directions.
A search walks down the layers and keeps the best vectors met so far. Layers are flat
arrays of neighbour numbers: layer ``l`` has the shard's first ``sizes[l]`` vectors.

One more component gives all vectors the same length, so that the nearest on the sphere
are those with the largest inner product. Insertion and search handle many vectors in step.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.llm.workspace import Workspace

LINKS = 16                  # of a vector in upper layers; twice as many in the lowest
LAYER_SHARE = 16            # a layer has so many times the vectors of the next one
BUILD_WIDTH, SEARCH_WIDTH = 64, 128     # vectors that a search keeps
BATCH = 256                 # vectors inserted or searched at the same time
SHARD_VECTORS = 20_000


def spread_choice(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, links: int) -> np.ndarray:
    """For each row, up to ``links`` of its candidates, nearest first, that aren't nearer to a chosen one.

    ``ids`` are candidates (-1: none) and ``near`` how near they are. Places left over go to the
    nearest candidates that were passed over.
    """
    order = np.argsort(-near, axis=1, kind="stable")
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    own = vectors[ids]
    between = own @ own.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, bool)
    closest = np.full(ids.shape, -np.inf, np.float32)       # to any chosen one
    count = np.zeros(len(ids), int)
    for c in range(ids.shape[1]):
        take = (ids[:, c] >= 0) & (near[:, c] > closest[:, c]) & (count < links)
        chosen[:, c] = take
        count += take
        closest = np.where(take[:, None], np.maximum(closest, between[:, c]), closest)
    rank = np.where(ids < 0, 2, np.where(chosen, 0, 1))
    best = np.argsort(rank, axis=1, kind="stable")[:, :links]
    out = np.take_along_axis(ids, best, 1)
    return np.pad(out, ((0, 0), (0, links - out.shape[1])), constant_values=-1)


def walk(vectors: np.ndarray, layer: np.ndarray, queries: np.ndarray, entries: np.ndarray,
         width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest vectors that each query meets in a layer, nearest first (-1: none)."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(layer) + 1), bool)   # the last column stands for -1
    ids = np.full((len(queries), width), -1)
    near = np.full((len(queries), width), -np.inf, np.float32)
    ids[:, 0], near[:, 0] = entries, np.einsum("bd,bd->b", queries, vectors[entries])
    seen[rows[:, 0], entries] = seen[:, -1] = True
    open_ = ids >= 0
    step = min(4, width)
    active = rows[:, 0]
    while len(active):
        # Follow the links of the nearest vectors not followed yet.
        part = np.where(open_[active], near[active], -np.inf)
        to = np.argpartition(-part, step - 1, axis=1)[:, :step] if step < width else np.argsort(-part, axis=1)
        real = np.take_along_axis(part, to, 1) > -np.inf
        open_[active[:, None], to] = False
        found = layer[np.where(real, ids[active[:, None], to], 0)]
        found = np.where(real[:, :, None], found, -1).reshape(len(active), -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found = np.where(seen[active[:, None], found], -1, found)
        seen[active[:, None], found] = True
        how = np.einsum("bd,bcd->bc", queries[active], vectors[found])
        how[found < 0] = -np.inf
        all_ids = np.concatenate([ids[active], found], axis=1)
        all_near = np.concatenate([near[active], how], axis=1)
        all_open = np.concatenate([open_[active], found >= 0], axis=1)
        best = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        ids[active] = np.take_along_axis(all_ids, best, 1)
        near[active] = np.take_along_axis(all_near, best, 1)
        open_[active] = np.take_along_axis(all_open, best, 1)
        active = active[open_[active].any(axis=1)]
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


@dataclass
class Graph:
    vectors: np.ndarray             # of equal length
    layers: list[np.ndarray]        # lowest first

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        graph, size = cls(np.ascontiguousarray(vectors, np.float32), []), len(vectors)
        sizes = [size]
        while sizes[-1] > 4 * BATCH:
            sizes.append(sizes[-1] // LAYER_SHARE)
        for level in reversed(range(len(sizes))):
            links = LINKS * (2 if level == 0 else 1)
            graph.layers.insert(0, np.full((sizes[level], links), -1))
            for low in range(0, sizes[level], BATCH):
                graph._insert(low, min(low + BATCH, sizes[level]))
        return graph

    def _enter(self, queries: np.ndarray) -> np.ndarray:
        """Where to enter the lowest layer there is, found in those above it."""
        entries = np.zeros(len(queries), int)
        for layer in reversed(self.layers[1:]):
            entries = walk(self.vectors, layer, queries, entries, 4)[0][:, 0]
        return entries

    def _insert(self, low: int, high: int) -> None:
        layer, new = self.layers[0], np.arange(low, high)
        own = self.vectors[low:high]
        near = own @ own.T
        np.fill_diagonal(near, -np.inf)
        ids = np.broadcast_to(new, near.shape).copy()
        ids[near == -np.inf] = -1
        if len(new) > BUILD_WIDTH:
            best = np.argpartition(-near, BUILD_WIDTH, axis=1)[:, :BUILD_WIDTH]
            ids, near = np.take_along_axis(ids, best, 1), np.take_along_axis(near, best, 1)
        if low:
            entries = self._enter(own)
            entries[entries >= low] = 0
            met = walk(self.vectors, layer[:low], own, entries, BUILD_WIDTH)
            ids, near = np.concatenate([ids, met[0]], axis=1), np.concatenate([near, met[1]], axis=1)
        layer[low:high, :LINKS] = spread_choice(self.vectors, ids, near, LINKS)
        self._link_back(np.repeat(new, LINKS), layer[low:high, :LINKS].ravel())

    def _link_back(self, sources: np.ndarray, targets: np.ndarray) -> None:
        """Offers every source to its target, which keeps the best spread of its links."""
        layer = self.layers[0]
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        if not len(targets):
            return
        order = np.argsort(targets, kind="stable")
        sources, targets = sources[order], targets[order]
        nodes, first, count = np.unique(targets, return_index=True, return_counts=True)
        for part in np.array_split(np.argsort(count), -(-len(nodes) // BATCH)):
            offered = np.full((len(part), count[part].max()), -1)
            place = np.arange(offered.shape[1])
            real = place < count[part][:, None]
            offered[real] = sources[(first[part][:, None] + place)[real]]
            had = layer[nodes[part]]
            offered[(offered[:, :, None] == had[:, None, :]).any(axis=2)] = -1
            ids = np.concatenate([had, offered], axis=1)
            near = np.einsum("bd,bcd->bc", self.vectors[nodes[part]], self.vectors[ids])
            near[ids < 0] = -np.inf
            layer[nodes[part]] = spread_choice(self.vectors, ids, near, layer.shape[1])

    def search(self, queries: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
        """The vectors that a search for each query ends with, nearest first (-1: none)."""
        parts = [walk(self.vectors, self.layers[0], q, self._enter(q), width)[0]
                 for q in (queries[i:i + BATCH] for i in range(0, len(queries), BATCH))]
        return np.concatenate(parts)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack([np.asarray(v.values) for v in column]).astype(np.float64)


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, all components finite."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~broken & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for each query row: ``query_id, rank, vec_id, score``.

    The score is the inner product in double precision; ties go to smaller ids. Every usable
    row is indexed. Rows take no part if their id is null, or if their vector is null or zero,
    holds a null or non-finite component, or has another length than most. Equal vectors are
    indexed once and share what is found. Ids are taken to be unique: a repeated row would be
    a neighbour of its like under the same id, and is left out as the query itself.
    """
    work = Workspace(vectors.sparkSession, "neighbours")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          is_query.alias("asks")).filter(F.col("id").isNotNull() & _usable(F.col("vector")))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = work.keep(rows.filter(F.size("vector") == (usual.n if usual else 0)).withColumn(
        "class", F.xxhash64("vector")), "rows")
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    distinct = rows.groupBy("class").agg(F.first("vector").alias("vector"), F.min("id").alias("least"),
                                         F.coalesce(F.max("asks"), F.lit(False)).alias("asks"))
    distinct = work.keep(distinct, "distinct")
    total, asking, longest = distinct.agg(F.count("*"), F.count_if("asks"), F.max(norm)).first()
    shards, blocks = max(1, math.ceil(total / SHARD_VECTORS)), max(1, math.ceil(asking / SHARD_VECTORS))

    def index(table: pa.Table) -> pa.Table:
        table = table.sort_by("class")
        own = _matrix(table["vector"])
        rest = np.sqrt(np.maximum(longest - (own ** 2).sum(axis=1, keepdims=True), 0))
        graph = Graph.build(np.hstack([own, rest]) / math.sqrt(longest))
        return pa.table({"shard": table["shard"][:1], "classes": [table["class"].to_numpy().tobytes()],
                         "vectors": [own.tobytes()],
                         "sizes": pa.array([[len(layer) for layer in graph.layers]], pa.list_(pa.int32())),
                         "neighbours": [[layer.astype(np.int32).tobytes() for layer in graph.layers]]})

    def search(indexed: pa.Table, asked: pa.Table) -> pa.Table:
        empty = pa.table({"query": pa.array([], pa.int64()), "class": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not indexed.num_rows or not asked.num_rows:
            return empty
        row = indexed.slice(0, 1).to_pylist()[0]
        names = np.frombuffer(row["classes"], np.int64)
        own = np.frombuffer(row["vectors"], np.float64).reshape(len(names), -1)
        rest = np.sqrt(np.maximum(longest - (own ** 2).sum(axis=1, keepdims=True), 0))
        layers = [np.frombuffer(n, np.int32).reshape(s, -1) for n, s in zip(row["neighbours"], row["sizes"])]
        graph = Graph((np.hstack([own, rest]) / math.sqrt(longest)).astype(np.float32), layers)
        queries = _matrix(asked["vector"])
        directions = np.pad(queries / np.linalg.norm(queries, axis=1, keepdims=True), ((0, 0), (0, 1)))
        found = graph.search(directions.astype(np.float32))[:, :k + 1]
        which, place = np.nonzero(found >= 0)
        ids = found[which, place]
        return pa.table({"query": asked["class"].to_numpy()[which], "class": names[ids],
                         "score": np.einsum("nd,nd->n", queries[which], own[ids])})

    graphs = work.keep(
        distinct.select(F.pmod("class", F.lit(shards)).cast("int").alias("shard"), "class", "vector")
        .groupBy("shard").applyInArrow(index, "shard int, classes binary, vectors binary, "
                                              "sizes array<int>, neighbours array<binary>"), "graphs")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = distinct.filter("asks").select(
        F.pmod(F.hash("class"), F.lit(blocks)).alias("block"), "class", "vector").withColumn("shard", every(shards))
    hits = graphs.withColumn("block", every(blocks)).groupBy("shard", "block").cogroup(
        asked.groupBy("shard", "block")).applyInArrow(search, "query long, class long, score double")

    # The best k + 1 classes have the k nearest rows: each has a row, and one may be the query.
    hits = hits.join(distinct.select("class", "least"), "class")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "least")
    hits = hits.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
    first = Window.partitionBy("class").orderBy("id")
    members = rows.select("class", "id").withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1)
    queries = rows.filter("asks").select(F.col("class").alias("query"), F.col("id").alias("query_id"))
    pairs = hits.join(members, "class").withColumn("place", F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "id"))).filter(F.col("place") <= k + 1)
    pairs = queries.join(pairs, "query").filter("query_id != id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")
