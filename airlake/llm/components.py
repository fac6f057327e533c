"""Connected components of a graph whose links are rows.

Each round replaces links by links to smaller nodes, first for a node's larger
neighbours, then for its smaller ones, until every node is linked to the smallest of its
component alone. The number of rounds grows with the logarithm of the longest chain. Only
minima are computed for a node, so that nodes with very many links do no harm. Where all
links together fit a task, one task does the same in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm.workspace import Workspace


TASK_LINKS = 1_000_000      # links that one task connects at most; 16 bytes each


def connect(names: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``names``, the smallest row that each row is connected with, after linking ``a`` with ``b``."""
    while True:
        one, two = names[a], names[b]
        apart = one != two
        if not apart.any():
            return names
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(names, np.maximum(one, two), np.minimum(one, two))
        while (names[names] != names).any():
            names = names[names]


def _connect_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ends = [np.stack([c.to_numpy() for c in batch.columns]) for batch in batches]
    if not ends:
        return
    a, b = np.concatenate(ends, axis=1)
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    names = connect(np.arange(len(nodes)), places[:len(a)], places[len(a):])
    yield pa.record_batch([pa.array(nodes), pa.array(nodes[names])], ["node", "component"])


def _smallest(links: DataFrame) -> DataFrame:
    """For each node ``a``, the smaller of itself and its smallest neighbour."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def _round(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    larger = both.join(_smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    # Where a node is its neighbours' smallest, this returns its own links.
    larger = larger.filter("a != b").distinct()
    down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    joined = down.join(_smallest(down), "a")
    pairs = joined.select(F.explode(F.array(
        F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
        F.struct(F.col("a"), F.col("least").alias("b")))).alias("link")).select("link.*")
    return pairs.filter("a != b").distinct()


def components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; a component's name is its smallest node.

    Nodes are longs. Links to oneself and repeated links are allowed.
    """
    links = work.keep(links.select("a", "b").filter("a != b").distinct(), f"{name}-0")
    if links.count() <= TASK_LINKS:
        return work.keep(links.coalesce(1).mapInArrow(_connect_all, "node long, component long"), f"{name}-named")
    seen, number = None, 0
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, number = state, number + 1
        links = work.keep(_round(links), f"{name}-{number}")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
