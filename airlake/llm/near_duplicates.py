"""Near-duplicate documents: MinHash signatures, an inverted join of them, and an exact check.

1. Every document gets the set of its distinct word shingles and a MinHash signature of
   it. Documents with equal sets are one class from here on.
2. Classes are posted under each coordinate of their signature with its value. Postings
   that no other class shares are dropped, and so are classes with fewer shared postings
   than the match threshold. Of the rest, a class keeps its rarest postings only: two
   classes that agree in at least the threshold's number of coordinates share one of them.
3. Classes that such postings connect form families. Within a family, blocks of classes
   are compared with each other by their full sets, exactly, in one matrix product. A task
   returns links enough to connect what belongs together, not all pairs.
4. Documents connected by links are one group, and its smallest id is kept.

A pair right at the wanted similarity is missed if fewer than ``MATCHES`` of ``COORDINATES``
coordinates agree: about three in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.llm.components import components
from airlake.llm.text_arrays import mix, shingles, utf8_view, words
from airlake.llm.workspace import Workspace

SHINGLE_WORDS = 5
COORDINATES, MATCHES = 48, 22
SIMILARITY = 75             # percent
BATCH = 256                 # texts hashed at a time
PART = 1 << 14              # shingles that enter a signature at a time
BLOCK_CLASSES, BLOCK_SHINGLES = 1_000, 1 << 18
COLUMNS_AT_ONCE = 4096

_draw = np.random.default_rng(20)
_XOR = _draw.integers(0, 2**63, COORDINATES, dtype=np.uint64)
_FACTOR = _draw.integers(0, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """The smallest 32-bit hash of the set under each of the hash functions."""
    out = np.full(COORDINATES, 2**32 - 1, np.uint32)
    for low in range(0, len(shingle_set), PART):
        hashes = ((shingle_set[low:low + PART, None] ^ _XOR) * _FACTOR) >> np.uint64(32)
        out = np.minimum(out, hashes.min(axis=0).astype(np.uint32))
    return out


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each whole text."""
    for low in range(0, len(texts), BATCH):
        hashes, _, _, offsets = words(*utf8_view(texts[low:low + BATCH]))
        found, at = shingles(hashes, offsets, SHINGLE_WORDS)
        for a, b in zip(at, at[1:]):
            yield np.unique(found[a:b])


def set_name(shingle_set: np.ndarray) -> int:
    """A 64-bit name of a set; equal sets have equal names."""
    total = mix(shingle_set).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingle_set))
    return int(mix(total).view(np.int64)[0])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), set_name(s), signature(s).view(np.int32) if len(s) else None)
                for s in shingle_sets(batch.column(1))]
        yield pa.record_batch([batch.column(0), pa.array([s[0] for s in sets], pa.int64()),
                               pa.array([s[1] for s in sets], pa.int64()),
                               pa.array([s[2] for s in sets], pa.list_(pa.int32()))],
                              ["id", "n_shingles", "class", "signature"])


def candidate_families(classes: DataFrame, work: Workspace) -> DataFrame:
    """``node, component`` for the classes that may have a near duplicate."""
    posted = classes.select("class", F.posexplode("signature").alias("coordinate", "value")).select(
        "class", F.shiftleft(F.col("coordinate").cast("long"), 32).bitwiseOR(
            F.col("value").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))).alias("posting"))
    shared = posted.groupBy("posting").agg(F.count("*").alias("classes")).filter("classes > 1")
    found = posted.join(shared.hint("merge"), "posting")
    rarest = Window.partitionBy("class").orderBy("classes", "posting")
    found = found.withColumn("place", F.row_number().over(rarest)).withColumn(
        "n", F.count("*").over(Window.partitionBy("class")))
    prefix = work.keep(found.filter(f"n >= {MATCHES} and place <= n - {MATCHES - 1}").select("class", "posting"),
                       "postings")
    first = prefix.groupBy("posting").agg(F.min("class").alias("b"), F.max("class").alias("c")).filter("b < c")
    return components(prefix.join(first, "posting").select(F.col("class").alias("a"), "b"), work, "families")


def similar_pairs(sets: list[np.ndarray], similarity: int = SIMILARITY) -> np.ndarray:
    """Which sets have at least ``similarity`` percent of their union in common."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    owner, column = owner[keep], shared[column[keep]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [low, low + COLUMNS_AT_ONCE])
        part = np.zeros((len(sets), min(COLUMNS_AT_ONCE, int(column[-1]) + 1 - low)), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - common
    return (100 * common >= similarity * union) & (union > 0)


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links enough to connect what ``linked`` connects: at most one for each row."""
    links, waiting = [], np.ones(len(linked), bool)
    for start in range(len(linked)):
        if not waiting[start]:
            continue
        waiting[start] = False
        border = [start]
        while border:
            node = border.pop()
            new = np.flatnonzero(linked[node] & waiting)
            waiting[new] = False
            links += [(node, int(x)) for x in new]
            border += new.tolist()
    return links


def _link(table: pa.Table) -> pa.Table:
    """The links between the classes of one pair of blocks."""
    names, at = np.unique(table["class"].to_numpy(), return_index=True)
    column = table["shingles"]
    sets = [np.frombuffer(column[int(i)].as_py(), np.uint64) for i in at]
    pairs = spanning_links(similar_pairs(sets)) if len(sets) > 1 else []
    return pa.table({"a": pa.array([names[i] for i, _ in pairs], pa.int64()),
                     "b": pa.array([names[j] for _, j in pairs], pa.int64())})


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of documents that stand for their class; another text of the same id is left out."""
    for batch in batches:
        wanted = batch.column(1).to_numpy()
        for low in range(0, len(wanted), BATCH):
            sets = list(shingle_sets(batch.column(2)[low:low + BATCH]))
            same = [i for i, s in enumerate(sets) if set_name(s) == wanted[low + i]]
            rows = pa.array([low + i for i in same], pa.int64())
            part = batch.select([1, 3, 4]).take(rows)
            yield pa.record_batch([*part.columns, pa.array([sets[i].tobytes() for i in same], pa.binary())],
                                  ["class", "family", "blocks", "shingles"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's group: ``id_col, n_shingles, component_id, kept``, a row for each row.

    ``component_id`` is the smallest id that links reach, and ``kept`` marks the document that
    has it. Documents without words are linked with nothing. Documents without an id are never
    linked either: their group is null and they are kept. Rows that repeat an id are in one
    table row each, and all of them are kept if the id is; other columns take no part.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = work.keep(texts.mapInArrow(
        _sign, f"id {id_type}, n_shingles long, class long, signature array<int>"), "signed")
    classes = work.keep(signed.filter("n_shingles > 0 and id is not null").groupBy("class").agg(
        F.min("id").alias("id"), F.max("n_shingles").alias("n_shingles"),
        F.min("signature").alias("signature")), "classes")
    families = work.keep(candidate_families(classes, work).join(
        classes.select(F.col("class").alias("node"), "id", "n_shingles"), "node"), "families")

    # A family that is too much for one task is cut into blocks, and each task gets two of them.
    sizes = families.groupBy(F.col("component").alias("family")).agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_CLASSES)).cast("int").alias("blocks"))
    wanted = families.select("id", F.col("node").alias("class"), F.col("component").alias("family")).join(sizes, "family")
    full = (wanted.hint("merge").join(texts, "id").select("id", "class", "text", "family", "blocks")
            .mapInArrow(_full_sets, "class long, family long, blocks int, shingles binary"))
    block = F.pmod(F.hash("class"), F.col("blocks"))
    others = F.transform(F.sequence(F.lit(0), F.greatest("blocks", F.lit(2)) - 1), lambda o: F.struct(
        F.least(block, o).alias("low"), F.greatest(block, o).alias("high")))
    dealt = full.withColumn("pair", F.explode(F.when(F.col("blocks") > 1, F.filter(
        others, lambda p: p["low"] < p["high"])).otherwise(F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high"))))))
    links = dealt.select("family", F.col("pair.low").alias("low"), F.col("pair.high").alias("high"), "class", "shingles")
    links = links.groupBy("family", "low", "high").applyInArrow(_link, "a long, b long")
    groups = components(links, work, "links")

    joined = classes.select("class", "id").join(groups.withColumnRenamed("node", "class"), "class")
    least = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    named = joined.join(least, "component").select("class", "component_id").union(
        classes.select("class", "id").join(groups.select(F.col("node").alias("class")), "class", "left_anti"))
    own = F.col("n_shingles") == 0
    result = signed.select("id", "n_shingles", "class").join(named, "class", "left")
    group = F.when(F.col("id").isNotNull(), F.when(own, F.col("id")).otherwise(F.col("component_id")))
    return result.select(F.col("id").alias(id_col), "n_shingles", group.alias("component_id"),
                         F.coalesce(group == F.col("id"), F.lit(True)).alias("kept"))
