"""SimHash fingerprints of documents, and the search for fingerprints that differ in few bits.

The terms of a text are its runs of three words. Every term votes with its weight, for or
against each bit, as the bits of its hash say. Texts that share most of their terms get
fingerprints that differ in few bits: the share of differing bits estimates the angle
between their term vectors.

The search keeps one table for each choice of blocks that must agree. Two fingerprints
within the radius differ in at most that many blocks, so they meet in some table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructType

from airlake.llm.text_arrays import mix, shingles, utf8_view, words

BITS = 128
TERM_WORDS = 3
BATCH = 256         # texts hashed at a time
TERMS = 1 << 14     # terms that vote at a time


def simhash(terms: np.ndarray) -> tuple[int, int]:
    """Two signed 64-bit halves of the fingerprint; repeated terms weigh 1 + ln(count)."""
    found, counts = np.unique(terms, return_counts=True)
    weights = (1 + np.log(counts)).astype(np.float32)
    votes = np.zeros(BITS, np.float32)
    for low in range(0, len(found), TERMS):
        part = found[low:low + TERMS]
        halves = np.stack([part, mix(part + np.uint64(1))], axis=1).view(np.uint8)
        votes += weights[low:low + TERMS] @ (np.unpackbits(halves, axis=1).astype(np.float32) - 0.5)
    return tuple(np.packbits(votes > 1e-3).view(">i8").tolist())


def fingerprints(texts: pa.Array) -> list[tuple[int, int]]:
    """The fingerprint of each text; texts without words, and null, have no bit set."""
    out = []
    for low in range(0, len(texts), BATCH):
        hashes, _, _, offsets = words(*utf8_view(texts[low:low + BATCH]))
        terms, at = shingles(hashes, offsets, TERM_WORDS)
        out += [simhash(terms[a:b]) for a, b in zip(at, at[1:])]
    return out


def add_fingerprints(df: DataFrame, text_cols: dict[str, str]) -> DataFrame:
    """``df`` with each text column of ``text_cols`` replaced by its fingerprint, under a new name.

    A fingerprint is an array of two longs. Whole texts are hashed; other columns, repeated
    rows and null ids stay as they are.
    """
    others = [c for c in df.columns if c not in text_cols]
    rows = df.select(*others, *text_cols)
    schema = StructType([f for f in rows.schema if f.name in others])
    for name in text_cols.values():
        schema = schema.add(name, ArrayType(LongType()))
    arrow = to_arrow_schema(schema)

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.columns[:len(others)]
            made = [pa.array(fingerprints(c), pa.list_(pa.int64())) for c in batch.columns[len(others):]]
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) for c, f in zip([*kept, *made], arrow)], schema=arrow)

    return rows.mapInArrow(hash_texts, schema)


def hamming(one: Column, other: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return sum(F.bit_count(one[i].bitwiseXOR(other[i])) for i in range(2))


def likeness(one: Column, other: Column) -> Column:
    """Estimated cosine of the angle between the texts' term vectors, 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(hamming(one, other) * F.lit(math.pi / BITS)))


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.concat(*(F.lpad(F.hex(fingerprint[i]), 16, "0") for i in range(2))))


def _tables(fingerprint: Column, radius: int, blocks: int) -> Column:
    """The keys of a fingerprint: the bits that each table compares, and the table's number."""
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        bits = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
        halves = np.array([bits >> 64, bits & (1 << 64) - 1], np.uint64).view(np.int64).tolist()
        keys.append(F.struct(F.lit(number).alias("table"),
                             *(fingerprint[i].bitwiseAND(F.lit(h)).alias(f"half{i}") for i, h in enumerate(halves))))
    return F.array(*keys)


def find_near(queries: DataFrame, corpus: DataFrame, radius: int = 3, blocks: int = 5,
              fingerprint: str = "fingerprint") -> DataFrame:
    """Every fingerprint of ``corpus`` within ``radius`` bits of one in ``queries``.

    Equal fingerprints are searched once: the result pairs distinct fingerprints,
    ``query, found, distance``, and the inputs tell which documents have them. More
    ``blocks`` make more tables whose keys are longer. Null fingerprints take no part.
    """
    def tables(df: DataFrame, name: str) -> DataFrame:
        distinct = df.select(F.col(fingerprint).alias(name)).dropna().distinct()
        return distinct.select(name, F.explode(_tables(F.col(name), radius, blocks)).alias("key"))

    pairs = tables(queries, "query").join(tables(corpus, "found"), "key")
    near = pairs.withColumn("distance", hamming(F.col("query"), F.col("found")))
    return near.filter(F.col("distance") <= radius).select("query", "found", "distance").distinct()
