"""Passages that several documents share, found with content-defined chunks.

A rolling gear hash of the last bytes ranks every place of a text. A chunk ends where the
rank is lower than anywhere near, and places between words rank below all others. So the
cuts depend on the text around them alone: an insertion moves the chunks behind it but
doesn't change them. Neighbouring chunks that together have just enough words are a stretch.
Stretches with equal digests in different documents are repeated, and overlapping repeated
stretches make a passage. So all of a passage lies in stretches that another document holds
in the same sequence. Each repeated stretch stays whole in one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.llm.text_arrays import BASE, BYTE_CODES, SEPARATOR, powers, mix, utf8_view

GEAR = mix(np.arange(256, dtype=np.uint64) + np.uint64(77)).astype(np.uint32)
NEAR = 16               # bytes on either side in which a cut's rank is the lowest
MIN_WORDS = 30          # a shared passage loses up to about ten words at each end
INSIDE_WORD = np.uint32(1 << 31)


def cuts(data: np.ndarray) -> np.ndarray:
    """Where chunks of one text start (bytes), its start and end included."""
    n = len(data)
    ends = np.array([0, n] if n else [0])
    if n < 2 * NEAR:
        return ends
    rank = GEAR[data]
    for reach in (1, 2, 4):                 # the hash of the last eight bytes
        rank[reach:] += rank[:-reach] << np.uint32(reach)
    rank = (rank * np.uint32(0x9E3779B1)) >> np.uint32(1)
    white = SEPARATOR[data]
    rank[:-1][~(white[:-1] & ~white[1:])] |= INSIDE_WORD
    rank[:-1][(data[1:] & 0xC0) == 0x80] = 2**32 - 1        # never inside a character
    lowest = rank.copy()
    for reach in (1, 2, 4, 8):              # of the NEAR places up to each one
        lowest[reach:] = np.minimum(lowest[reach:], lowest[:-reach].copy())
    inner = np.arange(NEAR, n - NEAR)
    found = inner[(rank[inner] < lowest[inner - 1]) & (rank[inner] < lowest[inner + NEAR])] + 1
    return np.concatenate([[0], found, [n]])


def chunks(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Digest, start and end (code points) and number of words of a text's chunks."""
    at = cuts(data)
    if len(at) < 2:
        return (np.zeros(0, np.int64),) * 4
    sizes = np.diff(at)
    place = np.arange(len(data)) - np.repeat(at[:-1], sizes)
    digests = mix(np.add.reduceat(_CASED[data] * powers(BASE, int(sizes.max()))[place], at[:-1])
                  + sizes.astype(np.uint64))
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[at]
    white = SEPARATOR[data]
    starts = ~white
    starts[1:] &= white[:-1]
    return digests.view(np.int64), points[:-1], points[1:], np.add.reduceat(starts, at[:-1], dtype=np.int64)


_CASED = BYTE_CODES.copy()
_CASED[ord("A"):ord("Z") + 1] ^= np.uint64(2)


def stretches(digests: np.ndarray, counts: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Digest, first chunk and end (exclusive) of the shortest stretches of ``min_words`` words.

    There is one from every chunk on and one up to every chunk, where the text has enough
    words. Together they cover any run of chunks that has enough words, to its very ends.
    """
    n, least = len(counts), max(1, min_words)
    total = np.concatenate([[0], np.cumsum(counts)])
    if total[-1] < least:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    after = np.searchsorted(total, total[:-1] + least)
    before = np.searchsorted(total, total[1:] - least, "right") - 1
    onward, back = np.flatnonzero(after <= n), np.flatnonzero(before >= 0)
    pairs = np.unique(np.concatenate([onward * (n + 1) + after[onward], before[back] * (n + 1) + back + 1]))
    first, end = pairs // (n + 1), pairs % (n + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(digests.view(np.uint64) * powers(BASE, n))])
    return mix((sums[end] - sums[first]) * powers(_INVERSE, n)[first]).view(np.int64), first, end


_INVERSE = pow(BASE, -1, 2**64)


def _stretch_rows(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def one(data: np.ndarray) -> tuple[np.ndarray, ...]:
        digests, starts, ends, counts = chunks(data)
        names, first, end = stretches(digests, counts, min_words)
        total = np.concatenate([[0], np.cumsum(counts)])
        return names, starts[first] << 32 | ends[end - 1], total[first] << 32 | total[end]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                keys = batch.column(0)[low:low + 512].to_numpy()
                data, offsets = utf8_view(batch.column(1)[low:low + 512])
                found = [one(data[a:b]) for a, b in zip(offsets, offsets[1:])]
                owner = np.repeat(keys, [len(f[0]) for f in found])
                yield pa.record_batch([owner, *(np.concatenate(x).astype(np.int64) for x in zip(*found))],
                                      ["key", "digest", "place", "words"])

    return rows


def _key(id_col: str, text_col: str) -> Column:
    """Names a document by id and text, so that rows that share only an id stay apart."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def _passages(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    found = docs.select(_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")).mapInArrow(
        _stretch_rows(min_words), "key long, digest long, place long, words long")
    shared = found.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    low = lambda c: F.col(c).bitwiseAND(F.lit(2**32 - 1))
    repeated = found.join(shared.filter("first < last").select("digest", "first").hint("merge"), "digest").select(
        "key", "place", F.shiftright("place", 32).alias("start"), low("place").alias("end"),
        F.shiftright("words", 32).alias("word"), low("words").alias("last_word"),
        (F.col("key") == F.col("first")).alias("kept")).distinct()

    # Of two stretches, the one that starts later never ends earlier. So what kept stretches
    # leave of another one lies between the last kept one before it and the next one after it.
    order = Window.partitionBy("key").orderBy("place")
    past = order.rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy("key").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, 0)
    kept = lambda c: F.when(F.col("kept"), F.col(c))
    cut = repeated.select("*", *(F.max(kept(c)).over(past).alias(f"{c}_before") for c in ("end", "last_word")),
                          *(F.min(kept(c)).over(ahead).alias(f"{c}_after") for c in ("start", "word")))
    left = lambda c, limit, inner: F.when(F.col("kept"), F.col(c)).otherwise(inner(c, limit)).alias(c)
    pieces = cut.select(
        "key", "place", "kept", left("start", "end_before", F.greatest), left("end", "start_after", F.least),
        left("word", "last_word_before", F.greatest), left("last_word", "word_after", F.least)).filter("start < end")
    begins = (F.lag("end").over(order) <= F.col("start")) | (F.lag("kept").over(order) != F.col("kept"))
    runs = pieces.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("begins").over(order))
    return runs.groupBy("key", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        (F.max("last_word") - F.min("word")).alias("words"), F.first("kept").alias("kept")).drop("run")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """Where documents repeat each other: ``id_col, start, end, words, kept``.

    Places are code points, ends exclusive. A passage has at least ``min_words`` words in the
    same sequence as another document. ``kept`` marks the one copy of it that stays when the
    others are removed; a copy of which only a part stays is listed in parts, which may be
    shorter. Repetition within one document doesn't count. Null
    and empty texts have no passages; null ids are reported as null. Repeated equal rows are
    one document, whose passages are listed once for each row.
    """
    found = _passages(docs, id_col, text_col, min_words)
    names = docs.select(F.col(id_col), _key(id_col, text_col).alias("key"))
    return names.join(found, "key").select(id_col, "start", "end", "words", "kept")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with all copies of each shared passage removed but the kept one.

    Columns and other texts stay as they are. A document of which no word is left goes.
    """
    spans = _passages(docs, id_col, text_col, min_words).filter(~F.col("kept")).groupBy(
        F.col("key").alias("__key")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__spans"))
    joined = docs.withColumn("__key", _key(id_col, text_col)).join(spans.hint("merge"), "__key", "left")
    zero, text = F.array(F.lit(0).cast("long")), F.col(text_col)
    between = F.arrays_zip(F.concat(zero, F.col("__spans.end")).alias("low"),
                           F.concat(F.col("__spans.start"), F.array(F.length(text).cast("long"))).alias("high"))
    rest = F.array_join(F.transform(between, lambda p: F.substring(
        text, (p["low"] + 1).cast("int"), (p["high"] - p["low"]).cast("int"))), "")
    changed = joined.withColumn(text_col, F.when(F.col("__spans").isNull(), text).otherwise(rest))
    left = F.col("__spans").isNull() | F.col(text_col).rlike(r"[^\x20\x09-\x0D]")
    return changed.filter(left).select(docs.columns)
