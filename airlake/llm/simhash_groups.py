"""Groups of near duplicates by 64-bit SimHash fingerprints.

Every run of three words, repeats included, votes on each bit with its hash; texts that
share most of their runs get fingerprints that differ in few bits. Fingerprints are linked
when they differ in at most ``RADIUS`` bits.

Two linked fingerprints agree in at least two of five blocks of bits, so each is dealt to
ten groups, one for every two blocks, and meets all that agree with it there. Within a
group the comparison is bit-sliced. Fingerprints are stored vertically: a word holds one bit
of 64 of them, so that one operation updates 64 distances, which are kept as carry-save
counters, one word for each binary digit. A counter that overflows marks a distance beyond
the radius, and blocks in which all distances are beyond it are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airlake.llm.components import components, connect
from airlake.llm.workspace import Workspace

BITS = LANES = 64
RUN_WORDS = 3
RUNS_AT_ONCE = 1 << 16      # runs that vote at a time
RADIUS = 3
BLOCKS = RADIUS + 2         # two of them agree
GROUP_ROWS = 1 << 14        # a larger group is compared in several tasks
ROWS_AT_ONCE = 1 << 16      # fingerprints of small groups that are compared together
ITEMS_AT_ONCE = 1 << 16     # fingerprints times blocks of 64 that are compared at a time
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_U = np.uint64


def fingerprint(text: str | None, seed: int = 42) -> int:
    """The bits that are set in more than half of the hashes of the text's word runs, as a signed number.

    A-Z count as a-z. A text of fewer words than a run has is one run; without words all bits are 0.
    """
    words = (text or "").encode().lower().split()       # of bytes: ASCII letters and white space only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(RUN_WORDS))) if len(words) > RUN_WORDS else [words]
    number, votes = max(1, len(words) - RUN_WORDS + 1), np.zeros(BITS, np.int64)
    hashes = (xxh64_intdigest(b" ".join(run), seed) for run in runs)
    for low in range(0, number, RUNS_AT_ONCE):
        part = np.fromiter(hashes, ">u8", min(RUNS_AT_ONCE, number - low))
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > number).view(">i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([fingerprint(text.as_py()) for text in batch.column(1)], pa.int64())
        yield pa.record_batch([batch.column(0), found], ["id", "fingerprint"])


def _runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each of ``lengths``, one after the other."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def near_pairs(prints: np.ndarray, sizes: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the same group within ``radius`` bits, each pair once; groups follow each other in ``sizes``."""
    blocks_of = -(-sizes // LANES)
    first_row = np.repeat(np.cumsum(sizes) - sizes, blocks_of) + _runs(blocks_of) * LANES
    end = np.repeat(np.cumsum(sizes), blocks_of)
    filled = np.minimum(end - first_row, LANES)
    block = np.repeat(np.arange(len(first_row)), filled)
    lane = (np.arange(len(prints)) - first_row[block]).astype(_U)
    planes = np.stack([np.add.reduceat((prints >> _U(bit) & _U(1)) << lane, first_row) for bit in range(BITS)])

    # Each row meets its own block and the later ones of its group.
    last_block = np.repeat(np.cumsum(blocks_of), blocks_of)[block]
    meets = np.where(np.repeat(sizes, sizes) > 1, last_block - block, 0)
    ends = np.cumsum(meets)
    low = 0
    while low < len(prints):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + ITEMS_AT_ONCE, "right")))
        row = np.repeat(np.arange(low, high), meets[low:high])
        other = block[row] + _runs(meets[low:high])
        beyond = ~(ALL >> (_U(LANES) - filled[other].astype(_U)))
        own = other == block[row]
        beyond[own] |= ALL >> (_U(LANES - 1) - lane[row[own]])      # itself and the rows before
        # Counters start so that they overflow at the first bit beyond the radius.
        digits = radius.bit_length()
        start = (1 << digits) - 1 - radius
        counters = [np.full(len(row), ALL if start >> d & 1 else _U(0)) for d in range(digits)]
        for bit in range(BITS):
            if bit % 8 == 0:
                alive = beyond != ALL
                if not alive.all():
                    row, other, beyond = row[alive], other[alive], beyond[alive]
                    counters = [c[alive] for c in counters]
            carry = planes[bit][other] ^ (_U(0) - (prints[row] >> _U(bit) & _U(1)))
            for digit in counters:
                full = digit & carry
                digit ^= carry
                carry = full
            beyond |= carry
        within = np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        item, found = np.nonzero(within)
        yield row[item], first_row[other[item]] + found
        low = high


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect what lies near each other in each group, at most one for a row.

    Rows ``key, low, high, fingerprint`` come sorted by their group, the first three.
    """
    def link(columns: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
        names = np.arange(columns.shape[1])
        for a, b in near_pairs(columns[3].view(_U), sizes):
            names = connect(names, a, b)
        linked = np.flatnonzero(names != np.arange(len(names)))
        return pa.record_batch([pa.array(columns[3][linked]), pa.array(columns[3][names[linked]])], ["a", "b"])

    waiting = []
    rows = 0
    for batch in batches:
        waiting.append(np.stack([c.to_numpy() for c in batch.columns]))
        rows += batch.num_rows
        if rows < ROWS_AT_ONCE:
            continue
        columns = np.concatenate(waiting, axis=1)
        starts = np.flatnonzero((columns[:3, 1:] != columns[:3, :-1]).any(axis=0)) + 1
        if len(starts):     # the last group may go on in the next batch
            yield link(columns[:, :starts[-1]], np.diff(starts, prepend=0))
            columns = columns[:, starts[-1]:]
        waiting, rows = [columns], columns.shape[1]
    if rows:
        columns = np.concatenate(waiting, axis=1)
        starts = np.flatnonzero((columns[:3, 1:] != columns[:3, :-1]).any(axis=0)) + 1
        yield link(columns, np.diff(starts, prepend=0, append=rows))


def _keys(fingerprint):
    """The groups of a fingerprint: its bits in every two blocks, mixed with the number of the choice."""
    edges = [round(i * BITS / BLOCKS) for i in range(BLOCKS + 1)]
    masks = [sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen) for chosen in combinations(range(BLOCKS), 2)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    return F.array(*[F.xxhash64(F.lit(i), fingerprint.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])


def fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``id_col``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest id that links reach. Rows that repeat an id are grouped
    by their own texts. Rows without an id take part, but their ``component_id`` is null, and
    so is that of a group without any id. Null and empty texts have the fingerprint zero, which
    is linked like any other. Whole texts are hashed. Other columns take no part, whatever
    their names.
    """
    work = Workspace(docs.sparkSession, "simhash-groups")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    prints = work.keep(texts.mapInArrow(_fingerprints, f"id {id_type}, fingerprint long"), "fingerprints")
    distinct = work.keep(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct")
    keyed = distinct.select("fingerprint", F.explode(_keys(F.col("fingerprint"))).alias("key"))

    # Tasks get a group whole, or every two parts of one that is too large.
    sizes = keyed.groupBy("key").agg(F.count("*").alias("rows")).filter(F.col("rows") > GROUP_ROWS)
    parts = F.coalesce(F.ceil(2 * F.col("rows") / GROUP_ROWS), F.lit(1)).cast("long")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    dealt = keyed.join(sizes, "key", "left").withColumn("parts", parts).withColumn("pair", F.explode(pairs)).filter(
        "parts = 1 or pair.low < pair.high")
    group = ["key", "low", "high"]
    links = (dealt.select("key", "pair.low", "pair.high", "fingerprint")
             .repartition(*group).sortWithinPartitions(*group).mapInArrow(_link, "a long, b long"))
    groups = components(links, work, "links").withColumnRenamed("node", "fingerprint")

    linked = distinct.join(groups, "fingerprint")
    least = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    named = linked.join(least, "component").select("fingerprint", "component_id").union(
        distinct.join(groups, "fingerprint", "left_anti"))
    result = prints.join(named, "fingerprint", "left")
    return result.select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
