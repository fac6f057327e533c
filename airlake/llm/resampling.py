"""Importance resampling: drawing the documents that are most like a target collection.

Documents and target are described by how often runs of one to three words occur, hashed
into buckets. A bucket's gain is the logarithm of how much likelier it is in the target
than in the documents, and a document's weight is the sum of the gains of its runs.
Adding Gumbel noise to the weights and taking the greatest scores draws documents without
replacement, each in proportion to the exponential of its weight.

Words and their runs are numbered with Arrow's dictionary encoding, so that each distinct
run is hashed once for each stretch of text. A document's buckets are written once, two
bytes for each run, and read for both the totals and the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from airlake.llm.checksums import joined
from airlake.llm.text_arrays import text_slices
from airlake.llm.workspace import Workspace

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"     # after lower-casing
RUN_WORDS = 3
BUCKETS = 10_000
LEAST_WORDS = 20
PART_BITS = 33      # a row's place within its partition, in monotonically_increasing_id


def _crc32(words: pa.Array) -> np.ndarray:
    return np.array([zlib.crc32(w) for w in words.cast(pa.binary()).to_pylist()], np.uint32)


def run_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of each text's word runs, where each text's begin and end, and its words.

    A run's bucket is the CRC-32 of its words, joined by single spaces, modulo ``buckets``.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), pattern=NOT_WORDS)
    text_of, words = pc.list_parent_indices(split).to_numpy(), pc.list_flatten(split)
    real = pc.greater(pc.binary_length(words), 0)
    text_of, words = text_of[real.to_numpy(zero_copy_only=False)], words.filter(real).dictionary_encode()
    counts = np.bincount(text_of, minlength=len(texts))
    runs = sum(np.maximum(counts - size, 0) for size in range(RUN_WORDS))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    out = np.empty(offsets[-1], np.uint16)

    ids, crcs = words.indices.to_numpy().astype(np.int64), _crc32(words.dictionary)
    lengths = pc.binary_length(words.dictionary).to_numpy().astype(np.int64) + 1
    spaced = joined(np.full(len(crcs), _crc32(pa.array([" "]))[0]), crcs, lengths - 1)
    run_ids, run_crcs, starts, filled = ids, crcs, np.arange(len(ids)), offsets[:-1].copy()
    for size in range(1, RUN_WORDS + 1):
        if size > 1:
            last = starts + size - 1
            inside = last < len(ids)
            inside[inside] = text_of[last[inside]] == text_of[starts[inside]]
            starts = starts[inside]
            pairs = pa.array(run_ids[inside] * len(crcs) + ids[starts + size - 1]).dictionary_encode()
            left, right = np.divmod(pairs.dictionary.to_numpy(), max(len(crcs), 1))
            run_ids, run_crcs = pairs.indices.to_numpy().astype(np.int64), joined(run_crcs[left], spaced[right], lengths[right])
        here = text_of[starts]
        number = np.bincount(here, minlength=len(texts))
        first = np.cumsum(number) - number
        out[(filled - first)[here] + np.arange(len(here))] = (run_crcs % buckets).astype(np.uint16)[run_ids]
        filled += number
    return out, offsets, counts


def _with_buckets(docs: DataFrame, text_col: str, keep: list[str], buckets: int) -> DataFrame:
    """``document`` (the columns ``keep``), ``n_words`` and ``runs``, the buckets as 16-bit numbers."""
    rows = docs.select(F.struct(*keep).alias("document"), F.col(text_col).alias("text"))
    schema = rows.select("document", F.lit(0).cast("long").alias("n_words"), F.lit(b"").alias("runs")).schema
    arrow = to_arrow_schema(schema)

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for texts in text_slices(batch.column(1)):
                found, offsets, counts = run_buckets(texts, buckets)
                runs = pa.array([found[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())
                kept = batch.column(0)[low:low + len(texts)].cast(arrow.field(0).type)
                yield pa.record_batch([kept, pa.array(counts, pa.int64()), runs.cast(arrow.field(2).type)], schema=arrow)
                low += len(texts)

    return rows.mapInArrow(hash_runs, schema)


def bucket_totals(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all rows fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch.column(0):
                total += np.bincount(np.frombuffer(runs.as_buffer(), np.uint16), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["bucket", "runs"])

    sums = hashed.select("runs").mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(
        F.sum("runs").alias("runs")).toArrow()      # a row for each bucket at most
    out = np.zeros(buckets, np.int64)
    out[sums["bucket"].to_numpy()] = sums["runs"].to_numpy()
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of each bucket's likelihood ratio, rounded down; totals are smoothed by 1."""
    in_all, wanted = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * in_all / ((s + 1) * wanted)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weigh(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """``document, n_words, n_features, weight`` of each row."""
    schema = hashed.select("document", "n_words", F.lit(0).cast("long").alias("n_features"),
                           F.lit(0).cast("long").alias("weight")).schema
    arrow = to_arrow_schema(schema)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [np.frombuffer(r.as_buffer(), np.uint16) for r in batch.column(2)]
            weights = [int(gains[r].sum()) for r in runs]
            yield pa.record_batch([batch.column(0).cast(arrow.field(0).type), batch.column(1),
                                   pa.array([len(r) for r in runs], pa.int64()), pa.array(weights, pa.int64())], schema=arrow)

    return hashed.mapInArrow(add_up, schema)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", seed: int = 42, least_words: int = LEAST_WORDS,
             keep: list[str] | None = None) -> DataFrame:
    """Every row with its weight, its score and its rank in the draw.

    Returns ``document`` (the columns ``keep``, by default all), ``n_features`` (word runs),
    ``weight, score, rank``. Of the N rows with at least ``least_words`` words, floor(percent
    * N / 100) are drawn, greatest scores first and smaller ids first among equal scores; the
    rank of all others is null. The noise in a score comes from ``seed`` and the id alone, so
    rows that repeat an id have the same; a null id counts as an empty text.

    Null and empty texts have no runs and weigh 0. Whole texts count, however long; an empty
    target makes rare runs weigh more. Columns are kept in a struct, so none can clash.
    """
    work = Workspace(docs.sparkSession, "resampling")
    keep = docs.columns if keep is None else keep
    hashed = work.keep(_with_buckets(docs, text_col, [*dict.fromkeys([id_col, *keep])], BUCKETS), "runs")
    wanted = _with_buckets(target, target_text_col, [target_text_col], BUCKETS)
    weighed = _weigh(hashed, bucket_gains(bucket_totals(hashed), bucket_totals(wanted)))

    key = F.coalesce(F.col("document")[id_col].cast("string"), F.lit(""))
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / float(1 << 32))))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("able", F.col("n_words") >= least_words)
    # A sort deals rows by range, so a row's rank is its place in its partition after the rows of all before.
    ordered = work.keep(scored.orderBy(F.desc("able"), F.desc("score"), F.col("document")[id_col])
                        .withColumn("place", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("place", PART_BITS)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.count_if("able").alias("able")).orderBy("part").collect()
    before, parts = 0, []
    for row in sizes:       # a row for each partition
        parts.append((row["part"], before))
        before += row["rows"]
    drawn = percent * sum(row["able"] for row in sizes) // 100
    offsets = docs.sparkSession.createDataFrame(parts, "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << PART_BITS) - 1)) + 1
    return (ordered.join(F.broadcast(offsets), part == F.col("part"))
            .select(F.struct(*[F.col("document")[c].alias(c) for c in keep]).alias("document"), "n_features", "weight", "score",
                    F.when(rank <= drawn, rank).alias("rank")))
