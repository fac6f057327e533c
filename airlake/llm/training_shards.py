"""Token ids of a corpus in training order, as binary shards of fixed-length records.

Documents are encoded one after another into sequences of equal length. A keyed
permutation (a Feistel network over the next even number of bits, applied again while it
leaves the range) gives every sequence its slot, so the order is random but needs no
sorting by random numbers and no table: anyone with the key can compute it. Slots are
written in ranges. A shard is nothing but records, so a reader finds any slot by
arithmetic, reads on from there, and can resume at the slot where it stopped.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm.text_arrays import mix
from airlake.llm.tokenizer_files import TokenizerFile, encoder
from airlake.llm.workspace import Workspace

SEQUENCE_TOKENS = 4096
SHARD_SEQUENCES = 8192      # 64 MB a shard with 16-bit ids
ROUNDS = 4


def _feistel(numbers: np.ndarray, half: int, key: int) -> np.ndarray:
    mask = np.uint64((1 << half) - 1)
    left, right = numbers >> np.uint64(half), numbers & mask
    for i in range(ROUNDS):
        salt = np.uint64((key * ROUNDS + i + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        left, right = right, left ^ (mix(right ^ salt) & mask)
    return left << np.uint64(half) | right


def slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slot of each sequence number: a permutation of 0 to ``total - 1``."""
    half = max(1, -(-max(total - 1, 1).bit_length() // 2))
    out = _feistel(numbers.astype(np.uint64), half, key)
    while len(outside := np.flatnonzero(out >= total)):
        out[outside] = _feistel(out[outside], half, key)
    return out.astype(np.int64)


def _filesystem(folder: str) -> tuple[pa.fs.FileSystem, str]:
    if "://" in folder or folder.startswith("file:"):
        return pa.fs.FileSystem.from_uri(folder)
    return pa.fs.LocalFileSystem(), folder


def shard_name(number: int) -> str:
    return f"shard-{number:08d}.bin"


def write_training_shards(docs: DataFrame, tokenizer: TokenizerFile, folder: str, key: int = 0,
                          sequence_tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES,
                          end_id: int = 0, id_type: str = "<u2", text_col: str = "text") -> DataFrame:
    """Writes the shards to ``folder``; returns ``slot, shard, position, n_tokens, crc32`` of each record.

    A document's ids are followed by ``end_id``; the last sequence of a partition is filled up
    with it, and ``n_tokens`` doesn't count that. ``id_type`` is the numpy type of an id in the
    files; an id that doesn't fit it is an error. Null texts count as empty. Ids and other columns take no part. An empty table gives
    no shards. A shard appears under its name only when it is whole, so tasks may be repeated.
    ``folder`` must be one that all executors share.
    """
    spark = docs.sparkSession
    work, shared = Workspace(spark, "training-shards"), spark.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, partition, number = encoder(shared.value), TaskContext.get().partitionId(), 0
        waiting, size = [], 0

        def rows(ids: np.ndarray, last: int) -> pa.RecordBatch:
            nonlocal number
            records = ids.reshape(-1, sequence_tokens)
            counts = np.full(len(records), sequence_tokens, np.int32)
            counts[-1] = last
            numbers = np.arange(number, number + len(records))
            number += len(records)
            return pa.record_batch([pa.array(np.full(len(records), partition, np.int32)), pa.array(numbers),
                                    pa.array(counts), pa.array([r.tobytes() for r in records], pa.binary())],
                                   ["part", "number", "n_tokens", "ids"])

        for batch in batches:
            for text in batch.column(0):
                ids = np.append(encode.ids(text.as_py()), end_id)
                if ids.max() > np.iinfo(id_type).max:
                    raise ValueError(f"Token id {ids.max()} doesn't fit the id_type {id_type}")
                waiting.append(ids.astype(id_type))
                size += len(ids)
                if size >= 256 * sequence_tokens:
                    joined = np.concatenate(waiting)
                    whole = size - size % sequence_tokens
                    yield rows(joined[:whole], sequence_tokens)
                    waiting, size = [joined[whole:]], size - whole
        if size:
            fill = -size % sequence_tokens
            yield rows(np.concatenate([*waiting, np.full(fill, end_id, id_type)]), sequence_tokens - fill)

    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    path = f"{work.path}/sequences"
    (texts.mapInArrow(cut, "part int, number long, n_tokens int, ids binary").write
     .option("compression", "zstd").option("parquet.compression.codec.zstd.level", "6").parquet(path))
    sequences = spark.read.schema("part int, number long, n_tokens int, ids binary").parquet(path)

    sizes = {r.part: r.n for r in sequences.groupBy("part").agg(F.count("*").alias("n")).collect()}
    firsts = np.zeros(max(sizes, default=0) + 1, np.int64)      # one number for each partition
    for part, size in sizes.items():
        firsts[part] = size
    total = int(firsts.sum())
    firsts = spark.sparkContext.broadcast(np.cumsum(firsts) - firsts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            slot = slots(firsts.value[batch.column(0).to_numpy()] + batch.column(1).to_numpy(), total, key)
            yield pa.record_batch([pa.array(slot), pa.array(slot // shard_sequences), batch.column(2),
                                   pa.array([pack.compress(i.as_py()) for i in batch.column(3)], pa.binary())],
                                  ["slot", "shard", "n_tokens", "packed"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, target = _filesystem(folder)
        files.create_dir(target)
        unpack, shard, stream, name = zstandard.ZstdDecompressor(), None, None, ""

        def finish() -> None:
            if stream is not None:
                stream.close()
                files.move(name, posixpath.join(target, shard_name(shard)))

        for batch in batches:
            sums = []
            for number, packed in zip(batch.column(1).to_pylist(), batch.column(3)):
                if number != shard:
                    finish()
                    shard, name = number, posixpath.join(target, f".{shard_name(number)}-{uuid.uuid4().hex}")
                    stream = files.open_output_stream(name)
                record = unpack.decompress(packed.as_py())
                stream.write(record)
                sums.append(zlib.crc32(record))
            position = pa.array(batch.column(0).to_numpy() % shard_sequences)
            yield pa.record_batch([batch.column(0), batch.column(1), position, batch.column(2),
                                   pa.array(sums, pa.int64())], ["slot", "shard", "position", "n_tokens", "crc32"])
        finish()

    placed = sequences.mapInArrow(place, "slot long, shard long, n_tokens int, packed binary")
    shards = max(1, -(-total // shard_sequences))
    ranged = placed.repartitionByRange(shards, "shard").sortWithinPartitions("slot")
    return work.keep(ranged.mapInArrow(write, "slot long, shard long, position long, n_tokens int, crc32 long"), "records")


def read_sequences(folder: str, first_slot: int, count: int, sequence_tokens: int = SEQUENCE_TOKENS,
                   shard_sequences: int = SHARD_SEQUENCES, id_type: str = "<u2") -> Iterator[np.ndarray]:
    """The ids of ``count`` sequences from ``first_slot`` on, in training order."""
    files, target = _filesystem(folder)
    stride, slot = sequence_tokens * np.dtype(id_type).itemsize, first_slot
    while slot < first_slot + count:
        with files.open_input_file(posixpath.join(target, shard_name(slot // shard_sequences))) as shard:
            shard.seek(slot % shard_sequences * stride)
            for _ in range(min(first_slot + count - slot, shard_sequences - slot % shard_sequences)):
                yield np.frombuffer(shard.read(stride), id_type)
                slot += 1
