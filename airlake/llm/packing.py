"""Documents packed into training sequences of a fixed number of tokens and similar cost.

Attention costs more for long pieces than for many short ones of the same total, so a
piece's cost has a linear and a quadratic part. Whole sequences are cut from long documents
first. What is left goes, longest first, to the sequence with the lowest cost so far that
has room for it. Only where none has room is a piece cut once more. There are as few
sequences as the tokens need, so less than one sequence of padding is left in each group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airlake.llm.tokenizer_files import TokenizerFile, encoder

GROUP_SEQUENCES = 512       # about as many sequences are filled at the same time
COLUMNS = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


@dataclass(frozen=True)
class Piece:
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def piece_cost(length: int, quadratic_at: float) -> float:
    """Linear cost, doubled by the quadratic part at a length of ``quadratic_at`` tokens."""
    return length + length * length / quadratic_at


def pack(lengths: list[int], capacity: int, quadratic_at: float = 1024.0) -> list[Piece]:
    """Places all tokens of documents of the given lengths; sequences count from 0."""
    pieces, tails, sequences = [], [], 0
    for document, length in enumerate(lengths):
        whole = length // capacity
        pieces += [Piece(document, i * capacity, capacity, sequences + i, 0) for i in range(whole)]
        sequences += whole
        if length % capacity:
            tails.append((length % capacity, document, whole * capacity))
    room = np.full(-(-sum(t[0] for t in tails) // capacity), capacity)
    cost = np.zeros(len(room))
    for length, document, start in sorted(tails, key=lambda t: (-t[0], t[1])):
        while length:
            fits = room >= length
            to = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            part = min(length, int(room[to]))
            pieces.append(Piece(document, start, part, sequences + to, capacity - int(room[to])))
            room[to] -= part
            cost[to] += piece_cost(part, quadratic_at)
            start, length = start + part, length - part
    return pieces


def pack_documents(docs: DataFrame, tokenizer: TokenizerFile, capacity: int = 1024, end_id: int = 0,
                   quadratic_at: float = 1024.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents: ``id_col, start, length, ids, doc_tokens, sequence_id, offset``.

    A document's tokens are its text's and ``end_id``; ``ids`` has a piece's as little-endian
    32-bit numbers. Documents are packed with others of the same partition, which needs no
    shuffle. Null texts count as empty, and give ``end_id`` alone. Null and repeated ids are
    kept: every row is a document of its own. An empty table gives no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("__text"))
    schema = StructType([rows.schema[0], *StructType.fromDDL(COLUMNS).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        partition, done = TaskContext.get().partitionId(), 0
        names: list = []
        tokens: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            nonlocal done
            pieces = pack([len(t) for t in tokens], capacity, quadratic_at)
            first = (partition << 36) + done
            done += 1 + max(p.sequence for p in pieces)
            return pa.record_batch([
                pa.array([names[p.document] for p in pieces], arrow.field(0).type),
                pa.array([p.start for p in pieces], pa.int64()),
                pa.array([p.length for p in pieces], pa.int64()),
                pa.array([tokens[p.document][p.start:p.start + p.length].tobytes() for p in pieces], pa.binary()),
                pa.array([len(tokens[p.document]) for p in pieces], pa.int64()),
                pa.array([first + p.sequence for p in pieces], pa.int64()),
                pa.array([p.offset for p in pieces], pa.int64())], schema=arrow)

        waiting = 0
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode.ids(text.as_py()), end_id).astype("<u4")
                names.append(name)
                tokens.append(ids)
                waiting += len(ids)
                if waiting >= GROUP_SEQUENCES * capacity:
                    yield packed()
                    names, tokens, waiting = [], [], 0
        if tokens:
            yield packed()

    return rows.mapInArrow(run, schema)
