"""Byte-level BPE encoding and decoding of whole texts without regular expressions.

1. Every code point gets a class (letter, number, white space, other, and the few
   characters that English contractions are made of).
2. Each class is a transition function of a small automaton. Composition of such
   functions is associative, so the states of millions of characters come from a
   scan over blocks: compose within all blocks at once, carry from block to block,
   apply the carried state.
3. Piece boundaries follow from neighbouring states. Pieces are merged to token ids
   once per distinct piece; a cache keeps the ids.

Ids come with the byte offset of each token, and decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airlake.llm.text_arrays import mix

BLOCK = 1024
SEGMENT_CHARS = 1 << 19     # characters encoded at a time; bounds the temporary arrays
CACHED_PIECES = 200_000
LONG_PIECE = 512        # bytes; longer pieces are merged one at a time with a heap
NO_PAIR = np.int64(1 << 40)

# Automaton states: what the piece that holds the last character is, so far.
(GAP, SPACE, LETTERS, NUMBERS, OTHERS, QUOTE, QUOTE_R, QUOTE_V, QUOTE_L, CONTRACTED) = range(10)
# Classes of code points.
(C_GAP, C_SPACE, C_LETTER, C_NUMBER, C_OTHER, C_QUOTE, C_STMD, C_R, C_V, C_L, C_E) = range(11)


def _step(state: int, kind: int) -> int:
    """The state after one more character."""
    if state == QUOTE and kind in (C_STMD, C_R, C_V, C_L):
        return {C_STMD: CONTRACTED, C_R: QUOTE_R, C_V: QUOTE_V, C_L: QUOTE_L}[kind]
    if (state, kind) in ((QUOTE_R, C_E), (QUOTE_V, C_E), (QUOTE_L, C_L)):
        return CONTRACTED
    if kind == C_QUOTE:      # an apostrophe inside other signs or after a space opens nothing
        return OTHERS if state in (SPACE, OTHERS, QUOTE) else QUOTE
    return {C_GAP: GAP, C_SPACE: SPACE, C_NUMBER: NUMBERS, C_OTHER: OTHERS}.get(kind, LETTERS)


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The automaton's transition functions, closed under composition.

    Returns ``compose[f, g]`` (first f, then g), ``apply[f, state]`` and the function
    of each class; classes from 11 on are the same ones at the start of a text.
    """
    single = [tuple(_step(s, c) for s in range(10)) for c in range(11)]
    single += [(f[GAP],) * 10 for f in single]
    known = list(dict.fromkeys(single))
    for f in known:          # grows while it runs
        for g in single:
            both = tuple(g[s] for s in f)
            if both not in known:
                known.append(both)
    number = {f: i for i, f in enumerate(known)}
    compose = np.array([[number[tuple(g[s] for s in f)] for g in known] for f in known], np.uint16)
    return compose, np.array(known, np.uint8), np.array([number[f] for f in single], np.uint16)


def scan_states(kinds: np.ndarray) -> np.ndarray:
    """The automaton's state after every character."""
    compose, apply, of_class = _functions()
    n = len(kinds)
    rows = -(-n // BLOCK)
    steps = np.full(rows * BLOCK, of_class[C_GAP])
    steps[:n] = of_class[kinds]
    steps = np.ascontiguousarray(steps.reshape(rows, BLOCK).T)
    for i in range(1, BLOCK):
        steps[i] = compose[steps[i - 1], steps[i]]
    carried = np.zeros(rows, np.uint8)
    for row in range(1, rows):
        carried[row] = apply[steps[-1, row - 1], carried[row - 1]]
    return apply[steps, carried[None, :]].T.reshape(-1)[:n]


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    """The class of every code point, by the Unicode tables that tiktoken has."""
    import tiktoken
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([b]): b for b in range(256)}
    classes = np.full(0x110000, C_OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", C_LETTER), (r"\p{N}", C_NUMBER), (r"\s", C_GAP)):
        one = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = one.decode(one.encode_ordinary(points))
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    for char, kind in {" ": C_SPACE, "'": C_QUOTE, "r": C_R, "v": C_V, "l": C_L, "e": C_E}.items():
        classes[ord(char)] = kind
    classes[[ord(c) for c in "stmd"]] = C_STMD
    return classes


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the pieces of the joined texts start (code points)."""
    n = len(points)
    kinds = code_point_classes()[points]
    first = np.zeros(n + 2, bool)           # a text starts here; so does the end
    first[text_starts] = True
    first[n:] = True
    states = scan_states(kinds + np.where(first[:n], 11, 0).astype(np.uint8))
    white = kinds <= C_SPACE
    # The kind of run that a character belongs to, whatever a contraction makes of it.
    run = np.select([white, kinds == C_NUMBER, (kinds == C_OTHER) | (kinds == C_QUOTE)],
                    [0, 1, 2], 3).astype(np.int8)
    start = np.ones(n, bool)
    start[1:] = run[1:] != run[:-1]
    # A space before other characters belongs to them. Of a longer run of white space
    # before them, all but the last character make a piece of their own.
    ends_run = white.copy()
    ends_run[:-1] &= ~white[1:]
    ends_run &= ~first[1:n + 1]             # white space that ends its text stays whole
    start |= ends_run
    led = np.flatnonzero(ends_run & (kinds == C_SPACE)) + 1
    start[led] = False
    start |= first[:n]
    # Contractions are pieces of two or three characters.
    last = np.flatnonzero(states == CONTRACTED)
    start[last] = False
    long = kinds[last] != C_STMD
    start[last[long] - 1] = False
    after = last + 1
    start[after[after < n]] |= ~white[after[after < n]] | start[after[after < n]]
    return np.flatnonzero(start)


def piece_keys(data: bytes, cuts: np.ndarray) -> np.ndarray:
    """A 64-bit key for each piece of ``data`` between neighbouring ``cuts``.

    Up to seven bytes are their own key, with their number. Longer pieces are hashed;
    among the pieces that a cache holds, two would share a key once in about 10^14.
    """
    padded = np.frombuffer(data + bytes(8), np.uint8)
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))   # the 8 bytes from each place on
    starts, sizes = cuts[:-1], np.diff(cuts)
    masks = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
    keys = (eight[starts] & masks[np.minimum(sizes, 8)]) | (np.minimum(sizes, 8).astype(np.uint64) << np.uint64(56))
    long = np.flatnonzero(sizes > 7)
    hashed = mix(eight[starts[long]] + sizes[long].astype(np.uint64))
    rest, done = np.arange(len(long)), 8
    while len(rest := rest[sizes[long[rest]] > done]):
        own = long[rest]
        part = eight[starts[own] + done] & masks[np.minimum(sizes[own] - done, 8)]
        hashed[rest] = mix(hashed[rest] * np.uint64(0x9E3779B97F4A7C15) + part)
        done += 8
    keys[long] = hashed | np.uint64(1 << 63)
    return keys


@dataclass(frozen=True)
class Ranks:
    """A vocabulary: the bytes of each id; a lower id merges first."""

    tokens: tuple[bytes, ...]

    @classmethod
    def parse(cls, content: bytes) -> Ranks:
        """From lines of base64 token and rank."""
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, content.splitlines())}
        return cls(tuple(ranks[i] for i in range(len(ranks))))


class Codec:
    """Encodes and decodes with one vocabulary; keeps the ids of pieces it has merged."""

    def __init__(self, ranks: Ranks):
        self.tokens = ranks.tokens
        self._sizes = np.array([len(t) for t in self.tokens])
        number = {t: i for i, t in enumerate(self.tokens)}
        self._number = number
        self._byte = np.array([number[bytes([b])] for b in range(256)])
        # Every way to cut a token in two tokens: the pair merges to that token.
        pairs = {(number[t[:i]], number[t[i:]]): k for k, t in enumerate(self.tokens)
                 for i in range(1, len(t)) if t[:i] in number and t[i:] in number}
        keys = np.array([a << 20 | b for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self._keys, self._merged = keys[order], np.array(list(pairs.values()), np.int64)[order]
        letters = np.arange(256)
        self._byte_pairs = self._pair_ids(self._byte[letters[:, None]], self._byte[letters[None, :]])
        self._forget()

    def _forget(self) -> None:
        self._cache: dict[int, int] = {}
        self._first, self._count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    def _pair_ids(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 20 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._merged[at], NO_PAIR)

    def _merge_long(self, piece: bytes) -> list[int]:
        """One piece with a heap of pairs, in time that grows little faster than its length."""
        ids = [self._number[bytes([b])] for b in piece]
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        number, tokens = self._number, self.tokens
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else -1
            if j >= 0 and (rank := number.get(tokens[ids[i]] + tokens[ids[j]])) is not None:
                heapq.heappush(heap, (rank, i, ids[i], ids[j]))

        for i in range(len(ids) - 1):
            offer(i)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [i for i in ids if i >= 0]

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces and how many each has: each round merges every piece's best pair."""
        sizes = np.array([len(p) for p in pieces])
        letters = np.frombuffer(b"".join(pieces), np.uint8)
        ids, owner = self._byte[letters], np.repeat(np.arange(len(pieces)), sizes)
        pair = np.full(len(ids), NO_PAIR)   # what each id and its successor merge to
        pair[:-1] = np.where(owner[1:] == owner[:-1], self._byte_pairs[letters[:-1], letters[1:]], NO_PAIR)
        done_ids, done_owner = [], []
        while len(ids):
            heads = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.minimum.reduceat(pair, heads)
            best = np.repeat(best, np.diff(np.append(heads, len(ids))))
            open_ = best < NO_PAIR
            done_ids.append(ids[~open_])
            done_owner.append(owner[~open_])
            at = np.flatnonzero(open_ & (pair == best))
            if len(at):             # of overlapping pairs, as in "aaa", take every other one
                chain = np.concatenate([[True], np.diff(at) != 1])
                place = np.arange(len(at)) - np.maximum.accumulate(np.where(chain, np.arange(len(at)), 0))
                at = at[place % 2 == 0]
            ids[at] = pair[at]
            keep = open_.copy()
            keep[at + 1] = False
            changed = np.zeros(len(ids), bool)
            changed[at] = True
            ids, owner, pair, changed = ids[keep], owner[keep], pair[keep], changed[keep]
            changed[:-1] |= changed[1:]
            again = np.flatnonzero(changed)
            inner = again[again < len(ids) - 1]
            pair[again] = NO_PAIR
            pair[inner] = np.where(owner[inner] == owner[inner + 1],
                                   self._pair_ids(ids[inner], ids[inner + 1]), NO_PAIR)
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return ids[order], np.bincount(owner, minlength=len(pieces))

    def _learn(self, keys: list[int], pieces: list[bytes]) -> np.ndarray:
        """Merges new pieces; returns their places in the cache."""
        sizes = np.array([len(p) for p in pieces])
        short = np.flatnonzero(sizes <= LONG_PIECE)
        long = np.flatnonzero(sizes > LONG_PIECE)
        ids, counts = self._merge([pieces[i] for i in short]) if len(short) else (long[:0], long[:0])
        merged = [self._merge_long(pieces[i]) for i in long]
        ids = np.concatenate([ids, *(np.array(m, np.int64) for m in merged)]).astype(np.int32)
        counts = np.concatenate([counts, [len(m) for m in merged]]).astype(np.int64)
        places = np.empty(len(pieces), np.int64)
        places[np.concatenate([short, long])] = np.arange(len(pieces)) + len(self._cache)
        self._cache.update(zip(keys, places.tolist()))
        self._first = np.concatenate([self._first, len(self._ids) + np.cumsum(counts) - counts])
        self._count = np.concatenate([self._count, counts])
        self._ids = np.concatenate([self._ids, ids])
        return places

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, the byte offset of each in its text, and each text's first id's index."""
        joined = "".join(texts)
        data = joined.encode()
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        lengths = np.array([len(t) for t in texts], np.int64)
        text_at = np.concatenate([[0], np.cumsum(lengths)])
        if not len(points):
            return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        starts = piece_starts(points, text_at[:-1][lengths > 0])
        widths = 1 + (points >= 0x80).view(np.int8) + (points >= 0x800) + (points >= 0x10000)
        byte_at = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])
        cuts = byte_at[np.append(starts, len(points))]
        keys, example, piece = np.unique(piece_keys(data, cuts), return_index=True, return_inverse=True)
        if len(self._cache) > CACHED_PIECES:
            self._forget()
        keys = keys.tolist()
        at = np.fromiter(map(self._cache.get, keys, repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(at < 0)
        if len(new):
            low, high = cuts[example[new]].tolist(), cuts[example[new] + 1].tolist()
            at[new] = self._learn([keys[i] for i in new.tolist()], [data[a:b] for a, b in zip(low, high)])
        at = at[piece]
        counts = self._count[at]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self._ids[np.repeat(self._first[at] - total[:-1], counts) + np.arange(total[-1])]
        text_ids = total[np.searchsorted(starts, text_at)]
        sizes = self._sizes[ids]
        offsets = np.cumsum(sizes) - sizes - np.repeat(byte_at[text_at[:-1]], np.diff(text_ids))
        return ids, offsets, text_ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def segments(text: str, size: int = SEGMENT_CHARS) -> list[str]:
    """The text in parts of about ``size`` characters whose ids, joined, are the text's ids.

    A space after another character always starts a piece, so that is where to cut.
    """
    parts, low = [], 0
    while len(text) - low > size:
        cut = text.find(" ", low + size)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        parts.append(text[low:cut])
        low = cut
    return [*parts, text[low:]]


@lru_cache(maxsize=1)
def _codec(ranks: Ranks) -> Codec:
    return Codec(ranks)


def encoded_texts(codec: Codec, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and byte offsets of each text in turn; null counts as empty."""
    group: list[str] = []
    sizes: list[int] = []       # parts of each waiting text

    def flush() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids, offsets, at = codec.encode(group)
        part = 0
        for size in sizes:
            low, high = at[part], at[part + size]
            own = offsets[low:high].copy()
            if size > 1:
                shift = np.cumsum([0, *(len(p.encode()) for p in group[part:part + size - 1])])
                own += np.repeat(shift, np.diff(at[part:part + size + 1]))
            yield ids[low:high], own
            part += size

    waiting = 0
    for text in texts:
        parts = segments(text.as_py() or "")
        group += parts
        sizes.append(len(parts))
        waiting += sum(map(len, parts))
        if waiting >= SEGMENT_CHARS:
            yield from flush()
            group, sizes, waiting = [], [], 0
    yield from flush()


def id_lists(codec: Codec, ids: np.ndarray, offsets: np.ndarray) -> tuple:
    """The default result for a text: its ids and the byte offset of each."""
    return ids, offsets


def encode_documents(docs: DataFrame, ranks: Ranks, id_col: str = "doc_id", text_col: str = "text",
                     columns: str = "ids array<int>, offsets array<bigint>",
                     result: Callable[[Codec, np.ndarray, np.ndarray], tuple] = id_lists) -> DataFrame:
    """Every document encoded whole: ``id_col`` and ``columns``, a row for each row.

    ``result`` makes the values of ``columns`` from a text's ids and offsets; it runs in
    the tasks, so that long id lists needn't leave them. Special tokens aren't used: their
    strings are ordinary text. Null texts count as empty, which has no ids. Null and
    repeated ids are kept; other columns take no part; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    selected = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("__text"))
    schema = StructType([selected.schema[0], *StructType.fromDDL(columns).fields])
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            rows = [result(codec, *x) for x in encoded_texts(codec, batch.column(1))]
            values = [pa.array(v, f.type) for v, f in zip(zip(*rows), list(arrow)[1:])]
            if rows:
                yield pa.record_batch([batch.column(0), *values], schema=arrow)

    return selected.mapInArrow(encode, schema)
