"""Phrases whose words occur together far more often than by chance, in each language.

Phrases are counted level by level. A phrase can be frequent only if both phrases that lack
its first or its last word are, so each level counts only phrases whose parts may be: a
bitmap of fixed size tells which certainly aren't.

A task counts in a trie whose first levels lead from word to word and whose leaves are hash
tables of phrases. A table that grows too large bursts into one for each next word. When the
trie is full, its largest subtrees are spilled as sorted runs. The runs of all tasks are then
dealt by ranges of phrases, so that phrases with a common beginning meet in one partition,
or in several neighbouring ones if they are many, and their counts are added up.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.llm.checksums import joined
from airlake.llm.text_arrays import utf8_view
from airlake.llm.workspace import Workspace

LONGEST = 3                 # words of a phrase; as many ids fit 63 bits
WORD_BITS = 21
BURST = 1 << 15             # phrases in a table before it bursts
CAPACITY = 1_000_000        # phrases in a task's trie before it spills
VOCABULARY = 1 << 20        # words that a task numbers before it starts anew
STRETCH = 1 << 20           # bytes of text that are split into words at a time
FILTER_BITS = 1 << 26
ROWS_AT_ONCE = 50_000
PIECE_END = np.zeros(256, bool)
PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAP = PIECE_END.copy()
GAP[[0x20, 0x09]] = True
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
RUN = "lang string, phrase string, times long"


class PhraseTrie:
    """How often phrases of ``size`` words occur. Ids of words start at 1.

    A phrase is a number that holds the ids of its words, the first one highest. Half an id
    leads from each level to the next; a table's name is the part of the number that leads to it.
    """

    def __init__(self, size: int):
        self.size = size
        self.ids: dict[str, dict[bytes, int]] = {}
        self.words = 0
        self.tables: defaultdict[int, Counter] = defaultdict(Counter)
        self.depth = np.zeros(1 << WORD_BITS, np.uint8)     # the level of a phrase's table, by its first word
        bits = WORD_BITS * size
        self.paths = np.array([-1 << bits - level * WORD_BITS // 2 for level in range(2 * size)])
        self.phrases = 0

    def number(self, lang: str, words: list[bytes]) -> np.ndarray:
        """The ids of words, new ones included."""
        known = self.ids.setdefault(lang, {})
        out = np.empty(len(words), np.int64)
        for place, word in enumerate(words):
            found = known.get(word)
            if found is None:
                self.words += 1
                found = known[word] = self.words
            out[place] = found
        return out

    def add(self, phrases: np.ndarray) -> None:
        """Counts phrases, which repeat as often as they occur."""
        phrases = np.sort(phrases)
        names = phrases & self.paths[self.depth[phrases >> WORD_BITS * (self.size - 1)]]
        starts = np.flatnonzero(np.diff(names, prepend=-1))
        for name, low, high in zip(names[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(names)]):
            table = self.tables[name]
            before = len(table)
            table.update(phrases[low:high].tolist())
            self.phrases += len(table) - before
            if len(table) > BURST:
                self._burst(name)

    def _burst(self, name: int) -> None:
        """Replaces a table by those of the next level, unless it is on the last."""
        low = name >> WORD_BITS * (self.size - 1)
        level = int(self.depth[low])
        if level == len(self.paths) - 1:
            return
        words = 1 << max(WORD_BITS - level * WORD_BITS // 2, 0)      # that lead to this table
        self.depth[low:low + words] = level + 1
        path = int(self.paths[level + 1])
        for phrase, times in self.tables.pop(name).items():
            self.tables[phrase & path][phrase] = times

    def spill(self, keep: int = 0) -> Iterator[pa.RecordBatch]:
        """Takes out the largest subtrees, until at most ``keep`` phrases are left, as one sorted run."""
        gone = []
        for name in sorted(self.tables, key=lambda n: -len(self.tables[n])):
            if self.phrases <= keep:
                break
            gone.append(self.tables.pop(name))
            self.phrases -= len(gone[-1])
        phrases = np.fromiter((p for table in gone for p in table), np.int64)
        times = np.fromiter((n for table in gone for n in table.values()), np.int64)
        order = np.argsort(phrases)
        # Words are numbered in order, but each language has its own list.
        langs, words = np.empty(self.words, object), np.empty(self.words, object)
        for lang, known in self.ids.items() if gone else ():
            places = np.fromiter(known.values(), np.int64, len(known)) - 1
            langs[places], words[places] = lang, list(known)
        langs, words = pa.array(langs, pa.string()), pa.array(words, pa.binary())
        for low in range(0, len(order), ROWS_AT_ONCE):
            part = phrases[order[low:low + ROWS_AT_ONCE]]
            ids = [(part >> WORD_BITS * i & (1 << WORD_BITS) - 1) - 1 for i in reversed(range(self.size))]
            text = pc.binary_join_element_wise(*(words.take(pa.array(i)) for i in ids), b" ")
            yield pa.record_batch([langs.take(pa.array(ids[0])), text.cast(pa.string()),
                                   pa.array(times[order[low:low + ROWS_AT_ONCE]])], ["lang", "phrase", "times"])

    def clear(self) -> Iterator[pa.RecordBatch]:
        """Spills everything and forgets all words."""
        yield from self.spill()
        self.__init__(self.size)


def stretch_words(data: np.ndarray, edges: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The lower-cased words of a stretch of bytes, the piece that each is in, and where it starts.

    Texts begin at ``edges``. Words and pieces end with their text.
    """
    begins = np.zeros(len(data) + 1, bool)
    begins[edges] = True
    gap = GAP[data]
    starts = ~gap & (np.concatenate([[True], gap[:-1]]) | begins[:-1])
    letters = LOWER[data[~gap]]
    offsets = np.append(np.flatnonzero(starts[~gap]), len(letters)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                  [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    starts = np.flatnonzero(starts)
    return words.dictionary_encode(), np.cumsum(PIECE_END[data] | begins[:-1], dtype=np.int32)[starts], starts


def stretches(texts: pa.Array, size: int) -> Iterator[tuple[pa.DictionaryArray, np.ndarray]]:
    """Words and pieces of all texts, in stretches that hold each run of ``size`` words once."""
    data, offsets = utf8_view(texts)
    low, length = 0, STRETCH
    while low < len(data):
        high = min(low + length, len(data))
        edge = int(offsets[np.searchsorted(offsets, high)])
        gaps = np.flatnonzero(GAP[data[high:edge]])         # never cut a word
        high = high + int(gaps[0]) if len(gaps) else edge
        inner = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high, "right")]
        words, pieces, starts = stretch_words(data[low:high], inner - low)
        if high < len(data) and size > 1:
            if len(words) < size:
                length *= 2     # a few very long words
                continue
            low += int(starts[1 - size])
        else:
            low = high
        length = STRETCH
        yield words, pieces


def _may_be_frequent(frequent: np.ndarray, lang: str, words: pa.DictionaryArray, ids: np.ndarray, size: int) -> np.ndarray:
    """Whether the run of ``size`` words that starts at each word may be frequent."""
    mask = np.uint32(8 * len(frequent) - 1)

    def look_up(crcs: np.ndarray) -> np.ndarray:
        place = (crcs ^ np.uint32(zlib.crc32(lang.encode()))) & mask
        return (frequent[place >> 3] >> (place & 7) & 1).astype(bool)

    crcs = np.array([zlib.crc32(w) for w in words.dictionary.to_pylist()], np.uint32)
    if size == 1:
        return look_up(crcs)[ids]
    lengths = pc.binary_length(words.dictionary).to_numpy()
    spaced = joined(np.full(len(crcs), zlib.crc32(b" "), np.uint32), crcs, lengths)
    number = max(len(ids) - size + 1, 0)
    found = crcs[ids[:number]]
    for i in range(1, size):
        following = ids[i:i + number]
        found = joined(found, spaced[following], lengths[following] + 1)
    return look_up(found)


def _counter(size: int, frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the phrases of ``size`` words in rows ``lang, text``; both parts of a phrase may be frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie(size)
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for place, lang in enumerate(langs.dictionary.to_pylist()):
                for words, pieces in stretches(batch.column(1).filter(pc.equal(langs.indices, place)), size):
                    if trie.words + len(words.dictionary) > VOCABULARY:
                        yield from trie.clear()
                    ids, number = words.indices.to_numpy().astype(np.int64), max(len(words) - size + 1, 0)
                    wanted = pieces[:number] == pieces[size - 1:]
                    if size > 1:
                        parts = _may_be_frequent(frequent.value, lang, words, ids, size - 1)
                        wanted &= parts[:-1] & parts[1:]
                    starts = np.flatnonzero(wanted)
                    places = [ids[starts + i] for i in range(size)]
                    used = np.flatnonzero(np.bincount(np.concatenate(places), minlength=1))
                    named = np.zeros(len(words.dictionary) + 1, np.int64)
                    named[used] = trie.number(lang, words.dictionary.take(pa.array(used)).to_pylist())
                    trie.add(sum(named[p] << WORD_BITS * (size - 1 - i) for i, p in enumerate(places)))
                    if trie.phrases > CAPACITY:
                        yield from trie.spill(CAPACITY // 2)
        yield from trie.spill()

    return count


def _filter(phrases: DataFrame) -> np.ndarray:
    """A bitmap with a bit for each phrase of ``lang, phrase``; it has ``FILTER_BITS`` at any size of the table."""
    place = F.crc32("phrase").bitwiseXOR(F.crc32("lang")).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = phrases.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"]):
        found = np.frombuffer(bits.as_buffer(), np.uint8)
        out[(part - 1) * len(found):part * len(found)] = found
    return out


def count_phrases(rows: DataFrame, work: Workspace, least: int) -> tuple[DataFrame, DataFrame]:
    """(``lang, phrase, words, times`` of all phrases that occur ``least`` times, ``lang, n`` of all words)."""
    context, levels, totals, frequent = rows.sparkSession.sparkContext, None, None, None
    for size in range(1, LONGEST + 1):
        runs = work.keep(rows.mapInArrow(_counter(size, frequent), RUN), f"runs-{size}")
        if size == 1:
            totals = runs.groupBy("lang").agg(F.sum("times").alias("n"))
        merged = runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
        level = work.keep(merged.filter(F.col("times") >= least).withColumn("words", F.lit(size)), f"phrases-{size}")
        levels = level if levels is None else levels.union(level)
        if size < LONGEST:
            frequent = context.broadcast(_filter(level))
    return levels, totals


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10,
                 most_of: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A-Z count as a-z. Words are separated by spaces and tabs, and phrases don't go beyond
    ``.,;:!?`` or the end of a line. A phrase that occurs ``a`` times, at least ``least``, is cut
    into two parts that occur ``l`` and ``r`` times. Its score is floor(1,000,000 * a * a / (l *
    r)), at the cut that makes it lowest, the first of several. Phrases inside a longer one that
    occurs at least ``most_of`` percent as often are left out. ``n`` is the number of words in
    the language. Equal scores are ranked by ``a``, then by the phrase's bytes.

    Null languages count as ``und``; null and empty texts have no words. Texts are counted whole,
    in stretches, however long. Repeated rows count each time; other columns take no part.
    """
    work = Workspace(docs.sparkSession, "collocations")
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    phrases, totals = count_phrases(rows, work, least)

    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = phrases.filter("words > 1").withColumn("cut", cut).withColumns({
        "left": F.expr("substring_index(phrase, ' ', cut)"),
        "right": F.expr("substring_index(phrase, ' ', cut - words)")})
    for part, name in (("left", "l"), ("right", "r")):
        times = phrases.select("lang", F.col("phrase").alias(part), F.col("times").alias(name))
        cuts = cuts.join(times, ["lang", part])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("times", "l", "r")}
    cuts = work.keep(cuts.withColumns({"square": 1_000_000 * exact["times"] * exact["times"], "product": exact["l"] * exact["r"]})
                     .withColumn("score", F.expr("square div product")).drop("square", "product"), "cuts")

    best = cuts.groupBy("lang", "phrase", F.col("times").alias("a")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    # Parts that lack one word are enough: whatever lies deeper in a phrase lies in one of them, and is as frequent.
    often = lambda part: 100 * F.col("times") >= most_of * F.col(part)
    inside = cuts.filter((F.col("cut") == F.col("words") - 1) & often("l")).select("lang", F.col("left").alias("phrase")).union(
        cuts.filter((F.col("cut") == 1) & often("r")).select("lang", F.col("right").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = best.join(inside.distinct(), ["lang", "phrase"], "left_anti").withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "best.l", "best.r", "n", "best.score")
