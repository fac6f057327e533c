import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import pyarrow as pa
import pytest

from airlake.llm import collocations as phrases


def pieces(text: str | None) -> list[list[str]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower)]


def brute_force(docs: list[tuple], least: int, top: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in pieces(text):
            words[lang or "und"] += len(piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(piece[i:i + size]) for i in range(len(piece) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        found = []
        for p in candidates:
            longer = [q for q in candidates if len(q) > len(p) and p in (q[:len(p)], q[len(q) - len(p):])]
            if any(100 * f[q] >= 50 * f[p] for q in longer):
                continue
            score, cut = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, l, r, words[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up(count: int, seed: int) -> list[tuple]:
    """Texts of a few made-up words, some of which often follow each other."""
    draw = random.Random(seed)
    pool = ["red", "Fox", "the", "é", "漢字", "a", "b-c", "New York", "per se now", "\x00", "'"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\x0b", ";"]
    return [(draw.choice(["en", "fr", None]), "".join(draw.choice(pool) + draw.choice(ends) for _ in range(draw.randint(0, 80))))
            for _ in range(count)]


@pytest.mark.parametrize("filter_bits", [phrases.FILTER_BITS, 1 << 15])
def test_phrases_equal_brute_force(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(phrases, "FILTER_BITS", filter_bits)
    docs = made_up(200, 8) + [("en", None), (None, ""), ("de", "once upon a time"), ("fr", "x" * 500 + " " + "ab cd " * 400)]
    got = phrases.collocations(spark.createDataFrame(docs, "lang string, text string").repartition(3), top=60)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(docs, 10, 60)


@pytest.mark.parametrize("size", [1, 2, 3])
def test_counts_hold_across_stretches_and_spills(monkeypatch, size):
    for name, value in {"BURST": 3, "CAPACITY": 40, "STRETCH": 64, "VOCABULARY": 60, "ROWS_AT_ONCE": 7}.items():
        monkeypatch.setattr(phrases, name, value)
    docs = [(lang or "und", text) for lang, text in made_up(60, 9)] + [("fr", "x" * 500 + " " + "ab cd " * 40), ("fr", "y" * 200)]
    all_may = SimpleNamespace(value=phrases.np.full(1 << 12, 255, phrases.np.uint8))
    batches = [pa.record_batch(list(zip(*docs[low:low + 20])), ["lang", "text"]) for low in range(0, len(docs), 20)]
    got = Counter()
    for run in phrases._counter(size, all_may)(iter(batches)):
        for row in run.to_pylist():
            got[row["lang"], row["phrase"]] += row["times"]
    assert got == Counter((lang, " ".join(piece[i:i + size])) for lang, text in docs for piece in pieces(text)
                          for i in range(len(piece) - size + 1))


def test_trie_counts_what_it_was_given(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 5)
    trie, draw = phrases.PhraseTrie(3), random.Random(2)
    ids = trie.number("en", [b"a", b"b", b"c", b"d"])
    given = [tuple(draw.choices(range(4), weights=[20, 5, 1, 1], k=3)) for _ in range(2000)]
    for low in range(0, len(given), 100):
        trie.add(phrases.np.array([sum(int(ids[w]) << phrases.WORD_BITS * (2 - i) for i, w in enumerate(p)) for p in given[low:low + 100]]))
    assert len(trie.tables) > 4 and trie.phrases == len(set(given))
    runs = [[*trie.spill(30)], [*trie.spill()]]
    rows = [row for run in runs for batch in run for row in batch.to_pylist()]
    assert {tuple("abcd".index(w) for w in r["phrase"].split()): r["times"] for r in rows} == Counter(given)
    assert len(rows) == len(set(given)) and trie.phrases == 0


def test_odd_rows(spark, odd_texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in odd_texts], "rank long, text string, lang string")
    assert [(r.phrase, r.a) for r in phrases.collocations(docs).collect()] == [("word word word", 3998)]
    assert phrases.collocations(docs.limit(0)).collect() == []
