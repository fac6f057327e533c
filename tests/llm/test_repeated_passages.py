import random
from collections import Counter

import numpy as np

from airlake.llm.repeated_passages import chunks, cuts, remove_repeats, repeated_passages, stretches

SCHEMA = "doc_id long, text string, key string, start int"


def words(draw: random.Random, count: int) -> str:
    return " ".join("".join(draw.choices("abcdefghijklmnopé", k=draw.randint(2, 9))) for _ in range(count))


def documents(seed: int = 1):
    """Made-up texts; those with an odd id below 40 hold the same passage of 51 words."""
    draw = random.Random(seed)
    passage = words(draw, 51)
    rows = [(i, words(draw, draw.randint(20, 150)) + " " + (passage + " " if i % 2 and i < 40 else "")
             + words(draw, draw.randint(1, 150)), None, 0) for i in range(80)]
    return passage, rows


def test_finds_shared_passages_and_nothing_else(spark):
    passage, rows = documents()
    texts = {r[0]: r[1] for r in rows}
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in found} == {i for i in texts if i % 2 and i < 40}
    assert sum(r.kept for r in found) >= 1
    for r in found:
        assert texts[r.doc_id][r.start:r.end].strip() in passage


def test_removal_keeps_one_copy_and_all_other_text(spark):
    passage, rows = documents(2)
    texts = {r[0]: r[1] for r in rows}
    left = {r.doc_id: r.text for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    middle = " ".join(passage.split()[18:33])
    assert sum(middle in t for t in left.values()) == 1
    assert all(left[i] == t for i, t in texts.items() if not (i % 2 and i < 40))
    for i, text in texts.items():
        before, _, after = text.partition(passage)
        assert left[i].startswith(before) and left[i].endswith(after)


def test_words_repeated_in_different_documents_are_no_passage(spark):
    """Made-up texts: each part of the first one is in another document, but never two of them."""
    draw = random.Random(7)
    parts = [words(draw, 20) for _ in range(8)]
    rows = [(0, " ".join(parts), None, 0)]
    rows += [(i, f"{words(draw, 40)} {p} {words(draw, 40)}", None, 0) for i, p in enumerate(parts, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert repeated_passages(docs).collect() == []
    assert {r.doc_id: r.text for r in remove_repeats(docs).collect()} == {r[0]: r[1] for r in rows}


def test_part_of_a_passage_elsewhere_does_not_hide_its_holders(spark):
    """Made-up texts: many documents also hold a short middle part of what two others share."""
    draw = random.Random(8)
    passage = words(draw, 56)
    middle = " ".join(passage.split()[18:38])
    rows = [(i, f"{words(draw, 40)} {passage if i < 2 else middle} {words(draw, 40)}", None, 0) for i in range(30)]
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.kept) for r in found) in ([(0, False), (1, True)], [(0, True), (1, False)])


def test_overlapping_passages_stay_whole_once(spark):
    """Made-up texts cut from one long text at different places."""
    draw = random.Random(9)
    source = words(draw, 600).split()
    rows = []
    for i in range(25):
        low = draw.randrange(450)
        rows.append((i, " ".join([words(draw, 20), *source[low:low + draw.randint(60, 150)], words(draw, 20)]), None, 0))
    left = [r.text for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()]
    held = Counter()
    for _, text, *_ in rows:
        digests, starts, ends, counts = chunks(np.frombuffer(text.encode(), np.uint8))
        _, first, end = stretches(digests, counts, 30)
        held.update({text[starts[a]:ends[b - 1]] for a, b in zip(first, end)})
    repeated = [part for part, holders in held.items() if holders > 1]
    assert len(repeated) > 80 and all(any(part in text for text in left) for part in repeated)
    assert sum(map(len, left)) < 0.6 * sum(len(r[1]) for r in rows)


def test_stretches_reach_both_ends():
    counts = np.array([20, 10, 5, 0, 40, 3])
    _, first, end = stretches(np.arange(6), counts, 30)
    assert set(zip(first.tolist(), end.tolist())) == {(0, 2), (0, 3), (0, 4), (1, 5), (2, 5), (3, 5), (4, 5), (4, 6)}


def test_insertion_changes_few_chunks():
    text = words(random.Random(5), 3000)
    digests = lambda t: set(chunks(np.frombuffer(t.encode(), np.uint8))[0].tolist())
    before, after = digests(text), digests(text[:5000] + "inserted" + text[5000:])
    assert len(before - after) <= 4 and len(before) > 300


def test_chunks_cover_the_text():
    for text in ("", "a", "a" * 5000, "é" * 300, "漢字" * 200, words(random.Random(6), 500)):
        data = np.frombuffer(text.encode(), np.uint8)
        _, starts, ends, counts = chunks(data)
        assert starts.tolist()[1:] == ends.tolist()[:-1] and counts.sum() == len(text.split())
        assert (len(text) == 0) or (starts[0], ends[-1]) == (0, len(text))
        assert all((data[c] & 0xC0) != 0x80 for c in cuts(data)[:-1] if len(data))


def test_odd_documents(spark, odd_texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in odd_texts], SCHEMA)
    assert repeated_passages(docs).collect() == []
    assert remove_repeats(docs).count() == len(odd_texts)
    twice = docs.union(docs.selectExpr("doc_id + 100", "text", "key", "start"))
    assert {r.doc_id for r in repeated_passages(twice).collect()} >= {9, 109}
    assert repeated_passages(docs.limit(0)).collect() == remove_repeats(docs.limit(0)).collect() == []
