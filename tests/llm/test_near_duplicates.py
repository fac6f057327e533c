import random
import re

import numpy as np
import pytest

from airlake.llm import components as link_groups
from airlake.llm import near_duplicates as near
from airlake.llm.components import components
from airlake.llm.workspace import Workspace


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows: list[tuple]) -> dict:
    """Groups by comparing every two documents."""
    sets = {i: shingle_set(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def made_up_documents(count: int, seed: int) -> list[tuple[int, str]]:
    """Unrelated texts, copies with 0 to 12 changed words, and texts that share a passage."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefghijk", k=4))
    texts, passage = [[word() for _ in range(draw.randint(1, 200))] for _ in range(count // 4)], [word() for _ in range(80)]
    while len(texts) < count:
        new = list(texts[draw.randrange(count // 8)]) if draw.random() < 0.8 else passage + [word() for _ in range(60)]
        for _ in range(draw.randint(0, 12)):
            new[draw.randrange(len(new))] = word()
        texts.append(new)
    draw.shuffle(texts)
    return [(i * 7 % (count * 3), " ".join(t)) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [1_000, 7])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_CLASSES", block)
    rows = list(dict(made_up_documents(400, 3)).items()) + [(9001, None), (9002, ""), (9003, " "), (9004, "A b"), (9005, "a  B")]
    got = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == brute_force(rows)


def test_odd_documents(spark, odd_texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in odd_texts], "doc_id long, text string, class string, id int")
    rows = near.near_duplicates(docs).collect()
    assert len(rows) == len(odd_texts)
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    assert all(r.kept for r in rows)
    assert near.near_duplicates(docs.limit(0)).collect() == []


def test_one_short_text_alone(spark):
    docs = spark.createDataFrame([(1, "hello world")], "doc_id long, text string")
    assert [tuple(r) for r in near.near_duplicates(docs).collect()] == [(1, 1, 1, True)]


@pytest.mark.parametrize("task_links", [1_000_000, 10])
def test_components_of_chains_and_stars(spark, monkeypatch, task_links):
    monkeypatch.setattr(link_groups, "TASK_LINKS", task_links)
    draw = random.Random(4)
    chain = list(range(100, 160))
    draw.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(7, 200 + i) for i in range(50)] + [(3, 7), (9, 9), (300, 301), (301, 300)]
    found = components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "test"), "test")
    got = {r.node: r.component for r in found.collect()}
    assert got == {**{n: 100 for n in chain}, 3: 3, 7: 3, **{200 + i: 3 for i in range(50)}, 300: 300, 301: 300}


def test_similar_pairs_at_the_limit():
    sets = [np.arange(0, 7, dtype=np.uint64), np.arange(1, 8, dtype=np.uint64), np.arange(2, 9, dtype=np.uint64)]
    assert near.similar_pairs(sets).tolist() == [[True, True, False], [True, True, True], [False, True, True]]
