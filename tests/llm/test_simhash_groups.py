import random
import re

import numpy as np
import pytest
import xxhash

from airlake.llm import simhash_groups as groups


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_force(prints: dict[int, int], radius: int = 3) -> dict[int, int]:
    """Groups by comparing every two fingerprints."""
    group = {i: i for i in prints}
    for a in sorted(prints):
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def made_up_texts(count: int, seed: int) -> list[str]:
    """Unrelated texts, and long copies of some with one changed word."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdEFGé", k=4))
    texts = [[word() for _ in range(draw.choice([0, 1, 2, 3, 4, 300]))] for _ in range(count // 2)]
    long = [t for t in texts if len(t) == 300]
    while len(texts) < count:
        new = list(draw.choice(long))
        new[draw.randrange(300)] = word()
        texts.append(new)
    return [draw.choice([" ", "\n", " \t"]).join(t) for t in texts]


@pytest.mark.parametrize("group_rows", [1 << 14, 8])
def test_groups_equal_brute_force(spark, monkeypatch, group_rows):
    monkeypatch.setattr(groups, "GROUP_ROWS", group_rows)
    docs = [(i * 11 % 4001, t) for i, t in enumerate(made_up_texts(300, 5))] + [(5000, None), (5001, " ")]
    prints = {i: plain_fingerprint(t) for i, t in docs}
    want = brute_force(prints)
    got = groups.fingerprint_groups(spark.createDataFrame(docs, "doc_id long, text string").repartition(5))
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got.collect()} == {
        i: (f"{p:016x}", want[i]) for i, p in prints.items()}
    assert len(set(want.values())) < len(set(prints.values()))      # some differ and are linked


@pytest.mark.parametrize("radius", [1, 2, 3, 6])
def test_bit_sliced_comparison_equals_counting_bits(monkeypatch, radius):
    monkeypatch.setattr(groups, "ITEMS_AT_ONCE", 50)
    rng = np.random.default_rng(radius)
    sizes = np.array([1, 64, 65, 2, 1, 200])
    prints = rng.integers(0, 2 ** 64, sizes.sum(), np.uint64)
    near = rng.random(len(prints)) < 0.7
    prints[near] = np.uint64(12345)
    for _ in range(4):
        prints ^= np.uint64(1) << rng.integers(0, 64, len(prints)).astype(np.uint64)
    group = np.repeat(np.arange(len(sizes)), sizes)
    want = {(a, b) for a in range(len(prints)) for b in range(a + 1, len(prints))
            if group[a] == group[b] and int(prints[a] ^ prints[b]).bit_count() <= radius}
    got = [pair for a, b in groups.near_pairs(prints, sizes, radius) for pair in zip(a.tolist(), b.tolist())]
    assert len(got) == len(set(got)) and set(got) == want


def test_odd_rows(spark, odd_texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in odd_texts], "doc_id long, text string, fingerprint string")
    rows = groups.fingerprint_groups(docs).collect()
    assert len(rows) == len(odd_texts)
    assert {r.component_id for r in rows if r.fingerprint == "0" * 16} == {2}
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    assert groups.fingerprint_groups(docs.limit(0)).collect() == []
