import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from airlake.llm.checksums import joined
from airlake.llm.resampling import resample


def test_checksums_of_joined_texts():
    draw = random.Random(1)
    pairs = [(draw.randbytes(draw.randint(0, 9)), draw.randbytes(n)) for n in (0, 1, 5, 63, 64, 65, 4096, 300_000)]
    crcs = lambda texts: np.array([zlib.crc32(t) for t in texts], np.uint32)
    first, second = zip(*pairs)
    got = joined(crcs(first), crcs(second), np.array([len(b) for b in second]))
    assert got.tolist() == crcs([a + b for a, b in pairs]).tolist()


def runs(text: str | None) -> tuple[list[int], int]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000
            for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def brute_force(docs: list[tuple], target: list[str], percent: int) -> dict:
    found = {i: runs(t) for i, t in docs}
    source, wanted = Counter(), Counter()
    for buckets, _ in found.values():
        source.update(buckets)
    for text in target:
        wanted.update(runs(text)[0])
    total, all_wanted = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * total / ((source[b] + 1) * all_wanted)))
    out = {}
    for i, (buckets, words) in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        out[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    able = sorted((i for i, (_, words) in found.items() if words >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[:percent * len(able) // 100], 1):
        out[i][3] = rank
    return out


def made_up(count: int, seed: int) -> list[tuple]:
    draw = random.Random(seed)
    pool = ["the", "Of", "über", "漢字", "x1", "A", "long" * 40, "end."]
    texts = [draw.choice(["", " ", "-"]) + draw.choice([" ", ", ", "\n"]).join(draw.choices(pool, k=draw.randint(0, 60)))
             for _ in range(count)]
    return list(enumerate(texts))


def test_draw_equals_brute_force(spark):
    docs = made_up(300, 2) + [(900, None), (901, ""), (902, "the " * 5000)]
    target = [t for _, t in made_up(20, 3)] + [None, "of the"]
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    got = resample(rows, spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    assert {r.document.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got.collect()} == brute_force(docs, target, 30)


def test_odd_rows(spark, odd_texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in odd_texts], "doc_id long, text string, score string, rank int")
    target = docs.select("text")
    got = resample(docs, target, percent=100, least_words=1).collect()
    assert len(got) == len(odd_texts) and all(r.document.score == "x" for r in got)
    drawn = sorted(r.rank for r in got if r.rank)
    assert drawn == list(range(1, len(drawn) + 1))
    assert len({r.score for r in got if r.document.doc_id == 7}) == 1
    assert resample(docs.limit(0), target).collect() == []
    assert all(r.rank is None for r in resample(docs, target.limit(0)).collect())
