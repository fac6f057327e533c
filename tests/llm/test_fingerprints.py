import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from airlake.llm.fingerprints import add_fingerprints, as_hex, find_near, fingerprints, likeness, simhash
from airlake.llm.text_arrays import mix


def distance(one, other) -> int:
    return sum(((a ^ b) & (1 << 64) - 1).bit_count() for a, b in zip(one, other))


def test_likeness_follows_the_shared_part(spark):
    draw = random.Random(1)
    rows = []
    for i in range(60):
        words = [str(draw.randrange(10**6)) for _ in range(600)]
        rows.append((i, " ".join(words), " ".join(words[:450] + [w[::-1] + "x" for w in words[450:]]),
                     " ".join(w + "y" for w in words)))
    df = spark.createDataFrame(rows, "doc_id long, a string, b string, c string")
    marks = add_fingerprints(df, {"a": "x", "b": "y", "c": "z"})
    means = marks.agg(F.avg(likeness(F.col("x"), F.col("y"))), F.avg(likeness(F.col("x"), F.col("z")))).first()
    assert abs(means[0] - 0.75) < 0.05 and means[1] < 0.15


def test_search_equals_brute_force(spark):
    draw = random.Random(2)
    base = [(draw.getrandbits(64), draw.getrandbits(64)) for _ in range(40)]
    marks = set()
    for high, low in base:
        for flips in range(6):
            bits = high << 64 | low
            for bit in draw.sample(range(128), flips):
                bits ^= 1 << bit
            marks.add((bits >> 64, bits & (1 << 64) - 1))
    signed = [[x - (1 << 64) if x >> 63 else x for x in m] for m in sorted(marks)]
    df = spark.createDataFrame([(m,) for m in signed + signed[:5] + [None]], "fingerprint array<long>")
    queries = spark.createDataFrame([(m,) for m in signed[::7]], "fingerprint array<long>")
    got = {(tuple(r.query), tuple(r.found), r.distance) for r in find_near(queries, df, radius=3).collect()}
    expected = {(tuple(q), tuple(m), distance(q, m)) for q in signed[::7] for m in signed if distance(q, m) <= 3}
    assert got == expected and len(expected) > len(signed[::7])


def test_odd_documents(spark, odd_texts):
    docs = spark.createDataFrame([(i, t, 5) for i, t in odd_texts], "doc_id long, text string, fingerprint int")
    marks = add_fingerprints(docs, {"text": "mark"}).select("doc_id", as_hex(F.col("mark")).alias("mark")).collect()
    by_id = {}
    for row, (_, text) in zip(marks, odd_texts):
        assert (row.mark == "0" * 32) == (not (text or "").split())
        by_id.setdefault(text, set()).add(row.mark)
    assert all(len(m) == 1 for m in by_id.values())
    assert add_fingerprints(docs.limit(0), {"text": "mark"}).collect() == []


def test_word_order_and_white_space():
    one, same, other = fingerprints(pa.array(["A b  c d e", "a B c\nd e ", "e d c b a"]))
    assert one == same != other


def test_bits_follow_the_weighted_votes():
    draw = random.Random(2)
    for size in (0, 1, 2, 7, 500):
        terms = [draw.choice([draw.getrandbits(64), 7, 2**64 - 1]) for _ in range(size)]
        votes = [0.0] * 128
        for term, count in Counter(terms).items():
            second = int(mix(np.array([(term + 1) % 2**64], np.uint64))[0])
            bits = "".join(f"{byte:08b}" for half in (term, second) for byte in half.to_bytes(8, "little"))
            votes = [v + (1 + math.log(count)) * (1 if bit == "1" else -1) for v, bit in zip(votes, bits)]
        expected = "".join("1" if v > 2e-3 else "0" for v in votes)
        got = simhash(np.array(terms, np.uint64))
        assert "".join(f"{half % 2**64:064b}" for half in got) == expected
