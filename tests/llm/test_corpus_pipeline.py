"""The documents, credentials included, are made up for these tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(1)
    words = lambda n: " ".join("".join(draw.choices("abcdefghijklm", k=5)) for _ in range(n))
    shared, rows = words(60), []
    for i in range(120):
        text = f"{words(80)} {shared if i % 10 == 0 else ''} {words(50)}"
        rows.append((i, text + (f' token = "{draw.getrandbits(128):032x}"' if i % 3 == 0 else "")))
    rows += [(200 + i, rows[i][1] + " end") for i in range(5)]
    rows += [(300, None), (301, ""), (302, "12 34"), (None, words(40))]
    return spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in rows], SCHEMA)


def test_stages_take_effect(spark, docs, tmp_path):
    kept = {}
    for name, stage in pipeline.STAGES:
        before, docs = docs, stage(spark, docs, "")
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert name == "packing" or docs.columns == before.columns
        kept[name] = docs.collect()
    ids = lambda name: {r.doc_id for r in kept[name]}
    assert ids("language") == {None, *range(120), *range(200, 205)}
    assert ids("near duplicates") == {None, *range(120)} == ids("repeated passages") == ids("secrets")
    assert sum(len(r.text) for r in kept["repeated passages"]) < sum(len(r.text) for r in kept["near duplicates"]) - 2500
    assert not [r for r in kept["secrets"] if 'token = "' in r.text] and all(r.n_chars == len(r.text) for r in kept["secrets"])
    assert np.isin(list(ids("secrets") - {None}), list(ids("packing"))).all()


def test_stages_take_an_empty_table(spark, docs):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").collect() == []


def test_unlabelled_documents_stay(spark, docs):
    none = docs.withColumn("lang", F.lit(None).cast("string"))
    with pytest.warns(UserWarning, match="No document has a language label"):
        assert pipeline.known_languages(spark, none, "").count() == docs.count()
    some = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    assert {r.doc_id for r in pipeline.known_languages(spark, some, "").collect()} == {None, *range(120), *range(200, 205)}
