import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlake.llm.language_id import (UNKNOWN, fit_language_model, fit_temperature, identify_languages,
                                     ngram_counts)

SYLLABLES = {"aa": "ka to mi ra no".split(), "bb": "stro gle wen dirk zul".split(),
             "cc": "éa ou çi leux tré".split()}


def made_up_texts(count: int, seed: int) -> list[tuple[int, str, str]]:
    """Documents in three invented languages."""
    draw = random.Random(seed)
    return [(i, " ".join("".join(draw.choices(SYLLABLES[lang], k=2)) for _ in range(draw.randint(3, 40))), lang)
            for i in range(count) for lang in [draw.choice(sorted(SYLLABLES))]]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(spark.createDataFrame(made_up_texts(600, 1), "doc_id long, text string, lang string"))


def test_held_out_accuracy(spark, model):
    docs = spark.createDataFrame(made_up_texts(300, 2), "doc_id long, text string, lang string")
    rows = identify_languages(docs, model).select("document.lang", "lang_pred", "score").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    assert (model.weights == 0).mean() > 0.5


def test_odd_documents_and_clashing_columns(spark, model, odd_texts):
    docs = spark.createDataFrame([(i, t, "s") for i, t in odd_texts], "doc_id long, text string, score string")
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        has_letter = any(c.isalpha() for c in row.document.text or "")
        assert (row.lang_pred == UNKNOWN) == (not has_letter)
    assert identify_languages(docs.limit(0), model).collect() == []


def test_without_labelled_rows(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    row = identify_languages(docs, fit_language_model(docs)).first()
    assert (row.lang_pred, row.score) == (UNKNOWN, 0.0)


def test_ngrams_treat_all_gaps_alike():
    one, other = ngram_counts("ab, cd"), ngram_counts("AB 12 \n cd!")
    assert np.array_equal(one[0], other[0]) and np.array_equal(one[1], other[1])


def test_temperature_softens_overconfident_scores():
    scores = np.array([[9.0, 0.0]] * 10)
    assert fit_temperature(scores, np.array([0] * 7 + [1] * 3)) > 5
