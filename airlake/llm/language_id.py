"""Language of documents: sparse logistic regression on TF-IDF character n-grams.

Texts are lower-cased, everything but letters becomes a single kind of gap, and runs
of one to three characters are hashed to a fixed number of features. Document
frequencies cover every labelled document. The weights are fitted on a bounded sample
with follow-the-regularised-leader, whose L1 part keeps most of them at zero; a
temperature, fitted on documents that the weights haven't seen, makes the scores
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StringType, StructType

FEATURES = 1 << 15
SAMPLE_ROWS = 8_000          # labelled documents that the weights are fitted on, at most
UNKNOWN = "und"
GAP = np.uint32(1)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of a whole text and how often each occurs; none without letters."""
    none = np.zeros(0, np.int64)
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[points]
    if not letters.any():
        return none, none
    keep = letters.copy()
    keep[1:] |= letters[:-1]        # the first gap after a letter stands for all of them
    keep[0] = True
    chars = np.where(letters, points, GAP)[keep]
    counts = np.zeros(FEATURES, np.int64)
    code = np.zeros(len(chars), np.uint32)
    for n in (1, 2, 3):
        code = code[:len(chars) - n + 1] * np.uint32(0x01000193) + chars[n - 1:]
        slots = ((code + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15)
        counts += np.bincount(slots, minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray          # features x languages
    idf: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text's features and TF-IDF values, of length one."""
        found, counts = ngram_counts(text)
        values = np.log1p(counts) * self.idf[found]
        return found, values / max(np.sqrt((values ** 2).sum()), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without letters."""
        found, values = self.vector(text or "")
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        chances = softmax(values @ self.weights[found] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_weights(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
                epochs: int = 3, rate: float = 0.5, l1: float = 0.02, l2: float = 1e-4) -> np.ndarray:
    """Follow-the-regularised-leader for the multinomial logistic loss, one document at a time."""
    lead, squares = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))
    order = np.random.default_rng(0)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    for _ in range(epochs):
        for i in order.permutation(len(vectors)):
            found, values = vectors[i]
            z, n = lead[found], squares[found]
            now = weights(z, n)
            error = softmax(values @ now)
            error[labels[i]] -= 1
            slope = np.outer(values, error)
            more = n + slope ** 2
            lead[found] = z + slope - (np.sqrt(more) - np.sqrt(n)) / rate * now
            squares[found] = more
    return weights(lead, squares)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes the labels likeliest."""
    tried = np.geomspace(0.05, 20, 200)
    rows = np.arange(len(labels))
    loss = [-np.log(softmax(scores / t)[rows, labels] + 1e-12).sum() for t in tried]
    return float(tried[int(np.argmin(loss))])


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many documents each feature occurs, over all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total[ngram_counts(text.as_py() or "")[0]] += 1
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["feature", "documents"])

    counted = docs.mapInArrow(count, "feature long, documents long").groupBy("feature").agg(
        F.sum("documents").alias("documents")).toArrow()
    out = np.zeros(FEATURES, np.int64)
    out[counted["feature"].to_numpy()] = counted["documents"].to_numpy()
    return out


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model of the languages in ``labelled``; rows without text or language are left out.

    At most about ``sample_rows`` documents, the same number for each language, reach the
    session that fits the weights. Without any labelled row the model answers ``und`` to
    everything.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.filter("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros((FEATURES, 0)), np.zeros(FEATURES))
    frequencies = _document_frequencies(rows.select("text"))
    idf = np.log((1 + sum(sizes.values())) / (1 + frequencies)) + 1
    share = max(1, sample_rows // len(languages))
    chance = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, share / n))])
    blank = LanguageModel(languages, np.zeros((FEATURES, 0)), idf)

    def vectors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [blank.vector(text.as_py()) for text in batch.column(0)]
            yield pa.record_batch([batch.column(1), pa.array([f.astype(np.uint16).tobytes() for f, _ in made], pa.binary()),
                                   pa.array([v.astype(np.float32).tobytes() for _, v in made], pa.binary())],
                                  ["lang", "found", "values"])

    # At most six bytes for each feature of a document, however long its text.
    sample = rows.filter(F.rand(0) < chance[F.col("lang")]).mapInArrow(
        vectors_of, "lang string, found binary, values binary").limit(2 * sample_rows).toArrow()
    labels = np.array([languages.index(lang.as_py()) for lang in sample["lang"]], int)
    vectors = [(np.frombuffer(f.as_buffer(), np.uint16), np.frombuffer(v.as_buffer(), np.float32))
               for f, v in zip(sample["found"], sample["values"])]
    aside = np.random.default_rng(1).random(len(labels)) < 0.2
    weights = fit_weights([v for v, a in zip(vectors, aside) if not a], labels[~aside], len(languages))
    scores = np.array([values @ weights[found] for (found, values), a in zip(vectors, aside) if a])
    temperature = fit_temperature(scores, labels[aside]) if aside.any() else 1.0
    return LanguageModel(languages, weights, idf, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Every row with its language: ``document`` (its columns ``keep``), ``lang_pred, score``.

    The score is the probability of the prediction. Null texts and texts without letters
    get ``und`` and 0. All columns are kept by default, in a struct, so none can clash.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = docs.columns if keep is None else keep
    rows = docs.select(F.struct(*columns).alias("document"),
                       *([] if text_col in columns else [F.col(text_col).alias("text")]))
    schema = StructType([rows.schema[0]]).add("lang_pred", StringType()).add("score", DoubleType())
    arrow = to_arrow_schema(schema)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.column(0)
            texts = batch.column(1) if batch.num_columns > 1 else kept.field(columns.index(text_col))
            found = [shared.value.predict(t.as_py()) for t in texts]
            yield pa.record_batch([kept.cast(arrow.field(0).type), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())], schema=arrow)

    return rows.mapInArrow(predict, schema)
