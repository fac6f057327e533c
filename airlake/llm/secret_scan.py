"""Secrets in documents: known formats, and a character network for everything like them.

Three kinds are found by their format: values assigned to a name such as ``password``,
access key ids, and long hexadecimal numbers. A small convolutional network then looks at
every other candidate, a run of twelve or more key characters that the formats leave,
together with the text around it. Long candidates are looked at in overlapping windows, of
which the highest score counts. It learns from the findings of the first two kinds,
against candidates that match no format. Findings are shown without the name that gave them
away, and also with their characters drawn anew from other alphabets, so that the network
learns what keys look like and not which ones were found. Its threshold is the highest that
still finds the wanted share of findings it hasn't learnt from.
"""

from __future__ import annotations

import re
import warnings
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KINDS = ("assign", "access", "hex", "network")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
NAME_PARTS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")

KEY_START, KEY_END = re.compile(rb"[A-Za-z0-9+/_.=-]*"), re.compile(rb"[A-Za-z0-9+/_.=-]*\Z")
LOWER, UPPER, DIGITS = b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
ALPHABETS = [LOWER + UPPER + DIGITS, LOWER + DIGITS, UPPER + DIGITS, LOWER + UPPER + DIGITS + b"+/", LOWER + UPPER + DIGITS + b"_-"]

BEFORE, WIDTH = 24, 72       # characters of context before a candidate, and in all
FILTERS, REACH = 24, 5
SAMPLE_DOCUMENTS = 30_000    # documents whose other candidates the network learns from, about
SAMPLE_FINDINGS = 20_000     # windows that reach the session that trains, at most; half of them secrets
VARIANTS = 20                # of each finding, where few were found
SPANS = "array<struct<kind string, start int, end int, score double>>"


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the known formats (code points, end exclusive), by start, then kind."""
    found = []
    lower = text.lower()
    if any(part in lower for part in NAME_PARTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    return [(KINDS[k], start, end) for start, k, end in sorted(found)]


def candidates(text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Spans that the network looks at: runs of key characters outside the ``known`` spans."""
    rest, done = [], 0
    for _, start, end in known:
        if end > done:
            start = max(start, done)
            rest += [text[done:start], " " * (end - start)]
            done = end
    return [m.span() for m in CANDIDATE.finditer("".join([*rest, text[done:]]))]


def window(text: str, start: int) -> bytes:
    """A candidate's start with the text around it, as one byte for each character."""
    low = max(0, start - BEFORE)
    part = text[low:start - BEFORE + WIDTH].encode("latin-1", "replace")
    return (b"\0" * (BEFORE - start + low) + part).ljust(WIDTH, b"\0")


def windows_of(text: str, start: int, end: int) -> list[bytes]:
    """Windows that overlap by half and together show all of a candidate."""
    step = (WIDTH - BEFORE) // 2
    return [window(text, at) for at in range(start, max(start + 1, end - step), step)]


def labelled_windows(text: str) -> Iterator[tuple[bytes, int]]:
    """Windows of assigned values and access keys (1) and of candidates without a format (0)."""
    known = known_spans(text)
    for kind, start, end in known:
        if kind != "hex":
            value = ASSIGNED.match(text, start).start(2) if kind == "assign" else start
            before = text[max(0, start - BEFORE):start]
            yield from ((w, 1) for w in windows_of(before + text[value:end + WIDTH], len(before), len(before) + end - value))
    starts = [start for _, start, _ in known]
    reach = list(accumulate((end for _, _, end in known), max))     # how far the known spans so far go
    for span in candidates(text, []):
        earlier = bisect_left(starts, span[1])
        if not earlier or reach[earlier - 1] <= span[0]:
            yield from ((w, 0) for w in windows_of(text, *span))


def variants(found: list[bytes], copies: int, seed: int = 0) -> list[bytes]:
    """Windows whose candidate is drawn anew, ``copies`` times each, from one alphabet after the other."""
    draw, out = np.random.default_rng(seed), []
    for shown in found:
        start = BEFORE - len(KEY_END.search(shown[:BEFORE])[0])
        end = KEY_START.match(shown, BEFORE).end()
        for i in range(copies):
            letters = np.frombuffer(ALPHABETS[i % len(ALPHABETS)], np.uint8)
            out.append(shown[:start] + letters[draw.integers(0, len(letters), end - start)].tobytes() + shown[end:])
    return out


def _codes(windows: list[bytes]) -> np.ndarray:
    """Windows as indices of 64 character groups: letters and digits alone, the rest by hash."""
    data = np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), WIDTH)
    return _GROUPS[data]


_GROUPS = np.arange(256, dtype=np.int64) % 24 + 40
for _i, _c in enumerate(b"abcdefghijklmnopqrstuvwxyz"):
    _GROUPS[_c] = 1 + _i
for _c in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ":
    _GROUPS[_c] = 27
for _c in b"0123456789":
    _GROUPS[_c] = 28
_GROUPS[0] = 0


@dataclass
class Network:
    """Character embedding, one convolution, maximum and mean over places, one output."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray          # for the maxima, the means and a constant
    scale: float = 1.0
    threshold: float = 2.0      # above every probability: finds nothing
    precision: float = 1.0      # share of positives in what it finds among windows set aside

    @classmethod
    def new(cls, seed: int = 0) -> Network:
        draw = np.random.default_rng(seed)
        return cls(draw.normal(0, 0.5, (64, 8)), draw.normal(0, 0.2, (REACH * 8, FILTERS)),
                   np.zeros(FILTERS), draw.normal(0, 0.1, 2 * FILTERS + 1))

    def forward(self, codes: np.ndarray) -> tuple:
        letters = self.embedding[codes]
        places = WIDTH - REACH + 1
        parts = np.concatenate([letters[:, i:i + places] for i in range(REACH)], axis=2)
        active = np.maximum(parts @ self.filters + self.bias, 0)
        top = active.argmax(1)
        pooled = np.concatenate([active.max(1), active.mean(1), np.ones((len(codes), 1))], axis=1)
        return parts, active, top, pooled, pooled @ self.output

    def scores(self, windows: list[bytes]) -> np.ndarray:
        parts = [self.forward(_codes(windows[i:i + 256]))[-1] for i in range(0, len(windows), 256)]
        return np.concatenate(parts)

    def probabilities(self, windows: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scores(windows) * self.scale, -50, 50)))

    def gradients(self, codes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        parts, active, top, pooled, score = self.forward(codes)
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - labels) * weights / len(labels)
        back = error[:, None] * self.output[None, :-1]
        slope = np.repeat(back[:, None, FILTERS:] / active.shape[1], active.shape[1], axis=1)
        rows, columns = np.indices(top.shape)
        slope[rows, top, columns] += back[:, :FILTERS]
        slope *= active > 0
        flat = slope.reshape(-1, FILTERS)
        letters = (flat @ self.filters.T).reshape(*slope.shape[:2], REACH, 8)
        embedding = np.zeros_like(self.embedding)
        for i in range(REACH):
            np.add.at(embedding, codes[:, i:i + slope.shape[1]], letters[:, :, i])
        return [embedding, parts.reshape(len(flat), -1).T @ flat, flat.sum(0), pooled.T @ error]


def train_network(windows: list[bytes], labels: np.ndarray, recall: float = 0.99, epochs: int = 8) -> Network:
    """A network whose threshold finds at least ``recall`` of the positives set aside.

    The threshold is as low as that takes, or lower where that finds no more of the others;
    ``precision`` says what it costs.

    With no positives or no negatives there is nothing to tell apart, and it finds nothing.
    """
    network, draw = Network.new(), np.random.default_rng(1)
    aside = np.zeros(len(labels), bool)
    for label in (0, 1):                    # a quarter of each, so that few secrets are on both sides
        own = draw.permutation(np.flatnonzero(labels == label))
        aside[own[:-(-len(own) // 4)]] = True
    if min(labels[~aside].sum(), (1 - labels[~aside]).sum(), labels[aside].sum(), (1 - labels[aside]).sum()) < 1:
        warnings.warn("Too few secrets or other candidates to learn from: only known formats will be found")
        return network
    codes, known = _codes(windows)[~aside], labels[~aside]
    share = known.mean()
    balance = np.where(known == 1, 0.5 / share, 0.5 / (1 - share))
    weights = [network.embedding, network.filters, network.bias, network.output]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = draw.permutation(len(codes))
        for i in range(0, len(order), 64):
            part, step = order[i:i + 64], step + 1
            for w, m, v, g in zip(weights, first, second, network.gradients(codes[part], known[part], balance[part])):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    held, truth = [w for w, a in zip(windows, aside) if a], labels[aside]
    scores = network.scores(held)
    scales = np.geomspace(0.05, 5, 60)
    losses = [np.logaddexp(0, -s * scores * (2 * truth - 1)).sum() for s in scales]
    network.scale = float(scales[int(np.argmin(losses))])
    positives, others = np.sort(scores[truth == 1]), scores[truth == 0]
    least = positives[int((1 - recall) * len(positives))]
    # Halfway to the next candidate without a format, which costs no precision and finds more.
    least = (least + max(others[others < least], default=least)) / 2
    network.threshold = float(1 / (1 + np.exp(-np.clip(least * network.scale, -50, 50))))
    network.precision = float(truth[scores >= least].mean())
    return network


def fit_secret_network(docs: DataFrame, text_col: str = "text", recall: float = 0.99) -> Network:
    """A network trained on secrets of all documents and other candidates of a sample.

    The sample has about ``SAMPLE_DOCUMENTS`` documents. Of either kind, at most half of
    ``SAMPLE_FINDINGS`` different windows are used.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, texts.count()))

    def windows(of: DataFrame, wanted: int) -> list[bytes]:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [w for t in batch.column(0) for w, label in labelled_windows(t.as_py() or "") if label == wanted]
                yield pa.record_batch([pa.array(found, pa.binary())], ["window"])

        found = of.mapInArrow(find, "window binary").distinct().limit(SAMPLE_FINDINGS // 2).toArrow()
        return found["window"].to_pylist()

    secrets = windows(texts, 1)
    copies = min(VARIANTS, SAMPLE_FINDINGS // 2 // max(1, len(secrets)))
    secrets = {*secrets, *variants(sorted(secrets), copies)}
    pairs = sorted([(w, 1) for w in secrets]
                   + [(w, 0) for w in windows(texts.filter(F.rand(0) < share), 0) if w not in secrets])
    return train_network([w for w, _ in pairs], np.array([label for _, label in pairs], float), recall)


def all_spans(texts: list[str], network: Network) -> list[list[dict]]:
    """Known and network spans of each text."""
    known = [known_spans(t) for t in texts]
    looked_at = [(i, span) for i, text in enumerate(texts) for span in candidates(text, known[i])]
    out = [[{"kind": k, "start": a, "end": b, "score": 1.0} for k, a, b in spans] for spans in known]
    if looked_at:
        seen = [windows_of(texts[i], *span) for i, span in looked_at]
        different = list(dict.fromkeys(w for part in seen for w in part))
        chances = dict(zip(different, network.probabilities(different).tolist()))
        for (i, (start, end)), part in zip(looked_at, seen):
            chance = max(chances[w] for w in part)
            if chance >= network.threshold:
                out[i].append({"kind": KINDS[3], "start": start, "end": end, "score": chance})
    return [sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"]))) for spans in out]


def redact(text: str, spans: list[dict], mark: str = "[secret]") -> str:
    """The text with every span, or joined overlapping spans, replaced by ``mark``."""
    parts, done, last = [], 0, -1
    for span in sorted(spans, key=lambda s: s["start"]):
        if span["start"] >= last:
            parts += [text[done:span["start"]], mark]
        last = done = max(last, span["end"])
    return "".join([*parts, text[done:]])


def scan_secrets(docs: DataFrame, network: Network, text_col: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Every row with what was found: ``document`` (its columns ``keep``), ``spans, redacted``.

    ``redacted`` is the text without its secrets; it is null where nothing was found, so that
    clean texts aren't sent twice. Null texts count as empty. All columns are kept by
    default, in a struct, so none can clash; ids may be null or repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    columns = docs.columns if keep is None else keep
    rows = docs.select(F.struct(*columns).alias("document"),
                       *([] if text_col in columns else [F.col(text_col).alias("text")]))
    schema = StructType([rows.schema[0], *StructType.fromDDL(f"spans {SPANS}, redacted string").fields])
    arrow = to_arrow_schema(schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.column(0)
            column = batch.column(1) if batch.num_columns > 1 else kept.field(columns.index(text_col))
            for low in range(0, len(column), 256):
                texts = [t.as_py() or "" for t in column[low:low + 256]]
                spans = all_spans(texts, shared.value)
                clean = [redact(t, s) if s else None for t, s in zip(texts, spans)]
                yield pa.record_batch([kept[low:low + 256].cast(arrow.field(0).type),
                                       pa.array(spans, arrow.field(1).type), pa.array(clean, pa.string())],
                                      schema=arrow)

    return rows.mapInArrow(scan, schema)
