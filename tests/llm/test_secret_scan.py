"""All credentials in these tests are made up."""

import random
import time

import numpy as np
import pytest

from airlake.llm import secret_scan
from airlake.llm.secret_scan import (Network, all_spans, fit_secret_network, known_spans, labelled_windows, redact,
                                     scan_secrets, train_network, window, _codes)


def made_up_documents(count: int, seed: int) -> list[tuple[int, str]]:
    draw, letters = random.Random(seed), "abcdefgh123456"
    rows = []
    for i in range(count):
        words = ["".join(draw.choices("aeiounst", k=5)) for _ in range(12)]
        value = "".join(draw.choices(letters, k=24)) + "z9"
        words[draw.randrange(12)] = (f'token = "{value}"' if i % 2 else f"{value[:8]}.{i}@mail.example.com")
        rows.append((i, " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def network(spark):
    return fit_secret_network(spark.createDataFrame(made_up_documents(800, 1), "doc_id long, text string"))


def test_known_formats():
    text = "é PassWord: 'abcdefghijkl' secret=token:abcdefghijkl AKIA12345678901234 0123456789abcdef token=short"
    assert known_spans(text) == [("assign", 2, 25), ("access", 53, 71), ("hex", 72, 88)]


def scanned(text: str) -> list[tuple[str, int, int]]:
    """The known formats, looked for character by character."""
    def run(at: int, allowed: str) -> int:
        while at < len(text) and text[at] in allowed:
            at += 1
        return at

    def assigned(at: int) -> tuple[int, int] | None:
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            after = at + len(name)
            if text[at:after].translate(lowered) == name:
                after = run(after + (text[after:after + 1] in ("'", '"')), " ")
                if text[after:after + 1] in (":", "="):
                    after = run(after + 1, " ")
                    after += text[after:after + 1] in ("'", '"')
                    end = run(after, letters + letters.upper() + digits + "+/_.=-")
                    if end > after:
                        return after, end
        return None

    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    lowered = str.maketrans(letters.upper(), letters)
    looks = [assigned, lambda at: (at, run(at, letters.upper() + digits)) if text[at:at + 4] == "AKIA" else None,
             lambda at: (at, run(at, digits + "abcdef"))]
    found = []
    for kind, (look, least) in enumerate(zip(looks, (12, 18, 16))):
        at = 0
        while at < len(text):
            start, end = look(at) or (at, at)
            if end - start >= least:
                found.append((at, kind, end))
            at = max(end, at + 1)
    return [(secret_scan.KINDS[kind], at, end) for at, kind, end in sorted(found)]


def test_known_formats_equal_a_plain_scan():
    draw = random.Random(11)
    parts = ["password", "PassWD", "secret", "tOken", "api_key", "APIkey", "api__key", "'", '"', " ", "  ", "\t", ":", "=", "==", "é", "ſ", "K",
             "AKIA", "AKIAAKIA", "ABCDEFGH12345", "0123456789abcdef", "deadbeef", "abcdefghijk", "l", "-", "/", "\n", ""]
    texts = ["".join(draw.choices(parts, k=draw.randrange(1, 25))) for _ in range(20_000)]
    spans = [known_spans(text) for text in texts]
    assert spans == [scanned(text) for text in texts]
    assert {kind for found in spans for kind, _, _ in found} == {"assign", "access", "hex"}


def test_network_finds_held_out_secrets_without_their_format(network):
    held = made_up_documents(200, 2)
    windows = [window(t, t.index('"') + 1) for _, t in held if '"' in t]
    others = [window(t, t.index("@") - 11) for _, t in held if "@" in t]
    assert (network.probabilities(windows) >= network.threshold).mean() > 0.95
    assert (network.probabilities(others) >= network.threshold).mean() < 0.05


@pytest.mark.parametrize("frame", ["{}", "Authorization: Bearer {}", 'auth="{}"'])
def test_network_finds_keys_of_no_known_format(network, frame):
    draw, clean = random.Random(6), [t for _, t in made_up_documents(400, 7) if "token" not in t]
    key = lambda: "".join(draw.choices("ABCDEFGHJKLMNPQRSTabcdefghijkmnopqrst0123456789", k=32))
    planted = [" ".join([*t.split()[:5], frame.format(key()), *t.split()[5:]]) for t in clean]
    found = lambda texts: np.mean([any(s["kind"] == "network" for s in spans) for spans in all_spans(texts, network)])
    assert found(planted) >= 0.9 and found(clean) <= 0.02


def test_many_findings_in_one_text():
    draw = random.Random(8)
    text = " ".join(f"{draw.getrandbits(64):016x} {draw.getrandbits(60):x}/path" for _ in range(50_000))
    start = time.monotonic()
    assert sum(label == 0 for _, label in labelled_windows(text)) == 50_000
    assert time.monotonic() - start < 10


class Finder(Network):
    """Finds windows that hold a whole made-up key."""

    def probabilities(self, windows):
        return np.array([float(b"QwErTyUiOpAsDfGh" in w) for w in windows])


@pytest.mark.parametrize("text", [
    "see /webhooks/123456789012345678/QwErTyUiOpAsDfGh now", "key QwErTyUiOpAsDfGh",
    "/a/long/path" * 9 + "/QwErTyUiOpAsDfGh/" + "and/more" * 9, "token=abcdefabcdef12 QwErTyUiOpAsDfGh"])
def test_every_part_of_a_text_is_looked_at(text):
    network = Finder.new()
    network.threshold = 0.5
    [found] = all_spans([text], network)
    assert ["QwErTyUiOpAsDfGh" in text[s["start"]:s["end"]] for s in found if s["kind"] == "network"] == [True]


def test_gradients_equal_finite_differences():
    network = Network.new(3)
    draw = np.random.default_rng(0)
    codes = _codes([draw.integers(32, 120, 72, dtype=np.uint8).tobytes() for _ in range(4)])
    labels, weights = np.array([0.0, 1, 1, 0]), np.ones(4)

    def loss():
        score = network.forward(codes)[-1]
        return np.logaddexp(0, -score * (2 * labels - 1)).mean()

    for values, slope in zip((network.embedding, network.filters, network.bias, network.output),
                             network.gradients(codes, labels, weights)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = loss()
        values[at] += 1e-6
        assert (loss() - before) / 1e-6 == pytest.approx(slope[at], rel=1e-2, abs=1e-4)
        values[at] -= 1e-6


def test_redact_joins_overlapping_spans():
    spans = [{"start": 2, "end": 5}, {"start": 4, "end": 7}, {"start": 8, "end": 9}]
    assert redact("ab12345cXd", spans, "#") == "ab#c#d"


def test_odd_documents(spark, network, odd_texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in odd_texts], "doc_id long, text string, spans string")
    rows = scan_secrets(docs, network).collect()
    assert len(rows) == len(odd_texts)
    assert all(r.redacted is None for r in rows if not r.spans)
    assert scan_secrets(docs.limit(0), network).collect() == []


def test_threshold_finds_the_wanted_share_of_unusual_secrets():
    """Every tenth made-up secret looks like ordinary text."""
    draw = random.Random(4)
    labels = np.array([float(i % 3 == 0) for i in range(3000)])
    windows = ["".join(draw.choices("ABC123" if i % 3 == 0 and i % 10 else "aeiou ", k=72)).encode() for i in range(3000)]
    network = train_network(windows, labels)
    found = network.probabilities(windows) >= network.threshold
    assert found[labels == 1].mean() > 0.96
    assert network.precision == pytest.approx(labels[found].mean(), abs=0.1)


def test_learns_from_rare_secrets(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "SAMPLE_DOCUMENTS", 100)
    rows = made_up_documents(4000, 5)
    rows = [r for r in rows if '"' not in r[1]] + [r for r in rows if '"' in r[1]][:8]
    assert fit_secret_network(spark.createDataFrame(rows, "doc_id long, text string")).threshold <= 1


def test_nothing_to_learn_from():
    with pytest.warns(UserWarning, match="Too few secrets"):
        network = train_network([b"\0" * 72] * 9, np.zeros(9))
    assert all_spans(["look 1234567890123 here and abc1234567890xyz"], network) == [[]]
