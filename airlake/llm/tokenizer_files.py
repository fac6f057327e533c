"""Encoders for public tokenizer files, as Spark tasks use them.

A file is read once, by the session that plans the job, and its bytes travel to
the tasks, so executors need no copy of it. Every Python worker builds its encoder
once.

A ``tokenizers`` JSON file that describes plain byte-level BPE is run by tiktoken,
which gives the same ids several times faster. Any other JSON file, and the few texts
that tiktoken's regular expression can't take, are run by ``tokenizers`` itself.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from dataclasses import dataclass

import numpy as np

# How byte-level BPE splits a text before it merges pairs.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# A longer run of white space overflows the stack of tiktoken's regular expression.
_LONG_SPACE = re.compile(r"\s{20000}")


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a tokenizer file: ``json`` (tokenizers) or ``model`` (sentencepiece)."""

    kind: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        with open(path, "rb") as file:
            return cls(path.rsplit(".", 1)[-1], file.read())

    @property
    def version(self) -> str:
        """Names the exact vocabulary and rules, for caches of what it gave."""
        return hashlib.sha256(self.kind.encode() + b"\0" + self.content).hexdigest()[:32]


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Ids by token bytes, if the JSON is plain byte-level BPE whose ids follow its merges."""
    model, before = spec["model"], spec["pre_tokenizer"] or {}
    plain = (model["type"] == "BPE" and before.get("type") == "ByteLevel"
             and not before.get("add_prefix_space") and before.get("use_regex", True)
             and not any(spec.get(k) for k in ("normalizer", "truncation", "padding"))
             and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix",
                                                "end_of_word_suffix", "ignore_merges"))
             and all(t["special"] and not (t["single_word"] or t["lstrip"] or t["rstrip"]
                                           or t["normalized"]) for t in spec["added_tokens"]))
    if not plain:
        return None
    added = {t["content"] for t in spec["added_tokens"]}
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    order = [model["vocab"][a + b] for a, b in merges]
    if order != sorted(set(order)):
        return None
    alphabet = byte_alphabet()
    return {bytes(alphabet[c] for c in token): i
            for token, i in model["vocab"].items() if token not in added}


class JsonEncoder:
    """Ids as the ``tokenizers`` library gives them without added special tokens."""

    def __init__(self, content: bytes):
        self._content = content
        spec = json.loads(content)
        ranks, self._fast = _merge_ranks(spec), None
        if ranks:
            import tiktoken
            self._fast = tiktoken.Encoding(
                "byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                special_tokens={t["content"]: t["id"] for t in spec["added_tokens"]})
            self._special = self._fast.special_tokens_set

    @functools.cached_property
    def _exact(self):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(self._content.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def ids(self, text: str) -> np.ndarray:
        if self._fast is None or (len(text) >= 20000 and _LONG_SPACE.search(text)):
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, np.uint32)
        return self._fast.encode_to_numpy(text, allowed_special=self._special)


class PieceEncoder:
    """Ids as the ``sentencepiece`` library gives them without begin and end."""

    def __init__(self, content: bytes):
        import sentencepiece
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def ids(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text, num_threads=1), np.uint32)


@functools.lru_cache(maxsize=1)
def encoder(file: TokenizerFile) -> JsonEncoder | PieceEncoder:
    """The worker's encoder for ``file``."""
    return PieceEncoder(file.content) if file.kind == "model" else JsonEncoder(file.content)
