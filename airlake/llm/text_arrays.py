"""Words and word shingles of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z. Words are represented by
64-bit hashes, so that a batch of texts is processed without a Python loop over
its words. Texts come as Arrow string arrays, whose buffers are read in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 20     # bytes hashed at a time; bounds the temporary arrays
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, _U(base))
    out[0] = 1
    return np.multiply.accumulate(out)


SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += _U(32)
BYTE_CODES = mix(_LOWER + _U(1)) | _U(1)
BASE = 0x9E3779B97F4A7C15


def utf8_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset of each text; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    low, high = int(offsets[0]), int(offsets[-1])
    return np.frombuffer(data, np.uint8)[low:high], offsets - low


def _segment_words(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words of one segment; ``breaks`` start a new text."""
    inside = ~SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    edge[breaks] = True
    before = np.empty(len(data), bool)
    before[0] = True
    before[1:] = ~inside[:-1]
    after = np.empty(len(data), bool)
    after[-1] = True
    after[:-1] = before[1:]
    after[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64)
    lengths = ends - starts
    letters = np.flatnonzero(inside)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    values = BYTE_CODES[data[letters]] * powers(BASE, int(lengths.max()))[place]
    return starts, ends, mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, word starts, word ends (bytes) and, per text, its offset into them."""
    parts, low = [], 0
    while low < len(data):
        high = min(low + SEGMENT_BYTES, len(data))
        while high < len(data):      # never cut a word
            gap = np.flatnonzero(SEPARATOR[data[high:high + SEGMENT_BYTES]])
            if len(gap):
                high += int(gap[0])
                break
            high = min(high + SEGMENT_BYTES, len(data))
        inner = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high, "right")]
        starts, ends, hashes = _segment_words(data[low:high], inner - low)
        parts.append((hashes, starts + low, ends + low))
        low = high
    if not parts:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64)
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts))
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and the offsets of each text's runs.

    A text with fewer words gives its whole word sequence as its only run; a
    text without words gives none. Runs that repeat within a text repeat here.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(runs)])
    if not len(hashes):
        return np.zeros(0, np.uint64), out_offsets
    weights = powers(0xD6E8FEB86659FD93, size)
    total = np.zeros(len(hashes), np.uint64)
    for i in range(min(size, len(hashes))):
        total[:len(hashes) - i] += hashes[i:] * weights[i]
    starts = np.repeat(offsets[:-1] - out_offsets[:-1], runs) + np.arange(out_offsets[-1])
    out = mix(total[starts] + _U(size))
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = hashes[offsets[i]:offsets[i + 1]]
        out[out_offsets[i]] = mix((own * weights[:len(own)]).sum(dtype=np.uint64, keepdims=True) + _U(len(own)))[0]
    return out, out_offsets


def text_slices(texts: pa.Array, most_bytes: int = 4 * SEGMENT_BYTES) -> Iterator[pa.Array]:
    """``texts`` in runs of at most ``most_bytes``, or of one text that is longer."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    low = 0
    while low < len(texts):
        before = int(ends[low - 1]) if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield texts[low:high]
        low = high
