"""CRC-32 of joined byte strings, from the checksums and lengths of their parts.

A CRC is linear: the checksum of ``a + b`` is that of ``a``, advanced over as many zero
bytes as ``b`` has, combined with that of ``b``. So a million phrases get their checksums
from those of their words, as array operations, without building their texts.
"""

from __future__ import annotations

import zlib

import numpy as np

DIGIT_BITS = 6      # lengths are taken apart into digits of this size, with a table for each value
DIGITS = 6          # enough for lengths below 2 ** 36


def _apply(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """``crcs`` mapped by a table of four times 256 entries, one for each of their bytes."""
    return (table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24])


def _advance_tables() -> np.ndarray:
    """For each digit and its values: the table that advances over so many zero bytes."""
    start = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    # The checksum of one zero byte after ``x``, less that after nothing, is ``x`` advanced by a byte.
    after = np.array([[zlib.crc32(b"\0", int(x)) ^ zlib.crc32(b"\0") for x in row] for row in start], np.uint32)
    tables = np.empty((DIGITS, 1 << DIGIT_BITS, 4, 256), np.uint32)
    for digit in tables:
        digit[0] = start
        for value in range(1, len(digit)):
            digit[value] = _apply(after, digit[value - 1])
        after = _apply(after, digit[-1])
    return tables


TABLES = _advance_tables()


def joined(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums of texts that consist of two parts; ``lengths`` are the bytes of the second."""
    out = first
    for place, tables in enumerate(TABLES):
        digit = lengths >> place * DIGIT_BITS
        if not digit.any():
            break
        digit = (digit & (1 << DIGIT_BITS) - 1) * 1024
        flat = tables.reshape(-1)
        out = (flat[digit + (out & 255)] ^ flat[digit + 256 + (out >> 8 & 255)]
               ^ flat[digit + 512 + (out >> 16 & 255)] ^ flat[digit + 768 + (out >> 24)])
    return out ^ second
