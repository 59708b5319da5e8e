"""Hashes of words and other spans over whole Arrow batches at once.

The bytes of a batch are hashed in one pass: running sums of byte values times
powers of an odd number give every span's polynomial hash modulo 2**64 from two
lookups, so the cost does not depend on how many spans are asked for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18
#: bytes of text laid out at once
SLICE = 4 << 20
#: spans of more bytes get a keyed digest: polynomial hashes of long texts can be made to collide
LONG = 256
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)

#: space, tab, line feed, vertical tab, form feed, carriage return
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: ASCII letters and all bytes of other characters stay, the rest become spaces; and the same with digits
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[[i for i in range(128) if not chr(i).isalpha()]] = 32
LETTERS_DIGITS = LETTERS.copy()
LETTERS_DIGITS[48:58] = np.arange(48, 58)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _STEP), np.full(n, _STEP_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each text starts and the last ends; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def text_slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array]]:
    """First and second column of a batch in slices of about ``SLICE`` bytes of text, whole texts each."""
    _, at = text_bytes(batch.column(1))
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + SLICE, "right")) - 1)
        yield batch.column(0).slice(row, stop - row), batch.column(1).slice(row, stop - row)
        row = stop


def span_hashes(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``raw[b:e]`` for spans that are in order and do not overlap."""
    out, i = np.zeros(len(begin), np.uint64), 0
    while i < len(begin):
        k = max(i + 1, int(np.searchsorted(end, begin[i] + BLOCK, "right")))
        low, high = int(begin[i]), int(end[k - 1])
        up, down = _powers(max(BLOCK, 1 << (high - low).bit_length()))
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_CODES[raw[low:high]] * up[:high - low], out=total[1:])
        b, e = begin[i:k] - low, end[i:k] - low
        out[i:k] = (total[e] - total[b]) * down[b] + (e - b).astype(np.uint64)
        i = k
    out = mix(out)
    for k in np.flatnonzero(end - begin > LONG):
        digest = hashlib.blake2b(raw[begin[k]:end[k]].tobytes(), digest_size=8).digest()
        out[k] = int.from_bytes(digest, "little")
    return out


def word_spans(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and the index of each text's first word (and one past the last)."""
    solid = np.zeros(len(raw) + 2, bool)
    solid[1:-1] = ~SPACE[raw]
    begin, end = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
    inner = at[(at > 0) & (at < len(raw))]
    begin[inner] = solid[inner + 1]
    end[inner] = solid[inner]
    b, e = np.flatnonzero(begin), np.flatnonzero(end)
    return b, e, np.searchsorted(b, at)


def word_hashes(column: pa.Array, table: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and the index of each text's first word (and one past the last).

    ``table`` maps every byte before words are taken; by default A-Z to a-z.
    """
    raw, at = text_bytes(column)
    raw = table[raw]
    begin, end, first = word_spans(raw, at)
    return span_hashes(raw, begin, end), first


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words make one run."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        out = out * _STEP + hashes[k:len(hashes) - size + 1 + k]
    return mix(out)
