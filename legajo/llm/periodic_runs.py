"""Runs of words that repeat with a fixed period, and texts without the repeats.

Menus, tickers and stuck generators write the same few words over and over. A
run is a stretch of words in which words one period apart are equal, long enough
to hold three periods.

Texts are read word by word. An earlier occurrence of a word, ``lag`` words
back, lengthens the diagonal of that lag by one; a diagonal that the next word
does not lengthen has ended, and is a run if it matched far enough. So that a
frequent word does not touch every diagonal there is, an occurrence counts only
together with the words before it: ``width`` words for lags above half of
``width`` and up to it, with widths doubling. Within a run the latest earlier
occurrence of such a stretch lies exactly one period back. Each word thus
lengthens at most one diagonal per width, and no run is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legajo.llm.words import SPACE, mix, span_hashes, text_bytes, text_slices, word_spans

MIN_WORDS = 24
MIN_PERIODS = 3
#: words of the narrowest stretch; the shortest run repeats at least this many
NARROWEST = 8

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _latest(keys: np.ndarray) -> np.ndarray:
    """Distance from each key back to its latest earlier occurrence; 0 for none."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    back = np.zeros(len(keys), np.int64)
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    return back


def earlier_occurrences(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(word, lag, width) by word: where the ``width`` words up to ``word`` last stood ``lag`` words earlier."""
    width, keys, found = NARROWEST, words, []
    for step in (1, 2, 4):
        keys = mix(keys[:-step] * _SPREAD + keys[step:])
    # a run of a longer period has at least three of them in the text
    while len(keys) > 0 and MIN_PERIODS * (width // 2) < len(words):
        back = _latest(keys)
        if not back.any():
            break
        near = np.flatnonzero((back <= width) & (back > (width // 2 if width > NARROWEST else 0)))
        found += zip((near + width - 1).tolist(), back[near].tolist(), [width] * len(near), strict=True)
        keys = mix(keys[:-width] * _SPREAD + keys[width:])
        width *= 2
    return sorted(found)


def periodic_runs(occurrences: Iterable[tuple[int, int, int]], min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Runs (start, length, period), by start and then period."""
    runs: list[tuple[int, int, int]] = []
    active: dict[int, int] = {}
    last = -1

    def end(lag: int) -> None:
        length = active.pop(lag) + lag
        if length >= max(min_words, MIN_PERIODS * lag):
            runs.append((last + 1 - length, length, lag))

    for word, here in groupby(occurrences, itemgetter(0)):
        lags = {lag: width for _, lag, width in here}
        for lag in [x for x in active if word > last + 1 or x not in lags]:
            end(lag)
        for lag, width in lags.items():
            active[lag] = active.get(lag, width - 1) + 1
        last = word
    for lag in list(active):
        end(lag)
    return sorted(runs, key=itemgetter(0, 2))


def _joined(raw: np.ndarray, at: np.ndarray, begin: np.ndarray, end: np.ndarray, first: np.ndarray,
            dropped: np.ndarray) -> pa.Array:
    """Each text's words that are not dropped, with one space between them."""
    raw = np.where(SPACE[raw], np.uint8(32), raw)
    keep = raw != 32
    if dropped.any():
        edge = np.zeros(len(raw) + 1, np.int8)
        edge[begin[dropped]] += 1
        edge[end[dropped]] -= 1
        keep &= np.cumsum(edge[:-1], dtype=np.int8) == 0
    left = np.flatnonzero(~dropped)
    # the byte before every word but a text's first one is white space of that text
    later = np.ones(len(left), bool)
    opening = np.searchsorted(left, first[:-1])
    later[opening[opening < len(left)]] = False
    keep[begin[left[later]] - 1] = True
    sizes = np.concatenate([[0], np.cumsum(keep)])[at]
    return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(sizes.astype(np.int64)),
                                            pa.py_buffer(raw[keep])).cast(pa.string())


def _find(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, texts in text_slices(batch):
            raw, at = text_bytes(texts)
            begin, end, first = word_spans(raw, at)
            words = span_hashes(raw, begin, end)
            dropped = np.zeros(len(words), bool)
            runs = []
            for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                found = periodic_runs(earlier_occurrences(words[a:b]), min_words) if b - a >= min_words else []
                for start, length, period in found:
                    dropped[a + start + period:a + start + length] = True
                runs.append([dict(zip(("start", "length", "period"), x, strict=True)) for x in found])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.diff(first)), pa.array(runs, pa.list_(RUN)),
                 _joined(raw, at, begin, end, first, dropped)], ["doc_id", "n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, runs and collapsed.

    ``runs`` lists start, length and period of every stretch of at least
    ``min_words`` words (24 or more) and three periods that no neighbouring word
    extends, by start and then period; words are numbered from 0. ``period`` is
    the smallest one of the stretch. ``collapsed`` is the text with each run cut
    to its first period and one space between words. A word is a run of
    characters other than ASCII white space, compared as written.

    Null, empty and blank texts have no words, no runs and an empty
    ``collapsed``. Repeated rows are judged each on its own, an empty table
    stays empty, and other columns are not read. Time grows with a text's words
    times their logarithm, whatever they repeat.
    """
    if min_words < MIN_WORDS:
        raise ValueError(f"runs need at least {MIN_WORDS} words")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _find(batches, min_words),
        "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
