"""Finds benchmark items in training texts with a block-max BM25 index of the items.

Each text is read as overlapping passages, long enough for any item to lie
whole within one. Every passage queries the index: items lie in blocks, each
term knows its highest weight per block, and only blocks whose summed maxima
reach the threshold are scored. All items above it are retrieved, and an item
counts as leaked when the passage holds most of its question's and its
answer's runs of three words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legajo.llm.words import LETTERS_DIGITS, windows, word_hashes

K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
#: share of an item's own score that a passage must reach
THRESHOLD = 0.6
QUESTION_SHARE, ANSWER_SHARE = 0.7, 0.7
RUN = 3
#: items in one index; more items make more indexes, one pass over the texts each
ITEMS_AT_ONCE = 20_000
SLICE_ROWS = 1000
#: sums of block maxima held at a time
SUMS_AT_ONCE = 1 << 21

SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(pc.utf8_lower(column), LETTERS_DIGITS)


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All integers of the ranges that start at ``begin``, in a row."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of a part's runs of words that the passage holds; 1 for a part without words."""
    run = min(RUN, len(part))
    return float(np.isin(windows(part, run), windows(passage, run)).mean()) if run else 1.0


def _part_words(questions: pa.Array, answers: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Hashed words of each question and each answer."""
    return tuple([h[a:b] for a, b in zip(f[:-1], f[1:], strict=True)] for h, f in map(_hashes, (questions, answers)))


class Statistics(NamedTuple):
    """What term weights rest on: items with words, their mean length, and the items that hold each term."""

    items: int
    mean_length: float
    terms: np.ndarray
    holding: np.ndarray


def item_statistics(items: DataFrame) -> Statistics:
    """Statistics over all items, however many indexes they are put into later.

    The driver receives one row per distinct word of the items.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.concatenate(x) for x in zip(*_part_words(batch.column(0), batch.column(1)), strict=True)]
            terms, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, words)]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *terms.view(np.int64).tolist()], pa.int64()),
                 pa.array([sum(len(w) > 0 for w in words), *n.tolist()], pa.int64()),
                 pa.array([sum(map(len, words)), *[0] * len(n)], pa.int64())], ["term", "items", "words"])

    found = (items.select("question", "answer").mapInArrow(count, "term long, items long, words long")
             .groupBy("term").agg(F.sum("items").alias("items"), F.sum("words").alias("words"))
             .orderBy(F.col("term").asc_nulls_first()).toArrow())
    term, n, words = (found.column(k).combine_chunks() for k in range(3))
    total = n[0].as_py() if len(n) else 0
    terms, holding = term[1:].to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), n[1:].to_numpy()
    order = np.argsort(terms)
    return Statistics(total, words[0].as_py() / total if total else 1.0, terms[order], holding[order])


class BlockMaxIndex:
    """BM25 weights of items, as shares of each item's own score, with maxima per block of items."""

    def __init__(self, items: pd.DataFrame, known: Statistics):
        texts = _part_words(*(pa.array(items[c], pa.string(), from_pandas=True) for c in ("question", "answer")))
        kept = [k for k in range(len(items)) if len(texts[0][k]) + len(texts[1][k])]
        # ids travel as text, since pandas would round large ones next to a missing id
        self.item_id = pa.array(items["item_id"], pa.string(), from_pandas=True).cast(pa.int64()).take(pa.array(kept, pa.int64()))
        self.parts = [(texts[0][k], texts[1][k]) for k in kept]
        words = [np.concatenate([texts[0][k], texts[1][k]]) for k in kept]
        length = np.array([len(w) for w in words], float)
        self.longest = int(length.max()) if len(words) else 1
        owner = np.repeat(np.arange(len(words)), length.astype(int))
        pairs = pd.DataFrame({"term": np.concatenate([np.zeros(0, np.uint64), *words]), "item": owner})
        pairs = pairs.groupby(["term", "item"]).size().rename("tf").reset_index()
        self.terms, term = np.unique(pairs.term.to_numpy(np.uint64), return_inverse=True)
        df = known.holding[np.searchsorted(known.terms, self.terms)]
        idf = np.log(1 + (known.items - df + 0.5) / (df + 0.5))
        item, tf = pairs.item.to_numpy(np.int64), pairs.tf.to_numpy(float)
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[item] / max(known.mean_length, 1)))
        self.item, self.weight = item, weight / np.bincount(item, weight, len(words))[item]
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.blocks = -(-len(words) // BLOCK_ITEMS)
        maxima = (pd.DataFrame({"term": term, "block": item // BLOCK_ITEMS, "weight": self.weight})
                  .groupby(["term", "block"]).weight.max().reset_index())
        self.block, self.maximum = maxima.block.to_numpy(), maxima.weight.to_numpy()
        self.block_first = np.searchsorted(maxima.term.to_numpy(), np.arange(len(self.terms) + 1))

    def retrieve(self, passage: np.ndarray, term: np.ndarray, passages: int) -> Iterator[tuple[int, int, float]]:
        """(passage, item, score) of all pairs at or above the threshold.

        ``passage`` and ``term`` are the distinct pairs of a passage and an
        index term in it, sorted by passage.
        """
        starts = np.searchsorted(passage, np.arange(passages + 1))
        # passages at a time whose sums over all blocks fit in one array
        step = max(1, SUMS_AT_ONCE // max(1, self.blocks))
        for low in range(0, passages, step):
            held = slice(starts[low], starts[min(low + step, passages)])
            own = term[held]
            size = self.block_first[own + 1] - self.block_first[own]
            at = _ranges(self.block_first[own], size)
            slot = np.repeat((passage[held] - low) * self.blocks, size) + self.block[at]
            open_ = np.flatnonzero(np.bincount(slot, self.maximum[at]) >= THRESHOLD)
            asking = open_ // self.blocks + low
            edges = np.flatnonzero(np.diff(asking, prepend=-1, append=-1))
            for i, j in zip(edges[:-1], edges[1:], strict=True):
                p = int(asking[i])
                own = term[starts[p]:starts[p + 1]]
                at = _ranges(self.first[own], self.first[own + 1] - self.first[own])
                wanted = np.zeros(self.blocks, bool)
                wanted[open_[i:j] % self.blocks] = True
                at = at[wanted[self.item[at] // BLOCK_ITEMS]]
                score = np.bincount(self.item[at], self.weight[at])
                for k in np.flatnonzero(score >= THRESHOLD):
                    yield p, int(k), float(score[k])

    def leaks(self, column: pa.Array) -> dict[tuple[int, int], tuple[float, float, float]]:
        """Best (score, question share, answer share) of every leaked pair of a text and an item."""
        words, first = _hashes(column)
        if not len(words) or not len(self.terms):
            return {}
        # passages of twice the longest item, each starting half a passage on
        count = np.maximum(1, -(-np.diff(first) // self.longest) - 1) * (np.diff(first) > 0)
        text = np.repeat(np.arange(len(count)), count)
        begin = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * self.longest
        end = np.minimum(begin + 2 * self.longest, first[text + 1])
        spot = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[spot] == words
        at = _ranges(begin, end - begin)
        passage = np.repeat(np.arange(len(text)), end - begin)[known[at]]
        pairs = np.unique(passage * len(self.terms) + spot[at[known[at]]])
        found: dict[tuple[int, int], tuple[float, float, float]] = {}
        for p, k, score in self.retrieve(pairs // len(self.terms), pairs % len(self.terms), len(text)):
            question, answer = (_overlap(part, words[begin[p]:end[p]]) for part in self.parts[k])
            if question >= QUESTION_SHARE and answer >= ANSWER_SHARE:
                key = (int(text[p]), k)
                found[key] = max(found.get(key, (0.0, 0.0, 0.0)), (score, question, answer))
        return found


def split_items(benchmark: DataFrame) -> DataFrame:
    """Items whose ``text`` holds both parts: the last sentence is the answer, all before it the question."""
    text = F.coalesce(F.col("text"), F.lit(""))
    last = F.regexp_extract(text, r"(?s)[.?!]\s+([^.?!]+[.?!]*\s*)$", 1)
    return benchmark.select(F.col("item_id").cast("long"), last.alias("answer"),
                            F.substring(text, F.lit(1), F.length(text) - F.length(last)).alias("question"))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per text and leaked item: doc_id, item_id, score and both overlaps.

    ``items`` has item_id, question and answer; an item without any word
    matches nothing, one without an answer needs its question only, and one
    without an id is reported without it. Null texts hold no item. Repeated rows are reported once each; other columns are
    not read. Items are indexed by the tens of thousands, so what is sent to
    the executors has a fixed bound; further items take further passes. Term
    weights rest on all items, so scores don't depend on the number of indexes.
    """
    spark = docs.sparkSession
    known = item_statistics(items)
    rounds = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = None
    for k in range(rounds):
        part = items.filter(F.pmod(F.xxhash64("item_id", "question"), F.lit(rounds)) == k)
        part = part.select(F.col("item_id").cast("string"), "question", "answer").toPandas()
        shared = spark.sparkContext.broadcast(BlockMaxIndex(part, known))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for whole in batches:
                for i in range(0, whole.num_rows, SLICE_ROWS):
                    batch = whole.slice(i, SLICE_ROWS)
                    leaks = index.leaks(batch.column(1))
                    rows = np.array([k for k, _ in leaks], np.int64)
                    scores = np.array(list(leaks.values())).reshape(-1, 3)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), index.item_id.take(pa.array([k for _, k in leaks], pa.int64())),
                         *(pa.array(scores[:, j]) for j in range(3))], [x.split()[0] for x in SCHEMA.split(", ")])

        leaks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, SCHEMA)
        found = leaks if found is None else found.union(leaks)
    return found
