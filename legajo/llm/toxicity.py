"""Toxicity by averaged subword embeddings under a linear softmax.

A few words in a row are a bag of character n-grams. The bag's score is the
softmax of a linear layer over the average of its n-grams' embeddings. A
document's score comes from its most toxic bag, which no length dilutes, and
from how many bags are toxic in all and per word, which tells chance hits apart.
A misspelt word shares most n-grams with the right spelling and scores alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legajo.llm.labelled import fit_logistic, logistic, sample_texts
from legajo.llm.words import LETTERS_DIGITS, text_bytes, word_spans

BUCKET_BITS = 17
GRAMS = (3, 4, 5)
BAG_WORDS = 2
EMBEDDING = 8
#: n-grams in a smaller share of the labelled documents are ignored: they would learn single texts by heart
LEAST_SHARE = 0.005
#: labelled rows of each class to learn from
ROWS_PER_CLASS = 1500
#: flagging a clean text costs more than missing a toxic one
TOXIC_WEIGHT = 0.25
SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings times the linear layer, which is all that scoring needs."""

    value: np.ndarray
    bias: float
    weights: np.ndarray  # of a document's features, the intercept last


def _slices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of the texts: n-gram buckets by length and position, word begins and ends, each text's first word.

    A long text comes in several slices; those have one text each.
    """
    raw, at = text_bytes(pc.utf8_lower(column))
    raw = LETTERS_DIGITS[raw]
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, "right")) - 1)
        yield _grams(raw[at[row]:at[stop]], at[row:stop + 1] - at[row])
        row = stop


def _grams(raw: np.ndarray, at: np.ndarray):
    begin, end, first = word_spans(raw, at)
    # every word with one space before and after it
    size = end - begin + 2
    stop = np.cumsum(size)
    start = stop - size
    text = np.full(int(stop[-1]) if len(stop) else 0, 32, np.uint32)
    inner = np.ones(len(text), bool)
    inner[start] = inner[stop - 1] = False
    text[inner] = raw[np.repeat(begin - start - 1, size)[inner] + np.flatnonzero(inner)]
    left = np.repeat(stop, size) - np.arange(len(text))
    buckets = np.full((len(GRAMS), len(text)), -1, np.int32)
    code = np.zeros(len(text), np.uint32)
    for n in range(1, min(max(GRAMS), len(text)) + 1):
        code = code[:len(text) - n + 1] * np.uint32(0x01000193) + text[n - 1:] + np.uint32(n)
        if n in GRAMS:
            slot = ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
            buckets[GRAMS.index(n), :len(code)] = np.where(left[:len(code)] >= n, slot, -1)
    return buckets, start, stop, first


def _bags(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last word of every bag, and the text it lies in; a shorter text is one bag."""
    words = np.diff(first)
    owner = np.repeat(np.arange(len(words)), words)
    head = np.arange(first[0], first[-1])
    keep = (head + BAG_WORDS <= first[owner + 1]) | (head == first[owner])
    head, owner = head[keep], owner[keep]
    return head, np.minimum(head + BAG_WORDS, first[owner + 1]) - 1, owner


def _means(buckets: np.ndarray, start: np.ndarray, stop: np.ndarray, head: np.ndarray, last: np.ndarray,
           value: np.ndarray) -> np.ndarray:
    """Average value of the n-grams in each bag."""
    known = buckets >= 0
    total = np.zeros((2, buckets.shape[1] + 1))
    np.cumsum(np.where(known, value[buckets], 0).sum(0), out=total[0, 1:])
    np.cumsum(known.sum(0), out=total[1, 1:])
    sums = total[:, stop[last]] - total[:, start[head]]
    return sums[0] / np.maximum(sums[1], 1)


def features(column: pa.Array, value: np.ndarray, bias: float) -> np.ndarray:
    """Of each text: its highest bag score, and the number and share of toxic bags.

    A text without words counts as one bag of unknown n-grams.
    """
    out = [np.zeros((0, 3))]
    for buckets, start, stop, first in _slices(column):
        texts = len(first) - 1
        best, total, bags = np.full(texts, -np.inf), np.zeros(texts), np.zeros(texts)
        if len(start):
            head, last, owner = _bags(first)
            score = _means(buckets, start, stop, head, last, value) + bias
            np.maximum.at(best, owner, score)
            total += np.bincount(owner, logistic(score), texts)
            bags += np.bincount(owner, minlength=texts)
        best[bags == 0], total[bags == 0] = bias, logistic(np.array(bias))
        out.append(np.column_stack([best, np.log(total + 0.05), np.log(total / np.maximum(bags, 1) + 1e-3)]))
    return np.concatenate(out)


def _examples(part: tuple, value: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """The n-grams of one text's strongest bag and of a random bag."""
    buckets, start, stop, first = part
    if not len(start):
        return []
    head, last, _ = _bags(first)
    means = _means(buckets, start, stop, head, last, value)
    grams = [buckets[:, start[head[k]]:stop[last[k]]] for k in (means.argmax(), rng.integers(len(means)))]
    return [g[g >= 0] for g in grams]


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = ROWS_PER_CLASS, rounds: int = 3,
        epochs: int = 8) -> ToxicityModel:
    """Learns from the texts of ``docs`` by their ``labels`` (1 toxic), a bounded sample of each class.

    In each round every document is stood for by its strongest bag so far:
    those of toxic documents are examples of class 1, those of the others, and
    a random bag of each, of class 0. Embeddings and the linear layer are then
    trained together by gradient descent. N-grams' log odds choose the first bags.
    """
    rows = sample_texts(docs, labels, label, per_class).sample(frac=1, random_state=5)
    toxic = rows.label.to_numpy(float)
    buckets = 1 << BUCKET_BITS
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(buckets, np.float32), 0.0, fit_logistic(np.zeros((len(toxic), 3)), toxic))
    texts = [pa.array([t], pa.string()) for t in rows.text]
    parts = [next(_slices(t)) for t in texts]
    seen = np.zeros((2, buckets))
    for (grams, *_), y in zip(parts, toxic, strict=True):
        seen[int(y), np.unique(grams[grams >= 0])] += 1
    share = (seen + 1) / (np.array([[(toxic == 0).sum()], [(toxic == 1).sum()]]) + 2)
    common = seen.sum(0) >= max(3, LEAST_SHARE * len(toxic))
    value = np.where(common, np.log(share[1] / share[0]), 0)
    rng = np.random.default_rng(6)
    embedding = rng.normal(0, 0.05, (buckets, EMBEDDING)) * common[:, None]
    layer = rng.normal(0, 0.5, (EMBEDDING, 2))
    bias = np.zeros(2)
    for _ in range(rounds):
        bags, labels = [], []
        for part, y in zip(parts, toxic, strict=True):
            found = _examples(part, value, rng)
            bags += found[:1] if y else found
            labels += [y] * (len(found[:1]) if y else len(found))
        _descend(embedding, layer, bias, bags, np.array(labels), common, epochs, rng)
        value = embedding @ (layer[:, 1] - layer[:, 0])
    value = value.astype(np.float32)
    difference = float(bias[1] - bias[0])
    found = np.concatenate([features(t, value, difference) for t in texts])
    return ToxicityModel(value, difference, fit_logistic(found, toxic, TOXIC_WEIGHT))


def _descend(embedding: np.ndarray, layer: np.ndarray, bias: np.ndarray, bags: list[np.ndarray], labels: np.ndarray,
             common: np.ndarray, epochs: int, rng: np.random.Generator, batch: int = 64, rate: float = 1.0) -> None:
    """Trains embeddings and softmax layer in place."""
    weight = np.where(labels == 1, 0.5 / (labels == 1).mean(), 0.5 / (labels == 0).mean())
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for i in range(0, len(order), batch):
            chosen = [k for k in order[i:i + batch] if len(bags[k])]
            if not chosen:
                continue
            size = np.array([len(bags[k]) for k in chosen])
            grams = np.concatenate([bags[k] for k in chosen])
            begin = np.cumsum(size) - size
            mean = np.add.reduceat(embedding[grams], begin) / size[:, None]
            logits = mean @ layer + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(chosen)), labels[chosen].astype(int)] -= 1
            p *= (weight[chosen] / len(chosen))[:, None]
            back = p @ layer.T
            layer -= rate * mean.T @ p
            bias -= rate * p.sum(0)
            step = np.repeat(back * len(chosen) / size[:, None], size, axis=0) * common[grams, None]
            np.add.at(embedding, grams, -rate * step)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, 0 to 1, higher for more toxic texts; an existing ``score`` is replaced.

    Null and empty texts score as a text of unknown words. Every row is scored
    on its own and an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = shared.value
        for text in texts:
            found = features(pa.array(text, pa.string(), from_pandas=True), m.value, m.bias)
            yield pd.Series(logistic(found @ m.weights[:-1] + m.weights[-1]))

    return docs.withColumn("score", scored(F.col("text")))
