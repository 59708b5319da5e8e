"""Bounded samples of labelled texts for fitting the classifiers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no classifier may learn from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_bytes: int = 64 << 20) -> pd.DataFrame:
    """Columns text and label of up to ``per_class`` documents of every label.

    ``docs`` has doc_id and text, ``labels`` doc_id and ``label``. Documents are
    chosen by a hash of their id, so a rerun learns from the same ones and
    copies of one text don't stand or fall together. The choice needs no text:
    ids are ranked first, and the texts of that bounded list are fetched without
    a shuffle. At most ``max_bytes`` of text are taken, an equal part for each
    label; documents that would exceed it are left out, as are those without a
    text, an id or a label.
    """
    labels = labels.select("doc_id", F.col(label).alias("label")).dropna()
    sizes = {r.label: r.n for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    place = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30))
    # twice the ids wanted come this far, so that no task has to rank a whole class
    near = F.lit(False)
    for value, n in sizes.items():
        near = near | (F.col("label") == value) & (place < int(min(1.0, (2 * per_class + 50) / n) * (1 << 30)))
    order = Window.partitionBy("label").orderBy(place, "doc_id")
    chosen = (labels.filter(near).dropDuplicates(["doc_id"]).withColumn("rank", F.row_number().over(order))
              .filter(F.col("rank") <= per_class))
    found = docs.select("doc_id", "text").filter("text <> ''").join(F.broadcast(chosen), "doc_id")
    taken = F.sum(F.octet_length("text")).over(Window.partitionBy("label").orderBy("rank", "text"))
    found = found.withColumn("taken", taken).filter(F.col("taken") <= max_bytes // max(1, len(sizes))).select("text", "label")
    return found.toPandas().sort_values(["label", "text"], ignore_index=True)


def fit_logistic(features: np.ndarray, label: np.ndarray, share: float = 0.5, steps: int = 60) -> np.ndarray:
    """Weights of a logistic curve over the columns of ``features``, the intercept last.

    Rows of label 1 carry ``share`` of the total weight. With one class only,
    the curve is constant.
    """
    width = features.shape[1]
    if len(set(label.tolist())) < 2:
        return np.append(np.zeros(width), 4.0 * label.mean() - 2.0 if len(label) else 0.0)
    centre, spread = features.mean(0), features.std(0) + 1e-12
    x = np.column_stack([(features - centre) / spread, np.ones(len(features))])
    weight = np.where(label == 1, share / (label == 1).sum(), (1 - share) / (label == 0).sum())
    w, ridge = np.zeros(width + 1), np.diag(np.append(np.full(width, 1e-4), 0))
    for _ in range(steps):
        p = logistic(x @ w)
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(width + 1)
        step = np.linalg.solve(hessian, x.T @ (weight * (p - label)) + ridge @ w)
        w -= step * min(1.0, 4.0 / (np.abs(step).max() + 1e-12))
    return np.append(w[:-1] / spread, w[-1] - (w[:-1] * centre / spread).sum())


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
