"""Language identification by the nearest of several TF-IDF centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legajo.llm.labelled import sample_texts
from legajo.llm.words import LETTERS, text_bytes

#: hashed n-gram features as a power of two, and the n-gram lengths in bytes
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
GRAMS = (2, 3, 4)
#: bytes of text turned into vectors at once, and texts at most
SLICE_BYTES, SLICE_TEXTS = 1 << 20, 256
ROWS_PER_LANGUAGE = 2000
CLUSTERS = 4
#: one labelled text in so many is held back to set the limits of rejection
HOLD_BACK = 5
#: numbers of distinct features from which another limit holds
SIZES = 1 << np.arange(2, 15)
#: shares of a language's own texts and of other languages' texts that are taken as unusual;
#: the latter is larger, since such texts often hold a passage in the language
RARE, MIXED = 0.01, 0.1

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weight: np.ndarray  # inverse document frequency of each feature
    centroids: np.ndarray  # a row each, of length one
    owner: np.ndarray  # the language of each centroid
    least: np.ndarray  # similarity below which a text is rejected, by language and number of features


@dataclass(frozen=True)
class Vectors:
    """Sparse vectors of texts; entries are sorted by text."""

    texts: int
    text: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def sizes(self) -> np.ndarray:
        """Number of distinct features of each text."""
        return np.bincount(self.text, minlength=self.texts)

    def weighted(self, weight: np.ndarray) -> Vectors:
        """Weighted logarithms of the counts, each text's vector of length one."""
        value = np.log1p(self.value) * weight[self.feature]
        length = np.sqrt(np.bincount(self.text, value * value, self.texts))
        return Vectors(self.texts, self.text, self.feature, (value / np.maximum(length, 1e-12)[self.text]).astype(np.float32))

    def products(self, rows: np.ndarray) -> np.ndarray:
        """Scalar product of each text with each of ``rows``."""
        out = np.zeros((self.texts, len(rows)))
        for j, row in enumerate(rows):
            out[:, j] = np.bincount(self.text, row[self.feature] * self.value, self.texts)
        return out


def _counts(column: pa.Array) -> Iterator[Vectors]:
    """Hashed n-gram counts of the texts, in slices; letters in lower case, digits and signs as spaces."""
    raw, at = text_bytes(pc.utf8_lower(column))
    raw = LETTERS[raw]
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(at, at[row] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), row + SLICE_TEXTS)
        keys, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for low in range(int(at[row]), int(at[stop]), SLICE_BYTES):
            high = min(low + SLICE_BYTES, int(at[stop]))
            part = raw[low:min(high + max(GRAMS) - 1, int(at[stop]))].astype(np.uint32)
            owner = np.repeat(np.arange(stop - row, dtype=np.uint32), np.diff(np.clip(at[row:stop + 1], low, low + len(part))))
            code, found = np.zeros(len(part), np.uint32), [np.zeros(0, np.uint32)]
            for n in range(1, max(GRAMS) + 1):
                if n > len(part):
                    break
                code = code[:len(part) - n + 1] * np.uint32(0x01000193) + part[n - 1:] + np.uint32(n)
                if n in GRAMS:
                    own = owner[:len(code)]
                    same = (own == owner[n - 1:]) & (np.arange(len(code)) < high - low)
                    slot = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)
                    found.append((own << np.uint32(FEATURE_BITS) | slot)[same])
            key, count = np.unique(np.concatenate(found), return_counts=True)
            keys.append(key)
            counts.append(count)
        key, count = np.concatenate(keys), np.concatenate(counts)
        if len(keys) > 2:  # a long text, counted in parts
            key, place = np.unique(key, return_inverse=True)
            count = np.bincount(place, count)
        yield Vectors(stop - row, (key >> np.uint32(FEATURE_BITS)).astype(np.int32),
                      (key & np.uint32(FEATURES - 1)).astype(np.int32), count.astype(np.float32))
        row = stop


def _all_counts(texts: pd.Series) -> Vectors:
    parts, done = [Vectors(0, *(np.zeros(0, t) for t in (np.int32, np.int32, np.float32)))], 0
    for part in _counts(pa.array(texts, pa.string())):
        parts.append(Vectors(part.texts, part.text + np.int32(done), part.feature, part.value))
        done += part.texts
    return Vectors(done, *(np.concatenate([getattr(p, c) for p in parts]) for c in ("text", "feature", "value")))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def _clusters(x: Vectors, k: int, rng: np.random.Generator) -> np.ndarray:
    """Centroids of unit vectors by cosine k-means."""
    k = min(k, x.texts)
    nearest = np.full(x.texts, k)
    nearest[rng.choice(x.texts, k, replace=False)] = np.arange(k)
    centres = np.zeros((k, FEATURES))
    for _ in range(13):
        sums = np.bincount(nearest[x.text] * FEATURES + x.feature, x.value, (k + 1) * FEATURES).reshape(-1, FEATURES)[:k]
        filled = np.isin(np.arange(k), nearest)
        centres[filled] = _unit(sums[filled])
        nearest = x.products(centres).argmax(1)
    return centres


def _step(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.searchsorted(SIZES, sizes, "right") - 1, 0)


def _limits(texts: pd.Series, language: np.ndarray, weight: np.ndarray, centroids: np.ndarray,
            owner: np.ndarray) -> np.ndarray:
    """Least similarity per language and number of features, from labelled texts that the centroids don't know.

    Texts with more distinct n-grams are more similar to any centroid, so the
    texts and their beginnings are judged by that number. A limit is the
    geometric mean of what nearly all texts of the language reach and what
    few texts of the other languages do, and never above the former. Numbers that few texts
    have take the limit of the next lower one.
    """
    cosines, sizes, languages = [], [], []
    length = texts.str.len().to_numpy()
    for cut in SIZES:
        long = length >= cut
        for x in _counts(pa.array(texts[long].str[:cut], pa.string())):
            cosines.append(x.weighted(weight).products(centroids))
            sizes.append(x.sizes())
        languages.append(language[long])
    cosine, step, true = np.concatenate(cosines), _step(np.concatenate(sizes)), np.concatenate(languages)
    least = np.zeros((owner.max() + 1, len(SIZES)))
    for k in range(len(least)):
        near = cosine[:, owner == k].max(1)
        for j in range(len(SIZES)):
            own, other = near[(step == j) & (true == k)], near[(step == j) & (true != k)]
            least[k, j] = least[k, max(j - 1, 0)]
            if len(own) and 4 * len(own) >= (language == k).sum():
                low = np.quantile(own, RARE)
                least[k, j] = min(low, np.sqrt(low * np.quantile(other, 1 - MIXED))) if len(other) else low
    return least


def fit(docs: DataFrame, label: str = "lang", per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learns from columns doc_id, ``text`` and ``label``, from a bounded sample of each language.

    Vectors are held for one language at a time.
    """
    rows = sample_texts(docs, docs, label, per_language)
    if rows.empty:
        return LanguageModel((), np.ones(FEATURES), np.zeros((0, FEATURES)), np.zeros(0, int), np.zeros((0, len(SIZES))))
    rng = np.random.default_rng(8)
    languages, language = np.unique(rows.label.to_numpy(str), return_inverse=True)
    held = (rows.groupby("label").cumcount() % HOLD_BACK == HOLD_BACK - 1).to_numpy()
    holding = np.zeros(FEATURES)
    for x in _counts(pa.array(rows.text[~held], pa.string())):
        holding += np.bincount(x.feature, minlength=FEATURES)
    weight = np.log((1 + (~held).sum()) / (1 + holding)) + 1
    parts = [_clusters(_all_counts(rows.text[~held & (language == k)]).weighted(weight), CLUSTERS, rng)
             for k in range(len(languages))]
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    centroids = np.concatenate(parts).astype(np.float32)
    # a language with too few texts to hold one back is judged by those it has
    judged = held | ~np.isin(language, language[held])
    least = _limits(rows.text[judged], language[judged], weight, centroids, owner)
    return LanguageModel(tuple(languages.tolist()), weight, centroids, owner, least)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``; existing ones are replaced.

    Texts that are null or have no letter get ``und``, score 0, and are
    rejected. A text that lies further from its nearest centroid than texts of
    that language and variety do keeps its nearest language and is rejected too.
    With no learned language every text is ``und``. Ties go to the language
    first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for text in texts:
            column = pa.array(text, pa.string(), from_pandas=True)
            letters = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
            if not m.languages:
                yield pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "rejected": True}, index=range(len(text)))
                continue
            best, near, size = [np.zeros(0, int)], [np.zeros(0)], [np.zeros(0, int)]
            for counts in _counts(column):
                cosine = counts.weighted(m.weight).products(m.centroids)
                best.append(cosine.argmax(1))
                near.append(cosine.max(1))
                size.append(counts.sizes())
            owner, score = m.owner[np.concatenate(best)], np.clip(np.concatenate(near), 0, 1).astype(float)
            least = m.least[owner, _step(np.concatenate(size))]
            yield pd.DataFrame({
                "lang_pred": np.where(letters, np.array(m.languages, object)[owner], UNKNOWN),
                "score": np.where(letters, score, 0.0),
                "rejected": ~letters | (score < least),
            })

    docs = docs.withColumn("_language", found(F.col("text")))
    return docs.withColumns({c: F.col("_language")[c] for c in ("lang_pred", "score", "rejected")}).drop("_language")
