"""Quality of texts by how well dictionaries of good and of bad texts compress them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legajo.llm.labelled import fit_logistic, logistic, sample_texts
from legajo.llm.words import text_bytes

#: bytes compressed at a time: within longer stretches a text explains itself and the dictionary counts less
CHUNK = 4096
DICTIONARY_BYTES = 112 << 10
LEVEL = 3
#: labelled rows of each class that the dictionaries and the curve are fitted on
ROWS_PER_CLASS = 4000
#: losing a good text costs more than keeping a bad one
GOOD_WEIGHT = 0.9


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    slope: float
    intercept: float


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes):
    import zstandard

    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def advantage(column: pa.Array, good: bytes, bad: bytes) -> np.ndarray:
    """Bytes that the good dictionary saves over the bad one, per byte of text; 0 for an empty text."""
    better, worse = _compressor(good), _compressor(bad)
    raw, at = text_bytes(column)
    view, out = memoryview(raw), np.zeros(len(column))
    for k, (start, stop) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
        saved = 0
        for i in range(start, stop, CHUNK):
            part = view[i:min(i + CHUNK, stop)]
            saved += len(worse.compress(part)) - len(better.compress(part))
        out[k] = saved / max(1, stop - start)
    return out


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = ROWS_PER_CLASS) -> CompressionModel:
    """Learns from the texts of ``docs`` by their ``labels`` (1 good, 0 bad), a bounded sample of each class.

    Half of the sample builds the dictionaries and the other half fits the
    curve, whose texts the dictionaries therefore have not seen.
    """
    import zstandard

    rows = sample_texts(docs, labels, label, per_class)
    order = np.random.default_rng(3).permutation(len(rows))
    build, tune = rows.iloc[order[::2]], rows.iloc[order[1::2]]
    dictionaries = []
    for value in (1, 0):
        parts = [b[i:i + CHUNK] for b in (t.encode() for t in build.text[build.label == value])
                 for i in range(0, len(b), CHUNK)]
        parts = [parts[i] for i in np.random.default_rng(4).permutation(len(parts))[:per_class]]
        try:
            made = zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
        except (zstandard.ZstdError, ValueError):  # too few texts to choose from: take them as they are
            made = b"".join(parts)[:DICTIONARY_BYTES] or b"\n" * 8
        dictionaries.append(made)
    good, bad = dictionaries
    found = advantage(pa.array(tune.text, pa.string()), good, bad)
    return CompressionModel(good, bad, *fit_logistic(found[:, None], tune.label.to_numpy(float), GOOD_WEIGHT))


def score(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``docs`` with ``score``, 0 to 1, higher for better texts; an existing ``score`` is replaced.

    Null and empty texts get the score of a text that neither dictionary
    favours. Every row is scored on its own and an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = shared.value
        for text in texts:
            found = advantage(pa.array(text, pa.string(), from_pandas=True), m.good, m.bad)
            yield pd.Series(logistic(m.slope * found + m.intercept))

    return docs.withColumn("score", scored(F.col("text")))
