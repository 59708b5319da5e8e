"""Token counts and ids of whole texts, and a stored cache of counts by content digest."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legajo.llm.words import SPACE, span_hashes, text_bytes

#: distinct pieces of text whose tokens a task remembers before it starts afresh
REMEMBERED = 1_000_000
#: bytes of text whose tokens are laid out at once
SLICE = 4 << 20
#: new pieces handed to the tokenizer as one text
JOINED = 256

_GRAPHIC, _LETTER, _STOP = np.zeros((3, 256), bool)
_GRAPHIC[0x21:0x7F] = True
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True
_STOP[list(b",.;:!?")] = True


def _cuts(raw: np.ndarray) -> np.ndarray:
    """True where a piece may begin: no pre-tokenizer rule spans these places.

    These are white space after a printable character that surely is no white
    space (ASCII, or a two-byte one from U+00C0 on), and common punctuation
    after an ASCII letter.
    """
    before = _GRAPHIC[raw]
    before[1:] |= (raw[1:] >= 0x80) & (raw[1:] < 0xC0) & (raw[:-1] >= 0xC3) & (raw[:-1] < 0xE0)
    return SPACE[raw[1:]] & before[:-1] | _STOP[raw[1:]] & _LETTER[raw[:-1]]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes many texts with a ``tokenizers`` model, each distinct piece once.

    Texts are cut before white space and before punctuation that follows a
    word. Tokenizers that keep words, punctuation and numbers apart, with or
    without a leading space, never have a token across such a cut, so the
    pieces' tokens in a row are the text's tokens.
    """

    def __init__(self, model: str):
        # a Spark task has its own core; the library's threads would only contend
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        # a special token, when the model has one, keeps many pieces apart in one text
        self.mark = next(((i, x.content) for i, x in self.tokenizer.get_added_tokens_decoder().items()
                          if x.special and not (x.lstrip or x.rstrip or x.single_word or x.normalized)), None)
        self._forget()

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each piece, and all ids in a row."""
        if self.mark is None or any(self.mark[1] in x for x in texts):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.fromiter(map(len, found), np.int64, len(found)), np.concatenate(found).astype(np.uint32)
        mark, between = self.mark
        joined = [between.join(texts[i:i + JOINED]) + between for i in range(0, len(texts), JOINED)]
        ids = np.concatenate([np.array(x.ids, np.uint32)
                              for x in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
        ends = np.flatnonzero(ids == mark)
        return np.diff(ends, prepend=-1) - 1, ids[ids != mark]

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.ids, self.count, self.first = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _places(self, raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where each piece's tokens are remembered, after encoding those not seen yet."""
        if len(self.known) > REMEMBERED:
            self._forget()
        inverse, keys = pd.factorize(span_hashes(raw, begin, end), sort=True)
        sample = np.empty(len(keys), np.int64)
        sample[inverse] = np.arange(len(inverse))
        spot = np.searchsorted(self.known, keys)
        new = np.ones(len(keys), bool)
        inside = spot < len(self.known)
        new[inside] = self.known[spot[inside]] != keys[inside]
        if new.any():
            order = np.flatnonzero(new)
            texts = [raw[begin[i]:end[i]].tobytes().decode("utf-8") for i in sample[order]]
            count, ids = self._encode(texts)
            self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
            self.ids = np.concatenate([self.ids, ids])
            place = np.arange(len(self.count), len(self.count) + len(texts))
            self.count = np.concatenate([self.count, count])
            self.known = np.insert(self.known, spot[order], keys[order])
            self.place = np.insert(self.place, spot[order], place)
        return self.place[np.searchsorted(self.known, keys)][inverse]

    def _pieces(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Remembered places of the pieces, and each text's first piece, for slices of the column."""
        raw, at = text_bytes(column)
        row = 0
        while row < len(column):
            stop = max(row + 1, int(np.searchsorted(at, at[row] + SLICE, "right")) - 1)
            low, high = at[row], at[stop]
            part, edges = raw[low:high], at[row:stop + 1] - low
            cut = np.zeros(len(part) + 1, bool)
            cut[1:-1] = _cuts(part)
            cut[edges] = True
            bounds = np.flatnonzero(cut)
            yield self._places(part, bounds[:-1], bounds[1:]), np.searchsorted(bounds, edges)
            row = stop

    def counts(self, column: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        out = []
        for places, first in self._pieces(column):
            total = np.concatenate([[0], np.cumsum(self.count[places])])
            out.append(total[first[1:]] - total[first[:-1]])
        return np.concatenate(out) if out else np.zeros(0, np.int64)

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        for places, first in self._pieces(column):
            count = self.count[places]
            total = np.concatenate([[0], np.cumsum(count)])
            ids = self.ids[np.repeat(self.first[places] - total[:-1], count) + np.arange(total[-1])]
            ends = total[first]
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                yield ids[a:b]


@lru_cache(maxsize=2)
def piece_encoder(model: str) -> PieceEncoder:
    """One encoder per worker process, so that later tasks find its pieces."""
    return PieceEncoder(model)


def count_tokens(docs: DataFrame, model: str, cache: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, encoding only contents that the cache lacks.

    ``model`` is the text of a ``tokenizers`` file. ``cache`` is a folder with
    one table per digest of that text and the library's version; each row holds
    a content digest and its count. Contents not in the table are encoded once
    each, however many rows hold them, and appended before the counts are
    joined. The content is normalised only by reading null as empty, because
    the tokenizer may tell any other two texts apart.

    One run at a time may write to a cache. Repeated rows each get their count,
    an empty table stays empty, and columns named ``n_tokens`` or ``_content``
    are replaced.
    """
    import tokenizers

    spark = docs.sparkSession
    version = hashlib.sha256(f"{tokenizers.__version__}\n{model}".encode()).hexdigest()
    path = f"{cache.rstrip('/')}/{version}"
    shared = spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(encoder.counts(batch.column(1)))], ["_content", "n_tokens"])

    content = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    docs = docs.drop("n_tokens").withColumn("_content", content)
    missing = docs.select("_content", F.col(text).alias("text"))
    if _exists(spark, path):
        missing = missing.join(spark.read.parquet(path), "_content", "left_anti")
    (missing.dropDuplicates(["_content"])
     .mapInArrow(encode, "_content binary, n_tokens long")
     .write.mode("append").parquet(path))
    return docs.join(spark.read.parquet(path), "_content").drop("_content")


def _exists(spark, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)
