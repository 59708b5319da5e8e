"""Aligns the tokens of two tokenizers by the bytes they stand for.

A text's tokens are cut into groups at the places where tokens of both
tokenizers end: the ends are dictionary keys, and the keys that both
dictionaries hold, in order, slice the two id lists. Within a group every pair
of tokens that share a byte is a link. How often two ids are linked over all
documents tells which id of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legajo.llm.storage import Workspace
from legajo.llm.words import span_hashes, text_bytes, text_slices

#: distinct pieces of text that a task remembers before it starts afresh
REMEMBERED = 150_000
#: new pieces aligned at once
LEARNED_AT_ONCE = 1 << 14
#: new pieces handed to a tokenizer as one text
JOINED = 256
#: most id pairs whose counts are sent to every task; the others are joined by a shuffle
FREQUENT_PAIRS = 1 << 19

PAIRS = "pairs array<struct<a: int, b: int, n: long>>"
_PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])

_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = True


_DIGITS = np.array([list(f"{i:05d}") for i in range(100_000)], "S1").view(np.uint8)
_WIDTH = np.array([len(str(i)) for i in range(100_000)])


class Groups(NamedTuple):
    """Tokens before the end of each group, of either kind, and the linked tokens."""

    a: np.ndarray
    b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def aligned(a_ends: np.ndarray, b_ends: np.ndarray) -> Groups:
    """Smallest groups of tokens that cover the same bytes, from the ends of both token lists.

    The bytes between two neighbouring ends, of whichever kind, lie in one token
    of each list. These two are linked, and every link shows up once.
    """
    a_index = dict(zip(a_ends.tolist(), range(1, len(a_ends) + 1), strict=True))
    b_index = dict(zip(b_ends.tolist(), range(1, len(b_ends) + 1), strict=True))
    common = sorted(a_index.keys() & b_index.keys())
    ends = np.union1d(a_ends, b_ends)
    return Groups(np.array([a_index[x] for x in common], np.int64), np.array([b_index[x] for x in common], np.int64),
                  np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends))


def printed(a: np.ndarray, b: np.ndarray, groups: Groups) -> tuple[str, np.ndarray]:
    """Ids as ``a1,a2|b1;a3|b2,b3;``, and where each group's text ends."""
    a_group = np.searchsorted(groups.a, np.arange(len(a)), "right")
    b_group = np.searchsorted(groups.b, np.arange(len(b)), "right")
    ids, after = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[np.arange(len(a)) + np.concatenate([[0], groups.b])[a_group]] = a
    ids[np.arange(len(b)) + groups.a[b_group]] = b
    last = groups.a + groups.b - 1
    after[groups.a + np.concatenate([[0], groups.b[:-1]])[:len(groups.a)] - 1] = ord("|")
    after[last] = ord(";")
    cells = np.column_stack([_DIGITS[ids], after])
    shown = np.column_stack([np.arange(5) >= 5 - _WIDTH[ids][:, None], np.ones(len(ids), bool)])
    return cells[shown].tobytes().decode("ascii"), np.cumsum(_WIDTH[ids] + 1)[last]


def _byte_level() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for: itself if printable, else by rank from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(0x100 + k): x for k, x in enumerate(rest)}


class Aligner:
    """Aligns many texts, each distinct piece once.

    Texts are cut before a space that follows a visible character. No token of
    either vocabulary spans such a place, so both tokenizers have an end there.
    """

    def __init__(self, a_model: str, b_model: bytes):
        # a Spark task has its own core; the library's threads would only contend
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(a_model)
        self.a.no_padding()
        self.a.no_truncation()
        self.b = SentencePieceProcessor(model_proto=b_model)
        code = _byte_level()
        added = self.a.get_added_tokens_decoder()
        self.mark = next(((i, x.content) for i, x in added.items()
                          if x.special and not (x.lstrip or x.rstrip or x.single_word or x.normalized)), None)
        self.a_bytes = [b""] * self.a.get_vocab_size(with_added_tokens=True)
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            if i not in added:
                self.a_bytes[i] = bytes(code[c] for c in token)
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode()
                        for i, x in enumerate(names)]
        self.a_size, self.b_size = np.array([len(x) for x in self.a_bytes]), np.array([len(x) for x in self.b_bytes])
        if any("▁" in x.lstrip("▁") for x in names) or self.b.encode("a", out_type=str)[0][0] != "▁":
            raise ValueError("the piece model must add a space before texts and keep words apart")
        if max(len(self.a_bytes), len(names)) > len(_WIDTH):
            raise ValueError(f"ids must be below {len(_WIDTH)}")
        self._forget()

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.groups: list[str] = []
        #: n_a, n_b, n_groups and n_links of each piece; no tokens where they don't give its bytes
        self.sizes = np.zeros((0, 4), np.int64)
        self.links = np.zeros(0, np.int64)

    def _encode_a(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each text, and all ids in a row."""
        if self.mark is None or any(self.mark[1] in x for x in texts):
            self.a.encode_special_tokens = True
            found = [x.ids for x in self.a.encode_batch_fast(texts, add_special_tokens=False)]
            return np.array([len(x) for x in found]), np.concatenate(found).astype(np.int64)
        # a special token between texts lets many go through the library as one
        self.a.encode_special_tokens = False
        mark, between = self.mark
        joined = [between.join(texts[i:i + JOINED]) + between for i in range(0, len(texts), JOINED)]
        ids = np.concatenate([np.array(x.ids, np.int64) for x in self.a.encode_batch_fast(joined, add_special_tokens=False)])
        return np.diff(np.flatnonzero(ids == mark), prepend=-1) - 1, ids[ids != mark]

    def _encode_b(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.b.encode([x[1:] for x in texts], num_threads=1)
        return np.array([len(x) for x in found]), np.array(list(chain.from_iterable(found)), np.int64)

    def _learn(self, keys: list[int], texts: list[bytes]) -> None:
        """Encodes and aligns new pieces, all in a row."""
        strings = [x.decode() for x in texts]
        (n_a, a), (n_b, b) = self._encode_a(strings), self._encode_b(strings)
        whole = b"".join(texts)
        if any(b"".join([table[i] for i in ids.tolist()]) != whole for table, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            a_parts, b_parts = np.split(a, np.cumsum(n_a)[:-1]), np.split(b, np.cumsum(n_b)[:-1])
            same = np.array([b"".join([self.a_bytes[i] for i in x]) == text == b"".join([self.b_bytes[i] for i in y])
                             for text, x, y in zip(texts, a_parts, b_parts, strict=True)])
            a, b = a[np.repeat(same, n_a)], b[np.repeat(same, n_b)]
            n_a, n_b = n_a * same, n_b * same
        found = aligned(np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b]))
        text, ends = printed(a, b, found)
        # a piece ends where a group does, so its groups and links are counted by its tokens
        n_groups = np.diff(np.searchsorted(found.a, np.cumsum(n_a), "right"), prepend=0)
        n_links = np.diff(np.searchsorted(found.link_a, np.cumsum(n_a)), prepend=0)
        cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n_groups)])].tolist()
        self.place.update(zip(keys, range(len(self.groups), len(self.groups) + len(keys)), strict=True))
        self.groups += [text[i:j] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
        self.sizes = np.concatenate([self.sizes, np.column_stack([n_a, n_b, n_groups, n_links])])
        self.links = np.concatenate([self.links, a[found.link_a] << 32 | b[found.link_b]])

    def _pieces(self, raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Place of each span among the remembered pieces."""
        if len(self.place) > REMEMBERED:
            self._forget()
        which, keys = pd.factorize(span_hashes(raw, begin, end))
        sample = np.empty(len(keys), np.int64)
        sample[which] = np.arange(len(which))
        new = [(key, i) for key, i in zip(keys.tolist(), sample.tolist(), strict=True) if key not in self.place]
        for k in range(0, len(new), LEARNED_AT_ONCE):
            part = new[k:k + LEARNED_AT_ONCE]
            self._learn([key for key, _ in part], [raw[begin[i]:end[i]].tobytes() for _, i in part])
        return np.array([self.place[key] for key in keys.tolist()], np.int64)[which]

    def align(self, column: pa.Array) -> Iterator[tuple[list[int], str, np.ndarray]]:
        """Sizes, groups and links of each text; texts start with a space or are empty."""
        raw, at = text_bytes(column)
        solid = _SOLID[raw]
        solid[1:] |= (raw[1:] >= 0x80) & (raw[1:] < 0xC0) & (raw[:-1] >= 0xC3) & (raw[:-1] < 0xE0)
        cut = np.zeros(len(raw) + 1, bool)
        cut[1:-1] = (raw[1:] == 0x20) & solid[:-1]
        # a last space stays with the word before it: alone it would be an empty text for the piece model
        cut[at[1:] - 1] = False
        cut[at] = True
        bounds = np.flatnonzero(cut)
        places = self._pieces(raw, bounds[:-1], bounds[1:])
        starts = np.cumsum(self.sizes[:, 3]) - self.sizes[:, 3]
        edges = np.searchsorted(bounds, at)
        for i, j in zip(edges[:-1], edges[1:], strict=True):
            here = places[i:j]
            sizes = self.sizes[here]
            if i == j or not sizes[:, 0].all():
                yield [0, 0, 0, 0], "", self.links[:0]
                continue
            n = sizes[:, 3]
            total = np.cumsum(n)
            links = self.links[np.repeat(starts[here] - total + n, n) + np.arange(total[-1])]
            yield sizes.sum(0).tolist(), "".join([self.groups[k] for k in here.tolist()])[:-1], links


@lru_cache(maxsize=1)
def _aligner(a_model: str, b_model: bytes) -> Aligner:
    """One aligner per worker process, so that later tasks find its pieces."""
    return Aligner(a_model, b_model)


def _run(batches: Iterator[pa.RecordBatch], a_model: str, b_model: bytes) -> Iterator[pa.RecordBatch]:
    aligner = _aligner(a_model, b_model)
    for batch in batches:
        for ids, texts in text_slices(batch):
            sizes, groups, links = zip(*aligner.align(texts), strict=True)
            pairs = [np.unique(x, return_counts=True) for x in links]
            pair = np.concatenate([x for x, _ in pairs])
            counted = pa.StructArray.from_arrays(
                [pa.array((pair >> 32).astype(np.int32)), pa.array(pair.astype(np.int32)),
                 pa.array(np.concatenate([n for _, n in pairs]).astype(np.int64))], fields=list(_PAIR))
            edges = np.cumsum([0, *(len(x) for x, _ in pairs)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(x, pa.int64()) for x in zip(*sizes, strict=True)),
                 pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(edges), counted)],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"])


def align_tokens(docs: DataFrame, a_model: str, b_model: bytes) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_a, n_b, n_groups, n_links, groups and pairs.

    ``a_model`` is the text of a ``tokenizers`` file with a byte-level
    vocabulary, ``b_model`` the bytes of a ``sentencepiece`` model that adds a
    space before every text; the former gets one too. Special tokens are plain
    text. ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds every
    linked pair of ids with the number of the text's links between them.

    Null and empty texts have no tokens, nor have texts whose tokens of either
    kind don't give the text's bytes. Repeated rows are aligned each on its
    own, an empty table stays empty, and other columns are not read.
    """
    share = docs.sparkSession.sparkContext.broadcast((a_model, b_model))
    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), F.col("text"))).alias("text")
    return docs.select(F.col("doc_id").cast("long"), spaced).mapInArrow(
        lambda batches: _run(batches, *share.value),
        f"doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, {PAIRS}")


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``pairs``.

    The count of an id pair is the number of links between the two ids over all
    rows. ``count_sum`` adds up the counts of a row's links; ``n_best`` is the
    number of its links whose count is the highest that their second id has,
    ties included. Both are 0 for a row without links.

    ``aligned`` is written once to the shared folder, so drop columns that are
    not needed first. Counts of pairs that make up more than one link in
    ``FREQUENT_PAIRS`` are sent to every task, and there can't be more of them
    than that. Only links between rarer pairs are shuffled to meet theirs.
    """
    space = Workspace(aligned.sparkSession, "token-alignment")
    rows = space.write(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("_row", F.inline("pairs"))
    counts = space.write(links.groupBy("a", "b").agg(F.sum("n").alias("count")), "counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    total = rows.agg(F.sum("n_links")).first()[0] or 0
    frequent = F.broadcast(counts.filter(F.col("count") * FREQUENT_PAIRS > total))
    rare = counts.filter(F.col("count") * FREQUENT_PAIRS <= total)
    rated = (links.join(frequent, ["a", "b"])
             .unionByName(links.join(frequent, ["a", "b"], "left_anti").join(rare, ["a", "b"])))
    sums = rated.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                     F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return rows.drop("pairs").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
