"""Packs token ids of documents into training sequences of nearly equal cost."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legajo.llm.tokens import piece_encoder

#: tokens whose documents are packed together
BLOCK_TOKENS = 1 << 21

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def attention_cost(length: int, sequence: int) -> int:
    """Cost of a document's piece: linear in its tokens, plus quadratic attention within it."""
    return length * sequence + length * length


def assign(lengths: list[int], sequence: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start, length); every token is placed once.

    Whole stretches of ``sequence`` tokens are sequences of their own. The rest
    go, longest first, to the open sequence of lowest cost; a piece longer than
    the room left there is cut and its remainder goes back in line. There are
    only as many sequences as the tokens fill, so all but the tail end full.
    The tail has fewer than ``sequence`` tokens and is dealt to sequences whose
    lengths are powers of two, which need no padding.
    """
    full, rest = [], []
    for doc, n in enumerate(lengths):
        whole = n // sequence * sequence
        full += [[(doc, s, sequence)] for s in range(0, whole, sequence)]
        if n > whole:
            rest.append((whole - n, doc, whole))
    count, tail = divmod(-sum(x[0] for x in rest), sequence)
    rooms = [sequence] * count + [1 << k for k in reversed(range(tail.bit_length())) if tail >> k & 1]
    packed: list[list[tuple[int, int, int]]] = [[] for _ in rooms]
    # the cost of the room a short sequence lacks counts as spent, so costs compare
    open_ = [(attention_cost(sequence - room, sequence), k, room) for k, room in enumerate(rooms)]
    heapq.heapify(open_)
    heapq.heapify(rest)
    while rest:
        n, doc, start = heapq.heappop(rest)
        cost, k, room = heapq.heappop(open_)
        n = -n
        take = min(n, room)
        packed[k].append((doc, start, take))
        if take < room:
            heapq.heappush(open_, (cost + attention_cost(take, sequence), k, room - take))
        if take < n:
            heapq.heappush(rest, (take - n, doc, start + take))
    return full + packed


def pack(docs: DataFrame, model: str, sequence: int = 2048, end_id: int = 1,
         block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    A document is its text's ids followed by ``end_id``; a null text is empty.
    ``model`` is the text of a ``tokenizers`` file. Each task packs its own
    documents in blocks of about ``block_tokens`` tokens, so nothing is
    shuffled and memory stays bounded; a longer document is spread over blocks.
    Other columns of ``docs`` are not read, repeated rows are packed each on
    its own, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    block_tokens = max(1, block_tokens // sequence) * sequence

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        # tasks never share a sequence: the high bits hold the task's partition
        next_id = TaskContext.get().partitionId() << 40
        held: list[tuple[int, int, int, np.ndarray]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            nonlocal next_id
            rows = []
            for pieces in assign([len(x[3]) for x in held], sequence):
                offset = 0
                for k, start, length in pieces:
                    doc_id, before, total, ids = held[k]
                    crc = zlib.crc32(ids[start:start + length].astype("<u4").tobytes())
                    rows.append((doc_id, before + start, length, crc, total, next_id, offset))
                    offset += length
                next_id += 1
            names = [x.split()[0] for x in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                ids = np.append(ids, np.uint32(end_id))
                before = 0
                while before < len(ids):
                    part = ids[before:before + block_tokens - size]
                    held.append((doc_id, before, len(ids), part))
                    before, size = before + len(part), size + len(part)
                    if size == block_tokens:
                        yield flush()
                        held, size = [], 0
        if held:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, SCHEMA)
