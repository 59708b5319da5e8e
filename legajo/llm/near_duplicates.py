"""Near-duplicate documents by a similarity join over chosen paths of minwise tokens.

A document's set holds its distinct runs of five words. For each of several
independent trees, documents branch by a minwise token of their sets: two
documents take the same branch with a probability equal to their similarity.
Branches that hold many documents branch again by further tokens, small ones
are compared exhaustively on bit sketches, and the trees' number follows from
the wanted recall. Links are confirmed on the full sets.

Branches that are still large at full depth hold pages of one template, or near
copies. They branch on by single bits of further minwise hashes, in several subtrees that
make up for the pairs parted. What stays large even then are near copies.

Documents with equal sets count as one throughout. What is wanted are the
connected groups, so in a branch only a spanning forest of likely links is
confirmed first; where one of its links fails, or a branch was too large to
compare as a whole, all likely links between documents not yet connected follow.
Thousands of near copies thus cost links in proportion to their number, and no
link that joins two groups is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legajo.llm.components import components
from legajo.llm.storage import Workspace
from legajo.llm.words import mix, windows, word_hashes

WORDS = 5
PERCENT = 85
RECALL = 0.9999
#: tokens a branch may take, and documents that a branch compares exhaustively
DEPTH = 3
BRANCH_LIMIT = 4096
#: minwise hashes, of which each gives one bit of the sketch
HASHES = 256
#: standard errors by which a sketch may understate a similarity
MARGIN = 4.0

#: similarity assumed between documents that share a template but are no copies
TEMPLATE = 0.7
#: times that two documents at the threshold meet on average in a large branch's subtrees
MEETINGS = 2.5
#: most bits by which a branch goes on; and slots of the filter that finds the texts to compare
MOST_BITS = 64
FILTER_SLOTS, FILTER_BITS = 1 << 27, 1 << 15

_ODD = np.random.default_rng(21).integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def trees_for(recall: float, percent: int, depth: int = DEPTH) -> int:
    """Trees after which a pair at the threshold has met with probability ``recall``, even at full depth."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (percent / 100) ** depth))


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct runs of five words as sorted hashes; fewer words make one run."""
    hashes, first = word_hashes(column)
    for a, b in zip(first[:-1], first[1:], strict=True):
        yield np.unique(windows(hashes[a:b], WORDS))


def _minima(found: np.ndarray) -> np.ndarray:
    low = (found >> np.uint64(32)).astype(np.uint32)
    out = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 1024):
        np.minimum(out, (low[i:i + 1024, None] * _ODD).min(0), out=out)
    return out


def _sketch(batches: Iterator[pa.RecordBatch], picks: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, key, tokens, bits = [], [], [], []
        for found in shingle_sets(batch.column(1)):
            minima = _minima(found)
            size.append(len(found))
            key.append(int(mix(found).sum(dtype=np.uint64).view(np.int64)))
            tokens.append(minima[:picks].view(np.int32))
            coins = (minima ^ (minima >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(31)
            bits.append(np.packbits(coins.astype(np.uint8)).tobytes())
        flat = np.concatenate([np.zeros(0, np.int32), *tokens])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1, dtype=np.int32) * picks), pa.array(flat))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size, pa.int64()), pa.array(key, pa.int64()), lists, pa.array(bits, pa.binary())],
            ["doc_id", "n_shingles", "set_key", "tokens", "bits"])


def _large(nodes: DataFrame) -> DataFrame:
    """Nodes above the limit: ``parts``, into how many blocks they would be dealt, and ``pivot``, a document in each."""
    return (nodes.groupBy("node").agg(F.count("*").alias("n"), F.min("doc_id").alias("pivot"))
            .filter(F.col("n") > BRANCH_LIMIT)
            .select("node", F.ceil(2 * F.col("n") / BRANCH_LIMIT).cast("int").alias("parts"), "pivot"))


def _branches(classes: DataFrame, trees: int, space: Workspace, percent: int) -> tuple[DataFrame, DataFrame | None]:
    """Rows (node, doc_id, n_shingles, bits) of all trees, and the nodes that stayed large."""
    starts = [F.struct(F.xxhash64(F.lit(t), F.col("tokens")[t * DEPTH]).alias("node"),
                       F.slice("tokens", t * DEPTH + 2, DEPTH - 1).alias("path")) for t in range(trees)]
    nodes = classes.select("doc_id", "n_shingles", "bits", F.inline(F.array(*starts)))
    for level in range(DEPTH):
        large = space.write(_large(nodes), f"large-{level}")
        if large.isEmpty():
            return nodes.drop("path"), None
        if level < DEPTH - 1:
            onward = F.when(F.col("parts").isNotNull(), F.xxhash64("node", F.col("path")[level])).otherwise(F.col("node"))
            nodes = nodes.join(large, "node", "left").withColumn("node", onward).drop("parts", "pivot")
    nodes = nodes.drop("path")
    finer = space.write(
        nodes.join(large.select("node", "parts"), "node").select("node", "doc_id", "n_shingles", "bits", "parts")
        .mapInArrow(lambda batches: _branch_on(batches, percent),
                    "node long, doc_id long, n_shingles long, bits binary"), "finer")
    nodes = nodes.join(large, "node", "left_anti").unionByName(finer)
    large = space.write(_large(finer), "large-finer")
    return nodes, None if large.isEmpty() else large


def subtrees(parts: int, percent: int) -> tuple[int, int]:
    """Bits by which a node of this many parts branches on, and how many subtrees make up for pairs they part."""
    bits = min(MOST_BITS, math.ceil(math.log(parts) / -math.log((1 + TEMPLATE) / 2)))
    return bits, math.ceil(MEETINGS / ((1 + percent / 100) / 2) ** bits)


def _branch_on(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Members of large nodes in the branches of their subtrees; a node's members read the same bits."""
    for batch in batches:
        parts = batch.column(4).to_numpy()
        for size in np.unique(parts).tolist():
            own = batch.filter(pa.array(parts == size))
            node = own.column(0).to_numpy().view(np.uint64)
            sketch = np.unpackbits(np.frombuffer(b"".join(own.column(3).to_pylist()), np.uint8).reshape(len(node), -1), axis=1)
            bits, trees = subtrees(size, percent)
            for t in range(trees):
                branch = mix(node + np.uint64(t + 1))
                place = branch
                for _ in range(bits):
                    place = mix(place + np.uint64(1))
                    bit = sketch[np.arange(len(node)), (place % np.uint64(HASHES)).astype(np.int64)]
                    branch = mix(branch * np.uint64(2) + bit)
                yield pa.RecordBatch.from_arrays([pa.array(branch.view(np.int64)), *own.columns[1:4]],
                                                 ["node", "doc_id", "n_shingles", "bits"])


def _dealt(nodes: DataFrame, large: DataFrame | None, everywhere: Column) -> DataFrame:
    """Members of large nodes dealt to blocks, ``own`` in one of them; those that ``everywhere`` names go to every block."""
    if large is None:
        return nodes.withColumn("own", F.lit(True))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    blocks = F.when(everywhere, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))
    nodes = nodes.join(large, "node", "left").withColumn("block", F.explode(
        F.when(F.col("parts").isNull(), F.array(F.lit(-1))).otherwise(blocks)))
    return (nodes.withColumn("own", (F.col("block") < 0) | (F.col("block") == own))
            .withColumn("node", F.when(F.col("block") < 0, F.col("node")).otherwise(F.xxhash64("node", "block")))
            .drop("parts", "pivot", "block"))


def _likely(bits: np.ndarray, size: np.ndarray, k: int, percent: int) -> np.ndarray:
    """Estimated similarity of document ``k`` to each, or -1 where the threshold is out of reach."""
    agree = 1 - np.bitwise_count(bits ^ bits[k]).sum(1, dtype=np.int64) / HASHES
    level = percent / 100
    p = (1 + level) / 2
    least = level - MARGIN * 2 * math.sqrt(p * (1 - p) / HASHES)
    near = 2 * agree - 1
    fits = 100 * np.minimum(size, size[k]) >= percent * np.maximum(size, size[k])
    return np.where(fits & (near >= least), near, -1.0)


def _forest(bits: np.ndarray, size: np.ndarray, percent: int) -> list[tuple[int, int, float]]:
    """Most similar links that connect whatever likely links connect."""
    n = len(size)
    best, partner = np.full(n, -1.0), np.zeros(n, np.int64)
    waiting, links, k = np.ones(n, bool), [], 0
    for _ in range(n):
        waiting[k] = False
        near = _likely(bits, size, k, percent)
        closer = waiting & (near > best)
        best[closer], partner[closer] = near[closer], k
        if not waiting.any():
            break
        k = int(np.where(waiting, best, -2.0).argmax())
        if best[k] >= 0:
            links.append((int(partner[k]), k, float(best[k])))
    return links


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Likely links within each node; rows come sorted by node.

    With two more columns, the group each document belongs to so far and whether
    the node is its own, these are all likely links between different groups of
    which one end at least is in its own node; else a spanning forest.
    """
    rest = None

    def links(batch: pa.RecordBatch) -> pa.RecordBatch:
        node, doc = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        size = batch.column(2).to_numpy()
        bits = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint64).reshape(len(size), -1)
        group, own = None, None
        if batch.num_columns > 4:
            group, own = batch.column(4).to_numpy(), batch.column(5).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.diff(node, prepend=node[0] - 1, append=node[-1] - 1))
        out = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),)]
        for i, j in zip(edges[:-1], edges[1:], strict=True):
            if j - i < 2 or (group is not None and (group[i:j] == group[i]).all()):
                continue
            if group is None:
                found = np.array(_forest(bits[i:j], size[i:j], percent)).reshape(-1, 3)
                a, b, near = found[:, 0].astype(int) + i, found[:, 1].astype(int) + i, found[:, 2]
                out.append((np.full(len(a), node[i]), doc[a], doc[b], near))
                continue
            for k in i + np.flatnonzero(own[i:j]):
                near = _likely(bits[i:j], size[i:j], k - i, percent)
                b = i + np.flatnonzero((near >= 0) & (group[i:j] != group[k]) & (~own[i:j] | (np.arange(i, j) > k)))
                out.append((np.full(len(b), node[i]), np.full(len(b), doc[k]), doc[b], near[b - i]))
        node, a, b, near = map(np.concatenate, zip(*out, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (node, np.minimum(a, b), np.maximum(a, b), near)],
                                          ["node", "a", "b", "near"])

    for batch in batches:
        if not batch.num_rows:
            continue
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        node = batch.column(0).to_numpy()
        cut = int(np.searchsorted(node, node[-1]))
        rest = batch.slice(cut)
        if cut:
            yield links(batch.slice(0, cut))
    if rest is not None:
        yield links(rest)


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [100 * (both := len(np.intersect1d(x, y, assume_unique=True))) >= percent * (len(x) + len(y) - both)
                for x, y in zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3)), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Documents whose doc_id is in ``wanted``, and a few others.

    Ids are marked in a bitmap of fixed size, which every task gets, so that
    texts that nobody asks for don't travel.
    """
    def slot(table: DataFrame) -> DataFrame:
        at = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(FILTER_SLOTS))
        return table.withColumns({"_part": F.floor(at / FILTER_BITS), "_bit": at % FILTER_BITS})

    marks = slot(wanted).groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (slot(docs).join(F.broadcast(marks), "_part").filter(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1)
            .select("doc_id", "text"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Two documents are linked when their sets share at least ``percent`` per
    cent of their union. ``component_id`` is the smallest doc_id reachable over
    links, and ``kept`` marks the document that has it. Null, empty and blank
    texts have an empty set and are linked with nothing. Rows with the same
    doc_id are versions of one document: a link of one is a link of all. A row
    without doc_id is kept and has no component. Other columns are not read.
    """
    space = Workspace(docs.sparkSession, "near-duplicates")
    trees = trees_for(recall, percent)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = space.write(docs.mapInArrow(
        lambda batches: _sketch(batches, trees * DEPTH),
        "doc_id long, n_shingles long, set_key long, tokens array<int>, bits binary"), "sketches")
    rows = sketches.filter("n_shingles > 0 and doc_id is not null")
    classes = space.write(
        rows.groupBy("set_key").agg(F.min(F.struct("doc_id", "n_shingles", "tokens", "bits")).alias("first"))
        .select("set_key", "first.*"), "classes")
    nodes, large = _branches(classes, trees, space, percent)

    def compared(members: DataFrame) -> DataFrame:
        return (members.repartition("node").sortWithinPartitions("node")
                .mapInArrow(lambda batches: _compare(batches, percent), "node long, a long, b long, near double"))

    members = _dealt(nodes, large, F.col("doc_id") == F.col("pivot")).select("node", "doc_id", "n_shingles", "bits")
    likely = space.write(compared(members), "likely")
    texts = space.write(_texts_of(docs, likely.select(F.explode(F.array("a", "b")).alias("doc_id"))), "texts")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
        second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
        return space.write(pairs.select("a", "b").distinct().join(first, "a").join(second, "b")
                           .select("a", "b", "text_a", "text_b")
                           .mapInArrow(lambda batches: _confirm(batches, percent), "a long, b long"), name)

    def apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
        """Pairs whose documents are not connected yet."""
        for c in ("a", "b"):
            group = groups.select(F.col("a").alias(c), F.col("b").alias(f"group_{c}"))
            pairs = pairs.join(group, c, "left").withColumn(f"group_{c}", F.coalesce(f"group_{c}", c))
        return pairs.filter("group_a <> group_b")

    # every document's most likely link first: most others then lie within a group
    ends = likely.select("a", "b", "near", F.explode(F.array("a", "b")).alias("doc_id"))
    best = ends.groupBy("doc_id").agg(F.max(F.struct("near", -F.col("a"), -F.col("b"))).alias("x"))
    links = confirmed(best.select((-F.col("x.col2")).alias("a"), (-F.col("x.col3")).alias("b")), "links-best")
    groups = components(links, space, "groups-best")
    open_ = space.write(apart(likely, groups), "open")
    failing = not open_.isEmpty()
    if failing:
        links = confirmed(open_, "links-open")
        if not links.isEmpty():
            groups = components(links.union(groups), space, "groups-open")
    if failing or large is not None:
        again = apart(likely, groups).select("node")
        if large is not None:
            # documents in different blocks have not been compared yet, whether or not a link failed
            again = again.union(large.select("node"))
        group = groups.select(F.col("a").alias("doc_id"), F.col("b").alias("group"))
        members = (nodes.join(again.distinct(), "node", "left_semi").join(group, "doc_id", "left")
                   .withColumn("group", F.coalesce("group", "doc_id")))
        if large is not None:
            pivots = groups.select(F.col("a").alias("pivot"), F.col("b").alias("pivot_group"))
            # a document outside the pivot's group may have its link in any block
            wide = large.join(pivots, "pivot", "left").withColumn("pivot_group", F.coalesce("pivot_group", "pivot"))
            members = _dealt(members, wide, F.col("group") != F.col("pivot_group")).drop("pivot_group")
        else:
            members = members.withColumn("own", F.lit(True))
        rest = compared(members.select("node", "doc_id", "n_shingles", "bits", "group", "own")).select("a", "b").distinct()
        rest = space.write(rest.join(open_.select("a", "b").distinct(), ["a", "b"], "left_anti"), "rest")
        if not rest.isEmpty():
            missing = rest.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().join(
                texts.select("doc_id"), "doc_id", "left_anti")
            if not missing.isEmpty():
                found = _texts_of(docs, missing).join(missing, "doc_id", "left_semi")
                texts = texts.union(space.write(found, "texts-rest"))
            links = confirmed(rest, "links-rest")
            if not links.isEmpty():
                groups = components(links.union(groups), space, "groups-rest")
    space.drop("texts", "likely", "open")
    known = classes.select("set_key", F.col("doc_id").alias("a")).join(groups, "a", "left")
    known = known.select("set_key", F.coalesce("b", "a").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (found.join(known, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
