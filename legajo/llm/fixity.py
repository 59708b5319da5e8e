"""Fixity audit of web archives: hash trees over record offsets, compared between replicas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legajo.llm.storage import Workspace

#: bytes of an archive under a lowest node, and children of a higher node, as powers of two
RANGE_BITS = 18
FAN_BITS = 6


def response_record(url: Column, record_id: Column, body: Column) -> Column:
    """A WARC/1.1 response record as text."""
    body = F.coalesce(body, F.lit(""))
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:"), record_id.cast("string"),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def _records(replica: DataFrame) -> DataFrame:
    """One digest per archive and offset; repeated rows count, in no order."""
    digest = F.coalesce("digest", F.lit(""))
    return (replica.filter("archive is not null and offset is not null")
            .groupBy("archive", "offset")
            .agg(F.min("record_id").alias("record_id"),
                 F.concat_ws(":", F.count("*"), F.min(digest), F.max(digest), F.sum(F.crc32(digest))).alias("digest")))


def _parents(nodes: DataFrame, position: Column) -> DataFrame:
    """Hash of each range over its children in order; a range has a bounded number of them."""
    children = F.sort_array(F.collect_list(F.struct("position", "digest")))
    text = F.array_join(F.transform(children, lambda x: F.concat_ws("=", x["position"], x["digest"])), ";")
    return (nodes.select("archive", position.alias("parent"), "position", "digest")
            .groupBy("archive", "parent").agg(F.sha2(text, 256).alias("digest"))
            .withColumnRenamed("parent", "position"))


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas: archive, offset, record_id and status.

    Both tables have ``archive``, ``offset``, ``record_id`` and ``digest``, a
    hash of the record's bytes as text. ``status`` is ``changed``, ``missing``
    (only in ``primary``) or ``extra`` (only in ``replica``). Roots are compared
    first and only children of differing nodes are looked at further down.
    Rows without an archive or offset cannot be placed and are left out; a null
    digest equals only a null digest; a different number of repeated rows is a
    change. Other columns are not read.
    """
    space = Workspace(primary.sparkSession, "fixity")
    levels = []
    for name, side in (("primary", primary), ("replica", replica)):
        records = space.write(_records(side), f"{name}-records").withColumn("position", F.col("offset"))
        levels.append([records, space.write(_parents(records, F.shiftright("offset", RANGE_BITS)), f"{name}-ranges")])
    highest = max(r[1].agg(F.max("position")).first()[0] or 0 for r in levels)
    while highest:
        highest >>= FAN_BITS
        for tree in levels:
            tree.append(_parents(tree[-1], F.shiftright("position", FAN_BITS)))
    differing = None
    for height in reversed(range(len(levels[0]))):
        a, b = (tree[height] for tree in levels)
        if differing is not None:
            up = F.shiftright("position", RANGE_BITS if height == 0 else FAN_BITS)
            parents = differing.select("archive", F.col("position").alias("parent"))
            a, b = (x.withColumn("parent", up).join(parents, ["archive", "parent"], "left_semi") for x in (a, b))
        ids = ["record_id"] if height == 0 else []
        a = a.select("archive", "position", F.col("digest").alias("a"), *ids)
        b = b.select("archive", "position", F.col("digest").alias("b"), *(F.col(c).alias("other_id") for c in ids))
        differing = a.join(b, ["archive", "position"], "full").filter(~F.col("a").eqNullSafe(F.col("b")))
    status = F.when(F.col("a").isNull(), "extra").when(F.col("b").isNull(), "missing").otherwise("changed")
    return differing.select("archive", F.col("position").alias("offset"),
                            F.coalesce("record_id", "other_id").alias("record_id"), status.alias("status"))
