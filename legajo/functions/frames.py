"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pass_through(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Compute expensive columns once, behind a generator barrier.

    A filter on these columns cannot be pushed below the generator, so the
    optimizer never copies long expression chains into a pushed predicate
    (for instance below a repartition), where they would run twice. They are
    computed in a projection of their own, since a generator would repeat
    parts that several of them share.
    """
    others = [c for c in df.columns if c not in exprs]
    computed = df.select(*others, *[e.alias(f"_computed_{n}") for n, e in exprs.items()])
    packed = F.array(F.struct(*[F.col(f"_computed_{n}").alias(n) for n in exprs]))
    return computed.select(*others, F.inline(packed))


def row_hash(columns: list[str]) -> Column:
    """Hash of a whole row; hashing skips nulls, so their places are hashed too."""
    return F.xxhash64(F.array(*[F.col(c).isNull() for c in columns]), *columns)


def content_digests(rows: DataFrame, *by: str) -> DataFrame:
    """A ``digest`` of the rows of each group, or of all, whatever their order."""
    return (rows.select(*by, row_hash(rows.columns).alias("_row_hash")).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n"), F.bit_xor("_row_hash").alias("x"),
                 F.sum(F.shiftright("_row_hash", 24)).alias("s"))
            .select(*by, F.xxhash64("n", "x", "s").alias("digest")))
