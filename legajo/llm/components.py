"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legajo.llm.storage import Workspace


def components(links: DataFrame, space: Workspace, name: str) -> DataFrame:
    """Rows (``a``, ``b``): every linked id ``a`` with the smallest id ``b`` it can reach, itself left out.

    Each pass hangs every id's neighbours on the smallest of them. Neighbours
    are never gathered: their minimum is an aggregate that combines before the
    shuffle, and the join back to the links splits hot ids. Passes grow with
    the logarithm of the longest chain and end when only stars are left.
    """
    stars, step = links.select("a", "b").filter("a <> b"), 0
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        # larger neighbours hang on the minimum, then smaller ones and the id itself do
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        stars = space.write(small.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .union(least.select("a", F.col("m").alias("b"))).distinct(), f"{name}-{step}")
        if step:
            space.drop(f"{name}-{step - 1}")
        if _only_stars(stars):
            return stars
        step += 1


def _only_stars(links: DataFrame) -> bool:
    """True if every ``a`` has one link, to an id that has none itself."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    return ends.groupBy("id").agg(F.sum("up").alias("ups"), F.min("up").alias("low")).filter(
        "ups > 1 or (ups = 1 and low = 0)").isEmpty()
