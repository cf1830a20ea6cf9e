"""Connected components of links between ids, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Give each id that occurs in ``links`` (a, b) its ``component``, the smallest id it reaches.

    Every round points all larger neighbours of an id at the smallest one, then
    all smaller ones too, until each component is a star around its smallest
    id.  The number of rounds grows with the logarithm of the longest chain.
    Ids often come with several links into one component.  Before the first
    round, each keeps the one to its smallest neighbour, which takes over the others.
    """
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = stars.withColumn("low", F.min("b").over(Window.partitionBy("a")))
    stars = stars.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
    stars = checkpointed(stars.select("x.*").where("a != b").distinct())
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        stars = checkpointed(small.select("x.*").where("a != b").distinct())
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
