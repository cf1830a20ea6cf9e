"""Top-k per group with a total order.

``row_number`` over a window partitioned by the group keys with a
``rank <= k`` filter: Spark plans a WindowGroupLimit before the shuffle, so
each task forwards at most k rows per group.  Every ordering ends with key
columns so ties never make the result arbitrary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import checkpointed


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k: ``orderBy().limit()`` (TakeOrderedAndProject) plus a rank.

    The limit keeps a bounded heap per task; only k rows reach the final
    single partition, where the rank is numbered.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))


def consecutive_number(df: DataFrame, group: list[str], order: list[Column],
                       name: str = "seq") -> DataFrame:
    """Number rows 1, 2, 3... within each group in ``order``, skew-safe.

    A plain ``row_number`` window sends each group to one task, so a group
    holding a third of all rows would be sorted by a single task.  Here the
    rows are range-partitioned on (group, order), so a hot group spans many
    partitions; each row's position inside its partition comes from
    ``monotonically_increasing_id`` (partition index in the upper bits, row
    position in the lower 33), and a small table of per-(partition, group)
    counts gives each partition's offset within the group.  The range-sorted
    rows are checkpointed once so both uses see the same partitioning.

    ``order`` must make rows unique within a group.
    """
    spark = df.sparkSession
    keys = [F.col(g) for g in group]
    tagged = (df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
                .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = checkpointed(tagged)
    pid = F.shiftright(F.col("_mid"), 33)
    stats = (tagged.groupBy(pid.alias("_pid"), *keys)
                   .agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    t = tagged.withColumn("_pid", pid).alias("t")
    s = stats.select(F.col("_pid").alias("_spid"), *[F.col(g).alias(f"_s_{g}") for g in group],
                     "_first", "_offset").alias("s")
    cond = F.col("t._pid") == F.col("s._spid")
    for g in group:
        cond = cond & F.col(f"t.{g}").eqNullSafe(F.col(f"s._s_{g}"))
    joined = t.join(s, cond, "inner")
    seq = (F.col("_mid") - F.col("_first") + F.col("_offset") + F.lit(1)).cast("long")
    return joined.select(*[F.col(f"t.{c}") for c in df.columns], seq.alias(name))
