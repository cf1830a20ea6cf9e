"""Mix sources to target weights by taking each document zero or more whole times.

``source_targets`` shares the corpus's words among the sources by weight; no
source gives more than ``MAX_REPEATS`` times its words.  A document then counts
target / size times.  The whole part of that number is taken as it is, and the
fractions of a source's documents are settled by pivotal rounding: two
documents trade words, up or down at random with no change on average, until
one of them is taken or dropped.  The other goes on to the next pair.

Documents trade in blocks of about ``BLOCK`` and the one left from each block
goes up to a block of blocks, so a source of any size forms a tree of small
tasks.  The last document of a source is rounded to the nearest whole, which
leaves the source within half that document of its target.  All of it is Spark
expressions, and random numbers come from hashes of ids, so reruns agree.

A null text has no words and is never taken.  A null source is a source of its
own, in last place.  Repeated rows count as separate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..operators.ranking import consecutive_number
from ..session import checkpointed
from ..sources.storage import matching_keys
from .text import read_table

#: Weights of the sources in the order of their names, over and over.
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
#: Documents that trade in one block.
BLOCK = 64

_ITEM = "struct<doc_id:{id},turn:bigint,size:bigint,source_size:bigint,target:double,whole:bigint,part:double>"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Each source's words (``source_size``), documents and ``target`` words.

    Sources above their limit stop there and the others share the rest by
    weight, until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    sources = consecutive_number(sources, [], [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("seq") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = checkpointed(sources.select("source", "source_size", "documents", weight.alias("weight"),
                                          (F.col("source_size") * F.lit(max_repeats)).alias("limit")))
    # Words per unit of weight; it only rises, as sources reach their limits.
    level = 0.0
    while True:
        full = F.col("limit") <= F.col("weight") * F.lit(level)
        total, taken, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("limit")).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        risen = (total - taken) / open_weight if open_weight else level
        if risen <= level:
            break
        level = risen
    return sources.select("source", "source_size", "documents",
                          F.least("limit", F.col("weight") * F.lit(level)).alias("target"))


def _chance(a: Column, b: Column, seed: int) -> Column:
    """A number from 0 to 1 that depends on two documents and the seed only."""
    return F.pmod(F.xxhash64(a["doc_id"], a["turn"], b["doc_id"], b["turn"], F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _trade(state: Column, item: Column, seed: int, item_type: str) -> Column:
    """Let the undecided document trade with the next; keep the one that stays undecided."""
    last = state["last"]
    a, b = last["part"], item["part"]
    wa, wb = last["size"].cast("double"), item["size"].cast("double")
    up = F.least(wa * (1 - a), wb * b)      # words that can move from item to last
    down = F.least(wb * (1 - b), wa * a)    # and from last to item
    rises = _chance(last, item, seed) * (up + down) < down

    def settled(part: Column) -> Column:
        return (part == 0) | (part == 1)

    # Whichever bound a trade reaches is set exactly, so the sums cannot drift past it.
    a_next = F.when(rises, F.when(wa * (1 - a) <= wb * b, 1.0).otherwise(F.least(F.lit(1.0), a + up / wa))) \
        .otherwise(F.when(wa * a <= wb * (1 - b), 0.0).otherwise(F.greatest(F.lit(0.0), a - down / wa)))
    b_next = F.when(rises, F.when(wb * b <= wa * (1 - a), 0.0).otherwise(F.greatest(F.lit(0.0), b - up / wb))) \
        .otherwise(F.when(wb * (1 - b) <= wa * a, 1.0).otherwise(F.least(F.lit(1.0), b + down / wb)))
    idle = settled(a) | settled(b)
    a_next, b_next = F.when(idle, a).otherwise(a_next), F.when(idle, b).otherwise(b_next)
    first, second = last.withField("part", a_next), item.withField("part", b_next)
    done = F.when(settled(a_next), first).otherwise(second)
    left = F.when(settled(a_next), second).otherwise(first)
    return F.struct(F.concat(state["done"], F.array(done)).cast(f"array<{item_type}>").alias("done"),
                    left.cast(item_type).alias("last"))


def _with_turns(sizes: DataFrame) -> DataFrame:
    """Number the rows of ids that would fill a block alone, so that they spread over many; all others get 0.

    Rows that share id, source and size are alike, so it doesn't matter which of them gets which number.
    """
    key = ["source", "doc_id"]
    crowded = checkpointed(sizes.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK))
    if crowded.isEmpty():
        return sizes.withColumn("turn", F.lit(0).cast("long"))
    many = matching_keys(sizes, crowded, key, "left_semi").withColumn("_tie", F.monotonically_increasing_id())
    many = consecutive_number(many, key, [F.col("size"), F.col("_tie")], "turn").drop("_tie")
    return matching_keys(sizes, crowded, key, "left_anti").withColumn("turn", F.lit(0).cast("long")).unionByName(many)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS,
                seed: int = 0) -> DataFrame:
    """For each row of ``docs`` (doc_id, source, text): doc_id, size, source_size, target and ``copies``."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = checkpointed(docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")))
    sources = source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    blocks = F.ceil(F.col("documents") / BLOCK)
    item_type = _ITEM.format(id=sizes.schema["doc_id"].dataType.simpleString())
    item = F.struct("doc_id", "turn", "size", "source_size", "target", F.floor(rate).cast("long").alias("whole"),
                    F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0).alias("part")).cast(item_type)
    level = (_with_turns(sizes).join(sources, F.col("source").eqNullSafe(F.col("of")))
                  .select("source", F.pmod(F.xxhash64("doc_id", "turn", F.lit(seed)), blocks).alias("block"), item.alias("item")))
    most = sources.agg(F.max("documents")).first()[0] or 0
    n_blocks, settled = -(-most // BLOCK), []
    while True:
        items = level.groupBy("source", "block").agg(F.sort_array(F.collect_list("item")).alias("items"))
        start = F.struct(F.array().cast(f"array<{item_type}>").alias("done"), F.get("items", F.lit(0)).alias("last"))
        folded = F.aggregate(F.filter("items", lambda _, i: i > 0), start, lambda s, x: _trade(s, x, seed, item_type))
        folded = checkpointed(items.select("source", "block", folded.alias("state")))
        settled.append(folded.select(F.explode("state.done").alias("item")))
        if n_blocks <= 1:
            settled.append(folded.select(F.col("state.last").alias("item")))
            break
        level = folded.select("source", F.floor(F.col("block") / BLOCK).alias("block"), F.col("state.last").alias("item"))
        n_blocks = -(-n_blocks // BLOCK)
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    copies = F.col("item.whole") + F.round("item.part").cast("long")
    return result.select("item.doc_id", "item.size", "item.source_size", "item.target",
                         F.when(F.col("item.size") > 0, copies).otherwise(F.lit(0)).cast("long").alias("copies"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
