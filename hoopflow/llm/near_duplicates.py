"""Group documents that are copies or near copies of each other.

Texts are compared as sequences of words: the similarity of two texts is the
number of words they share in the same order, divided by all their words, so
that a changed word costs one word.  They must also share a part of their
five-word runs, which texts of the same common words don't.

``sketch`` finds candidates with Order MinHash: under each of ``TABLES`` hash
functions it takes the ``SAMPLES`` smallest runs of a text, labelled by
occurrence so that repetition counts, and keeps them in text order.  Texts
that agree in any table meet in a bucket, where a banded alignment verifies
them.  Within a bucket only texts that are not yet connected are compared, and
only links that connect something leave the task.

Large buckets are dealt out in blocks.  A second pass compares whatever their
texts left unconnected with the whole bucket, two blocks at a time, so that no
link is lost and no task grows with the bucket.

Texts with the same words in the same order are one text from the start.  A null text counts as empty; texts
without words are near copies of nothing.  Rows without a doc_id are left out,
and rows that repeat one count as one document with several texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import checkpointed
from .components import connected_components
from .text import Block, Spans, map_texts, mix, read_table, repeated, run_hashes, windows

RUN_WORDS = 5
SIMILARITY = 0.8
#: Least share of five-word runs; one changed word breaks five of them.
RUN_SHARE = 0.25
#: Texts that share 80% of their runs meet in some table with a chance of 0.9999, those in which
#: one word in 20 was changed with one of 0.98.
TABLES, SAMPLES = 14, 3
#: Texts in a block.  One task compares those of one block, or of two.
BLOCK_TEXTS = 400


def word_runs(block: Block, words: Spans, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's five-word runs and where each text's begin; a shorter text is one run."""
    first, runs = windows(hashes, words, RUN_WORDS)
    text = words.text_of[first]
    for size in range(1, RUN_WORDS):
        short = np.flatnonzero(words.counts == size)
        text, runs = np.r_[text, short], np.r_[runs, run_hashes(hashes, words.bounds[short], size)]
    order = np.argsort(text, kind="stable")
    text, runs = text[order], runs[order]
    return runs, np.searchsorted(text, np.arange(len(block) + 1))


def by_occurrence(runs: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that tell the first, second ... occurrence of a run in its text apart."""
    keys = runs + mix(text)
    again = np.flatnonzero(repeated(keys))
    order = again[np.argsort(keys[again], kind="stable")]
    start = np.r_[True, keys[order][1:] != keys[order][:-1]] if len(order) else np.zeros(0, bool)
    place = np.arange(len(order))
    labelled = runs.copy()
    labelled[order] += mix(place - np.maximum.accumulate(np.where(start, place, 0)))
    return labelled


def sketch(block: Block) -> np.ndarray:
    """A bucket key per text and table; texts without words get zeros."""
    words = block.words()
    runs, bounds = word_runs(block, words, block.hashes(words.starts, words.ends))
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(block)), counts)
    labelled = by_occurrence(runs, text)
    filled = np.flatnonzero(counts)
    keys = np.zeros((len(block), TABLES), np.uint64)
    most = np.uint64(2 ** 64 - 1)
    for table in range(TABLES if len(filled) else 0):
        order = mix(labelled ^ mix(np.array([table + 1]))[0])
        places = np.full((len(block), SAMPLES), len(runs))
        for k in range(SAMPLES):
            smallest = np.repeat(np.minimum.reduceat(order, bounds[filled]), counts[filled])
            at = np.flatnonzero((order == smallest) & (order != most))
            places[text[at], k] = at
            order[at] = most
        places.sort(axis=1)
        chosen = np.append(labelled, np.uint64(0))[places]
        key = np.full(len(block), table + 1, np.uint64)
        for k in range(SAMPLES):
            key = mix(key * np.uint64(31) + chosen[:, k])
        keys[filled, table] = key[filled]
    return keys


def words_in_order(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence that pairs places at most ``band`` apart.

    Bit j of ``free`` says whether place ``base + j`` of ``b`` can still lengthen it.
    """
    same = a[:min(len(a), len(b))] == b[:min(len(a), len(b))]
    head = len(same) if same.all() else int(same.argmin())
    a, b = a[head:], b[head:]
    places: dict[int, list[int]] = {}
    for j, x in enumerate(b.tolist()):
        places.setdefault(x, []).append(j)
    masks = {x: sum(1 << j for j in js) for x, js in places.items() if len(js) > 8}
    free = base = top = matched = 0
    for i, x in enumerate(a.tolist()):
        end = min(len(b), i + band + 1)
        if end > top:
            free |= ((1 << (end - top)) - 1) << (top - base)
            top = end
        drop = max(0, i - band - base)
        if drop:
            drop = min(drop, top - base)
            matched += drop - (free & ((1 << drop) - 1)).bit_count()
            free >>= drop
            base += drop
        if x in masks:
            hits = (masks[x] >> base) & free
        else:
            hits = sum(1 << (j - base) for j in places.get(x, ()) if base <= j < top) & free
        if hits:
            free = ((free + hits) | (free - hits)) & ((1 << (top - base)) - 1)
    return head + matched + (top - base) - free.bit_count()


def similar(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> bool:
    total = len(a) + len(b)
    shared = words_in_order(a, b, int(total * (1 - least) / (1 + least)) + 1)
    return shared >= least * (total - shared)


def link_texts(groups: list[int], texts: pa.Array) -> list[tuple[int, int]]:
    """Groups joined by similar texts: each group with the smallest one that it is joined with, itself left out."""
    block = Block(texts)
    words = block.words()
    hashes = block.hashes(words.starts, words.ends)
    runs, bounds = word_runs(block, words, hashes)
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(texts)), counts)
    labelled = by_occurrence(runs, text)
    order = np.argsort(labelled, kind="stable")
    keys, holders = labelled[order], text[order]
    low, high = np.searchsorted(keys, labelled), np.searchsorted(keys, labelled, side="right")
    names, start, group = np.unique(groups, return_index=True, return_inverse=True)
    n_words, own, word_text = words.counts, np.split(hashes, words.bounds[1:-1]), words.text_of
    labels = np.unique(by_occurrence(hashes, word_text), return_inverse=True)[1]
    mine = np.zeros(len(labels), bool)
    for i in range(1, len(texts)):
        if not (group[:i] != group[i]).any():
            continue
        # Runs shared with each earlier text, in any order.
        a, n = low[bounds[i]:bounds[i + 1]], (high - low)[bounds[i]:bounds[i + 1]]
        at = np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(holders[at], minlength=len(texts))[:i]
        likely = np.flatnonzero((shared >= RUN_SHARE * (counts[i] + counts[:i] - shared)) & (shared > 0) &
                                (np.minimum(n_words[i], n_words[:i]) >= SIMILARITY * np.maximum(n_words[i], n_words[:i])) &
                                (group[:i] != group[i]))
        if not len(likely):
            continue
        # Words shared in any order are at least those shared in the same order, and far cheaper to count.
        before, after = words.bounds[i], words.bounds[i + 1]
        mine[labels[before:after]] = True
        common = np.bincount(word_text[:before][mine[labels[:before]]], minlength=i)[likely]
        mine[labels[before:after]] = False
        near = common >= SIMILARITY * (n_words[i] + n_words[likely] - common)
        likely, common = likely[near], common[near]
        for j in likely[np.argsort(-common, kind="stable")].tolist():
            if group[i] != group[j] and similar(own[i], own[j]):
                group[group == group[i]] = group[j]
    joined = group[start]
    least = np.full(len(names), len(names))
    np.minimum.at(least, joined, np.arange(len(names)))
    return [(a, b) for a, b in zip(names.tolist(), names[least[joined]].tolist()) if a != b]


def _compare(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between the parts whose texts meet in a (bucket, block) of ``members`` (bucket, block, id, part_of)."""
    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        strings = table["text"].cast(pa.large_string()).combine_chunks()
        found = link_texts(table["part_of"].to_pylist(), strings)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return members.join(texts, "id").groupBy("bucket", "block").applyInArrow(link, "a long, b long")


def _single_spaced(text: Column) -> Column:
    """Words joined by single spaces; a text without words stays as it is."""
    words = F.trim(F.regexp_replace(text, "[\\t-\\r ]{2,}|[\\t-\\r]", " "))
    return F.when(words != "", words).otherwise(text)


def _pairs_of_blocks(split: DataFrame) -> DataFrame:
    """Deal out buckets (bucket, id, part_of) so that texts of different parts meet in some pair of blocks.

    Texts of a bucket's largest part need not meet each other.  Their blocks come
    last, and each pair holds at least one block of other texts.
    """
    parts = split.groupBy("bucket", "part_of").count()
    sizes = parts.groupBy("bucket").agg(F.max_by("part_of", F.struct("count", "part_of")).alias("largest"),
                                        F.max("count").alias("inside"), F.sum("count").alias("n")).where("n > inside")
    sizes = sizes.select("bucket", "largest", F.ceil((F.col("n") - F.col("inside")) / BLOCK_TEXTS).alias("others"),
                         F.ceil(F.col("inside") / BLOCK_TEXTS).alias("insiders"))
    within, total = F.col("part_of") == F.col("largest"), F.col("others") + F.col("insiders")
    place = F.xxhash64("id", "bucket")
    own = F.when(within, F.col("others") + F.pmod(place, F.col("insiders"))).otherwise(F.pmod(place, F.col("others")))
    dealt = split.join(sizes, "bucket").select("bucket", "id", "part_of", own.alias("own"), total.alias("total"),
                                               F.when(within, F.col("others")).otherwise(total).alias("partners"))
    partners = F.filter(F.sequence(F.lit(0).cast("long"), F.col("partners") - 1), lambda k: k != F.col("own"))
    pair = F.transform(partners, lambda k: F.least(k, "own") * F.col("total") + F.greatest(k, "own"))
    return dealt.select("bucket", F.explode(pair).alias("block"), "id", "part_of")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """For each distinct doc_id: ``class_id``, the smallest doc_id among its copies and near copies."""
    keys = ", ".join(f"k{t} long" for t in range(TABLES))
    docs = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), _single_spaced(F.coalesce("text", F.lit(""))).alias("text"))
    digests = docs.withColumn("digest", F.unhex(F.md5("text")))
    sketches = map_texts(digests, ["doc_id", "digest"],
                         lambda block: {f"k{t}": c.view(np.int64) for t, c in enumerate(np.ascontiguousarray(sketch(block).T))}, keys)
    sketches = checkpointed(sketches.select("doc_id", "digest", F.array(*[f"k{t}" for t in range(TABLES)]).alias("keys")))
    distinct = sketches.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys"))
    distinct = checkpointed(distinct)

    entries = distinct.select("id", F.explode("keys").alias("bucket")).where("bucket != 0")
    # Buckets of several tables often hold the same texts; one of them is enough.
    buckets = (entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("who"))
                      .where("n > 1").groupBy("n", "who").agg(F.min("bucket").alias("bucket"))
                      .select("bucket", F.ceil(F.col("n") / BLOCK_TEXTS).alias("blocks")))
    members = checkpointed(entries.join(buckets, "bucket").distinct())
    texts = docs.withColumnRenamed("doc_id", "id").join(members.select("id").distinct(), "id", "left_semi")
    texts = checkpointed(texts.join(distinct.select("id", "digest"), "id").where(F.unhex(F.md5("text")) == F.col("digest"))
                              .select("id", "text").distinct())
    block = F.pmod(F.xxhash64("id", "bucket"), F.col("blocks"))
    links = checkpointed(_compare(members.select("bucket", block.alias("block"), "id", F.col("id").alias("part_of")), texts))

    # Texts that share a doc_id belong together as well.
    classes = sketches.join(distinct.select("digest", "id"), "digest").select("doc_id", "id")
    links = links.union(classes.where("doc_id != id").join(distinct.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"))
    found = connected_components(links)
    classes = classes.join(found, "id", "left").select("doc_id", F.coalesce("component", "id").alias("part_of"))

    split = members.where("blocks > 1")
    if not split.isEmpty():
        split = split.join(found, "id", "left").withColumn("part_of", F.coalesce("component", "id")).drop("component")
        joined = connected_components(_compare(_pairs_of_blocks(split), texts)).withColumnRenamed("id", "part_of")
        classes = classes.join(joined, "part_of", "left").select("doc_id", F.coalesce("component", "part_of").alias("part_of"))
    return classes.groupBy("doc_id").agg(F.min("part_of").alias("class_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of every document, and whether it is the one that stays."""
    classes = near_duplicate_classes(read_table(spark, folder, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))
