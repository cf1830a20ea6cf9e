"""Group spelling variants: words one letter apart, the rare ones led to the common ones.

A corpus has too many words to compare in pairs.  Instead every word's edits
(one letter left out or replaced) are generated and looked up in Bloom filters
of the vocabulary, one for each word length.  Only edits that a filter may hold
are shuffled, to an exact join with the vocabulary that removes the filters'
errors.  A filter is one 64-bit block per few words, and each word sets four
bits of one block, so a look-up reads memory once.

Filters are broadcast and never take more than ``FILTER_BLOCKS`` blocks: the
words of a larger vocabulary are looked for in several rounds, each with the
filters of some lengths, or of a part of one length's words.

Repeated rows of a vocabulary count as one word with the sum of their numbers.
Missing words or numbers are left out.  Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ..session import checkpointed
from .text import mix

#: Shorter words have too many neighbours by chance.
LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A word is a variant of a near word that is so many times as frequent.
DOMINANCE = 10

#: Most blocks broadcast at a time (64 MB), and words for each.
FILTER_BLOCKS = 1 << 23
WORDS_PER_BLOCK = 2
#: Edits looked up at a time in one task.
EDITS_AT_A_TIME = 1 << 20

#: Letters after lower-casing A-Z.
LETTERS = "a-zÀ-ÿ"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def letter_runs(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """(doc_id, word) for every run of at least ``least_length`` Latin letters, with A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Z{LETTERS}]{{{least_length},}}"), F.lit(0))
    words = docs.select("doc_id", F.explode(runs).alias("word"))
    lower = F.translate("word", _CAPITALS, _CAPITALS.lower())
    return words.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), lower).otherwise(F.col("word")))


def count_words(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) for words of enough letters that occur often enough."""
    return (words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") >= least_count))


def _sums(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and for each place the hash of the letters before it; one word per row."""
    powers = np.full(letters.shape[1] + 1, _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    before = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
    np.cumsum(letters * powers[:-1], axis=1, out=before[:, 1:])
    return powers, before


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words of each length, and their code points with one word per row."""
    words = np.array(words.to_pylist(), object)
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        points = np.frombuffer("".join(words[own]).encode("utf-32-le"), np.uint32)
        yield own, points.reshape(len(own), length).astype(np.uint64)


def word_keys(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, which ``edit_keys`` can follow from one word to its neighbours."""
    keys = np.zeros(len(words), np.uint64)
    for own, letters in _by_length(words):
        keys[own] = mix(_sums(letters)[1][:, -1])
    return keys


def edit_keys(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For words of one length: (length of the edits, row of each edit's word, key of the edit).

    An edit leaves one letter out or replaces it by a later one of the alphabet, so
    that of two words one letter apart exactly one finds the other, and once.
    """
    powers, before = _sums(letters)
    n, length = letters.shape
    total = before[:, -1:]
    # Dividing by the base moves the letters behind a gap one place forward.
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    new = np.ones_like(letters, bool)
    new[:, 1:] = letters[:, 1:] != letters[:, :-1]
    rows, places = np.nonzero(new)
    yield length - 1, rows, mix(before[rows, places] + (total[rows, 0] - before[rows, places + 1]) * inverse)
    step = max(1, EDITS_AT_A_TIME // max(1, n * len(alphabet)))
    for start in range(0, length, step):
        part = letters[:, start:start + step, None]
        changed = total[:, :, None] + (alphabet - part) * powers[start:start + part.shape[1], None]
        rows, places, which = np.nonzero(alphabet > part)
        yield length, rows, mix(changed[rows, places, which])


def _bits(key: Column) -> Column:
    """The four bits that a key sets in its block, from the key's upper 24 bits."""
    bits = [F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {shift}) & 63 AS int))") for shift in (40, 46, 52, 58)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def may_hold(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for every key in the filter, and for few others."""
    found = blocks[keys & np.uint64(len(blocks) - 1)]
    held = np.ones(len(keys), bool)
    for shift in (40, 46, 52, 58):
        held &= (found >> ((keys >> np.uint64(shift)) & np.uint64(63)) & np.uint64(1)).astype(bool)
    return held


def _rounds(sizes: dict[int, int], most_blocks: int) -> list[list[tuple[int, int, int, int]]]:
    """Filters (length, part, parts, blocks) in rounds of at most ``most_blocks`` blocks together."""
    rounds, room = [], 0
    for length, n in sorted(sizes.items()):
        parts = ceil(n / WORDS_PER_BLOCK / most_blocks)
        blocks = 1 << min(most_blocks.bit_length() - 1, ceil(np.log2(max(1, n / parts / WORDS_PER_BLOCK))))
        for part in range(parts):
            if blocks > room:
                rounds.append([])
                room = most_blocks
            rounds[-1].append((length, part, parts, blocks))
            room -= blocks
    return rounds


def _filters(keyed: DataFrame, shards: list[tuple[int, int, int, int]]) -> dict[int, np.ndarray]:
    """The Bloom filter of each length, built where the words are; only finished blocks reach the driver."""
    spark = keyed.sparkSession
    starts = np.cumsum([0] + [shard[3] for shard in shards]).tolist()
    plan = spark.createDataFrame([(*shard, start) for shard, start in zip(shards, starts)],
                                 "length int, part int, parts int, blocks long, start long")
    own = keyed.join(F.broadcast(plan), "length").where(F.pmod(F.hash("word"), "parts") == F.col("part"))
    block = F.col("start") + F.col("key").bitwiseAND(F.col("blocks") - 1)
    blocks = own.groupBy(block.alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("bits"))

    def pack(rows: pa.Table) -> pa.Table:
        at = rows["block"].to_numpy()
        packed = np.zeros(1 << 14, np.int64)
        packed[at & (1 << 14) - 1] = rows["bits"].to_numpy()
        return pa.table({"slice": [int(at[0]) >> 14], "packed": pa.array([packed.tobytes()], pa.binary())})

    slices = blocks.groupBy(F.shiftright("block", 14)).applyInArrow(pack, "slice long, packed binary")
    table = np.zeros((starts[-1] >> 14) + 1 << 14, np.uint64)
    for row in slices.toLocalIterator():
        table[row["slice"] << 14:row["slice"] + 1 << 14] = np.frombuffer(row["packed"], np.uint64)
    return {shard[0]: table[start:start + shard[3]] for shard, start in zip(shards, starts)}


def near_words(vocabulary: DataFrame, most_blocks: int = FILTER_BLOCKS) -> DataFrame:
    """Pairs (word, n, near, near_n) of words one inserted, left out or replaced letter apart, each pair once."""
    spark = vocabulary.sparkSession

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(word_keys(batch.column(0)).view(np.int64))],
                                             names=["word", "n", "key"])

    keyed = vocabulary.select("word", "n").mapInArrow(add_keys, "word string, n long, key long")
    keyed = checkpointed(keyed.withColumn("length", F.char_length("word")))
    sizes = {r["length"]: r["count"] for r in keyed.groupBy("length").count().collect()}
    letters = keyed.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters if r["letter"]), np.uint64)

    found = None
    for shards in _rounds(sizes, most_blocks):
        filters = spark.sparkContext.broadcast(_filters(keyed, shards))

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for own, points in _by_length(batch.column(0)):
                    for length, rows, keys in edit_keys(points, alphabet):
                        if length in filters.value:
                            hit = np.flatnonzero(may_hold(filters.value[length], keys))
                            word = pa.array(own[rows[hit]])
                            yield pa.RecordBatch.from_arrays([batch.column(0).take(word), batch.column(1).take(word),
                                                              pa.array(keys[hit].view(np.int64))], names=["word", "n", "key"])

        targets = [shard[0] for shard in shards]
        near = keyed.where(F.col("length").isin(sorted({*targets, *(t + 1 for t in targets)})))
        hits = near.select("word", "n").mapInArrow(probe, "word string, n long, key long")
        shard = spark.createDataFrame([s[:3] for s in shards], "length int, part int, parts int")
        held = keyed.join(F.broadcast(shard), "length").where(F.pmod(F.hash("word"), "parts") == F.col("part"))
        pairs = hits.join(held.select("key", F.col("word").alias("near"), F.col("n").alias("near_n")), "key")
        pairs = checkpointed(pairs.where(F.levenshtein("word", "near") == 1).drop("key"))
        filters.unpersist()
        found = pairs if found is None else found.union(pairs)
    return spark.createDataFrame([], "word string, n long, near string, near_n long") if found is None else found


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following (word, form) ends.  Each round doubles how far a word has followed."""
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if moved.where("next IS NOT NULL").isEmpty():
            return roots
        roots = moved.drop("next")


def group_variants(vocabulary: DataFrame, dominance: int = DOMINANCE, most_blocks: int = FILTER_BLOCKS) -> DataFrame:
    """For each word of (word, n): its ``form``, the most frequent near word (the first in code-point order among equals)
    if that is ``dominance`` times as frequent, else null; ``root``, where following forms ends; and ``n_near``, ``form_n``."""
    vocabulary = checkpointed(vocabulary.where("word IS NOT NULL AND n IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")))
    pairs = near_words(vocabulary, most_blocks)
    both = pairs.select(F.explode(F.array(
        F.struct("word", F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")).alias("near")),
        F.struct(F.col("near").alias("word"), F.struct((-F.col("n")).alias("order"), F.col("word").alias("form")).alias("near")),
    )).alias("x")).select("x.*")
    nearest = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near"))
    words = vocabulary.join(nearest, "word", "left")
    leads = -F.col("near.order") >= dominance * F.col("n")
    words = checkpointed(words.select("word", F.when(leads, F.col("near.form")).alias("form"), "n",
                                      F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, -F.col("near.order")).alias("form_n")))
    roots = _roots(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
