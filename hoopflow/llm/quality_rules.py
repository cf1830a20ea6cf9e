"""Rule-based quality filter: counts, and divergence from how a language usually looks.

``text_counts`` measures each whole text.  ``language_references`` adds up, over
every document, how each language spends its characters on classes (lower case,
digits, symbols ...) and its words on the most common ones.  ``judge`` compares
each document's two histograms with those of its language by Jensen-Shannon
distance and rejects documents that lie too far away.

A document without text counts as empty and is rejected for being too short.
Documents without a language, or in one with too little text to tell how it
looks, are compared with every language and with the whole corpus, and the
nearest counts.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import checkpointed
from .text import Block, Spans, blocks, bounded_batches, byte_set, map_texts, mix, read_table, repeated, windows

#: Fewer words than this fail the filter.
MIN_WORDS = 50
#: Percentage of words in repeated three-word runs above which a text fails.
MAX_REPEATED_PERCENT = 50
#: Largest accepted distance (0 to 1) of a long document's character classes from its language's.
MAX_CLASS_DISTANCE = 0.16
#: The same for common words, which are compared only from ``MIN_WORDS_FOR_COMMON`` words on.
MAX_COMMON_DISTANCE = 0.22
MIN_WORDS_FOR_COMMON = 100
#: Chance moves short texts: both limits rise by these amounts over the root of the number of words.
CLASS_NOISE, COMMON_NOISE = 0.5, 1.7

#: Share of a language's words that makes a word common: at most 1 / share words qualify.
COMMON_SHARE = 0.002
#: So many words show how a language looks, however small its share of the corpus.
LANGUAGE_WORDS = 10_000

#: A document's share of a class is counted in steps of its square root, finer for rare classes.
SHARE_STEPS = 400
#: Words are counted in this many hash buckets; a common word outweighs the rare ones beside it.
BUCKETS = 1 << 16
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CONTINUES = byte_set((0x80, 0xBF))
#: Class of each byte: 0 other symbols, 1 a-z, 2 A-Z, 3 digits, 4 spaces, 5 line breaks,
#: 6 sentence marks, 7 first byte of a non-ASCII character, 8 its later bytes (not counted).
CLASSES = 8
_CLASS_OF = np.zeros(256, np.uint8)
for _number, _bytes in enumerate([byte_set((97, 122)), byte_set((65, 90)), byte_set((48, 57)), byte_set((32, 32), (9, 9)),
                                  byte_set((10, 10), (13, 13)), np.isin(np.arange(256), list(b".,;:'\"?-")),
                                  byte_set((0xC0, 0xFF)), _CONTINUES], start=1):
    _CLASS_OF[_bytes] = _number

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(block: Block) -> dict[str, np.ndarray]:
    """Count, in each text: words; code points in words; symbols; lines with a
    word that repeat an earlier line; and words in repeated three-word runs."""
    words = block.words()
    inside = np.zeros(len(block.data) + 1, np.int8)
    inside[words.starts], inside[words.ends] = 1, -1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    return {"n_words": words.counts,
            "word_chars": block.sums(inside & ~_CONTINUES[block.data]),
            "n_symbols": block.sums(_SYMBOLS[block.data]),
            "n_dup_lines": _duplicate_lines(block, words),
            "n_repeat_words": _repeated_words(block, words)}


def _duplicate_lines(block: Block, words: Spans) -> np.ndarray:
    lines = block.lines()
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    text = lines.text_of[filled]
    keys = block.hashes(lines.starts[filled], lines.ends[filled]) + mix(text)
    _, first = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=len(block)) - np.bincount(text[first], minlength=len(block))


def _repeated_words(block: Block, words: Spans) -> np.ndarray:
    text = words.text_of
    first, runs = windows(block.hashes(words.starts, words.ends), words, 3)
    first = first[repeated(runs + mix(text[first]))]
    covered = np.zeros(len(text), bool)
    for k in range(3):
        covered[first + k] = True
    return np.bincount(text[covered], minlength=len(block))


def class_histogram(block: Block) -> np.ndarray:
    """Characters of each class in each text, one row per text."""
    classes = _CLASS_OF[block.data]
    table = np.stack([block.sums(classes == k) for k in range(CLASSES)], axis=1)
    table[:, 5] -= 1  # the line break that closes each text in a block
    return table


def word_buckets(block: Block, words: Spans) -> np.ndarray:
    return (block.hashes(words.starts, words.ends) % np.uint64(BUCKETS)).astype(np.int64)


def language_references(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per language ('' for the whole corpus): class shares, common buckets and their shares.

    A class's share is the median over documents, which junk does not move.
    Each task adds up its own documents before the shuffle.  At most 500 common
    words of each language reach the driver.
    """
    shares = CLASSES * (SHARE_STEPS + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, total in totals.items():
                at = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(total[at])],
                    names=["lang", "cell", "n"])
            totals.clear()

        for batch in batches:
            for a, b, block in blocks(batch.column(1)):
                words = block.words()
                buckets, text = word_buckets(block, words), words.text_of
                classes = class_histogram(block)
                steps = np.sqrt(classes / np.maximum(classes.sum(axis=1, keepdims=True), 1)) * SHARE_STEPS
                steps = np.rint(steps).astype(int) + np.arange(CLASSES) * (SHARE_STEPS + 1)
                filled = words.counts > 0
                langs = np.array([x or "" for x in batch.column(0).slice(a, b - a).to_pylist()], object)
                for lang in set(langs):
                    if lang not in totals and len(totals) >= 64:
                        yield from flush()
                    total = totals.setdefault(lang, np.zeros(shares + BUCKETS, np.int64))
                    own = langs == lang
                    total[:shares] += np.bincount(steps[own & filled].ravel(), minlength=shares)
                    total[shares:] += np.bincount(buckets[own[text]], minlength=BUCKETS)
        yield from flush()

    by_lang = (bounded_batches(docs).select(F.col("lang").cast("string"), "text")
                   .mapInArrow(count, "lang string, cell long, n long")
                   .groupBy("lang", "cell").agg(F.sum("n").alias("n")))
    by_lang = checkpointed(by_lang)
    corpus = by_lang.groupBy("cell").agg(F.sum("n").alias("n")).withColumn("lang", F.lit(""))
    cells = by_lang.where("lang != ''").unionByName(corpus)
    is_word = F.col("cell") >= shares
    sizes = cells.where(is_word).groupBy("lang").agg(F.sum("n").alias("words"))
    large = sizes.where((F.col("lang") == "") | (F.col("words") >= LANGUAGE_WORDS))
    top = (cells.join(F.broadcast(large), "lang")
                .where(~is_word | (F.col("n") >= COMMON_SHARE * F.col("words")))
                .select("lang", "cell", "n", "words"))
    references = {}
    for lang, rows in top.toPandas().sort_values("cell").groupby("lang"):
        cell, n = rows["cell"].to_numpy(), rows["n"].to_numpy(float)
        documents = np.bincount(cell[cell < shares], n[cell < shares], shares).reshape(CLASSES, -1)
        middle = (documents.cumsum(axis=1) >= documents.sum(axis=1, keepdims=True) / 2).argmax(axis=1)
        classes = (middle / SHARE_STEPS) ** 2
        common = n[cell >= shares] / rows["words"].iloc[0]
        references[lang] = (classes / max(classes.sum(), 1e-9), cell[cell >= shares] - shares,
                            np.append(common, max(0.0, 1 - common.sum())))
    return references


def shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of counts from one distribution; empty rows get 0."""
    total = counts.sum(axis=1, keepdims=True)
    p = counts / np.maximum(total, 1)
    middle = (p + reference) / 2

    def divergence(q: np.ndarray) -> np.ndarray:
        return np.where(q > 0, q * np.log2(np.where(q > 0, q, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)

    distance = np.sqrt(np.clip((divergence(p) + divergence(np.broadcast_to(reference, p.shape))) / 2, 0, 1))
    return np.where(total[:, 0] > 0, distance, 0.0)


def reference_distances(reference: tuple[np.ndarray, np.ndarray, np.ndarray], own: np.ndarray, classes: np.ndarray,
                        buckets: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Distances of the texts ``own`` from one reference: a row by classes and a row by common words."""
    shares, common, word_shares = reference
    place = np.full(BUCKETS, len(common))
    place[common] = np.arange(len(common))
    mine = own[text]
    row = (np.cumsum(own) - 1)[text[mine]]
    cells = row * len(word_shares) + place[buckets[mine]]
    counts = np.bincount(cells, minlength=own.sum() * len(word_shares)).reshape(-1, len(word_shares))
    return np.stack([shannon_distance(classes[own], shares), shannon_distance(counts, word_shares)])


def judge(docs: DataFrame, keep: list[str] | None = None, max_class_distance: float = MAX_CLASS_DISTANCE,
          max_common_distance: float = MAX_COMMON_DISTANCE) -> DataFrame:
    """Columns ``keep`` (all by default) with the counts, both distances, ``base_failed`` and ``kept``."""
    references = language_references(docs)

    def score(block: Block, langs: pa.Array) -> dict[str, np.ndarray]:
        found = text_counts(block)
        n_words = found["n_words"]
        words = block.words()
        buckets, text, classes = word_buckets(block, words), words.text_of, class_histogram(block)
        names = np.array([x if x in references else "" for x in langs.to_pylist()], object)
        spread = 1 / np.sqrt(np.maximum(n_words, 1))
        limits = np.stack([max_class_distance + CLASS_NOISE * spread, max_common_distance + COMMON_NOISE * spread])
        limits[1, n_words < MIN_WORDS_FOR_COMMON] = np.inf
        distances = np.zeros((2, len(block)))
        for name in set(names):
            own = names == name
            nearest = np.full(own.sum(), np.inf)
            for reference in [references[name]] if name else references.values():
                apart = reference_distances(reference, own, classes, buckets, text)
                excess = (apart / limits[:, own]).max(axis=0)
                closer = excess < nearest
                nearest[closer] = excess[closer]
                distances[:, np.flatnonzero(own)[closer]] = apart[:, closer]
        by_class, by_word = distances
        failed = (n_words < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words)
        usual = (distances <= limits).all(axis=0)
        return found | {"class_distance": by_class, "common_distance": by_word,
                        "base_failed": failed, "kept": ~failed & usual}

    fields = ", ".join(f"{c} long" for c in COUNTS)
    return map_texts(docs, docs.columns if keep is None else keep, score,
                     f"{fields}, class_distance double, common_distance double, base_failed boolean, kept boolean",
                     also=["lang"])


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge(read_table(spark, folder, "documents"), ["doc_id"])
