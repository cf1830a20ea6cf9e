"""Mine collocations: phrases that occur far more often than their parts would by chance.

Every word opens a window of up to ``MOST_WORDS`` words of its piece of text,
with shorter windows padded by nulls.  Only these longest windows are counted;
a ROLLUP over their columns then adds up each shorter phrase from the windows
that begin with it, so no phrase length needs a pass of its own.

Most windows hold some phrase that is too rare to matter, and a phrase is never
more frequent than its parts.  A first pass therefore counts all phrases in a
table of fixed size, by hash.  Where a phrase's cell stays below the least
count, the phrase is too rare and windows end before it.  Phrases that share a
cell can only make windows longer, so the counts of frequent phrases are exact.

Texts are lower-cased in A-Z.  A null text counts as empty and a null language
as ``und``; repeated rows count as often as they stand there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.ranking import top_k_per_group
from ..session import checkpointed
from .text import Block, Spans, blocks, bounded_batches, byte_set, mix, read_table

MOST_WORDS = 5
LEAST_COUNT = 100
#: A phrase goes when a longer one around it is at least this percentage as frequent.
COVERED_PERCENT = 100
TOP = 2000
UNKNOWN = "und"

#: Cells that count the phrases of one length, and how many travel as one value.
CELLS = 1 << 24
SLICE = 1 << 16
#: Phrases gathered before they are added to the cells.
PENDING = 1 << 22
#: Distinct windows that a task holds before it sends them.
WAITING = 1 << 20

#: Bytes that end a piece of text, and the bytes of words.
_MARKS = np.isin(np.arange(256), list(b".,;:!?\x0A\x0B\x0C\x0D"))
_WORDS = ~(_MARKS | byte_set((0x20, 0x20), (0x09, 0x09)))
_BASE = np.uint64(0x9E3779B97F4A7C15)
COLUMNS = [f"w{k}" for k in range(1, MOST_WORDS + 1)]


def phrase_hashes(block: Block, langs: list[str]) -> tuple[Spans, list[np.ndarray]]:
    """The words of lower-cased texts, and for each length up to ``MOST_WORDS`` the hash of the phrase that begins
    at each word; it is 0 where the piece ends sooner."""
    words = block.lower().words(_WORDS)
    piece = np.cumsum(_MARKS[block.data])[words.starts]
    hashes = block.hashes(words.starts, words.ends)
    seeds = np.array([zlib.crc32(lang.encode()) for lang in langs], np.uint64)
    total = seeds[words.text_of]
    found = []
    for k in range(MOST_WORDS):
        inside = np.zeros(len(piece), bool)
        inside[:len(piece) - k] = piece[k:] == piece[:len(piece) - k]
        total = (total + np.r_[hashes[k:], np.zeros(min(k, len(hashes)), np.uint64)]) * _BASE
        found.append(np.where(inside, mix(total) | np.uint64(1), np.uint64(0)))
    return words, found


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - CELLS.bit_length())).astype(np.uint32)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[Block, list[str]]]:
    for a, b, block in blocks(batch.column(1)):
        yield block, batch.column(0).slice(a, b - a).to_pylist()


def frequent_cells(docs: DataFrame, least_count: int = LEAST_COUNT) -> np.ndarray:
    """One bit for each cell of each phrase length: whether its phrases occur ``least_count`` times together.

    Tasks count up to ``full`` only, which is enough to tell.  What they send is compressed, and of a size
    that neither the words nor the number of documents raise.
    """
    full = min(least_count, 255)

    def add(table: np.ndarray, more: np.ndarray | int, at: slice | np.ndarray) -> None:
        table[at] = np.minimum(table[at] + np.minimum(more, full).astype(np.uint16), full)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((MOST_WORDS, CELLS), np.uint8)
        pending: list[list[np.ndarray]] = []

        def settle() -> None:
            for k, cells in enumerate(zip(*pending)):
                at, n = np.unique(np.concatenate(cells), return_counts=True)
                add(table[k], n, at)
            pending.clear()

        waiting = 0
        for batch in batches:
            for block, langs in _texts(batch):
                found = [_cells(h[h != 0]) for h in phrase_hashes(block, langs)[1]]
                pending.append(found)
                waiting += len(found[0])
                if waiting >= PENDING:
                    settle()
                    waiting = 0
        settle()
        packer = zstandard.ZstdCompressor(level=1)
        for number, part in enumerate(table.reshape(-1, SLICE)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([packer.compress(part.tobytes())])],
                                                 names=["slice", "cells"])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for number, packed in zip(*(column.to_pylist() for column in batch.columns)):
                total = totals.setdefault(number, np.zeros(SLICE, np.uint8))
                add(total, np.frombuffer(unpacker.decompress(packed), np.uint8), slice(None))
        for number, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([np.packbits(total >= full).tobytes()])],
                                             names=["slice", "cells"])

    counted = docs.mapInArrow(count, "slice int, cells binary").repartition("slice")
    frequent = np.zeros((MOST_WORDS * CELLS // SLICE, SLICE // 8), np.uint8)
    for row in counted.mapInArrow(combine, "slice int, cells binary").collect():
        frequent[row["slice"]] = np.frombuffer(row["cells"], np.uint8)
    return frequent.reshape(MOST_WORDS, -1)


def window_lengths(found: list[np.ndarray], frequent: np.ndarray) -> np.ndarray:
    """Words in the longest window from each word all of whose phrases may be frequent."""
    lengths = np.zeros(len(found[0]), np.int64)
    alive = np.ones(len(lengths) + 1, bool)
    for k, hashes in enumerate(found):
        cells = _cells(hashes)
        held = (frequent[k][cells >> np.uint32(3)] >> (np.uint32(7) - (cells & np.uint32(7))).astype(np.uint8)) & np.uint8(1)
        # A phrase is no more frequent than what is left of it without its first or its last word.
        alive[:-1] &= (hashes != 0) & held.astype(bool) & ((k == 0) | alive[1:])
        alive[-1] = False
        lengths += alive[:-1]
    return lengths


def _windows(block: Block, langs: list[str], frequent: np.ndarray) -> tuple[np.ndarray, pa.RecordBatch]:
    """The distinct windows of a block (lang, w1 ... w5, n), and a hash of each."""
    words, found = phrase_hashes(block, langs)
    lengths, text_of = window_lengths(found, frequent), words.text_of
    number = {lang: i for i, lang in enumerate(dict.fromkeys(langs))}
    lang = np.array([number[x] for x in langs], np.int64)[text_of]
    # Hashes of phrases are odd, those of windows without words even.
    empty = np.array([2 * zlib.crc32(x.encode()) for x in number], np.uint64)[lang]
    keys, first, n = np.unique(np.choose(lengths, [empty, *found]), return_index=True, return_counts=True)
    offsets = np.r_[0, np.cumsum(words.ends - words.starts)]
    strings = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                    [None, pa.py_buffer(offsets), pa.py_buffer(block.data[_WORDS[block.data]])])
    columns = [strings.take(pa.array(np.minimum(first + k, len(offsets) - 2), mask=lengths[first] <= k)).cast(pa.string())
               for k in range(MOST_WORDS)]
    names = pa.array(list(number), pa.string()).take(pa.array(lang[first]))
    return keys, pa.RecordBatch.from_arrays([names, *columns, pa.array(n)], names=["lang", *COLUMNS, "n"])


def _merged(parts: list[tuple[np.ndarray, pa.RecordBatch]]) -> tuple[np.ndarray, pa.RecordBatch]:
    """Windows of several blocks, each once with the sum of its numbers."""
    rows = pa.concat_batches([rows for _, rows in parts])
    keys, first, place = np.unique(np.concatenate([keys for keys, _ in parts]), return_index=True, return_inverse=True)
    n = np.zeros(len(keys), np.int64)
    np.add.at(n, place, rows.column("n").to_numpy())
    merged = rows.take(pa.array(first))
    return keys, merged.set_column(len(COLUMNS) + 1, "n", pa.array(n))


def count_windows(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(lang, w1 ... w5, n): the longest windows with their number in a task's texts; shorter ones end in nulls.

    A task adds up its blocks and sends what it has when it holds ``WAITING`` distinct windows.
    """
    cells = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [], 0
        for batch in batches:
            for block, langs in _texts(batch):
                parts.append(_windows(block, langs, cells.value))
                waiting += len(parts[-1][0])
                if waiting >= 2 * WAITING:
                    parts = [_merged(parts)]
                    waiting = len(parts[0][0])
                    if waiting >= WAITING:
                        yield parts[0][1]
                        parts, waiting = [], 0
        if parts:
            yield _merged(parts)[1]

    return docs.mapInArrow(count, f"lang string, {', '.join(f'{c} string' for c in COLUMNS)}, n long")


def phrase_counts(docs: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """(lang, words, f): every phrase of up to ``MOST_WORDS`` words that occurs ``least_count`` times in its language.

    Each language also has one row without words, whose ``f`` is the number of all its words.
    """
    docs = bounded_batches(docs).select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), "text")
    windows = count_windows(docs, frequent_cells(docs, least_count))
    longest = windows.groupBy("lang", *COLUMNS).agg(F.sum("n").alias("n"))
    sums = longest.rollup("lang", *COLUMNS).agg(F.sum("n").alias("f"), F.grouping_id().alias("dropped"))
    size = MOST_WORDS - F.bit_count("dropped")
    words = F.filter(F.array(*COLUMNS), lambda w: w.isNotNull())
    sums = sums.select("lang", words.alias("words"), "f", size.alias("size"))
    # Where a window is shorter than the prefix, the prefix ends in padding and is no phrase of its own.
    return sums.where((F.col("size") >= 0) & (F.size("words") == F.col("size")) & ((F.col("size") == 0) | (F.col("f") >= least_count))
                      ).select("lang", "words", "f")


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase that occurs ``a`` times is cut where its parts, with ``l`` and ``r``
    occurrences among the language's ``n`` words, explain it best:
    ``score`` is the least floor(1000 * a * n / (l * r)), of equal ones that of the first cut.
    """
    counts = checkpointed(phrase_counts(docs, least_count))
    totals = counts.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    phrases = counts.where(F.size("words") > 0).select("lang", F.array_join("words", " ").alias("phrase"), "words", F.col("f").alias("a"))

    longer = phrases.where(F.size("words") > 2)
    inner = F.explode(F.array(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1)))
    # Between a phrase and any longer one around it stands one with a single word more, at least as frequent as the longer.
    around = (longer.select("lang", inner.alias("words"), "a").groupBy("lang", F.array_join("words", " ").alias("phrase"))
                    .agg(F.max("a").alias("around")))
    candidates = (phrases.where(F.size("words") > 1).join(around, ["lang", "phrase"], "left")
                         .where(F.coalesce(100 * F.col("around") < covered_percent * F.col("a"), F.lit(True))))

    cut = candidates.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
                     F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"))
    cut = cut.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
    cut = cut.join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"]).join(totals, "lang")
    score = F.expr("CAST(1000 AS DECIMAL(38, 0)) * a * n div (CAST(l AS DECIMAL(38, 0)) * r)")
    best = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = best.select("lang", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score"))
    ranked = top_k_per_group(scored, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of every language over all documents."""
    return collocations(read_table(spark, folder, "documents"))
