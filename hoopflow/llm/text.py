"""Words and lines of many texts at once, as byte positions and 64-bit hashes.

Spark hands Python tasks Arrow batches of texts.  ``map_texts`` cuts such a
batch into blocks of about ``BLOCK_BYTES`` (never splitting a text) and gives
each block to a function that works on whole numpy arrays, so no Python loop
runs over words and memory stays bounded by the block and its longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 21
#: Most bytes that Spark gathers for one Arrow batch of texts.
BATCH_BYTES = 1 << 23
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers so that every output bit depends on every input bit."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry lookup that is true for bytes within the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Bytes of words that only ASCII white space separates.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of lower-cased words of letters and digits; all non-ASCII text counts as letters.
LETTERS = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

_EMPTY, _LINE_BREAK = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
_SALT = mix(np.arange(1, 257, dtype=np.uint64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, n: int) -> np.ndarray:
    """Powers 0 to n-1 of the hash base, or of its inverse, modulo 2^64."""
    table = _powers[kind]
    if len(table) < n:
        base = np.uint64(_BASE if kind == "up" else _BASE_INVERSE)
        table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= 4 * BLOCK_BYTES:
            _powers[kind] = table
    return table[:n]


class Spans:
    """Byte ranges [start, end) found in a block, in text order, and where each text's begin."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, text_bounds: np.ndarray):
        self.starts, self.ends = starts, ends
        self.bounds = np.searchsorted(starts, text_bounds)
        self.counts = np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


class Block:
    """The UTF-8 bytes of several texts, each followed by one line break.

    The closing line break keeps words of neighbouring texts apart and makes
    every text's byte range non-empty, which ``sums`` relies on.
    """

    def __init__(self, texts: pa.Array):
        self.texts = texts
        joined = pc.binary_join_element_wise(texts, _EMPTY, _LINE_BREAK)
        _, offsets, data = joined.buffers()
        self.bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
        self.data = np.frombuffer(data, np.uint8, self.bounds[-1])
        self._hashes: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.texts)

    def lower(self) -> Block:
        """Fold A-Z to a-z in place of the original bytes."""
        self.data = self.data + (byte_set((0x41, 0x5A))[self.data] * np.uint8(32))
        self._hashes = None
        return self

    def words(self, letters: np.ndarray = NOT_SPACE) -> Spans:
        """Maximal runs of bytes in ``letters``, which must exclude the line break."""
        inside = letters[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if len(inside) and inside[0]:
            edges = np.r_[0, edges]
        return Spans(edges[::2], edges[1::2], self.bounds)

    def characters(self) -> np.ndarray:
        """Where each character begins, and the end of the block."""
        return np.r_[np.flatnonzero((self.data & 0xC0) != 0x80), len(self.data)]

    def lines(self) -> Spans:
        ends = np.flatnonzero(self.data == 10)
        starts = np.r_[0, ends[:-1] + 1] if len(ends) else ends
        return Spans(starts, ends, self.bounds)

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum a per-byte value over each text."""
        if not len(self):
            return np.zeros(0, np.int64)
        return np.add.reduceat(per_byte, self.bounds[:-1], dtype=np.int64)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash byte ranges; equal strings get equal hashes wherever they stand."""
        if self._hashes is None:
            n = len(self.data)
            self._hashes = np.zeros(n + 1, np.uint64)
            np.cumsum(_SALT[self.data] * _power_table("up", n), out=self._hashes[1:])
        shift = _power_table("down", len(self.data) + 1)[starts]
        return mix((self._hashes[ends] - self._hashes[starts]) * shift)


def run_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Hash runs of ``size`` words, given each word's hash and the index of each run's first word."""
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        total = (total + hashes[first + k]) * np.uint64(_BASE)
    return mix(total)


def windows(hashes: np.ndarray, spans: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every run of ``size`` neighbouring words within a text, and the run's hash."""
    last = np.repeat(spans.bounds[1:], spans.counts) - size
    first = np.flatnonzero(np.arange(len(hashes)) <= last)
    return first, run_hashes(hashes, first, size)


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once in the array."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Block]]:
    """Cut texts into blocks of about ``size`` bytes; a null text counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    marks = np.arange(size, ends[-1], size) if len(ends) else []
    cuts = np.unique(np.r_[0, np.searchsorted(ends, marks) + 1, len(texts)].astype(int))
    for a, b in pairwise(cuts.tolist()):
        yield a, b, Block(texts.slice(a, b - a))


def bounded_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after lowering the session's limit on the bytes of an Arrow batch to ``BATCH_BYTES``.

    Texts vary too much in length for a limit on rows, and a batch is in memory
    several times on its way to Python and back.
    """
    conf = docs.sparkSession.conf
    if int(conf.get(_BATCH_SETTING, f"{BATCH_BYTES + 1}b").rstrip("b")) > BATCH_BYTES:
        conf.set(_BATCH_SETTING, f"{BATCH_BYTES}b")
    return docs


def map_texts(docs: DataFrame, keep: list[str], score: Callable[..., dict], fields: str,
              text: str = "text", also: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` and, for each row, the ``fields`` that ``score`` finds.

    ``score(block, *also)`` gets a ``Block`` and the matching slices of the
    ``also`` columns, and returns one array for each field.  A kept column
    with the name of a new field gives way to it.
    """
    also = also or []
    added = StructType.fromDDL(fields)
    new = added.names
    keep = [c for c in keep if c.lower() not in {n.lower() for n in new}]
    kept = [docs[f"`{c}`"] for c in keep]
    at = keep.index(text) if text in keep else len(keep)
    apart = [docs[f"`{text}`"].alias("_text")] if at == len(keep) else []
    others = len(keep) + len(apart)
    source = docs.select(*kept, *apart, *[docs[f"`{c}`"].alias(f"_also{i}") for i, c in enumerate(also)])
    schema = StructType([*docs.select(*kept).schema, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            for a, b, block in blocks(texts):
                extra = [batch.column(others + i).slice(a, b - a) for i in range(len(also))]
                found = score(block, *extra)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(a, b - a) for i in range(len(keep))]
                    + [x if isinstance(x, pa.Array) else pa.array(x) for x in (found[n] for n in new)],
                    names=[*keep, *new])

    return bounded_batches(source).mapInArrow(run, schema)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
