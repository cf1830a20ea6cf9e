"""Encode whole texts into SentencePiece ids and decode them again.

A block's distinct stretches are segmented together: stretches of equal or
similar length advance byte by byte in one numpy array.  The hashes of all
substrings that end at a place are looked up among the sorted hashes of the
pieces, and the best-scoring one is kept as a back pointer.  Text without spaces
is also cut between characters that no piece holds side by side, so its cost
grows with its length as that of other text does.

Characters without a piece become byte pieces, and so does the tokenizer's own
space mark where a text holds it; decoding therefore restores every text
exactly.  A null text gives no ids and decodes to an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructType

from .pieces import SPACE_MARK, Vocabulary, load_vocabulary, spaced, stretches
from .text import Block, Spans, map_texts, read_table

#: Bits of a piece's hash that the first, cheap membership test reads.
_FILTER_BITS = 20
#: Distinct stretches that a task keeps segmented, some 60 MB.
REMEMBERED = 1_000_000
#: Substrings looked up at once, where fewer than that end at one place of all stretches.
_LOOKUPS = 500_000
#: Stretches advance together if the longest is at most so many times as long as the shortest.
_SIMILAR = 1.25
_CHARACTER_BYTES = np.array([1] * 128 + [0] * 64 + [2] * 32 + [3] * 16 + [4] * 16)


class PieceTable:
    """Pieces by the hash of their bytes, in sorted order."""

    def __init__(self, vocabulary: Vocabulary):
        usable = [i for i, p in enumerate(vocabulary.pieces) if p.decode() != SPACE_MARK]
        texts = Block(pa.array([vocabulary.pieces[i].decode() for i in usable], pa.large_string()))
        keys = texts.hashes(texts.bounds[:-1], texts.bounds[1:] - 1)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], vocabulary.ids[usable][order]
        self.scores = np.append(vocabulary.scores[usable][order], -np.inf)  # index -1: no such piece
        self.longest = max(map(len, vocabulary.pieces))
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.keys >> np.uint64(64 - _FILTER_BITS)] = True
        self.byte_ids, self.unknown_score = vocabulary.byte_ids, vocabulary.unknown_score
        at = texts.characters()
        self.neighbours = np.unique(texts.hashes(at[:-2], at[2:]))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of the piece with each hash, or -1."""
        found = np.full(hashes.shape, -1)
        at = np.nonzero(self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
        place = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        found[at] = np.where(self.keys[place] == hashes[at], place, -1)
        return found


def cut_apart(block: Block, spans: Spans, table: PieceTable) -> Spans:
    """Cut ``spans`` between neighbouring characters, one of them not ASCII, that no piece holds side by side."""
    at = block.characters()
    inner = 1 + np.flatnonzero((block.data[at[1:-1]] > 127) | (block.data[at[:-2]] > 127))
    pairs = block.hashes(at[inner - 1], at[inner + 1])
    place = np.minimum(np.searchsorted(table.neighbours, pairs), len(table.neighbours) - 1)
    cuts = at[inner[table.neighbours[place] != pairs]]
    # Line breaks that close a text belong to no span.
    cuts = cuts[~np.isin(cuts, block.bounds[1:] - 1) & ~np.isin(cuts, spans.starts)]
    return Spans(np.sort(np.r_[spans.starts, cuts]), np.sort(np.r_[spans.ends, cuts]), block.bounds)


def segment(block: Block, starts: np.ndarray, lengths: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Ids of stretches of similar length, one row each filled from the right, and how many each has.

    A shorter stretch runs on into the text behind it; its ids are read from its own end.
    """
    n, width = len(starts), int(lengths.max())
    reach = min(table.longest, width)
    best = np.full((n, reach + width + 1), -np.inf)  # column reach + i: the best score of the first i bytes
    best[:, reach] = 0
    step, piece = np.ones((n, width + 1), np.int32), np.zeros((n, width + 1), np.int32)
    rows, places = np.arange(n), max(1, _LOOKUPS // (n * reach))
    for first in range(1, width + 1, places):
        ends = np.arange(first, min(first + places, width + 1))
        sizes = np.arange(min(int(ends[-1]), reach), 0, -1)  # longest first: argmax keeps it in a tie
        stop = np.minimum(starts[:, None, None] + ends[:, None], len(block.data))
        begin = np.maximum(stop - sizes, 0)
        index = table.find(block.hashes(begin, stop))
        score = table.scores[index]
        lone = (index[..., -4:] < 0) & (_CHARACTER_BYTES[block.data[begin[..., -4:]]] == sizes[-4:])
        score[..., -4:][lone] = table.unknown_score
        choice = np.zeros((n, len(ends)), int)
        for k, end in enumerate((ends + reach).tolist()):
            total = score[:, k] + best[:, end - len(sizes):end]
            choice[:, k] = chosen = total.argmax(axis=1)
            best[:, end] = total[rows, chosen]
        index = np.take_along_axis(index, choice[..., None], axis=2)[..., 0]
        # An uncovered character is left one byte at a time, as is every place inside a character.
        known = (index >= 0) & np.isfinite(best[:, ends + reach])
        step[:, ends] = np.where(known, sizes[choice], 1)
        piece[:, ends] = np.where(known, table.ids[index], table.byte_ids[block.data[stop[..., 0] - 1]])
    ids, count, place = np.zeros((n, width), np.int32), np.zeros(n, int), lengths.copy()
    while len(rows):
        count[rows] += 1
        ids[rows, width - count[rows]] = piece[rows, place[rows]]
        place[rows] -= step[rows, place[rows]]
        rows = rows[place[rows] > 0]
    return ids, count


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of all items of ranges given by start and size, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Encoder:
    """Encodes blocks of texts, remembering up to ``REMEMBERED`` stretches from earlier blocks."""

    def __init__(self, vocabulary: Vocabulary):
        self.table, self.separate = PieceTable(vocabulary), vocabulary.separate_bytes()
        self.forget()

    def forget(self) -> None:
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.offsets, self.sizes = np.zeros(0, int), np.zeros(0, int)

    def learn(self, block: Block, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Segment new stretches and add them to the sorted store."""
        sizes, offsets, parts, total = np.zeros(len(keys), int), np.zeros(len(keys), int), [self.ids], len(self.ids)
        kinds = np.floor(np.log(lengths) / np.log(_SIMILAR))
        for kind in np.unique(kinds):
            group = np.flatnonzero(kinds == kind)
            # Rows at once are limited so that the working arrays stay small for long stretches.
            for part in np.array_split(group, min(len(group), 1 + int(lengths[group].sum()) // 1_000_000)):
                ids, count = segment(block, starts[part], lengths[part], self.table)
                parts.append(ids[np.arange(ids.shape[1]) >= ids.shape[1] - count[:, None]])
                sizes[part], offsets[part] = count, total + np.cumsum(count) - count
                total += count.sum()
        self.ids = np.concatenate(parts)
        at = np.searchsorted(self.keys, keys)
        self.keys, self.offsets, self.sizes = (np.insert(old, at, new) for old, new in (
            (self.keys, keys), (self.offsets, offsets), (self.sizes, sizes)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        block = Block(spaced(texts))
        spans = cut_apart(block, stretches(block, self.separate), self.table)
        keys, first, which = np.unique(block.hashes(spans.starts, spans.ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > REMEMBERED:
            self.forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        self.learn(block, keys[new], spans.starts[first[new]], (spans.ends - spans.starts)[first[new]])
        place = np.searchsorted(self.keys, keys)[which]
        ids = self.ids[ragged(self.offsets[place], self.sizes[place])]
        per_text = np.r_[0, np.cumsum(self.sizes[place])][spans.bounds]
        return pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), pa.array(ids, pa.int32()))


def encode(docs: DataFrame, vocabulary: Vocabulary, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (all by default) with ``token_ids`` and ``n_tokens``."""
    encoders: list[Encoder] = []

    def score(block: Block) -> dict[str, pa.Array | np.ndarray]:
        if not encoders:
            encoders.append(Encoder(vocabulary))
        ids = encoders[0].encode(block.texts)
        return {"token_ids": ids, "n_tokens": np.diff(ids.offsets.to_numpy())}

    return map_texts(docs, docs.columns if keep is None else keep, score, "token_ids array<int>, n_tokens int")


class Decoder:
    """Gives the texts of lists of ids; ids that aren't in the vocabulary give nothing."""

    def __init__(self, vocabulary: Vocabulary):
        pieces = dict(zip(vocabulary.ids.tolist(), vocabulary.pieces)) | {
            int(i): bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        texts = [pieces.get(i, b"") for i in range(max(pieces) + 2)]
        self.sizes = np.array([len(t) for t in texts])
        self.starts, self.data = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(texts), np.uint8)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat, none = ids.flatten().fill_null(-1).to_numpy(zero_copy_only=False), len(self.sizes) - 1
        flat = np.where((flat >= 0) & (flat < none), flat, none)
        joined = self.data[ragged(self.starts[flat], self.sizes[flat])].tobytes()
        counts = np.array([0 if n is None else n for n in ids.value_lengths().to_pylist()])
        ends = np.r_[0, np.cumsum(self.sizes[flat])][np.r_[0, np.cumsum(counts)].astype(int)]
        return pa.array([joined[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(ends, ends[1:])], pa.string())


def decode(tokens: DataFrame, vocabulary: Vocabulary, column: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``tokens`` with the text of each row's ids."""
    decoder = Decoder(vocabulary)
    others = [c for c in tokens.columns if c.lower() != name.lower()]
    place = others.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, decoder.decode(part.column(place))], names=[*others, name])

    tokens = tokens.select(*[tokens[f"`{c}`"] for c in others])
    return tokens.mapInArrow(run, StructType([*tokens.schema]).add(name, StringType()))


def document_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    return tokenize(read_table(spark, folder, "documents"), model)


def tokenize(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Encode and decode each text in the same task, so that neither texts nor ids go through Spark in between."""
    vocabulary = load_vocabulary(model)
    coders: list[Encoder | Decoder] = []

    def score(block: Block) -> dict[str, pa.Array | np.ndarray]:
        if not coders:
            coders.extend([Encoder(vocabulary), Decoder(vocabulary)])
        ids = coders[0].encode(block.texts)
        restored = pc.equal(coders[1].decode(ids).cast(pa.large_string()), block.texts)
        return {"n_tokens": np.diff(ids.offsets.to_numpy()), "token_ids": ids, "restored": restored}

    return map_texts(docs, ["doc_id"], score, "n_tokens int, token_ids array<int>, restored boolean")
