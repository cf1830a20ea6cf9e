"""SentencePiece vocabularies, and the stretches of text that can be segmented alone.

``load_vocabulary`` reads a ``.model`` file on Spark's driver; the pieces are
small and travel to the tasks with the function that uses them.  Segmentation
follows the unigram rule: of all ways to cut a text into pieces, take the one
with the highest sum of scores, preferring the longer last piece in a tie.

A BPE file stores merge ranks where a unigram file stores log-probabilities.
For such a file a piece's log-probability is estimated from its rank by Zipf's
law, so ids come from the file's vocabulary but may differ from BPE merging.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .text import Block, Spans

SPACE_MARK = "▁"
NORMAL, BYTE = 1, 6
UNIGRAM = 1
#: Added to the lowest score for a character that no piece covers.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Piece texts as bytes with plain spaces, their ids and scores, and the ids of the 256 byte pieces."""

    pieces: list[bytes]
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray

    @property
    def unknown_score(self) -> float:
        return float(self.scores.min()) - UNKNOWN_PENALTY

    def separate_bytes(self) -> np.ndarray:
        """True for ASCII bytes that stand in no longer piece, so text may be cut around them."""
        joined = set().union(*(p for p in self.pieces if len(p) > 1))
        return np.array([b < 128 and b not in joined for b in range(256)])


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of one protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            yield key >> 3, message[at:at + size]
            at += size


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.

    The model must leave texts as they are (no character map, no removal of
    spaces) and have byte pieces, so that decoding restores every text.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = list(_fields(file.read()))
    trainer = dict(_fields(next((v for k, v in model if k == 2), b"")))
    normalizer = dict(_fields(next((v for k, v in model if k == 3), b"")))
    if normalizer.get(2) or normalizer.get(4, 1) or not normalizer.get(3, 1):
        raise ValueError("the model changes texts before it cuts them")
    rows = [dict(_fields(v)) for k, v in model if k == 1]
    kinds = np.array([r.get(3, NORMAL) for r in rows])
    byte_rows = np.flatnonzero(kinds == BYTE)
    if len(byte_rows) != 256 or (kinds == 4).any():
        raise ValueError("the model needs 256 byte pieces and no user-defined ones")
    byte_ids = np.zeros(256, np.int32)
    byte_ids[[int(rows[i][1][3:5], 16) for i in byte_rows]] = byte_rows
    ids = np.flatnonzero(kinds == NORMAL)
    texts = [rows[i][1].decode().replace(SPACE_MARK, " ") for i in ids]
    if any(" " in t.lstrip(" ") or (t.startswith("  ") and t.strip(" ")) for t in texts):
        raise ValueError("a piece goes on beyond a word")
    scores = np.frombuffer(b"".join(rows[i].get(2, bytes(4)) for i in ids), "<f4").astype(float)
    if trainer.get(3, UNIGRAM) != UNIGRAM:
        scores = np.array([zipf_score(-x) for x in scores])
    return Vocabulary([t.encode() for t in texts], ids.astype(np.int32), scores, byte_ids)


def zipf_score(rank: float) -> float:
    """Log-probability of the piece with this rank, up to a constant, in steps of 1/1024 so that sums are exact."""
    return -round(1024 * (math.log(rank + 8) + 6)) / 1024


def spaced(texts: pa.Array) -> pa.Array:
    """Texts with the leading space that the tokenizer gives every non-empty text."""
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    return pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(space, texts, nothing))


def stretches(block: Block, separate: np.ndarray) -> Spans:
    """Cut each text before every run of spaces and around ``separate`` bytes.

    No piece reaches over such a cut, so equal stretches are segmented alike
    wherever they stand.  The line break that closes each text is left out.
    """
    data = block.data
    if not len(data):
        return Spans(np.zeros(0, int), np.zeros(0, int), block.bounds)
    space, alone = data == 32, separate[data]
    cut = np.ones(len(data), bool)
    cut[1:] = (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1]
    cut[block.bounds[:-1]] = True
    cut[block.bounds[1:] - 1] = True
    starts = np.flatnonzero(cut)
    ends = np.r_[starts[1:], len(data)]
    real = ~np.isin(starts, block.bounds[1:] - 1, assume_unique=True)
    return Spans(starts[real], ends[real], block.bounds)
