"""Count SentencePiece tokens without building them.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character.  One pass carries the best score and its number of pieces, so the
counts equal those of the encoder, ties included, at a fraction of the memory.
Distinct stretches are counted once.  A null text has no tokens.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from .pieces import SPACE_MARK, Vocabulary, load_vocabulary, spaced, stretches
from .text import Block, map_texts, read_table

#: Stretches that one pass counts, which bounds its lists.
_TOGETHER = 20_000
#: Distinct stretches whose counts a task keeps, some 32 MB.
REMEMBERED = 2_000_000


class PieceCounter:
    def __init__(self, vocabulary: Vocabulary):
        self.unknown, self.separate = vocabulary.unknown_score, vocabulary.separate_bytes()
        self.automaton = ahocorasick.Automaton()
        self.single = set()
        for piece, score in zip(vocabulary.pieces, vocabulary.scores.tolist()):
            text = piece.decode()
            if text != SPACE_MARK:
                self.automaton.add_word(text, (len(text), score))
                if len(text) == 1:
                    self.single.add(text)
        self.automaton.make_automaton()
        self.known, self.tokens = np.zeros(0, np.uint64), np.zeros(0, int)

    def ends(self, text: str) -> list[int]:
        """Number of pieces in the best segmentation of every prefix of ``text``.

        Matches that end together come longest first, which a tie prefers.
        A character without a piece of its own costs one piece per byte.
        """
        best, count = [0.0], [0]
        top, n = -np.inf, 0
        at = 0
        single, unknown = self.single, self.unknown

        def close(to: int) -> None:
            nonlocal top, n, at
            while at < to:
                character = text[at]
                if character not in single and best[at] + unknown > top:
                    top, n = best[at] + unknown, count[at] + len(character.encode())
                best.append(top)
                count.append(n)
                top, n = -np.inf, 0
                at += 1

        for end, (length, score) in self.automaton.iter(text):
            if end > at:
                close(end)
            begin = end + 1 - length
            total = best[begin] + score
            if total > top:
                top, n = total, count[begin] + 1
        close(len(text))
        return count

    def count(self, block: Block) -> np.ndarray:
        """Tokens of each text.  Stretches met in earlier blocks are looked up, not counted again."""
        block = Block(spaced(block.texts))
        spans = stretches(block, self.separate)
        keys, first, which = np.unique(block.hashes(spans.starts, spans.ends), return_index=True, return_inverse=True)
        if len(self.known) + len(keys) > REMEMBERED:
            self.known, self.tokens = self.known[:0], self.tokens[:0]
        new = ~np.isin(keys, self.known, assume_unique=True)
        data, first = block.data.tobytes(), first[new]
        texts = [data[a:b].decode() for a, b in zip(spans.starts[first].tolist(), spans.ends[first].tolist())]
        sizes, begin = np.zeros(len(texts), int), 0
        for end in [*range(_TOGETHER, len(texts), _TOGETHER), len(texts)]:
            sizes[begin:end] = self.sizes(texts[begin:end])
            begin = end
        at = np.searchsorted(self.known, keys[new])
        self.known, self.tokens = np.insert(self.known, at, keys[new]), np.insert(self.tokens, at, sizes)
        found = self.tokens[np.searchsorted(self.known, keys)]
        return np.diff(np.r_[0, np.cumsum(found[which])][spans.bounds])

    def sizes(self, texts: list[str]) -> np.ndarray:
        """Tokens of each stretch, found in one pass over all of them.

        No piece holds a line break, so none reaches from one stretch into the next.
        """
        pieces = np.array(self.ends("\n".join(texts)))
        ends = np.cumsum([len(t) + 1 for t in texts], dtype=int) - 1
        return pieces[ends] - pieces[np.r_[0, ends[:-1] + 1][:len(texts)]]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (all by default) with ``n_tokens``, the length of each text's encoding."""
    if not vocabulary.separate_bytes()[10]:
        raise ValueError("a piece holds a line break")
    counters: list[PieceCounter] = []

    def score(block: Block) -> dict[str, np.ndarray]:
        if not counters:
            counters.append(PieceCounter(vocabulary))
        return {"n_tokens": counters[0].count(block)}

    return map_texts(docs, docs.columns if keep is None else keep, score, "n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Number of tokens in every document."""
    return count_tokens(read_table(spark, folder, "documents"), load_vocabulary(model), ["doc_id"])
