"""Find toxic texts, learning from confirmed toxic ones and unlabelled text only.

A text that nobody marked may still be toxic, so no text serves as a clean
example.  Non-negative positive-unlabelled learning subtracts the share of
toxic text (the class prior) from the loss on unlabelled text instead, and
never lets the difference fall below zero, which would be overfitting.

A text is described by the lower-case words in it and by their beginnings, so
that inflected forms count together.  Only those that are clearly more frequent
in toxic texts are kept.  All samples are bounded; every text is scored whole.
A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import checkpointed
from .labels import held_out, training_rows
from .quality_model import logistic
from .text import LETTERS, Block, blocks, map_texts, mix, read_table

MOST_TOXIC, MOST_UNLABELLED = 10_000, 20_000
#: Smallest score that predicts toxicity.
THRESHOLD = 0.5
#: Bytes of the word beginnings that count as features besides whole words.
BEGINNINGS = (4, 5, 6)
#: A feature must occur in this share of the toxic sample and in so many of its texts ...
LEAST_SHARE = 0.005
LEAST_TEXTS = 5
#: ... at a rate so many times that of the unlabelled texts.
LEAST_RATIO = 3.0
#: At most this many are kept, and each must beat chance by so many standard deviations.
MOST_FEATURES, LEAST_DEVIATIONS = 1000, 5.0


def word_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word and word beginning in a block."""
    block = Block(block.texts).lower()
    words = block.words(LETTERS)
    text, size = words.text_of, words.ends - words.starts
    texts, hashes = [text], [block.hashes(words.starts, words.ends)]
    for n in BEGINNINGS:
        longer = size > n
        texts.append(text[longer])
        hashes.append(mix(block.hashes(words.starts[longer], words.starts[longer] + n) + np.uint64(n)))
    return np.concatenate(texts), np.concatenate(hashes)


def present(block: Block, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``known`` (sorted) features each text holds, as distinct (text, feature) pairs."""
    text, hashes = word_features(block)
    if not len(known):
        return text[:0], text[:0]
    maybe = np.zeros(1 << 16, bool)
    maybe[known >> np.uint64(48)] = True
    at = np.flatnonzero(maybe[hashes >> np.uint64(48)])
    place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
    at, place = at[known[place] == hashes[at]], place[known[place] == hashes[at]]
    return np.divmod(np.unique(text[at] * len(known) + place), len(known))


def frequent_features(toxic: DataFrame, n_toxic: int) -> np.ndarray:
    """Features in at least ``LEAST_SHARE`` of the toxic texts, sorted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, block in blocks(batch.column(0)):
                text, hashes = word_features(block)
                order = np.lexsort((text, hashes))
                text, hashes = text[order], hashes[order]
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
                found, n = np.unique(hashes[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["f", "n"])

    counts = toxic.select("text").mapInArrow(count, "f long, n long").groupBy("f").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") >= LEAST_SHARE * n_toxic).select("f").toPandas()
    return np.sort(rows["f"].to_numpy(np.int64).view(np.uint64))


@dataclass
class ToxicityModel:
    known: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, block: Block) -> np.ndarray:
        text, feature = present(block, self.known)
        return logistic(self.bias + np.bincount(text, self.weights[feature], len(block)))


def fit_weights(text: np.ndarray, feature: np.ndarray, toxic: np.ndarray, n_features: int, prior: float,
                steps: int = 1500, rate: float = 0.05, decay: float = 3e-6) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk of a linear classifier with the sigmoid loss.

    ``text`` and ``feature`` pair up present features; ``toxic`` is true for
    confirmed texts and false for unlabelled ones.
    """
    share = np.where(toxic, 1 / max(toxic.sum(), 1), 1 / max((~toxic).sum(), 1))
    theta, mean, square = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    theta[-1] = -1.0
    for step in range(1, steps + 1):
        p = logistic(theta[-1] + np.bincount(text, theta[feature], len(toxic)))
        slope = p * (1 - p) * share
        # Loss of calling a text toxic is p and of calling it clean 1 - p.
        clean_risk = (p * share)[~toxic].sum() - prior * (p * share)[toxic].sum()
        if clean_risk >= 0:
            pull = np.where(toxic, -2 * prior * slope, slope)
        else:  # step back from the overfitted part alone
            pull = np.where(toxic, prior * slope, -slope)
        gradient = np.append(np.bincount(feature, pull[text], n_features), pull.sum()) + decay * theta
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        theta -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def fit(docs: DataFrame, labels: DataFrame, most_toxic: int = MOST_TOXIC, most_unlabelled: int = MOST_UNLABELLED,
        prior: float | None = None) -> ToxicityModel:
    """Learn from confirmed toxic documents and a sample of all others outside the held-out fold.

    ``prior``, the share of toxic text, comes from the labels unless it is given.
    """
    marked = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    if prior is None:
        prior = marked.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    chosen = training_rows(marked.where("toxic = 1"), "toxic", most_toxic).select(F.col("doc_id").alias("confirmed"))
    part = min(1.0, most_unlabelled / max(docs.count(), 1))
    sampled = F.pmod(F.xxhash64(docs["doc_id"], F.lit(2)), F.lit(1 << 30)) < int(part * (1 << 30))
    with_mark = docs.join(F.broadcast(chosen), docs["doc_id"] == F.col("confirmed"), "left")
    copies = F.array_compact(F.array(F.when(F.col("confirmed").isNotNull(), True),
                                     F.when(sampled & ~held_out(docs["doc_id"]), False)))
    sample = checkpointed(with_mark.select(docs["text"], F.explode(copies).alias("confirmed")))
    n_toxic = sample.where("confirmed").count()
    n_others = sample.where("NOT confirmed").count()
    known = telling_features(sample, frequent_features(sample.where("confirmed"), n_toxic), n_toxic, n_others)

    def held(block: Block) -> dict[str, pa.Array]:
        text, feature = present(block, known)
        bounds = np.searchsorted(text, np.arange(len(block) + 1))
        return {"found": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(feature, pa.int32()))}

    rows = map_texts(sample, ["confirmed"], held, "found array<int>").toPandas()
    sizes = rows["found"].map(len).to_numpy(int)
    feature = np.concatenate([np.zeros(0, int), *rows["found"]]).astype(int)
    weights, bias = fit_weights(np.repeat(np.arange(len(rows)), sizes), feature, rows["confirmed"].to_numpy(bool),
                                len(known), prior)
    return ToxicityModel(known, weights, bias)


def telling_features(sample: DataFrame, known: np.ndarray, n_toxic: int, n_others: int) -> np.ndarray:
    """The features whose share among toxic texts exceeds that among the others by more than chance."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(known)), np.int64)
        for batch in batches:
            confirmed = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for a, b, block in blocks(batch.column(0)):
                text, feature = present(block, known)
                for side in (0, 1):
                    total[side] += np.bincount(feature[confirmed[a:b][text] == (side == 0)], minlength=len(known))
        at = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[0, at]), pa.array(total[1, at])],
                                         names=["f", "toxic", "others"])

    counts = (sample.select("text", "confirmed").mapInArrow(count, "f long, toxic long, others long")
                    .groupBy("f").agg(F.sum("toxic").alias("toxic"), F.sum("others").alias("others")).toPandas())
    counts = counts.sort_values("f")
    toxic, others = counts["toxic"].to_numpy(float), counts["others"].to_numpy(float)
    pooled = (toxic + others) / max(n_toxic + n_others, 1)
    spread = np.sqrt(pooled * (1 - pooled) * (1 / max(n_toxic, 1) + 1 / max(n_others, 1)))
    deviations = (toxic / max(n_toxic, 1) - others / max(n_others, 1)) / np.maximum(spread, 1e-9)
    deviations[(toxic < LEAST_TEXTS) | (toxic * n_others < LEAST_RATIO * others * n_toxic)] = 0
    best = np.argsort(-deviations, kind="stable")[:MOST_FEATURES]
    return known[counts["f"].to_numpy(int)[np.sort(best[deviations[best] >= LEAST_DEVIATIONS])]]


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None, **options) -> DataFrame:
    """Columns ``keep`` (all by default) of ``docs`` with ``toxicity``, from 0 to 1."""
    model = fit(docs, labels, **options)
    return map_texts(docs, docs.columns if keep is None else keep,
                     lambda block: {"toxicity": model.score(block)}, "toxicity double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of the held-out fold."""
    scored = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
