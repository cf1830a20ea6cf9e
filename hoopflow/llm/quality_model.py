"""Score text quality with a generalised additive model with pairwise interactions.

``features`` describes each whole text in numbers.  ``fit`` bins every feature
and boosts one shallow tree per feature in turn, over and over, so that each
feature gets a lookup table of small steps; the pairs of features that best
explain what is left then get tables of their own.  A score is a sum of table
entries, read for a whole batch at once.

The model learns from at most ``MOST_TRAINING_ROWS`` labelled rows.  A null
text counts as empty and is scored like any other.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from .labels import held_out, training_rows
from .quality_rules import class_histogram, text_counts
from .text import Block, map_texts, read_table

MOST_TRAINING_ROWS = 50_000
#: Smallest score that predicts good quality.
THRESHOLD = 0.3

FEATURES = ("log_words", "word_length", "symbols", "repeated_lines", "repeated_words", "same_word_again", "line_length",
            "other_marks", "lower", "upper", "digits", "sentence_marks", "non_ascii", "single_letters")


def features(block: Block) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    counts = text_counts(block)
    words, text_lines = block.words(), block.lines().counts
    n = np.maximum(counts["n_words"], 1)
    hashes, text = block.hashes(words.starts, words.ends), words.text_of
    again = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    single = words.ends - words.starts == 1
    classes = class_histogram(block)
    shares = classes / np.maximum(classes.sum(axis=1, keepdims=True), 1)
    return np.column_stack([
        np.log1p(counts["n_words"]), counts["word_chars"] / n, counts["n_symbols"] / n, counts["n_dup_lines"] / text_lines,
        counts["n_repeat_words"] / n, np.bincount(text[1:][again], minlength=len(block)) / n, n / text_lines,
        shares[:, [0, 1, 2, 3, 6, 7]], np.bincount(text[single], minlength=len(block)) / n])


@dataclass
class AdditiveModel:
    """Bin edges of each feature, a table per feature, and a table per pair of features."""

    edges: list[np.ndarray]
    start: float
    single: np.ndarray
    pairs: list[tuple[int, int]]
    double: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        bins = to_bins(values, self.edges)
        total = self.start + self.single[np.arange(bins.shape[1]), bins].sum(axis=1)
        for (a, b), table in zip(self.pairs, self.double):
            total += table[bins[:, a], bins[:, b]]
        return logistic(total)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def to_bins(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, values[:, k], side="right") for k, e in enumerate(edges)])


def _split(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> tuple[int, float]:
    """Best place to cut a row of bins in two, and how much the loss falls."""
    g, w = gradient.cumsum()[:-1], weight.cumsum()[:-1]
    gain = g ** 2 / (w + smooth) + (gradient.sum() - g) ** 2 / (weight.sum() - w + smooth)
    best = int(gain.argmax())
    return best + 1, gain[best] - gradient.sum() ** 2 / (weight.sum() + smooth)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> np.ndarray:
    """Newton steps of a tree with up to three leaves over the bins of one feature."""
    cuts = [0, len(gradient)]
    for _ in range(2):
        options = [(_split(gradient[a:b], weight[a:b], smooth), a) for a, b in zip(cuts, cuts[1:]) if b - a > 1]
        if not options:
            break
        (cut, _), a = max(options, key=lambda x: x[0][1])
        cuts = sorted([*cuts, a + cut])
    steps = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        steps[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + smooth)
    return steps


def quadrants(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> tuple[np.ndarray, float]:
    """Newton steps of the best tree that cuts two features once each, and how much the loss falls."""
    def corners(x: np.ndarray) -> np.ndarray:
        c = x.cumsum(axis=0).cumsum(axis=1)
        low, left, top, whole = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1], c[-1, -1]
        return np.stack([low, left - low, top - low, whole - left - top + low])

    g, w = corners(gradient), corners(weight)
    gain = (g ** 2 / (w + smooth)).sum(axis=0)
    a, b = np.unravel_index(gain.argmax(), gain.shape)
    leaf = g[:, a, b] / (w[:, a, b] + smooth)
    steps = np.empty(gradient.shape)
    steps[:a + 1, :b + 1], steps[:a + 1, b + 1:], steps[a + 1:, :b + 1], steps[a + 1:, b + 1:] = leaf
    return steps, float(gain[a, b])


def fit(values: np.ndarray, labels: np.ndarray, bins: int = 32, cycles: int = 150, pairs: int = 6,
        rate: float = 0.15, smooth: float = 5.0) -> AdditiveModel:
    """Boost feature by feature, then pair by pair.  Without both labels every score is the labels' share."""
    n_features = values.shape[1]
    edges = [np.unique(np.quantile(values[:, k], np.linspace(0, 1, bins + 1)[1:-1])) if len(values) else np.zeros(0)
             for k in range(n_features)]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    model = AdditiveModel(edges, start, np.zeros((n_features, bins)), [], np.zeros((0, bins, bins)))
    if len(np.unique(labels)) < 2:
        return model
    place = to_bins(values, edges)
    total = np.full(len(labels), start)

    def sums(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = logistic(total)
        return np.bincount(cell, labels - p, size), np.bincount(cell, p * (1 - p), size)

    for _ in range(cycles):
        for k in range(n_features):
            steps = rate * shallow_tree(*sums(place[:, k], bins), smooth)
            model.single[k] += steps
            total += steps[place[:, k]]
    cells = {(a, b): place[:, a] * bins + place[:, b] for a, b in combinations(range(n_features), 2)}

    def pair_tree(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        return quadrants(*(x.reshape(bins, bins) for x in sums(cells[pair], bins * bins)), smooth)

    model.pairs = sorted(cells, key=lambda pair: -pair_tree(pair)[1])[:pairs]
    model.double = np.zeros((len(model.pairs), bins, bins))
    for _ in range(cycles // 3):
        for k, pair in enumerate(model.pairs):
            steps = rate * pair_tree(pair)[0]
            model.double[k] += steps
            total += steps.ravel()[cells[pair]]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None,
                  most: int = MOST_TRAINING_ROWS, examples: DataFrame | None = None) -> DataFrame:
    """Columns ``keep`` (all by default) of ``docs`` with ``quality_score``, from 0 to 1.

    The labelled texts come from ``examples``, by default ``docs`` itself.

    Only the texts of the training rows, whose number is bounded, are joined
    with labels; the rest of the corpus is read once and never shuffled.
    """
    chosen = training_rows(labels, "quality", most).withColumnRenamed("doc_id", "labelled")
    names = ", ".join(f"f{k} double" for k in range(len(FEATURES)))

    def describe(block: Block) -> dict[str, np.ndarray]:
        return {f"f{k}": column for k, column in enumerate(features(block).T)}

    examples = docs if examples is None else examples
    sample = examples.join(F.broadcast(chosen), examples["doc_id"] == F.col("labelled")).select("label", examples["text"])
    rows = map_texts(sample, ["label"], describe, names).toPandas()
    rows = rows.sort_values(list(rows.columns))
    model = fit(rows.drop(columns="label").to_numpy(float), rows["label"].to_numpy(float))
    return map_texts(docs, docs.columns if keep is None else keep,
                     lambda block: {"quality_score": model.score(features(block))}, "quality_score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    scored = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
