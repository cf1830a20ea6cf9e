"""Quality and toxicity models: held-out accuracy on texts made up for the test, odd rows and empty tables."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hoopflow.llm import quality_model, toxicity
from hoopflow.llm.labels import held_out, training_rows
from hoopflow.llm.text import Block

# Harmless stand-ins for insults.
INSULTS = ["grobnik", "grobnikel", "snarfle", "blorpish"]
ODD = [(5000, None), (5001, ""), (5002, "漢字 😀"), (5003, "word " * 100000), (5004, " \n\n"), (5004, " \n\n")]


def prose(rng, n):
    return " ".join("".join(rng.choices("aeioustrnl", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(1500):
        text, good, toxic = prose(rng, rng.randint(20, 120)), int(i % 3 > 0), int(i % 7 == 0)
        if not good:
            text = text.upper() if i % 2 else text.replace(" ", "### ")
        if toxic:
            words = text.split(" ")
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
            text = " ".join(words)
        docs.append((i, text, "x"))
        labels.append((i, good, toxic))
    labels += labels[:50] + [(None, 1, 1), (7, None, None)]
    docs += [(i, t, None) for i, t in ODD]
    return (spark.createDataFrame(docs, "doc_id long, text string, toxicity string").repartition(4),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), {i: (g, t) for i, g, t in labels if i != 7})


def accuracy(found, truth, column, place, threshold):
    own = [r for r in found if r.doc_id in truth and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert len(own) > 200
    return np.mean([(getattr(r, column) >= threshold) == truth[r.doc_id][place] for r in own])


def test_quality_on_held_out_texts(corpus):
    docs, labels, truth = corpus
    found = quality_model.score_quality(docs, labels).collect()
    assert len(found) == 1500 + len(ODD) and all(0 <= r.quality_score <= 1 for r in found)
    assert accuracy(found, truth, "quality_score", 0, quality_model.THRESHOLD) > 0.97


def test_toxicity_on_held_out_texts(corpus):
    docs, labels, truth = corpus
    found = toxicity.score_toxicity(docs, labels).collect()
    assert len(found) == 1500 + len(ODD) and all(0 <= r.toxicity <= 1 for r in found)
    assert accuracy(found, truth, "toxicity", 1, toxicity.THRESHOLD) > 0.97


def test_features_count_across_blocks(spark):
    # Two tasks of 300 texts: one holds the word once, the other twice.
    texts = spark.range(0, 600, 1, 2).select(F.when(F.col("id").isin(0, 300, 301), "grobnik").otherwise(F.concat(F.lit("w"), "id")).alias("text"))
    _, hashes = toxicity.word_features(Block(pa.array(["grobnik"], pa.large_string())))
    assert np.isin(hashes, toxicity.frequent_features(texts, 600)).all()


def test_held_out_labels_are_never_learned(spark, corpus):
    _, labels, _ = corpus
    rows = training_rows(labels, "toxic", 10 ** 6).collect()
    assert rows and not any(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows)
    assert len(training_rows(labels, "toxic", 30).collect()) == 30
    ids = spark.range(50).withColumn("out", held_out(F.col("id"))).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in ids)


def test_interactions_are_learned():
    rng = np.random.default_rng(0)
    values = rng.random((4000, 3))
    labels = ((values[:, 0] > 0.5) != (values[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(values, labels)
    assert (0, 1) in model.pairs
    assert np.mean((model.score(values) > 0.5) == labels) > 0.95


def test_without_labels_or_documents(spark, corpus):
    docs, labels, _ = corpus
    none = labels.where("false")
    few = docs.where("doc_id < 20")
    assert {round(r.quality_score, 6) for r in quality_model.score_quality(few, none).collect()} == {0.5}
    assert all(r.toxicity < 0.5 for r in toxicity.score_toxicity(few, none).collect())
    assert quality_model.score_quality(docs.where("false"), labels).collect() == []
    assert toxicity.score_toxicity(docs.where("false"), labels).collect() == []
