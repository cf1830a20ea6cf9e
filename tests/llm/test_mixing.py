"""Mixing: targets against a plain computation, words near them, and the same result in every run."""

import random
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hoopflow.llm import mixing


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        share = sum(weight[s] for s in sizes if s not in full)
        above = {s for s in sizes if s not in full and rest * weight[s] / share > 3 * sizes[s]}
        if not above:
            return {s: 3 * sizes[s] if s in full else rest * weight[s] / share for s in sizes}
        full |= above


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = []
    for i in range(6000):
        source = rng.choice(["hot"] * 8 + ["é", "a", "Z", None, "tiny"] + [f"s{i % 5}"] * 3)
        rows.append((i, "x" if source == "tiny" else " w\n" * rng.randint(0, 60), source, 1))
    rows += [(6000, None, "a", 1), (6001, "", "void", 1), (6002, "z " * 900, "a", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target int").repartition(7)


def test_words_come_near_their_targets(docs):
    found = mixing.mix_sources(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    assert sorted(r.doc_id for r in found) == sorted(source)
    sizes, taken, target, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in found:
        s = source[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.size * r.copies
        target[s] = r.target
        largest[s] = max(largest[s], r.size)
        assert 0 <= r.copies <= 3
    assert target == pytest.approx(plain_targets(sizes))
    assert all(r.source_size == sizes[source[r.doc_id]] for r in found)
    for s in sizes:
        assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6, s


def test_reruns_agree_whatever_the_partitioning(docs):
    first = sorted(mixing.mix_sources(docs).collect())
    assert first == sorted(mixing.mix_sources(docs.repartition(3)).collect())


def test_copies_do_not_depend_on_a_documents_size(spark):
    rows = [(i, "w " * (1 + i % 40), "ab"[i % 5 == 0]) for i in range(8000)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for part in (lambda r: r.size <= 10, lambda r: r.size > 30):
        own = [r for r in found if part(r) and r.doc_id % 5]
        expected = own[0].target / own[0].source_size
        assert sum(r.copies for r in own) / len(own) == pytest.approx(expected, abs=0.05)


def test_empty_table_repeated_rows_and_no_python(spark):
    schema = "doc_id long, text string, source string"
    assert mixing.mix_sources(spark.createDataFrame([], schema)).collect() == []
    same = mixing.mix_sources(spark.createDataFrame([(1, "a b", None)] * 5 + [(None, "c", "x")], schema))
    assert len(same.collect()) == 6
    assert "Python" not in same._jdf.queryExecution().toString()


def test_many_rows_without_an_id_or_sharing_one(spark):
    """100,000 such rows mix in blocks like any others, and reruns agree."""
    def rows(partitions):
        docs = spark.range(0, 100_000, 1, partitions).select(
            F.when(F.col("id") % 3 == 0, F.lit(7)).alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 5).cast("int")).alias("text"),
            F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("source"))
        return mixing.mix_sources(docs).groupBy("source_size", "target", "doc_id", "size", "copies").count()

    started = time.perf_counter()
    first = sorted(map(str, rows(5).collect()))
    assert time.perf_counter() - started < 120
    assert first == sorted(map(str, rows(8).collect()))
    taken = rows(5).groupBy("source_size").agg(F.sum(F.col("size") * F.col("copies") * F.col("count")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 2 for r in taken.collect())
