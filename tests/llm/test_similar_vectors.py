"""Vector links against all cosines in double precision."""

import numpy as np
import pytest

from hoopflow.llm import similar_vectors as similar


def unit(x):
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


def near(rng, base, cosine):
    side = rng.standard_normal(base.shape)
    side -= (side * base).sum(axis=-1, keepdims=True) * base
    return cosine * base + np.sqrt(1 - cosine ** 2) * unit(side)


@pytest.mark.parametrize("block", [1000, 7])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(block)
    base = unit(rng.standard_normal((600, 64)))
    vectors = np.concatenate([base, near(rng, base[:100], 0.97), near(rng, np.repeat(base[:1], 60, axis=0), 0.985),
                              np.repeat(base[5:6], 20, axis=0), base[7:8] * 3, near(rng, base[200:300], 0.85)]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [float("nan")] + [1.0] * 63, [None] + [1.0] * 63, [float("inf")] * 64, [1.0, 2.0], [2.0, 4.0]]
    rows += [(5000 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    found = {r.vec_id: r for r in similar.link_vectors(frame).collect()}
    exact = unit(vectors.astype(float))
    linked = exact @ exact.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(len(exact))
    for _ in range(len(label)):
        new = np.minimum(label, np.where(linked, label, len(label)).min(axis=1))
        if (new == label).all():
            break
        label = new
    assert [found[i].n_links for i in range(len(exact))] == linked.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(len(exact))] == label.tolist()
    assert [(found[5000 + i].n_links, found[5000 + i].component_id) for i in range(8)] == [
        (0, 5000 + i) for i in range(6)] + [(1, 5006), (1, 5006)]


def test_recall_at_the_limit(spark):
    rng = np.random.default_rng(9)
    base = unit(rng.standard_normal((1500, 64)))
    vectors = np.concatenate([base, near(rng, base, 0.9005)])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = similar.link_vectors(frame).collect()
    assert sum(r.n_links for r in found) >= 0.9 * len(vectors)


def test_repeated_and_missing_ids(spark):
    near_one, apart = [[1.0, 0.0, 0.01 * k] for k in range(3)], [0.0, 1.0, 0.0]
    rows = [(1, near_one[0]), (1, near_one[1]), (7, near_one[2]), (1, apart), (None, apart), (None, [0.0, 0.0, 1.0]), (None, None),
            (9, [0.0, 0.0, -1.0]), (9, [0.0, 0.0, -1.0]), (None, near_one[2])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = sorted(similar.link_vectors(frame).collect(), key=str)
    expected = [(1, 3, 1), (1, 3, 1), (7, 3, 1), (None, 3, 1), (1, 1, 1), (None, 1, 1), (None, 0, None), (None, 0, None),
                (9, 1, 9), (9, 1, 9)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert similar.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
