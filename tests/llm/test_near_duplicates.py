"""Near-duplicate classes against comparing all pairs of texts by plain alignment."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hoopflow.llm import near_duplicates as near
from hoopflow.llm.components import connected_components


def plain_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b):
            row[j + 1] = before[j] + 1 if x == y else max(before[j + 1], row[j])
    return row[-1]


def runs(text):
    words = (text or "").split()
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)] or [tuple(words)] * bool(words)


def plain_classes(rows):
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    split = {i: Counter(runs(t)) for i, t in rows}
    texts = dict(rows)
    for i, j in combinations(root, 2):
        alike = (texts[i] or "") == (texts[j] or "")
        shared = (split[i] & split[j]).total()
        if not alike and shared and shared >= 0.25 * (split[i] | split[j]).total():
            a, b = texts[i].split(), texts[j].split()
            n = plain_common(a, b)
            alike = n >= 0.8 * (len(a) + len(b) - n)
        if alike:
            x, y = sorted((find(i), find(j)))
            root[y] = x
    return {i: find(i) for i in root}


def corpus(seed, families=12, members=12):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    passage = rng.choices(words, k=60)
    texts = [None, "", "", " \n", "one", "one", "one two three", "one two  three", "a b c d e", "a b c d e", "x " * 500, "x " * 501, "x " * 900]
    for _ in range(families):
        base = rng.choices(words, k=rng.choice([30, 120, 300]))
        for _ in range(rng.randint(1, members)):
            copy = base[:]
            for _ in range(rng.randint(0, len(copy) // 50)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        texts.append(" ".join(rng.choices(words, k=80) + passage))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [400, 4])
def test_classes_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_TEXTS", block)
    rows = corpus(block)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, id int").repartition(5)
    found = {r.doc_id: r.class_id for r in near.near_duplicate_classes(docs).collect()}
    assert found == plain_classes(rows)


@pytest.mark.parametrize("changed", [0.01, 0.03, 0.05])
def test_edited_copies_are_found(spark, changed):
    """Of copies with up to one word in 20 changed, at least nine in ten are found; texts that share a passage stay apart."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    passage = rng.choices(words, k=100)
    rows = []
    for i in range(200):
        base = rng.choices(words, k=rng.choice([60, 200, 500]))
        edited = [rng.choice(words) if rng.random() < changed else w for w in base]
        rows += [(2 * i, " ".join(base)), (2 * i + 1, " ".join(edited)), (1000 + i, " ".join(passage + rng.choices(words, k=100)))]
    found = {r.doc_id: r.class_id for r in near.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(found[2 * i + 1] == 2 * i for i in range(200)) >= 180
    assert all(found[1000 + i] == 1000 + i for i in range(200))


@pytest.fixture()
def met(monkeypatch):
    """Sizes of the groups of texts that tasks compare, with blocks of 10 texts."""
    sizes, compare = [], near._compare

    def watch(members, texts):
        sizes.extend(r["count"] for r in members.groupBy("bucket", "block").count().collect())
        return compare(members, texts)

    monkeypatch.setattr(near, "BLOCK_TEXTS", 10)
    monkeypatch.setattr(near, "_compare", watch)
    return sizes


def test_a_shared_passage_fills_no_task(spark, met):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    passage = rng.choices(words, k=140)
    rows = [(i, " ".join(passage + rng.choices(words, k=60))) for i in range(200)]
    rows += [(200 + i, rows[i][1] + " end") for i in range(0, 200, 20)]
    found = near.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i % 200 for i, _ in rows}
    assert 0 < max(met) < 40


def test_texts_with_too_few_common_words_are_not_aligned(monkeypatch):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    passage = rng.choices(words, k=140)
    texts = [" ".join(passage + rng.choices(words, k=60)) for _ in range(50)]
    aligned, similar = [], near.similar
    monkeypatch.setattr(near, "similar", lambda a, b: aligned.append(1) or similar(a, b))
    links = near.link_texts(list(range(51)), pa.array([*texts, texts[20] + " end"], pa.large_string()))
    assert links == [(50, 20)] and len(aligned) == 1


def test_white_space_makes_no_new_text(spark, met):
    words = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(words[:i]) + "\r\n\t \x0b\x0c"[i % 6:] + " " * (i + 1) + " ".join(words[i:])) for i in range(40)]
    found = near.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0} and len(found) == 40
    assert met == []


def test_alignment_equals_a_plain_one():
    rng = random.Random(5)
    for _ in range(300):
        a = [rng.randrange(rng.choice([2, 8, 200])) for _ in range(rng.randint(1, 60))]
        b = [x for x in a if rng.random() < 0.9] + [rng.randrange(9) for _ in range(rng.randint(0, 5))] or [1]
        assert near.words_in_order(np.array(a), np.array(b), 100) == plain_common(a, b)
        band = rng.randint(0, 6)
        assert near.words_in_order(np.array(a), np.array(b), band) <= plain_common(a, b)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, x) for x in range(101, 140)] + [(200, 200), (301, 300)]
    random.Random(1).shuffle(links)
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)} | {300: 300, 301: 300}
    assert found == expected


def test_repeated_rows_missing_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    assert near.near_duplicate_classes(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, "a b"), (1, "a b"), (2, "c d"), (3, "c d"), (3, "e f"), (4, "e f"), (None, "a b"), (5, None), (6, "")]
    found = sorted(near.near_duplicate_classes(spark.createDataFrame(rows, schema)).collect())
    assert [tuple(r) for r in found] == [(1, 1), (2, 2), (3, 2), (4, 2), (5, 5), (6, 5)]
