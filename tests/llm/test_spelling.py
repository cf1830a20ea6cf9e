"""Spelling variants against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from hoopflow.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts, dominance=10):
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= dominance * counts[w] else None
    rows = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return rows


# Invented words over few letters, so that many are one letter apart.
@pytest.fixture(scope="module")
def counts():
    rng = random.Random(3)
    words = {"".join(rng.choices("abéÿ", k=rng.randint(7, 9))) for _ in range(1500)} | {"x" * 40, "x" * 41, "x" * 39 + "y", "z" * 3000}
    return {w: rng.choice([2, 3, 25, 25, 300, 4000, 50000]) for w in words}


@pytest.mark.parametrize("most_blocks", [spelling.FILTER_BLOCKS, 128])
def test_variants_match_a_comparison_of_all_pairs(spark, counts, most_blocks):
    vocabulary = spark.createDataFrame([(w, n, 0) for w, n in counts.items()] + [(None, 5, 0), ("x" * 40, None, 0)],
                                       "word string, n long, FORM int")
    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(vocabulary, most_blocks=most_blocks).collect()}
    assert found == plain_variants(counts)


def test_chain_of_forms_ends_at_the_root(spark):
    rows = [("aaaaaaa", 2), ("aaaaaab", 20), ("aaaaabb", 200), ("aaaabbb", 2000), ("aaabbbb", 20000), ("aabbbbb", 200000)]
    found = {r.word: r.root for r in spelling.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert set(found.values()) == {"aabbbbb"}


def test_runs_of_letters(spark):
    texts = [None, "", "Abcdefg abcdef", "ÀBCDEFGÿ1ABCDEFGH", "straßenbahn×÷x", "a" * 100000, "naïveté-naïveté", "İstanbulX"]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, WORD string")
    found = sorted((r.doc_id, r.word) for r in spelling.letter_runs(docs).collect())
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert found == sorted((i, w.translate(low)) for i, t in enumerate(texts)
                           for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)


def test_empty_vocabulary(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_filter_rounds_hold_every_word_within_the_bound():
    sizes = {7: 1000, 8: 10, 9: 70000, 12: 1}
    rounds = spelling._rounds(sizes, 1 << 10)
    assert all(sum(s[3] for s in shards) <= 1 << 10 for shards in rounds)
    assert {s[0] for shards in rounds for s in shards} == set(sizes)
    assert all(s[3] & (s[3] - 1) == 0 for shards in rounds for s in shards)
    for length, n in sizes.items():
        own = [s for shards in rounds for s in shards if s[0] == length]
        assert [s[1] for s in own] == list(range(own[0][2]))
        assert n / own[0][2] / own[0][3] <= 2 * spelling.WORDS_PER_BLOCK


def test_filter_has_few_false_hits():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2 ** 64, 20000, dtype=np.uint64)
    blocks = np.zeros(8192, np.uint64)
    for shift in (40, 46, 52, 58):
        np.bitwise_or.at(blocks, keys & np.uint64(8191), np.uint64(1) << ((keys >> np.uint64(shift)) & np.uint64(63)))
    assert spelling.may_hold(blocks, keys).all()
    assert spelling.may_hold(blocks, rng.integers(0, 2 ** 64, 200000, dtype=np.uint64)).mean() < 0.01
