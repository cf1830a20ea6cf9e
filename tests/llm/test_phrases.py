"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hoopflow.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, least, covered=100, top=2000):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:i + k])) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    frequent = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    dropped = {(lang, w[i:j]) for (lang, w), b in frequent.items() for i in range(len(w)) for j in range(i + 2, len(w) + 1)
               if j - i < len(w) and 100 * b >= covered * f[lang, w[i:j]]}
    found = {}
    for (lang, w), a in frequent.items():
        if (lang, w) not in dropped:
            cuts = [(1000 * a * n[lang] // (f[lang, w[:k]] * f[lang, w[k:]]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), f[lang, w[:k]], f[lang, w[k:]], n[lang]))
    return sorted((lang, i + 1, p.decode(), -a, l, r, m, -s) for lang, rows in found.items()
                  for i, (s, a, p, l, r, m) in enumerate(sorted(rows)[:top]))


# Invented texts over few words, with odd characters between and within them.
@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    vocabulary = ["the", "of", "New", "york", "é", "naïve", "x\x00y", "a-b", "\x0e", "漢字", "😀", "tok"] + [f"w{i}" for i in range(60)]
    glue = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\x0b", "\xa0", "!"]
    texts = ["".join(rng.choice(vocabulary[:8] if rng.random() < 0.7 else vocabulary) + rng.choice(glue) for _ in range(rng.randint(0, 90)))
             for _ in range(700)]
    texts += ["same words again and again here"] * 40 + [None, "", " \t\n", ".", "one"] + ["la " * 3000]
    return [(rng.choice(["en", "en", "de", None]), t) for t in texts]


@pytest.mark.parametrize("least, covered, top", [(20, 100, 2000), (5, 60, 50)])
def test_collocations_match_a_plain_count(spark, rows, least, covered, top):
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, W1 int").repartition(5)
    found = phrases.collocations(docs, least, covered, top).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, least, covered, top)


def test_shared_cells_change_nothing(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(lang or phrases.UNKNOWN, text) for lang, text in rows], "lang string, text string")
    frequent = phrases.frequent_cells(docs, 20)
    assert 0 < frequent.any(axis=1).sum() and frequent.mean() < 1
    monkeypatch.setattr(phrases, "frequent_cells", lambda docs, least: frequent | 255)
    found = phrases.collocations(docs, 20).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 20)


def test_scores_beyond_64_bits(spark):
    big = 3_000_000_000_000
    counts = spark.createDataFrame([(big, big + 7, big - 1, big - 3)], "a long, n long, l long, r long")
    score = counts.select(F.expr("CAST(1000 AS DECIMAL(38, 0)) * a * n div (CAST(l AS DECIMAL(38, 0)) * r)")).first()[0]
    assert score == 1000 * big * (big + 7) // ((big - 1) * (big - 3))


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
