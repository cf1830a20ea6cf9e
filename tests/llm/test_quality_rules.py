"""Quality rules against a plain count over each text, and on planted junk."""

import random
import re

import pytest

from hoopflow.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(twice))


# Invented prose: a few common words among rare ones.
def prose(seed, n):
    rng = random.Random(seed)
    rare = ["".join(rng.choices("aeioustrnl", k=rng.randint(3, 9))) for _ in range(n)]
    return " ".join(rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.4 else w for w in rare) + "."


ODD = [None, "", " \t\r\n", "one", "a b c a b c", "é è ñ x", "x\n\nx\n \ny\r\nx", "|<>#*$%& \x0b\x0c a", "a\x00b c",
       "same line\nsame line\nsame  line", "w " * 3000, "漢字 仮名 😀 😀 漢字 仮名 😀"]


@pytest.fixture(scope="module")
def judged(spark):
    good = [prose(i, 300) for i in range(150)]
    # Junk made up for the test: shouted text, and symbols after every word.
    junk = [prose(1000, 300).upper().replace(" ", "!! "), prose(1001, 300).replace(" ", "### ")]
    rows = [(i, t, "en" if i % 7 else None, i) for i, t in enumerate(ODD + good + junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, KEPT long").repartition(3)
    return {r.doc_id: r for r in rules.judge(docs).collect()}, ODD + good + junk


def test_counts_match_a_plain_count(judged):
    found, texts = judged
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(found[i][c] for c in rules.COUNTS) == plain_counts(text), i


def test_clean_texts_stay_and_junk_goes(judged):
    found, texts = judged
    assert sorted(i for i in found if found[i].kept) == list(range(len(ODD), len(texts) - 2))


def test_rare_and_missing_languages(spark):
    """Clean texts stay in a language with under a thousandth of all words, and without a language."""
    # Invented second language: other common words.
    def foreign(seed, n):
        swap = {"the": "zij", "of": "wik", "and": "bup", "to": "gom"}
        return " ".join(swap.get(w, w) for w in prose(seed, n).split(" "))

    common = [(i, prose(i, 300), "en") for i in range(100)]
    rare = [(1000 + i, foreign(i, 300), "xx") for i in range(36)]
    unnamed = [(2000, foreign(77, 1200), None), (2001, foreign(78, 1200), "yy"), (2002, prose(79, 1200), None)]
    # Junk made up for the test: symbols after every word.
    junk = [(3000, foreign(80, 1200).replace(" ", "### "), None), (3001, foreign(81, 1200).upper().replace(" ", "!! "), "yy")]
    docs = spark.createDataFrame(common + rare + unnamed + junk, "doc_id long, text string, lang string")
    many = docs.where("lang = 'en'").crossJoin(spark.range(400)).select("doc_id", "text", "lang")
    found = rules.judge(docs.where("lang IS NULL OR lang != 'en'").union(many), ["doc_id"]).where("doc_id >= 1000").collect()
    assert {r.doc_id for r in found if r.kept} == {i for i, _, _ in rare + unnamed}


def test_base_rule_overrides_the_distances(judged):
    found, _ = judged
    for r in found.values():
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert rules.judge(docs).collect() == []


def test_one_long_text_and_repeated_rows(spark):
    text = "\n".join(prose(i, 2000) for i in range(150))
    rows = [(1, text, "en"), (1, text, "en"), (2, prose(5, 200), "en")]
    found = rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert sorted((r.doc_id, r.n_words) for r in found) == [(1, 300000), (1, 300000), (2, 200)]
