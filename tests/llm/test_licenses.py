"""Licence detection against a plain search over words, and on written notices."""

import random
import re
import time

import pytest

from hoopflow.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_scan(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


# Notices and near misses made up for the test, with the labels each must give.
NOTICES = [
    (None, ""), ("", ""), ("   \n", ""), ("no notice here", ""),
    ("Released under the MIT License.", "mit"),
    ("under the\nMIT\tlicense under the mit license", "mit"),
    ("under the mit licenses", ""),
    ("Apache License, Version 2.0", "apache-2"),
    ("apache license version 20", "apache"),
    ("CC-BY-NC", "cc-by-nc"),
    ("CC BY-NC-SA 4.0", "cc-by-nc,cc-by-nc-sa-4"),
    ("cc by ncé", "cc-by"),
    ("GNU General Public License version 3 or later", "gpl-3-or-later"),
    ("GNU General Public License v2.0", "gpl-2"),
    ("GPLv3 and LGPL-2.1", "gpl-3,lgpl-2.1"),
    ("the GNU General Public License", "gpl"),
    ("GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or\n"
     "(at your option) any later version.", "gpl-2-or-later"),
    ("GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, "
     "or (at your option) any later version.", "lgpl-2.1-or-later"),
    ("GNU Affero General Public License as published by the Free Software Foundation, version 3.", "agpl-3"),
    ("Creative Commons Attribution-ShareAlike 4.0", "cc-by-sa-4"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", "mit"),
    ("é MIT ñ under the MIT license 漢字 cc by nc", "cc-by-nc,mit"),
    ("cc by", "cc-by"), ("nc", ""), ("x " * 200000 + "cc by nc", "cc-by-nc"),
]


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, t, "x") for i, (t, _) in enumerate(NOTICES)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string").coalesce(1)
    return {r.doc_id: r for r in licenses.find_licenses(docs).collect()}


def test_phrases_match_a_plain_search(found):
    for i, (text, _) in enumerate(NOTICES):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_scan(text), text


def test_labels(found):
    assert {i: found[i].labels for i in found} == {i: labels for i, (_, labels) in enumerate(NOTICES)}
    assert all((found[i].score > 0) == bool(labels) for i, (_, labels) in enumerate(NOTICES))


def test_keywords_occur_in_what_their_rules_match():
    assert len(licenses.RULES) > 200
    for label, name, short, _ in licenses.VERSIONED:
        plain = re.sub(r"\(\?:(\w[\w ]*?)(?:\|[^)]*)?\)\??|\[(.)[^]]*\]", lambda m: (m[1] or m[2]), name)
        assert any(r.keyword.decode() in plain and r.pattern.search(plain.encode()) for r in licenses.RULES
                   if r.label == label), name


def test_empty_table(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_detections_inside_others_go_in_time_in_proportion():
    def plain(found):
        kept = []
        for rule, start, end in sorted(found, key=lambda x: (-licenses.RULES[x[0]].rank, x[1] - x[2], x)):
            if not any(a <= start and end <= b for _, a, b in kept):
                kept.append((rule, start, end))
        return sorted(kept)

    rng = random.Random(2)
    for _ in range(500):
        starts = [rng.randrange(30) for _ in range(rng.randint(0, 25))]
        found = list({(rng.randrange(len(licenses.RULES)), a, a + rng.randint(1, 12)) for a in starts})
        assert sorted(licenses.resolve(found)) == plain(found)
    started = time.perf_counter()
    assert len(licenses.resolve([(0, 10 * i, 10 * i + 5) for i in range(200_000)])) == 200_000
    assert time.perf_counter() - started < 10
