"""Results for a whole table of documents against plain versions of every exactly defined column."""

import re
import zlib
from collections import Counter, defaultdict

import pytest

from hoopflow.llm import licenses, mixing, quality_model, quality_rules, toxicity
from hoopflow.llm.text import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return {r.doc_id: r for r in read_table(spark, sf001, "documents").collect()}


def plain_rules(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_quality_rules(spark, sf001, documents):
    found = {r.doc_id: r for r in quality_rules.quality_rules(spark, sf001).collect()}
    assert found.keys() == documents.keys()
    for i, r in found.items():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                r.base_failed) == plain_rules(documents[i].text or ""), i
        assert not (r.base_failed and r.kept)


def plain_licenses(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), {label for _, label in places}


def test_license_scan(spark, sf001, documents):
    found = {r.doc_id: r for r in licenses.license_scan(spark, sf001).collect()}
    assert found.keys() == documents.keys()
    for i, r in found.items():
        *numbers, labels = plain_licenses(documents[i].text or "")
        assert [r.n_words, r.n_base, r.first_word, r.last_word] == numbers, i
        assert r.base_labels == ",".join(sorted(labels))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert any(r.n_base for r in found.values())


def plain_targets(sizes):
    """Shares by weight 5, 2, 1, repeating; what exceeds three times a source is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        total = sum(w for s, w in weight.items() if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / total for s in order}
        above = {s for s in order if s not in full and target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


def test_source_mix(spark, sf001, documents):
    found = mixing.source_mix(spark, sf001).collect()
    assert sorted(r.doc_id for r in found) == sorted(documents)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in found:
        source = documents[r.doc_id].source
        assert r.size == len(WORD.findall(documents[r.doc_id].text or "")) and 0 <= r.taken <= 3 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
        largest[source] = max(largest[source], r.size)
    target = plain_targets(sizes)
    for r in found:
        source = documents[r.doc_id].source
        assert r.source_size == sizes[source] and r.target == pytest.approx(target[source])
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in sizes)


@pytest.mark.parametrize("query, limit", [(quality_model.quality_scores, 0.3), (toxicity.toxicity_scores, 0.5)])
def test_classifiers_hold_out_a_fifth(spark, sf001, documents, query, limit):
    found = query(spark, sf001).collect()
    assert sorted(r.doc_id for r in found) == sorted(documents)
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= limit)
