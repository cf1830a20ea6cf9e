"""Personal data against plain patterns, and checksums on made-up numbers."""

import hashlib
import random
import re
import time

import pytest

from hoopflow.llm import personal_data as pii

PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(re.sub(r"\D", "", t)) <= 19 and luhn(re.sub(r"\D", "", t))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.sub(r"\D", "", t)) <= 15),
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, (pattern, holds) in PLAIN.items()
            for m in re.finditer(pattern, text or "") if holds(m[0])]


# Every address, number and account in this file is made up for the test.
ODD = [None, "", "  \n", "a@b", "a@b.c", "@b.c@d.e", "a@b.c_d@e.f", "x..@-.-", "é.a@b.c😀 1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1",
       "001.002.003.0004", "1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1112", "4111  1111 1111 1111", "+1 (555) 010-9999.",
       "+1 2 3", "+12345678901234567890", "+1+12345678 9(", "mail a@b.co or c@d.org, +44 20 7946 0000 / 10.0.0.1", "0" * 13, "7" * 5000]


def test_lasting_kinds_match_plain_patterns():
    rng = random.Random(5)
    made = ["".join(rng.choices(["1", "4", "23", ".", ".", "@", "+", "-", " ", "(", ")", "a", "é", "25", "_", "%", "00"],
                                k=rng.randint(1, 60))) for _ in range(20000)]
    for text in ODD + made:
        found = [s[:3] for s in pii.spans_of(text or "") if s[0] in pii.ALWAYS]
        assert found == plain_spans(text), text


@pytest.mark.parametrize("text, expected", [
    ("IBAN DE89 3704 0044 0532 0130 00 BIC", ["iban"]), ("GB29NWBK60161331926819", ["iban"]), ("DE88370400440532013000", []),
    ("XX29NWBK60161331926819", []), ("social security 123-45-6789", ["us_ssn"]), ("part 123-45-6789", []),
    ("ssn 000-45-6789", []), ("DNI 12345678Z", ["es_id"]), ("DNI 12345678A", []), ("NIE X1234567L", ["es_id"]),
    ("Steuer-ID 86 095 742 719", ["de_tax"]), ("Steuer-ID 86 095 742 718", []), ("NIR 2 55 08 14 168 025 38", ["fr_ssn"]),
    ("NIR 2 55 08 14 168 025 39", [])])
def test_checksums_and_context_decide_on_other_kinds(text, expected):
    assert [s[0] for s in pii.spans_of(text) if s[0] not in pii.ALWAYS] == expected


def test_words_nearby_move_the_score():
    score = {words: pii.spans_of(f"{words} 10.20.30.40")[0][3] for words in ("", "server", "version", "versions")}
    assert score["version"] < score[""] == score["versions"] < score["server"]


def test_long_texts_take_time_in_proportion():
    started = time.perf_counter()
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "+1 " * 700_000, "a@" * 1_000_000, "a@b.c " * 100_000):
        pii.spans_of(text)
    assert time.perf_counter() - started < 30


def test_table_of_documents(spark, tmp_path):
    rows = [(i, text, 1) for i, text in enumerate(ODD)] + [(3, "a@b.c", 1), (None, "a@b.c", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, SPANS int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = pii.personal_data(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    texts = {i: text for i, text in enumerate(ODD)}
    for r in found:
        if r.doc_id is not None and r.doc_id != 3:
            spans = plain_spans(texts[r.doc_id])
            joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
            assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
            assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == kind for k, _, _ in spans) for kind in PLAIN)
            assert r.spans.startswith(joined)
    assert pii.find_personal_data(docs.limit(0)).collect() == []
    assert pii.find_personal_data(docs).columns == ["doc_id", "text", "spans"]
