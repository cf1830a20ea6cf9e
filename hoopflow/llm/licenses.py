"""Find licence notices in whole texts with ordered signature rules.

Texts are reduced to lower-case words joined by single spaces, so a rule is a
regular expression over words and punctuation never hides a notice.  A rule
runs only on texts that hold its keyword.  Where detections overlap, one that
lies inside another of the same or a higher rank is suppressed: the bare name
of a licence within its name and version, say.

Three exact phrases (``PHRASES``) are always reported, suppressed or not.  A
null or empty text has no words and no labels.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .text import LETTERS, Block, map_texts, read_table

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Licences with versions: label, name, short name, versions.
VERSIONED = [
    ("gpl", "gnu general public license", "gpl", "1 2 3"),
    ("lgpl", "gnu (?:lesser|library) general public license", "lgpl", "2 2.1 3"),
    ("agpl", "(?:gnu )?affero general public license", "agpl", "1 3"),
    ("gfdl", "gnu free documentation license", "gfdl", "1.1 1.2 1.3"),
    ("apache", "apache (?:software )?license", "apache", "1 1.1 2"),
    ("mpl", "mozilla public license", "mpl", "1 1.1 2"),
    ("npl", "netscape public license", "npl", "1 1.1"),
    ("epl", "eclipse public license", "epl", "1 2"),
    ("cpl", "common public license", "cpl", "1"),
    ("ipl", "ibm public license", "ipl", "1"),
    ("cddl", "common development and distribution license", "cddl", "1 1.1"),
    ("eupl", "european union public licen[cs]e", "eupl", "1 1.1 1.2"),
    ("osl", "open software license", "osl", "1 1.1 2 2.1 3"),
    ("afl", "academic free license", "afl", "1.1 1.2 2 2.1 3"),
    ("artistic", "artistic license", "artistic", "1 2"),
    ("zpl", "zope public license", "zpl", "1.1 2 2.1"),
    ("php", "php license", "php", "3 3.01"),
    ("psf", "python software foundation license", "psf", "2"),
    ("apsl", "apple public source license", "apsl", "1 1.1 1.2 2"),
    ("cecill", "cecill free software license agreement", "cecill", "1 1.1 2 2.1"),
    ("ofl", "(?:sil )?open font license", "ofl", "1 1.1"),
    ("lppl", "latex project public license", "lppl", "1 1.1 1.2 1.3"),
    ("rpl", "reciprocal public license", "rpl", "1.1 1.5"),
    ("qpl", "q public license", "qpl", "1"),
    ("upl", "universal permissive license", "upl", "1"),
    ("bsl", "boost software license", "bsl", "1"),
    ("sspl", "server side public license", "sspl", "1"),
    ("busl", "business source license", "busl", "1.1"),
    ("elastic", "elastic license", "elastic", "2"),
    ("odbl", "open database license", "odbl", "1"),
    ("cdla-permissive", "community data license agreement permissive", "cdla permissive", "1 2"),
    ("ms-pl", "microsoft public license", "ms pl", "1"),
    ("ms-rl", "microsoft reciprocal license", "ms rl", "1"),
]
#: What GNU notices say between a licence's name and its version.
PUBLISHED = "(?: as published by the free software foundation(?: either)?)?"
#: Creative Commons terms and how their names are written out.
CC_TERMS = {"by": "attribution", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv(?:ative)?s",
            "by-nc": "attribution non ?commercial", "by-nc-sa": "attribution non ?commercial share ?alike",
            "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s"}
CC_VERSIONS = "1 2 2.5 3 4"
#: Sentences of licence texts, and licences without versions: label, keyword, pattern.
SENTENCES = [
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "mit", "(?:the |under )mit licen[cs]e"),
    ("mit", "mit", "licen[cs]e mit"),
    ("mit-0", "mit", "mit no attribution"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose"),
    ("isc", "isc", "(?:the |under )?isc licen[cs]e"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "neither", "neither the name of .{1,80} nor the names of its contributors may be used"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsd", "bsd", "bsd (?:style )?licen[cs]e"),
    ("0bsd", "bsd", "(?:0bsd|zero clause bsd)"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "what", "do what the fuck you want to public license"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "(?:zlib|libpng|zlib libpng) licen[cs]e"),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty in no event"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "commons", "creative commons (?:cc0|zero)"),
    ("public-domain", "domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("ncsa", "ncsa", "ncsa open source license"),
    ("w3c", "w3c", "w3c software (?:notice and )?license"),
    ("openssl", "openssl", "openssl license"),
    ("postgresql", "postgresql", "postgresql license"),
    ("beerware", "beer", "beer ?ware license"),
    ("proprietary", "reserved", "all rights reserved"),
    ("proprietary", "proprietary", "proprietary and confidential"),
]


class Rule(NamedTuple):
    rank: int
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]


#: Share of certainty that each rank of rule gives: a bare name, a short name with version,
#: a sentence or full name with version, and the latter with "or later".
CERTAINTY = {1: 0.5, 2: 0.8, 3: 0.95, 4: 1.0}


def signature_rules() -> list[Rule]:
    """Every rule, highest rank first."""
    rules = []

    def add(rank: int, label: str, keyword: str, pattern: str) -> None:
        rules.append(Rule(rank, label, keyword.encode(), re.compile(f"(?<![^ ]){pattern}(?![^ ])".encode())))

    def number(version: str) -> str:
        return version.replace(".", " ") + ("" if "." in version else "(?: 0)?")

    for label, name, short, versions in VERSIONED:
        keyword = max(re.sub(r"\(.*?\)\??|\[.*?\]", "|", name).split("|"), key=len).strip()
        add(1, label, keyword, name)
        for version in versions.split():
            named = f"{name}{PUBLISHED}(?: version | v | v| ){number(version)}"
            add(4, f"{label}-{version}-or-later", keyword, f"{named} (?:of the license )?or (?:at your option )?(?:any )?later")
            add(3, f"{label}-{version}", keyword, named)
            add(2, f"{label}-{version}", short, f"{short}(?: version | v| v |v| ){number(version)}")
    for terms, name in CC_TERMS.items():
        short = "cc " + terms.replace("-", " ")
        add(1, f"cc-{terms}", short, short)
        add(1, f"cc-{terms}", "creative commons", f"creative commons {name}")
        for version in CC_VERSIONS.split():
            add(2, f"cc-{terms}-{version}", short, f"{short} {number(version)}")
            add(3, f"cc-{terms}-{version}", "creative commons",
                f"creative commons {name}(?: international| unported| generic)?(?: license)? {number(version)}")
    for label, keyword, pattern in SENTENCES:
        add(3, label, keyword, pattern)
    return sorted(rules, key=lambda rule: -rule.rank)


RULES = signature_rules()
_BY_KEYWORD: dict[bytes, list[int]] = {}
for _place, _rule in enumerate(RULES):
    _BY_KEYWORD.setdefault(_rule.keyword, []).append(_place)
_PHRASE_WORDS = {phrase.encode(): label for phrase, label in PHRASES.items()}


def as_words(block: Block) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The block's lower-case words joined by single spaces, each text's place in it, and its number of words."""
    block.lower()
    inside = LETTERS[block.data]
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    bounds = np.r_[0, np.cumsum(keep)][block.bounds]
    return np.where(inside, block.data, np.uint8(32))[keep].tobytes(), bounds, block.words(LETTERS).counts


def resolve(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Drop detections (rule, start, end) that lie inside another of higher or equal rank.

    Going by start, a detection lies inside an earlier one if that reaches as far.
    """
    kept, furthest = [], dict.fromkeys({RULES[rule].rank for rule, _, _ in found}, -1)
    for rule, start, end in sorted(found, key=lambda x: (x[1], -x[2], -RULES[x[0]].rank, x[0])):
        rank = RULES[rule].rank
        if all(reached < end for other, reached in furthest.items() if other >= rank):
            kept.append((rule, start, end))
        furthest[rank] = max(furthest[rank], end)
    return kept


def _places(joined: bytes, phrase: bytes) -> list[int]:
    return [m.start() for m in re.finditer(rb"(?<![^ ])(?=" + phrase + rb"(?: |$))", joined)]


def scan(block: Block) -> dict[str, np.ndarray | pa.Array]:
    """Phrases, labels and certainty of every text in a block."""
    joined, bounds, n_words = as_words(block)
    ends = bounds.tolist()
    base: dict[int, list[tuple[int, str]]] = {}
    for phrase, label in _PHRASE_WORDS.items():
        for at in _places(joined, phrase):
            text = bisect_right(ends, at) - 1
            if at + len(phrase) <= ends[text + 1]:
                base.setdefault(text, []).append((at, label))
    candidates: dict[int, set[int]] = {}
    for keyword, rules in _BY_KEYWORD.items():
        at = joined.find(keyword)
        while at >= 0:
            text = bisect_right(ends, at) - 1
            candidates.setdefault(text, set()).update(rules)
            at = joined.find(keyword, ends[text + 1])
    size = len(block)
    n_base, first, last = np.zeros(size, np.int64), [None] * size, [None] * size
    base_labels, labels, score = [""] * size, [""] * size, np.zeros(size)
    for text in base.keys() | candidates.keys():
        words = joined[ends[text]:ends[text + 1]]
        found = [(r, m.start(), m.end()) for r in candidates.get(text, ()) for m in RULES[r].pattern.finditer(words)]
        found = resolve(found)
        places = sorted(base.get(text, []))
        own = {label for _, label in places}
        if places:
            n_base[text] = len(places)
            first[text], last[text] = (words.count(b" ", 0, at - ends[text]) for at in (places[0][0], places[-1][0]))
        base_labels[text] = ",".join(sorted(own))
        labels[text] = ",".join(sorted(own | {RULES[r].label for r, _, _ in found}))
        score[text] = max([CERTAINTY[RULES[r].rank] for r, _, _ in found] + [CERTAINTY[2]] * bool(own), default=0.0)
    return {"n_words": n_words, "n_base": n_base, "first_word": pa.array(first, pa.int64()),
            "last_word": pa.array(last, pa.int64()), "base_labels": pa.array(base_labels, pa.string()),
            "labels": pa.array(labels, pa.string()), "score": score}


def find_licenses(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (all by default) with what ``scan`` finds in each text.

    ``first_word`` and ``last_word`` are where the first and last phrase begin.
    """
    return map_texts(docs, docs.columns if keep is None else keep, scan,
                     "n_words long, n_base long, first_word long, last_word long, "
                     "base_labels string, labels string, score double")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return find_licenses(read_table(spark, folder, "documents"), ["doc_id"])
