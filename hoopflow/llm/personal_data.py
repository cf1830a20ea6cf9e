"""Find personal data in texts: patterns propose, checksums confirm, context decides.

Each kind of data has a pattern that proposes spans and a validator that
confirms them: the Luhn sum of card numbers, the remainder by 97 of bank
account and French social security numbers, check letters of identity cards.
A span's score starts from how telling its form is; words nearby raise it
("iban", "phone") or lower it ("version", "order no").

E-mail and IP addresses, card and phone numbers are reported whatever their
score, the other kinds only from ``LEAST_SCORE`` on.  Spans of one kind never
overlap; spans of different kinds may.  Places count code points, the end
excluded.  A null text counts as empty, an empty table gives an empty result,
and repeated rows each get their own spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .text import Block, map_texts, read_table

LEAST_SCORE = 0.5
#: Context words count from so many code points before a span to so many after it.
BEFORE, AFTER = 40, 20
#: How much a word nearby moves a score.
RAISED, LOWERED = 0.3, 0.3

Span = tuple[int, int]

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=[ ]?[A-Z0-9])")
_US_SECURITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_SPANISH_ID = re.compile(r"(?<![A-Za-z0-9])[XYZ0-9][0-9]{7}-?[A-Z](?![A-Za-z0-9])")
_FRENCH_SECURITY = re.compile(r"(?<![0-9])[12](?: ?[0-9]){14}(?! ?[0-9])")
_GERMAN_TAX = re.compile(r"(?<![0-9])[1-9][0-9](?: ?[0-9]{3}){3}(?! ?[0-9])")

#: Length of bank account numbers (IBAN) by country.
ACCOUNT_LENGTHS = {
    "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18,
    "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24,
    "SM": 27, "TR": 26}
#: Check letters of Spanish identity numbers, by the number's remainder by 23.
SPANISH_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def passes_luhn(digits: str) -> bool:
    """Every second digit from the right counts double, less nine where that has two digits."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """An account number's letters count from A = 10, its first four signs come last; the remainder is 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def passes_mod11_10(digits: str) -> bool:
    """The chained check digit of German tax numbers (ISO 7064)."""
    product = 10
    for d in digits[:-1]:
        product = ((int(d) + product) % 10 or 10) * 2 % 11
    return (11 - product) % 10 == int(digits[-1])


def _digits(found: str) -> str:
    return "".join(c for c in found if c in "0123456789")


def emails(text: str) -> Iterator[Span]:
    """Addresses, found from their @ so that long texts without one cost nothing."""
    free = 0
    for domain in _DOMAIN.finditer(text) if "@" in text else ():
        start = domain.start()
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < domain.start():
            free = domain.end()
            yield start, free


def ip_addresses(text: str) -> Iterator[Span]:
    for found in _ADDRESS.finditer(text):
        parts = [part.lstrip("0") for part in found[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield found.span()


def card_numbers(text: str) -> Iterator[Span]:
    for found in _CARD.finditer(text):
        if 13 <= found.end() - found.start() <= 37:
            digits = _digits(found[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                yield found.span()


def phone_numbers(text: str) -> Iterator[Span]:
    for found in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(found[0])) <= 15:
            yield found.span()


def bank_accounts(text: str) -> Iterator[Span]:
    for found in _ACCOUNT.finditer(text):
        length, start = ACCOUNT_LENGTHS.get(found[0][:2], 0), found.start()
        sign = re.compile(rf"[A-Z0-9](?: ?[A-Z0-9]){{{length - 1}}}(?![A-Za-z0-9])").match(text, start) if length else None
        if sign and passes_mod97(sign[0].replace(" ", "")):
            yield sign.span()


def us_social_security(text: str) -> Iterator[Span]:
    for found in _US_SECURITY.finditer(text):
        area, group, serial = found[0].split("-")
        if area not in ("000", "666") and area < "900" and group != "00" and serial != "0000":
            yield found.span()


def spanish_identity(text: str) -> Iterator[Span]:
    for found in _SPANISH_ID.finditer(text):
        number = found[0][:8].translate(str.maketrans("XYZ", "012"))
        if SPANISH_LETTERS[int(number) % 23] == found[0][-1]:
            yield found.span()


def french_social_security(text: str) -> Iterator[Span]:
    for found in _FRENCH_SECURITY.finditer(text):
        digits = _digits(found[0])
        if 97 - int(digits[:13]) % 97 == int(digits[13:]):
            yield found.span()


def german_tax_numbers(text: str) -> Iterator[Span]:
    return (found.span() for found in _GERMAN_TAX.finditer(text) if passes_mod11_10(_digits(found[0])))


@dataclass(frozen=True)
class Kind:
    """``find`` yields confirmed spans; ``form`` is how far their form alone tells personal data."""
    name: str
    find: Callable[[str], Iterator[Span]]
    form: float
    raising: str
    lowering: str = r"example|sample|test"
    always: bool = False

    def score(self, text: str, start: int, end: int) -> float:
        near = f"{text[max(0, start - BEFORE):start]} {text[end:end + AFTER]}"
        score = self.form
        for words, change in ((self.raising, RAISED), (self.lowering, -LOWERED)):
            if re.search(rf"(?<![^\W_])(?:{words})(?![^\W_])", near, re.IGNORECASE):
                score += change
        return round(min(1.0, max(0.0, score)), 3)


#: Kinds in the order in which spans are listed.
KINDS = [
    Kind("email", emails, 0.9, r"e-?mail|mail|contact|write to|kontakt|correo|courriel", always=True),
    Kind("ip", ip_addresses, 0.6, r"ip|address|host|server|client|login|adresse|direcci[oó]n",
         r"version|release|v|section|chapter", always=True),
    Kind("card", card_numbers, 0.7, r"card|visa|mastercard|amex|credit|debit|karte|kreditkarte|tarjeta|carte",
         r"order|invoice|isbn|article|tracking|serial", always=True),
    Kind("phone", phone_numbers, 0.7, r"phone|telephone|tel|call|fax|mobile|telefon|handy|tel[eé]fono|t[eé]l[eé]phone",
         r"order|invoice|score", always=True),
    Kind("iban", bank_accounts, 0.9, r"iban|account|bank|konto|cuenta|compte"),
    Kind("us_ssn", us_social_security, 0.3, r"ssn|social security|social sec"),
    Kind("es_id", spanish_identity, 0.4, r"dni|nie|nif|identidad|identity"),
    Kind("fr_ssn", french_social_security, 0.5, r"nir|s[eé]curit[eé] sociale|num[eé]ro de s[eé]cu|insee"),
    Kind("de_tax", german_tax_numbers, 0.3, r"steuer-?id|steueridentifikationsnummer|steuernummer|idnr|tax"),
]
ALWAYS = [kind.name for kind in KINDS if kind.always]

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def spans_of(text: str, least_score: float = LEAST_SCORE) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of a text's personal data, by kind in the order of ``KINDS``, then by place."""
    found = [(kind, start, end, kind.score(text, start, end)) for kind in KINDS for start, end in kind.find(text)]
    return [(kind.name, start, end, score) for kind, start, end, score in found if kind.always or score >= least_score]


def find_personal_data(docs: DataFrame, keep: list[str] | None = None, least_score: float = LEAST_SCORE) -> DataFrame:
    """Columns ``keep`` (all by default) with ``spans``, an array of (kind, start, end, score).

    A kept column named ``spans`` gives way to the result.
    """
    def scan(block: Block) -> dict[str, pa.Array]:
        return {"spans": pa.array([[dict(zip(("kind", "start", "end", "score"), span)) for span in spans_of(text, least_score)]
                                   for text in block.texts.to_pylist()], _SPANS)}

    return map_texts(docs, docs.columns if keep is None else keep, scan,
                     "spans array<struct<kind: string, start: long, end: long, score: double>>")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of personal data in every document; ``base_sha256`` digests the kinds always reported."""
    found = find_personal_data(read_table(spark, folder, "documents"), ["doc_id"])
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in ALWAYS]
    always = F.filter("spans", lambda s: s["kind"].isin(ALWAYS))
    return found.select("doc_id", *counts, F.sha2(listed(always), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
