"""Personal data in texts: patterns propose spans, checks confirm them, context words weigh in.

Addresses, card and phone numbers that pass their check always count. Account
numbers and identity numbers are scored: what the pattern and its check are
worth, plus a bonus for a context word near the span; those below the
threshold are dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.storage import table

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "identity")
ALWAYS = KINDS[:4]
MIN_SCORE = 0.5
CONTEXT_CHARS, CONTEXT_BONUS = 60, 0.4
CONTEXT_WORDS = {
    "email": r"mail|contact",
    "ip": r"\bip\b|address|host|server",
    "card": r"card|visa|credit|pay",
    "phone": r"phone|tel|call|mobile|fax",
    "iban": r"iban|bank|account|konto|compte|cuenta",
    "identity": r"ssn|social security|identity|tax",
}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
#: Characters of an account number, without spaces, by country.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_IDENTITY = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_CONTEXT = {kind: re.compile(words, re.IGNORECASE) for kind, words in CONTEXT_WORDS.items()}
_DIGIT = re.compile("[0-9]")


class Span(NamedTuple):
    """A find: characters start to end (exclusive), and its score."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether a number's last digit is its Luhn check digit."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an account number's check digits leave 1 modulo 97."""
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, without a currency, bank code or other account that follows."""
    m = _IBAN.search(text)
    while m:
        start, end = m.span()
        if length := _IBAN_LENGTHS.get(m[0][:2]):
            solid = [i for i, c in enumerate(m[0], start) if c != " "]
            # A number that ends inside a word is none of that length.
            if len(solid) > length and solid[length] > solid[length - 1] + 1 and mod_97(text[start : solid[length - 1] + 1]):
                end = solid[length - 1] + 1
        if found := mod_97(text[start:end]):
            yield start, end
        m = _IBAN.search(text, end if found else start + 1)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, not overlapping. It starts from each @, so long runs of letters are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        if domain := _DOMAIN.match(text, at):
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
        if start < at:
            yield start, (done := domain.end())
        at = text.find("@", done if start < at else at + 1)


def _proposed(text: str) -> Iterator[tuple[str, int, int, float]]:
    """Spans that pass the check of their kind, with what pattern and check are worth."""
    for start, end in _emails(text) if "@" in text else ():
        yield "email", start, end, 0.9
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            yield "ip", *m.span(), 0.6
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span(), 0.8
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_DIGIT.findall(m[0])) <= 15:
            yield "phone", *m.span(), 0.6
    for start, end in _accounts(text):
        yield "iban", start, end, 0.8
    for m in _IDENTITY.finditer(text):
        yield "identity", *m.span(), 0.3


def spans(text: str | None) -> list[Span]:
    """Personal data in a whole text, by start, then kind. A null or empty text has none."""
    found = []
    for kind, start, end, score in _proposed(text or ""):
        near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
        score = min(1.0, score + CONTEXT_BONUS * bool(_CONTEXT[kind].search(near)))
        if kind in ALWAYS or score >= MIN_SCORE:
            found.append(Span(kind, start, end, score))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def redacted(text: str | None) -> str | None:
    """The text with every span of personal data replaced by its kind in angle brackets; overlapping spans become one."""
    if text is None:
        return None
    out, done = [], 0
    for s in spans(text):
        if s.start >= done:
            out += [text[done : s.start], f"<{s.kind}>"]
        done = max(done, s.end)
    return "".join([*out, text[done:]])


def _find(text: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    return pa.array([[s._asdict() for s in spans(t)] for t in text.to_pylist()], kind)


def _redact(text: pa.Array) -> pa.Array:
    return pa.array([redacted(t) for t in text.to_pylist()], pa.string())


def find_personal_data(text: Column) -> Column:
    """Spans of personal data of each text, as structs of kind, start, end and score, in text order."""
    return F.arrow_udf(_find, "array<struct<kind: string, start: long, end: long, score: double>>")(text)


def without_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with personal data in the text replaced by its kind."""
    return docs.withColumn(text_col, F.arrow_udf(_redact, "string")(F.col(text_col).cast("string")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much personal data it holds and where, as counts and lists of kind:start:end."""

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = table(spark, folder, "documents").select("doc_id", find_personal_data(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ALWAYS),
        F.sha2(listed(of(*ALWAYS)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
