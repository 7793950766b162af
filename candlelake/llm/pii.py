"""Personal data in texts: patterns propose spans, checksums confirm them, context weighs them.

Each kind has a pattern, a check of its numbers where there is one, and a base score. Words
such as "account" or "phone" near a span raise the score; kinds whose pattern also fits
harmless numbers count only with such a word nearby.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.common import cut_spans, documents, keeps_columns, with_result

SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
DIGITS = re.compile("[0-9]+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
WORD = re.compile(r"[^\W\d_]+")
ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
SHORTEST_ACCOUNT = 15
NEAR = 40


def luhn(digits: str) -> bool:
    """The check digit of payment cards: every second digit from the right is doubled."""
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def mod97(account: str) -> bool:
    """The check digits of international bank accounts."""
    account = re.sub(r"\s", "", account)
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """International bank accounts. A short word or number after an account looks like one
    more group of it, so the check digits decide at which group it ends; where they fit no
    end, the next account may start inside what was read."""
    at = 0
    while m := ACCOUNT.search(text, at):
        start, end = m.span()
        while end > start and not mod97(text[start:end]):
            end = text.rfind(" ", start, end)
            if len(text[start:max(start, end)].replace(" ", "")) < SHORTEST_ACCOUNT:
                end = start
        if end > start:
            yield start, end
        at = max(end, start + 1)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ signs, so that long runs of letters cost nothing."""
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        at += 1


def matches(pattern: str, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Leftmost non-overlapping matches whose text passes the check."""
    found = re.compile(pattern)
    return lambda text: (m.span() for m in found.finditer(text) if valid(m[0]))


def digits_between(low: int, high: int) -> Callable[[str], bool]:
    return lambda s: low <= sum(map(len, DIGITS.findall(s))) <= high


def is_card(found: str) -> bool:
    digits = "".join(DIGITS.findall(found))
    return 16 <= len(digits) <= 19 and luhn(digits)


@dataclass(frozen=True)
class Kind:
    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    score: float
    context: frozenset[str]


#: Patterns start at the first digit of a run only, so long numbers are read once.
KINDS = (
    Kind("email", emails, 0.9, frozenset(("email", "mail", "contact", "write"))),
    Kind("ip", matches(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda s: all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255
                                                                              for p in s.split("."))),
         0.7, frozenset(("ip", "address", "server", "host"))),
    Kind("card", matches(r"[0-9](?:[ -]?[0-9])+", is_card), 0.8, frozenset(("card", "visa", "mastercard", "payment"))),
    Kind("phone", matches(r"\+[0-9][ ().0-9-]+[0-9]", digits_between(8, 15)), 0.7,
         frozenset(("phone", "call", "tel", "mobile", "fax"))),
    Kind("iban", accounts, 0.9, frozenset(("iban", "account", "bank", "transfer"))),
    Kind("ssn", matches(r"\b(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b", lambda s: True), 0.3,
         frozenset(("ssn", "social", "security"))),
)


def personal_data(text: str, least: float = 0.5) -> list[dict]:
    """Spans with kind, character offsets and score, by kind, then start. A context word
    within NEAR characters adds 0.3; spans that score below `least` are left out."""
    out = []
    for kind in KINDS:
        for start, end in kind.find(text):
            near = WORD.findall(text[max(0, start - NEAR):start].lower()) + WORD.findall(text[end:end + NEAR].lower())
            score = min(1.0, kind.score + 0.3 * (not kind.context.isdisjoint(near)))
            if score >= least:
                out.append({"kind": kind.name, "start": start, "end": end, "score": score})
    return out


@keeps_columns("personal")
def with_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Add ``personal``, the spans found in each row's text (none for a null text)."""
    return with_result(docs, "personal", SPANS, lambda: lambda batch: [
        personal_data(text or "", least) for text in batch.column("text").to_pylist()])


@keeps_columns()
def without_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """All rows, with personal data cut out of their texts."""
    return cut_spans(with_personal_data(docs, least), "personal")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = with_personal_data(documents(spark, data_dir).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = ["email", "ip", "card", "phone"]
    return found.select(
        "doc_id", *[count(kind) for kind in base],
        F.sha2(joined(F.filter("personal", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        joined(F.col("personal")).alias("spans"), F.transform("personal", lambda s: s["score"]).alias("scores"))
