"""Finds personal data by anchors: an Aho-Corasick automaton marks the few places where it can
stand, and a parser for each kind expands them to both sides and checks what it finds.

========  ==============================================================================
email     at-sign with a local part before it and a domain of two labels or more behind it
ip        four numbers up to 255 with dots between them
card      14 to 19 digits, single spaces or hyphens allowed, with a valid Luhn check digit
phone     plus sign and 10 to 15 digits with spaces, dots, hyphens or brackets
login     user name and password in an address, as in ``scheme://user:password@host``
account   digits or a valid IBAN behind a cue word such as ``account`` or ``IBAN``
secret    value with a digit behind ``password =``, ``token:`` and the like
========  ==============================================================================

Matches of one kind never overlap; those of different kinds may.  What fails a check is dropped
as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import chunks, documents

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account", "secret")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGITS = "0123456789"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://([^\s/?#@:]{1,256}+:[^\s/?#@]{1,256}+)@")

ACCOUNT_CUES = ("account", "acct", "konto", "kontonummer", "compte", "cuenta", "iban")
SECRET_CUES = ("token", "secret", "password", "passwd", "api_key", "apikey", "api key", "access key")
NAMED_NUMBER = re.compile(r"(?:[ \t]{0,4}(?:no|nr|number|num)\b\.?)?[ \t]{0,4}[:=#]?[ \t]{0,4}([0-9](?:[ -]?[0-9]){5,}+)(?![A-Za-z0-9])", re.IGNORECASE)
NAMED_IBAN = re.compile(r"[ \t]{0,4}[:=#]?[ \t]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+)")
NAMED_SECRET = re.compile(r"""["']?[ \t]{0,4}[:=][ \t]{0,4}["']?([^\s"']{8,512}+)""")

# A match: its start, its end and whether it passes the checks.
Match = tuple[int, int, bool]


def luhn(digits: str) -> bool:
    """Whether the last digit fits the others: every second one from the right counts twice."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def email(text: str, at: int, floor: int) -> Match | None:
    start = at
    while start > floor and text[start - 1] in LOCAL:
        start -= 1
    domain = DOMAIN.match(text, at) if start < at else None
    return domain and (start, domain.end(), True)


def ip(text: str, at: int, floor: int) -> Match | None:
    start = at
    while start > floor and text[start - 1] in DIGITS:
        start -= 1
    found = ADDRESS.match(text, start)
    if not found:
        return None
    parts = [part.lstrip("0") or "0" for part in found.groups()]
    return *found.span(), all(len(part) <= 3 and int(part) <= 255 for part in parts)


def digits_of(found: re.Match) -> str:
    return re.sub("[^0-9]", "", found[0])


def card(text: str, at: int, floor: int) -> Match | None:
    found = NUMBER.match(text, at)
    digits = digits_of(found)
    return *found.span(), 14 <= len(digits) <= 19 and luhn(digits)


def phone(text: str, at: int, floor: int) -> Match | None:
    found = PHONE.match(text, at)
    return found and (*found.span(), 10 <= len(digits_of(found)) <= 15)


def login(text: str, at: int, floor: int) -> Match | None:
    found = LOGIN.match(text, at)
    return found and (*found.span(1), True)


def named_account(text: str, cue_end: int, floor: int) -> Match | None:
    number = NAMED_NUMBER.match(text, cue_end)
    if number:
        return *number.span(1), True
    iban = NAMED_IBAN.match(text, cue_end)
    if not iban:
        return None
    # Capital letters may follow the number; the longest valid beginning counts.
    start, end = iban.span(1)
    while end - start >= 15:
        code = text[start:end].replace(" ", "")
        whole = not text[end:end + 1].isalnum() and text[end - 1] != " "
        if whole and 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
            return start, end, True
        end -= 1
    return None


def named_secret(text: str, cue_end: int, floor: int) -> Match | None:
    found = NAMED_SECRET.match(text, cue_end)
    return found and (*found.span(1), any(c in DIGITS for c in found[1]))


def anchors() -> ahocorasick.Automaton:
    """Strings that every match of a kind contains, each with its length, whether parsing
    starts at its end, and for which kinds which parser reads on from there."""
    parsers: dict[str, tuple[bool, list[tuple[str, Callable]]]] = {
        "@": (False, [("email", email)]), "://": (False, [("login", login)])}
    for a in DIGITS:
        parsers[f"+{a}"] = False, [("phone", phone)]
        for b in DIGITS:
            parsers[f"{a}.{b}"] = False, [("ip", ip)]
            for between in ("", " ", "-"):
                parsers[a + between + b] = False, [("card", card)]
    for cues, kind, parser in ((ACCOUNT_CUES, "account", named_account), (SECRET_CUES, "secret", named_secret)):
        for cue in cues:
            for written in {cue, cue.capitalize(), cue.upper()}:
                parsers[written] = True, [(kind, parser)]
    automaton = ahocorasick.Automaton()
    for anchor, (behind, readers) in parsers.items():
        automaton.add_word(anchor, (0 if behind else len(anchor), readers))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """Start, end (exclusive) and kind of all personal data in ``text``, in code points."""
    done = dict.fromkeys(KINDS, 0)
    found = []
    for last, (back, readers) in automaton.iter(text):
        at = last + 1 - back
        for kind, parser in readers:
            if at < done[kind]:
                continue
            match = parser(text, at, done[kind])
            if match:
                start, end, valid = match
                done[kind] = end
                if valid:
                    found.append((start, end, kind))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: an array of ``kind``, ``start`` and ``end``
    (exclusive, in code points), by start, then by kind in the order above.

    Reads whole texts of any length; NULL and empty ones have no spans.  Rows are read on their
    own, so repeated ones come out as often.
    """
    fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for part in chunks([len(t.as_buffer()) if t.is_valid else 0 for t in texts]):
                spans = [[{"kind": kind, "start": start, "end": end} for start, end, kind in
                          find_spans((texts[i].as_py() or b"").decode("utf-8", "replace"), automaton)]
                         for i in range(part.start, part.stop)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part], pa.array(spans, pa.list_(pa.struct(fields)))],
                                                 names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, spans array<struct<kind: string, start: int, end: int>>")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each stretch of personal data replaced by its kind in angle brackets;
    stretches that overlap become one, named after the first."""
    step = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))

    def add(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] >= state["at"],
                      F.struct(F.concat(state["kept"], before, F.lit("<"), span["kind"], F.lit(">")).alias("kept"), span["end"].alias("at"))) \
                .otherwise(F.struct(state["kept"].alias("kept"), F.greatest(state["at"], span["end"]).alias("at")))

    return F.aggregate(spans, step, add, lambda state: F.concat(state["kept"], F.substring(text, state["at"] + 1, F.length(text))))


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the base kinds, a digest of their places, and
    all places as text."""
    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def as_text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return personal_data(documents(spark, data_dir)).select(
        "doc_id", *counts, F.sha2(as_text(of(*BASE_KINDS)), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
