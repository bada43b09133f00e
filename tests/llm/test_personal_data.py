"""Personal data: the spans found from anchors against a plain search with patterns, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from txnlake.llm.personal_data import BASE_KINDS, anchors, find_spans, luhn, masked, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_search(text: str) -> list[tuple[int, int, str]]:
    """Base kinds by searching the whole text for each pattern in turn."""
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            valid = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else False,
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if valid:
                found.append((*match.span(), kind))
    return sorted(found, key=lambda span: (span[0], BASE_KINDS.index(span[2])))


@pytest.mark.parametrize("alphabet", ["12.", "1.@a", "+1 ().-", "0123456789 -", "a@.-1+ é\n", "4 2-.+@x5"])
def test_base_kinds_equal_a_plain_search(alphabet):
    rnd, automaton = random.Random(alphabet), anchors()
    for _ in range(3000):
        text = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 60)))
        assert [s for s in find_spans(text, automaton) if s[2] in BASE_KINDS] == plain_search(text), text


def found_in(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for start, end, kind in find_spans(text, anchors())]


def test_luhn():
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_kinds_beyond_the_base():
    # All of these are made up.
    assert found_in('see ftp://jo:pa55word@files/x') == [("login", "jo:pa55word")]
    assert found_in('token = "0a1b2c3d4e5f"; Password: hunter2hunter2') == [("secret", "0a1b2c3d4e5f"), ("secret", "hunter2hunter2")]
    assert found_in("ACCOUNT no. 12 345-678, paid") == [("account", "12 345-678")]
    assert found_in("IBAN GB82 WEST 1234 5698 7654 32 THANKS") == [("account", "GB82 WEST 1234 5698 7654 32")]


def test_clean_text_has_none():
    assert found_in("In 2024, 3 of 4.0 accounts @ 12:30 used tokens; version 1.2.3, see https://example.org/a?b=c. "
                    "Password rules apply. The secret: patience, and 1 000 000 tries. a@b "
                    "Order 4111111111111112 arrived.") == []


def test_rows_of_any_kind(spark):
    """NULL, empty, blank and very long texts, repeated rows, clashing columns, an empty table."""
    long_text = "x" * 5_000_000 + " ann@example.org " + "7" * 100_000
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n", "a"), (4, "é ann@example.org", "a"), (4, "é ann@example.org", "a"), (5, long_text, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = sorted((r.doc_id, [tuple(s) for s in r.spans]) for r in personal_data(docs).collect())
    assert found == [(1, []), (2, []), (3, []), (4, [("email", 2, 17)]), (4, [("email", 2, 17)]), (5, [("email", 5_000_001, 5_000_016)])]
    assert personal_data(docs.limit(0)).count() == 0


def test_masked_text(spark):
    text = "é ann@example.org or +1 (017) 555-7713."
    docs = spark.createDataFrame([(1, text), (2, "nothing")], "doc_id long, text string")
    rows = docs.join(personal_data(docs), "doc_id").select(masked(F.col("text"), F.col("spans"))).collect()
    assert {r[0] for r in rows} == {"é <email> or <phone>.", "nothing"}
