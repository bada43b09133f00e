"""Text checks: normalised labels, card numbers and header lines loaded as data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlake.schema import STRING_TRANSACTION_COLUMNS, TYPED_TRANSACTION_COLUMNS

# anchored with \z: Java's $ would also accept a trailing line terminator
CARD_NUMBER_PATTERN = r"^[0-9]{12,19}\z"


def normalized_text(text: Column) -> Column:
    """Lower-cased text with leading and trailing white space removed, both by Unicode rules
    (no-break and other wide spaces count as white space)."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def valid_card_number(cc_num: Column) -> Column:
    """True for 12 to 19 ASCII digits and nothing else; NULL is not valid."""
    return F.coalesce(cc_num.rlike(CARD_NUMBER_PATTERN), F.lit(False))


def is_header_row() -> Column:
    """A header line read as data: each text column holds its own name, the rest NULL."""
    cond = F.lit(True)
    for name in STRING_TRANSACTION_COLUMNS:
        cond = cond & F.coalesce(F.col(name) == F.lit(name), F.lit(False))
    for name in TYPED_TRANSACTION_COLUMNS:
        cond = cond & F.col(name).isNull()
    return cond
