"""A plain-Python reading of landing CSV text, to check the Spark ingest against."""

from __future__ import annotations

import csv
import datetime as dt
import re

from txnlake.schema import TRANSACTION_FIELDS

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DOUBLE_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DATE_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
TIMESTAMP_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def split(line: str) -> list[str]:
    return next(csv.reader([line], quotechar='"', doublequote=True))

BLANKS = "".join(map(chr, range(33)))


def convert(value: str | None, sql_type: str):
    if value is None or value == "":
        return None
    if sql_type == "STRING":
        return value
    if sql_type in ("INT", "BIGINT"):
        if not INT_RE.match(value):
            return None
        n = int(value)
        bound = 2 ** 31 if sql_type == "INT" else 2 ** 63
        return n if -bound <= n < bound else None
    if sql_type == "DOUBLE":
        # the reader's number parsing trims surrounding white space and control characters,
        # and takes a trailing d or f type letter
        text = value.strip(BLANKS)
        text = text[:-1] if text[-1:] in ("d", "D", "f", "F") else text
        return float(text) if DOUBLE_RE.match(text) else None
    if sql_type == "DATE":
        if not DATE_RE.match(value):
            return None
        try:
            return dt.datetime.strptime(value, "%Y-%m-%d").date()
        except ValueError:
            return None
    if sql_type == "TIMESTAMP":
        if not TIMESTAMP_RE.match(value):
            return None
        try:
            return dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    raise ValueError(sql_type)


def data_lines(text: str, header: bool) -> list[str]:
    if text.startswith("﻿"):
        text = text[1:]
    out = []
    for line in text.split("\n"):
        line = line[:-1] if line.endswith("\r") else line
        if line.strip(BLANKS):
            out.append(line)
    return out[1:] if header else out


def parse_file(text: str, source_file: str, header: bool = True) -> list[tuple]:
    rows = []
    for line in data_lines(text, header):
        fields = split(line)
        values = [convert(fields[i] if i < len(fields) else None, t)
                  for i, (_, t) in enumerate(TRANSACTION_FIELDS)]
        rows.append(tuple(values) + (source_file,))
    return rows


def fits(value: str, sql_type: str) -> bool:
    """Strict form of a clean field: a plain decimal number for DOUBLE, without a type letter."""
    if sql_type == "DOUBLE":
        return bool(DOUBLE_RE.match(value.strip(BLANKS)))
    return convert(value, sql_type) is not None


def bad_fields(line: str) -> tuple[int, list[str]]:
    fields = split(line)
    bad = [name for (name, t), v in zip(TRANSACTION_FIELDS, fields)
           if v != "" and t != "STRING" and not fits(v, t)]
    return len(fields), bad
