"""Read legacy ARC archives.

An archive starts with a version block that names its format.  Version 1 describes each
record in five fields, version 2 in ten; the last is the record's length in bytes.
Archives may be compressed with gzip, as a whole or record by record.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from txnlake.llm.common import CHUNK_BYTES

FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
RECORD_SCHEMA = "archive string, position long, version int, url string, ip string, date string, mime string, block binary, damage string"


class ArcRecord(NamedTuple):
    position: int
    version: int
    url: str
    ip: str
    date: str
    mime: str
    block: bytes
    damage: str | None = None


def archive_stream(content: bytes) -> BinaryIO:
    """The bytes of an archive file, decompressed as they are read if it is a gzip file."""
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def exactly(stream: BinaryIO, length: int) -> bytes:
    data = stream.read(length)
    if len(data) < length:
        raise ValueError(f"the archive ends {length - len(data)} bytes before a record does")
    return data


def whole_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """The records of one archive, without its version block.  URLs may hold spaces, since
    the other fields are counted from the end of the line."""
    version, position = 0, 0
    while line := stream.readline():
        if not line.strip():
            continue
        fields = line.decode("utf-8", "replace").rstrip("\r\n")
        if not version:
            if not fields.startswith("filedesc://"):
                raise ValueError("the archive does not start with a version block")
            version = int(exactly(stream, int(fields.rsplit(" ", 1)[1])).split(None, 1)[0])
            if version not in FIELDS:
                raise ValueError(f"unknown archive version {version}")
            continue
        names = FIELDS[version]
        values = dict(zip(names, fields.rsplit(" ", len(names) - 1), strict=True))
        yield ArcRecord(position, version, values["url"], values["ip"], values["date"], values["mime"],
                        exactly(stream, int(values["length"])))
        position += 1


def read_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """The records of one archive.  Where it is damaged, reading ends with a record that holds
    only its place and the ``damage``, as nothing shows where the next one would begin."""
    position = 0
    try:
        for record in whole_records(stream):
            position = record.position + 1
            yield record
    except (ValueError, IndexError, EOFError, OSError, zlib.error) as error:
        yield ArcRecord(position, 0, "", "", "", "", b"", str(error))


def read_arc(archives: DataFrame) -> DataFrame:
    """Records of archive files (``path``, ``content``), in batches of bounded size.

    ``archive`` is the full path, as archives of different folders may share a name; a record
    with ``damage`` stands for the unreadable rest of its archive.
    """
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), pa.int32(), *[pa.string()] * 4, pa.binary(), pa.string()]
        names = ["archive", *ArcRecord._fields]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows, held = [], 0
                for record in read_records(archive_stream(content.as_py())):
                    rows.append((path.as_py(), *record))
                    held += len(record.block)
                    if held >= CHUNK_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return archives.select("path", "content").mapInArrow(work, RECORD_SCHEMA)
