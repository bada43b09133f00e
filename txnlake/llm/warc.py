"""Convert ARC records to WARC archives, and read WARC archives.

A record's identifier is made from its place in its archive, its timestamp from the ARC date,
its type from the mark of duplicates, and its digests from its bytes, so converting the same
archives again gives the same records.  Of captures with equal payloads the earliest is a
``response``; later ones are ``revisit`` records, which keep the protocol's headers and
refer to the earliest.  Small payloads are stored again, as a reference takes as much room.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.arc import archive_stream, exactly, read_arc
from txnlake.llm.common import CHUNK_BYTES, spread_join

MIN_REVISIT_BYTES = 100
HEADERS_END = b"\r\n\r\n"
RECORD_SEPARATOR = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WARC_SCHEMA = "headers map<string,string>, block binary"


def record_id(archive: Column, position: Column) -> Column:
    """A UUID made from a record's place, as ``urn:uuid:...`` in angle brackets."""
    digest = F.md5(F.concat_ws("/", archive, position))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-8$3-8$4-$5"),
                    F.lit(">"))


def described(records: DataFrame) -> DataFrame:
    """ARC records with the identifier, timestamp, payload length and digests of WARC.  The
    payload is what follows the protocol's headers, or the whole block without any."""
    is_http = F.substring("block", 1, 5) == F.lit(b"HTTP/")
    split = F.when(is_http, F.position(F.lit(HEADERS_END), F.col("block"))).otherwise(0)
    headers_length = F.when(split > 0, split + 3).otherwise(0)
    body = F.expr("substring(block, headers_length + 1)")
    return (records.withColumn("is_http", is_http).withColumn("headers_length", headers_length)
                   .withColumn("record_id", record_id(F.col("archive"), F.col("position")))
                   .withColumn("time", F.regexp_replace("date", r"^(....)(..)(..)(..)(..)(..).*$", "$1-$2-$3T$4:$5:$6Z"))
                   .withColumn("payload_length", (F.length("block") - F.col("headers_length")).cast("long"))
                   .withColumn("payload_digest", F.sha2(body, 256)))


def find_revisits(captures: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Captures whose payload an earlier one holds: ``record_id`` and ``original``, a struct
    of the earliest one's ``time``, ``url`` and ``record_id``."""
    large = (captures.where(F.col("is_http") & (F.col("payload_length") >= min_bytes))
                     .select("payload_digest", F.struct("time", "url", "record_id").alias("capture")))
    originals = (large.groupBy("payload_digest").agg(F.min("capture").alias("original"), F.count(F.lit(1)).alias("n"))
                      .where(F.col("n") > 1).drop("n"))
    return (spread_join(large, originals, ["payload_digest"], F.col("capture.record_id"))
            .where(F.col("capture.record_id") != F.col("original.record_id"))
            .select("capture.record_id", "original"))


def warc_records(records: DataFrame) -> DataFrame:
    """ARC records as the bytes of WARC records, in a column ``record`` without the
    separator that follows each.

    Blocks that begin as HTTP are responses, or revisits of an equal payload.  A name server's
    answer is a response of its own type, and what came by another protocol a resource.
    """
    captures = described(records)
    revisits = find_revisits(captures.select("is_http", "payload_digest", "payload_length", "time", "url", "record_id"))
    revisit, is_dns = F.col("original").isNotNull(), F.lower("url").startswith("dns:")
    block = F.when(revisit, F.expr("substring(block, 1, headers_length)")).otherwise(F.col("block"))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").when(F.col("is_http") | is_dns, "response").otherwise("resource")),
        ("WARC-Record-ID", F.col("record_id")),
        ("WARC-Date", F.col("time")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-IP-Address", F.col("ip")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        ("WARC-Payload-Length", F.col("payload_length")),
        ("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2("stored", 256))),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.col("original.record_id")),
        ("WARC-Refers-To-Target-URI", F.col("original.url")),
        ("WARC-Refers-To-Date", F.col("original.time")),
        ("Content-Type", F.when(F.col("is_http"), "application/http; msgtype=response").when(is_dns, "text/dns").otherwise(F.col("mime"))),
        ("Content-Length", F.length("stored")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields]
    head = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"))
    return (captures.join(revisits, "record_id", "left").withColumn("stored", block)
                    .select(F.concat(head.cast("binary"), F.col("stored")).alias("record")))


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str) -> DataFrame:
    """Convert the ARC archives of a folder to gzip-compressed WARC archives in another.

    Damaged archives are converted as far as they can be read; returned are the places where
    that ended: ``archive``, ``position`` (records before it) and ``damage``.
    """
    found = read_arc(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(arc_path))
    # The text writer puts out bytes as they are.
    (warc_records(found.where("damage IS NULL")).select(F.col("record").cast("string")).write
            .option("lineSep", RECORD_SEPARATOR).option("compression", "gzip").text(warc_path))
    return found.where("damage IS NOT NULL").select("archive", "position", "damage")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC archives of a folder: ``headers`` (names in lower case) and
    ``block``.  A file is read by one task, in batches of bounded size."""
    def batch_of(headers: list[dict], blocks: list[bytes]) -> pa.RecordBatch:
        maps = pa.array([list(h.items()) for h in headers], pa.map_(pa.string(), pa.string()))
        return pa.RecordBatch.from_arrays([maps, pa.array(blocks, pa.binary())], names=["headers", "block"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                stream, headers, blocks, held = archive_stream(content.as_py()), [], [], 0
                while line := stream.readline():
                    if not line.startswith(b"WARC/"):
                        raise ValueError(f"no WARC record at {line[:40]!r}")
                    fields = {}
                    while line := stream.readline().rstrip(b"\r\n"):
                        name, _, value = line.decode().partition(":")
                        fields[name.lower()] = value.strip()
                    headers.append(fields)
                    blocks.append(exactly(stream, int(fields["content-length"])))
                    exactly(stream, len(RECORD_SEPARATOR))
                    held += len(blocks[-1]) + sum(map(len, fields.values()))
                    if held >= CHUNK_BYTES:
                        yield batch_of(headers, blocks)
                        headers, blocks, held = [], [], 0
                if blocks:
                    yield batch_of(headers, blocks)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(work, WARC_SCHEMA)
