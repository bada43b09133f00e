"""Document lengths in flat token files that have no index.

A flat file holds the ids of many documents one after another, each ended by a separator id.
Files are searched in blocks with one vectorised comparison each.  A document may begin some
blocks before it ends, so the blocks' results are stitched by a running maximum of the last
separator and a running count of separators over each file's blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 18


def separator_blocks(files: DataFrame, separator: int, dtype: str = "<u2",
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """For each block of each file (``path``, ``content``): ``block``, ``ends`` (positions
    in the file where a document ends) and ``open_end`` (the last of them is the end of a
    file that lacks its last separator)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                tokens = np.frombuffer(content.as_buffer(), dtype) if content.is_valid else np.zeros(0, dtype)
                for block, at in enumerate(range(0, len(tokens), block_tokens)):
                    ends = np.flatnonzero(tokens[at:at + block_tokens] == separator) + at
                    open_end = at + block_tokens >= len(tokens) and tokens[-1] != separator
                    if open_end:
                        ends = np.append(ends, len(tokens))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path.as_py()]), pa.array([block], pa.int64()),
                         pa.array([ends], pa.list_(pa.int64())), pa.array([bool(open_end)])],
                        names=["path", "block", "ends", "open_end"])

    return files.select("path", "content").mapInArrow(
        work, "path string, block long, ends array<long>, open_end boolean")


def document_lengths(blocks: DataFrame) -> DataFrame:
    """Documents of each file from its blocks: ``path``, ``ordinal`` (from 0), ``start``,
    ``n_tokens`` (without the separator) and ``terminated``.  Two separators in a row hold
    an empty document; an empty file holds none."""
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = (blocks.withColumn("last_end", F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)))
                      .withColumn("documents", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0))))
    before = F.concat(F.array("last_end"), F.col("ends"))
    return (stitched.select("path", "documents", "open_end", before.alias("before"), F.size("ends").alias("n"),
                            F.posexplode("ends").alias("i", "end"))
                    .withColumn("start", F.element_at("before", F.col("i") + 1) + 1)
                    .select("path", (F.col("documents") + F.col("i")).alias("ordinal"), "start",
                            (F.col("end") - F.col("start")).alias("n_tokens"),
                            (~F.col("open_end") | (F.col("i") < F.col("n") - 1)).alias("terminated")))


def count_file_tokens(spark: SparkSession, path: str, separator: int, dtype: str = "<u2") -> DataFrame:
    """Lengths of all documents in the flat token files of a folder.  A file is read by one
    task, so files should be written in parts that fit there (2 GB at most)."""
    files = spark.read.format("binaryFile").load(path)
    return document_lengths(separator_blocks(files, separator, dtype))
