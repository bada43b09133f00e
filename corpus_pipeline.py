"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it has written, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import documents
from txnlake.llm.minhash import near_duplicates
from txnlake.llm.mixing import mix_in_order
from txnlake.llm.packing import pack_documents
from txnlake.llm.quality import apply_quality_rules, without_common_lines
from txnlake.llm.repeats import remove_repeats
from txnlake.session import reliable_checkpoint


def recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there, as the length of the present text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and cut lines that a host repeats."""
    return recounted(without_common_lines(docs, apply_quality_rules(docs)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that stand in an earlier document, and documents of which nothing is
    left.  A character that is only partly removed goes as a whole."""
    raw = F.col("remaining").cast("string")
    whole = F.when(F.is_valid_utf8(raw), raw).otherwise(F.regexp_replace(F.make_valid_utf8(raw), "\uFFFD", ""))
    left = (remove_repeats(docs).where(F.length("remaining") > 0)
            .select(F.col("doc_id").alias("_id"), whole.alias("_text")))
    rows = docs.select(F.struct("*").alias("row")).join(left, F.col("row.doc_id") == F.col("_id"))
    return recounted(rows.select(*[F.col("_text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Serve the sources at their target weights; a document may come up to twice."""
    return recounted(mix_in_order(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
