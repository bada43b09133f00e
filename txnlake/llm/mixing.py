"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a random but fixed order.  A document's virtual
finish time is the number of words its source has served up to its end, divided by the
source's target; serving all documents by that time keeps every source at its share in
every stretch of the mix.  The mix ends where its words reach the total budget.

All steps are DataFrame operations.  Running sums are taken over slots of the order first
(see ``running_total``), so a source with most of the rows is not sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.llm.common import documents, running_total, word_count
from txnlake.session import reliable_checkpoint

WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
# Slots of a source's shuffled order, and of a unit of virtual time.
SLOTS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   budget_share: float = BUDGET_SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, one row per source.

    Sources in the order of their code points, NULL last, get ``weights`` in turn and share
    ``budget_share`` times all sizes.  No target exceeds ``max_epochs`` times its source's
    size; what is over goes to the other sources by weight until none is above.  That is
    the level at which the capped shares fill the budget, found in one pass over the
    sources sorted by the level at which each is full.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (turn % len(weights) + 1).cast("int"))
    by_level = everything.orderBy("_full", F.col("source").asc_nulls_last())
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    fuller = by_level.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (sizes.withColumn("_weight", weight)
                   .withColumn("_cap", max_epochs * F.col("source_size").cast("double"))
                   .withColumn("_full", F.col("_cap") / F.col("_weight"))
                   .withColumn("_budget", budget_share * F.sum("source_size").over(everything))
                   .withColumn("_level", (F.col("_budget") - F.coalesce(F.sum("_cap").over(fuller), F.lit(0.0)))
                               / F.sum("_weight").over(rest)))
    # The level is the first that its own source can take; later ones are lower.
    level = F.max(F.when(F.col("_level") <= F.col("_full"), F.col("_level"))).over(everything)
    return (ranked.withColumn("_common", level)
                  .withColumn("target", F.least("_cap", F.coalesce(F.col("_common") * F.col("_weight"), F.col("_cap"))))
                  .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = WEIGHTS,
                budget_share: float = BUDGET_SHARE, max_epochs: int = MAX_EPOCHS,
                seed: int = 0) -> DataFrame:
    """Choose how many words of each document the mix takes.

    Returns ``row`` (a struct of all columns of ``docs``, so that no name can clash),
    ``size``, ``source_size``, ``target`` and ``copies``: an array of ``finish`` (virtual
    time at which the copy ends) and ``words`` (how much of the copy the mix takes), one for
    each time the document is served, empty if never.

    Targets add up to the budget, so the mix reaches it at virtual time 1, when every source
    has served its target.  A copy in service at that moment is cut there.

    ``docs`` needs ``doc_id`` and ``source``; a NULL source is a source of its own.
    Documents without words are never taken, and repeated rows are served one after another.
    The same rows and seed give the same mix however they are partitioned.
    """
    shuffled = F.xxhash64(F.lit(seed), F.col("row.doc_id"))
    rows = (docs.select(F.struct("*").alias("row"), size.alias("size"))
                .withColumn("_source", F.coalesce(F.col("row.source"), F.lit("")))
                .withColumn("_unnamed", F.col("row.source").isNull())
                .withColumn("_slot", F.floor((shuffled / F.lit(2.0 ** 64) + 0.5) * SLOTS).cast("int")))
    of_source = ["_source", "_unnamed"]
    sizes = (rows.groupBy(*of_source).agg(F.sum("size").alias("source_size"))
                 .withColumn("source", F.when(~F.col("_unnamed"), F.col("_source"))))
    targets = (source_targets(sizes, weights, budget_share, max_epochs)
               .select(F.coalesce("source", F.lit("")).alias("_source"), F.col("source").isNull().alias("_unnamed"),
                       "source_size", "target"))
    queued = running_total(rows, "size", of_source, "_slot", [shuffled, F.col("row.doc_id")], "_served", targets)

    def served_copy(epoch: int) -> Column:
        end = F.col("_served") + epoch * F.col("source_size")
        words = F.least(F.col("size"), F.round(F.col("target")).cast("long") - end + F.col("size"))
        return F.struct((end / F.col("target")).alias("finish"), words.alias("words"))

    copies = F.when(F.col("size") > 0, F.filter(F.array(*[served_copy(e) for e in range(max_epochs)]),
                                                lambda copy: copy["words"] > 0))
    none = F.expr("CAST(array() AS ARRAY<STRUCT<finish: DOUBLE, words: BIGINT>>)")
    return queued.select("row", "size", "source_size", "target", F.coalesce(copies, none).alias("copies"))


def first_words(text: Column, n: Column) -> Column:
    """The beginning of a text up to the end of its ``n``-th word."""
    after_each_word = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
    return F.array_join(F.slice(F.split(text, after_each_word), F.lit(1), n.cast("int")), "")


def mix_in_order(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row per copy taken, sorted by virtual
    finish time over all partitions, so that every stretch has the sources' shares.  The
    last copy of a source may hold only the words that its target leaves room for."""
    served = (mix_sources(docs, word_count(F.col("text")), **options)
              .select("row", "size", F.inline("copies"))
              .orderBy("finish", F.col("row.doc_id")))
    text = F.when(F.col("words") < F.col("size"), first_words(F.col("row.text"), F.col("words"))).otherwise(F.col("row.text"))
    return served.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, repeats counted, in the
    order in which the mix serves the documents first."""
    sized = reliable_checkpoint(documents(spark, data_dir)
                                .select("doc_id", "source", word_count(F.col("text")).alias("n_words")), "sized")
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, copy: total + copy["words"])
    return (mix_sources(sized, F.col("n_words"))
            .select("row.doc_id", "size", "source_size", "target", taken.alias("taken"),
                    F.try_element_at("copies", F.lit(1))["finish"].alias("finish"))
            .orderBy(F.col("finish").asc_nulls_last(), "doc_id"))
