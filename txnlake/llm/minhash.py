"""Near duplicates by MinHash with tensored banding.

Two small collections of hash groups are computed for each document.  Every pair of a group
of the first and one of the second is the key of a table, so 2 x 8 groups give 64 tables and
the hashing costs about the square root of what as many separate tables would.  It also
means that a document needs tables only if it shares a group on both sides.

Candidates are confirmed on the full shingle sets.  No bucket is expanded into pairs: its
members are compared with its centre, the one whose groups are most common.  A member that
fails there can only be linked with another if both differ from the centre in the same way,
or if both lie mostly within it.  Such members are first compared with one of their own, and
only those that no link connects by then are compared with each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.llm.common import WORD, chunks, documents, sorted_side, spread_join
from txnlake.llm.components import connected_components
from txnlake.session import reliable_checkpoint


SHINGLE_WORDS = 5
MIN_SIMILARITY = 80  # percent
# Groups in each of the two collections, and hashes in a group.
GROUPS = 8
GROUP_HASHES = 2
REMEMBERED_WORDS = 200_000
# Places of the filter that picks texts by the hash of their ids: 8 MB for any number of them.
FILTER_PLACES = 1 << 26
WORDS = re.compile(WORD.encode())
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Shingler:
    """Shingle sets of texts, as sorted arrays of 64-bit hashes."""

    def __init__(self, length: int):
        self.length, self.known = length, {}

    def shingles(self, text: bytes) -> np.ndarray:
        """Hashes of the distinct runs of ``length`` words, A-Z in lower case; a text of
        fewer words is one run."""
        words = WORDS.findall(text.lower())  # of bytes: changes A-Z only
        if not words:
            return np.zeros(0, np.uint64)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known = self.known
        for word in words:
            if word not in known:
                known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter((known[w] for w in words), np.uint64, len(words))
        length = min(self.length, len(words))
        runs = np.full(len(words) - length + 1, length, np.uint64)
        for i in range(length):
            runs = runs * FACTOR + hashes[i:i + len(runs)]
            runs ^= runs >> np.uint64(29)
        return np.unique(runs)


def filter_place() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_PLACES))


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bit for each place that one of ``ids`` (``doc_id``) falls on, eight to a byte."""
    place = filter_place() + 1  # Spark numbers bits and their buckets from 1
    buckets = (ids.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bits = np.zeros(FILTER_PLACES // 8, np.uint8)
    for row in buckets:
        part = np.frombuffer(row["bits"], np.uint8)
        bits[(row["bucket"] - 1) * len(part):row["bucket"] * len(part)] = part
    return bits


def shingle_sets(docs: DataFrame, length: int, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``shingles`` of the documents in ``ids``.

    Texts stay where they are: a filter of fixed size leaves out nearly all others before
    anything is shuffled.
    """
    bits = id_filter(ids)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(length)
        for batch in batches:
            place = batch.column("place").to_numpy()
            batch = batch.filter(pa.array((bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)))
            texts = batch.column("text").cast(pa.binary())
            for part in chunks([len(t.as_buffer()) if t.is_valid else 0 for t in texts]):
                sets = [shingler.shingles(texts[i].as_py() or b"").view(np.int64) for i in range(part.start, part.stop)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part], pa.array(sets, pa.list_(pa.int64()))],
                                                 names=["doc_id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text", filter_place().alias("place")).mapInArrow(work, f"doc_id {kind}, shingles array<long>")
    return found.dropDuplicates(["doc_id"]).join(sorted_side(ids), "doc_id", "left_semi")


def signatures(docs: DataFrame, length: int, hashes: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` (equal for equal sets) and ``minhash``."""
    multipliers = np.random.default_rng(20).integers(0, 2 ** 63, hashes, np.uint64) * np.uint64(2) + np.uint64(1)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(length)
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for part in chunks([len(t.as_buffer()) if t.is_valid else 0 for t in texts]):
                sets = [shingler.shingles(texts[i].as_py() or b"") for i in range(part.start, part.stop)]
                sizes = np.array([len(s) for s in sets])
                lowest = np.zeros((len(sets), hashes), np.uint64)
                if sizes.any():
                    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
                    joined = np.concatenate(sets)
                    for i, multiplier in enumerate(multipliers):
                        mixed = joined * multiplier
                        mixed ^= mixed >> np.uint64(32)
                        lowest[sizes > 0, i] = np.minimum.reduceat(mixed * FACTOR, starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part], pa.array(sizes, pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     pa.array(list(lowest.view(np.int64)), pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "digest", "minhash"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        work, f"doc_id {kind}, n_shingles long, digest binary, minhash array<long>")


def bucket_centres(sets: DataFrame, groups: int = GROUPS, size: int = GROUP_HASHES) -> DataFrame:
    """Candidate pairs ``doc_id``, ``centre`` of the tensored tables over ``sets`` (distinct
    shingle sets: ``doc_id``, ``minhash``)."""
    def group(number: int) -> Column:
        hashes = [F.element_at("minhash", number * size + i + 1) for i in range(size)]
        return F.xxhash64(F.lit(number), *hashes)

    halves = sets.select("doc_id", F.posexplode(F.array(*[group(i) for i in range(2 * groups)])).alias("number", "half"))
    common = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    shared = (spread_join(halves, common, ["half"], F.col("doc_id"))
              .groupBy("doc_id").agg(F.collect_list(F.when(F.col("number") < groups, F.col("half"))).alias("first"),
                                     F.collect_list(F.when(F.col("number") >= groups, F.col("half"))).alias("second"),
                                     F.sum("n").alias("common")))
    tables = reliable_checkpoint(
        shared.select("doc_id", "common", F.explode("first").alias("one"), "second")
              .select("doc_id", "common", "one", F.explode("second").alias("two"))
              .select("doc_id", "common", F.xxhash64("one", "two").alias("bucket")), "buckets")
    centres = (tables.groupBy("bucket").agg(F.max(F.struct("common", (-F.col("doc_id")).alias("id"))).alias("top"),
                                            F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") > 1).select("bucket", (-F.col("top.id")).alias("centre")))
    return (spread_join(tables, centres, ["bucket"], F.col("doc_id"))
            .where(F.col("doc_id") != F.col("centre")).select("doc_id", "centre").distinct())


def linked(common: Column, size: Column, other: Column, percent: int) -> Column:
    """Whether two sets' similarity reaches ``percent``."""
    return 100 * common >= percent * (size + other - common)


def possible_pairs(rows: DataFrame, on: list[str], percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` within the groups ``on`` that no link connects yet and that may be similar.

    One of them has failed at the centre; two failed ones are paired once.  They share at most
    the smaller ``common`` inside the centre and the smaller ``rest`` outside it.
    """
    t = percent / (100 + percent)
    failed = rows.where(~F.col("linked")).drop("linked").withColumnsRenamed(
        {"doc_id": "a", "component_id": "a_component", "size": "a_size", "common": "a_common", "rest": "a_rest"})
    shared = F.least("a_common", "common") + F.least("a_rest", "rest")
    return (failed.join(sorted_side(rows.withColumnRenamed("doc_id", "b")), on)
                  .where((F.col("a_component") != F.col("component_id")) & (F.col("linked") | (F.col("a") < F.col("b"))))
                  .where((100 * F.col("size") >= percent * F.col("a_size")) & (100 * F.col("a_size") >= percent * F.col("size")))
                  .where(t * (F.col("a_size") + F.col("size")) <= shared + 1e-6).select("a", "b"))


def connecting_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar members of each centre's candidates.

    Links to the centres come first.  Members that fail there but have a difference in common
    are compared with the one of them that has the smallest id, and only then with each other,
    each time leaving out pairs that are connected already.

    ``sets`` has the shingles of every id in ``pairs``.  With t = percent / (100 + percent),
    two sets are linked if they share at least t of their summed sizes.  Members x and y
    share at most ``common`` (the smaller of theirs) inside the centre, so they must share
    t (|x| + |y|) - ``common`` or more outside it.  As |y| is at least ``percent`` of |x|, and
    no member is smaller than the smallest, x alone tells how many that are: ``needed``.
    """
    t = percent / (100 + percent)
    own = sets.select("doc_id", "shingles")
    of_centre = sets.select(F.col("doc_id").alias("centre"), F.col("shingles").alias("centre_shingles"))
    compared = reliable_checkpoint(
        pairs.join(sorted_side(own), "doc_id").join(sorted_side(of_centre), "centre")
             .withColumn("common", F.size(F.array_intersect("shingles", "centre_shingles")))
             .select("doc_id", "centre", "common", F.size("shingles").alias("size"),
                     linked(F.col("common"), F.size("shingles"), F.size("centre_shingles"), percent).alias("linked"),
                     F.array_except("shingles", "centre_shingles").alias("added")), "compared")
    to_centres = compared.where("linked").select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))
    component = connected_components(to_centres).withColumnRenamed("id", "doc_id")
    smallest = (compared.groupBy("centre").agg(F.min("size").alias("smallest"), F.bool_and("linked").alias("all_linked"))
                        .where(~F.col("all_linked")).drop("all_linked"))
    partner = F.greatest(percent / 100 * F.col("size"), F.col("smallest"))
    members = (compared.join(sorted_side(smallest), "centre").join(sorted_side(component), "doc_id", "left")
                       .withColumn("component_id", F.coalesce("component_id", "doc_id"))
                       .withColumn("needed", F.ceil(t * (F.col("size") + partner) - F.col("common") - 1e-6)))
    # Only differences that a failed member shares with another one are worth a comparison.  Those
    # that the same members share, such as all shingles of one edit, are one group.
    differences = (compared.select("doc_id", "centre", F.explode("added").alias("shingle"), (~F.col("linked")).cast("int").alias("failed"))
                           .groupBy("centre", "shingle").agg(F.count(F.lit(1)).alias("n"), F.sum("failed").alias("failed"),
                                                             F.bit_xor(F.xxhash64("doc_id")).alias("group"))
                           .where((F.col("n") > 1) & (F.col("failed") > 0)).select("centre", "shingle", "n", "group"))
    # ``rest`` counts a member's differences in a group and in all that are more common.  Two
    # members can share no more than that where their first common group is this one.
    rest = Window.partitionBy("centre", "doc_id").orderBy(F.desc("n"), F.desc("group")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    about = ["centre", "doc_id", "component_id", "size", "linked", "common"]
    rare = reliable_checkpoint(
        members.select(*about, "needed", F.explode("added").alias("shingle"))
               .join(sorted_side(differences), ["centre", "shingle"])
               .groupBy(*about, "needed", "n", "group").agg(F.count(F.lit(1)).alias("shingles"))
               .withColumn("rest", F.sum("shingles").over(rest))
               .where(F.col("rest") >= F.greatest("needed", F.lit(1))).select(*about, "group", "rest"), "rare")
    # Where nothing outside the centre is needed, the shares inside it decide.
    inside = members.where(F.col("needed") <= 0).select(*about, F.lit(0).cast("long").alias("rest"))

    def confirmed(candidates: DataFrame) -> DataFrame:
        left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
        right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
        common = F.size(F.array_intersect("left", "right"))
        return (candidates.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
                          .join(sorted_side(left), "a").join(sorted_side(right), "b")
                          .where(linked(common, F.size("left"), F.size("right"), percent)).select("a", "b"))

    def with_first(rows: DataFrame, on: list[str]) -> DataFrame:
        """Members with the first of their group, where they are not connected."""
        first = rows.groupBy(*on).agg(F.min(F.struct("doc_id", "component_id")).alias("first"))
        return (rows.join(sorted_side(first), on).where(F.col("component_id") != F.col("first.component_id"))
                    .select(F.col("doc_id").alias("a"), F.col("first.doc_id").alias("b")))

    to_firsts = reliable_checkpoint(confirmed(with_first(rare, ["centre", "group"]).union(with_first(inside, ["centre"]))), "firsts")
    merged = connected_components(component.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b")).union(to_firsts))
    merged = merged.select(F.col("id").alias("doc_id"), F.col("component_id").alias("merged_id"))

    def open_pairs(rows: DataFrame, on: list[str]) -> DataFrame:
        now = rows.join(sorted_side(merged), "doc_id", "left").withColumn("component_id", F.coalesce("merged_id", "component_id"))
        return possible_pairs(now.drop("merged_id"), on, percent)

    more = open_pairs(rare, ["centre", "group"]).union(open_pairs(inside, ["centre"]))
    return to_centres.union(to_firsts).union(confirmed(more))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    min_similarity: int = MIN_SIMILARITY) -> DataFrame:
    """Group documents whose shingle sets are similar to ``min_similarity`` percent.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links reach)
    and ``kept`` (the document is that one).  NULL, empty and blank texts have no shingles
    and are linked with nothing.  Rows that repeat an id are reported as often.

    Equal sets are one node from the start, so a text's exact copies cost nothing later.  A
    link at the threshold is missed with a probability below one in a thousand.
    """
    found = reliable_checkpoint(signatures(docs, shingle_words, 2 * GROUPS * GROUP_HASHES), "signatures")
    filled = found.where(F.col("n_shingles") > 0)
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("n"))
    first = (filled.join(sorted_side(classes.select(F.col("class_id").alias("doc_id"))), "doc_id", "left_semi")
                   .dropDuplicates(["doc_id"]).select("doc_id", "minhash"))
    pairs = reliable_checkpoint(bucket_centres(first), "pairs")
    asked = pairs.select("doc_id").union(pairs.select("centre")).distinct()
    sets = reliable_checkpoint(shingle_sets(docs, shingle_words, asked), "sets")
    components = connected_components(connecting_links(pairs, sets, min_similarity))
    copies = (classes.join(sorted_side(components.withColumnRenamed("id", "class_id")), "class_id", "left")
                     .where((F.col("n") > 1) | F.col("component_id").isNotNull())
                     .select("digest", F.coalesce("component_id", "class_id").alias("component_id")))
    return (spread_join(found.select("doc_id", "n_shingles", "digest"), copies, ["digest"], F.col("doc_id"), "left", salts=8)
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 percent."""
    return near_duplicates(documents(spark, data_dir), shingle_words=3, min_similarity=85)
