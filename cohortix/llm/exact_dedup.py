"""Finds documents with identical texts, however many copies one text has.

Very common texts are found first: Spark's frequent-item sketches, which keep
Misra-Gries counters, name the few digests that may be hot.  Their exact sizes
and winners are counted with a map-side aggregate and broadcast, so that their
copies are settled where they lie.  Only the other digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortix.sources.storage import materialize

#: At most so many digests are settled by broadcast; any digest with a larger share than 4 / COUNTERS is among them.
HOT_DIGESTS = 1000
COUNTERS = 4096
#: Sketches are merged in two steps, so that no task reads those of all partitions.
MERGE_GROUPS = 256


def _hot_fingerprints(hashed: DataFrame) -> DataFrame:
    """Fingerprints of the digests that may hold a large share of the rows, at most ``HOT_DIGESTS``."""
    sketches = (
        hashed.groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("part"))
        .agg(F.expr(f"approx_top_k_accumulate(fingerprint, {COUNTERS})").alias("sketch"))
        .groupBy(F.lit("all"))  # a global aggregate fails where there are no sketches
        .agg(F.expr(f"approx_top_k_combine(sketch, {COUNTERS})").alias("sketch"))
    )
    return sketches.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {HOT_DIGESTS})")).alias("top")).select(
        F.col("top.item").alias("fingerprint"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: which copy of its text stays and how many there are.

    Columns: the id, ``keep_id`` (the largest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256``.  Texts are equal when their
    SHA-256 digests are.  A null text equals an empty one.  Of rows that repeat
    the largest id with the same text, one is kept.  A null id is smaller than
    any other.  Other columns are ignored; an empty table gives an empty result.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_column), F.lit("")).cast("binary"), 256))
    hashed = materialize(
        docs.select(F.col(id_column).alias("id"), digest.alias("digest"), F.monotonically_increasing_id().alias("row"))
        .withColumn("fingerprint", F.xxhash64("digest"))
    )
    winner, size = F.max(F.struct("id", "row")), F.count(F.lit(1))
    hot = materialize(
        hashed.join(F.broadcast(_hot_fingerprints(hashed)), "fingerprint")
        .groupBy("digest").agg(winner.alias("winner"), size.alias("group_size"))
    )
    settled = hashed.join(F.broadcast(hot), "digest")
    same = Window.partitionBy("digest")
    others = hashed.join(F.broadcast(hot.select("digest")), "digest", "left_anti").select(
        "*", winner.over(same).alias("winner"), size.over(same).alias("group_size"))
    return settled.unionByName(others).select(
        F.col("id").alias(id_column), F.col("winner.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
