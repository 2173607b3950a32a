"""The corpus operations applied to a folder of tables, with production parameters.

Every function takes the session and the folder that holds ``documents.parquet``
and its companions, and reads its tables whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortix.llm import (decontamination, exact_dedup, jaccard_join, language, language_model, lexical_search, neighbours, packing, passages,
                          phrases, quality, secrets, sharding)

SHARDS = 40


def _text_hash(column: str) -> Column:
    """Checksum of a column's text, for splits that do not depend on row order."""
    return F.crc32(F.col(column).cast("string").cast("binary"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the pattern matches and all spans."""
    return secrets.scan_secrets(_table(spark, folder, "documents"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of at most 2048, one row per placed piece."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def document_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    docs = _table(spark, folder, "documents")
    held_out = _text_hash("doc_id") % 5 == 0
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model, keep={"held_out": held_out})


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark, in windows of ten words."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"), size=3, percent=90)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and toxicity of every document, from labellers that vote, four fifths of the known labels and a scorer."""
    labels = _table(spark, folder, "labels").where(_text_hash("doc_id") % 5 != 0)
    return quality.rate_documents(_table(spark, folder, "documents"), labels)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), "vec_id % 20 = 0", count=20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of at least 50 words that another document has too."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model of nine tenths of them."""
    return language_model.score_texts(_table(spark, folder, "documents"), "crc32(cast(cast(doc_id AS string) AS binary)) % 10 <> 0")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def benchmark_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
