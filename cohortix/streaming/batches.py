"""Results of a stream's batches as tables that are safe to read at any time.

A batch is written to a folder of its own and then entered in a log, and that entry
makes it visible.  A batch that dies half-way is never read, and one that is replayed
after its entry changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def finished_batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the batches that were written completely, ascending."""
    try:
        return sorted({row[0] for row in spark.read.schema("batch bigint").parquet(f"{folder}/log").collect()})
    except AnalysisException:  # nothing was written yet
        return []


def batch_folder(folder: str, batch: int) -> str:
    return f"{folder}/data/batch={batch:012d}"


def write_batch(rows: DataFrame, batch: int, folder: str) -> None:
    """Writes one batch, unless it is finished already."""
    spark = rows.sparkSession
    if batch in finished_batches(spark, folder):
        return
    rows.write.mode("overwrite").parquet(batch_folder(folder, batch))
    spark.createDataFrame([(batch,)], "batch bigint").coalesce(1).write.mode("append").parquet(f"{folder}/log")
