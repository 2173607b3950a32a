"""A session with the settings these jobs are tuned for.

Adaptive query execution re-plans joins from the sizes it observes
(broadcasting a side only when its measured size is under the threshold),
splits skewed join partitions (one wholesale customer can hold a tenth of all
lines) and coalesces small shuffle partitions, so the initial shuffle
partition count can be set for the largest stage.  Timestamps are read
without zone, so the session zone only matters for display; it is pinned to
UTC so that no job depends on the machine it runs on.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app: str = "cohortix", master: str | None = None, shuffle_partitions: int = 2000,
                  checkpoint_dir: str | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """Creates (or reuses) a session with the recommended settings.

    ``shuffle_partitions`` is the initial count for the largest shuffle;
    adaptive execution coalesces it down for smaller stages.
    ``checkpoint_dir`` must be a folder every executor can reach.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(CLUSTER_SETTINGS, **{"spark.sql.shuffle.partitions": str(shuffle_partitions)}, **(extra or {}))
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
