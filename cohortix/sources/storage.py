"""Where jobs keep the tables they write.

Jobs that persist results or cut lineage write under the shared folder named
by the session's checkpoint directory (``spark.checkpoint.dir``), which on a
cluster is a distributed file system every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """Raised when the session names no checkpoint directory to write under."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, from the running context or the configuration.

    A single-machine (``local``) session without one gets a fresh temporary
    folder, since there every executor shares that machine's disk; a cluster
    session without one is an error, because no machine-local folder is
    reachable from all executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortix-"))
        else:
            raise NoSharedFolder("set spark.checkpoint.dir to a folder shared by all executors")
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint directory."""
    return f"{checkpoint_dir(spark)}/cohortix/{job}/{uuid.uuid4().hex}"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str, default: str) -> Iterator[None]:
    """Gives a setting another value for the queries built inside; ``default`` is Spark's own."""
    before = spark.conf.get(name, default)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df):
    """Writes ``df`` to the shared checkpoint directory and returns a DataFrame reading it back.

    Used where a customer-level table feeds several passes (clustering rounds,
    scalar subqueries, the final projection): the line-level scan then runs
    once, and the written copy survives the loss of executors.  The shuffle files
    behind it go at once; Spark alone would keep those of every step until the
    driver happens to collect its garbage.
    """
    checkpoint_dir(df.sparkSession)
    with session_setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true", default="false"):
        return df.select("*").checkpoint(eager=True)
