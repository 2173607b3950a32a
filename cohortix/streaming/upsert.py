"""A customer-by-month revenue table maintained by merging daily batches.

A batch is the set of invoice lines loaded on one calendar day.  Merging adds
a batch's revenue and line counts to the stored rows of the same customer and
month and keeps the latest invoice time.

Storage is versioned copy-on-write per month:

* ``<table>/data/version=N/month_part=M`` holds month M as rewritten by
  commit N; a commit rewrites only the months its batches touch;
* ``<table>/log`` has, for every commit N, one row per merged batch date and
  one row per month naming the folder that holds that month at version N.

A merge writes its month folders first and then appends its log rows in one
write; that append is the commit.  Readers use the highest version in the
log, so a merge that dies half-way is invisible, and batch dates already in
the log are skipped, so rerunning any batch changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortix.functions.expressions import line_revenue, year_month
from cohortix.sources.storage import materialize

TABLE_SCHEMA = "customer_id bigint, year_month int, revenue decimal(38,4), lines bigint, last_invoice_ts timestamp_ntz"
LOG_SCHEMA = "version bigint, batch_date date, year_month int, path string"


def _log(spark: SparkSession, table_dir: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{table_dir}/log")
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def current_version(spark: SparkSession, table_dir: str) -> int:
    v = _log(spark, table_dir).agg(F.max("version")).first()[0]
    return 0 if v is None else int(v)


def month_folders(spark: SparkSession, table_dir: str, version: int | None = None) -> dict[int, str]:
    """Month -> folder holding it at ``version`` (the latest by default); one row per month."""
    v = current_version(spark, table_dir) if version is None else version
    rows = _log(spark, table_dir).where((F.col("version") == v) & F.col("path").isNotNull()).collect()
    return {r["year_month"]: r["path"] for r in rows}


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored table at its latest committed version (empty before the first merge)."""
    folders = month_folders(spark, table_dir)
    if not folders:
        return spark.createDataFrame([], TABLE_SCHEMA)
    return spark.read.schema(TABLE_SCHEMA).parquet(*sorted(folders.values()))


def batch_dates(lines: DataFrame) -> list[dt.date]:
    """Load dates present in the lines, in order (one per day, so bounded by the calendar)."""
    return [r[0] for r in lines.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").collect()]


def merge_batches(
    spark: SparkSession, lines: DataFrame, table_dir: str, dates: list[dt.date] | None = None
) -> int:
    """Merges the not-yet-merged batches among ``dates`` (all when None); returns the committed version.

    Lines of unknown customers are left out.  Several pending batches merge
    in one commit, which gives the same table as merging them one by one,
    since sums and maxima are order-free.
    """
    known = lines.where(F.col("customer_id").isNotNull()).withColumn("batch_date", F.to_date("loaded_at"))
    if dates is not None:
        known = known.where(F.col("batch_date").isin(list(dates)))
    log = _log(spark, table_dir)
    done = [r[0] for r in log.where(F.col("batch_date").isNotNull()).select("batch_date").distinct().collect()]
    pending = known.where(~F.col("batch_date").isin(done)) if done else known
    # Lines reduce once to (batch date, customer, month); the dates, the
    # touched months and the increment all read that checkpointed table.
    per_batch = materialize(
        pending.groupBy("batch_date", "customer_id", year_month("invoice_ts").alias("year_month")).agg(
            F.sum(line_revenue()).cast("decimal(38,4)").alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
            F.max("invoice_ts").alias("last_invoice_ts"),
        )
    )
    # One row per load day and per month: small, and fixed before anything is written.
    new_dates = [r[0] for r in per_batch.select("batch_date").distinct().collect()]
    version = current_version(spark, table_dir)
    if not new_dates:
        return version
    increment = per_batch.drop("batch_date")
    touched = [r[0] for r in increment.select("year_month").distinct().collect()]
    folders = month_folders(spark, table_dir, version)
    old_paths = sorted(folders[m] for m in touched if m in folders)
    current = spark.read.schema(TABLE_SCHEMA).parquet(*old_paths) if old_paths else spark.createDataFrame([], TABLE_SCHEMA)
    merged = (
        current.unionByName(increment)
        .groupBy("customer_id", "year_month")
        .agg(
            F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
            F.sum("lines").cast("bigint").alias("lines"),
            F.max("last_invoice_ts").alias("last_invoice_ts"),
        )
    )
    nxt = version + 1
    out = f"{table_dir}/data/version={nxt}"
    merged.withColumn("month_part", F.col("year_month")).write.mode("overwrite").partitionBy("month_part").parquet(out)
    for m in touched:
        folders[m] = f"{out}/month_part={m}"
    entries = [(nxt, d, None, None) for d in new_dates] + [(nxt, None, m, p) for m, p in sorted(folders.items())]
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table_dir}/log")
    return nxt
