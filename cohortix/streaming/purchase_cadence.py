"""Each customer's purchase rhythm, kept current while invoice lines arrive.

The state of a customer is the set of their purchase days, at most one entry per
calendar day however many lines arrive.  A late line adds its own day to the set and
so splits the gap it falls into; a repeated one changes nothing.  There is no
watermark, since a watermark would drop lines later than its delay.

Every batch writes the customers it changed.  Readers take each customer's newest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortix.functions.expressions import UK, is_uk_customer_line
from cohortix.sources.tables import INVOICE_LINES_SCHEMA
from cohortix.streaming.batches import batch_folder, finished_batches, write_batch

CADENCE_SCHEMA = "customer_id bigint, purchase_days bigint, last_day date, last_gap int, gap_mean double, gap_std double"


def purchase_cadence(lines: DataFrame, country: str = UK) -> DataFrame:
    """Purchase days, latest one, latest gap, and mean and deviation of the gaps per customer; for tables and streams."""
    days = (
        lines.where(is_uk_customer_line(country)).groupBy("customer_id")
        .agg(F.array_sort(F.collect_set(F.to_date("invoice_ts"))).alias("days"))
    )
    gaps = F.expr("transform(slice(days, 2, size(days)), (day, i) -> datediff(day, days[i]))")
    mean = F.when(F.size("gaps") > 0, F.expr("aggregate(gaps, 0D, (sum, gap) -> sum + gap) / size(gaps)"))
    squares = F.expr("aggregate(gaps, 0D, (sum, gap) -> sum + power(gap - gap_mean, 2))")
    return days.withColumn("gaps", gaps).withColumn("gap_mean", mean).select(
        "customer_id", F.size("days").cast("bigint").alias("purchase_days"), F.array_max("days").alias("last_day"),
        F.try_element_at("gaps", F.lit(-1)).alias("last_gap"), "gap_mean",
        F.when(F.size("gaps") > 1, F.sqrt(squares / (F.size("gaps") - 1))).alias("gap_std"))


def start_purchase_cadence_stream(spark: SparkSession, source_dir: str, checkpoint_location: str, sink_dir: str,
                                  files_per_trigger: int | None = None) -> StreamingQuery:
    """Processes the line files that have landed in ``source_dir`` since the last run, then stops."""
    reader = spark.readStream.schema(INVOICE_LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    changed = purchase_cadence(reader.parquet(source_dir))
    return (
        changed.writeStream.outputMode("update").foreachBatch(lambda rows, batch: write_batch(rows, batch, sink_dir))
        .option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start()
    )


def read_purchase_cadence(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The customer table after the last finished batch."""
    folders = [batch_folder(sink_dir, batch) for batch in finished_batches(spark, sink_dir)]
    if not folders:
        return spark.createDataFrame([], CADENCE_SCHEMA)
    written = spark.read.schema(f"{CADENCE_SCHEMA}, batch bigint").option("basePath", f"{sink_dir}/data").parquet(*folders)
    columns = [c for c in written.columns if c not in ("customer_id", "batch")]
    newest = written.groupBy("customer_id").agg(F.max_by(F.struct(*columns), "batch").alias("row"))
    return newest.select("customer_id", "row.*")


# ------------------------------------------------------------ DuckDB check SQL

PURCHASE_CADENCE_SQL = """
WITH days AS (SELECT DISTINCT customer_id, CAST(invoice_ts AS DATE) AS day FROM invoice_lines
              WHERE country = 'United Kingdom' AND customer_id IS NOT NULL),
gaps AS (SELECT *, date_diff('day', LAG(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS gap FROM days)
SELECT customer_id, COUNT(*) AS purchase_days, MAX(day) AS last_day, CAST(arg_max(gap, day) AS INTEGER) AS last_gap,
       AVG(CAST(gap AS DOUBLE)) AS gap_mean, stddev_samp(CAST(gap AS DOUBLE)) AS gap_std
FROM gaps GROUP BY 1
"""
