"""Monthly revenue kept current from a stream of arriving invoice-line files.

Lines arrive in load order, some weeks after their invoice.  The stream
groups by the invoice month, never the arrival time, and keeps no watermark:
a watermark would drop lines later than its delay, while the state here is
one row per month, bounded by the calendar, so nothing needs evicting.

Every trigger emits the complete monthly table, which ``foreachBatch``
writes to a folder named after the batch id.  Progress and the running
totals live in the checkpoint location, so a stopped query restarts where it
stopped, and no line is lost or counted twice.  Readers take the newest batch
that was written completely (:mod:`cohortix.streaming.batches`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortix.functions.expressions import line_revenue, year_month
from cohortix.sources.tables import INVOICE_LINES_SCHEMA
from cohortix.streaming.batches import batch_folder, finished_batches, write_batch

REVENUE_SCHEMA = "year_month int, revenue decimal(38,4), line_count bigint"


def monthly_revenue_updates(stream: DataFrame) -> DataFrame:
    """Running revenue and line count per invoice month of a stream of lines."""
    return stream.groupBy(year_month("invoice_ts").alias("year_month")).agg(
        F.sum(line_revenue()).cast("decimal(38,4)").alias("revenue"),
        F.count(F.lit(1)).alias("line_count"),
    )


def start_monthly_revenue_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_location: str,
    sink_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream over Parquet files landing in ``source_dir``.

    With ``available_now`` the query processes what has landed and stops, as
    a scheduled incremental job; otherwise it runs until stopped.
    """
    reader = spark.readStream.schema(INVOICE_LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    updates = monthly_revenue_updates(reader.parquet(source_dir))

    writer = (
        updates.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, sink_dir))
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monthly_revenue(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The monthly table of the newest completed batch, empty before the first."""
    finished = finished_batches(spark, sink_dir)
    if not finished:
        return spark.createDataFrame([], REVENUE_SCHEMA)
    return spark.read.schema(REVENUE_SCHEMA).parquet(batch_folder(sink_dir, finished[-1]))
