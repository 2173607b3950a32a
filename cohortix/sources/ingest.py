"""Loading raw invoice lines into the line table that downstream jobs read.

The loader enforces the declared schema (a missing or retyped column fails
the load), refuses lines whose invoice time cannot be read as a timestamp,
adds the derived columns every job needs, and writes the table partitioned
by month so that a month can be read, or replaced, on its own.  Rows are not
deduplicated: repeated lines are part of every total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortix.functions.expressions import line_revenue, year_month
from cohortix.sources.storage import session_setting
from cohortix.sources.tables import INVOICE_LINES_SCHEMA, SchemaMismatch, check_schema

LINE_TABLE_COLUMNS = [f.name for f in INVOICE_LINES_SCHEMA.fields] + [
    "revenue",
    "year_month",
    "invoice_day",
    "is_cancellation",
    "is_anonymous",
]

#: Month files that one task keeps open; with more months than these it sorts the rest of its rows.
OPEN_MONTHS = 32

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_raw_invoice_lines(spark: SparkSession, path: str, fmt: str = "parquet",
                           timestamp_format: str = CSV_TIMESTAMP_FORMAT) -> DataFrame:
    """Raw lines from Parquet (typed) or CSV with a header (text, parsed here).

    Parquet must carry every declared column with its declared type.  CSV
    must carry every declared column by name; values are parsed into the
    declared types, and a value that does not parse (a time, a number) fails
    the job instead of turning into NULL.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
        check_schema(df.schema, INVOICE_LINES_SCHEMA, path)
        return df.select(*[f.name for f in INVOICE_LINES_SCHEMA.fields])
    if fmt != "csv":
        raise ValueError(f"unsupported format {fmt}")
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in INVOICE_LINES_SCHEMA.fields])
    raw = spark.read.csv(path, header=True, schema=text, enforceSchema=False, mode="FAILFAST")
    cols = []
    for f in INVOICE_LINES_SCHEMA.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampNTZType):
            parsed = F.to_timestamp_ntz(c, F.lit(timestamp_format))
            c = F.when(c.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit(f"unreadable {f.name}: "), c))).otherwise(parsed)
        elif not isinstance(f.dataType, T.StringType):
            typed = c.try_cast(f.dataType)
            c = F.when(c.isNotNull() & typed.isNull(), F.raise_error(F.concat(F.lit(f"unreadable {f.name}: "), c))).otherwise(typed)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def validate_invoice_lines(lines: DataFrame) -> DataFrame:
    """Fails the job on a line without an invoice time; other columns pass unchanged."""
    ts = F.col("invoice_ts")
    checked = F.when(ts.isNull(), F.raise_error(F.lit("invoice line without a readable invoice_ts"))).otherwise(ts)
    return lines.withColumn("invoice_ts", checked)


def line_table(lines: DataFrame) -> DataFrame:
    """Input columns unchanged plus revenue, month, day and cancellation/anonymous flags."""
    return lines.select(
        *[f.name for f in INVOICE_LINES_SCHEMA.fields],
        line_revenue().alias("revenue"),
        year_month("invoice_ts").alias("year_month"),
        F.to_date("invoice_ts").alias("invoice_day"),
        F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False)).alias("is_cancellation"),
        F.col("customer_id").isNull().alias("is_anonymous"),
    )


def write_line_table(lines: DataFrame, out_path: str) -> None:
    """Writes the line table partitioned by year_month (one folder per month).

    Each task writes its months side by side, so it need not hold all its rows to sort them by month.
    """
    with session_setting(lines.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_MONTHS), default="0"):
        lines.write.mode("overwrite").partitionBy("year_month").parquet(out_path)


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Reads a written line table back in its column order; month filters prune folders."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("int").alias(c) if c == "year_month" else F.col(c) for c in LINE_TABLE_COLUMNS])


def ingest_invoice_lines(spark: SparkSession, source: str, out_path: str, fmt: str = "parquet") -> DataFrame:
    """Loads, validates and writes the line table; returns it read back from ``out_path``."""
    raw = read_raw_invoice_lines(spark, source, fmt)
    write_line_table(line_table(validate_invoice_lines(raw)), out_path)
    return read_line_table(spark, out_path)


__all__ = [
    "SchemaMismatch",
    "ingest_invoice_lines",
    "line_table",
    "read_line_table",
    "read_raw_invoice_lines",
    "validate_invoice_lines",
    "write_line_table",
]
