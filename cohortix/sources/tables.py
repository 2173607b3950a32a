"""Declared schemas of the five input tables and a reader that enforces them.

Every job reads its input through :func:`read_table`, so a renamed or retyped
column fails at load time instead of producing silently wrong totals later.
Only the declared columns are selected, which lets Catalyst prune the Parquet
scan to the columns a job actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(18, 4)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

SUBSCRIBERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("senior_citizen", T.IntegerType()),
        T.StructField("partner", T.StringType()),
        T.StructField("dependents", T.StringType()),
        T.StructField("tenure", T.IntegerType()),
        T.StructField("phone_service", T.StringType()),
        T.StructField("multiple_lines", T.StringType()),
        T.StructField("internet_service", T.StringType()),
        T.StructField("online_security", T.StringType()),
        T.StructField("online_backup", T.StringType()),
        T.StructField("device_protection", T.StringType()),
        T.StructField("tech_support", T.StringType()),
        T.StructField("streaming_tv", T.StringType()),
        T.StructField("streaming_movies", T.StringType()),
        T.StructField("contract", T.StringType()),
        T.StructField("paperless_billing", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("monthly_charges", T.DecimalType(18, 2)),
        T.StructField("total_charges", T.StringType()),
        T.StructField("churn", T.StringType()),
    ]
)

DAILY_SALES_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("store", T.IntegerType()),
        T.StructField("item", T.IntegerType()),
        T.StructField("sales", T.LongType()),
    ]
)

CAMPAIGN_RECIPIENTS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("history", T.DecimalType(18, 2)),
        T.StructField("used_discount", T.IntegerType()),
        T.StructField("used_bogo", T.IntegerType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("is_referral", T.IntegerType()),
        T.StructField("channel", T.StringType()),
        T.StructField("offer", T.StringType()),
        T.StructField("conversion", T.IntegerType()),
    ]
)

STOCK_RECEIPTS_SCHEMA = T.StructType(
    [
        T.StructField("receipt_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_cost", T.DecimalType(18, 4)),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "subscribers": SUBSCRIBERS_SCHEMA,
    "daily_sales": DAILY_SALES_SCHEMA,
    "campaign_recipients": CAMPAIGN_RECIPIENTS_SCHEMA,
    "stock_receipts": STOCK_RECEIPTS_SCHEMA,
}


class SchemaMismatch(ValueError):
    """Raised when a stored table lacks a declared column or stores it with another type."""


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder`` (one Parquet file or directory per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail if ``actual`` misses a declared column or types it differently.

    Extra stored columns are allowed; they are dropped by the projection.
    """
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` and project it onto its declared schema."""
    declared = SCHEMAS[name]
    df = spark.read.parquet(table_path(folder, name))
    check_schema(df.schema, declared, name)
    return df.select(*[f.name for f in declared.fields])


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def subscribers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "subscribers")


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_sales")


def campaign_recipients(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "campaign_recipients")


def stock_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_receipts")
