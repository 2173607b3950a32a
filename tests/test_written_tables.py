"""Jobs that write tables: ingestion, growth report, segments and the batch merge."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from cohortix import jobs
from cohortix.plans import growth, reports
from cohortix.sources import ingest, tables
from cohortix.sources.storage import materialize
from cohortix.sources.tables import SchemaMismatch
from cohortix.streaming import upsert


def test_ingest_keeps_rows_and_revenue(spark, odd):
    out = jobs.ingest_invoice_lines(spark, odd)
    con = duck(odd)
    n, rev = con.execute("SELECT COUNT(*), SUM(quantity * unit_price) FROM invoice_lines").fetchall()[0]
    got = out.agg(F.count(F.lit(1)), F.sum("revenue")).first()
    assert got[0] == n and got[1] == rev
    assert out.columns == ingest.LINE_TABLE_COLUMNS
    types = dict(out.dtypes)
    assert types["revenue"] == "decimal(29,4)" and types["year_month"] == "int" and types["invoice_day"] == "date"
    assert out.where("is_cancellation <> startswith(invoice_no, 'C')").count() == 0
    assert out.where("is_anonymous <> (customer_id is null)").count() == 0


def test_ingest_month_reads_alone(spark, sf001):
    out = jobs.ingest_invoice_lines(spark, sf001)
    month = out.where("year_month = 201103")
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year_month" in plan
    assert month.count() == out.where("year_month = 201103").count() > 0


def test_ingest_rejects_wrong_schema(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="ingest-")
    bad = tables.invoice_lines(spark, sf001).withColumn("quantity", F.col("quantity").cast("string"))
    bad.write.parquet(os.path.join(scratch, "bad"))
    with pytest.raises(SchemaMismatch):
        ingest.ingest_invoice_lines(spark, os.path.join(scratch, "bad"), os.path.join(scratch, "out"))
    missing = tables.invoice_lines(spark, sf001).drop("loaded_at")
    missing.write.parquet(os.path.join(scratch, "missing"))
    with pytest.raises(SchemaMismatch):
        ingest.ingest_invoice_lines(spark, os.path.join(scratch, "missing"), os.path.join(scratch, "out2"))


def test_ingest_csv_fails_on_unreadable_time(spark):
    scratch = tempfile.mkdtemp(prefix="ingest-csv-")
    header = "invoice_no,stock_code,description,quantity,invoice_ts,unit_price,customer_id,country,loaded_at\n"
    good = "1,A1,CUP,2,2011-01-10 10:00:00,1.5000,7,United Kingdom,2011-01-10 11:00:00\n"
    with open(os.path.join(scratch, "good.csv"), "w") as f:
        f.write(header + good)
    out = ingest.ingest_invoice_lines(spark, os.path.join(scratch, "good.csv"), os.path.join(scratch, "o1"), "csv")
    assert out.count() == 1 and str(out.first()["revenue"]) == "3.0000"
    os.makedirs(os.path.join(scratch, "bad"))
    with open(os.path.join(scratch, "bad", "bad.csv"), "w") as f:
        f.write(header + good + good.replace("2011-01-10 10:00:00", "10/01/2011 ten o'clock"))
    with pytest.raises(Exception):
        ingest.ingest_invoice_lines(spark, os.path.join(scratch, "bad"), os.path.join(scratch, "o2"), "csv")


def test_growth_report_tables(spark, sf001):
    assert_same_rows(jobs.monthly_growth_report(spark, sf001), growth.MONTHLY_GROWTH_REPORT_SQL, sf001)
    out = tempfile.mkdtemp(prefix="report-")
    paths = reports.write_growth_report(tables.invoice_lines(spark, sf001), out)
    assert_same_rows(spark.read.parquet(paths["revenue_by_customer_type"]), growth.REVENUE_BY_CUSTOMER_TYPE_SQL, sf001)
    assert_same_rows(spark.read.parquet(paths["cohort_retention"]), growth.COHORT_RETENTION_SQL, sf001)


def test_growth_report_odd_rows(spark, odd):
    assert_same_rows(jobs.monthly_growth_report(spark, odd), growth.MONTHLY_GROWTH_REPORT_SQL, odd)


def test_segment_table_written(spark, sf001):
    seg = jobs.rfm_segmentation(spark, sf001)
    assert seg.count() == jobs.customer_rfm(spark, sf001).count()
    assert seg.columns[-1] == "segment"


UPSERT_SQL = """
SELECT customer_id, CAST(year(invoice_ts) * 100 + month(invoice_ts) AS INTEGER) AS year_month,
       CAST(SUM(quantity * unit_price) AS DECIMAL(38,4)) AS revenue, COUNT(*) AS lines,
       MAX(invoice_ts) AS last_invoice_ts
FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY 1, 2
"""


def test_upsert_equals_one_aggregate(spark, odd):
    assert_same_rows(jobs.upsert_customer_month_revenue(spark, odd), UPSERT_SQL, odd)


def test_upsert_batch_by_batch_and_reruns(spark, sf0001):
    lines = tables.invoice_lines(spark, sf0001)
    table_dir = tempfile.mkdtemp(prefix="upsert-")
    dates = upsert.batch_dates(lines)
    v = 0
    for d in dates[:5]:
        v = upsert.merge_batches(spark, lines, table_dir, [d])
    assert v == 5
    again = upsert.merge_batches(spark, lines, table_dir, [dates[2]])
    assert again == 5
    upsert.merge_batches(spark, lines, table_dir)
    upsert.merge_batches(spark, lines, table_dir)
    assert_same_rows(upsert.read_table(spark, table_dir), UPSERT_SQL, sf0001)


def test_upsert_rewrites_only_touched_months(spark, sf0001):
    lines = tables.invoice_lines(spark, sf0001)
    table_dir = tempfile.mkdtemp(prefix="upsert-months-")
    dates = upsert.batch_dates(lines)
    upsert.merge_batches(spark, lines, table_dir, dates[:3])
    before = upsert.month_folders(spark, table_dir)
    later = [d for d in dates if d.year == 2011 and d.month >= 6][:1]
    upsert.merge_batches(spark, lines, table_dir, later)
    after = upsert.month_folders(spark, table_dir)
    touched = {
        r[0]
        for r in lines.where(F.to_date("loaded_at").isin(later) & F.col("customer_id").isNotNull())
        .select((F.year("invoice_ts") * 100 + F.month("invoice_ts")).alias("m"))
        .distinct()
        .collect()
    }
    for m, path in before.items():
        if m not in touched:
            assert after[m] == path
    assert all(after[m] != before.get(m) for m in touched)


def test_period_filters_prune_month_folders(spark, sf001):
    from cohortix.plans import rfm

    out = jobs.ingest_invoice_lines(spark, sf001)
    period = rfm.period_lines(out, "2011-03-01", "2011-06-01")
    plan = period._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year_month" in plan.split("PartitionFilters")[1][:200]
    direct = rfm.period_lines(tables.invoice_lines(spark, sf001), "2011-03-01", "2011-06-01")
    assert period.count() == direct.count()


def test_command_line_runs_a_job(spark, sf0001):
    from cohortix.__main__ import job_names, main

    names = job_names()
    assert "cohort_retention" in names and "write_tables" not in names
    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["monthly_units", sf0001, os.path.join(out, "units"), "--shuffle-partitions", "8"]) == 0
    assert spark.read.parquet(os.path.join(out, "units")).count() > 0


def test_ingest_csv_fails_on_unreadable_number(spark):
    scratch = tempfile.mkdtemp(prefix="ingest-num-")
    header = "invoice_no,stock_code,description,quantity,invoice_ts,unit_price,customer_id,country,loaded_at\n"
    # Made-up line whose quantity is text.
    bad = "1,A1,CUP,two,2011-01-10 10:00:00,1.5000,7,United Kingdom,2011-01-10 11:00:00\n"
    with open(os.path.join(scratch, "bad.csv"), "w") as f:
        f.write(header + bad)
    with pytest.raises(Exception):
        ingest.ingest_invoice_lines(spark, os.path.join(scratch, "bad.csv"), os.path.join(scratch, "out"), "csv")


def test_a_written_step_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {f for f in disk.getAllFiles().mkString(" ").split() if "/shuffle_" in f}

    before = shuffle_files()
    counts = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    for _ in range(50):  # Spark removes them in the background
        if not shuffle_files() - before:
            break
        time.sleep(0.2)
    assert not shuffle_files() - before
    assert {r["k"]: r["count"] for r in counts.collect()} == {k: 143 if k < 6 else 142 for k in range(7)}


def test_line_table_is_written_without_sorting_rows_by_month(spark, sf0001, tmp_path):
    ingest.write_line_table(ingest.line_table(tables.invoice_lines(spark, sf0001)), str(tmp_path / "lines"))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
    assert len([f for f in os.listdir(tmp_path / "lines") if f.startswith("year_month=")]) == 13
