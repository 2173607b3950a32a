"""Streams over landing files: late and repeated lines, restarts and unfinished batches."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows

from cohortix.plans.growth import MONTHLY_REVENUE_SQL
from cohortix.sources import tables
from cohortix.streaming import batches, monthly_revenue, purchase_cadence


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_cadence_of_a_table(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(purchase_cadence.purchase_cadence(tables.invoice_lines(spark, folder)), purchase_cadence.PURCHASE_CADENCE_SQL, folder)


def test_late_lines_split_gaps_across_restarts(spark, tmp_path):
    def land(*days):
        rows = [(1, dt.datetime(2011, 5, day), "United Kingdom") for day in days] + [(None, dt.datetime(2011, 5, 1), "United Kingdom")]
        lines = spark.createDataFrame(rows, "customer_id long, invoice_ts timestamp_ntz, country string")
        missing = [f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in tables.INVOICE_LINES_SCHEMA if f.name not in lines.columns]
        lines.selectExpr("*", *missing).write.mode("append").parquet(f"{tmp_path}/landing")
        purchase_cadence.start_purchase_cadence_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/checkpoint", f"{tmp_path}/sink").awaitTermination()
        return [tuple(r)[1:] for r in purchase_cadence.read_purchase_cadence(spark, f"{tmp_path}/sink").collect()]

    assert purchase_cadence.read_purchase_cadence(spark, f"{tmp_path}/sink").collect() == []
    assert land(3) == [(1, dt.date(2011, 5, 3), None, None, None)]
    assert land(13, 3) == [(2, dt.date(2011, 5, 13), 10, 10.0, None)]
    assert land(9) == [(3, dt.date(2011, 5, 13), 4, 5.0, pytest.approx(2**0.5))]


def test_unfinished_and_replayed_batches(spark, tmp_path):
    def rows(revenue):
        return spark.createDataFrame([(201101, revenue, 1)], "year_month int, revenue int, line_count long").selectExpr(
            "year_month", "CAST(revenue AS decimal(38,4)) AS revenue", "line_count")

    sink = str(tmp_path)
    assert monthly_revenue.read_monthly_revenue(spark, sink).count() == 0
    batches.write_batch(rows(5), 0, sink)
    rows(9).write.parquet(batches.batch_folder(sink, 1))  # written, but never finished
    assert monthly_revenue.read_monthly_revenue(spark, sink).first()["revenue"] == 5
    batches.write_batch(rows(7), 1, sink)
    batches.write_batch(rows(8), 1, sink)
    assert monthly_revenue.read_monthly_revenue(spark, sink).first()["revenue"] == 7


def test_monthly_revenue_stream_equals_the_table(spark, sf001, tmp_path):
    lines = tables.invoice_lines(spark, sf001)
    for part in (lines.where("loaded_at < '2011-07-01'"), lines.where("loaded_at >= '2011-07-01'")):
        part.write.mode("append").parquet(f"{tmp_path}/landing")
        monthly_revenue.start_monthly_revenue_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/checkpoint", f"{tmp_path}/sink").awaitTermination()
    assert_same_rows(monthly_revenue.read_monthly_revenue(spark, f"{tmp_path}/sink").drop("line_count"), MONTHLY_REVENUE_SQL, sf001)
