"""Jobs that write their results as tables for downstream readers.

The monthly growth report writes three tables from one customer-month table
that is computed once and kept in the shared checkpoint folder, so the
line-level data is scanned twice in all (monthly totals and customer months)
however many tables are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortix.functions.expressions import UK
from cohortix.plans import growth, rfm
from cohortix.sources.storage import materialize

GROWTH_TABLES = ("monthly_metrics", "revenue_by_customer_type", "cohort_retention")


def write_growth_report(lines: DataFrame, out_dir: str, excluded_months: tuple[int, ...] = (201012, 201112),
                        country: str = UK) -> dict[str, str]:
    """Writes the monthly dashboard, New/Existing revenue and cohort retention under ``out_dir``."""
    months = materialize(growth.customer_months(lines, country))
    tables = {
        "monthly_metrics": growth.report_from(growth.monthly_totals(lines), months),
        "revenue_by_customer_type": growth.revenue_by_type_from(months, excluded_months),
        "cohort_retention": growth.cohorts_from(months),
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def write_customer_segments(lines: DataFrame, out_path: str, k: int = 4, country: str = UK) -> str:
    """Writes the RFM segment table (values, clusters, score, segment) of every customer."""
    rfm.rfm_segmentation(lines, k, country=country).write.mode("overwrite").parquet(out_path)
    return out_path
