"""Monthly growth and retention metrics over invoice lines.

The monthly totals (revenue, units, line revenue) use every line: all
countries, anonymous lines, cancellations and repeated rows.  Customer metrics
use the lines of known customers in one country (the United Kingdom by
default), compared exactly as stored.

Plan shape: line-level rows are aggregated once to one row per customer and
month (``customer_months``) with map-side partial aggregation, so a customer
holding a large share of all lines costs no more than any other after the
first shuffle.  Windows then run per customer over at most one row per month,
and month-level windows run on a table whose size is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortix.functions.expressions import (
    UK,
    is_uk_customer_line,
    line_revenue,
    round_half_even,
    safe_ratio,
    year_month,
)
from cohortix.operators.skew import split_hot_join
from cohortix.sources.storage import materialize

REVENUE = "decimal(38,4)"


def with_line_measures(lines: DataFrame) -> DataFrame:
    """Adds ``year_month`` and exact ``revenue`` to invoice lines."""
    return lines.withColumns({"year_month": year_month("invoice_ts"), "revenue": line_revenue()})


def uk_customer_lines(lines: DataFrame, country: str = UK) -> DataFrame:
    """Lines of known customers of one country, with month and revenue."""
    return with_line_measures(lines.where(is_uk_customer_line(country)))


# ---------------------------------------------------------------- all lines


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Revenue, units and line count per month over every line."""
    return (
        with_line_measures(lines)
        .groupBy("year_month")
        .agg(
            F.sum("revenue").cast(REVENUE).alias("revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Net revenue per month, returns and anonymous sales included."""
    return monthly_totals(lines).select("year_month", "revenue")


def _with_growth(monthly: DataFrame) -> DataFrame:
    # One row per month: the unpartitioned window runs over a calendar-bounded table.
    prev = F.lag("revenue").over(Window.orderBy("year_month"))
    return monthly.withColumn("growth", safe_ratio("revenue", prev) - F.lit(1.0))


def revenue_growth(lines: DataFrame) -> DataFrame:
    """Month-on-month revenue growth against the previous month that has data."""
    return _with_growth(monthly_revenue(lines)).select("year_month", "revenue", "growth")


def monthly_units(lines: DataFrame) -> DataFrame:
    """Units per month, net of returns (the measure the business calls orders)."""
    return monthly_totals(lines).select("year_month", "units")


def average_line_revenue(lines: DataFrame) -> DataFrame:
    """Mean revenue per invoice line per month."""
    return monthly_totals(lines).select(
        "year_month", "lines", (F.col("revenue").cast("double") / F.col("lines")).alias("mean_line_revenue")
    )


def country_monthly_kpis(lines: DataFrame) -> DataFrame:
    """Revenue, units, lines, buying customers and anonymous lines per country and month."""
    return (
        with_line_measures(lines)
        .groupBy("country", "year_month")
        .agg(
            F.sum("revenue").cast(REVENUE).alias("revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("customer_id").alias("active_customers"),
            F.count_if(F.col("customer_id").isNull()).alias("anonymous_lines"),
        )
    )


# ---------------------------------------------------------------- customers


def customer_months(lines: DataFrame, country: str = UK) -> DataFrame:
    """One row per known customer and active month: revenue, lines, first and last time."""
    return (
        uk_customer_lines(lines, country)
        .groupBy("customer_id", "year_month")
        .agg(
            F.sum("revenue").cast(REVENUE).alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
        )
    )


def customer_month_revenue(lines: DataFrame, country: str = UK) -> DataFrame:
    """Net revenue and line count of each customer in each active month."""
    return customer_months(lines, country).select("customer_id", "year_month", "revenue", "lines")


def first_purchase(lines: DataFrame, country: str = UK) -> DataFrame:
    """Each customer's first purchase time and month."""
    return (
        lines.where(is_uk_customer_line(country))
        .groupBy("customer_id")
        .agg(F.min("invoice_ts").alias("first_ts"))
        .withColumn("first_year_month", year_month("first_ts"))
    )


def monthly_active_customers(lines: DataFrame, country: str = UK) -> DataFrame:
    """Distinct buying customers per month."""
    return (
        uk_customer_lines(lines, country)
        .groupBy("year_month")
        .agg(F.count_distinct("customer_id").alias("active_customers"))
    )


def typed_customer_months(lines: DataFrame, country: str = UK) -> DataFrame:
    """Customer months with the customer's first month and a New/Existing type."""
    return type_customer_months(customer_months(lines, country))


def type_customer_months(months: DataFrame) -> DataFrame:
    """Adds the customer's first month and New/Existing to a customer-month table."""
    first = F.min("year_month").over(Window.partitionBy("customer_id"))
    return (
        months
        .withColumn("first_year_month", first)
        .withColumn(
            "customer_type",
            F.when(F.col("year_month") == F.col("first_year_month"), F.lit("New")).otherwise(F.lit("Existing")),
        )
    )


def customer_type_lines(lines: DataFrame, country: str = UK) -> DataFrame:
    """Every line of a known customer tagged New (first month) or Existing.

    The per-customer first month, with each customer's line count, is
    checkpointed and joined back on ``customer_id``; customers holding more
    than a thousandth of the lines are joined by broadcast where their lines
    lie, so a wholesale customer never lands in a single task.
    """
    firsts = materialize(
        lines.where(is_uk_customer_line(country))
        .groupBy("customer_id")
        .agg(F.min("invoice_ts").alias("first_ts"), F.count(F.lit(1)).alias("lines"))
        .select("customer_id", year_month("first_ts").alias("first_year_month"), "lines")
    )
    tagged = split_hot_join(uk_customer_lines(lines, country), firsts, "customer_id", "lines")
    return tagged.select(
        "invoice_no",
        "stock_code",
        "customer_id",
        "invoice_ts",
        "quantity",
        "unit_price",
        "year_month",
        "revenue",
        F.when(F.col("year_month") == F.col("first_year_month"), F.lit("New"))
        .otherwise(F.lit("Existing"))
        .alias("customer_type"),
    )


def revenue_by_customer_type(
    lines: DataFrame, excluded_months: tuple[int, ...] = (201012, 201112), country: str = UK
) -> DataFrame:
    """Revenue per month split into New and Existing customers; partial months removed after typing."""
    return revenue_by_type_from(customer_months(lines, country), excluded_months)


def revenue_by_type_from(months: DataFrame, excluded_months: tuple[int, ...] = (201012, 201112)) -> DataFrame:
    typed = type_customer_months(months)
    if excluded_months:
        typed = typed.where(~F.col("year_month").isin(list(excluded_months)))
    return typed.groupBy("year_month", "customer_type").agg(F.sum("revenue").cast(REVENUE).alias("revenue"))


def new_customer_ratio(lines: DataFrame, country: str = UK) -> DataFrame:
    """New over existing active customers per month; months lacking either are dropped."""
    typed = typed_customer_months(lines, country)
    return (
        typed.groupBy("year_month")
        .agg(
            F.count_if(F.col("customer_type") == "New").alias("new_customers"),
            F.count_if(F.col("customer_type") == "Existing").alias("existing_customers"),
        )
        .where((F.col("new_customers") > 0) & (F.col("existing_customers") > 0))
        .withColumn("ratio", safe_ratio("new_customers", "existing_customers"))
    )


def month_span(lines: DataFrame) -> list[int]:
    """Every calendar month from the first to the last month of the lines, as yyyymm keys."""
    row = lines.agg(F.min("invoice_ts").alias("lo"), F.max("invoice_ts").alias("hi")).first()
    if row is None or row["lo"] is None:
        return []
    y, m = row["lo"].year, row["lo"].month
    months = []
    while (y, m) <= (row["hi"].year, row["hi"].month):
        months.append(100 * y + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def activity_matrix(lines: DataFrame, months: list[int] | None = None, country: str = UK) -> DataFrame:
    """Customer-by-month 0/1 matrix, one ``m_<yyyymm>`` column per month of the span."""
    if months is None:
        months = month_span(lines)
    active = uk_customer_lines(lines, country).select("customer_id", "year_month")
    return active.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("year_month") == m, 1).otherwise(0)).cast("int").alias(f"m_{m}") for m in months]
    )


def _indexed_customer_months(months: DataFrame) -> DataFrame:
    """Distinct (customer, month) with the month's position among the months that have data."""
    active = months.select("customer_id", "year_month")
    # One row per month with data: small and bounded by the calendar, so the
    # unpartitioned window and the broadcast join below stay cheap.
    months = active.select("year_month").distinct().withColumn(
        "month_index", F.row_number().over(Window.orderBy("year_month"))
    )
    return active.join(F.broadcast(months), "year_month")


def top_customers(lines: DataFrame, n: int = 10, country: str = UK) -> DataFrame:
    """The ``n`` customers with the highest net revenue in each month, and their share of it; ties to the smaller id.

    Lines are summed per customer and month before ranking, so a month's window
    holds one row per customer, and Spark keeps only each task's best ``n``.
    """
    spent = lines.where(is_uk_customer_line(country)).groupBy(year_month().alias("year_month"), "customer_id").agg(
        F.sum(line_revenue()).cast("decimal(38,4)").alias("revenue"))
    total = spent.groupBy("year_month").agg(F.sum("revenue").alias("total"))
    best = Window.partitionBy("year_month").orderBy(F.desc("revenue"), "customer_id")
    ranked = spent.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n)
    return ranked.join(total, "year_month").select(
        "year_month", "position", "customer_id", "revenue", safe_ratio("revenue", "total").alias("revenue_share"))


TOP_CUSTOMERS_SQL = """
WITH spent AS (
  SELECT CAST(100 * year(invoice_ts) + month(invoice_ts) AS INT) AS year_month, customer_id, SUM(quantity * unit_price) AS revenue
  FROM invoice_lines WHERE country = 'United Kingdom' AND customer_id IS NOT NULL GROUP BY ALL)
SELECT year_month, CAST(row_number() OVER (PARTITION BY year_month ORDER BY revenue DESC, customer_id) AS INT) AS position,
       customer_id, revenue, CAST(revenue AS DOUBLE) / NULLIF(CAST(SUM(revenue) OVER (PARTITION BY year_month) AS DOUBLE), 0) AS revenue_share
FROM spent QUALIFY position <= 10
"""


def repeat_purchase_rate(lines: DataFrame, days: int = 90, country: str = UK) -> DataFrame:
    """Share of each month's first-time customers who buy again within ``days`` whole days of their first purchase.

    Lines at the very time of the first purchase belong to it.  ``is_complete``
    tells whether the lines reach far enough for every customer of the month.
    Lines are reduced to one row per customer and day before any window.
    """
    by_day = lines.where(is_uk_customer_line(country)).groupBy("customer_id", F.to_date("invoice_ts").alias("day")).agg(
        F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts"))
    customer = Window.partitionBy("customer_id")
    in_order = customer.orderBy("day")
    period = F.make_dt_interval(F.lit(days + 1))
    firsts = by_day.select(
        "first_ts",
        F.row_number().over(in_order).alias("position"),
        ((F.col("last_ts") > F.col("first_ts")) | (F.lead("first_ts").over(in_order) < F.col("first_ts") + period)).alias("again"),
        F.max("last_ts").over(customer).alias("last_ts"),
    ).where("position = 1")
    monthly = firsts.groupBy(year_month("first_ts").alias("year_month")).agg(
        F.count(F.lit(1)).alias("new_customers"), F.count_if("again").alias("repeat_customers"),
        F.max("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    return monthly.select(
        "year_month", "new_customers", "repeat_customers",
        safe_ratio("repeat_customers", "new_customers").alias("repeat_rate"),
        (F.max("last_ts").over(Window.partitionBy()) >= F.col("first_ts") + period).alias("is_complete"))


def product_returns(lines: DataFrame) -> DataFrame:
    """Units sold and returned per product, and how long after buying it customers return it.

    A return is matched with the customer's latest earlier sale of the product.
    Lines are first summed per product, customer and time; anonymous lines, which
    match nothing, become one row per product.
    """
    cancelled, units = F.col("invoice_no").startswith("C"), F.col("quantity").cast("bigint")
    sold = F.when(~cancelled & (units > 0), units)
    returned = F.when(cancelled & (units < 0), -units)
    known_ts = F.when(F.col("customer_id").isNotNull(), F.col("invoice_ts"))
    moves = lines.groupBy("stock_code", "customer_id", known_ts.alias("ts")).agg(
        F.sum(sold).alias("sold"), F.sum(returned).alias("returned"), F.count(returned).alias("returns"))
    earlier = Window.partitionBy("stock_code", "customer_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    bought = F.last(F.when(F.col("sold").isNotNull(), F.col("ts")), ignorenulls=True).over(earlier)
    seconds = (F.col("ts") - F.col("bought_ts")).cast("interval second").cast("decimal(20,6)").cast("double")
    per_product = (
        moves.where("sold IS NOT NULL OR returned IS NOT NULL")
        .withColumn("bought_ts", bought)
        .groupBy("stock_code")
        .agg(
            F.coalesce(F.sum("sold"), F.lit(0)).alias("sold_units"),
            F.coalesce(F.sum("returned"), F.lit(0)).alias("returned_units"),
            F.sum(F.when(F.col("bought_ts").isNotNull(), F.col("returns")).otherwise(0)).alias("matched_returns"),
            F.sum("returns").alias("returns"),
            F.sum(F.col("returns") * seconds / 86400).alias("days"),
        )
    )
    return per_product.select(
        "stock_code", "sold_units", "returned_units", safe_ratio("returned_units", "sold_units").alias("return_rate"),
        "matched_returns", (F.col("returns") - F.col("matched_returns")).alias("unmatched_returns"),
        safe_ratio("days", "matched_returns").alias("mean_days_to_return"))


def monthly_retention(lines: DataFrame, skip_months: int = 2, country: str = UK) -> DataFrame:
    """Share of each month's active customers also active in the previous month with data.

    Rates divide by the current month's active customers.  By default the
    first two months are left out, as the business reports them.
    """
    return retention_from(materialize(customer_months(lines, country)), skip_months)


def retention_from(months: DataFrame, skip_months: int = 2) -> DataFrame:
    idx = _indexed_customer_months(months)
    prev = F.lag("month_index").over(Window.partitionBy("customer_id").orderBy("month_index"))
    return (
        idx.withColumn("prev_index", prev)
        .groupBy("year_month", "month_index")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count_if(F.col("prev_index") == F.col("month_index") - 1).alias("retained_customers"),
        )
        .where(F.col("month_index") > skip_months)
        .select(
            "year_month",
            "active_customers",
            "retained_customers",
            safe_ratio("retained_customers", "active_customers").alias("retention_rate"),
        )
    )


def cohort_retention(lines: DataFrame, first_cohort_index: int = 2, country: str = UK) -> DataFrame:
    """For each month's active customers, the share active in every month since, without a break.

    Gaps and islands: within a customer, ``month_index - row_number`` is
    constant over a run of consecutive months with data, and the run's last
    month is how far the customer stays without a break from any month of the
    run.  Counting rows by ``(month_index, run_end)`` gives every cohort cell
    without a self-join of customers; all later steps work on tables of at
    most (months x months) rows.
    """
    return cohorts_from(materialize(customer_months(lines, country)), first_cohort_index)


def cohorts_from(months: DataFrame, first_cohort_index: int = 2) -> DataFrame:
    """Cohort cells from a customer-month table, in one chain of steps.

    Each step reads only the previous one: runs of consecutive months per
    customer, then (month, run end) counts of at most months x months rows,
    then one pass over those counts that expands each cohort month over the
    later months and sums, per cell, every member and the members whose run
    reaches that month.
    """
    idx = _indexed_customer_months(months)
    by_customer = Window.partitionBy("customer_id").orderBy("month_index")
    runs = idx.withColumn("run", F.col("month_index") - F.row_number().over(by_customer))
    run_end = F.max("month_index").over(Window.partitionBy("customer_id", "run"))
    cells = (
        runs.withColumn("run_end", run_end)
        .groupBy("month_index", "year_month", "run_end")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    # The cells table is calendar-bounded, so a window over all of it is cheap.
    everything = Window.partitionBy()
    cells = cells.withColumns(
        {
            "last_index": F.max("month_index").over(everything),
            "month_of": F.map_from_entries(F.collect_set(F.struct("month_index", "year_month")).over(everything)),
        }
    )
    expanded = cells.where(F.col("month_index") >= first_cohort_index).select(
        F.col("year_month").alias("cohort_month"),
        "run_end",
        "customers",
        "month_of",
        F.explode(F.sequence(F.col("month_index"), F.col("last_index"))).alias("n_index"),
    )
    return (
        expanded.groupBy("cohort_month", "n_index")
        .agg(
            F.sum("customers").cast("bigint").alias("cohort_size"),
            F.sum(F.when(F.col("run_end") >= F.col("n_index"), F.col("customers")).otherwise(0))
            .cast("bigint")
            .alias("retained"),
            F.first("month_of").alias("month_of"),
        )
        .select(
            "cohort_month",
            F.element_at(F.col("month_of"), F.col("n_index")).alias("year_month"),
            "cohort_size",
            "retained",
        )
        .withColumn("rate", round_half_even(safe_ratio("retained", "cohort_size"), 2))
    )


def customer_summary_snapshot(lines: DataFrame) -> DataFrame:
    """One row per known customer over every country.

    Lines are first reduced to one row per customer, invoice, month and
    country, so the distinct counts work on far fewer rows than lines.
    """
    known = with_line_measures(lines.where(F.col("customer_id").isNotNull()))
    per_invoice = known.groupBy("customer_id", "invoice_no", "year_month", "country").agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("revenue").alias("revenue"),
    )
    is_cancel = F.col("invoice_no").startswith("C")
    return per_invoice.groupBy("customer_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count_distinct(F.when(~is_cancel, F.col("invoice_no"))).alias("invoices"),
        F.count_distinct(F.when(is_cancel, F.col("invoice_no"))).alias("cancellation_invoices"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.count_distinct("year_month").alias("active_months"),
        F.count_distinct("country").alias("countries"),
    )


def monthly_growth_report(lines: DataFrame, country: str = UK) -> DataFrame:
    """One monthly dashboard row: all-line totals beside the customer measures of one country.

    Months without lines of that country keep NULL customer columns.
    """
    return report_from(monthly_totals(lines), materialize(customer_months(lines, country)))


def report_from(totals: DataFrame, months: DataFrame) -> DataFrame:
    """The monthly dashboard from monthly totals and a customer-month table."""
    totals = _with_growth(totals).select(
        "year_month",
        "revenue",
        "growth",
        "units",
        (F.col("revenue").cast("double") / F.col("lines")).alias("mean_line_revenue"),
    )
    typed = type_customer_months(months)
    month_index = typed.select("year_month").distinct().withColumn(
        "month_index", F.row_number().over(Window.orderBy("year_month"))
    )
    prev = F.lag("month_index").over(Window.partitionBy("customer_id").orderBy("month_index"))
    per_month = (
        typed.join(F.broadcast(month_index), "year_month")
        .withColumn("prev_index", prev)
        .groupBy("year_month", "month_index")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count_if(F.col("customer_type") == "New").alias("new_customers"),
            F.count_if(F.col("prev_index") == F.col("month_index") - 1).alias("retained_customers"),
        )
        .select(
            "year_month",
            "active_customers",
            "new_customers",
            safe_ratio("new_customers", F.col("active_customers") - F.col("new_customers")).alias("new_ratio"),
            "retained_customers",
            F.when(F.col("month_index") > 2, safe_ratio("retained_customers", "active_customers")).alias(
                "retention_rate"
            ),
        )
    )
    # new_ratio is NULL when there are no new customers as well as when there are no existing ones.
    per_month = per_month.withColumn(
        "new_ratio", F.when(F.col("new_customers") > 0, F.col("new_ratio"))
    )
    return totals.join(per_month, "year_month", "left")


def cohort_revenue_retention(lines: DataFrame, country: str = UK) -> DataFrame:
    """Revenue kept by each first-purchase cohort in every later month with activity.

    A cohort is the customers whose first line falls in one month.  Per
    cohort and month with any of its lines: active customers, revenue, and
    revenue as a share of the cohort's first-month revenue (NULL when that
    is zero).  Everything is computed from the customer-month table; the two
    windows run over the small cohort-by-month aggregate.
    """
    typed = type_customer_months(materialize(customer_months(lines, country)))
    cells = typed.groupBy(F.col("first_year_month").alias("cohort_month"), "year_month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast(REVENUE).alias("revenue")
    )
    cohort = Window.partitionBy("cohort_month")
    first = F.when(F.col("year_month") == F.col("cohort_month"), F.col("revenue"))
    size = F.when(F.col("year_month") == F.col("cohort_month"), F.col("active_customers"))
    return cells.select(
        "cohort_month",
        "year_month",
        F.max(size).over(cohort).cast("bigint").alias("cohort_size"),
        "active_customers",
        "revenue",
        safe_ratio("revenue", F.max(first).over(cohort)).alias("revenue_share"),
    )


# ------------------------------------------------------------ DuckDB check SQL
# Independent DuckDB formulations over the raw tables, used by the tests.

_UK_LINES = """
uk AS (
  SELECT *, CAST(year(invoice_ts) * 100 + month(invoice_ts) AS INTEGER) AS year_month,
         quantity * unit_price AS revenue
  FROM invoice_lines
  WHERE country = 'United Kingdom' AND customer_id IS NOT NULL
)"""

MONTHLY_REVENUE_SQL = """
SELECT CAST(year(invoice_ts) * 100 + month(invoice_ts) AS INTEGER) AS year_month,
       CAST(SUM(quantity * unit_price) AS DECIMAL(38,4)) AS revenue
FROM invoice_lines
GROUP BY 1
"""

REVENUE_GROWTH_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL})
SELECT year_month, revenue,
       CAST(revenue AS DOUBLE)
         / NULLIF(CAST(LAG(revenue) OVER (ORDER BY year_month) AS DOUBLE), 0) - 1 AS growth
FROM m
"""

MONTHLY_UNITS_SQL = """
SELECT CAST(year(invoice_ts) * 100 + month(invoice_ts) AS INTEGER) AS year_month,
       CAST(SUM(quantity) AS BIGINT) AS units
FROM invoice_lines
GROUP BY 1
"""

AVERAGE_LINE_REVENUE_SQL = """
SELECT CAST(year(invoice_ts) * 100 + month(invoice_ts) AS INTEGER) AS year_month,
       COUNT(*) AS lines,
       CAST(CAST(SUM(quantity * unit_price) AS DECIMAL(38,4)) AS DOUBLE) / COUNT(*) AS mean_line_revenue
FROM invoice_lines
GROUP BY 1
"""

COUNTRY_MONTHLY_KPIS_SQL = """
SELECT country,
       CAST(year(invoice_ts) * 100 + month(invoice_ts) AS INTEGER) AS year_month,
       CAST(SUM(quantity * unit_price) AS DECIMAL(38,4)) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS units,
       COUNT(*) AS lines,
       COUNT(DISTINCT customer_id) AS active_customers,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS anonymous_lines
FROM invoice_lines
GROUP BY 1, 2
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
WITH {_UK_LINES}
SELECT year_month, COUNT(DISTINCT customer_id) AS active_customers
FROM uk GROUP BY 1
"""

FIRST_PURCHASE_SQL = f"""
WITH {_UK_LINES}
SELECT customer_id, MIN(invoice_ts) AS first_ts,
       CAST(year(MIN(invoice_ts)) * 100 + month(MIN(invoice_ts)) AS INTEGER) AS first_year_month
FROM uk GROUP BY 1
"""

CUSTOMER_TYPE_LINES_SQL = f"""
WITH {_UK_LINES},
f AS (SELECT customer_id, MIN(year_month) AS first_year_month FROM uk GROUP BY 1)
SELECT invoice_no, stock_code, customer_id, invoice_ts, quantity, unit_price, year_month,
       CAST(revenue AS DECIMAL(29,4)) AS revenue,
       CASE WHEN year_month = first_year_month THEN 'New' ELSE 'Existing' END AS customer_type
FROM uk JOIN f USING (customer_id)
"""

CUSTOMER_MONTH_REVENUE_SQL = f"""
WITH {_UK_LINES}
SELECT customer_id, year_month, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue, COUNT(*) AS lines
FROM uk GROUP BY 1, 2
"""

ACTIVITY_MATRIX_SQL = f"""
WITH {_UK_LINES}
SELECT customer_id,
""" + ",\n".join(
    f"       CAST(MAX(CASE WHEN year_month = {m} THEN 1 ELSE 0 END) AS INTEGER) AS m_{m}"
    for m in [201012] + [201100 + i for i in range(1, 13)]
) + """
FROM uk GROUP BY customer_id
"""

_INDEXED_MONTHS = f"""
WITH {_UK_LINES},
a AS (SELECT DISTINCT customer_id, year_month FROM uk),
m AS (SELECT year_month, ROW_NUMBER() OVER (ORDER BY year_month) AS idx
      FROM (SELECT DISTINCT year_month FROM a) d),
ai AS (SELECT a.customer_id, a.year_month, m.idx FROM a JOIN m USING (year_month))"""

MONTHLY_RETENTION_SQL = f"""
{_INDEXED_MONTHS},
x AS (
  SELECT p.year_month, p.idx, p.customer_id, q.customer_id AS kept
  FROM ai p LEFT JOIN ai q ON q.customer_id = p.customer_id AND q.idx = p.idx - 1
)
SELECT year_month, COUNT(*) AS active_customers, COUNT(kept) AS retained_customers,
       CAST(COUNT(kept) AS DOUBLE) / COUNT(*) AS retention_rate
FROM x GROUP BY year_month, idx HAVING idx > 2
"""

COHORT_RETENTION_SQL = f"""
{_INDEXED_MONTHS},
grid AS (
  SELECT c.year_month AS cohort_month, c.idx AS cidx, n.year_month, n.idx AS nidx
  FROM m c JOIN m n ON n.idx >= c.idx WHERE c.idx >= 2
),
members AS (
  SELECT g.cohort_month, g.cidx, g.year_month, g.nidx, c.customer_id, COUNT(x.idx) AS months_active
  FROM grid g
  JOIN ai c ON c.idx = g.cidx
  LEFT JOIN ai x ON x.customer_id = c.customer_id AND x.idx BETWEEN g.cidx AND g.nidx
  GROUP BY ALL
)
SELECT cohort_month, year_month, COUNT(*) AS cohort_size,
       COUNT(*) FILTER (WHERE months_active = nidx - cidx + 1) AS retained,
       round_even(CAST(COUNT(*) FILTER (WHERE months_active = nidx - cidx + 1) AS DOUBLE)
                  / COUNT(*) * 100, 0) / 100 AS rate
FROM members GROUP BY cohort_month, year_month, cidx, nidx
"""

CUSTOMER_SUMMARY_SNAPSHOT_SQL = """
SELECT customer_id, MIN(invoice_ts) AS first_ts, MAX(invoice_ts) AS last_ts, COUNT(*) AS lines,
       COUNT(DISTINCT invoice_no) FILTER (WHERE NOT starts_with(invoice_no, 'C')) AS invoices,
       COUNT(DISTINCT invoice_no) FILTER (WHERE starts_with(invoice_no, 'C')) AS cancellation_invoices,
       CAST(SUM(quantity * unit_price) AS DECIMAL(38,4)) AS revenue,
       COUNT(DISTINCT CAST(year(invoice_ts) * 100 + month(invoice_ts) AS INTEGER)) AS active_months,
       COUNT(DISTINCT country) AS countries
FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

REVENUE_BY_CUSTOMER_TYPE_SQL = f"""
WITH {_UK_LINES},
f AS (SELECT customer_id, MIN(year_month) AS first_year_month FROM uk GROUP BY 1)
SELECT year_month, CASE WHEN year_month = first_year_month THEN 'New' ELSE 'Existing' END AS customer_type,
       CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue
FROM uk JOIN f USING (customer_id)
WHERE year_month NOT IN (201012, 201112)
GROUP BY 1, 2
"""

NEW_CUSTOMER_RATIO_SQL = f"""
WITH {_UK_LINES},
f AS (SELECT customer_id, MIN(year_month) AS first_year_month FROM uk GROUP BY 1),
t AS (SELECT DISTINCT uk.customer_id, year_month, year_month = first_year_month AS is_new
      FROM uk JOIN f USING (customer_id))
SELECT year_month, COUNT(*) FILTER (WHERE is_new) AS new_customers,
       COUNT(*) FILTER (WHERE NOT is_new) AS existing_customers,
       CAST(COUNT(*) FILTER (WHERE is_new) AS DOUBLE) / COUNT(*) FILTER (WHERE NOT is_new) AS ratio
FROM t GROUP BY 1
HAVING COUNT(*) FILTER (WHERE is_new) > 0 AND COUNT(*) FILTER (WHERE NOT is_new) > 0
"""

MONTHLY_GROWTH_REPORT_SQL = f"""
{_INDEXED_MONTHS},
f AS (SELECT customer_id, MIN(year_month) AS first_year_month FROM a GROUP BY 1),
c AS (
  SELECT p.year_month, p.idx, COUNT(*) AS active_customers,
         COUNT(*) FILTER (WHERE p.year_month = f.first_year_month) AS new_customers,
         COUNT(q.customer_id) AS retained_customers
  FROM ai p JOIN f USING (customer_id)
  LEFT JOIN ai q ON q.customer_id = p.customer_id AND q.idx = p.idx - 1
  GROUP BY 1, 2
),
t AS (
  SELECT CAST(year(invoice_ts) * 100 + month(invoice_ts) AS INTEGER) AS year_month,
         CAST(SUM(quantity * unit_price) AS DECIMAL(38,4)) AS revenue,
         CAST(SUM(quantity) AS BIGINT) AS units, COUNT(*) AS lines
  FROM invoice_lines GROUP BY 1
)
SELECT t.year_month, t.revenue,
       CAST(t.revenue AS DOUBLE) / NULLIF(CAST(LAG(t.revenue) OVER (ORDER BY t.year_month) AS DOUBLE), 0) - 1
         AS growth,
       t.units, CAST(t.revenue AS DOUBLE) / t.lines AS mean_line_revenue,
       c.active_customers, c.new_customers,
       CASE WHEN c.new_customers > 0 AND c.active_customers > c.new_customers
            THEN CAST(c.new_customers AS DOUBLE) / (c.active_customers - c.new_customers) END AS new_ratio,
       c.retained_customers,
       CASE WHEN c.idx > 2 THEN CAST(c.retained_customers AS DOUBLE) / c.active_customers END AS retention_rate
FROM t LEFT JOIN c USING (year_month)
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {_UK_LINES},
f AS (SELECT customer_id, MIN(invoice_ts) AS first_ts FROM uk GROUP BY 1),
r AS (SELECT customer_id, first_ts,
             bool_or(invoice_ts > first_ts AND invoice_ts < first_ts + INTERVAL 91 DAY) AS again
      FROM uk JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT CAST(year(first_ts) * 100 + month(first_ts) AS INTEGER) AS year_month, COUNT(*) AS new_customers,
       COUNT(*) FILTER (WHERE again) AS repeat_customers,
       CAST(COUNT(*) FILTER (WHERE again) AS DOUBLE) / COUNT(*) AS repeat_rate,
       (SELECT MAX(invoice_ts) FROM uk) >= MAX(first_ts) + INTERVAL 91 DAY AS is_complete
FROM r GROUP BY 1
"""

PRODUCT_RETURNS_SQL = """
WITH l AS (SELECT *, row_number() OVER () AS line FROM invoice_lines),
s AS (SELECT * FROM l WHERE NOT starts_with(invoice_no, 'C') AND quantity > 0),
r AS (SELECT * FROM l WHERE starts_with(invoice_no, 'C') AND quantity < 0),
m AS (SELECT r.line, r.stock_code, r.quantity, r.invoice_ts, MAX(s.invoice_ts) AS bought_ts
      FROM r LEFT JOIN s ON s.stock_code = r.stock_code AND s.customer_id = r.customer_id AND s.invoice_ts < r.invoice_ts
      GROUP BY ALL),
sold AS (SELECT stock_code, SUM(quantity) AS units FROM s GROUP BY 1),
back AS (SELECT stock_code, -SUM(quantity) AS units, COUNT(bought_ts) AS matched, COUNT(*) AS lines,
                AVG(epoch_us(invoice_ts) - epoch_us(bought_ts)) / 86400e6 AS days
         FROM m GROUP BY 1)
SELECT stock_code, CAST(COALESCE(sold.units, 0) AS BIGINT) AS sold_units,
       CAST(COALESCE(back.units, 0) AS BIGINT) AS returned_units,
       CAST(COALESCE(back.units, 0) AS DOUBLE) / CAST(sold.units AS DOUBLE) AS return_rate,
       COALESCE(matched, 0) AS matched_returns, COALESCE(lines - matched, 0) AS unmatched_returns,
       days AS mean_days_to_return
FROM sold FULL JOIN back USING (stock_code)
"""

COHORT_REVENUE_RETENTION_SQL = f"""
WITH {_UK_LINES},
f AS (SELECT customer_id, MIN(year_month) AS cohort_month FROM uk GROUP BY 1),
c AS (SELECT cohort_month, year_month, COUNT(DISTINCT customer_id) AS active_customers,
             CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue
      FROM uk JOIN f USING (customer_id) GROUP BY 1, 2),
base AS (SELECT cohort_month, active_customers AS cohort_size, revenue AS first_revenue FROM c
         WHERE year_month = cohort_month)
SELECT c.cohort_month, c.year_month, base.cohort_size, c.active_customers, c.revenue,
       CAST(c.revenue AS DOUBLE) / NULLIF(CAST(base.first_revenue AS DOUBLE), 0) AS revenue_share
FROM c JOIN base USING (cohort_month)
"""
