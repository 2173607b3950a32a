"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UK = "United Kingdom"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(ts: str | Column = "invoice_ts") -> Column:
    """Integer month key ``100 * year + month``, e.g. 201103."""
    t = col_(ts)
    return (F.year(t) * 100 + F.month(t)).cast("int")


def line_revenue(quantity: str | Column = "quantity", price: str | Column = "unit_price") -> Column:
    """Exact decimal revenue of a line; returns and write-offs stay negative."""
    return col_(quantity) * col_(price)


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (23 hours gives 0, 25 hours gives 1), in any session zone."""
    return F.extract(F.lit("DAY"), col_(end) - col_(start)).cast("int")


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Days between two calendar dates, ignoring time of day."""
    return F.datediff(col_(end), col_(start))


def round_half_even(x: str | Column, digits: int = 2) -> Column:
    """Round half to even at ``digits`` places on the scaled value (0.125 -> 0.12)."""
    scale = float(10**digits)
    return F.rint(col_(x).cast("double") * F.lit(scale)) / F.lit(scale)


def to_decimal(text: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Parse text as a plain decimal number; anything else (blank, 'n/a', 'NaN', '1,234.50') is NULL."""
    c = col_(text)
    plain = c.rlike(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$")
    return F.when(plain, F.trim(c).try_cast(f"decimal({precision},{scale})"))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def is_uk_customer_line(country: str = UK) -> Column:
    """Lines of known customers in one country, compared exactly (case and blanks matter)."""
    return (F.col("country") == F.lit(country)) & F.col("customer_id").isNotNull()


def wilson_bounds(successes: str | Column, n: str | Column, z: float = 1.959964) -> tuple[Column, Column]:
    """Lower and upper bound of the Wilson score interval for a binomial rate."""
    k = col_(successes).cast("double")
    nn = col_(n).cast("double")
    p = k / nn
    z2 = F.lit(z * z)
    denom = F.lit(1.0) + z2 / nn
    centre = (p + z2 / (F.lit(2.0) * nn)) / denom
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / nn + z2 / (F.lit(4.0) * nn * nn)) / denom
    # Rounding must not push a bound past the rate or out of [0, 1].
    return F.greatest(F.lit(0.0), F.least(centre - half, p)), F.least(F.lit(1.0), F.greatest(centre + half, p))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Sample Pearson correlation, NULL when either side is constant or n < 2."""
    return F.try_divide(
        F.covar_samp(col_(x), col_(y)),
        F.stddev_samp(col_(x)) * F.stddev_samp(col_(y)),
    )
