"""Daily sales forecasts that follow the seasons of the week and of the year.

Every store-item series carries a small state from day to day: a level, a factor
for each weekday and one for each month.  Expected sales are the product of the
three, and each day's surprise moves all of them a little.  A series is one row with
its days in order (as many as the calendar has, however many lines were sold), so the
series spread over the cluster and each is walked through once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AHEAD = 28
LEVEL_RATE = 0.01
WEEKDAY_RATE = 0.01
MONTH_RATE = 0.05
#: Days whose mean is the first level.
FIRST_DAYS = 28


def _season(state: Column, day: Column) -> tuple[Column, Column]:
    """The weekday's and the month's factor on ``day``."""
    return F.element_at(state["weekdays"], F.dayofweek(day)), F.element_at(state["months"], F.month(day))


def _expected(state: Column, day: Column) -> Column:
    weekday, month = _season(state, day)
    return state["level"] * weekday * month


def _after_day(state: Column, row: Column) -> Column:
    """The state after a day's sales; one day's surprise counts as the whole level at most."""
    weekday, month = _season(state, row["day"])
    error = row["sales"] - _expected(state, row["day"])
    share = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.coalesce(F.try_divide(error, state["level"]), F.lit(0.0))))
    # a weekday's factor settles quickly while it has few weeks behind it
    weekday_rate = F.greatest(F.lit(WEEKDAY_RATE), F.lit(1.0) / (state["days"] / 7 + 8))

    def moved(factors: Column, place: Column, change: Column) -> Column:
        return F.transform(factors, lambda f, i: F.when(i + 1 == place, F.greatest(F.lit(0.0), f + change)).otherwise(f))

    return F.struct(
        F.when(state["level"] > 0, F.greatest(F.lit(0.0), state["level"] + LEVEL_RATE * weekday * month * error))
        .otherwise(F.greatest(F.lit(0.0), LEVEL_RATE * row["sales"])).alias("level"),
        moved(state["weekdays"], F.dayofweek(row["day"]), weekday_rate * month * share).alias("weekdays"),
        moved(state["months"], F.month(row["day"]), MONTH_RATE * weekday * share).alias("months"),
        (state["days"] + 1).alias("days"))


def seasonal_forecast(daily: DataFrame, ahead: int = AHEAD) -> DataFrame:
    """Expected sales of every series for the next ``ahead`` days, and for the last ``ahead`` as a backtest.

    Forecasts of the last days know only what was sold before them.  There is one
    row per series and date, also where nothing was recorded; ``sales`` is null there
    and on coming days.  A series without any known sales has null forecasts.
    """
    last = daily.agg(F.max("sale_date")).first()[0]
    if last is None:
        last = F.lit(None).cast("date")
    last_day = F.lit(last)
    known_until = F.date_sub(last_day, ahead)
    days = daily.groupBy("store", "item", "sale_date").agg(F.sum("sales").alias("sales")).where(F.col("sale_date").isNotNull())
    series = days.groupBy("store", "item").agg(
        F.array_sort(F.collect_list(F.when(F.col("sales").isNotNull(), F.struct(
            F.col("sale_date").alias("day"), F.col("sales").cast("double").alias("sales"))))).alias("history"),
        F.map_from_entries(F.collect_list(F.when(F.col("sale_date") > known_until, F.struct("sale_date", "sales")))).alias("recent"))

    def first_state(history: Column) -> Column:
        start = F.slice(history, 1, FIRST_DAYS)
        total = F.aggregate(start, F.lit(0.0), lambda s, row: s + row["sales"])
        return F.struct(F.greatest(F.lit(0.0), F.try_divide(total, F.size(start))).alias("level"),
                        F.array_repeat(F.lit(1.0), 7).alias("weekdays"), F.array_repeat(F.lit(1.0), 12).alias("months"),
                        F.lit(0).alias("days"))

    earlier = F.filter("history", lambda row: row["day"] <= known_until)
    later = F.filter("history", lambda row: row["day"] > known_until)
    states = series.withColumn("before", F.when(F.size(earlier) > 0, F.aggregate(earlier, first_state(earlier), _after_day)))
    states = states.withColumn("now", F.when(F.col("before").isNotNull(), F.aggregate(later, F.col("before"), _after_day))
                               .when(F.size(later) > 0, F.aggregate(later, first_state(later), _after_day)))
    dates = F.sequence(F.date_add(known_until, 1), F.date_add(last_day, ahead))
    return states.select("store", "item", "recent", "before", "now", F.explode(dates).alias("sale_date")).select(
        "store", "item", "sale_date", F.try_element_at("recent", F.col("sale_date")).alias("sales"),
        F.when(F.col("sale_date") > last_day, _expected(F.col("now"), F.col("sale_date")))
        .otherwise(_expected(F.col("before"), F.col("sale_date"))).alias("predicted_sales"))
