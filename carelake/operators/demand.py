"""Monthly demand forecasts per procedure.

A procedure's forecast is its mean month over the last year, times how busy
the calendar month usually is.  The last year holds each season once, so the
mean has no season in it and follows a trend more closely than repeating last
year's month.  A rare procedure says little about its own seasons; it borrows
those of all procedures.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.clean import as_of_date
from carelake.sources.tables import append_record, new_version, switch_to

HORIZON = 3
#: Rows of a procedure per calendar month at which its own seasons count as much as everyone's.
OWN_SEASON_ROWS = 50


def monthly_counts(procedures: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Rows per procedure code and month before ``as_of``; undated rows are left out."""
    return (procedures.where(F.col("procedure_date") < as_of_date(as_of))
            .groupBy("procedure_code", F.trunc("procedure_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows")))


def seasonal_forecast(counts: DataFrame, origin: str | _dt.date) -> DataFrame:
    """Expected rows per code in the ``HORIZON`` months from ``origin`` on, learned from the months before it."""
    start = as_of_date(origin)
    known = counts.where(F.col("month") < start).withColumn("season", F.month("month"))
    age = F.months_between(start, F.col("month"))
    recent = F.sum(F.when(age <= 12, F.col("rows")).otherwise(0))
    codes = known.groupBy("procedure_code").agg(recent.alias("year_rows"), F.sum("rows").alias("all_rows"))
    own = known.groupBy("procedure_code", "season").agg(F.sum("rows").alias("season_rows"))
    # one row: how long the records go back
    span = known.agg(F.max(age).cast("int").alias("months"), F.sum("rows").alias("total"))
    ahead = F.explode(F.array(*[F.add_months(start, i) for i in range(HORIZON)]))
    months = span.select("months", "total", ahead.alias("month"))
    # how often the calendar month lies within the records
    times = F.floor((F.col("months") + F.pmod(F.months_between(F.col("month"), start), F.lit(12))) / 12)
    months = months.withColumns({"season": F.month("month"), "times": times.cast("double")})
    everyone = known.groupBy("season").agg(F.sum("rows").alias("everyone_rows"))
    months = months.join(everyone, "season", "left").withColumn("usual", F.coalesce(F.try_divide(
        F.coalesce("everyone_rows", F.lit(0)) * F.col("months"), F.col("total") * F.col("times")), F.lit(1.0)))
    expected = F.col("all_rows") / F.col("months") * F.col("times")
    season = (F.coalesce("season_rows", F.lit(0)) + OWN_SEASON_ROWS * F.col("usual")) / (expected + OWN_SEASON_ROWS)
    # months has one row for each month ahead
    return codes.crossJoin(F.broadcast(months)).join(own, ["procedure_code", "season"], "left").select(
        "procedure_code", "month",
        (F.col("year_rows") / F.least(F.col("months"), F.lit(12)) * season).alias("forecast_count"))


def procedure_demand(procedures: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Forecasts for the three months from ``as_of`` on, and a back-test on the three months before it.

    One row per procedure code and month.  Back-test forecasts know nothing
    of the back-test months; a code first seen in them is expected 0 times.
    """
    counts = monthly_counts(procedures, as_of)
    day = _dt.date.fromisoformat(str(as_of))
    months_before = day.year * 12 + day.month - 1 - HORIZON
    test_start = _dt.date(months_before // 12, months_before % 12 + 1, 1)
    expected = seasonal_forecast(counts, test_start).unionByName(seasonal_forecast(counts, as_of))
    months = F.explode(F.array(*[F.add_months(as_of_date(test_start), i) for i in range(2 * HORIZON)]))
    grid = counts.where(F.col("procedure_code").isNotNull()).select("procedure_code").distinct().select(
        "procedure_code", months.alias("month"))
    past = F.col("month") < as_of_date(as_of)
    return grid.join(counts, ["procedure_code", "month"], "left").join(
        expected, ["procedure_code", "month"], "left").select(
        "procedure_code", "month", F.when(past, "backtest").otherwise("forecast").alias("kind"),
        F.when(past, F.coalesce("rows", F.lit(0))).alias("actual_count"),
        F.coalesce("forecast_count", F.lit(0.0)).alias("forecast_count"))


def publish_demand(procedures: DataFrame, as_of: str | _dt.date, root: str) -> DataFrame:
    """Replace the forecast table under ``root`` and record the back-test's errors in ``root/runs``."""
    spark = procedures.sparkSession
    location = new_version(root)
    procedure_demand(procedures, as_of).write.parquet(location)
    table = spark.read.parquet(location)
    error = table.where("kind = 'backtest'").agg(
        F.sum("actual_count").alias("actual_rows"), F.sum("forecast_count").alias("forecast_rows"),
        F.sum(F.abs(F.col("actual_count") - F.col("forecast_count"))).alias("absolute_error")).first()
    append_record(spark, f"{root}/runs", {"as_of": as_of, "table": location, **error.asDict()})
    switch_to(spark, root, location)
    return table
