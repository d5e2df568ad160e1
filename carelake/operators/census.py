"""Daily inpatient census by an interval sweep.

Stays are not spread over their days.  Each stay gives two events, its start
and its stop; running sums over the events of a day, and over the days of an
organization, give everything else.  The work follows the number of stays,
not their length, and only days without any event are filled in at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STAY_KEY = ["encounter_id", "patient_id", "organization_id", "encounter_start", "encounter_stop"]
DAY_MICROS = 86_400_000_000


def inpatient_stays(encounters: DataFrame) -> DataFrame:
    """Distinct inpatient stays at a known organization that stop after their start; re-sent copies are one stay."""
    stays = encounters.where((F.col("encounter_class") == "inpatient") & F.col("organization_id").isNotNull()
                             & (F.col("encounter_stop") > F.col("encounter_start")))
    return stays.select(*STAY_KEY).dropDuplicates()


def _events(stays: DataFrame) -> DataFrame:
    """Per organization and instant: starts, stops and the day they belong to.

    A stay that stops at midnight was last present on the day before, so its
    stop belongs to that day.
    """
    start, stop = F.unix_micros("encounter_start"), F.unix_micros("encounter_stop")
    day = lambda micros: F.floor(micros / F.lit(DAY_MICROS)).cast("int")
    event = lambda at, day, starts, stops: F.struct(at.alias("at"), day.alias("day"), F.lit(starts).alias("starts"),
                                                    F.lit(stops).alias("stops"))
    both = F.array(event(start, day(start), 1, 0), event(stop, day(stop - 1), 0, 1))
    return stays.select("organization_id", F.inline(both)).groupBy("organization_id", "day", "at").agg(
        F.sum("starts").alias("starts"), F.sum("stops").alias("stops"))


def inpatient_census(stays: DataFrame) -> DataFrame:
    """Admissions, discharges, census at midnight, peak and occupied hours per organization and day (UTC).

    Every day on which a stay is present has a row.  A stay is present from
    its start until just before its stop.
    """
    within = Window.partitionBy("organization_id", "day").orderBy("at")
    net: Column = F.col("starts") - F.col("stops")
    left = (F.col("day").cast("long") + 1) * DAY_MICROS - F.col("at")  # of the day, after the event
    days = _events(stays).withColumns({"level": F.sum(net).over(within), "_used": net * left}).groupBy(
        "organization_id", "day").agg(
        F.sum("starts").alias("admissions"), F.sum("stops").alias("discharges"),
        F.greatest(F.max("level"), F.lit(0)).alias("_rise"), F.sum("_used").alias("_used"))
    # an organization has as many rows here as days with events, however many stays it takes
    by_day = Window.partitionBy("organization_id").orderBy("day")
    days = days.withColumns({
        "midnight_census": F.sum(F.col("admissions") - F.col("discharges")).over(by_day),
        "_next": F.lead("day").over(by_day),
    }).withColumn("_before", F.col("midnight_census") - F.col("admissions") + F.col("discharges"))
    quiet = F.when((F.col("midnight_census") > 0) & (F.col("_next") > F.col("day") + 1),
                   F.sequence(F.col("day") + 1, F.col("_next") - 1))
    all_days = F.explode(F.concat(F.array("day"), F.coalesce(quiet, F.array().cast("array<int>"))))
    rows = days.withColumn("_date", all_days).withColumn("_event", F.col("_date") == F.col("day"))
    on_event = lambda value, otherwise: F.when(F.col("_event"), value).otherwise(otherwise)
    census = F.col("midnight_census")
    return rows.select(
        "organization_id", F.date_from_unix_date("_date").alias("census_date"),
        on_event(F.col("admissions"), F.lit(0)).alias("admissions"),
        on_event(F.col("discharges"), F.lit(0)).alias("discharges"),
        "midnight_census",
        on_event(F.col("_before") + F.col("_rise"), census).alias("peak_census"),
        (on_event(F.col("_before") * DAY_MICROS + F.col("_used"), census * DAY_MICROS) / F.lit(3.6e9)).alias("occupied_hours"))
