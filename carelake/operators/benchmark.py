"""Readmissions per hospital, compared with what its patients' age and sex would lead to expect."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import age_years, utc_date
from carelake.operators.clean import age_band, as_of_date


def care_episodes(stays: DataFrame) -> DataFrame:
    """Join a patient's stays that overlap or lie at most a day apart, such as transfers, to one episode.

    The episode belongs to the organization of the stay that stops last.
    ``next_start`` is the day on which the patient's next episode begins.
    """
    days = stays.where(F.col("patient_id").isNotNull()).withColumns(
        {"start_day": utc_date("encounter_start"), "stop_day": utc_date("encounter_stop")})
    order = Window.partitionBy("patient_id").orderBy("encounter_start", "encounter_stop")
    so_far = F.max("stop_day").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.datediff("start_day", so_far) > 1, F.lit(True))
    numbered = days.withColumn("_begins", begins.cast("int")).withColumn("episode", F.sum("_begins").over(
        order.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.min(F.struct((-F.unix_micros("encounter_stop")).alias("stop"), "organization_id"))
    episodes = numbered.groupBy("patient_id", "episode").agg(
        F.min("start_day").alias("start_day"), F.max("stop_day").alias("stop_day"), last.alias("last"))
    following = F.lead("start_day").over(Window.partitionBy("patient_id").orderBy("episode"))
    return episodes.select("patient_id", F.col("last.organization_id").alias("organization_id"), "start_day", "stop_day",
                           following.alias("next_start"))


def readmission_benchmark(stays: DataFrame, patients: DataFrame, as_of: str | _dt.date, days: int = 30) -> DataFrame:
    """Episodes, readmissions within ``days``, those expected and their ratio per organization.

    Only episodes that ended more than ``days`` before ``as_of`` count.  The
    expected number is what the organization would have if each of its
    patients were readmitted as often as all patients of the same sex and age
    band.
    """
    people = patients.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.min("gender").alias("gender"), F.min("birth_date").alias("birth_date"))
    ended = care_episodes(stays).where(F.datediff(as_of_date(as_of), "stop_day") > days)
    back = F.coalesce(F.datediff("next_start", "stop_day") <= days, F.lit(False))
    per = ended.join(people, "patient_id", "left").groupBy(
        "organization_id", F.coalesce("gender", F.lit("")).alias("sex"),
        age_band(age_years(F.col("birth_date"), F.col("stop_day"))).alias("band")).agg(
        F.count(F.lit(1)).alias("episodes"), F.count_if(back).alias("returned"))
    groups = per.groupBy("sex", "band").agg((F.sum("returned") / F.sum("episodes")).alias("usual"))
    expected = F.sum(F.col("episodes") * F.col("usual"))
    return per.join(groups, ["sex", "band"]).groupBy("organization_id").agg(
        F.sum("episodes").alias("index_episodes"), F.sum("returned").alias("readmissions"),
        expected.alias("expected_readmissions")).withColumn(
        "readmission_ratio", F.try_divide(F.col("readmissions").cast("double"), F.col("expected_readmissions")))
