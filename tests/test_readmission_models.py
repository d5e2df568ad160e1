"""Readmission data sets, retraining and prediction confidence; patients and visits are made up for the tests."""

import datetime as dt
import random
from functools import cached_property

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from carelake.operators.clean import clean_encounters, clean_patients
from carelake.operators.labels import NUMERIC_FEATURES, with_split
from carelake.plans import jobs
from carelake.sources.feeds import FEED_SCHEMAS


def feed(spark, name, rows):
    schema = FEED_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def visit(i, patient, day, **more):
    return {"Id": i, "PATIENT": patient, "START": f"{day}T08:00:00Z", "STOP": f"{day}T09:00:00Z", "ORGANIZATION": "o",
            "ENCOUNTERCLASS": "inpatient", "BASE_ENCOUNTER_COST": "10.00", **more}


@pytest.fixture(scope="module")
def patients(spark):
    return clean_patients(feed(spark, "patients", [
        {"Id": "a", "BIRTHDATE": "1950-06-01", "GENDER": "M", "DEATHDATE": "2025-03-01"}, {"Id": "a", "BIRTHDATE": "1950-06-01"},
        {"Id": "b", "BIRTHDATE": "2000-01-01", "DEATHDATE": "2024-05-05"}, {"Id": "c"}, {"Id": None}, {"Id": "idle"}]))


VISITS = [
    visit("1", "a", "2024-11-01"), visit("2", "a", "2024-11-20"), visit("2", "a", "2024-11-20"),
    visit("3", "a", "2024-12-25"), visit("4", "a", "2025-01-10"),  # near the last visit before the cutoff, alone after it
    visit("5", "b", "2024-01-01"), visit("6", "b", "2025-02-01"), visit("7", "b", "2025-03-01"),
    visit("8", "c", "2025-02-01"), visit("9", "stranger", "2024-01-01"), visit("10", None, "2024-01-01"),
    visit("11", "b", "bad"),
]


def test_split_is_exact_where_patients_repeat(spark):
    rows = [(f"p{i % 7}", i % 3 == 0, i) for i in range(100)]  # 34 and 66 rows of seven patients
    split = with_split(spark.createDataFrame(rows, "patient_id string, has_readmission boolean, i int")).collect()
    assert sorted(r.i for r in split) == list(range(100))
    tests = [r.has_readmission for r in split if r.split == "test"]
    assert (tests.count(True), tests.count(False)) == (7, 13)


@pytest.fixture(scope="module")
def clinic(spark):
    """Patients who either come back within days all the time, or once a year."""
    rnd, rows = random.Random(2), []
    for i in range(120):
        often, day = i % 3 == 0, dt.date(2023, 1, 1) + dt.timedelta(rnd.randrange(300))
        while day < dt.date(2025, 7, 1):
            rows.append(visit(f"{i}-{day}", f"p{i}", day))
            day += dt.timedelta(rnd.randint(5, 25) if often else rnd.randint(200, 400))
    people = feed(spark, "patients", [{"Id": f"p{i}", "BIRTHDATE": "1980-01-01"} for i in range(120)])
    return clean_patients(people), clean_encounters(feed(spark, "encounters", rows))


@pytest.fixture(scope="module")
def features(spark):
    """Patients readmitted or not by turns, in a session that has counted rows on the way before."""
    seen = Observation("seen")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    return spark.range(60).select(
        F.col("id").cast("string").alias("patient_id"), (F.col("id") % 2).cast("int").alias("has_readmission"),
        *[(F.col("id") % (i + 2)).cast("double").alias(name) for i, name in enumerate(NUMERIC_FEATURES)])


def test_features_are_computed_once_for_training_and_scoring(spark, sf0001, monkeypatch):
    computed, build = [], jobs.Layers.features.func
    for layers in (jobs.Layers, jobs.ModelLayers):
        monkeypatch.setattr(layers, "features", cached_property(lambda self: computed.append(1) or build(self)), raising=False)
        layers.features.__set_name__(layers, "features")
    monkeypatch.setattr(jobs, "_RUNS", {})
    rows = jobs.model_readmission_predictions_job(spark, sf0001).collect()
    assert len(computed) == 1 and rows and all(0 <= r.readmission_risk_score <= 1 for r in rows)
