"""Marts refreshed in part equal marts built from all rows."""

from pyspark.sql import functions as F

from carelake.operators.features import readmission_features, recent_activity
from carelake.operators.marts import encounter_sequence, patient_journey
from carelake.operators.risk import readmission_predictions
from carelake.plans.layers import Layers
from carelake.plans.stored_marts import StoredMarts
from carelake.sources.tables import read_records


def rows(df):
    # sums of doubles may differ in the last bits with the order of addition
    return sorted(df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in sorted(df.dtypes)])
                  .collect(), key=repr)


def test_partial_refresh_equals_full_build(spark, odd, tmp_path):
    layers = Layers(spark, odd, "2026-01-01")
    people, visits = layers.demographics, layers.encounters.cache()
    late = F.coalesce(F.col("encounter_date") >= "2025-12-01", F.lit(False))
    marts = StoredMarts(spark, str(tmp_path), "2026-01-01", buckets=200)
    marts.build(visits.where(~late), people)
    before = marts.locations()
    touched = {r[0] for r in marts.refresh(visits, people, visits.where(late)).collect()}
    assert touched == {r[0] for r in visits.where(late).select("patient_id").distinct().collect()}

    journey = patient_journey(encounter_sequence(visits), people)
    features = readmission_features(people, journey, recent_activity(visits), "2026-01-01")
    want = {"patient_journey": journey, "readmission_features": features,
            "readmission_predictions": readmission_predictions(features, "2026-01-01")}
    want = {name: rows(df) for name, df in want.items()}
    assert {name: rows(marts.table(name)) for name in want} == want

    first, second = read_records(spark, f"{tmp_path}/runs")
    assert second["recomputed_patients"] == len(touched) and second["kept_buckets"] > 50
    after = marts.locations()["patient_journey"]
    assert sum(before["patient_journey"].get(k) == v for k, v in after.items()) == second["kept_buckets"]

    marts.refresh(visits, people, visits.where(late))  # the same batch again
    assert rows(marts.table("readmission_predictions")) == want["readmission_predictions"]
