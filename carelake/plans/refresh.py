"""The layered refresh: bring all 21 datasets up to date for one reporting date.

Streamed tables (five bronze feeds, three silver tables) append only rows
their checkpoints have not seen.  Every other dataset is recomputed from the
silver tables into a new batch folder, and readers switch to it only after
all of it is written.  A full refresh starts a new version folder, with new
checkpoints and new locations together, and rebuilds everything.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession

from carelake.functions import id_digest
from carelake.operators import clean as C
from carelake.operators import features as FT
from carelake.operators import marts as M
from carelake.operators import risk as R
from carelake.plans.datasets import DATASETS, dataset_path, write_dataset
from carelake.session import setting
from carelake.sources.feeds import FEEDS
from carelake.sources.tables import current_location, new_version, switch_to
from carelake.streaming.bronze import ingest_feed, stream_silver

STREAMED_SILVER = ("patients", "encounters", "procedures")


def _write_batch(spark: SparkSession, version: str, batch: str, as_of) -> dict[str, dict]:
    """Write the batch datasets in dependency order, each built from tables already written.

    Returns the rule counts of the two dimension tables.
    """
    read = spark.read.parquet
    patients, encounters, procedures = (read(f"{version}/silver/{f}") for f in STREAMED_SILVER)
    organization_rules, payer_rules = Observation("silver_organizations"), Observation("silver_payers")

    def written(name: str, df: DataFrame, in_ranges: bool = False) -> DataFrame:
        return write_dataset(df, dataset_path(version, batch, name), name, in_ranges)

    def counted(df: DataFrame, key: str) -> DataFrame:  # for marts that only join by the key or count it
        return df.withColumn(key, id_digest(key))

    organizations = written("silver_organizations",
                            C.clean_organizations(read(f"{version}/bronze/organizations"), organization_rules))
    payers = written("silver_payers", C.clean_payers(read(f"{version}/bronze/payers"), payer_rules))
    people = written("silver_patient_demographics", C.patient_demographics(patients, as_of))
    treatments = M.stored_treatments(written(
        "silver_encounter_procedures", C.encounter_procedures(encounters, procedures, other_patient=True)))
    written("gold_patient_encounter_summary", M.patient_encounter_summary(encounters, patients))
    written("gold_patient_cost_analysis", M.patient_cost_analysis(encounters, procedures, people))
    visits = counted(encounters, "organization_id")
    journey = written("gold_patient_journey", M.patient_journey(M.encounter_sequence(visits), people))
    by_patient, persons = counted(encounters, "patient_id"), counted(people, "patient_id")
    written("gold_organization_performance", M.organization_performance(
        organizations, by_patient, procedures, persons, treatments))
    written("gold_payer_coverage", M.payer_coverage(by_patient, payers, persons))
    written("gold_procedure_trends", M.procedure_trends_by_month(treatments), in_ranges=True)
    written("gold_procedure_cost_analysis", M.treatment_costs(treatments))
    features = written("ml_readmission_features", FT.readmission_features(
        people, journey, FT.recent_activity(visits, 5), as_of))
    written("ml_readmission_predictions", R.readmission_predictions(features, as_of, sort=False))
    return {"silver_organizations": organization_rules.get, "silver_payers": payer_rules.get}


def refresh_all_layers(spark: SparkSession, landing_dir: str, target: str, as_of: str | _dt.date,
                       full: bool = False) -> tuple[DataFrame, dict]:
    """Run every layer in order; return (dataset, row_count) rows and the run record.

    The run record holds the version folder, the rule counts observed by
    each silver table and the run's duration.
    """
    started = time.time()
    version = current_location(spark, target)
    if full or version is None:
        version = new_version(target)
    observed: dict[str, list | dict] = {}
    batch_dir = f"{version}/batch-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:6]}"
    for feed in FEEDS:
        ingest_feed(spark, landing_dir, feed, f"{version}/bronze/{feed}", f"{version}/_checkpoints/bronze_{feed}", as_of)
    # times take 8 bytes instead of 12, and files tell their first and last ones
    with setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"):
        for feed in STREAMED_SILVER:
            rep = stream_silver(spark, f"{version}/bronze/{feed}", feed, f"{version}/silver/{feed}",
                                f"{version}/_checkpoints/silver_{feed}")
            observed[f"silver_{feed}"] = rep["observed"]
        observed |= _write_batch(spark, version, batch_dir, as_of)
    counts = {name: spark.read.parquet(dataset_path(version, batch_dir, name)).count() for name in DATASETS}
    switch_to(spark, version, batch_dir)
    switch_to(spark, target, version)
    record = {"version": version, "batch": batch_dir, "observed": observed, "full": full,
              "duration_seconds": round(time.time() - started, 3)}
    spark.createDataFrame([(json.dumps(record, default=str),)], "value string").coalesce(1).write.text(
        f"{target}/_runs/{int(started * 1000):015d}-{uuid.uuid4().hex[:6]}")
    rows = [(k, int(v)) for k, v in counts.items()]
    return spark.createDataFrame(rows, "dataset string, row_count bigint"), record
