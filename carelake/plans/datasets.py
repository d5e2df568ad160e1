"""The 21 datasets: what each holds, how its files are laid out, and the names under which SQL finds them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carelake.operators.clean import OTHER_PATIENT
from carelake.sources.tables import COMPRESSION, clustered_write, current_location, publish


@dataclass(frozen=True)
class Dataset:
    """``layout`` names the columns that most queries filter by; files cover narrow ranges of them.

    ``unpublished`` columns are stored for later steps of a refresh only.
    """

    comment: str
    layout: tuple[str, ...] = ()
    unpublished: tuple[str, ...] = ()


DATASETS = {
    "bronze_patients": Dataset("Patients as sent, with the date they were loaded", ("STATE", "Id")),
    "bronze_encounters": Dataset("Visits as sent, with the date they were loaded", ("PATIENT", "START")),
    "bronze_procedures": Dataset("Procedures as sent, with the date they were loaded", ("PATIENT", "START")),
    "bronze_organizations": Dataset("Hospitals and practices as sent, with the date they were loaded", ("STATE", "Id")),
    "bronze_payers": Dataset("Insurers as sent, with the date they were loaded", ("STATE_HEADQUARTERED", "Id")),
    "silver_patients": Dataset("Patients with typed dates and tidy names", ("patient_id", "state")),
    "silver_encounters": Dataset("Visits with typed times and costs; rows without a valid base cost are dropped",
                                 ("patient_id", "encounter_date")),
    "silver_procedures": Dataset("Procedures with typed times and costs; rows without a valid base cost are dropped",
                                 ("patient_id", "procedure_date")),
    "silver_organizations": Dataset("Hospitals and practices with tidy names, phones and revenue"),
    "silver_payers": Dataset("Insurers with tidy names, phones and amounts"),
    "silver_patient_demographics": Dataset("Patients with age, age band and demographic segment", ("age_group", "state")),
    "silver_encounter_procedures": Dataset("Each visit with each of its procedures", unpublished=(OTHER_PATIENT,)),
    "gold_patient_encounter_summary": Dataset("Visits, costs and first and last visit per patient", ("state", "gender")),
    "gold_patient_cost_analysis": Dataset("Spend, coverage and rank within the age band per patient", ("age_group", "state")),
    "gold_patient_journey": Dataset("Readmissions, gaps and pathway of care per patient", ("age_group", "state")),
    "gold_organization_performance": Dataset("Volume, revenue and class mix per organization",
                                             ("state", "organization_name")),
    "gold_payer_coverage": Dataset("Claims, coverage and rates per insurer", ("payer_name",)),
    "gold_procedure_trends": Dataset("Daily volume, cost and duration per procedure", ("year", "month", "procedure_code")),
    "gold_procedure_cost_analysis": Dataset("Cost of each procedure at each organization"),
    "ml_readmission_features": Dataset("Inputs of the readmission models per patient", ("patient_id",)),
    "ml_readmission_predictions": Dataset("Readmission risk, tier and main factors per patient",
                                          ("risk_tier", "patient_state")),
}


def dataset_path(version: str, batch: str, name: str) -> str:
    """Where a refresh keeps a dataset: streamed tables grow in place, the others are written anew by each batch."""
    layer, _, table = name.partition("_")
    streamed = layer == "bronze" or name in ("silver_patients", "silver_encounters", "silver_procedures")
    return f"{version}/{layer}/{table}" if streamed else f"{batch}/{name}"


def write_dataset(df: DataFrame, path: str, name: str, in_ranges: bool = False) -> DataFrame:
    """Write a dataset in its layout and read it back; ``in_ranges`` if its rows are dealt out that way already."""
    if DATASETS[name].layout:
        clustered_write(df, path, list(DATASETS[name].layout), in_ranges=in_ranges)
    else:
        df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_datasets(spark: SparkSession, target: str) -> DataFrame:
    """Name all datasets of the newest refresh under ``target`` in the catalog, and return their data dictionary.

    Publishing again after a refresh moves the same names to the new tables.
    """
    version = current_location(spark, target)
    batch = current_location(spark, version)
    columns = []
    for name, dataset in DATASETS.items():
        publish(spark, name, dataset_path(version, batch, name), dataset.comment, dataset.unpublished)
        columns += [(name, column, kind, dataset.comment) for column, kind in spark.table(name).dtypes]
    return spark.createDataFrame(columns, "dataset string, column_name string, data_type string, table_comment string")
