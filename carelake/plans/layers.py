"""All datasets of one landing folder and reporting date, built lazily.

``Layers`` names each dataset once and builds it from the datasets it reads,
in layer order.  Nothing runs until a result is used; Spark plans the whole
chain from the raw scans, so column pruning and filters reach the files.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import parse_utc_timestamp
from carelake.operators import clean as C
from carelake.operators import features as FT
from carelake.operators import marts as M
from carelake.operators import risk as R
from carelake.sources.feeds import read_feed

DEFAULT_AS_OF = "2026-01-01"


def stamp_ingestion_date(df: DataFrame, as_of: str | _dt.date | None = None) -> DataFrame:
    """Add ``ingestion_date``: the given processing date, else today."""
    return df.withColumn("ingestion_date", C.as_of_date(as_of))


class Layers:
    """Bronze, silver, gold and ML datasets over one landing folder."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF,
                 encounter_filter=None):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self._encounter_filter = encounter_filter

    def raw(self, feed: str) -> DataFrame:
        return read_feed(self.spark, self.data_dir, feed)

    # bronze: raw rows plus the ingestion stamp
    def bronze(self, feed: str) -> DataFrame:
        return stamp_ingestion_date(self.raw(feed), self.as_of)

    # silver
    @cached_property
    def patients(self) -> DataFrame:
        return C.clean_patients(self.bronze("patients"))

    @cached_property
    def encounters(self) -> DataFrame:
        enc = C.clean_encounters(self.bronze("encounters"))
        if self._encounter_filter is not None:
            enc = enc.where(self._encounter_filter)
        return enc

    @cached_property
    def procedures(self) -> DataFrame:
        return C.clean_procedures(self.bronze("procedures"))

    @cached_property
    def organizations(self) -> DataFrame:
        return C.clean_organizations(self.bronze("organizations"))

    @cached_property
    def payers(self) -> DataFrame:
        return C.clean_payers(self.bronze("payers"))

    @cached_property
    def demographics(self) -> DataFrame:
        return C.patient_demographics(self.patients, self.as_of)

    @cached_property
    def encounter_procedures(self) -> DataFrame:
        return C.encounter_procedures(self.encounters, self.procedures)

    # gold
    @cached_property
    def sequence(self) -> DataFrame:
        return M.encounter_sequence(self.encounters)

    @cached_property
    def journey(self) -> DataFrame:
        return M.patient_journey(self.sequence, self.demographics)

    @cached_property
    def encounter_summary(self) -> DataFrame:
        return M.patient_encounter_summary(self.encounters, self.patients)

    @cached_property
    def cost_analysis(self) -> DataFrame:
        return M.patient_cost_analysis(self.encounters, self.procedures, self.demographics)

    @cached_property
    def organization_performance(self) -> DataFrame:
        return M.organization_performance(self.organizations, self.encounters, self.procedures, self.demographics)

    @cached_property
    def payer_coverage(self) -> DataFrame:
        return M.payer_coverage(self.encounters, self.payers, self.demographics)

    @cached_property
    def procedure_trends(self) -> DataFrame:
        return M.procedure_trends(self.procedures, self.encounters)

    @cached_property
    def procedure_cost(self) -> DataFrame:
        return M.procedure_cost_analysis(self.procedures, self.encounters)

    # ML
    @cached_property
    def recent(self) -> DataFrame:
        return FT.recent_activity(self.encounters, 5)

    @cached_property
    def features(self) -> DataFrame:
        return FT.readmission_features(self.demographics, self.journey, self.recent, self.as_of)

    @cached_property
    def predictions(self) -> DataFrame:
        return R.readmission_predictions(self.features, self.as_of)

    @cached_property
    def predictions_unsorted(self) -> DataFrame:
        return R.readmission_predictions(self.features, self.as_of, sort=False)

    def projected(self) -> dict[str, DataFrame]:
        """Typed rows of the three rule-checked feeds before any drop."""
        return {
            "silver_patients": C.project_patients(self.raw("patients")),
            "silver_encounters": C.project_encounters(self.raw("encounters")),
            "silver_procedures": C.project_procedures(self.raw("procedures")),
        }


def encounters_before(as_of: str) -> F.Column:
    """Filter keeping encounters that started before ``as_of`` (for point-in-time predictions)."""
    return F.col("encounter_start") < parse_utc_timestamp(F.lit(f"{as_of}T00:00:00Z"))


class ModelLayers(Layers):
    """Adds labels, the training set, its split and the scored evaluation set."""

    @cached_property
    def encounter_labels(self) -> DataFrame:
        from carelake.operators.labels import encounter_readmission_labels
        return encounter_readmission_labels(self.encounters)

    @cached_property
    def patient_labels(self) -> DataFrame:
        from carelake.operators.labels import patient_readmission_labels
        return patient_readmission_labels(self.encounter_labels)

    @cached_property
    def training(self) -> DataFrame:
        from carelake.operators.labels import training_set
        return training_set(self.features, self.patient_labels)

    @cached_property
    def split(self) -> DataFrame:
        from carelake.operators.labels import stratified_split
        return stratified_split(self.training)

    @cached_property
    def scored(self) -> DataFrame:
        from carelake.operators.evaluation import scored_set
        return scored_set(self.predictions_unsorted, self.split)
