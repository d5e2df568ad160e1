"""Patient marts that are brought up to date in part.

Journey, features and predictions are stored in buckets of patients.  New
visits touch some patients; only the buckets that hold these are written
again, into new folders, and one small pointer then switches all three tables
at once.  Everything else stays where it is.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.features import readmission_features, recent_activity
from carelake.operators.marts import encounter_sequence, patient_journey
from carelake.operators.risk import readmission_predictions
from carelake.sources.tables import append_record, current_location, folders, kept, switch_to

TABLES = ("patient_journey", "readmission_features", "readmission_predictions")


class StoredMarts:
    """The three tables under ``root``; patients without an id are one patient.

    A bucket is rewritten as a whole, so ``buckets`` should leave each small
    against the table, but large enough for a file.  The number holds for the
    life of the tables.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: str | _dt.date, buckets: int = 64):
        self.spark, self.root, self.as_of, self.buckets = spark, root, as_of, buckets

    def _bucket(self, patient_id: str) -> Column:
        return F.pmod(F.xxhash64(patient_id), F.lit(self.buckets)).cast("int")

    def locations(self) -> dict[str, dict[str, str]]:
        """Per table, the folder of each bucket that has rows."""
        pointer = current_location(self.spark, self.root)
        return json.loads(pointer) if pointer else {name: {} for name in TABLES}

    def table(self, name: str) -> DataFrame:
        """One of ``TABLES`` as it stands now."""
        return self.spark.read.parquet(*self.locations()[name].values())

    def build(self, encounters: DataFrame, people: DataFrame) -> None:
        """Store all three tables for all patients in ``encounters``; ``people`` are their demographics."""
        self.refresh(encounters, people, encounters)

    def refresh(self, encounters: DataFrame, people: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Recompute the patients in ``new_rows`` from their whole history in ``encounters``; returns their ids.

        Refreshing again with the same rows gives the same tables.
        """
        batch = f"{self.root}/batch-{uuid.uuid4().hex[:12]}"
        touched = kept(new_rows.select(F.col("patient_id").alias("touched_id")).distinct(), f"{batch}/touched")
        buckets = {str(r[0]) for r in touched.select(self._bucket("touched_id")).distinct().collect()}
        before, after = self.locations(), {}

        def of_touched(df: DataFrame, how: str = "left_semi") -> DataFrame:
            return df.join(touched, df["patient_id"].eqNullSafe(touched["touched_id"]), how)

        def written(name: str, rows: DataFrame) -> DataFrame:
            """Store the buckets of recomputed ``rows``, with the other patients they hold, and read ``rows`` back."""
            stored = [folder for bucket, folder in before[name].items() if bucket in buckets]
            if stored:
                rows = rows.unionByName(of_touched(self.spark.read.parquet(*stored), "left_anti"))
            rows = rows.withColumn("bucket", self._bucket("patient_id"))
            path = f"{batch}/{name}"
            rows.repartition("bucket").write.partitionBy("bucket").parquet(path)
            after[name] = {k: v for k, v in before[name].items() if k not in buckets} | {
                folder.removeprefix("bucket="): f"{path}/{folder}" for folder in folders(self.spark, path)}
            return of_touched(self.spark.read.schema(rows.schema).parquet(path).drop("bucket"))

        visits, known = of_touched(encounters), of_touched(people)
        journey = written("patient_journey", patient_journey(encounter_sequence(visits), known))
        features = written("readmission_features", readmission_features(
            known, journey, recent_activity(visits), self.as_of))
        written("readmission_predictions", readmission_predictions(features, self.as_of, sort=False))
        switch_to(self.spark, self.root, json.dumps(after))
        patients = self.table("patient_journey").select("patient_id").distinct()
        append_record(self.spark, f"{self.root}/runs", {
            "recomputed_patients": touched.count(), "kept_patients": of_touched(patients, "left_anti").count(),
            "rewritten_buckets": len(buckets), "kept_buckets": len(before["patient_journey"].keys() - buckets)})
        return touched.withColumnRenamed("touched_id", "patient_id")
