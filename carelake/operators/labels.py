"""30-day readmission labels, the training set and its reproducible split.

Labels run from one visit's start to the next visit's start (unlike the
journey's previous-discharge gap); both definitions are kept.  With the
default inputs the label is nearly the same fact as the readmission-count
feature over the same history, so a model trained on it shows target
leakage: its hold-out score is not predictive skill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import utc_date
from carelake.operators.features import FEATURE_COLUMNS
from carelake.operators.ranking import position_within_groups
from carelake.operators.sequence import ordered_sequence


def encounter_readmission_labels(encounters: DataFrame, days: int = 30) -> DataFrame:
    """Label each visit 1 when the same patient's next visit starts within ``days`` of its start."""
    seq = ordered_sequence(encounters, "patient_id", "encounter_start", ["encounter_id", "encounter_stop"],
                           following={"_next_start": "encounter_start"}, position="_pos")
    gap = F.datediff(utc_date("_next_start"), utc_date("encounter_start"))
    return seq.select(
        "encounter_id", "patient_id", "encounter_start", "encounter_class",
        gap.alias("days_to_next_encounter"),
        F.when(gap <= days, 1).otherwise(0).alias("readmitted_30_days"))


def patient_readmission_labels(labels: DataFrame) -> DataFrame:
    """One row per patient id (null is one row): any readmission, visit count and labelled count."""
    return labels.groupBy("patient_id").agg(
        F.max("readmitted_30_days").alias("has_readmission"),
        F.count("encounter_id").alias("total_encounters_for_label"),
        F.sum("readmitted_30_days").cast("bigint").alias("readmission_count_label"))


def training_set(features: DataFrame, patient_labels: DataFrame) -> DataFrame:
    """Id, target and the 24 feature columns, one row per feature row with a label."""
    lab = patient_labels.select("patient_id", "has_readmission")
    return features.join(lab, "patient_id").select("patient_id", "has_readmission", *FEATURE_COLUMNS)


# The 20 numeric inputs of the model, in order; the age band (text) and the
# three decimal cost features are left out unless asked for.
NUMERIC_FEATURES = [
    "feature_age", "feature_is_male", "feature_is_deceased", "feature_total_encounters",
    "feature_readmission_count", "feature_readmission_rate", "feature_emergency_visits",
    "feature_avg_days_between_encounters", "feature_longest_gap_days", "feature_facility_fragmentation",
    "feature_care_continuity_score", "feature_encounter_diversity", "feature_recent_avg_duration",
    "feature_recent_emergency_count", "feature_recent_facility_changes", "feature_days_since_last_encounter",
    "feature_care_span_days", "feature_high_readmission_history", "feature_frequent_emergency_user",
    "feature_multi_facility_patient",
]
DECIMAL_FEATURES = ["feature_total_cost", "feature_avg_cost_per_encounter", "feature_recent_total_cost"]


def feature_names(include_decimals: bool = False) -> list[str]:
    return NUMERIC_FEATURES + (DECIMAL_FEATURES if include_decimals else [])


def numeric_feature_matrix(training: DataFrame, include_decimals: bool = False) -> DataFrame:
    """Id, target and an ordered array of numeric features with missing values as 0."""
    cols = feature_names(include_decimals)
    vec = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])
    return training.select("patient_id", "has_readmission", vec.alias("features"))


def missing_value_counts(training: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null count and share of each feature column, from one global aggregate."""
    cols = columns or [c for c in training.columns if c.startswith("feature_")]
    agg = training.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    rows = agg.select("_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])).alias("m"))
    return rows.select("m.column_name", "m.null_count",
                       F.try_divide(F.col("m.null_count").cast("double"), F.col("_n").cast("double")).alias("null_share"))


def with_split(training: DataFrame, label: str = "has_readmission", key: str = "patient_id",
               test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: 'test' for the first round(test_fraction x n) rows of each class, ordered by md5('seed:key').

    The order inside a class is an exact, balanced global sort (see
    ``position_within_groups``), so the split is reproducible and exact at
    any size, also where a key repeats; ``sampleBy`` would only give
    approximate shares.  The rows are computed once, before they are ranked.
    """
    hashed = training.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))))
    ranked = position_within_groups(hashed, [label], [F.col("_h").asc()], "_pos")
    sizes = ranked.groupBy(F.col(label).alias("_class")).agg(F.count(F.lit(1)).alias("_cn"))
    joined = ranked.join(F.broadcast(sizes), F.col(label).eqNullSafe(F.col("_class")))
    tests = F.floor(F.col("_cn") * F.lit(test_fraction) + F.lit(0.5))
    return joined.select(*training.columns, F.when(F.col("_pos") <= tests, F.lit("test"))
                         .otherwise(F.lit("train")).alias("split"))


def stratified_split(training: DataFrame, label: str = "has_readmission", key: str = "patient_id",
                     test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Key, label and split of every training row (see ``with_split``)."""
    return with_split(training.select(key, label), label, key, test_fraction, seed)


def class_balance(split: DataFrame, label: str = "has_readmission") -> DataFrame:
    """Count and share of each class overall ('all') and within the train and test splits."""
    per = split.groupBy("split", label).agg(F.count(F.lit(1)).alias("rows"))
    overall = split.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).withColumn("split", F.lit("all"))
    both = per.unionByName(overall)
    totals = both.groupBy("split").agg(F.sum("rows").alias("_t"))
    return both.join(totals, "split").select(
        "split", label, "rows", (F.col("rows") / F.col("_t")).alias("share"))
