"""Readmission risk scoring: the rule-based score, tiers and risk factors.

The scorer is a Column expression, so scoring is a projection with no
shuffle.  A trained model can replace it (``carelake.operators.training``);
tiers, factors and layout stay the same.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.clean import as_of_date

RULE_MODEL_VERSION = "mock_v1.0"

# Score of each rule, first match wins: high, medium, otherwise low.
HIGH_SCORE, MEDIUM_SCORE, LOW_SCORE = 0.85, 0.55, 0.25


def rule_risk_score(rate: Column | None = None) -> Column:
    """Rule score from the feature columns; a comparison with null never matches."""
    rate = F.col("feature_readmission_rate") if rate is None else rate
    er = F.col("feature_emergency_visits")
    age = F.col("feature_age")
    visits = F.col("feature_total_encounters")
    cont = F.col("feature_care_continuity_score")

    def t(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    high = t(rate > 40) | t(er >= 5) | (t(age > 75) & t(visits > 20))
    medium = t(rate.between(20, 40)) | t(er.between(2, 4)) | t(cont < 80)
    return (F.when(high, F.lit(HIGH_SCORE)).when(medium, F.lit(MEDIUM_SCORE))
            .otherwise(F.lit(LOW_SCORE)))


def risk_tier(score: Column, medium: float = 0.4, high: float = 0.7) -> tuple[Column, Column]:
    """Tier name and number: High Risk (3), Medium Risk (2), else Low Risk (1), null included."""
    name = (F.when(score >= high, F.lit("High Risk")).when(score >= medium, F.lit("Medium Risk"))
            .otherwise(F.lit("Low Risk")))
    number = F.when(score >= high, F.lit(3)).when(score >= medium, F.lit(2)).otherwise(F.lit(1))
    return name, number


def risk_factors() -> Column:
    """The reasons that apply, in a fixed order; empty when none does."""
    reasons = [
        (F.col("feature_high_readmission_history") == 1, "High Readmission History"),
        (F.col("feature_frequent_emergency_user") == 1, "Frequent Emergency User"),
        (F.col("feature_multi_facility_patient") == 1, "Multiple Facilities"),
        (F.col("feature_age") > 75, "Advanced Age (75+)"),
        (F.col("feature_care_continuity_score") < 70, "Low Care Continuity"),
    ]
    return F.filter(F.array(*[F.when(c, F.lit(label)) for c, label in reasons]), lambda x: x.isNotNull())


PREDICTION_COLUMNS = [
    "patient_id", "readmission_risk_score", "risk_tier", "risk_tier_numeric", "top_risk_factors",
    "feature_age", "feature_total_encounters", "feature_readmission_rate", "feature_emergency_visits",
    "feature_care_continuity_score", "feature_days_since_last_encounter", "patient_state", "patient_gender",
    "prediction_date", "model_version",
]


def readmission_predictions(features: DataFrame, as_of: str | _dt.date | None = None,
                            score: Column | None = None, model_version: str = RULE_MODEL_VERSION,
                            medium: float = 0.4, high: float = 0.7, sort: bool = True) -> DataFrame:
    """Score, tier, ordered risk factors and run stamp for every feature row.

    ``score`` defaults to the rule score; pass a model's probability column
    (already on ``features``) to score with a trained model instead.
    """
    scored = features.withColumn("readmission_risk_score", (score if score is not None else rule_risk_score()).cast("double"))
    name, number = risk_tier(F.col("readmission_risk_score"), medium, high)
    out = scored.withColumns({
        "risk_tier": name,
        "risk_tier_numeric": number,
        "top_risk_factors": risk_factors(),
        "prediction_date": as_of_date(as_of),
        "model_version": F.lit(model_version),
    }).select(*PREDICTION_COLUMNS)
    return out.orderBy(F.col("readmission_risk_score").desc()) if sort else out
