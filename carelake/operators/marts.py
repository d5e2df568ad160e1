"""Gold layer: per-patient, per-organization, per-payer and per-procedure marts.

Measures are aggregated on the fact rows first and joined to dimensions
afterwards.  That keeps double counting out, lets Spark combine partial
aggregates before the shuffle (so a hot organization or patient costs no
more than a cold one), and leaves the joins with one row per key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import id_digest, pct, pct_exact, utc_date
from carelake.operators.clean import NO_PATIENT, OTHER_PATIENT, patient_digest
from carelake.operators.ranking import position_within_groups
from carelake.operators.sequence import ordered_sequence

KNOWN_CLASSES = ("emergency", "inpatient", "outpatient", "ambulatory", "wellness")


def _dec(col, precision: int, scale: int = 2):
    return col.cast(f"decimal({precision},{scale})")


# --------------------------------------------------------------- patients

def patient_encounter_summary(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Visits, cost totals, mean duration, first and last visit and class set per known patient.

    A patient row pairs with every encounter of its id, so a patient sent
    twice with the same attributes counts each visit twice, exactly as a
    row-level join would.
    """
    per_patient = (encounters.where(F.col("patient_id").isNotNull())
                   .groupBy("patient_id").agg(
                       F.count("encounter_id").alias("_n"),
                       F.sum("base_encounter_cost").alias("_base"),
                       F.sum("total_claim_cost").alias("_claim"),
                       F.sum("payer_coverage").alias("_cov"),
                       F.avg("duration_hours").alias("_dur"),
                       F.min("encounter_start").alias("_first"),
                       F.max("encounter_start").alias("_last"),
                       F.collect_set("encounter_class").alias("_types")))
    people = patients.where(F.col("patient_id").isNotNull()).select(
        "patient_id", "first_name", "last_name", "gender", "state", "city")
    joined = people.join(per_patient, "patient_id")
    keys = ["patient_id", "first_name", "last_name", "gender", "state", "city"]
    return joined.groupBy(*keys).agg(
        F.sum("_n").alias("total_encounters"),
        _dec(F.sum("_base"), 20).alias("total_base_cost"),
        _dec(F.sum("_claim"), 20).alias("total_claim_cost"),
        _dec(F.sum("_cov"), 20).alias("total_payer_coverage"),
        F.max("_dur").alias("avg_encounter_duration_hours"),
        F.min("_first").alias("first_encounter_date"),
        F.max("_last").alias("last_encounter_date"),
        F.array_sort(F.max("_types")).alias("encounter_types"),
    )


def patient_cost_analysis(encounters: DataFrame, procedures: DataFrame, demographics: DataFrame,
                          high_cost_threshold: str = "50000.00") -> DataFrame:
    """Spend, coverage, out-of-pocket, rank of spend within age band and high-cost flag per patient.

    Spend is the claim total plus the procedure total (each missing one as
    0).  Procedures count by their own patient id, even when their encounter
    was dropped.  The rank within an age band is exact and balanced across
    tasks (see ``position_within_groups``).
    """
    enc = (encounters.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count("encounter_id").alias("encounter_count"),
        F.sum("base_encounter_cost").alias("total_encounter_cost"),
        F.sum("total_claim_cost").alias("_claim"),
        F.sum("payer_coverage").alias("total_payer_coverage")))
    proc = (procedures.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("procedure_count"),
        F.sum("base_cost").alias("total_procedure_cost")))
    demo = demographics.select("patient_id", "first_name", "last_name", "age", "age_group", "gender",
                               "race", "state", "city", "is_deceased")
    joined = demo.join(enc, "patient_id", "left").join(proc, "patient_id", "left")
    zero = F.lit(0).cast("decimal(20,2)")
    spend = F.coalesce(F.col("_claim"), zero) + F.coalesce(F.col("total_procedure_cost"), zero)
    scored = joined.withColumns({
        "total_healthcare_spend": spend,
        "out_of_pocket_cost": F.col("_claim") - F.col("total_payer_coverage"),
        "coverage_percentage": pct_exact(F.col("total_payer_coverage"), F.col("_claim")),
    })
    ranked = position_within_groups(
        scored, ["age_group"],
        [F.col("total_healthcare_spend").desc(), F.col("patient_id").asc_nulls_first()],
        "cost_rank_in_age_group")
    return ranked.select(
        "patient_id", "first_name", "last_name", "age", "age_group", "gender", "race", "state", "city",
        "is_deceased", "encounter_count", "procedure_count", "total_encounter_cost", "total_procedure_cost",
        "total_healthcare_spend", "total_payer_coverage", "out_of_pocket_cost", "coverage_percentage",
        "cost_rank_in_age_group",
        (F.col("total_healthcare_spend") > F.lit(high_cost_threshold).cast("decimal(21,2)")).alias("high_cost_patient"),
    )


def encounter_sequence(encounters: DataFrame, readmit_days: int = 30, followup_days: int = 90,
                       following: dict[str, str] | None = None) -> DataFrame:
    """Visit number, previous discharge, gap in days, readmission and follow-up flags per encounter.

    Visits are ordered by start then encounter id (nulls first) within each
    patient, and a re-sent visit tying on both by its stop, so the result is
    reproducible; null patient ids form one group.  The gap runs from the UTC date
    of the previous stop to the UTC date of this start and may be negative.
    ``following`` adds columns of the patient's next visit (output name to column).
    """
    seq = ordered_sequence(encounters, "patient_id", "encounter_start", ["encounter_id", "encounter_stop"],
                           previous={"previous_encounter_stop": "encounter_stop"}, following=following,
                           position="encounter_number")
    gap = F.datediff(utc_date("encounter_start"), utc_date("previous_encounter_stop"))
    seq = seq.withColumn("days_since_last_encounter", gap)
    g = F.col("days_since_last_encounter")
    return seq.withColumns({
        "is_readmission": F.coalesce(g <= readmit_days, F.lit(False)),
        "is_followup": F.coalesce((g > readmit_days) & (g <= followup_days), F.lit(False)),
    }).select(*encounters.columns, "encounter_number", "previous_encounter_stop",
              "days_since_last_encounter", "is_readmission", "is_followup", *(following or {}))


def journey_totals(sequence: DataFrame) -> DataFrame:
    """Per-patient journey measures from ``encounter_sequence`` rows (null id is one group).

    Distinct organizations and classes use ``collect_set``, which merges
    partially before the shuffle, instead of several distinct aggregates that
    would multiply the rows.
    """
    agg = sequence.groupBy("patient_id").agg(
        F.count("encounter_id").alias("total_encounters"),
        F.count_if("is_readmission").alias("readmission_count"),
        F.count_if("is_followup").alias("followup_count"),
        F.count_if(F.col("encounter_class") == "emergency").alias("emergency_visit_count"),
        F.avg("days_since_last_encounter").alias("avg_days_between_encounters"),
        F.max("days_since_last_encounter").alias("longest_gap_days"),
        F.min("encounter_start").alias("first_encounter_date"),
        F.max("encounter_start").alias("last_encounter_date"),
        F.sum("base_encounter_cost").alias("total_encounter_cost"),
        F.sum("duration_hours").alias("total_care_hours"),
        F.size(F.collect_set("organization_id")).cast("bigint").alias("unique_organizations_visited"),
        F.size(F.collect_set("encounter_class")).cast("bigint").alias("encounter_type_diversity"),
        F.collect_list(F.when(F.col("encounter_class").isNotNull(),
                              F.struct("encounter_number", "encounter_class"))).alias("_path"),
    )
    span = F.datediff(utc_date("last_encounter_date"), utc_date("first_encounter_date"))
    return agg.withColumns({
        "readmission_rate": pct(F.col("readmission_count"), F.col("total_encounters")),
        "care_span_days": span,
    }).withColumns({
        "avg_encounters_per_year": F.when(
            F.col("care_span_days") > 0,
            F.round(F.col("total_encounters") / (F.col("care_span_days") / F.lit(365.25)), 2)).otherwise(F.lit(0.0)),
        "care_continuity_score": (F.lit(100) - F.least(F.lit(10) * (F.col("unique_organizations_visited") - 1),
                                                       F.lit(50))).cast("bigint"),
        "encounter_sequence_types": F.transform(F.array_sort("_path"), lambda s: s["encounter_class"]),
    }).drop("_path")


JOURNEY_COLUMNS = [
    "patient_id", "first_name", "last_name", "age", "age_group", "gender", "state", "city", "is_deceased",
    "total_encounters", "readmission_count", "readmission_rate", "followup_count", "emergency_visit_count",
    "avg_days_between_encounters", "longest_gap_days", "first_encounter_date", "last_encounter_date",
    "care_span_days", "avg_encounters_per_year", "total_encounter_cost", "total_care_hours",
    "unique_organizations_visited", "encounter_type_diversity", "care_continuity_score",
    "encounter_sequence_types",
]


def patient_journey(sequence: DataFrame, demographics: DataFrame) -> DataFrame:
    """Readmissions, gaps, span, frequency, cost, hours, continuity and class pathway per patient.

    One row per patient id found in encounters (unknown and null ids too),
    with demographic columns from a left join on the id.
    """
    demo = demographics.select("patient_id", "first_name", "last_name", "age", "age_group", "gender",
                               "state", "city", "is_deceased")
    return journey_totals(sequence).join(demo, "patient_id", "left").select(*JOURNEY_COLUMNS)


# ------------------------------------------------------------ organizations

def organization_performance(organizations: DataFrame, encounters: DataFrame, procedures: DataFrame,
                             demographics: DataFrame, treatments: DataFrame | None = None) -> DataFrame:
    """Volume, patients, procedures, revenue, payments and class mix per organization row.

    Every organization row appears (idle ones with null measures).  Patient
    measures use encounters with a known patient and are weighted per
    encounter; procedure measures need a surviving encounter.  They come from
    ``stored_treatments``, if given, without joining procedures and encounters.
    """
    cls = F.col("encounter_class")
    enc = encounters.groupBy("organization_id").agg(
        F.count("encounter_id").alias("total_encounters"),
        F.sum("base_encounter_cost").alias("total_base_revenue"),
        F.sum("total_claim_cost").alias("total_claim_revenue"),
        F.sum("payer_coverage").alias("total_payer_payments"),
        F.avg("base_encounter_cost").alias("avg_encounter_cost"),
        F.avg("duration_hours").alias("avg_encounter_duration_hours"),
        F.size(F.collect_set("encounter_class")).cast("bigint").alias("encounter_type_diversity"),
        *[F.count_if(cls == c).alias(f"{c}_encounters") for c in KNOWN_CLASSES])
    # encounters x demographics, pre-aggregated per (organization, patient)
    visits = (encounters.where(F.col("patient_id").isNotNull())
              .groupBy("organization_id", "patient_id").agg(F.count(F.lit(1)).alias("_v")))
    demo = demographics.where(F.col("patient_id").isNotNull()).select("patient_id", "age", "is_deceased")
    pat = visits.join(demo, "patient_id").groupBy("organization_id").agg(
        F.count_distinct("patient_id").alias("unique_patients"),
        (F.sum(F.col("_v") * F.col("age")) / F.sum(F.when(F.col("age").isNotNull(), F.col("_v")))).alias("avg_patient_age"),
        F.coalesce(F.sum(F.when(F.col("is_deceased"), F.col("_v"))), F.lit(0)).cast("bigint").alias("deceased_patient_count"))
    if treatments is not None:
        prc = treatments.groupBy(F.col("encounter_organization_id").alias("organization_id")).agg(
            F.count(F.lit(1)).alias("total_procedures"), _dec(F.sum("base_cost"), 20).alias("total_procedure_revenue"))
    else:
        # procedures x encounters on encounter_id, pre-aggregated per encounter id
        proc = (procedures.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id")
                .agg(F.count(F.lit(1)).alias("_pn"), F.sum("base_cost").alias("_pc")))
        enc_ids = encounters.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id", "organization_id").agg(
            F.count(F.lit(1)).alias("_en"))
        prc = enc_ids.join(proc, "encounter_id").groupBy("organization_id").agg(
            F.sum(F.col("_pn") * F.col("_en")).alias("total_procedures"),
            _dec(F.sum(F.col("_pc") * F.col("_en")), 20).alias("total_procedure_revenue"))
    orgs = organizations.select("organization_id", "organization_name", "city", "state")
    out = (orgs.join(enc, "organization_id", "left").join(pat, "organization_id", "left")
           .join(prc, "organization_id", "left"))
    out = out.withColumns({
        "collection_efficiency": pct_exact(F.col("total_payer_payments"), F.col("total_claim_revenue")),
        "emergency_rate": pct(F.col("emergency_encounters"), F.col("total_encounters")),
    })
    return out.select(
        "organization_id", "organization_name", "city", "state", "total_encounters", "unique_patients",
        "total_procedures", "avg_patient_age", "deceased_patient_count", "total_base_revenue",
        "total_claim_revenue", "total_procedure_revenue", "total_payer_payments", "avg_encounter_cost",
        "avg_encounter_duration_hours", "collection_efficiency", "encounter_type_diversity",
        "emergency_encounters", "emergency_rate", "inpatient_encounters", "outpatient_encounters",
        "ambulatory_encounters", "wellness_encounters",
    ).orderBy(F.col("total_claim_revenue").desc_nulls_last())


# ------------------------------------------------------------------ payers

def payer_coverage(encounters: DataFrame, payers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Claims, coverage, out-of-pocket totals, rates, class coverage and patient mix per known payer.

    Visits are added up per payer and patient first.  Only these sums meet the
    payers and the patients' demographics, so no payer draws all its visits
    into one task.  A patient sent twice counts twice, with all visits.
    """
    claim, covered, cls = F.col("total_claim_cost"), F.col("payer_coverage"), F.col("encounter_class")
    money = {"claim": claim, "covered": covered, "oop": claim - covered}
    classes = ("emergency", "inpatient", "outpatient")
    sums = encounters.where(F.col("payer_id").isNotNull()).groupBy("payer_id", "patient_id").agg(
        F.count("encounter_id").alias("visits"), F.count(F.lit(1)).alias("rows"),
        *[F.sum(value).alias(name) for name, value in money.items()],
        *[F.count(value).alias(f"{name}_rows") for name, value in money.items()],
        *[F.sum(F.when(cls == c, covered)).alias(c) for c in classes])
    rows = (sums.join(payers.select("payer_id", "payer_name", "state", "city"), "payer_id")
            .join(demographics.select("patient_id", "age", "age_group"), "patient_id", "left"))
    known_age = F.when(F.col("age").isNotNull(), F.col("rows"))
    total = lambda name, kind: F.sum(name).cast(kind)
    mean = lambda name, kind: F.round(F.try_divide(F.sum(name), F.sum(f"{name}_rows")), 6).cast(kind)
    agg = rows.groupBy("payer_id", "payer_name", "state", "city").agg(
        F.sum("visits").alias("total_encounters"),
        F.count_distinct("patient_id").alias("unique_patients"),
        total("claim", "decimal(20,2)").alias("total_claim_cost"),
        total("covered", "decimal(20,2)").alias("total_payer_coverage"),
        total("oop", "decimal(21,2)").alias("total_out_of_pocket"),
        mean("claim", "decimal(14,6)").alias("avg_claim_cost"),
        mean("covered", "decimal(14,6)").alias("avg_payer_coverage_per_encounter"),
        mean("oop", "decimal(15,6)").alias("avg_out_of_pocket_per_encounter"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(22,2)").alias(f"{c}_coverage") for c in classes],
        F.try_divide(F.sum(F.col("age") * F.col("rows")).cast("double"), F.sum(known_age)).alias("avg_patient_age"),
        F.size(F.collect_set("age_group")).cast("bigint").alias("age_group_diversity"))
    out = agg.withColumns({
        "coverage_rate": pct_exact(F.col("total_payer_coverage"), F.col("total_claim_cost")),
        "out_of_pocket_rate": pct_exact(F.col("total_out_of_pocket"), F.col("total_claim_cost")),
        "avg_coverage_per_patient": F.round(F.try_divide(F.col("total_payer_coverage"),
                                                         F.col("unique_patients")), 2).cast("double"),
    })
    return out.select(
        "payer_id", "payer_name", "state", "city", "total_encounters", "unique_patients", "total_claim_cost",
        "total_payer_coverage", "total_out_of_pocket", "coverage_rate", "out_of_pocket_rate", "avg_claim_cost",
        "avg_payer_coverage_per_encounter", "avg_out_of_pocket_per_encounter", "avg_coverage_per_patient",
        "emergency_coverage", "inpatient_coverage", "outpatient_coverage", "avg_patient_age",
        "age_group_diversity",
    ).orderBy(F.col("total_payer_coverage").desc_nulls_last())


# -------------------------------------------------------------- procedures

def _procedures_with_encounters(procedures: DataFrame, encounters: DataFrame) -> DataFrame:
    e = encounters.where(F.col("encounter_id").isNotNull()).select(
        "encounter_id", "encounter_class", F.col("organization_id").alias("encounter_organization_id"))
    return procedures.where(F.col("encounter_id").isNotNull()).join(e, "encounter_id")


def stored_treatments(encounter_procedures: DataFrame) -> DataFrame:
    """Procedures with their visits' class and organization, from a stored table that holds ``OTHER_PATIENT``.

    Several marts need these rows; reading them saves each a join of its own.
    Every cleaned procedure has a cost, so rows without one are visits alone.
    The marts only count patients, so ``patient_id`` holds digests.
    """
    return encounter_procedures.where(F.col("procedure_cost").isNotNull()).select(
        F.nullif(F.coalesce(OTHER_PATIENT, patient_digest()), F.lit(NO_PATIENT)).alias("patient_id"),
        "encounter_class", F.col("organization_id").alias("encounter_organization_id"),
        "procedure_code", "procedure_description", "procedure_start",
        utc_date("procedure_start").alias("procedure_date"), F.col("procedure_cost").alias("base_cost"),
        F.col("procedure_duration_minutes").alias("duration_minutes"))


def procedure_trends(procedures: DataFrame, encounters: DataFrame) -> DataFrame:
    """Daily volume, patients, organizations, cost and duration per code, description and class."""
    return _daily_trends(_procedures_with_encounters(procedures, encounters)).orderBy(
        F.col("date").desc_nulls_last(), F.col("procedure_count").desc())


def procedure_trends_by_month(treatments: DataFrame) -> DataFrame:
    """The rows of ``procedure_trends`` from ``stored_treatments``, dealt out by year, month and code.

    A table in that layout needs no second shuffle.  Organizations are only
    counted, so their digests travel.
    """
    day = F.col("procedure_date")
    months = treatments.withColumns({"year": F.year(day), "month": F.month(day),
                                     "encounter_organization_id": id_digest("encounter_organization_id")})
    ranges = [F.col(c).asc_nulls_first() for c in ("year", "month", "procedure_code")]
    return _daily_trends(months.repartitionByRange(*ranges), "year", "month")


def _daily_trends(treatments: DataFrame, *parts: str) -> DataFrame:
    rows = treatments.withColumn("date", F.col("procedure_date"))
    # sets of one day's ids; two distinct counts would expand every row twice
    agg = rows.groupBy(*parts, "date", "procedure_code", "procedure_description", "encounter_class").agg(
        F.count(F.lit(1)).alias("procedure_count"),
        F.size(F.collect_set("patient_id")).cast("bigint").alias("unique_patients"),
        F.size(F.collect_set("encounter_organization_id")).cast("bigint").alias("unique_organizations"),
        F.sum("base_cost").alias("total_procedure_cost"),
        F.avg("base_cost").alias("avg_procedure_cost"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
        F.min("procedure_start").alias("first_procedure_date"),
        F.max("procedure_start").alias("last_procedure_date"))
    out = agg.withColumns({
        **({} if parts else {"year": F.year("date"), "month": F.month("date")}),
        "month_name": F.coalesce(F.date_format("date", "MMMM"), F.lit("Unknown")),
        "quarter": F.quarter("date"),
        "quarter_name": F.concat(F.lit("Q"), F.quarter("date").cast("string")),
        "avg_cost_per_patient": F.round(F.try_divide(F.col("total_procedure_cost"),
                                                     F.col("unique_patients")), 2).cast("double"),
    })
    return out.select(
        "date", "year", "month", "month_name", "quarter", "quarter_name", "procedure_code",
        "procedure_description", "encounter_class", "procedure_count", "unique_patients",
        "unique_organizations", "total_procedure_cost", "avg_procedure_cost", "avg_cost_per_patient",
        "avg_duration_minutes", "first_procedure_date", "last_procedure_date")


def procedure_cost_analysis(procedures: DataFrame, encounters: DataFrame) -> DataFrame:
    """Volume, patients and cost statistics per procedure code, description and organization."""
    return _costs(_procedures_with_encounters(procedures, encounters))


def treatment_costs(treatments: DataFrame) -> DataFrame:
    """The rows of ``procedure_cost_analysis`` from ``stored_treatments``.

    Each treatment is dealt out once, by organization and code; patients are
    then counted and costs added up where they are.  A large hospital is
    split by codes.
    """
    ranges = [F.col(c).asc_nulls_first() for c in ("encounter_organization_id", "procedure_code")]
    return _costs(treatments.repartitionByRange(*ranges))


def _costs(treatments: DataFrame) -> DataFrame:
    return treatments.groupBy("procedure_code", "procedure_description",
                              F.col("encounter_organization_id").alias("organization_id")).agg(
        F.count(F.lit(1)).alias("procedure_count"),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.sum("base_cost").alias("total_cost"),
        F.avg("base_cost").alias("avg_cost"),
        F.min("base_cost").alias("min_cost"),
        F.max("base_cost").alias("max_cost"),
        F.stddev_samp(F.col("base_cost").cast("double")).alias("stddev_cost"),
        F.min("procedure_date").alias("first_procedure_date"),
        F.max("procedure_date").alias("last_procedure_date"))


def spend_ranks(encounters: DataFrame, procedures: DataFrame, demographics: DataFrame) -> DataFrame:
    """Every patient row's rank by spend within its age band, without shared or skipped ranks.

    Ties go by patient id and address, so the ranks don't depend on the order
    of the rows.  A band with nearly all patients is ranked by many tasks.
    """
    visits = encounters.groupBy("patient_id").agg(F.sum("total_claim_cost").alias("_claims"))
    treated = procedures.groupBy("patient_id").agg(F.sum("base_cost").alias("_treatments"))
    ties = ["patient_id", "address", "city", "state", "zip_code"]
    zero = F.lit(0).cast("decimal(20,2)")
    rows = (demographics.select("age_group", *ties).join(visits, "patient_id", "left").join(treated, "patient_id", "left")
            .withColumn("total_healthcare_spend", (F.coalesce("_claims", zero) + F.coalesce("_treatments", zero))
                        .cast("decimal(21,2)")))
    order = [F.col("total_healthcare_spend").desc(), *[F.col(c).asc_nulls_first() for c in ties]]
    return position_within_groups(rows, ["age_group"], order, "cost_rank_in_age_group").select(
        "age_group", "cost_rank_in_age_group", "total_healthcare_spend", *ties)
