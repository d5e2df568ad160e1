"""Runnable jobs: each takes a session and a landing folder and returns its result.

These are the entry points a scheduler calls.  Each builds its inputs with
``Layers`` at the default reporting date and returns a lazy DataFrame;
writing or showing it is up to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from carelake.operators import approx as AP
from carelake.operators import audit as AU
from carelake.operators import benchmark as BM
from carelake.operators import census as CE
from carelake.operators import claims as CL
from carelake.operators import demand as DM
from carelake.operators import evaluation as EV
from carelake.operators import features as FT
from carelake.operators import identity as ID
from carelake.operators import labels as LB
from carelake.operators import marts as M
from carelake.operators import privacy as PV
from carelake.operators import proxies as PX
from carelake.operators import quality as Q
from carelake.operators import reports as RP
from carelake.operators import risk as R
from carelake.operators import training as TR
from carelake.operators.expectations import expectation_report
from carelake.plans import readmission_models as RM
from carelake.plans.datasets import publish_datasets
from carelake.plans.refresh import refresh_all_layers
from carelake.session import checkpoint_root, run_folder
from carelake.sources import tables as TB
from carelake.streaming.bronze import ingest_feed, stream_distinct_encounters
from carelake.plans.layers import DEFAULT_AS_OF, Layers, ModelLayers, encounters_before


def _layers(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> Layers:
    return Layers(spark, data_dir, as_of)


# silver
def clean_patients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).patients


def clean_encounters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).encounters


def clean_procedures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).procedures


def clean_organizations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).organizations


def clean_payers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).payers


def patient_demographics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).demographics


def encounter_procedures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).encounter_procedures


# gold
def patient_encounter_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).encounter_summary


def patient_cost_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).cost_analysis


def encounter_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).sequence


def patient_journey_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).journey


def organization_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).organization_performance


def payer_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).payer_coverage


def procedure_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).procedure_trends


def procedure_cost_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).procedure_cost


# ML
def recent_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).recent


def readmission_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).features


def readmission_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).predictions


# labels and evaluation of the rule score


def _model_layers(spark: SparkSession, data_dir: str) -> ModelLayers:
    return ModelLayers(spark, data_dir, DEFAULT_AS_OF)


def encounter_readmission_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_layers(spark, data_dir).encounter_labels


def patient_readmission_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_layers(spark, data_dir).patient_labels


def training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_layers(spark, data_dir).training


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_layers(spark, data_dir).split


def class_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return LB.class_balance(_model_layers(spark, data_dir).split)


def numeric_feature_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return LB.numeric_feature_matrix(_model_layers(spark, data_dir).training)


def missing_value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return LB.missing_value_counts(_model_layers(spark, data_dir).training)


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.confusion_matrix(_model_layers(spark, data_dir).scored)


def binary_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.binary_metrics(_model_layers(spark, data_dir).scored)


def classification_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.classification_report(_model_layers(spark, data_dir).scored)


def roc_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.roc_curve(_model_layers(spark, data_dir).scored)


def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.roc_auc(_model_layers(spark, data_dir).scored)


def score_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.score_histogram(_model_layers(spark, data_dir).scored)


def extreme_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.extreme_predictions(_model_layers(spark, data_dir).scored)


# consumer reports
def high_risk_patients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    return RP.high_risk_patients(L.predictions_unsorted, L.demographics, L.encounter_summary, 100)


def payer_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.payer_performance(_layers(spark, data_dir).payer_coverage)


def monthly_procedure_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.monthly_procedure_volume(_layers(spark, data_dir).procedure_trends, DEFAULT_AS_OF)


def frequent_readmitters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.frequent_readmitters(_layers(spark, data_dir).journey)


def frequent_readmitter_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.frequent_readmitter_stats(_layers(spark, data_dir).journey)


def procedure_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.procedure_growth(_layers(spark, data_dir).procedure_trends, "month")


def procedure_seasonality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.procedure_seasonality(_layers(spark, data_dir).procedure_trends)


def utilization_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    return FT.utilization_features(L.encounters, L.procedures, DEFAULT_AS_OF, 90)


# privacy
def _published(df: DataFrame, name: str, comment: str) -> DataFrame:
    """Write a table apart from those it was made from, and publish it in place of its last version."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    TB.publish(spark, name, path, comment)
    return spark.table(name)


def _with_ssn(spark: SparkSession, data_dir: str) -> DataFrame:
    return PV.demographics_with_ssn(_layers(spark, data_dir).raw("patients"), DEFAULT_AS_OF)


def masked_patients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(PV.masked_patients(_with_ssn(spark, data_dir)), "masked_patients",
                      "Patients without full identity numbers and addresses, for general use")


def deidentified_patients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return PV.deidentified_patients(_layers(spark, data_dir).demographics)


def dev_masked_patients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(PV.dev_masked_patients(_with_ssn(spark, data_dir)), "dev_patients",
                      "Pseudonymous copy of the patients for development")


def restrict_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return PV.restrict_columns(_layers(spark, data_dir).raw("patients"))


def first_user(access: DataFrame) -> str | None:
    """The smallest user id holding a grant (a single value)."""
    return access.agg(F.min("user_id")).first()[0]


def restrict_rows_by_org_job(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    access = L.raw("org_access")
    return PV.restrict_rows_by_org(L.encounters, access, first_user(access))


def org_scoped_risk_worklist_job(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    L = _layers(spark, data_dir)
    access = L.raw("org_access")
    visible = PV.restrict_rows_by_org(L.encounters, access, first_user(access))
    per = visible.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("visible_encounters"), F.max("encounter_start").alias("last_visible_visit"))
    high = L.predictions_unsorted.where(F.col("risk_tier") == "High Risk")
    return high.join(per, "patient_id").select(
        "patient_id", "readmission_risk_score", "top_risk_factors", "visible_encounters", "last_visible_visit",
    ).orderBy(F.col("readmission_risk_score").desc(), F.col("patient_id").asc()).limit(k)


K_QUASI_IDS = ["age_group", "gender", "race", "ethnicity", "state", "birth_year"]


def _anonymous(df: DataFrame, quasi_ids: list[str], name: str) -> DataFrame:
    """The rows that at least five share, written as an extract; ``<extract>-runs`` tells how many were suppressed."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    extract = TB.kept(PV.k_anonymize(df, quasi_ids, 5), path)
    TB.append_record(spark, f"{path}-runs", PV.suppressed_count(df, quasi_ids, 5).first().asDict())
    return extract


def k_anonymize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _anonymous(deidentified_patients_job(spark, data_dir), K_QUASI_IDS, "anonymous_patients")


def l_diversity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    rows = L.demographics.select("patient_id", "age_group", "gender", "state").join(
        L.predictions_unsorted.select("patient_id", "risk_tier"), "patient_id")
    return PV.l_diversity(rows, ["age_group", "gender", "state"], "risk_tier", 2)


def noisy_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return PV.noisy_counts(_layers(spark, data_dir).demographics, ["state", "age_group"], 1.0, 42)


def deidentified_research_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    d = L.demographics.select("patient_id", "age", "birth_date", "gender", "state")
    rows = d.join(L.predictions_unsorted.select("patient_id", "risk_tier"), "patient_id")
    deid = rows.select(PV.patient_token(F.col("patient_id")).alias("patient_token"),
                       PV.deid_band(F.col("age")).alias("age_group"),
                       "gender", "state", F.year("birth_date").alias("birth_year"), "risk_tier")
    return _anonymous(deid, ["age_group", "gender", "state", "birth_year"], "research_extract")


# audit and lineage
def audit_access_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.audit_access(_layers(spark, data_dir).raw("audit_log"))


def audit_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.audit_alerts(_layers(spark, data_dir).raw("audit_log"), admin_suffix="@ops.example")


def lineage_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.lineage_lookup(_layers(spark, data_dir).raw("lineage_log"))


def lineage_upstream_closure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.lineage_upstream_closure(_layers(spark, data_dir).raw("lineage_log"))


def lineage_downstream_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.lineage_downstream_impact(_layers(spark, data_dir).raw("lineage_log"))


def duplicate_patient_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clusters = ID.duplicate_patient_clusters(_layers(spark, data_dir).raw("patients"))
    return TB.kept(clusters, run_folder(spark, "duplicate_patients"))


# approximate aggregates
def approx_unique_patients_by_organization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_unique_patients_by_organization(_layers(spark, data_dir).encounters)


def approx_procedure_cost_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_procedure_cost_quartiles(_layers(spark, data_dir).procedures)


# quality and monitoring
def expectation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expectation_report(_layers(spark, data_dir).projected())


def duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    return Q.duplicate_keys({f"raw_{f}": L.raw(f) for f in ("patients", "encounters", "organizations", "payers")})


def orphan_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    e, p = L.encounters, L.procedures
    return Q.orphan_rows([
        ("encounters_patient", e, "patient_id", L.patients, "patient_id"),
        ("encounters_organization", e, "organization_id", L.organizations, "organization_id"),
        ("encounters_payer", e, "payer_id", L.payers, "payer_id"),
        ("procedures_encounter", p, "encounter_id", e, "encounter_id"),
        ("procedures_patient", p, "patient_id", L.patients, "patient_id"),
    ])


def business_rule_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    return Q.business_rule_violations(L.encounters, L.patients)


def reconcile_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    return Q.reconcile_totals(L.encounters, L.procedures, L.organization_performance, L.payer_coverage, L.journey)


def outlier_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.outlier_rows(_layers(spark, data_dir).procedures)


def period_change_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.period_change_flags(_layers(spark, data_dir).encounters)


def distribution_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.distribution_drift(_layers(spark, data_dir).encounters)


def point_in_time_layers(spark: SparkSession, data_dir: str, as_of: str) -> Layers:
    """Layers as they were on ``as_of``: only encounters that started before it."""
    return Layers(spark, data_dir, as_of, encounter_filter=encounters_before(as_of))


def prediction_outcomes_job(spark: SparkSession, data_dir: str, as_of: str = "2025-07-01") -> DataFrame:
    past = point_in_time_layers(spark, data_dir, as_of)
    return Q.prediction_outcomes(past.predictions_unsorted, _layers(spark, data_dir).encounters, as_of, 30)


DRIFT_COLUMNS = ["readmission_risk_score", "feature_readmission_rate", "feature_total_encounters",
                 "feature_emergency_visits"]


def prediction_drift_monitor_job(spark: SparkSession, data_dir: str, baseline_as_of: str = "2025-01-01",
                                 current_as_of: str = DEFAULT_AS_OF) -> DataFrame:
    base = point_in_time_layers(spark, data_dir, baseline_as_of).predictions_unsorted
    cur = _layers(spark, data_dir, current_as_of).predictions_unsorted
    drift = TB.kept(Q.drift_between(base, cur, DRIFT_COLUMNS), run_folder(spark, "prediction_drift"))
    monitoring = drift.withColumns({"baseline": F.lit(baseline_as_of).cast("date"), "current": F.lit(current_as_of).cast("date")})
    monitoring.write.mode("append").parquet(f"{checkpoint_root(spark)}/prediction_drift_history")
    return drift


# measures built from proxies
def denied_claims_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    return PX.denied_claims_analysis(L.encounters, L.payers)


def procedure_risk_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _model_layers(spark, data_dir)
    return PX.procedure_risk_scores(L.procedures, L.encounter_labels)


# streams and table lifecycle
def _ingest(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    out = run_folder(spark, f"bronze_{feed}")
    ingest_feed(spark, data_dir, feed, f"{out}/table", f"{out}/checkpoint", DEFAULT_AS_OF)
    return spark.read.parquet(f"{out}/table")


def ingest_patients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "patients")


def ingest_encounters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "encounters")


def ingest_procedures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "procedures")


def ingest_organizations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "organizations")


def ingest_payers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "payers")


def streaming_encounter_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "distinct_encounters")
    stream_distinct_encounters(spark, data_dir, f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")


def refresh_all_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, _ = refresh_all_layers(spark, data_dir, run_folder(spark, "layers"), DEFAULT_AS_OF)
    return counts


def publish_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all datasets, publish them by name, and return the data dictionary."""
    target = run_folder(spark, "layers")
    refresh_all_layers(spark, data_dir, target, DEFAULT_AS_OF)
    return publish_datasets(spark, target)


def clustered_rewrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "clustered_encounters")
    TB.clustered_write(_layers(spark, data_dir).encounters, out, ["patient_id", "encounter_date"])
    return spark.read.parquet(out)


def apply_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    years, months, days = TB.RETENTION["silver"]
    labelled = TB.apply_retention(_layers(spark, data_dir).encounters, "encounter_date", DEFAULT_AS_OF,
                                  years, months, days)
    out = run_folder(spark, "retention")
    TB.write_retention(labelled, "encounter_date", f"{out}/live", f"{out}/archive")
    return labelled.select("encounter_id", "patient_id", "encounter_date", "retention_action")


# trained model
_RUNS: dict[tuple[str, str], str] = {}


def trained_run(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> str:
    """Folder of a model run trained on ``data_dir`` in this session (trained once, then reused).

    ``features`` are the patients' features, if the caller has computed them already.
    """
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _RUNS:
        L = _model_layers(spark, data_dir)
        path = run_folder(spark, "readmission_model")
        if features is not None:
            L.features = features
        TR.train_readmission_model(spark, L.training, path).collect()
        _RUNS[key] = path
    return _RUNS[key]


def train_readmission_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    training = _model_layers(spark, data_dir).training
    return TR.train_readmission_model(spark, training, run_folder(spark, "readmission_model"))


def model_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.model_score(spark, trained_run(spark, data_dir), _layers(spark, data_dir).features)


def feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.feature_importance(spark, trained_run(spark, data_dir), 20)


def model_readmission_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    features = TB.kept(_layers(spark, data_dir).features, run_folder(spark, "patient_features"))
    run = trained_run(spark, data_dir, features)
    _, meta = TR.load_run(spark, run)
    probs = TR.model_score(spark, run, features.dropDuplicates(["patient_id"])).select(
        "patient_id", F.col("probability").alias("_model_probability"))
    scored = features.join(probs, "patient_id", "left")
    return R.readmission_predictions(scored, DEFAULT_AS_OF, score=F.col("_model_probability"),
                                     model_version=meta["model_version"])


# models judged by later visits
def readmission_with_cutoff_job(spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01") -> DataFrame:
    L = _layers(spark, data_dir)
    return RM.readmission_with_cutoff(L.patients, L.encounters, cutoff, run_folder(spark, "readmission_after_cutoff"))


def quarterly_model_retraining_job(spark: SparkSession, data_dir: str, first_quarter: str = "2025-01-01",
                                   quarters: int = 4) -> DataFrame:
    L = _layers(spark, data_dir)
    return RM.quarterly_retraining(L.patients, L.encounters, first_quarter, quarters,
                                   run_folder(spark, "quarterly_models"))


def prediction_confidence_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    L = _layers(spark, data_dir)
    return RM.prediction_confidence(L.patients, L.encounters, as_of, run_folder(spark, "prediction_confidence"))


# capacity, claims and demand
def inpatient_census_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return CE.inpatient_census(CE.inpatient_stays(_layers(spark, data_dir).encounters))


def claim_settlements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlements of all claims, with the denials per insurer and the answers without a visit stored beside them."""
    root = run_folder(spark, "claim_settlements")
    table = CL.SettlementTable(spark, root)
    table.add(_layers(spark, data_dir).raw("claim_responses"))
    settlements = table.settlements()
    CL.denial_summary(settlements).write.parquet(f"{root}/denials")
    TB.append_record(spark, f"{root}/runs", {"answers_without_encounter": table.unassigned().count()})
    return settlements


def procedure_demand_forecast_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return DM.publish_demand(_layers(spark, data_dir).procedures, as_of, run_folder(spark, "procedure_demand"))


def receivables_aging_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    L = _layers(spark, data_dir)
    known = L.raw("claim_responses").where(F.col("response_time") < F.lit(f"{as_of}T00:00:00Z").cast("timestamp"))
    return CL.receivables_aging(L.encounters, L.payers, CL.claim_settlements(CL.claim_states(known)), as_of)


def readmission_benchmark_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    L = _layers(spark, data_dir)
    return BM.readmission_benchmark(CE.inpatient_stays(L.encounters), L.patients, as_of)


def access_review_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    L = _layers(spark, data_dir)
    return AU.access_review(L.raw("org_access"), L.raw("audit_log"), as_of)


def rank_within_age_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    return M.spend_ranks(L.encounters, L.procedures, L.demographics)
