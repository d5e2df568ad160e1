"""Benchmarks, receivables, spend ranks, access reviews and privacy with results worked out by hand.

All people, stays, claims and log entries are made up for the tests.
"""

import datetime as dt
from decimal import Decimal
from hashlib import sha256

import pytest

from carelake.operators import audit, privacy
from carelake.operators.benchmark import care_episodes, readmission_benchmark
from carelake.operators.claims import receivables_aging
from carelake.operators.marts import spend_ranks

DAY = dt.date.fromisoformat


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def stays(spark, rows):
    return spark.createDataFrame([(p, org, at(a), at(b)) for p, org, a, b in rows],
                                 "patient_id string, organization_id string, encounter_start timestamp, encounter_stop timestamp")


def test_transfers_are_one_episode(spark):
    rows = [("p", "A", "2024-01-01 08:00", "2024-01-10 08:00"), ("p", "B", "2024-01-02 08:00", "2024-01-03 08:00"),
            ("p", "C", "2024-01-11 23:00", "2024-01-12 08:00"), ("p", "B", "2024-01-11 23:00", "2024-01-12 08:00"),
            ("p", "D", "2024-01-14 00:00", "2024-01-14 01:00"), (None, "D", "2024-01-14 00:00", "2024-01-14 01:00")]
    got = sorted(tuple(r) for r in care_episodes(stays(spark, rows)).collect())
    assert got == [("p", "B", DAY("2024-01-01"), DAY("2024-01-12"), DAY("2024-01-14")),
                   ("p", "D", DAY("2024-01-14"), DAY("2024-01-14"), None)]


def test_readmissions_against_those_expected(spark):
    rows = [("m1", "A", "2024-01-01 08:00", "2024-01-02 08:00"), ("m1", "B", "2024-02-01 08:00", "2024-02-02 08:00"),  # 30 days later
            ("m2", "A", "2024-01-01 08:00", "2024-01-02 08:00"), ("f", "A", "2024-01-01 08:00", "2024-01-02 08:00"),
            ("f", "B", "2024-02-02 08:00", "2024-02-03 08:00"),  # 31 days later
            ("m2", "A", "2024-12-10 08:00", "2024-12-11 08:00")]  # too recent to count
    people = spark.createDataFrame([("m1", "M", DAY("1990-01-01")), ("m2", "M", DAY("1991-01-01")), ("m2", None, None),
                                    ("f", "F", DAY("1990-01-01"))], "patient_id string, gender string, birth_date date")
    got = {r[0]: tuple(r[1:]) for r in readmission_benchmark(stays(spark, rows), people, "2025-01-01").collect()}
    # one of three episodes of men is followed by another, none of two of women
    assert got == {"A": (3, 1, pytest.approx(2 / 3), pytest.approx(1.5)), "B": (2, 0, pytest.approx(1 / 3), 0.0)}


def test_receivables(spark):
    money = Decimal
    visits = spark.createDataFrame([
        ("1", "X", DAY("2024-12-02"), money(100), money(80)), ("1", "X", DAY("2024-12-02"), money(120), money(90)),  # corrected
        ("2", "X", DAY("2024-12-01"), money(50), money(50)), ("3", "X", DAY("2024-09-30"), money(50), None),
        ("4", "X", DAY("2024-12-02"), money(70), money(70)), ("5", "none", DAY("2024-12-02"), money(70), money(0)),
        ("6", "X", DAY("2025-01-01"), money(70), money(70)), (None, "X", DAY("2024-12-02"), money(70), money(70)),
        ("7", "stranger", DAY("2024-12-02"), money(70), money(70))],
        "encounter_id string, payer_id string, encounter_date date, total_claim_cost decimal(10,2), payer_coverage decimal(10,2)")
    payers = spark.createDataFrame([("X", "Xavier"), ("none", "NO_INSURANCE")], "payer_id string, payer_name string")
    answers = spark.createDataFrame([("1", "partial", money(30)), ("3", "denied", money(0)), ("4", "paid", money(70)), ("9", "denied", None)],
                                    "encounter_id string, final_status string, paid_amount decimal(12,2)")
    got = sorted(tuple(r) for r in receivables_aging(visits, payers, answers, "2025-01-01").collect())
    assert got == [("X", "Xavier", "denied", "91+", 1, money(0)), ("X", "Xavier", "partial", "0-30", 1, money(60)),
                   ("X", "Xavier", "unanswered", "31-60", 1, money(50))]


def test_spend_ranks_of_repeated_patients(spark):
    people = spark.createDataFrame([("old", "a", "2 Elm"), ("old", "a", "1 Elm"), ("old", "a", None), ("old", "b", None), ("old", None, "x"),
                                    ("young", "c", None)], "age_group string, patient_id string, address string").selectExpr(
        "*", "'' AS city", "'' AS state", "'' AS zip_code")
    visits = spark.createDataFrame([("b", Decimal(5)), ("b", None), (None, Decimal(99))], "patient_id string, total_claim_cost decimal(10,2)")
    treated = spark.createDataFrame([("b", Decimal(1)), ("c", None)], "patient_id string, base_cost decimal(10,2)")
    got = sorted((r.age_group, r.cost_rank_in_age_group, r.patient_id, r.address, r.total_healthcare_spend)
                 for r in spend_ranks(visits, treated, people).collect())
    assert got == [("old", 1, "b", None, 6), ("old", 2, None, "x", 0), ("old", 3, "a", None, 0), ("old", 4, "a", "1 Elm", 0),
                   ("old", 5, "a", "2 Elm", 0), ("young", 1, "c", None, 0)]


LOG = ("event_id long, event_time timestamp, event_date date, action_name string, user_identity struct<email:string>, "
       "request_params struct<full_name_arg:string,sql_query:string>, denied boolean, row_count long")


def event(i, when, user, action="readTable", denied=False, rows=None, table="clinic.gold.patient_journey"):
    return i, at(when), at(when).date(), action, (user,), (table, None), denied, rows


def test_access_review(spark):
    grants = spark.createDataFrame([("idle", "A", "nurse", at("2024-01-01")), ("idle", "A", "nurse", at("2024-05-01")),
                                    ("idle", "B", "analyst", at("2024-02-01")), ("busy", "A", "nurse", at("2024-01-01")),
                                    ("later", "A", "nurse", at("2025-01-01"))],
                                   "user_id string, organization_id string, role string, granted_at timestamp")
    log = spark.createDataFrame([event(1, "2024-10-02 23:59", "idle"), event(2, "2024-10-03 00:00", "busy", denied=True),
                                 event(3, "2024-12-31 23:59", "guest"), event(4, "2025-01-01 00:00", "guest"), event(5, "2024-12-01", None)], LOG)
    got = {r.user: (r.organizations, r.roles, r.recent_events, r.recent_denied, r.finding)
           for r in audit.access_review(grants, log, "2025-01-01").collect()}
    assert got == {"idle": (2, ["analyst", "nurse"], 0, 0, "unused grant"), "busy": (1, ["nurse"], 1, 1, None),
                   "guest": (0, [], 1, 0, "no grant")}


def test_alerts_name_what_happened(spark):
    log = spark.createDataFrame([
        event(1, "2024-05-01 12:00", "quiet"), event(2, "2024-05-01 12:00", "bulk", "downloadQueryResult", rows=10_001),
        event(3, "2024-05-01 07:59", "early"), event(4, "2024-05-01 18:00", "early"), event(5, "2024-05-01 12:00", "nosy", denied=True)], LOG)
    got = {r.user: (r.events, r.denied_count, r.bulk_export_count, r.after_hours_count) for r in audit.audit_alerts(log).collect()}
    assert got == {"bulk": (1, 0, 1, 0), "early": (2, 0, 0, 2), "nosy": (1, 1, 0, 0)}


def test_masks_hide_what_they_should(spark):
    raw = spark.createDataFrame([("p1", "999-12-3456", "ann", "bell", "1980-05-17", "1 Elm")],
                                "Id string, SSN string, FIRST string, LAST string, BIRTHDATE string, ADDRESS string").selectExpr(
        "*", *[f"CAST(NULL AS {'DOUBLE' if c in ('LAT', 'LON') else 'STRING'}) AS {c}" for c in (
            "DEATHDATE", "GENDER", "RACE", "ETHNICITY", "MARITAL", "CITY", "STATE", "ZIP", "LAT", "LON")])
    people = privacy.demographics_with_ssn(raw, "2024-01-01")
    masked = privacy.masked_patients(people).first()
    assert (masked.ssn_masked, masked.first_name, masked.age, masked.address) == ("XXX-XX-3456", "Ann", 43, None)
    copy = privacy.dev_masked_patients(people).first()
    assert (copy.first_name, copy.last_name, copy.birth_date) == ("Patient_p1", "Anonymous", DAY("1980-05-01"))
    token = privacy.deidentified_patients(people).first()
    assert (token.patient_token, token.age_group, token.birth_year) == (sha256(b"p1").hexdigest(), "36_50", 1980)


def test_rare_groups_are_suppressed_and_diversity_counted(spark):
    rows = spark.createDataFrame([("x", None, "high")] * 2 + [("x", None, "low")] + [("y", "z", "low")] * 2,
                                 "state string, gender string, tier string")
    assert {r.state for r in privacy.k_anonymize(rows, ["state", "gender"], 3).collect()} == {"x"}
    assert privacy.suppressed_count(rows, ["state", "gender"], 3).first()[0] == 2
    got = {r.state: (r["rows"], r.distinct_sensitive, r.is_diverse) for r in privacy.l_diversity(rows, ["state", "gender"], "tier").collect()}
    assert got == {"x": (3, 2, True), "y": (2, 1, False)}
