"""Census, claim settlements and demand forecasts on small tables with results worked out by hand.

All stays, claims and procedures are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from carelake.operators.census import inpatient_census, inpatient_stays
from carelake.operators.claims import SettlementTable, denial_summary
from carelake.operators.demand import procedure_demand, publish_demand
from carelake.sources.tables import read_records


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


STAYS = "encounter_id string, patient_id string, organization_id string, encounter_class string, " \
        "encounter_start timestamp, encounter_stop timestamp"


def test_census(spark):
    stay = lambda i, start, stop, org="A", kind="inpatient": (i, "p", org, kind, start and at(start), stop and at(stop))
    rows = [
        stay("1", "2024-03-01 18:00", "2024-03-05 06:00"),
        stay("1", "2024-03-01 18:00", "2024-03-05 06:00"),  # re-sent copy
        stay("2", "2024-03-02 00:00", "2024-03-02 12:00"),
        stay("3", "2024-03-02 12:00", "2024-03-03 00:00"),  # starts as 2 stops, stops at midnight
        stay("4", "2024-03-09 10:00", "2024-03-09 11:00"),
        stay("5", "2024-03-09 10:00", "2024-03-09 10:30", org="B"),
        stay("6", "2024-03-09 10:00", "2024-03-09 10:00"), stay("7", "2024-03-09 10:00", None),
        stay("8", "2024-03-09 10:00", "2024-03-09 12:00", org=None), stay("9", "2024-03-09 10:00", "2024-03-09 12:00", kind="Inpatient"),
    ]
    got = inpatient_census(inpatient_stays(spark.createDataFrame(rows, STAYS))).collect()
    day = lambda n: dt.date(2024, 3, n)
    assert sorted(map(tuple, got)) == [
        ("A", day(1), 1, 0, 1, 1, 6.0), ("A", day(2), 2, 2, 1, 2, 48.0), ("A", day(3), 0, 0, 1, 1, 24.0),
        ("A", day(4), 0, 0, 1, 1, 24.0), ("A", day(5), 0, 1, 0, 1, 6.0), ("A", day(9), 1, 1, 0, 1, 1.0),
        ("B", day(9), 1, 1, 0, 1, 0.5)]


ANSWERS = "response_id long, encounter_id string, payer_id string, submission_no long, response_time timestamp, " \
          "status string, denial_reason string, billed_amount decimal(12,2), paid_amount decimal(12,2)"


@pytest.fixture(scope="module")
def answers():
    answer = lambda i, claim, payer, no, day, status, reason, billed, paid: (
        i, claim, payer, no, at(f"2024-05-{day:02}"), status, reason, Decimal(billed), None if paid is None else Decimal(paid))
    return [
        answer(1, "c1", "X", 1, 3, " Denied ", "No Referral ", 100, 0),
        answer(2, "c1", "X", 1, 3, "denied", "no referral", 100, 0),  # came twice
        answer(3, "c1", "Y", 2, 9, "PAID", None, 100, 80),
        answer(4, "c2", "X", 1, 4, "denied", None, 50, 0),
        answer(5, "c2", "X", 1, 6, "denied", "late", 50, 0),
        answer(6, "c3", "X", 1, 2, "pending", None, 70, None),
        answer(7, "c3", "X", 1, 5, "paid", None, 70, 70),
        answer(8, None, "X", 1, 5, "paid", None, 1, 1),
    ]


def test_settlements_in_any_order_and_twice(spark, tmp_path, answers):
    want = {
        "c1": ("Y", "paid", 2, 1, "no referral", Decimal(100), Decimal(80), Decimal(80), at("2024-05-09")),
        "c2": ("X", "denied", 1, 2, None, Decimal(50), Decimal(0), Decimal(0), at("2024-05-06")),
        "c3": ("X", "paid", 1, 0, None, Decimal(70), Decimal(70), Decimal(0), at("2024-05-05")),
    }

    def found(table):
        rows = table.settlements().selectExpr("*", "unix_seconds(answered_at) AS at").collect()
        assert len(rows) == 3
        return {r[0]: (*r[1:9], dt.datetime.fromtimestamp(r["at"], dt.timezone.utc)) for r in rows}

    for name, batches in {"once": [answers], "backwards": [[a] for a in answers[::-1][::2]] + [answers[:3], answers]}.items():
        table = SettlementTable(spark, f"{tmp_path}/{name}")
        for batch in batches:
            table.add(spark.createDataFrame(batch, ANSWERS))
        assert found(table) == want
        table.compact()
        assert found(table) == want and table.unassigned().count() == 1
        table.add(spark.createDataFrame(answers[:1], ANSWERS))
        assert found(table) == want
    summary = {(r[0], r[1]): tuple(r[2:]) for r in denial_summary(table.settlements()).collect()}
    assert summary == {("Y", "no referral"): (1, Decimal(100), Decimal(80), 0), ("X", None): (1, Decimal(50), Decimal(0), 1)}


def procedures(spark, counts):
    rows = [(code, day) for code, day, n in counts for _ in range(n)]
    return spark.createDataFrame(rows, "procedure_code string, procedure_date date")


def months(first, n):
    return [dt.date(first + i // 12, i % 12 + 1, 15) for i in range(n)]


def test_forecasts_of_steady_and_seasonal_procedures(spark, tmp_path):
    steady = [("steady", day, 10) for day in months(2020, 36)]
    rows = procedures(spark, steady + [("new", dt.date(2022, 12, 3), 4), ("steady", None, 3), ("steady", dt.date(2023, 1, 1), 9)])
    got = {(r[0], r[1].isoformat()): tuple(r[2:]) for r in publish_demand(rows, "2023-01-01", str(tmp_path)).collect()}
    assert len(got) == 12
    for month in ("2022-10-01", "2022-11-01", "2022-12-01"):
        assert got["steady", month] == ("backtest", 10, pytest.approx(10))
        assert got["new", month] == ("backtest", 4 if month == "2022-12-01" else 0, 0.0)
    assert all(got["steady", f"2023-0{m}-01"] == ("forecast", None, pytest.approx(10, rel=0.02)) for m in (1, 2, 3))
    assert read_records(spark, f"{tmp_path}/runs")[0]["absolute_error"] == pytest.approx(4)


def test_busy_seasons_return_and_the_back_test_sees_no_later_rows(spark):
    season = [("a", day, 300 if day.month == 11 else 100) for day in months(2019, 48)]
    got = {r.month.month: r.forecast_count for r in procedure_demand(procedures(spark, season), "2023-01-01").collect()}
    mean = 1400 / 12
    assert got[11] == pytest.approx(mean * 300 * 45 / (100 * 45 + 600), rel=0.02)
    changed = [(c, d, 1 if d >= dt.date(2022, 10, 1) else n) for c, d, n in season]
    again = {r.month.month: r.forecast_count for r in procedure_demand(procedures(spark, changed), "2023-01-01").collect()}
    assert [again[m] for m in (10, 11, 12)] == [got[m] for m in (10, 11, 12)] and again[1] != got[1]
