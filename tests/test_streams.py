"""Streams append exactly once, and incremental refresh equals a full recompute."""

import tempfile
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from carelake.operators import marts as M
from carelake.operators.clean import OTHER_PATIENT, clean_encounters, clean_organizations, clean_procedures, encounter_procedures
from carelake.operators.marts import encounter_sequence, patient_journey
from carelake.plans.incremental import refresh_changed_keys
from carelake.plans.layers import Layers
from carelake.plans.datasets import DATASETS, publish_datasets
from carelake.plans.refresh import refresh_all_layers
from carelake.sources.feeds import FEED_SCHEMAS, FEEDS, feed_location
from carelake.sources.tables import read_records
from carelake.streaming.bronze import ingest_feed, stream_distinct_encounters, stream_silver
from carelake.streaming.widening import streamed_rows, take_in_parts


def test_ingest_restart_and_new_file(spark, sf0001):
    work = tempfile.mkdtemp(prefix="carelake-stream-")
    landing = f"{work}/landing"
    raw = spark.read.parquet(feed_location(sf0001, "payers"))
    raw.limit(5).write.parquet(f"{landing}/raw_payers.parquet")
    ingest_feed(spark, f"{landing}/raw_payers.parquet", "payers", f"{work}/bronze", f"{work}/ck", "2026-01-01", file_glob="*.parquet")
    first = spark.read.parquet(f"{work}/bronze").count()
    ingest_feed(spark, f"{landing}/raw_payers.parquet", "payers", f"{work}/bronze", f"{work}/ck", "2026-01-01", file_glob="*.parquet")
    assert spark.read.parquet(f"{work}/bronze").count() == first
    raw.write.mode("append").parquet(f"{landing}/raw_payers.parquet")
    ingest_feed(spark, f"{landing}/raw_payers.parquet", "payers", f"{work}/bronze", f"{work}/ck", "2026-01-01", file_glob="*.parquet")
    bronze = spark.read.parquet(f"{work}/bronze")
    assert bronze.count() == first + raw.count()
    assert bronze.where(F.col("ingestion_date") != F.lit("2026-01-01").cast("date")).count() == 0


def test_streaming_dedup_equals_batch_distinct(spark, odd):
    work = tempfile.mkdtemp(prefix="carelake-dedup-")
    landing = f"{work}/landing"
    raw = spark.read.parquet(feed_location(odd, "encounters"))
    raw.repartition(4).write.parquet(f"{landing}/raw_encounters.parquet")
    raw.limit(50).write.mode("append").parquet(f"{landing}/raw_encounters.parquet")  # re-sent copies
    stream_distinct_encounters(spark, f"{landing}/raw_encounters.parquet", f"{work}/out", f"{work}/ck",
                               max_files_per_trigger=2, file_glob="*.parquet")
    out = spark.read.parquet(f"{work}/out")
    assert out.count() == raw.distinct().count()
    assert out.exceptAll(raw.distinct()).count() == 0


def test_changed_patient_refresh_equals_full(spark, odd):
    layers = Layers(spark, odd, "2026-01-01")
    enc, demo = layers.encounters, layers.demographics
    late = F.col("encounter_id").isNotNull() & F.col("encounter_id").endswith("0")

    def build(rows):
        return patient_journey(encounter_sequence(rows), demo)

    refreshed = refresh_changed_keys(build(enc.where(~late | F.col("encounter_id").isNull())), enc,
                                     enc.where(late), "patient_id", build)
    full = build(enc)

    def comparable(df):
        # sums of doubles may differ in the last bits with the order of addition
        return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    assert comparable(refreshed).exceptAll(comparable(full)).count() == 0
    assert comparable(full).exceptAll(comparable(refreshed)).count() == 0


def test_feed_stored_as_folder_is_streamed_whole(spark, sf0001):
    work = tempfile.mkdtemp(prefix="carelake-stream-")
    raw = spark.read.parquet(feed_location(sf0001, "patients"))
    raw.repartition(3).write.parquet(f"{work}/landing/raw_patients.parquet")
    ingest_feed(spark, f"{work}/landing", "patients", f"{work}/bronze", f"{work}/ck")
    assert spark.read.parquet(f"{work}/bronze").count() == raw.count() > 0


def test_neighbours_of_a_feed_are_not_read(spark, tmp_path):
    row = lambda i: spark.createDataFrame([(i,)], "Id string").select("Id", *[
        F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMAS["payers"].fields if f.name != "Id"])
    for name in ("raw_payers", "raw_payers_old", "raw_payers.parquet.bak"):
        row(name).write.parquet(f"{tmp_path}/landing/{name}.parquet")
    ingest_feed(spark, f"{tmp_path}/landing", "payers", f"{tmp_path}/bronze", f"{tmp_path}/ck")
    assert [r.Id for r in spark.read.parquet(f"{tmp_path}/bronze").collect()] == ["raw_payers"]


def test_dropped_copies_are_counted_across_restarts(spark, tmp_path):
    schema = FEED_SCHEMAS["encounters"]
    visits = lambda *ids: spark.createDataFrame([(i, *[None] * (len(schema) - 1)) for i in ids], schema).coalesce(1)
    reports = []
    for ids in (["a", "b", "a"], ["b", "c"]):
        visits(*ids).write.mode("append").parquet(f"{tmp_path}/in/raw_encounters.parquet")
        reports += stream_distinct_encounters(spark, f"{tmp_path}/in", f"{tmp_path}/t", f"{tmp_path}/ck")["observed"]
    assert reports == [{"encounters_in": 3, "appended": 2, "dropped_copies": 1},
                       {"encounters_in": 2, "appended": 1, "dropped_copies": 1}]
    assert len(read_records(spark, f"{tmp_path}/ck-runs")) == 2
    assert sorted(r.Id for r in spark.read.parquet(f"{tmp_path}/t").collect()) == ["a", "b", "c"]


def test_streamed_table_gains_columns_and_turns_parts_away(spark, tmp_path):
    schema = spark.createDataFrame([], "Id string, cost double").schema
    parts = {  # made up for the test
        "p1": ("Id string, cost double", [("a", 1.0)]), "p2": ("extra int, COST double, id string", [(7, 2.0, "b")]),
        "p3": ("Id string", [("c",)]), "p4": ("Id string, cost string", [("d", "4")]), "p5": ("Id string, cost double", [("e", 5.0)]),
        "p6": ("Id string, cost double, extra string", [("f", 6.0, "x")]),
    }
    reasons, rows = {}, []
    for name, (kind, data) in parts.items():
        spark.createDataFrame(data, kind).write.parquet(f"{tmp_path}/in/{name}")
        report = take_in_parts(spark, f"{tmp_path}/in", schema, f"{tmp_path}/t", f"{tmp_path}/ck")
        reasons |= {part: check.reason for part, check in report["parts"].items()}
        rows.append(report["appended_rows"])
    assert rows == [1, 1, 0, 0, 1, 0]
    assert reasons == {"p1": "accepted", "p2": "accepted", "p3": "column cost is missing", "p5": "accepted",
                       "p4": "column cost changed type from double to string",
                       "p6": "column extra changed type from int to string"}
    assert sorted(map(tuple, streamed_rows(spark, f"{tmp_path}/t").select("Id", "cost", "extra").collect())) == [
        ("a", 1.0, None), ("b", 2.0, 7), ("e", 5.0, None)]


def test_published_names_follow_each_refresh(spark, sf0001, tmp_path):
    for feed in FEEDS:
        spark.read.parquet(feed_location(sf0001, feed)).limit(300).write.parquet(f"{tmp_path}/in/raw_{feed}.parquet")
    _, run = refresh_all_layers(spark, f"{tmp_path}/in", f"{tmp_path}/out", "2026-01-01")
    assert run["observed"]["silver_payers"]["rows"] == spark.read.parquet(f"{tmp_path}/in/raw_payers.parquet").count()
    dictionary = publish_datasets(spark, f"{tmp_path}/out")
    payers = spark.table("gold_payer_coverage").count()
    assert dictionary.select("dataset").distinct().count() == 21 and dictionary.where("table_comment = ''").isEmpty()
    extra = spark.read.parquet(f"{tmp_path}/in/raw_encounters.parquet").where("PATIENT IS NOT NULL").limit(1)
    extra.withColumn("Id", F.lit("late")).write.mode("append").parquet(f"{tmp_path}/in/raw_encounters.parquet")
    refresh_all_layers(spark, f"{tmp_path}/in", f"{tmp_path}/out", "2026-01-01")
    publish_datasets(spark, f"{tmp_path}/out")
    assert spark.sql("SELECT count(*) FROM silver_encounter_procedures WHERE encounter_id = 'late'").first()[0] == 1
    assert spark.table("bronze_encounters").count() == 301 and spark.table("gold_payer_coverage").count() == payers
    names = [t.name for t in spark.catalog.listTables()]
    assert len(names) == len(set(names))
    for name in set(names) & set(DATASETS):
        spark.sql(f"DROP VIEW {name}")


def _clinic(spark):
    """Made-up visits and procedures; some procedures name another patient, none, or no known visit."""
    def feed(name, rows):
        schema = FEED_SCHEMAS[name]
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)

    visits = [{"Id": f"v{i // 2 if i < 6 else i}", "PATIENT": f"p{i % 37:02d}" if i % 11 else None, "START": f"2025-0{1 + i % 3}-05T08:00:00Z",
               "STOP": f"2025-0{1 + i % 3}-05T09:00:00Z", "ORGANIZATION": f"o{i % 4}", "ENCOUNTERCLASS": "inpatient",
               "BASE_ENCOUNTER_COST": "10.00"} for i in range(200)]
    treated = [{"START": None if i % 50 == 3 else f"2025-0{1 + i % 3}-05T08:10:00Z", "ENCOUNTER": f"v{i % 230}",
                "PATIENT": None if i % 13 == 0 else f"p{(i % 230 + (i % 7 == 0)) % 37:02d}", "CODE": f"c{i % 5}", "DESCRIPTION": "x",
                "BASE_COST": f"{i}.50"} for i in range(900)]
    return feed("encounters", visits), feed("procedures", treated), feed("organizations", [{"Id": f"o{i}"} for i in range(5)])


def test_stored_treatments_give_the_same_marts(spark, tmp_path):
    encounters, procedures, organizations = _clinic(spark)
    encounters, procedures, organizations = clean_encounters(encounters), clean_procedures(procedures), clean_organizations(organizations)
    pairs = encounter_procedures(encounters, procedures, other_patient=True)
    assert pairs.drop(OTHER_PATIENT).columns == encounter_procedures(encounters, procedures).columns
    pairs.write.parquet(f"{tmp_path}/pairs")
    treatments = M.stored_treatments(spark.read.parquet(f"{tmp_path}/pairs"))
    people = spark.createDataFrame([(f"p{i:02d}", i, False) for i in range(37)], "patient_id string, age int, is_deceased boolean")
    marts = {
        "trends": (M.procedure_trends(procedures, encounters), M.procedure_trends_by_month(treatments)),
        "costs": (M.procedure_cost_analysis(procedures, encounters), M.treatment_costs(treatments)),
        "organizations": (M.organization_performance(organizations, encounters, procedures, people),
                          M.organization_performance(organizations, encounters, procedures, people, treatments)),
    }
    for joined, stored in marts.values():
        assert joined.dtypes == stored.dtypes
        rows = [sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)
                for df in (joined, stored)]
        assert rows[0] == rows[1] and rows[0]
    for _, stored in (marts["trends"], marts["costs"]):
        assert stored._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange ") == 1


def test_silver_files_keep_the_ranges_of_bronze(spark, tmp_path):
    _, procedures, _ = _clinic(spark)
    for part in range(3):  # three loads, each with files of its own ranges
        procedures.where(f"crc32(ENCOUNTER) % 3 = {part}").write.mode("append").parquet(f"{tmp_path}/in/raw_procedures.parquet")
        ingest_feed(spark, f"{tmp_path}/in", "procedures", f"{tmp_path}/bronze", f"{tmp_path}/ck1", "2026-01-01")
    report = stream_silver(spark, f"{tmp_path}/bronze", "procedures", f"{tmp_path}/silver", f"{tmp_path}/ck2")
    assert report["appended_rows"] == report["observed"][0]["silver_procedures"]["rows"] == 900
    files = lambda table, patient: sorted(map(tuple, spark.read.parquet(f"{tmp_path}/{table}").groupBy(F.input_file_name()).agg(
        F.min(patient), F.max(patient), F.count(F.lit(1))).drop("input_file_name()").collect()), key=repr)
    assert files("bronze", "PATIENT") == files("silver", "patient_id")


def test_treatments_count_patients_by_short_digests(spark):
    encounters, procedures, _ = _clinic(spark)
    long_ids = lambda df: df.withColumn("PATIENT", F.concat("PATIENT", F.lit("-0000-4000-8000-00000000000000000")))
    encounters, procedures = clean_encounters(long_ids(encounters)), clean_procedures(long_ids(procedures))
    treatments = M.stored_treatments(encounter_procedures(encounters, procedures, other_patient=True))
    joined = procedures.join(encounters.select("encounter_id"), "encounter_id")
    counts = lambda df: df.agg(F.count("patient_id"), F.count_distinct("patient_id"), F.count(F.lit(1))).first()
    assert counts(treatments) == counts(joined)
    assert treatments.agg(F.max(F.octet_length("patient_id"))).first()[0] == 16


def test_refreshed_tables_tell_their_range_of_times(spark, tmp_path):
    encounters, procedures, organizations = _clinic(spark)
    feeds = {"encounters": encounters, "procedures": procedures, "organizations": organizations}
    for feed in FEEDS:
        one = [("x", *[None] * (len(FEED_SCHEMAS[feed]) - 1))]
        feeds.get(feed, spark.createDataFrame(one, FEED_SCHEMAS[feed])).write.parquet(f"{tmp_path}/in/raw_{feed}.parquet")
    before = spark.conf.get("spark.sql.parquet.outputTimestampType")
    _, run = refresh_all_layers(spark, f"{tmp_path}/in", f"{tmp_path}/out", "2026-01-01")
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == before
    for folder, column in ((f"{run['version']}/silver/encounters", "encounter_start"),
                           (f"{run['batch']}/silver_encounter_procedures", "procedure_start")):
        groups = [pq.ParquetFile(file).metadata.row_group(0) for file in Path(folder).glob("*.parquet")]
        columns = [g.column(i) for g in groups for i in range(g.num_columns) if g.column(i).path_in_schema == column]
        assert columns and all(c.physical_type == "INT64" and c.statistics is not None for c in columns)
