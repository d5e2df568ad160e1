"""Operators checked against brute-force versions on small rows built here.

All ids, dates and amounts below are made up for the tests.
"""

import datetime as dt
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from carelake.operators.graph import connected_components, reachable
from carelake.operators.labels import stratified_split
from carelake.operators.privacy import noisy_counts
from carelake.operators.ranking import position_within_groups, running_totals
from carelake.operators.risk import readmission_predictions
from carelake.operators.sequence import ordered_sequence


def _visits(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    base = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    for i in range(n):
        key = rnd.choice(["hot"] * 6 + ["a", "b", None])  # one hot key and a null key
        start = None if rnd.random() < 0.05 else base + dt.timedelta(hours=rnd.randint(0, 24 * 20))
        stop = None if start is None or rnd.random() < 0.1 else start + dt.timedelta(minutes=rnd.randint(-30, 600))
        vid = None if rnd.random() < 0.05 else f"v{rnd.randint(0, n // 2):04d}"
        rows.append((key, start, vid, stop))
    return spark.createDataFrame(rows, "k string, t timestamp, id string, stop timestamp")


def test_ordered_sequence_equals_plain_window(spark):
    df = _visits(spark).dropDuplicates(["k", "t", "id", "stop"])
    got = ordered_sequence(df, "k", "t", ["id", "stop"], previous={"prev_stop": "stop"},
                           following={"next_t": "t"}, position="pos", bucket_seconds=3600 * 6)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), F.col("id").asc_nulls_first(),
                                        F.col("stop").asc_nulls_first())
    want = df.select("k", "t", "id", "stop", F.row_number().over(w).alias("pos"),
                     F.lag("stop").over(w).alias("prev_stop"), F.lead("t").over(w).alias("next_t"))
    cols = ["k", "t", "id", "stop", "pos", "prev_stop", "next_t"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, want.select(*cols).collect()), key=repr)


def test_only_frequent_keys_are_split(spark):
    df = _visits(spark).dropDuplicates(["k", "t", "id", "stop"])
    columns = {"previous": {"prev_stop": "stop"}, "following": {"next_t": "t"}, "position": "pos"}
    numbered = lambda rows_a_task: ordered_sequence(df, "k", "t", ["id", "stop"], **columns, rows_a_task=rows_a_task)
    rows = {n: sorted(map(tuple, numbered(n).collect()), key=repr) for n in (0, 100, 1000)}  # all, "hot" alone, none split
    assert rows[0] == rows[100] == rows[1000]
    whole = numbered(1000)
    whole.collect()
    plan = whole._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count(" Window ") == 1  # the rows are put in order once, without a table of buckets


def test_position_within_groups_is_exact(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["g1"] * 8 + ["g2", None]), rnd.choice([0, 0, 0, 5, 7, 9]), f"p{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "g string, spend int, pid string")
    got = position_within_groups(df, ["g"], [F.col("spend").desc(), F.col("pid").asc()], "pos", num_partitions=7)
    w = Window.partitionBy("g").orderBy(F.col("spend").desc(), F.col("pid").asc())
    want = df.withColumn("pos", F.row_number().over(w))
    assert sorted(got.select("g", "spend", "pid", "pos").collect(), key=repr) == \
        sorted(want.select("g", "spend", "pid", "pos").collect(), key=repr)


def test_stratified_split_sends_rounded_share_to_test(spark):
    rows = [(f"id{i}", 1 if i % 3 else 0) for i in range(101)]
    df = spark.createDataFrame(rows, "patient_id string, has_readmission int")
    split = stratified_split(df).groupBy("has_readmission", "split").count().collect()
    counts = {(r[0], r[1]): r[2] for r in split}
    for label, n in ((0, 34), (1, 67)):
        assert counts[(label, "test")] == int(np.floor(0.2 * n + 0.5))
        assert counts[(label, "test")] + counts[(label, "train")] == n
    again = stratified_split(df).orderBy("patient_id").collect()
    assert again == stratified_split(df).orderBy("patient_id").collect()


def _bfs(edges, start):
    depth, frontier, seen = {}, {start}, set()
    d = 0
    while frontier:
        d += 1
        nxt = {b for a, b in edges if a in frontier and a != b} - seen
        for n in nxt:
            depth[n] = d
        seen |= nxt
        frontier = nxt
    return depth


def test_reachable_matches_breadth_first_search(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "d"), ("x", "y"), ("b", "e"), ("e", "d")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["depth"] for r in reachable(df, "a").collect()}
    assert got == _bfs(edges, "a")
    assert "a" in got  # on a cycle of three tables


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    ids = [f"p{i:03d}" for i in range(60)]
    links = [(rnd.choice(ids), f"k{rnd.randint(0, 40)}") for _ in range(70)]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_key = {}
    for i, k in links:
        by_key.setdefault(k, []).append(i)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    want = {i: min(j for j in ids if find(j) == find(i)) for i in ids}
    nodes = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r["id"]: r["label"] for r in
           connected_components(nodes, spark.createDataFrame(links, "id string, key string")).collect()}
    assert got == want


def test_noisy_counts_are_reproducible_and_close(spark):
    rows = [(f"s{i % 40}", f"b{i % 5}") for i in range(20000)]
    df = spark.createDataFrame(rows, "state string, age_group string")
    a = sorted(noisy_counts(df, ["state", "age_group"], 1.0, 9).collect())
    b = sorted(noisy_counts(df.repartition(3), ["state", "age_group"], 1.0, 9).collect())
    assert a == b
    true = {(s, g): c for s, g, c in df.groupBy("state", "age_group").count().collect()}
    errors = [abs(r["noisy_count"] - true[(r["state"], r["age_group"])]) for r in a]
    assert sum(e <= np.log(100) for e in errors) >= 0.95 * len(errors)


def test_rule_score_boundaries(spark):
    cols = ("feature_readmission_rate double, feature_emergency_visits bigint, feature_age int, "
            "feature_total_encounters bigint, feature_care_continuity_score bigint, "
            "feature_high_readmission_history int, feature_frequent_emergency_user int, "
            "feature_multi_facility_patient int, feature_days_since_last_encounter int, "
            "patient_state string, patient_gender string, patient_id string")
    cases = [  # (rate, emergencies, age, visits, continuity) -> expected score
        ((19.99, 1, 40, 3, 100), 0.25), ((20.0, 1, 40, 3, 100), 0.55), ((40.0, 1, 40, 3, 100), 0.55),
        ((40.01, 1, 40, 3, 100), 0.85), ((0.0, 2, 40, 3, 100), 0.55), ((0.0, 5, 40, 3, 100), 0.85),
        ((0.0, 0, 76, 21, 100), 0.85), ((0.0, 0, 75, 21, 100), 0.25), ((0.0, 0, 76, 20, 100), 0.25),
        ((None, None, None, None, None), 0.25), ((0.0, 0, 40, 3, 70), 0.55),
    ]
    rows = [(r, e, a, v, c, 0, 0, 0, 1, "S", "F", f"p{i}") for i, ((r, e, a, v, c), _) in enumerate(cases)]
    out = {r["patient_id"]: r for r in readmission_predictions(spark.createDataFrame(rows, cols), "2021-01-01")
           .collect()}
    for i, (_, score) in enumerate(cases):
        assert out[f"p{i}"]["readmission_risk_score"] == score
    assert out["p6"]["top_risk_factors"] == ["Advanced Age (75+)"]
    assert out["p0"]["top_risk_factors"] == [] and out["p0"]["risk_tier"] == "Low Risk"


def test_running_totals_equal_a_plain_loop(spark):
    rnd = random.Random(1)
    rows = [(g, i, rnd.randint(0, 9)) for g, n in (("a", 900), (None, 40), ("b", 1)) for i in range(n)]
    shuffled = rnd.sample(rows, len(rows))
    df = spark.createDataFrame(shuffled, "g string, i int, v int")
    got = {(r.g, r.i): r.before for r in running_totals(df, ["g"], [F.col("i").desc()], {"before": "v"}).collect()}
    assert got == {(g, i): sum(v for h, j, v in rows if h == g and j > i) for g, i, _ in rows}
