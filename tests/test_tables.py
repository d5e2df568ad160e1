"""Written tables, schema changes and key checks on small rows with results worked out by hand."""

from pyspark.sql import functions as F

from carelake.functions.arithmetic import pct
from carelake.sources.schema_evolution import append_evolving, read_evolved
from carelake.sources.tables import clustered_write, compact, data_files
from carelake.streaming.bronze import append_stream, stream_scan


def test_percentages_round_half_up(spark):
    rows = spark.createDataFrame([(23, 160), (1, 0), (1, 3)], "n long, d long").select(pct(F.col("n"), F.col("d")).alias("p"))
    assert [r["p"] for r in rows.collect()] == [14.38, None, 33.33]


def test_clustered_files_cover_narrow_ranges(spark, tmp_path):
    df = spark.range(4000).select((F.col("id") * 7919 % 1000).alias("patient_id"), (F.col("id") % 50).alias("day"))
    clustered_write(df, f"{tmp_path}/t", ["patient_id", "day"], num_files=10)
    files = (spark.read.parquet(f"{tmp_path}/t").groupBy(F.input_file_name())
             .agg((F.max("patient_id") - F.min("patient_id")).alias("width")).collect())
    assert len(files) > 5 and max(r["width"] for r in files) < 300
    assert spark.read.parquet(f"{tmp_path}/t").exceptAll(df).isEmpty()


def test_retyped_columns_are_rejected_wherever_they_were_added(spark, tmp_path):
    path = f"{tmp_path}/t"
    spark.createDataFrame([("a",)], "Id string").write.parquet(path)
    assert append_evolving(spark, path, spark.createDataFrame([("b", "x")], "ID string, extra string")).added == ["extra"]
    for schema in ("Id string, extra int", "Id string, other int"):
        assert not append_evolving(spark, path, spark.createDataFrame([("c", 1)], schema)).accepted
    assert sorted((r["Id"], r["extra"]) for r in read_evolved(spark, path).collect()) == [("a", None), ("b", "x")]


def test_streamed_tables_take_rows_only_from_their_stream(spark, tmp_path):
    batch = spark.createDataFrame([("a",), ("b",)], "Id string")
    batch.coalesce(1).write.parquet(f"{tmp_path}/in")
    report = append_stream(stream_scan(spark, f"{tmp_path}/in", batch.schema), f"{tmp_path}/t", f"{tmp_path}/c")
    assert (report["batches"], report["appended_rows"]) == (1, 2)
    check = append_evolving(spark, f"{tmp_path}/t", batch)
    assert not check.accepted and "stream" in check.reason


def test_compaction_keeps_neighbouring_rows_together(spark, tmp_path):
    spark.range(6000).repartitionByRange(6, "id").sortWithinPartitions("id").write.parquet(f"{tmp_path}/small")
    size = data_files(spark, f"{tmp_path}/small")[1]
    done = compact(spark, f"{tmp_path}/table", f"{tmp_path}/small", target_file_bytes=size * 2 // 3)
    assert (done["files_before"], done["files_after"]) == (6, 2)
    ids = [r["id"] for r in spark.read.parquet(done["location"]).collect()]
    assert sorted(ids) == list(range(6000)) and sum(b != a + 1 for a, b in zip(ids, ids[1:])) < 6
