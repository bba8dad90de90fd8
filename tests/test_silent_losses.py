"""Cases in which a job once returned too little without an error; all rows are made up for the tests."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from noticekit.functions import text as X
from noticekit.plans.quality import load_snapshot
from noticekit.plans.scope import closure
from noticekit.sinks.archive import archive_feed, read_archive
from noticekit.sources.snapshot import LibrarySnapshot
from noticekit.streaming.jobs import table_stream


def test_stream_reads_a_folder_table_behind_a_uri(spark, sf0001, tmp_path):
    loans = LibrarySnapshot(spark, sf0001).circulation
    loans.repartition(2).write.parquet(f"{tmp_path}/circulation.parquet")
    stream = table_stream(spark, f"file://{tmp_path}", "circulation")
    stream.writeStream.format("memory").queryName("folder_loans").trigger(availableNow=True).start().awaitTermination()
    assert spark.table("folder_loans").count() == loans.count() > 0


def test_restarted_load_replaces_a_half_written_table(spark, sf0001, tmp_path):
    at = datetime(2024, 1, 15, tzinfo=timezone.utc)
    patrons = LibrarySnapshot(spark, sf0001).usr
    patrons.limit(10).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{tmp_path}/20240115T000000Z/usr.parquet")
    row = load_snapshot(spark, sf0001, str(tmp_path), at, tables=["usr"]).first()
    assert row.rows_written == patrons.distinct().count() > 10


def test_closure_follows_a_replaced_org_table(spark, sf0001, tmp_path):
    units = LibrarySnapshot(spark, sf0001).org_unit
    path = f"{tmp_path}/org_unit.parquet"
    units.coalesce(1).write.parquet(path)
    before = closure(LibrarySnapshot(spark, str(tmp_path))).count()
    units.where("id = 1").coalesce(1).write.mode("overwrite").parquet(path)
    assert closure(LibrarySnapshot(spark, str(tmp_path))).count() == 1 < before


def test_rerun_without_rows_empties_its_archive_partition(spark, tmp_path):
    rows = spark.createDataFrame([("A",)], "TITLE string")
    archive_feed(rows, str(tmp_path), "hold", "2024-01-15_1200")
    archive_feed(rows.limit(0), str(tmp_path), "hold", "2024-01-15_1200")
    assert read_archive(spark, str(tmp_path), "TITLE string").count() == 0


def test_only_a_whole_json_string_is_decoded(spark):
    values = ['"abc" def', '"555-0100"', ' "a\\"b" ', "plain", '"open', None, '"' + "x" * 20_000 + '"']
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r.t for r in rows.select("i", X.json_text(F.col("v")).alias("t")).orderBy("i").collect()]
    assert got == ['"abc" def', "555-0100", 'a"b', "plain", '"open', None, "x" * 20_000]


def test_recipients_are_trimmed_of_any_white_space(spark):
    got = spark.range(1).select(X.split_address_list(F.lit("a@x,\ta@x , b@x")).alias("r")).first().r
    assert got == ["a@x", "b@x"]
