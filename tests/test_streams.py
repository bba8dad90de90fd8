"""Streaming jobs end where their batch counterparts do, across batches and restarts."""

import tempfile
import uuid

from pyspark.sql import functions as F

from noticekit.plans import feeds
from noticekit.sources.snapshot import read_table
from noticekit.streaming import jobs
from tests.helpers import assert_same, spark_rows


def _stage(spark, tables_dir, name, parts, repeat_fraction=0.0):
    """Copy a table into a folder of several files, in shuffled order, optionally with
    some rows repeated, to be read as a stream."""
    root = tempfile.mkdtemp(prefix="noticekit-stream-")
    df = read_table(spark, tables_dir, name)
    if repeat_fraction:
        df = df.unionByName(df.sample(fraction=repeat_fraction, seed=7))
    df.withColumn("_r", F.rand(11)).orderBy("_r").drop("_r").repartition(parts).write.parquet(f"{root}/{name}.parquet")
    return root


def _work():
    return f"{tempfile.gettempdir()}/noticekit-work-{uuid.uuid4().hex}"


def test_hold_stream_matches_batch_and_restarts(spark, sf001):
    source = _stage(spark, sf001, "hold_request", 4, repeat_fraction=0.2)
    work = _work()
    first = jobs.run_hold_shelf_stream(spark, sf001, source, work, files_per_batch=1)
    again = jobs.run_hold_shelf_stream(spark, sf001, source, work, files_per_batch=1)
    assert first.count() == again.count()
    assert again.select("HOLD_ID").distinct().count() == again.count()
    assert_same(spark_rows(again.drop("HOLD_ID")), spark_rows(feeds.hold_notice_extract(spark, sf001)))


def test_optin_stream_matches_batch(spark, sf001):
    source = _stage(spark, sf001, "usr_setting", 3, repeat_fraction=0.3)
    state = jobs.run_sms_optin_stream(spark, source, _work(), files_per_batch=1)
    settings = read_table(spark, sf001, "usr_setting")
    expected = jobs.optin_updates(settings)
    assert_same(spark_rows(state.select(*expected.columns)), spark_rows(expected))


def test_arrivals_stream_matches_batch(spark, sf001):
    source = _stage(spark, sf001, "hold_request", 3, repeat_fraction=0.3)
    counts = jobs.run_shelf_arrivals_stream(spark, source, _work(), files_per_batch=1)
    holds = read_table(spark, sf001, "hold_request").where(F.col("shelf_time").isNotNull())
    expected = (holds.groupBy("pickup_lib", F.date_trunc("hour", "shelf_time").alias("window_start"))
                .agg(F.count_distinct("id").alias("arrivals"))
                .select("pickup_lib", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                        "arrivals"))
    assert_same(spark_rows(counts), spark_rows(expected))


def test_checkout_stream_matches_batch(spark, sf001):
    source = _stage(spark, sf001, "circulation", 3)
    counts = jobs.run_checkout_stream(spark, source, _work(), files_per_batch=1)
    loans = read_table(spark, sf001, "circulation").dropDuplicates(["id"])
    expected = loans.groupBy("circ_lib", F.to_date("xact_start").alias("day")).agg(
        F.count("*").alias("checkouts"), F.count("parent_circ").alias("renewals"))
    assert_same(spark_rows(counts), spark_rows(expected))


STREAM_JOBS = ["hold_shelf_stream", "sms_optin_stream", "shelf_arrivals_hourly_stream", "checkout_daily_stream"]


def test_counts_resume_when_files_arrive(spark, sf001):
    import glob
    import os
    import shutil
    staged = _stage(spark, sf001, "circulation", 4, repeat_fraction=0.2)
    parts = sorted(glob.glob(f"{staged}/circulation.parquet/part-*.parquet"))
    landing = tempfile.mkdtemp(prefix="noticekit-landing-")
    os.makedirs(f"{landing}/circulation.parquet")
    work = _work()
    for part in parts[:2]:
        shutil.copy(part, f"{landing}/circulation.parquet/")
    jobs.run_checkout_stream(spark, landing, work, files_per_batch=1).count()
    for part in parts[2:]:
        shutil.copy(part, f"{landing}/circulation.parquet/")
    counts = jobs.run_checkout_stream(spark, landing, work, files_per_batch=1)
    loans = read_table(spark, sf001, "circulation").dropDuplicates(["id"])
    expected = loans.groupBy("circ_lib", F.to_date("xact_start").alias("day")).agg(
        F.count("*").alias("checkouts"), F.count("parent_circ").alias("renewals"))
    assert_same(spark_rows(counts), spark_rows(expected))


def test_change_log_keeps_newest_row_and_replays(spark):
    from noticekit.streaming.upsert import compact, read_upserted, upsert
    schema = "k bigint, v string"
    path = _work() + "/log"
    upsert(spark.createDataFrame([(1, "a"), (2, "b")], schema), path, 0, schema)
    upsert(spark.createDataFrame([(2, "c"), (3, "d")], schema), path, 1, schema)
    upsert(spark.createDataFrame([(2, "c"), (3, "d")], schema), path, 1, schema)
    got = sorted(tuple(r) for r in read_upserted(spark, path, schema, ["k"]).collect())
    assert got == [(1, "a"), (2, "c"), (3, "d")]
    fresh = _work() + "/compacted"
    compact(spark, path, schema, ["k"], fresh)
    assert sorted(tuple(r) for r in read_upserted(spark, fresh, schema, ["k"]).collect()) == got
