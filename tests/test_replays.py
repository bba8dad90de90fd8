"""Backfills equal the single-run extracts they replay, instant by instant."""

import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from noticekit.plans import exports, feeds
from noticekit.sinks.archive import archive_feed
from tests.helpers import assert_same, spark_rows


def test_hold_backfill_equals_hourly_extracts(spark, sf001):
    back = feeds.hold_notice_backfill(spark, sf001, first="2024-01-14", last="2024-01-15", hours=(8, 12, 20))
    for day in (14, 15):
        for hour in (8, 12, 20):
            at = datetime(2024, 1, day, hour, tzinfo=timezone.utc)
            part = back.where(F.col("RUN_AT") == F.lit(at)).drop("RUN_AT")
            assert_same(spark_rows(part), spark_rows(feeds.hold_notice_extract(spark, sf001, as_of=at)))


def test_courtesy_backfill_equals_daily_extracts(spark, sf001):
    back = feeds.courtesy_notice_backfill(spark, sf001, first="2024-01-12", last="2024-01-15")
    assert back.count() > 0
    for day in (12, 13, 14, 15):
        at = datetime(2024, 1, day, 11, tzinfo=timezone.utc)
        part = back.where(F.col("RUN_DATE") == F.lit(at.date())).drop("RUN_DATE")
        assert_same(spark_rows(part), spark_rows(feeds.courtesy_notice_extract(spark, sf001, as_of=at)))


def test_incremental_is_subset_after_last_run(spark, sf001):
    full = spark_rows(feeds.hold_notice_extract(spark, sf001))
    inc = feeds.incremental_hold_notices(spark, sf001)
    part = spark_rows(inc.drop("LAST_RUN"))
    assert not (part - full)
    assert inc.select("LAST_RUN").distinct().count() <= 1


def test_split_by_system_keeps_rows(spark, sf001):
    split = spark_rows(feeds.courtesy_notice_by_system(spark, sf001).drop("SYSTEM"))
    assert_same(split, spark_rows(feeds.courtesy_notice_extract(spark, sf001)))
    split = spark_rows(feeds.hold_notice_by_system(spark, sf001).drop("SYSTEM"))
    assert_same(split, spark_rows(feeds.hold_notice_extract(spark, sf001)))


def test_archived_replay_resumes(spark, sf0001):
    days = {"first": "2024-01-14", "last": "2024-01-15"}
    archive = lambda: tempfile.mkdtemp(prefix="replay-") + "/archive"
    root = archive()
    # A daily run archived 12:00 already; a made-up row shows that the replay leaves it alone.
    marked = spark.createDataFrame([("Made up", None, None, None, None, None)], exports.HOLD_ARCHIVE_SCHEMA)
    archive_feed(marked, root, "hold_notice", "2024-01-15_1200")
    noon = F.col("RUN_AT") == F.lit(datetime(2024, 1, 15, 12, tzinfo=timezone.utc))
    expected = feeds.hold_notice_backfill(spark, sf0001, hours=(10, 12), **days)
    for _ in range(2):
        got = exports.replay_hold_notices(spark, sf0001, root, hours=(10, 12), **days)
        assert [r.TITLE for r in got.where(noon).collect()] == ["Made up"]
        assert_same(spark_rows(got.where(~noon)), spark_rows(expected.where(~noon)))
    assert_same(spark_rows(exports.replay_courtesy_notices(spark, sf0001, archive(), **days)),
                spark_rows(feeds.courtesy_notice_backfill(spark, sf0001, **days)))
    assert_same(spark_rows(exports.replay_overdue_notices(spark, sf0001, archive(), **days)),
                spark_rows(feeds.overdue_notice_backfill(spark, sf0001, **days)))


def test_overdue_backfill_equals_daily_extracts(spark, sf001):
    back = feeds.overdue_notice_backfill(spark, sf001, first="2024-01-13", last="2024-01-15")
    assert back.count() > 0
    for day in (13, 14, 15):
        at = datetime(2024, 1, day, 11, tzinfo=timezone.utc)
        part = back.where(F.col("RUN_DATE") == F.lit(at.date())).drop("RUN_DATE")
        assert_same(spark_rows(part), spark_rows(feeds.overdue_notice_extract(spark, sf001, as_of=at)))
