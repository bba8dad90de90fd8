"""Run log rules, the ledger, feed files, archives and messages."""

import glob
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from noticekit.operators import runs as R
from noticekit.plans import exports, runs
from noticekit.sinks.archive import archive_feed, read_archive
from noticekit.sinks.feed_file import feed_lines, write_feed_file
from noticekit.sources.snapshot import read_table

UTC = timezone.utc
RUN_SCHEMA = ("id bigint, feed string, org_unit_ids array<bigint>, started timestamp, ended timestamp, "
              "row_count bigint, error string, dry_run boolean")


def _runs(spark, rows):
    return spark.createDataFrame(rows, RUN_SCHEMA)


def _t(h, m=0, day=15):
    return datetime(2024, 1, day, h, m, tzinfo=UTC)


def test_alert_policies(spark):
    df = _runs(spark, [
        (1, "hold_notice", [1], _t(12), _t(12, 1), 9, None, False),
        (2, "hold_notice", [1], _t(12), _t(12, 1), 10, None, False),
        (3, "hold_notice", [1], _t(12), _t(12, 1), 50, "boom", True),
        (4, "hold_notice", [1], _t(20), _t(20, 1), None, None, None),
        (5, "courtesy_notice", [1], _t(11), _t(11, 1), 3, None, False),
        (6, "hold_notice", [1], _t(12), None, None, "died", False),
    ])

    def flags(**kw):
        return {r.id: r.a for r in df.select("id", R.alert_flag(**kw).alias("a")).collect()}
    assert flags() == {1: False, 2: False, 3: False, 4: False, 5: True, 6: True}
    assert flags(policy="always") == {1: True, 2: True, 3: False, 4: True, 5: True, 6: True}
    assert flags(policy="threshold") == {1: False, 2: True, 3: False, 4: False, 5: True, 6: True}
    assert flags(policy="threshold", threshold=0) == flags(policy="threshold")
    assert flags(policy="daily_summary", summary_hour=0) == {1: False, 2: False, 3: False, 4: True, 5: True, 6: True}


def test_recipients(spark):
    df = _runs(spark, [(1, "courtesy_notice", [1], _t(11), _t(11, 1), 3, None, False),
                       (2, "hold_notice", [1], _t(12), None, None, "x", False)]).withColumn("alert", F.lit(True))
    got = [tuple(r) for r in R.alert_recipients(df, "ops@example.org, oncall@example.org",
                                                 "ops@example.org,  circ@example.org ,ops@example.org")
           .orderBy("id", "position").collect()]
    assert got == [(1, 1, "ops@example.org"), (1, 2, "circ@example.org"),
                   (2, 1, "ops@example.org"), (2, 2, "oncall@example.org")]


def test_retention_keeps_newest(spark):
    files = spark.createDataFrame(
        [(f"consortium_hold_2024-01-0{d}_1200.txt", "hold") for d in range(1, 6)]
        + [("consortium_courtesy_2024-01-01.txt", "courtesy"), ("consortium_courtesy_2024-01-02.txt", "courtesy")],
        "file_name string, feed string")
    kept = {r.file_name for r in R.retention(files).where("keep").collect()}
    assert kept == {"consortium_hold_2024-01-03_1200.txt", "consortium_hold_2024-01-04_1200.txt",
                    "consortium_hold_2024-01-05_1200.txt", "consortium_courtesy_2024-01-02.txt"}


def test_ledger_is_order_and_repeat_independent(spark, sf001):
    all_runs = read_table(spark, sf001, "extract_run")
    one = tempfile.mkdtemp(prefix="ledger-")
    expected = {tuple(r) for r in R.upsert_history(spark, one + "/l", all_runs).collect()}
    two = tempfile.mkdtemp(prefix="ledger-")
    R.upsert_history(spark, two + "/l", all_runs.where(F.col("id") % 2 == 1))
    R.upsert_history(spark, two + "/l", all_runs.where(F.col("id") % 2 == 0))
    again = R.upsert_history(spark, two + "/l", all_runs.where(F.col("id") % 2 == 0))
    assert {tuple(r) for r in again.collect()} == expected
    assert again.groupBy(*R.LEDGER_KEYS).count().where("count > 1").count() == 0
    lookup = runs.last_run_lookup(spark, sf001)
    assert lookup.where(F.col("last_run") == F.lit(datetime(1900, 1, 1, tzinfo=UTC))).count() > 0


def _read_lines(folder):
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{folder}/part-*")))
    return text.split("\n")[:-1]


@pytest.mark.parametrize("single", [True, False])
def test_feed_file_bytes(spark, single):
    # made-up titles exercising line breaks, leading dates, pipes and quotes
    rows = spark.createDataFrame([("a\r\nb", 3, None), ("2024-01-01 A Diary", 1, "x|y"), ('say "hi"', 2, "é")],
                                 "TITLE string, k int, NOTE string")
    out = tempfile.mkdtemp(prefix="feed-") + "/f"
    write_feed_file(feed_lines(rows, ["TITLE", "NOTE"], ["k"], header_spaces=False), out, single_file=single)
    assert _read_lines(out) == ["TITLE|NOTE", '2024-01-01|"x\\|y"', '"say ""hi"""|é', "a b|"]


def test_empty_feed_is_header_only(spark):
    rows = spark.createDataFrame([], "TITLE string, HOLD_AVAILABLE_DATE date")
    out = tempfile.mkdtemp(prefix="feed-") + "/f"
    write_feed_file(feed_lines(rows, ["TITLE", "HOLD_AVAILABLE_DATE"], ["TITLE"], header_spaces=True), out)
    assert _read_lines(out) == ["TITLE|HOLD AVAILABLE DATE"]


def test_hold_feed_lines(spark, sf001):
    lines = exports.feed_file_export(spark, sf001)
    assert lines.where("is_header").first().line == (
        "TITLE|HOLD AVAILABLE DATE|ITEM BARCODE|PATRON BARCODE|PICKUP LOCATION|HOLD PICKUP DATE")
    assert lines.where("NOT is_header").count() == exports.N.hold_notice_rows(
        exports.LibrarySnapshot(spark, sf001), [datetime(2024, 1, 15, 12, tzinfo=UTC)]).count()


def test_archive_rerun_replaces_only_its_partition(spark):
    root = tempfile.mkdtemp(prefix="archive-") + "/a"
    a = spark.createDataFrame([("x",), ("y",)], "TITLE string")
    archive_feed(a, root, "hold", "2024-01-15_1200")
    archive_feed(a.limit(1), root, "hold", "2024-01-15_1300")
    archive_feed(a, root, "hold", "2024-01-15_1200")
    got = read_archive(spark, root, "TITLE string").groupBy("run_stamp").count().collect()
    assert {(r.run_stamp, r["count"]) for r in got} == {("2024-01-15_1200", 2), ("2024-01-15_1300", 1)}


def test_feed_archive_partition_job(spark, sf001):
    df = exports.feed_archive_partition(spark, sf001)
    stamps = {r.run_stamp for r in df.select("run_stamp").distinct().collect()}
    assert stamps <= {"2024-01-15_1200", "2024-01-15_1300"}
    assert df.where(F.col("run_stamp") == "2024-01-15_1200").count() == exports.N.hold_notice_rows(
        exports.LibrarySnapshot(spark, sf001), [datetime(2024, 1, 15, 12, tzinfo=UTC)]).count()


def test_quarantine_holds_each_dangling_row(spark, odd):
    from noticekit.plans import quality
    root = tempfile.mkdtemp(prefix="quarantine-") + "/q"
    counts = {(r.table_name, r.column_name): r.dangling_rows
              for r in quality.dangling_reference_audit(spark, odd, quarantine_root=root).collect()}
    for table in {t for t, _ in counts}:
        if not os.path.exists(f"{root}/{table}"):
            continue
        got = spark.read.parquet(f"{root}/{table}").groupBy("failed_column").count().collect()
        for r in got:
            assert counts[(table, r.failed_column)] == r["count"]
    assert sum(counts.values()) > 0


def test_snapshot_load_restarts_without_appending(spark, sf0001):
    from noticekit.plans import quality
    root = tempfile.mkdtemp(prefix="snap-")
    stamp = datetime(2024, 1, 15, 1, 0, tzinfo=UTC)
    quality.load_snapshot(spark, sf0001, root, loaded_at=stamp, tables=("usr", "circulation")).collect()
    folder = f"{root}/20240115T010000Z"
    before = spark.read.parquet(f"{folder}/circulation.parquet").count()
    figures = {r.table_name: r for r in quality.load_snapshot(spark, sf0001, root, loaded_at=stamp).collect()}
    assert spark.read.parquet(f"{folder}/circulation.parquet").count() == before == figures["circulation"].rows_written
    assert len(figures) == 12 and all(r.duplicate_ids == 0 for r in figures.values())
    with pytest.raises(Exception):
        bad = tempfile.mkdtemp(prefix="bad-")
        spark.createDataFrame([(1, "x")], "id bigint, card string").write.parquet(f"{bad}/usr.parquet")
        quality.load_snapshot(spark, bad, root, loaded_at=stamp, tables=("usr",))


def test_truncate_date_columns(spark):
    from noticekit.sinks.feed_file import truncate_date_columns
    df = spark.createDataFrame([("2024-01-15 12:00:00", "2024-01-15T08:00", "2024-01-15 Diary", datetime(2024, 1, 2, 3, tzinfo=UTC))],
                               "due_date string, HOLD_PICKUP string, TITLE string, shelf_time timestamp")
    row = truncate_date_columns(df).first()
    assert tuple(row) == ("2024-01-15", "2024-01-15", "2024-01-15 Diary", "2024-01-02")


def test_feed_file_round_trip(spark, sf001):
    from noticekit.functions.text import sanitize_field
    from noticekit.operators import notices as N
    from noticekit.sources.snapshot import LibrarySnapshot
    # made-up rows with awkward text next to the real hold feed
    extra = spark.createDataFrame(
        [('say "hi" | bye', "2024-01-01 x"), ("plain", None), ("a\r\nb|c", "é")], "A string, B string")
    out = tempfile.mkdtemp(prefix="feed-") + "/f"
    write_feed_file(feed_lines(extra.withColumn("k", F.monotonically_increasing_id()), ["A", "B"], ["k"]), out)
    back = (spark.read.option("sep", "|").option("quote", '"').option("escape", '"').option("header", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "\u0000").csv(out))
    expected = extra.select(sanitize_field(F.col("A")).alias("A"), sanitize_field(F.col("B")).alias("B"))
    got = sorted(tuple("" if v is None else v for v in r) for r in back.collect())
    assert got == sorted(tuple(r) for r in expected.collect())
    rows = N.hold_notice_rows(LibrarySnapshot(spark, sf001), [datetime(2024, 1, 15, 12, tzinfo=UTC)])
    out2 = tempfile.mkdtemp(prefix="feed-") + "/h"
    write_feed_file(feed_lines(rows, N.HOLD_COLUMNS, ["shelf_time", "hold_id"], header_spaces=True), out2)
    lines = _read_lines(out2)
    assert len(lines) == rows.count() + 1
    dates = [line.split("|")[1] for line in lines[1:] if line.count("|") == 5]
    assert dates == sorted(dates)


def test_scoped_sql_binds_scope_and_parameters(spark, sf001):
    from noticekit.plans import adhoc, feeds
    sql = """
        SELECT u.id AS usr, c.barcode
        FROM {usr} u JOIN {card} c ON c.id = u.card
        WHERE u.deleted = :deleted AND u.home_ou IN (SELECT id FROM {scope})
    """
    got = adhoc.scoped_sql_extract(spark, sf001, sql=sql, deleted=False)
    barcodes = {r.barcode for r in got.collect()}
    prefs = {r.PATRON_BARCODE for r in feeds.notice_prefs_extract(spark, sf001).collect()}
    assert prefs and prefs <= barcodes
    with pytest.raises(Exception):
        adhoc.scoped_sql_extract(spark, sf001, scope="NOSUCH")


def test_cleanup_table_leaves_source_unchanged(spark, odd):
    from noticekit.plans import holds
    before = read_table(spark, odd, "hold_copy_map").count()
    stale = holds.stale_hold_map_rows(spark, odd)
    out = tempfile.mkdtemp(prefix="cleanup-") + "/stale"
    holds.write_cleanup_table(stale, out)
    assert spark.read.parquet(out).count() == stale.count() > 0
    assert read_table(spark, odd, "hold_copy_map").count() == before


def test_feed_writer_keeps_existing_output(spark):
    rows = spark.createDataFrame([("x", 1)], "TITLE string, k int")
    out = tempfile.mkdtemp(prefix="feed-") + "/f"
    write_feed_file(feed_lines(rows, ["TITLE"], ["k"]), out)
    with pytest.raises(Exception):
        write_feed_file(feed_lines(rows, ["TITLE"], ["k"]), out)
    write_feed_file(feed_lines(rows, ["TITLE"], ["k"]), out, mode="overwrite")
    assert _read_lines(out) == ["TITLE", "x"]
