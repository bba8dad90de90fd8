"""A feed run end to end: file, archive, run log, ledger and alert."""

import glob
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from noticekit.operators.orgs import ScopeError
from noticekit.plans import feeds
from noticekit.plans.runner import courtesy_run_with_ledger, run_feed
from noticekit.plans.runs import run_history_upsert
from noticekit.sinks.feed_file import write_feed_files_by

AS_OF = datetime(2024, 1, 15, 12, 0, tzinfo=timezone.utc)


def _lines(folder):
    return "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{folder}/part-*"))).split("\n")[:-1]


def test_hold_run_writes_everything(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    run = run_feed(spark, sf001, out, "hold_notice", as_of=AS_OF)
    lines = _lines(run.file_path)
    assert lines[0] == "TITLE|HOLD AVAILABLE DATE|ITEM BARCODE|PATRON BARCODE|PICKUP LOCATION|HOLD PICKUP DATE"
    assert len(lines) - 1 == run.row_count == feeds.hold_notice_extract(spark, sf001).count()
    assert run.destination == "/Holds" and run.alert is False
    log = spark.read.parquet(f"{out}/run_log").collect()
    assert [(r.feed, r.row_count, r.error) for r in log] == [("hold_notice", run.row_count, None)]
    assert spark.read.parquet(f"{out}/ledger").count() == 1
    again = run_feed(spark, sf001, out, "hold_notice", as_of=AS_OF)
    archived = spark.read.parquet(f"{out}/archive").where(F.col("feed") == "hold_notice")
    assert archived.count() == again.row_count


def test_dry_run_skips_ledger_and_alert(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    run = run_feed(spark, sf001, out, "notice_prefs", as_of=AS_OF, dry_run=True)
    assert run.alert is False and run.destination is None
    assert spark.read.parquet(f"{out}/archive").count() == run.row_count
    assert not glob.glob(f"{out}/ledger/*.parquet")
    log = spark.read.parquet(f"{out}/run_log").first()
    assert log.dry_run is True and len(log.org_unit_ids) > 0


def test_failed_scope_is_logged(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(ScopeError):
        run_feed(spark, sf001, out, "notice_prefs", as_of=AS_OF, scope="NOSUCH")
    log = spark.read.parquet(f"{out}/run_log").first()
    assert log.error.startswith("ScopeError") and log.ended is None


def test_files_per_system(spark, sf001):
    out = tempfile.mkdtemp(prefix="split-") + "/f"
    rows = feeds.hold_notice_by_system(spark, sf001)
    cols = ["TITLE", "HOLD_AVAILABLE_DATE", "ITEM_BARCODE", "PATRON_BARCODE", "PICKUP_LOCATION", "HOLD_PICKUP_DATE"]
    write_feed_files_by(rows, "SYSTEM", cols, ["HOLD_AVAILABLE_DATE"], out, header_spaces=True)
    folders = glob.glob(f"{out}/SYSTEM=*")
    assert len(folders) == rows.select("SYSTEM").distinct().count()
    total = 0
    for folder in folders:
        lines = _lines(folder)
        assert lines[0].startswith("TITLE|HOLD AVAILABLE DATE")
        total += len(lines) - 1
    assert total == rows.count()


def test_incremental_hold_runs_do_not_resend(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    first = run_feed(spark, sf001, out, "hold_notice", as_of=AS_OF, incremental=True)
    assert first.row_count > 0
    later = datetime(2024, 1, 15, 13, 0, tzinfo=timezone.utc)
    second = run_feed(spark, sf001, out, "hold_notice", as_of=later, incremental=True)
    sent = spark.read.parquet(f"{out}/archive").where(F.col("feed") == "hold_notice")
    assert second.row_count < feeds.hold_notice_extract(spark, sf001, as_of=later).count()
    assert sent.groupBy("ITEM_BARCODE", "PATRON_BARCODE", "HOLD_AVAILABLE_DATE").count().where("count > 1").count() == 0


def test_courtesy_run_file(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    run = run_feed(spark, sf001, out, "courtesy_notice", as_of=AS_OF)
    lines = _lines(run.file_path)
    assert lines[0] == ("PATRON_BARCODE|ITEM_BARCODE|TITLE|DUEDATE|FINES_OWED|HOLD_COUNT|TIMES_RENEWED|"
                        "MAX_RENEWAL|RENEWAL_REMAINING")
    assert len(lines) - 1 == run.row_count == feeds.courtesy_notice_extract(spark, sf001).count()
    assert run.file_name == "consortium_courtesy_2024-01-15.txt" and run.destination == "/Renew" and run.alert
    assert run.recipients == ["ops@example.org", "circ@example.org"]


def test_overdue_run_has_no_upload(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    run = run_feed(spark, sf001, out, "overdue_notice", as_of=AS_OF)
    lines = _lines(run.file_path)
    assert lines[0] == "PATRON_BARCODE|ITEM_BARCODE|TITLE|OVERDUE_DATE|TIMES_RENEWED|MAX_RENEWAL"
    assert len(lines) - 1 == run.row_count == feeds.overdue_notice_extract(spark, sf001).count()
    assert run.destination is None and run.file_name is None


def test_courtesy_run_parts_agree(spark, sf0001):
    before = {tuple(r) for r in run_history_upsert(spark, sf0001).collect()}
    feed = feeds.courtesy_notice_extract(spark, sf0001).count()
    out = tempfile.mkdtemp(prefix="run-")
    for dry_run in (True, False, False):
        rows = courtesy_run_with_ledger(spark, sf0001, out, dry_run=dry_run).collect()
        part = {name: [r for r in rows if r.output == name] for name in ("file", "archive", "run", "ledger", "alert")}
        assert sorted(r.line for r in part["file"]) == sorted(r.line for r in part["archive"])
        assert {r.name for r in part["file"]} == {"consortium_courtesy_2024-01-15.txt"}
        (run,), (alert,) = part["run"], part["alert"]
        assert run.row_count == feed == len(part["file"]) - 1
        assert alert.alert is not dry_run
        ledger = {(r.name, r.org_units, r.at) for r in part["ledger"]}
        assert len(ledger) == len(part["ledger"])
        mine = ("courtesy_notice", run.org_units, run.at)
        assert ledger == before if dry_run else mine in ledger and {k[:2] for k in ledger} == {k[:2] for k in before | {mine}}
