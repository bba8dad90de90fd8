"""Missed runs and the upload queue on hand-written run logs."""

from datetime import datetime, timezone

from noticekit.operators import runs as R
from noticekit.sources.schemas import TABLE_SCHEMAS


def _t(day, hour, minute=0):
    return datetime(2024, 1, day, hour, minute, tzinfo=timezone.utc)


def _runs(spark, rows):
    """Rows of (id, feed, started, ended, error, dry_run)."""
    return spark.createDataFrame([(i, feed, [1], start, end, 5, error, dry) for i, feed, start, end, error, dry in rows],
                                 TABLE_SCHEMAS["extract_run"])


def test_missed_runs(spark):
    runs = _runs(spark, [
        (1, "hold_notice", _t(1, 8), _t(1, 8, 1), None, False),
        (2, "hold_notice", _t(1, 9), _t(1, 9, 1), "failed", False),
        (2, "hold_notice", _t(1, 9), _t(1, 9, 1), "failed", False),  # a repeated row is one run
        (3, "hold_notice", _t(1, 10, 59), _t(1, 11), None, None),  # unknown whether it was a dry run
        (4, "hold_notice", _t(1, 11), _t(1, 11, 1), None, False),
        (5, "hold_notice", _t(2, 7, 59), _t(2, 8), None, False),  # still belongs to 20:00 of the day before
        (6, "courtesy_notice", _t(2, 10), _t(2, 10, 1), None, False),
        (7, "notice_prefs", _t(1, 0, 30), _t(1, 0, 31), None, False),  # before the first scheduled instant
        (8, "unscheduled", _t(1, 1), _t(1, 2), None, False),
    ])
    got = {(r.feed, r.first_slot.strftime("%d %H"), r.last_slot.strftime("%d %H"), r.slots, r.uncommitted_runs)
           for r in R.missed_runs(runs, _t(2, 10)).selectExpr(
               "feed", "first_slot", "last_slot", "slots", "uncommitted_runs").collect()}
    assert got == {("hold_notice", "01 09", "01 10", 2, 2), ("hold_notice", "01 12", "01 19", 8, 0),
                   ("hold_notice", "02 08", "02 09", 2, 0), ("notice_prefs", "01 01", "02 01", 2, 0)}
    assert R.missed_runs(runs.limit(0), _t(2, 10)).count() == 0


def test_upload_queue(spark):
    runs = _runs(spark, [
        (1, "hold_notice", _t(1, 8), _t(1, 8, 1), None, False),
        (2, "hold_notice", _t(1, 8, 0), _t(1, 8, 1), None, None),  # same file name, higher id
        (3, "hold_notice", _t(1, 9), _t(1, 9, 1), None, True),  # dry run
        (4, "hold_notice", _t(2, 8), _t(2, 8, 1), "died later", False),  # its file was tried, so it exists
        (5, "hold_notice", _t(2, 9), None, "no file", False),
        (6, "courtesy_notice", _t(1, 11), _t(1, 12), None, False),
        (7, "other", _t(1, 11), _t(1, 12), None, False),
        (8, "courtesy_notice", _t(2, 11), _t(2, 12), None, False),
    ])
    uploads = spark.createDataFrame([
        (1, 1, _t(1, 9), _t(1, 9), None),  # completed, but the file now belongs to run 2
        (2, 4, _t(2, 9), _t(2, 9), "refused"), (3, 4, _t(2, 9), None, None),
        (4, 6, _t(1, 12), _t(1, 12), "refused"), (5, 6, _t(1, 13), _t(1, 13), None),
        (6, None, _t(1, 12), _t(1, 12), None),
    ], "id long, run long, started timestamp, ended timestamp, error string")
    got = sorted(map(tuple, R.upload_queue(runs, uploads).collect()))
    assert got == [("/Holds", 1, "consortium_hold_2024-01-01_0800.txt", 2, 0),
                   ("/Holds", 2, "consortium_hold_2024-01-02_0800.txt", 4, 2),
                   ("/Renew", 1, "consortium_courtesy_2024-01-02.txt", 8, 0)]
