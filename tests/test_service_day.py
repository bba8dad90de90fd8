"""A service day ends the same whether or not it stopped on the way."""

import glob
import os
import tempfile
from datetime import datetime, timezone

import pytest

from noticekit.operators.runs import read_history
from noticekit.plans import feeds, service_day
from noticekit.plans.runner import read_run_log
from noticekit.plans.service_day import service_day_run


class Stopped(Exception):
    """The made-up end of a run that was killed."""


def files(folder):
    """Every feed file under the folder: where it lies and its lines in order."""
    out = {}
    for path in sorted(glob.glob(f"{folder}/**/part-*", recursive=True)):
        with open(path, encoding="utf-8") as part:
            out.setdefault(os.path.relpath(os.path.dirname(path), folder), []).extend(part.read().splitlines())
    return out


def state(spark, out):
    log = sorted(map(tuple, read_run_log(spark, f"{out}/run_log").collect()))
    ledger = sorted(map(tuple, read_history(spark, f"{out}/ledger").collect()))
    return files(f"{out}/files"), files(f"{out}/archive"), log, ledger


@pytest.fixture(scope="module")
def whole_day(spark, sf0001):
    out = tempfile.mkdtemp(prefix="day-")
    rows = service_day_run(spark, sf0001, out_root=out).collect()
    return sorted(map(tuple, rows)), state(spark, out)


def test_whole_day(spark, sf0001, whole_day):
    rows, (written, archived, log, ledger) = whole_day
    assert [(feed, at.hour) for feed, at, *_ in rows] == [
        ("courtesy_notice", 11), *[("hold_notice", hour) for hour in range(8, 21)], ("notice_prefs", 1)]
    for feed, at, name, count, alert, kept in rows:
        hold = feed == "hold_notice"
        assert name == f"consortium_{feed if feed == 'notice_prefs' else feed.split('_')[0]}_2024-01-15{at:_%H%M}.txt".replace("" if hold else f"{at:_%H%M}", "")
        assert alert is not hold and kept is (not hold or at.hour >= 18)
    for hour in (8, 12, 20):
        at = datetime(2024, 1, 15, hour, tzinfo=timezone.utc)
        assert feeds.hold_notice_extract(spark, sf0001, at).count() == {r[1].hour: r[3] for r in rows if r[0] == "hold_notice"}[hour]
    counts = {r[0]: r[3] for r in rows}
    assert counts["notice_prefs"] == feeds.notice_prefs_extract(spark, sf0001).count()
    assert len(written) == 15 and len(log) == 15 and sum(map(len, written.values())) == sum(r[3] for r in rows) + 15
    assert len(archived) == 5 and all(lines in written.values() for lines in archived.values())
    assert [(feed, at.hour) for feed, _, at in ledger] == [("courtesy_notice", 11), ("hold_notice", 20), ("notice_prefs", 1)]


@pytest.mark.parametrize(("step", "call", "after"), [("write_feed_file", 1, True), ("keep_newest_file", 9, False), ("keep_newest_file", 15, True)])
def test_stopped_day(spark, sf0001, whole_day, monkeypatch, step, call, after):
    out, calls, real = tempfile.mkdtemp(prefix="day-"), [], getattr(service_day, step)

    def stop(*args, **kwargs):
        calls.append(1)
        done = real(*args, **kwargs) if len(calls) < call or after else None
        if len(calls) == call:
            raise Stopped
        return done

    monkeypatch.setattr(service_day, step, stop)
    with pytest.raises(Stopped):
        service_day_run(spark, sf0001, out_root=out)
    monkeypatch.undo()
    for _ in range(2):  # the second start finds nothing left to do
        rows = service_day_run(spark, sf0001, out_root=out).collect()
        assert (sorted(map(tuple, rows)), state(spark, out)) == whole_day
