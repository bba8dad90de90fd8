"""All scheduled runs of one day, each committed by its own entry in the run log.

A run's file and archived copy are written first and its log entry last. Runs have fixed ids, so a day
that stopped is completed by starting it again: logged runs are left alone, the run that was under
way replaces what it had written, and the ledger takes in the whole day's log, which changes nothing twice.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticekit import params
from noticekit.functions.time import hourly_instants, ts_lit
from noticekit.operators import runs as R
from noticekit.plans.runner import build_feed, log_run, read_run_log, run_id
from noticekit.plans.scope import scope_units
from noticekit.session import new_work_dir, shared_root
from noticekit.sinks.archive import files_kept, keep_newest_file, run_stamp
from noticekit.sinks.feed_file import write_feed_file
from noticekit.sources.snapshot import LibrarySnapshot


def scheduled_runs(day: date | str, run_hours: dict[str, tuple[int, ...]] = params.RUN_HOURS) -> list[tuple[datetime, str]]:
    """(instant, feed) of every run of ``day`` in order."""
    return sorted((at, feed) for feed, hours in run_hours.items() for at in hourly_instants(day, day, hours))


def _file_name(feed: str, at: datetime, prefix: str) -> str:
    """The name that ``operators.runs.manifest`` gives to the file of this run."""
    stamp = run_stamp(at) if feed == "hold_notice" else at.strftime("%Y-%m-%d")
    return f"{prefix}_{params.FEED_TOKENS[feed]}_{stamp}.txt"


def run_service_day(spark: SparkSession, tables_dir: str, out_root: str, day: date | str, scope: str | None = None,
                    prefix: str = params.DEFAULT_FILE_PREFIX) -> DataFrame:
    """Complete the scheduled runs of ``day`` in ``out_root`` and return the day's entries of the run log.

    Each feed is built once for all its missing instants. Files are in ``files/``; ``archive/`` keeps the newest files of
    each feed, of which an older one makes room when a new one comes; ``run_log/`` and ``ledger/`` record the runs.
    """
    shared_root(spark)
    snap, out = LibrarySnapshot(spark, tables_dir), out_root.rstrip("/")
    unit_ids = sorted(r.id for r in scope_units(snap, names=scope).collect())
    ids = {run_id(feed, unit_ids, at): (at, feed) for at, feed in scheduled_runs(day)}
    log = lambda: R.committed(read_run_log(spark, f"{out}/run_log")).where(F.col("id").isin(list(ids)))
    logged = {r.id for r in log().select("id").collect()}
    missing = [(number, at, feed) for number, (at, feed) in ids.items() if number not in logged]
    built = {}
    for feed in {feed for _, _, feed in missing}:
        built[feed] = build_feed(snap, feed, [at for _, at, other in missing if other == feed], scope)
        built[feed].rows = built[feed].rows.checkpoint()
    for number, at, feed in missing:
        rows = built[feed].rows
        lines = built[feed].lines(rows.where(F.col("run_at") == ts_lit(at)) if "run_at" in rows.columns else rows)
        row_count = write_feed_file(lines, f"{out}/files/{feed}/{number}", mode="overwrite")
        token = params.FEED_TOKENS[feed]
        keep_newest_file(lines, f"{out}/archive/{token}", _file_name(feed, at, prefix), params.ARCHIVE_KEEP.get(token, 1))
        log_run(spark, f"{out}/run_log", (number, feed, unit_ids, at, at, row_count, None, False))
    R.upsert_history(spark, f"{out}/ledger", log())
    return log()


def service_day_run(spark: SparkSession, tables_dir: str, day: date | str = "2024-01-15", scope: str | None = None,
                    out_root: str | None = None) -> DataFrame:
    """Run a whole service day: the subscriber list, due-soon notices and the hourly hold feeds.

    One row per run: its file, how many notices it holds, whether operators get a report, and whether the archive still
    keeps the file at the end of the day. The day works in ``out_root``, a fresh folder by default; give the same folder to
    complete a day that stopped.
    """
    out = out_root or new_work_dir(spark, "service_day")
    runs = run_service_day(spark, tables_dir, out, day, scope)
    kept = [name for token in params.FEED_TOKENS.values() for name in files_kept(spark, f"{out}/archive/{token}").values()]
    return runs.join(R.manifest(runs).select("id", "file_name"), "id").select(
        "feed", F.col("started").alias("run_at"), "file_name", "row_count", R.alert_flag().alias("alert"),
        F.col("file_name").isin(kept).alias("kept"))
