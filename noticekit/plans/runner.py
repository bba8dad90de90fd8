"""Run one feed extract end to end: file, archive, run log, ledger and alert.

This is the scheduled entry point of a feed. The steps follow the vendor workflow:

1. resolve the scope (failing when no configured name matches) and build the feed;
2. write the pipe-delimited file with its header, in the feed's order;
3. archive the rows under the run's scope and stamp;
4. log the run with its row count and outcome;
5. unless it is a dry run: advance the last-run ledger, and decide the alert and its
   recipients (file upload and mail delivery are left to the caller, who gets the file
   name, destination, alert flag and recipients back).

A run is known by its feed, scope and instant. Running it again replaces its file, archive
and log entry, so a run that stopped midway is mended by starting it once more.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone
from hashlib import blake2b
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticekit import params
from noticekit.functions.text import scope_key
from noticekit.functions.time import as_utc, ts_lit
from noticekit.operators import notices as N
from noticekit.operators import runs as R
from noticekit.plans.feeds import last_committed_hold_run
from noticekit.plans.scope import scope_units
from noticekit.session import ensure_utc, new_work_dir, shared_root
from noticekit.sinks.archive import EVERY_LIBRARY, archive_feed, read_archive, run_stamp, scope_label
from noticekit.sinks.feed_file import feed_lines, write_feed_file
from noticekit.sources.paths import exists
from noticekit.sources.schemas import TABLE_SCHEMAS
from noticekit.sources.snapshot import LibrarySnapshot

RUN_LOG_SCHEMA = TABLE_SCHEMAS["extract_run"]
COURTESY_ARCHIVE_SCHEMA = ("PATRON_BARCODE string, ITEM_BARCODE string, TITLE string, DUEDATE date, FINES_OWED decimal(18,2), "
                           "HOLD_COUNT bigint, TIMES_RENEWED string, MAX_RENEWAL string, RENEWAL_REMAINING int")


@dataclass
class FeedRun:
    """What a run produced: the run-log row and what the caller uploads and mails."""

    run_id: int
    feed: str
    started: datetime
    ended: datetime | None
    row_count: int | None
    error: str | None
    dry_run: bool
    file_path: str | None
    file_name: str | None
    destination: str | None
    alert: bool
    recipients: list = field(default_factory=list)
    rows: DataFrame | None = None  # the feed's columns in the file's order


@dataclass
class Feed:
    """The rows of a feed and how its file is laid out. ``unit_ids`` is the scope that the run is logged under."""

    rows: DataFrame
    columns: Sequence[str]
    order: Sequence[str]
    spaced_header: bool = False
    unit_ids: Sequence[int] = ()
    filtered: bool = True  # whether the scope chooses the rows

    def lines(self, rows: DataFrame | None = None) -> DataFrame:
        return feed_lines(self.rows if rows is None else rows, self.columns, self.order, header_spaces=self.spaced_header)


def run_id(feed: str, unit_ids: Iterable[int], started: datetime) -> int:
    """The same number whenever this feed is run for this scope and instant."""
    name = f"{feed}|{scope_label(unit_ids)}|{as_utc(started).isoformat()}"
    return int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) >> 1


def read_run_log(spark: SparkSession, run_log: str) -> DataFrame:
    """All logged runs; none before the first."""
    if not exists(spark, run_log):
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(run_log).select(*RUN_LOG_SCHEMA.names)


def log_run(spark: SparkSession, run_log: str, entry: tuple) -> DataFrame:
    """Log one run (a row of the run log) in the place of its earlier attempts."""
    run = spark.createDataFrame([entry], RUN_LOG_SCHEMA)
    run.drop("id").coalesce(1).write.mode("overwrite").parquet(f"{run_log}/id={entry[0]}")
    return run


def last_committed_run(spark: SparkSession, run_log: str, feed: str, as_of) -> F.Column:
    """Scalar column: start of the latest committed, non-dry run of ``feed`` in the run log
    that ended by ``as_of``, or the fixed default when there is none."""
    done = R.committed(read_run_log(spark, run_log)).where((F.col("feed") == feed) & (F.col("ended") <= ts_lit(as_of)))
    return done.select(F.coalesce(F.max("started"), F.lit(params.NEVER_RUN)).alias("t")).scalar()


def build_feed(snap: LibrarySnapshot, feed: str, instants: Sequence[datetime], scope: str | None = None) -> Feed:
    """The rows of ``feed`` at these run instants (in ``run_at``, except for the subscriber list) and its layout."""
    if feed == "hold_notice":
        return Feed(N.hold_notice_rows(snap, instants), N.HOLD_COLUMNS, ["shelf_time", "hold_id"], spaced_header=True, filtered=False)
    units = scope_units(snap, names=scope)
    ids = sorted(r.id for r in units.collect())
    if feed == "notice_prefs":
        return Feed(N.notice_prefs_rows(snap, units), N.PREFS_COLUMNS, ["PATRON_BARCODE", "setting_id"], unit_ids=ids)
    if feed == "courtesy_notice":
        rows = N.courtesy_notice_rows(snap, instants).select("run_at", "circ_id", "due_date", *N.courtesy_columns())
        return Feed(rows, N.COURTESY_COLUMNS, ["due_date", "circ_id"], unit_ids=ids, filtered=False)
    if feed == "overdue_notice":
        return Feed(N.overdue_notice_rows(snap, units, list(instants)), N.OVERDUE_COLUMNS, ["due_date", "circ_id"], unit_ids=ids)
    raise ValueError(f"unknown feed {feed!r}")


def run_feed(spark: SparkSession, tables_dir: str, out_root: str, feed: str, as_of=None,
             scope: str | None = None, dry_run: bool = False, prefix: str = params.DEFAULT_FILE_PREFIX,
             alert_policy: str = params.HOLD_ALERT_POLICY,
             error_recipients: str = params.DEFAULT_ERROR_RECIPIENTS,
             success_recipients: str = params.DEFAULT_SUCCESS_RECIPIENTS, incremental: bool = False,
             shelved_after: F.Column | None = None, ended: datetime | None = None) -> FeedRun:
    """Run one extract of ``feed`` into ``out_root`` (files/, archive/, run_log/, ledger/).

    With ``shelved_after`` (an instant, for hold runs) only holds shelved later are sent; with ``incremental`` that
    instant is the start of the last committed run in this run log, so a restarted hourly job does not resend notices. The
    run is logged only after its file is written. ``ended`` is the logged end of the run, by default ``as_of`` plus
    the time it took.
    """
    ensure_utc(spark)
    shared_root(spark)
    out = out_root.rstrip("/")
    # The run log records the run instant as the start, so replays of past instants log
    # the times they stand for; the end adds the elapsed wall time.
    wall_start = datetime.now(timezone.utc)
    as_of = as_utc(as_of or wall_start)
    error, row_count, file_path, built, rows = None, None, None, None, None
    try:
        built = build_feed(LibrarySnapshot(spark, tables_dir), feed, [as_of], scope)
        rows = built.rows
        if incremental and feed == "hold_notice":
            shelved_after = last_committed_run(spark, f"{out}/run_log", feed, as_of)
        if shelved_after is not None:
            rows = rows.where(F.col("shelf_time") > shelved_after)
        rows = rows.checkpoint()
        stamp = run_stamp(as_of) if feed == "hold_notice" else as_of.strftime("%Y-%m-%d")
        file_path = f"{out}/files/{feed}/{stamp}/{run_id(feed, built.unit_ids, as_of)}"
        row_count = write_feed_file(built.lines(rows), file_path, mode="overwrite")
        archive_feed(rows.select(*built.columns), f"{out}/archive", feed, run_stamp(as_of),
                     scope_label(built.unit_ids) if built.filtered else EVERY_LIBRARY)
    except Exception as exc:
        # The failure is recorded in the run log below, then raised again.
        error = f"{type(exc).__name__}: {exc}"
        raise_later = exc
    else:
        raise_later = None
    ended = (ended or as_of + (datetime.now(timezone.utc) - wall_start)) if error is None else None
    unit_ids = list(built.unit_ids) if built else []
    number = run_id(feed, unit_ids, as_of)
    run = log_run(spark, f"{out}/run_log", (number, feed, unit_ids, as_of, ended, row_count, error, dry_run))
    named = R.manifest(run, prefix).first()
    alert = run.select(R.alert_flag(alert_policy).alias("a")).first().a
    recipients = []
    if alert:
        recipients = [r.recipient for r in R.alert_recipients(
            run.withColumn("alert", F.lit(True)), error_recipients, success_recipients).orderBy("position").collect()]
    if not dry_run and error is None:
        R.upsert_history(spark, f"{out}/ledger", run)
    if raise_later is not None:
        raise raise_later
    return FeedRun(number, feed, as_of, ended, row_count, error, dry_run, file_path, named.file_name,
                   named.destination, alert, recipients, rows.orderBy(*built.order).select(*built.columns))


def notice_prefs_run(spark: SparkSession, tables_dir: str, scope: str | None = None, out_root: str | None = None,
                     as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """The daily subscriber list as a whole run; returns its rows. Runs work in ``out_root``, a fresh folder by default."""
    return run_feed(spark, tables_dir, out_root or new_work_dir(spark, "notice_prefs"), "notice_prefs", as_of, scope).rows


def hold_notice_run(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """An hourly hold-ready run; returns its rows."""
    return run_feed(spark, tables_dir, out_root or new_work_dir(spark, "hold_notice"), "hold_notice", as_of).rows


def courtesy_notice_run(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """A daily due-soon run; returns its rows."""
    return run_feed(spark, tables_dir, out_root or new_work_dir(spark, "courtesy_notice"), "courtesy_notice", as_of).rows


def overdue_notice_run(spark: SparkSession, tables_dir: str, scope: str | None = None, as_of=params.DEFAULT_AS_OF,
                       out_root: str | None = None) -> DataFrame:
    """An overdue run for the loans of one scope; returns its rows."""
    return run_feed(spark, tables_dir, out_root or new_work_dir(spark, "overdue_notice"), "overdue_notice", as_of, scope).rows


def incremental_hold_run(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """A hold-ready run for holds shelved since the last one in the tables' run log; its rows with that instant as LAST_RUN."""
    last = last_committed_hold_run(LibrarySnapshot(spark, tables_dir), as_of).first()["LAST_RUN"]
    run = run_feed(spark, tables_dir, out_root or new_work_dir(spark, "incremental_hold_notice"), "hold_notice", as_of, shelved_after=F.lit(last))
    return run.rows.withColumn("LAST_RUN", F.lit(last))


def courtesy_run_with_ledger(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                             as_of=params.DEFAULT_AS_OF, scope: str | None = None, dry_run: bool = False) -> DataFrame:
    """One daily courtesy run with all that it leaves behind, for checking the parts against each other.

    The run works in ``out_root`` (a fresh folder by default), whose ledger first takes in the run log
    of the tables. ``output`` tells what a row shows: a line of the feed ``file`` or of its ``archive``
    copy, the ``run`` as logged, an entry of the ``ledger``, or the ``alert`` decision.
    """
    out = (out_root or new_work_dir(spark, "courtesy_run")).rstrip("/")
    R.upsert_history(spark, f"{out}/ledger", LibrarySnapshot(spark, tables_dir).extract_run)
    done = run_feed(spark, tables_dir, out, "courtesy_notice", as_of, scope, dry_run, ended=as_utc(as_of))

    def rows(frame: DataFrame, output: str, name, **values) -> DataFrame:
        types = {"line": "string", "org_units": "string", "at": "timestamp", "row_count": "bigint", "alert": "boolean"}
        return frame.select(F.lit(output).alias("output"), name.alias("name"),
                            *[values.get(c, F.lit(None)).cast(t).alias(c) for c, t in types.items()])

    file_name, feed = F.lit(done.file_name), F.lit(done.feed)
    archived = (read_archive(spark, f"{out}/archive", COURTESY_ARCHIVE_SCHEMA)
                .where((F.col("feed") == done.feed) & (F.col("run_stamp") == run_stamp(as_of))))
    run = read_run_log(spark, f"{out}/run_log").where(F.col("id") == done.run_id)
    return (rows(spark.read.text(done.file_path, lineSep="\n"), "file", file_name, line=F.col("value"))
            .unionByName(rows(feed_lines(archived, N.COURTESY_COLUMNS, []), "archive", file_name, line=F.col("line")))
            .unionByName(rows(run, "run", feed, org_units=scope_key(F.col("org_unit_ids")), at=F.col("ended"), row_count=F.col("row_count")))
            .unionByName(rows(R.read_history(spark, f"{out}/ledger"), "ledger", F.col("extract_type"), org_units=F.col("org_units"), at=F.col("last_run")))
            .unionByName(rows(spark.range(1), "alert", feed, alert=F.lit(done.alert))))
