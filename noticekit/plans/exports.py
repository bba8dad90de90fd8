"""Feed files and archives, and the extract runner that ties a feed run together."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticekit import params
from noticekit.functions.time import daily_instants, hourly_instants
from noticekit.operators import notices as N
from noticekit.plans.runner import COURTESY_ARCHIVE_SCHEMA
from noticekit.plans.scope import scope_units
from noticekit.session import new_work_dir
from noticekit.sinks.archive import (EVERY_LIBRARY, STAMP_FORMAT, archive_feed, pending_instants, read_archive, run_stamp,
                                     run_stamp_col, scope_label)
from noticekit.sinks.feed_file import feed_lines, write_feed_file
from noticekit.sources.snapshot import LibrarySnapshot

HOLD_ARCHIVE_SCHEMA = ("TITLE string, HOLD_AVAILABLE_DATE date, ITEM_BARCODE string, PATRON_BARCODE string, "
                       "PICKUP_LOCATION string, HOLD_PICKUP_DATE date")
OVERDUE_ARCHIVE_SCHEMA = ("PATRON_BARCODE string, ITEM_BARCODE string, TITLE string, OVERDUE_DATE date, TIMES_RENEWED int, "
                          "MAX_RENEWAL int")


def hold_feed_lines(snap: LibrarySnapshot, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """Lines of the hold-ready feed file: header with spaces for underscores, rows by
    shelf time."""
    rows = N.hold_notice_rows(snap, [as_of])
    return feed_lines(rows, N.HOLD_COLUMNS, ["shelf_time", "hold_id"], header_spaces=True)


def feed_file_export(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF,
                     file_path: str | None = None) -> DataFrame:
    """Write the hold-ready feed file to ``file_path`` (a fresh folder by default) and return its
    pipe-delimited lines (is_header, line)."""
    lines = hold_feed_lines(LibrarySnapshot(spark, tables_dir), as_of)
    write_feed_file(lines, file_path or new_work_dir(spark, "feed_file"))
    return lines.select("is_header", "line")


def feed_archive_partition(spark: SparkSession, tables_dir: str, archive_root: str | None = None) -> DataFrame:
    """Archive the 12:00 and 13:00 hold extracts, re-run the 12:00 one, and read the
    archive back: the re-run replaces only its own partition."""
    snap = LibrarySnapshot(spark, tables_dir)
    root = archive_root or new_work_dir(spark, "feed_archive")
    first = datetime(2024, 1, 15, 12, 0, tzinfo=timezone.utc)
    second = datetime(2024, 1, 15, 13, 0, tzinfo=timezone.utc)
    for at in (first, second, first):
        rows = N.hold_notice_rows(snap, [at]).select(*N.HOLD_COLUMNS)
        archive_feed(rows, root, "hold", run_stamp(at))
    return read_archive(spark, root, HOLD_ARCHIVE_SCHEMA)


def _replay(spark: SparkSession, archive_root: str, feed: str, instants: list[datetime], build, columns: list,
            schema: str, scope: str = EVERY_LIBRARY) -> DataFrame:
    """Archive ``feed`` for every instant that is not archived yet, in one write with one partition per
    instant, and return the archived rows of all ``instants`` with ``run_at``."""
    todo = pending_instants(spark, archive_root, feed, instants, scope)
    if todo:
        archive_feed(build(todo).select(*columns, "run_at"), archive_root, feed, run_stamp_col(F.col("run_at")), scope)
    archived = read_archive(spark, archive_root, schema, scope)
    return (archived.where((F.col("feed") == feed) & F.col("run_stamp").isin([run_stamp(t) for t in instants]))
            .withColumn("run_at", F.to_timestamp("run_stamp", STAMP_FORMAT)))


def replay_hold_notices(spark: SparkSession, tables_dir: str, archive_root: str | None = None, first="2024-01-09",
                        last="2024-01-15", hours=params.HOLD_RUN_HOURS) -> DataFrame:
    """Make up for missed hourly hold runs: archive the feed of every scheduled instant of a date range and
    return all rows by instant. A restart with the same ``archive_root`` skips what is archived."""
    snap = LibrarySnapshot(spark, tables_dir)
    rows = _replay(spark, archive_root or new_work_dir(spark, "hold_replay"), "hold_notice", hourly_instants(first, last, hours),
                   lambda todo: N.hold_notice_rows(snap, todo), N.HOLD_COLUMNS, HOLD_ARCHIVE_SCHEMA)
    return rows.select(F.col("run_at").alias("RUN_AT"), *N.HOLD_COLUMNS)


def replay_courtesy_notices(spark: SparkSession, tables_dir: str, archive_root: str | None = None, first="2024-01-08",
                            last="2024-01-15", hour=params.COURTESY_RUN_HOUR) -> DataFrame:
    """Make up for missed daily courtesy runs, as ``replay_hold_notices`` does for hold runs."""
    snap = LibrarySnapshot(spark, tables_dir)
    rows = _replay(spark, archive_root or new_work_dir(spark, "courtesy_replay"), "courtesy_notice", daily_instants(first, last, hour),
                   lambda todo: N.courtesy_notice_rows(snap, todo), N.courtesy_columns(), COURTESY_ARCHIVE_SCHEMA)
    return rows.select(F.to_date("run_at").alias("RUN_DATE"), *N.COURTESY_COLUMNS)


def replay_overdue_notices(spark: SparkSession, tables_dir: str, archive_root: str | None = None, first="2024-01-08",
                           last="2024-01-15", scope: str | None = None, hour=params.COURTESY_RUN_HOUR) -> DataFrame:
    """Make up for missed daily overdue runs of one scope, as ``replay_hold_notices`` does for hold runs."""
    snap = LibrarySnapshot(spark, tables_dir)
    units = scope_units(snap, names=scope)
    rows = _replay(spark, archive_root or new_work_dir(spark, "overdue_replay"), "overdue_notice", daily_instants(first, last, hour),
                   lambda todo: N.overdue_notice_rows(snap, units, todo), N.OVERDUE_COLUMNS, OVERDUE_ARCHIVE_SCHEMA,
                   scope_label(r.id for r in units.collect()))
    return rows.select(F.to_date("run_at").alias("RUN_DATE"), *N.OVERDUE_COLUMNS)
