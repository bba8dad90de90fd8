"""Run log jobs: ledger, alerts, recipients, summaries, file names and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticekit import params
from noticekit.functions.text import scope_key as scope_key_of
from noticekit.operators import runs as R
from noticekit.session import new_work_dir
from noticekit.sources.snapshot import LibrarySnapshot


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LibrarySnapshot(spark, tables_dir).extract_run


def scope_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical text key of each run's library scope."""
    return _runs(spark, tables_dir).select("id", scope_key_of(F.col("org_unit_ids")).alias("scope_key"))


def run_history_upsert(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Apply the run log to the last-run ledger at ``ledger_path`` (a fresh ledger in the
    shared folder by default) and return the ledger."""
    path = ledger_path or new_work_dir(spark, "run_history")
    return R.upsert_history(spark, path, _runs(spark, tables_dir))


def last_run_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last committed run per feed and scope key seen in the run log."""
    runs = _runs(spark, tables_dir)
    return R.last_run_lookup(runs, R.history_from_runs(runs))


def hold_alert_decisions(spark: SparkSession, tables_dir: str, policy: str = params.HOLD_ALERT_POLICY,
                         threshold: int = params.HOLD_ALERT_THRESHOLD,
                         summary_hour: int = params.HOLD_ALERT_SUMMARY_HOUR) -> DataFrame:
    """Whether each logged run's report goes to operators."""
    return _runs(spark, tables_dir).select("id", R.alert_flag(policy, threshold, summary_hour).alias("alert"))


def alert_recipient_list(spark: SparkSession, tables_dir: str,
                         error_list: str = params.DEFAULT_ERROR_RECIPIENTS,
                         success_list: str = params.DEFAULT_SUCCESS_RECIPIENTS) -> DataFrame:
    """Recipients of each alerted run's report under the default alert policy."""
    runs = _runs(spark, tables_dir).withColumn("alert", R.alert_flag())
    return R.alert_recipients(runs, error_list, success_list)


def run_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run summary: feed, start, end, elapsed time, rows and outcome."""
    return _runs(spark, tables_dir).select("id", "feed", "started", "ended", R.elapsed().alias("elapsed"),
                                           "row_count", R.outcome().alias("outcome"))


def feed_manifest(spark: SparkSession, tables_dir: str, prefix: str = params.DEFAULT_FILE_PREFIX) -> DataFrame:
    """File name and upload destination of every logged run."""
    return R.manifest(_runs(spark, tables_dir), prefix).select("id", "file_name", "destination")


def hold_notice_upload_queue(spark: SparkSession, tables_dir: str, queue_path: str | None = None,
                             prefix: str = params.DEFAULT_FILE_PREFIX) -> DataFrame:
    """Feed files still due for upload, in order per destination, written to ``queue_path`` (a fresh
    folder by default) so that a stopped uploader can resume."""
    snap = LibrarySnapshot(spark, tables_dir)
    queue = R.upload_queue(snap.extract_run, snap.table("feed_upload"), prefix)
    path = queue_path or new_work_dir(spark, "upload_queue")
    queue.write.parquet(path)
    return spark.read.schema(queue.schema).parquet(path)


def missed_run_gaps(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """Stretches of the schedule in which a feed never ran or never succeeded, to be replayed."""
    return R.missed_runs(_runs(spark, tables_dir), as_of)


def archive_retention_plan(spark: SparkSession, tables_dir: str, prefix: str = params.DEFAULT_FILE_PREFIX) -> DataFrame:
    """Which archived feed files to keep; nothing is deleted."""
    runs = _runs(spark, tables_dir).where(F.col("error").isNull())
    files = (R.manifest(runs, prefix).where(F.col("file_name").isNotNull())
             .select("file_name", F.col("feed_token").alias("feed")).distinct())
    return R.retention(files)


def daily_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and UTC day: runs, failures, dry runs and rows sent to the vendor."""
    runs = _runs(spark, tables_dir).dropDuplicates(["id"])
    failed = F.col("error").isNotNull() | F.col("ended").isNull()
    dry = F.col("dry_run").eqNullSafe(F.lit(True))
    sent = ~failed & F.col("dry_run").eqNullSafe(F.lit(False))
    return runs.groupBy("feed", F.to_date("started").alias("day")).agg(
        F.count("*").alias("runs"),
        F.count(F.when(failed, True)).alias("failed"),
        F.count(F.when(dry & ~failed, True)).alias("dry_runs"),
        F.coalesce(F.sum(F.when(sent, F.col("row_count"))), F.lit(0)).cast("long").alias("rows_sent"))


def run_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed runs grouped by feed and error headline, with first and last sighting."""
    runs = _runs(spark, tables_dir).where(F.col("error").isNotNull()).dropDuplicates(["id"])
    headline = F.regexp_replace(F.substring_index(F.col("error"), "\n", 1), r"^\s+|\s+$", "")
    return runs.groupBy("feed", headline.alias("headline")).agg(
        F.count("*").alias("runs"), F.min("started").alias("first_seen"), F.max("started").alias("last_seen"))
