"""Run log operators: scope keys, the last-run ledger, alerts, recipients, file names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noticekit import params
from noticekit.functions.text import hms, scope_key, split_address_list
from noticekit.functions.time import ts_lit
from noticekit.session import shared_root

LEDGER_KEYS = ["extract_type", "org_units"]


def committed(runs: DataFrame) -> DataFrame:
    """Runs that committed: no error, an end time, and dry_run false (null is not false)."""
    return runs.where(F.col("error").isNull() & F.col("ended").isNotNull() & (F.col("dry_run") == F.lit(False)))


def history_from_runs(runs: DataFrame) -> DataFrame:
    """(extract_type, org_units, last_run): latest committed end per feed and scope key."""
    return (committed(runs)
            .groupBy(F.col("feed").alias("extract_type"), scope_key(F.col("org_unit_ids")).alias("org_units"))
            .agg(F.max("ended").alias("last_run")))


def _ledger_schema() -> str:
    return "extract_type string, org_units string, last_run timestamp"


def read_history(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger: one row per key with its latest committed run.

    The ledger folder is an append-only log of per-key maxima; the ledger is the maximum
    per key, so applying batches in any order, or twice, gives the same ledger.
    """
    log = spark.read.schema(_ledger_schema()).parquet(ledger_path)
    return log.groupBy(*LEDGER_KEYS).agg(F.max("last_run").alias("last_run"))


def create_history(spark: SparkSession, ledger_path: str) -> None:
    """Create an empty ledger unless one exists."""
    try:
        spark.read.schema(_ledger_schema()).parquet(ledger_path).limit(1).collect()
    except Exception:
        spark.createDataFrame([], _ledger_schema()).write.mode("append").parquet(ledger_path)


def upsert_history(spark: SparkSession, ledger_path: str, runs: DataFrame) -> DataFrame:
    """Record a batch of runs in the ledger and return the updated ledger.

    Only keys whose last run moves forward are appended, so re-applying a batch after a
    stop writes nothing new.
    """
    shared_root(spark)
    create_history(spark, ledger_path)
    current = read_history(spark, ledger_path)
    batch = history_from_runs(runs)
    newer = (batch.join(current.withColumnRenamed("last_run", "known"), LEDGER_KEYS, "left")
             .where(F.col("known").isNull() | (F.col("last_run") > F.col("known")))
             .select(*LEDGER_KEYS, "last_run")).checkpoint()
    newer.write.mode("append").parquet(ledger_path)
    return read_history(spark, ledger_path)


def last_run_lookup(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Last run per (feed, scope key) seen in ``runs``; the fixed default when none."""
    keys = runs.select(F.col("feed").alias("extract_type"),
                       scope_key(F.col("org_unit_ids")).alias("org_units")).distinct()
    return (keys.join(history, LEDGER_KEYS, "left")
            .select(*LEDGER_KEYS, F.coalesce(F.col("last_run"), ts_lit(params.NEVER_RUN)).alias("last_run")))


def alert_flag(policy: str = params.HOLD_ALERT_POLICY, threshold: int = params.HOLD_ALERT_THRESHOLD,
               summary_hour: int = params.HOLD_ALERT_SUMMARY_HOUR) -> Column:
    """Whether a run's report goes to operators, by feed, outcome, dry run and the hold
    alert policy. A configured 0 falls back to the default threshold or hour."""
    threshold = threshold or params.HOLD_ALERT_THRESHOLD
    summary_hour = summary_hour or params.HOLD_ALERT_SUMMARY_HOUR
    hold_rules = {
        "errors_only": F.lit(False),
        "always": F.lit(True),
        "threshold": F.coalesce(F.col("row_count") >= threshold, F.lit(False)),
        "daily_summary": F.hour("started") == summary_hour,
    }
    if policy not in hold_rules:
        raise ValueError(f"unknown hold alert policy {policy!r}")
    return (F.when(F.col("dry_run").eqNullSafe(F.lit(True)), F.lit(False))
            .when(F.col("error").isNotNull(), F.lit(True))
            .when(F.col("feed").isin("courtesy_notice", "notice_prefs"), F.lit(True))
            .when(F.col("feed") == "hold_notice", hold_rules[policy])
            .otherwise(F.lit(False)))


def alert_recipients(runs: DataFrame, error_list: str, success_list: str) -> DataFrame:
    """(id, position, recipient) for every alerted run: the error list for failed runs,
    the success list otherwise."""
    chosen = F.when(F.col("error").isNotNull(), split_address_list(F.lit(error_list))) \
        .otherwise(split_address_list(F.lit(success_list)))
    return (runs.where(F.col("alert")).select("id", F.posexplode(chosen).alias("pos", "recipient"))
            .select("id", (F.col("pos") + 1).cast("int").alias("position"), "recipient"))


def outcome() -> Column:
    return (F.when(F.col("error").isNotNull() | F.col("ended").isNull(), "failed")
            .when(F.col("dry_run").eqNullSafe(F.lit(True)), "dry run").otherwise("ok"))


def elapsed() -> Column:
    micros = F.unix_micros("ended") - F.unix_micros("started")
    return F.when(F.col("ended").isNotNull(), hms(F.floor(micros / F.lit(1_000_000))))


def feed_token() -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in params.FEED_TOKENS.items() for x in kv])
    return mapping[F.col("feed")]


def manifest(runs: DataFrame, prefix: str = params.DEFAULT_FILE_PREFIX) -> DataFrame:
    """(id, feed_token, file_name, destination) per run: ``<prefix>_<token>_<stamp>.txt``;
    hold runs stamp date and hour-minute. Dry runs upload nowhere."""
    stamp = F.when(F.col("feed") == "hold_notice", F.date_format("started", "yyyy-MM-dd_HHmm")) \
        .otherwise(F.date_format("started", "yyyy-MM-dd"))
    token = feed_token()
    destinations = F.create_map(*[F.lit(x) for kv in params.FEED_DESTINATIONS.items() for x in kv])
    name = F.when(token.isNotNull(), F.concat(F.lit(prefix), F.lit("_"), token, F.lit("_"), stamp, F.lit(".txt")))
    dest = F.when(~F.col("dry_run").eqNullSafe(F.lit(True)), destinations[F.col("feed")])
    return runs.select("id", token.alias("feed_token"), name.alias("file_name"), dest.alias("destination"))


def upload_queue(runs: DataFrame, uploads: DataFrame, prefix: str = params.DEFAULT_FILE_PREFIX) -> DataFrame:
    """Feed files still due for upload: (destination, position, file_name, run_id, failed_attempts).

    A run wrote its file if it has no error or an upload was tried. Runs with the same file name
    overwrite each other, so a file belongs to the latest one, and is due until an upload of that
    very run completed. Dry runs upload nothing.
    """
    tried = uploads.groupBy(F.col("run").alias("id")).agg(
        F.count_distinct("id").alias("attempts"),
        F.max(F.col("ended").isNotNull() & F.col("error").isNull()).alias("completed"))
    written = (runs.where(~F.col("dry_run").eqNullSafe(F.lit(True))).dropDuplicates(["id"]).join(tried, "id", "left")
               .where(F.col("error").isNull() | F.col("attempts").isNotNull())
               .select("id", "started", "attempts", "completed"))
    named = manifest(runs, prefix).where(F.col("file_name").isNotNull()).dropDuplicates(["id"])
    latest = (written.join(named, "id").groupBy("destination", "file_name")
              .agg(F.max(F.struct("started", "id", "attempts", "completed")).alias("run")))
    due = (latest.where(~F.coalesce("run.completed", F.lit(False)))
           .withColumn("day", F.to_date("run.started")))
    # File names of a destination sort by day first, so positions are counted per day and then shifted.
    days = due.groupBy("destination", "day").agg(F.count(F.lit(1)).alias("files"))
    earlier = Window.partitionBy("destination").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    shifts = days.select("destination", "day", F.coalesce(F.sum("files").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("destination", "day").orderBy("file_name"))
    return (due.withColumn("place", place).join(shifts, ["destination", "day"])
            .select("destination", (F.col("place") + F.col("before")).cast("int").alias("position"), "file_name",
                    F.col("run.id").alias("run_id"), F.coalesce("run.attempts", F.lit(0)).cast("long").alias("failed_attempts")))


def missed_runs(runs: DataFrame, as_of, schedule: dict[str, tuple[int, ...]] = params.RUN_HOURS) -> DataFrame:
    """Unbroken series of scheduled instants at which a feed never ran or never committed.

    ``schedule`` has each feed's hours of the day (UTC, ascending). An instant is met by a committed run
    that started from then on and before the feed's next instant. The schedule begins on the day of the
    log's first run and ends before ``as_of``; an empty log misses nothing.
    """
    hours = F.create_map(*[x for feed, at in schedule.items() for x in (F.lit(feed), F.array(*map(F.lit, at)))])
    instant = lambda day, hour: F.timestamp_seconds(F.unix_timestamp(day.cast("timestamp")) + hour * 3600)
    today = F.col("started").cast("date")
    passed = F.filter(hours[F.col("feed")], lambda hour: hour <= F.hour("started"))
    slot = F.when(F.size(passed) > 0, instant(today, F.array_max(passed))).otherwise(
        instant(F.date_sub(today, 1), F.array_max(hours[F.col("feed")])))
    is_committed = F.col("error").isNull() & F.col("ended").isNotNull() & F.col("dry_run").eqNullSafe(F.lit(False))
    ran = (runs.where(F.col("feed").isin(*schedule) & F.col("started").isNotNull()).groupBy("feed", slot.alias("slot"))
           .agg(F.max(is_committed).alias("met"), F.count_distinct("id").alias("runs")))
    days = (runs.agg(F.min("started").alias("first")).where(F.col("first") < ts_lit(as_of))
            .select(F.explode(F.sequence(F.to_date("first"), F.to_date(ts_lit(as_of)))).alias("day")))
    slots = (days.select("day", F.explode(hours).alias("feed", "hours")).select("day", "feed", F.explode("hours").alias("hour"))
             .select("feed", instant(F.col("day"), F.col("hour")).alias("slot")).where(F.col("slot") < ts_lit(as_of)))
    met = F.coalesce("met", F.lit(False))
    # Between two met instants all missed ones have seen the same number of met ones.
    series = F.sum(met.cast("int")).over(Window.partitionBy("feed").orderBy("slot"))
    return (slots.join(ran, ["feed", "slot"], "left").withColumn("series", series).where(~met).groupBy("feed", "series")
            .agg(F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"), F.count(F.lit(1)).alias("slots"),
                 F.coalesce(F.sum("runs"), F.lit(0)).alias("uncommitted_runs"))
            .drop("series"))


def retention(files: DataFrame, keep=params.ARCHIVE_KEEP) -> DataFrame:
    """(file_name, feed, keep): the newest files of each feed by name are kept.

    Each keep count is applied as a literal rank limit, which Spark turns into a
    per-task top-k before the window's shuffle; only the kept names per feed reach the
    final window. The flag is then joined back to every file.
    """
    listed = [f for f in keep]
    groups = [(files.where(F.col("feed") == f), n) for f, n in keep.items()]
    groups.append((files.where(~F.col("feed").isin(*listed)), 1))
    by_name = Window.partitionBy("feed").orderBy(F.desc("file_name"))
    kept = None
    for part, n in groups:
        top = (part.withColumn("rn", F.row_number().over(by_name)).where(F.col("rn") <= n)
               .select("file_name", F.lit(True).alias("keep")))
        kept = top if kept is None else kept.unionByName(top)
    return (files.join(kept, "file_name", "left")
            .select("file_name", "feed", F.coalesce(F.col("keep"), F.lit(False)).alias("keep")))
