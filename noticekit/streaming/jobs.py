"""Streaming jobs over the hold, loan and setting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticekit import params
from noticekit.functions.time import ts_lit
from noticekit.operators import holds as H
from noticekit.operators import notices as N
from noticekit.session import ensure_utc, new_work_dir, shared_root
from noticekit.sources.paths import is_folder
from noticekit.sources.schemas import TABLE_SCHEMAS
from noticekit.sources.snapshot import LibrarySnapshot
from noticekit.streaming.upsert import read_upserted, upsert


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``tables_dir``: the single file
    ``<name>.parquet`` or a folder of that name that keeps receiving files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- hold-ready notices ------------------------------------------------------------------

HOLD_NOTICE_SCHEMA = ("HOLD_ID bigint, TITLE string, HOLD_AVAILABLE_DATE date, ITEM_BARCODE string, "
                      "PATRON_BARCODE string, PICKUP_LOCATION string, HOLD_PICKUP_DATE date")


def hold_notice_stream(holds: DataFrame, snap: LibrarySnapshot, as_of) -> DataFrame:
    """Streaming hold-ready notices: on-shelf holds, each id once, joined to the static
    catalogue, patron and library tables (materialised once per run)."""
    shelf = (holds.where(H.on_shelf_at(ts_lit(as_of)))
             .select("id", "usr", "pickup_lib", "current_copy", "shelf_time", "shelf_expire_time")
             .dropDuplicates(["id"]))
    # The static sides are materialised once per run, so micro-batches join against stored
    # tables instead of recomputing the catalogue and patron gates every batch.
    items = N.item_catalogue(snap, require_title=True).select("copy_id", "item_barcode", "title").checkpoint()
    patrons = N.notice_patrons(snap).select("usr", "patron_barcode").checkpoint()
    pickup = snap.dim(snap.org_unit.select(F.col("id").alias("pickup_lib"), F.col("shortname").alias("PICKUP_LOCATION")))
    rows = (shelf.join(items, shelf["current_copy"] == items["copy_id"])
            .join(patrons, "usr")
            .join(pickup, "pickup_lib"))
    return rows.select(F.col("id").alias("HOLD_ID"), F.col("title").alias("TITLE"),
                       F.to_date("shelf_time").alias("HOLD_AVAILABLE_DATE"), F.col("item_barcode").alias("ITEM_BARCODE"),
                       F.col("patron_barcode").alias("PATRON_BARCODE"), "PICKUP_LOCATION",
                       F.to_date("shelf_expire_time").alias("HOLD_PICKUP_DATE"))


def run_hold_shelf_stream(spark: SparkSession, tables_dir: str, stream_dir: str, work_dir: str,
                          as_of=params.DEFAULT_AS_OF, files_per_batch: int | None = None) -> DataFrame:
    """Run the hold notice stream over the files now in ``stream_dir`` and return the
    notices written so far. The file sink and checkpoint make each notice appear once
    across restarts."""
    ensure_utc(spark)
    shared_root(spark)
    snap = LibrarySnapshot(spark, tables_dir)
    notices = hold_notice_stream(table_stream(spark, stream_dir, "hold_request", files_per_batch), snap, as_of)
    query = (notices.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True)
             .start(f"{work_dir}/notices"))
    _run(query)
    return spark.read.schema(HOLD_NOTICE_SCHEMA).parquet(f"{work_dir}/notices")


def hold_shelf_stream(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """Hold-ready notices computed on the stream of hold records."""
    return run_hold_shelf_stream(spark, tables_dir, tables_dir, new_work_dir(spark, "hold_shelf_stream"), as_of)


# --- SMS opt-in state --------------------------------------------------------------------

OPTIN_SCHEMA = "usr bigint, has_sms_number boolean, sms_channel boolean, opted boolean"


def optin_updates(settings: DataFrame) -> DataFrame:
    """Per-patron opt-in state; repeated rows change nothing (max is idempotent)."""
    is_number = (F.col("name") == params.SMS_NUMBER_SETTING).cast("int")
    is_sms = F.coalesce(((F.col("name") == params.HOLD_NOTIFY_SETTING) & F.col("value").ilike("%sms%")).cast("int"),
                        F.lit(0))
    agg = settings.groupBy("usr").agg(F.max(is_number).alias("n"), F.max(is_sms).alias("s"))
    return agg.select("usr", (F.col("n") == 1).alias("has_sms_number"), (F.col("s") == 1).alias("sms_channel"),
                      ((F.col("n") == 1) & (F.col("s") == 1)).alias("opted"))


def run_sms_optin_stream(spark: SparkSession, stream_dir: str, work_dir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    shared_root(spark)
    state_path = f"{work_dir}/state"
    updates = optin_updates(table_stream(spark, stream_dir, "usr_setting", files_per_batch))
    query = (updates.writeStream.outputMode("update")
             .foreachBatch(lambda batch, batch_id: upsert(batch, state_path, batch_id, OPTIN_SCHEMA))
             .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    _run(query)
    return read_upserted(spark, state_path, OPTIN_SCHEMA, ["usr"])


def sms_optin_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patron's SMS opt-in state, kept current as setting rows stream in."""
    return run_sms_optin_stream(spark, tables_dir, new_work_dir(spark, "sms_optin_stream"))


# --- hourly shelf arrivals -----------------------------------------------------------------

ARRIVALS_SCHEMA = "pickup_lib bigint, window_start timestamp, window_end timestamp, arrivals bigint"


def shelf_arrival_updates(holds: DataFrame) -> DataFrame:
    """Distinct hold arrivals per pickup library and UTC hour, without a watermark so
    late rows are still counted."""
    shelved = holds.where(F.col("shelf_time").isNotNull()).select("id", "pickup_lib", "shelf_time").dropDuplicates(["id"])
    counts = shelved.groupBy("pickup_lib", F.window("shelf_time", "1 hour").alias("w")).agg(F.count("*").alias("arrivals"))
    return counts.select("pickup_lib", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "arrivals")


def run_shelf_arrivals_stream(spark: SparkSession, stream_dir: str, work_dir: str,
                              files_per_batch: int | None = None) -> DataFrame:
    ensure_utc(spark)
    shared_root(spark)
    path = f"{work_dir}/counts"
    updates = shelf_arrival_updates(table_stream(spark, stream_dir, "hold_request", files_per_batch))
    query = (updates.writeStream.outputMode("update")
             .foreachBatch(lambda batch, batch_id: upsert(batch, path, batch_id, ARRIVALS_SCHEMA))
             .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    _run(query)
    return read_upserted(spark, path, ARRIVALS_SCHEMA, ["pickup_lib", "window_start"])


def shelf_arrivals_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly hold arrivals per pickup shelf, counted on the stream of hold records."""
    return run_shelf_arrivals_stream(spark, tables_dir, new_work_dir(spark, "shelf_arrivals_stream"))


# --- daily checkouts ---------------------------------------------------------------------

CHECKOUT_SCHEMA = "circ_lib bigint, day date, checkouts bigint, renewals bigint"


def checkout_updates(loans: DataFrame) -> DataFrame:
    """Distinct loans per lending library and UTC day of xact_start, renewals apart."""
    unique = loans.select("id", "circ_lib", "xact_start", "parent_circ").dropDuplicates(["id"])
    counts = unique.groupBy("circ_lib", F.window("xact_start", "1 day").alias("w")).agg(
        F.count("*").alias("checkouts"), F.count("parent_circ").alias("renewals"))
    return counts.select("circ_lib", F.to_date("w.start").alias("day"), "checkouts", "renewals")


def run_checkout_stream(spark: SparkSession, stream_dir: str, work_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    ensure_utc(spark)
    shared_root(spark)
    path = f"{work_dir}/counts"
    updates = checkout_updates(table_stream(spark, stream_dir, "circulation", files_per_batch))
    query = (updates.writeStream.outputMode("update")
             .foreachBatch(lambda batch, batch_id: upsert(batch, path, batch_id, CHECKOUT_SCHEMA))
             .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    _run(query)
    return read_upserted(spark, path, CHECKOUT_SCHEMA, ["circ_lib", "day"])


def checkout_daily_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily checkouts per lending library from the stream of loan records."""
    return run_checkout_stream(spark, tables_dir, new_work_dir(spark, "checkout_stream"))
