"""Hold-level jobs: shelf backlog, stale copy links, wait-time estimates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticekit import params
from noticekit.functions.time import as_utc, ts_lit
from noticekit.operators import holds as H
from noticekit.operators.common import distinct_by_id
from noticekit.plans.loans import QUANTILE_ACCURACY
from noticekit.session import new_work_dir
from noticekit.sources.snapshot import LibrarySnapshot


def shelf_backlog_by_pickup(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """Holds waiting on each pickup shelf, the oldest arrival and those expiring in a day."""
    holds = LibrarySnapshot(spark, tables_dir).hold_request
    shelf = H.holds_on_shelf(holds.select("id", "pickup_lib", "capture_time", "fulfillment_time", "cancel_time",
                                          "shelf_time", "shelf_expire_time"), [as_of])
    soon = ts_lit(as_utc(as_of) + timedelta(hours=24))
    return shelf.groupBy("pickup_lib").agg(
        F.count_distinct("id").alias("on_shelf"),
        F.min("shelf_time").alias("oldest_shelf_time"),
        F.count_distinct(F.when(F.col("shelf_expire_time") <= soon, F.col("id"))).alias("expiring_within_day"))


def stale_map_rows(hold_map: DataFrame, holds: DataFrame) -> DataFrame:
    """Hold-copy links left by holds that are missing, filled or cancelled."""
    links = distinct_by_id(hold_map.select("id", "hold", "target_copy"))
    state = holds.select(F.col("id").alias("hold"), F.lit(True).alias("exists"), "fulfillment_time", "cancel_time")
    rows = links.join(state, "hold", "left")
    reason = (F.when(F.col("exists").isNull(), "missing")
              .when(F.col("fulfillment_time").isNotNull(), "filled")
              .when(F.col("cancel_time").isNotNull(), "cancelled"))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.col("id").alias("map_id"), "hold", "target_copy", "reason"))


def write_cleanup_table(stale: DataFrame, path: str) -> None:
    """Write stale links to a new cleanup table; the source table is left unchanged."""
    stale.write.parquet(path)


def stale_hold_map_rows(spark: SparkSession, tables_dir: str, cleanup_path: str | None = None) -> DataFrame:
    """Hold-copy map rows to clean up before hold-related jobs, written to ``cleanup_path`` (a fresh folder by default)."""
    snap = LibrarySnapshot(spark, tables_dir)
    stale, path = stale_map_rows(snap.hold_copy_map, snap.hold_request), cleanup_path or new_work_dir(spark, "stale_hold_map_rows")
    write_cleanup_table(stale, path)
    return spark.read.schema(stale.schema).parquet(path)


def approx_hold_wait_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile wait from request to shelf per pickup library."""
    holds = (LibrarySnapshot(spark, tables_dir).hold_request
             .where(F.col("request_time").isNotNull() & F.col("shelf_time").isNotNull())
             .select("id", "pickup_lib", "request_time", "shelf_time"))
    holds = distinct_by_id(holds)
    wait = (F.unix_micros("shelf_time") - F.unix_micros("request_time")) / F.lit(3_600_000_000.0)
    q = F.percentile_approx(wait, [0.5, 0.9], QUANTILE_ACCURACY)
    return (holds.groupBy("pickup_lib").agg(F.count("*").alias("holds"), q.alias("q"))
            .select("pickup_lib", "holds", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours")))
