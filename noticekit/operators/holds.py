"""Holds: shelf state, activity and permitted copy links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticekit.functions.time import as_utc, expand_instants, ts_lit


def on_shelf_at(t: Column) -> Column:
    """Captured, neither fulfilled nor cancelled, shelved at or before ``t`` and with the
    shelf expiry after ``t``."""
    return (F.col("capture_time").isNotNull() & F.col("fulfillment_time").isNull()
            & F.col("cancel_time").isNull() & (F.col("shelf_time") <= t)
            & (F.col("shelf_expire_time") > t))


def holds_on_shelf(holds: DataFrame, instants) -> DataFrame:
    """Holds waiting on the pickup shelf at each run instant, with ``run_at``.

    The conditions that do not depend on the instant, and the range of all instants,
    filter the scan before rows are paired with instants.
    """
    first, last = ts_lit(min(as_utc(t) for t in instants)), ts_lit(max(as_utc(t) for t in instants))
    candidates = holds.where(F.col("capture_time").isNotNull() & F.col("fulfillment_time").isNull()
                             & F.col("cancel_time").isNull() & (F.col("shelf_time") <= last)
                             & (F.col("shelf_expire_time") > first))
    return expand_instants(candidates, instants, on_shelf_at)


def active_at(t: Column) -> Column:
    """Not cancelled, fulfilled or frozen (null is unfrozen); thawed by ``t``; not expired."""
    return (F.col("cancel_time").isNull() & F.col("fulfillment_time").isNull()
            & ~F.coalesce(F.col("frozen"), F.lit(False))
            & (F.col("thaw_date").isNull() | (F.col("thaw_date") <= t))
            & (F.col("expire_time").isNull() | (F.col("expire_time") > t)))


def active_holds(holds: DataFrame, instants) -> DataFrame:
    """Holds that compete for copies at each run instant, with ``run_at``."""
    first, last = ts_lit(min(as_utc(t) for t in instants)), ts_lit(max(as_utc(t) for t in instants))
    candidates = holds.where(F.col("cancel_time").isNull() & F.col("fulfillment_time").isNull()
                             & ~F.coalesce(F.col("frozen"), F.lit(False))
                             & (F.col("thaw_date").isNull() | (F.col("thaw_date") <= last))
                             & (F.col("expire_time").isNull() | (F.col("expire_time") > first)))
    return expand_instants(candidates, instants, active_at)


def permitted_links(hold_map: DataFrame) -> DataFrame:
    """Distinct (hold, copy_id) links whose first permit check is true."""
    first_check = F.try_element_at(F.col("permit_checks"), F.lit(1))
    return (hold_map.where(first_check.eqNullSafe(F.lit(True)))
            .select("hold", F.col("target_copy").alias("copy_id")).distinct())


def waiting_holds(holds: DataFrame, hold_map: DataFrame, instants, copies: DataFrame | None = None) -> DataFrame:
    """(run_at, copy_id, hold_id): active holds with a permitted link to the copy.

    With ``copies`` (a frame with copy_id) only links to those copies are joined with the
    holds, so the hold join sees the relevant links only.
    """
    active = active_holds(holds.select("id", "cancel_time", "fulfillment_time", "frozen",
                                       "thaw_date", "expire_time"), instants)
    links = permitted_links(hold_map)
    if copies is not None:
        links = links.join(copies.select("copy_id").distinct(), "copy_id", "left_semi")
    return (active.join(links, active["id"] == links["hold"])
            .select("run_at", "copy_id", F.col("id").alias("hold_id")))


def title_holds_active(holds: DataFrame, t: Column) -> DataFrame:
    """Active title holds for purchase decisions: type T, neither cancelled nor fulfilled,
    not expired at ``t``; frozen holds count."""
    return holds.where((F.col("hold_type") == "T") & F.col("cancel_time").isNull()
                       & F.col("fulfillment_time").isNull()
                       & (F.col("expire_time").isNull() | (F.col("expire_time") > t)))
