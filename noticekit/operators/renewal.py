"""Renewal eligibility of loans: policy, excess fines, penalties and competing holds.

A loan may renew only if the renewal policy passed, it has renewals left, its patron owes
no fines above the lending library's threshold and has no blocking penalty, and no
active, permitted hold waits on its copy. Holds are only looked up for copies of loans
that pass every other gate; other loans sharing such a copy see the same hold count.

Everything is keyed by ``run_at`` so one plan can evaluate several run instants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticekit.operators import holds as H
from noticekit.operators import loans as L
from noticekit.operators.common import broadcast_if
from noticekit.sources.schemas import MONEY


def policy_ok(checks: Column) -> Column:
    """The renewal policy passed: at least one true result and no false one; null results
    are ignored, and a missing or empty list fails."""
    has_true = F.exists(checks, lambda x: x.eqNullSafe(F.lit(True)))
    has_false = F.exists(checks, lambda x: x.eqNullSafe(F.lit(False)))
    return F.coalesce(has_true & ~has_false, F.lit(False))


def renewal_gates(base: DataFrame, circ: DataFrame, org: DataFrame, penalties: DataFrame,
                  holds: DataFrame, hold_map: DataFrame, instants, small_org: bool = False,
                  users: DataFrame | None = None) -> DataFrame:
    """Add the renewal decision to ``base``.

    ``base`` has one row per (run_at, circ_id) with usr, circ_lib, copy_id,
    renewal_remaining and renew_checks. ``users`` (a superset of base's patrons, such as
    the patrons of the loans before any join) prunes the fine and penalty lookups; without
    it the loans are checkpointed and their patrons taken. The loans with their gates are
    checkpointed because the hold count reads them twice. Adds policy_ok, fines_over,
    penalised, hold_count and effective_renewals.
    """
    if users is None:
        base = base.checkpoint()
        users = base.select("usr").distinct()
    fines = L.positive_balances(circ.join(users, "usr", "left_semi"))
    thresholds = broadcast_if(L.fine_thresholds(org).withColumnRenamed("org_unit", "circ_lib"), small_org)
    penalised = (L.active_penalties(penalties.select("usr", "standing_penalty", "stop_date"), instants)
                 .join(users, "usr", "left_semi")
                 .select("run_at", "usr").distinct()
                 .withColumn("penalised", F.lit(True)))

    gated = (base.withColumn("policy_ok", policy_ok(F.col("renew_checks")))
             .join(fines, "usr", "left")
             .join(thresholds, "circ_lib", "left")
             .join(penalised, ["run_at", "usr"], "left")
             .withColumn("penalised", F.coalesce(F.col("penalised"), F.lit(False)))
             .withColumn("fines_over",
                         F.when(F.col("threshold").isNull(), F.lit(0).cast(MONEY))
                         .otherwise(F.greatest(F.coalesce(F.col("fines_owed"), F.lit(0)) - F.col("threshold"),
                                               F.lit(0))).cast(MONEY))
             .drop("fines_owed", "threshold")).checkpoint()

    renewable = (F.col("policy_ok") & F.coalesce(F.col("renewal_remaining") > 0, F.lit(False))
                 & (F.col("fines_over") == 0) & ~F.col("penalised"))
    # A copy's holds count only when some renewable loan has the copy. The copies are
    # found by aggregation (partial per task, so a copy with many loans stays cheap) and
    # holds are counted only for them.
    renew_copies = gated.where(renewable).select("run_at", "copy_id").distinct()
    counts = (H.waiting_holds(holds, hold_map, instants, copies=renew_copies)
              .join(renew_copies, ["run_at", "copy_id"], "left_semi")
              .groupBy("run_at", "copy_id").agg(F.count_distinct("hold_id").alias("hold_count")))

    with_holds = (gated.join(counts, ["run_at", "copy_id"], "left")
                  .withColumn("hold_count", F.coalesce(F.col("hold_count"), F.lit(0)).cast("long")))
    blocked = (~F.col("policy_ok") | (F.col("fines_over") > 0) | (F.col("hold_count") > 0)
               | F.col("penalised") | (F.col("renewal_remaining") <= 0))
    effective = F.when(blocked, F.lit(0)).otherwise(F.col("renewal_remaining")).cast("int")
    return with_holds.withColumn("effective_renewals", effective)


def block_reasons() -> Column:
    """Ordered reasons a loan cannot renew: policy, fines, penalty, no_renewals, holds."""
    reasons = [
        F.when(~F.col("policy_ok"), F.lit("policy")),
        F.when(F.col("fines_over") > 0, F.lit("fines")),
        F.when(F.col("penalised"), F.lit("penalty")),
        F.when(F.col("renewal_remaining") <= 0, F.lit("no_renewals")),
        F.when(F.col("hold_count") > 0, F.lit("holds")),
    ]
    return F.filter(F.array(*reasons), lambda r: r.isNotNull())
