"""The notice feeds and their variants (split by system, backfills, increments)."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticekit import params
from noticekit.functions.time import as_utc, daily_instants, hourly_instants, ts_lit
from noticekit.operators import notices as N
from noticekit.operators import orgs as O
from noticekit.operators.policy import Rule, unexpired_patrons
from noticekit.operators.renewal import block_reasons
from noticekit.operators.unsent import gate_failures
from noticekit.plans.scope import closure, scope_units
from noticekit.session import new_work_dir, shared_root
from noticekit.sinks.feed_file import write_feed_files_by
from noticekit.sources.snapshot import LibrarySnapshot


def _snap(spark: SparkSession, tables_dir: str) -> LibrarySnapshot:
    return LibrarySnapshot(spark, tables_dir)


# --- subscriber list -------------------------------------------------------------------

def notice_prefs_extract(spark: SparkSession, tables_dir: str, scope: str | None = None) -> DataFrame:
    """Daily SMS subscriber list of the scope, ordered by patron barcode."""
    snap = _snap(spark, tables_dir)
    rows = N.notice_prefs_rows(snap, scope_units(snap, names=scope))
    return rows.orderBy("PATRON_BARCODE", "setting_id").select(*N.PREFS_COLUMNS)


# --- hold-ready --------------------------------------------------------------------------

def hold_notice_extract(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """Hourly hold-ready notices for every library, ordered by shelf time."""
    rows = N.hold_notice_rows(_snap(spark, tables_dir), [as_of])
    return rows.orderBy("shelf_time", "hold_id").select(*N.HOLD_COLUMNS)


def expiring_shelf_holds(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF,
                         days: int = 2) -> DataFrame:
    """Hold-ready notices whose shelf time runs out within ``days`` days of the run."""
    limit = as_utc(as_of) + timedelta(days=days)
    rows = N.hold_notice_rows(_snap(spark, tables_dir), [as_of])
    return (rows.where(F.col("shelf_expire_time") <= ts_lit(limit))
            .orderBy("shelf_time", "hold_id").select(*N.HOLD_COLUMNS))


def last_committed_hold_run(snap: LibrarySnapshot, as_of) -> DataFrame:
    """One-row frame: the start of the latest hold run that committed by ``as_of``, dry runs aside.

    Its feed shows the shelf at its start, so what was shelved while it ran is still to be sent.
    """
    runs = snap.extract_run.where(
        (F.col("feed") == "hold_notice") & F.col("error").isNull() & F.col("ended").isNotNull()
        & (F.col("ended") <= ts_lit(as_of)) & (F.col("dry_run") == F.lit(False)))
    return runs.select(F.coalesce(F.max("started"), ts_lit(params.NEVER_RUN)).alias("LAST_RUN"))


def incremental_hold_notices(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """Hold-ready notices only for holds shelved after the last successful hold run."""
    snap = _snap(spark, tables_dir)
    last = last_committed_hold_run(snap, as_of).scalar()
    rows = N.hold_notice_rows(snap, [as_of]).withColumn("LAST_RUN", last)
    return (rows.where(F.col("shelf_time") > F.col("LAST_RUN"))
            .orderBy("shelf_time", "hold_id").select(*N.HOLD_COLUMNS, "LAST_RUN"))


def hold_notice_by_system(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """Hold-ready notices labelled with the library system of the pickup library, and written
    as one feed file per system under ``out_dir`` (a fresh folder by default)."""
    snap = _snap(spark, tables_dir)
    systems = snap.dim(O.nearest_of_type(closure(snap), snap.org_unit, broadcast=snap.org_small)
                       .withColumnRenamed("unit", "pickup_lib").withColumnRenamed("system", "SYSTEM"))
    rows = N.hold_notice_rows(snap, [as_of]).join(systems, "pickup_lib", "left").checkpoint()
    write_feed_files_by(rows, "SYSTEM", N.HOLD_COLUMNS, ["shelf_time", "hold_id"],
                        out_dir or new_work_dir(spark, "hold_notice_by_system"), header_spaces=True)
    return rows.orderBy("SYSTEM", "shelf_time", "hold_id").select("SYSTEM", *N.HOLD_COLUMNS)


def hold_notice_backfill(spark: SparkSession, tables_dir: str, first="2024-01-09", last="2024-01-15",
                         hours: Sequence[int] = params.HOLD_RUN_HOURS) -> DataFrame:
    """The hourly hold extract replayed for every scheduled hour of a date range, as one
    plan: each hold is paired only with the run instants at which it was on the shelf."""
    instants = hourly_instants(first, last, hours)
    rows = N.hold_notice_rows(_snap(spark, tables_dir), instants)
    return rows.select(F.col("run_at").alias("RUN_AT"), *N.HOLD_COLUMNS)


# --- due soon ----------------------------------------------------------------------------

def courtesy_notice_extract(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """Daily due-soon notices with excess fines, hold counts and usable renewals."""
    rows = N.courtesy_notice_rows(_snap(spark, tables_dir), [as_of])
    return rows.orderBy("due_date", "circ_id").select(*N.courtesy_columns())


def courtesy_notice_by_system(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF,
                              out_dir: str | None = None) -> DataFrame:
    """Due-soon notices labelled with the library system of the lending library, and written
    as one feed file per system under ``out_dir`` (a fresh folder by default). The renewal
    figures are computed over all libraries before the split."""
    snap = _snap(spark, tables_dir)
    systems = snap.dim(O.nearest_of_type(closure(snap), snap.org_unit, broadcast=snap.org_small)
                       .withColumnRenamed("unit", "circ_lib").withColumnRenamed("system", "SYSTEM"))
    rows = (N.courtesy_notice_rows(snap, [as_of]).join(systems, "circ_lib", "left")
            .select("SYSTEM", "due_date", "circ_id", *N.courtesy_columns()).checkpoint())
    write_feed_files_by(rows, "SYSTEM", N.COURTESY_COLUMNS, ["due_date", "circ_id"],
                        out_dir or new_work_dir(spark, "courtesy_notice_by_system"))
    return rows.orderBy("SYSTEM", "due_date", "circ_id").select("SYSTEM", *N.COURTESY_COLUMNS)


def courtesy_notice_backfill(spark: SparkSession, tables_dir: str, first="2024-01-08", last="2024-01-15",
                             hour: int = params.COURTESY_RUN_HOUR) -> DataFrame:
    """The daily courtesy extract replayed at its scheduled hour for each day of a range,
    as one plan keyed by run instant."""
    instants = daily_instants(first, last, hour)
    rows = N.courtesy_notice_rows(_snap(spark, tables_dir), instants)
    return rows.select(F.to_date("run_at").alias("RUN_DATE"), *N.courtesy_columns())


def loan_renewal_eligibility(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """Renewal decision of every open loan, by policy, fines, penalties and holds."""
    rows = N.loan_eligibility_rows(_snap(spark, tables_dir), as_of)
    return rows.select("circ_id", "policy_ok", F.col("fines_over").alias("fines_over"), "penalised",
                       "hold_count", F.col("effective_renewals").alias("renewal_remaining"))


def renewal_block_reasons(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """Every reason each courtesy-notice loan cannot renew."""
    rows = N.courtesy_notice_rows(_snap(spark, tables_dir), [as_of])
    return rows.select("circ_id", block_reasons().alias("reasons"),
                       F.col("effective_renewals").alias("renewal_remaining"))


def renewal_block_summary(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """Per lending library, how many open loans each renewal gate blocks."""
    rows = N.loan_eligibility_rows(_snap(spark, tables_dir), as_of)

    def count_if(cond):
        return F.count(F.when(cond, True))
    return rows.groupBy("circ_lib").agg(
        F.count("*").alias("open_loans"),
        count_if(~F.col("policy_ok")).alias("policy_fail"),
        count_if(F.col("fines_over") > 0).alias("fines_block"),
        count_if(F.col("penalised")).alias("penalised"),
        count_if(F.col("renewal_remaining") <= 0).alias("no_renewals"),
        count_if(F.col("hold_count") > 0).alias("held"),
        count_if(F.col("effective_renewals") > 0).alias("renewable"))


# --- overdue -----------------------------------------------------------------------------

def overdue_notice_extract(spark: SparkSession, tables_dir: str, scope: str | None = None,
                           as_of=params.DEFAULT_AS_OF, days: int = params.OVERDUE_DAYS) -> DataFrame:
    """Overdue notices for loans lent in scope, ordered by due time."""
    snap = _snap(spark, tables_dir)
    rows = N.overdue_notice_rows(snap, scope_units(snap, names=scope), as_of, days)
    return rows.orderBy("due_date", "circ_id").select(*N.OVERDUE_COLUMNS)


def overdue_notice_including_unstopped(spark: SparkSession, tables_dir: str, scope: str | None = None,
                                       as_of=params.DEFAULT_AS_OF, days: int = params.OVERDUE_DAYS) -> DataFrame:
    """Overdue notices that also keep loans whose fines are still accruing."""
    snap = _snap(spark, tables_dir)
    rows = N.overdue_notice_rows(snap, scope_units(snap, names=scope), as_of, days, include_unstopped=True)
    return rows.orderBy("due_date", "circ_id").select(*N.OVERDUE_COLUMNS)


def overdue_notice_backfill(spark: SparkSession, tables_dir: str, first="2024-01-08", last="2024-01-15",
                            scope: str | None = None, hour: int = params.COURTESY_RUN_HOUR,
                            days: int = params.OVERDUE_DAYS) -> DataFrame:
    """The overdue extract replayed for each day of a range, as one plan: each loan is
    paired only with the run days whose overdue window holds its due time."""
    snap = _snap(spark, tables_dir)
    instants = daily_instants(first, last, hour)
    rows = N.overdue_notice_rows(snap, scope_units(snap, names=scope), instants, days)
    return rows.select(F.to_date("run_at").alias("RUN_DATE"), *N.OVERDUE_COLUMNS)


# --- cross-feed reports --------------------------------------------------------------------

def _all_feeds(snap: LibrarySnapshot):
    everywhere = scope_units(snap, unit_ids=[1])
    holds = N.hold_notice_rows(snap, [params.DEFAULT_AS_OF])
    courtesy = N.courtesy_notice_rows(snap, [params.DEFAULT_AS_OF])
    overdue = N.overdue_notice_rows(snap, everywhere, params.DEFAULT_AS_OF)
    return holds, courtesy, overdue


def notice_volume_by_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold, courtesy and overdue notice counts per unit, rolled up the org tree."""
    snap = _snap(spark, tables_dir)
    holds, courtesy, overdue = _all_feeds(snap)
    per_unit = (holds.select(F.col("pickup_lib").alias("unit"), F.lit(1).alias("h"), F.lit(0).alias("c"), F.lit(0).alias("o"))
                .unionByName(courtesy.select(F.col("circ_lib").alias("unit"), F.lit(0).alias("h"), F.lit(1).alias("c"), F.lit(0).alias("o")))
                .unionByName(overdue.select(F.col("circ_lib").alias("unit"), F.lit(0).alias("h"), F.lit(0).alias("c"), F.lit(1).alias("o")))
                .groupBy("unit").agg(F.sum("h").alias("h"), F.sum("c").alias("c"), F.sum("o").alias("o")))
    rolled = O.roll_up(closure(snap), per_unit, "unit", ["h", "c", "o"])
    units = snap.org_unit.select(F.col("id").alias("org_unit")).distinct()
    out = units.join(rolled, units["org_unit"] == rolled["ancestor"], "left")
    return out.select("org_unit",
                      F.coalesce(F.col("h"), F.lit(0)).cast("long").alias("hold_notices"),
                      F.coalesce(F.col("c"), F.lit(0)).cast("long").alias("courtesy_notices"),
                      F.coalesce(F.col("o"), F.lit(0)).cast("long").alias("overdue_notices"))


def patron_notice_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patron, how many hold-ready, due-soon and overdue notices they would get."""
    snap = _snap(spark, tables_dir)
    holds, courtesy, overdue = _all_feeds(snap)
    notices = None
    for feed, rows in (("h", holds), ("c", courtesy), ("o", overdue)):
        part = rows.select("usr", F.col("patron_barcode").alias("barcode"), F.lit(feed).alias("feed"))
        notices = part if notices is None else notices.unionByName(part)
    return notices.groupBy("usr").agg(
        F.max("barcode").alias("barcode"), F.count_if(F.col("feed") == "h").alias("holds_ready"),
        F.count_if(F.col("feed") == "c").alias("due_soon"), F.count_if(F.col("feed") == "o").alias("overdue"))


def notice_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber counts per home library and language code, over the whole consortium."""
    snap = _snap(spark, tables_dir)
    rows = N.notice_prefs_rows(snap, scope_units(snap, unit_ids=[1]))
    return (rows.groupBy("home_ou", F.col("PATRON_LANGUAGE").alias("language"))
            .agg(F.count("*").alias("subscribers")))


def unsent_notice_reasons(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """Waiting holds, due-soon loans and overdue loans of all libraries that get no notice, with every reason."""
    snap, at = _snap(spark, tables_dir), as_utc(as_of)
    shared_root(spark)
    found = {"hold": N.waiting_holds(snap, [at]).withColumnRenamed("current_copy", "copy"),
             "courtesy": N.due_soon_loans(snap, [at]).withColumnRenamed("target_copy", "copy"),
             "overdue": N.overdue_loans(snap, scope_units(snap, unit_ids=[1]), [at]).withColumnRenamed("target_copy", "copy")}
    parts = [rows.select(F.lit(feed).alias("feed"), "id", "usr", "copy", (F.col("pickup_lib") if feed == "hold" else F.lit(None).cast("long")).alias("pickup_lib"))
             for feed, rows in found.items()]
    # Stored once: patrons and their settings are looked up from the candidates.
    return gate_failures(snap, reduce(DataFrame.unionByName, parts).dropDuplicates(["feed", "id"]).checkpoint())


def policy_trial(snap: LibrarySnapshot, as_of, renewal_rule: Rule | None = None, permit_rule: Rule | None = None) -> DataFrame:
    """Due-soon loans whose renewals or waiting holds would change under a library's own rules.

    A rule is a function as described in ``noticekit.operators.policy``; one left out keeps the stored results.
    """
    columns = lambda suffix: [F.col("hold_count").alias(f"holds_{suffix}"), F.col("effective_renewals").alias(f"renewals_{suffix}")]
    before = N.courtesy_notice_rows(snap, [as_of]).select("circ_id", *columns("before"))
    after = N.courtesy_notice_rows(snap, [as_of], renewal_rule=renewal_rule, permit_rule=permit_rule).select(
        "circ_id", *columns("after"), block_reasons().alias("reasons_after"))
    same = F.col("holds_before").eqNullSafe(F.col("holds_after")) & F.col("renewals_before").eqNullSafe(F.col("renewals_after"))
    return before.join(after, "circ_id").where(~same).select(
        "circ_id", "holds_before", "holds_after", "renewals_before", "renewals_after", "reasons_after")


def renewal_policy_trial(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """What would change for due-soon loans if only patrons with a valid account might renew and hold."""
    snap = _snap(spark, tables_dir)
    valid = unexpired_patrons(snap.usr, ts_lit(as_of))
    return policy_trial(snap, as_of, renewal_rule=valid, permit_rule=valid)
