"""The four notice feeds as keyed detail rows.

Each builder returns one row per notice with the ids that reports and splits need (hold
or loan id, patron, library, sort time) next to the feed's values. The column lists
below name the vendor's columns; ``noticekit.plans.feeds`` projects the rows to them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticekit import params
from noticekit.functions.text import normalize_phone, patron_language
from noticekit.functions.time import as_utc, expand_instants, ts_lit, utc_midnight
from noticekit.operators import holds as H
from noticekit.operators import loans as L
from noticekit.operators import patrons as P
from noticekit.operators.common import distinct_by_id
from noticekit.operators.policy import Rule, with_permit_rule, with_renewal_rule
from noticekit.operators.renewal import renewal_gates
from noticekit.session import shared_root
from noticekit.sources.snapshot import LibrarySnapshot

HOLD_COLUMNS = ["TITLE", "HOLD_AVAILABLE_DATE", "ITEM_BARCODE", "PATRON_BARCODE", "PICKUP_LOCATION",
                "HOLD_PICKUP_DATE"]
COURTESY_COLUMNS = ["PATRON_BARCODE", "ITEM_BARCODE", "TITLE", "DUEDATE", "FINES_OWED", "HOLD_COUNT",
                    "TIMES_RENEWED", "MAX_RENEWAL", "RENEWAL_REMAINING"]
OVERDUE_COLUMNS = ["PATRON_BARCODE", "ITEM_BARCODE", "TITLE", "OVERDUE_DATE", "TIMES_RENEWED", "MAX_RENEWAL"]
PREFS_COLUMNS = ["PATRON_PHONE_NUMBER", "PATRON_BARCODE", "PATRON_LANGUAGE"]


def notice_patrons(snap: LibrarySnapshot, users: DataFrame | None = None) -> DataFrame:
    """Gated patrons (live, SMS-opted, with a current card): all of them, or only those in
    ``users`` (a frame with a usr column), whose settings and rows are then the only ones
    aggregated and joined."""
    if users is None:
        return snap.derived("notice_patrons",
                            lambda: P.notice_patrons(snap.usr, snap.card, snap.usr_setting))
    wanted = users.select("usr").distinct()
    return P.notice_patrons(snap.usr.join(wanted.withColumnRenamed("usr", "id"), "id", "left_semi"),
                            snap.card, snap.usr_setting.join(wanted, "usr", "left_semi"))


def item_catalogue(snap: LibrarySnapshot, require_title: bool) -> DataFrame:
    """(copy_id, item_barcode, record, title) for copies with an existing call number.

    With ``require_title`` only records that exist and carry a title are kept; otherwise
    the title is looked up with a left join and may be null. For a selective set of rows
    prefer ``with_items``, which joins from that set outward.
    """
    copies = snap.asset_copy.select(F.col("id").alias("copy_id"))
    return with_items(copies, "copy_id", snap, require_title)


def with_items(rows: DataFrame, copy_col: str, snap: LibrarySnapshot, require_title: bool) -> DataFrame:
    """Add item_barcode, record and title to ``rows`` through their copy, its call number
    and its record, joining from ``rows`` outward so each join only carries rows that
    survived the previous one. Rows whose copy or call number is missing are dropped; the
    record is required only with ``require_title``."""
    copies = snap.asset_copy.select(F.col("id").alias("_copy"), F.col("barcode").alias("item_barcode"),
                                    F.col("call_number").alias("_cn"))
    cns = snap.call_number.select(F.col("id").alias("_cn"), "record")
    bibs = snap.bib_record.select(F.col("id").alias("record"), "title")
    if require_title:
        bibs = bibs.where(F.col("title").isNotNull())
    out = (rows.join(copies, rows[copy_col] == copies["_copy"]).drop("_copy")
           .join(cns, "_cn").drop("_cn"))
    return out.join(bibs, "record", "inner" if require_title else "left")


def waiting_holds(snap: LibrarySnapshot, instants) -> DataFrame:
    """Holds on the pickup shelf at each run instant, whoever they are for."""
    holds = snap.hold_request.select("id", "usr", "pickup_lib", "current_copy", "capture_time", "shelf_time",
                                     "shelf_expire_time", "fulfillment_time", "cancel_time")
    return H.holds_on_shelf(holds, instants).drop("capture_time", "fulfillment_time", "cancel_time")


def hold_notice_rows(snap: LibrarySnapshot, instants) -> DataFrame:
    """Hold-ready notices at each run instant.

    Holds on the pickup shelf, whose current copy reaches a titled record, for live
    SMS-opted patrons with a current card, at an existing pickup library. The holds on the
    shelf are stored once, so the hold table is read once.
    """
    shared_root(snap.spark)
    shelf = waiting_holds(snap, instants).checkpoint()
    pickup = snap.dim(snap.org_unit.select(F.col("id").alias("pickup_lib"), F.col("shortname").alias("PICKUP_LOCATION")))
    rows = (with_items(shelf, "current_copy", snap, require_title=True)
            .join(notice_patrons(snap, shelf).select("usr", "patron_barcode"), "usr")
            .join(pickup, "pickup_lib"))
    return rows.select(
        "run_at", F.col("id").alias("hold_id"), "usr", "pickup_lib", "shelf_time", "shelf_expire_time",
        F.col("title").alias("TITLE"), F.to_date("shelf_time").alias("HOLD_AVAILABLE_DATE"),
        F.col("item_barcode").alias("ITEM_BARCODE"), F.col("patron_barcode").alias("PATRON_BARCODE"),
        "PICKUP_LOCATION", F.to_date("shelf_expire_time").alias("HOLD_PICKUP_DATE"))


def _due_soon(days: int):
    def applies(t):
        return F.to_date(F.col("due_date")).between(F.to_date(t), F.date_add(F.to_date(t), days))
    return applies


def due_soon_loans(snap: LibrarySnapshot, instants, days: int = params.COURTESY_DAYS) -> DataFrame:
    """Distinct open loans due between the dates of the first and the last instant and ``days`` later."""
    lo = utc_midnight(min(instants))
    hi = utc_midnight(max(instants)) + timedelta(days=days + 1)
    return distinct_by_id(
        L.open_loans(snap.circulation)
        .where((F.col("due_date") >= ts_lit(lo)) & (F.col("due_date") < ts_lit(hi)))
        .select("id", "usr", "circ_lib", "target_copy", "due_date", "renewal_remaining", "renew_checks"))


def courtesy_notice_rows(snap: LibrarySnapshot, instants, days: int = params.COURTESY_DAYS,
                         renewal_rule: Rule | None = None, permit_rule: Rule | None = None) -> DataFrame:
    """Due-soon notices with renewal eligibility at each run instant.

    Open loans due from the run date to ``days`` later, with an existing copy and call
    number, for gated patrons. The title may be null. The loans of the window are stored
    once; besides them only the patrons' balances are read from the loan table.

    The rules replace the stored policy results: ``renewal_rule`` those of the loans, ``permit_rule``
    those of the holds that wait for their copies (see ``noticekit.operators.policy``).
    """
    shared_root(snap.spark)
    instants = [as_utc(t) for t in instants]
    window = due_soon_loans(snap, instants, days)
    if renewal_rule:
        window = with_renewal_rule(window, renewal_rule)
    window = window.checkpoint()
    hold_map = snap.hold_copy_map
    if permit_rule:
        hold_map = with_permit_rule(hold_map.join(window.select("target_copy").distinct(), "target_copy", "left_semi"), snap.hold_request, permit_rule)
    due = expand_instants(window, instants, _due_soon(days))
    patrons = notice_patrons(snap, window).select("usr", "patron_barcode")
    base = (with_items(due.withColumnRenamed("target_copy", "copy_id"), "copy_id", snap, require_title=False)
            .join(patrons, "usr")
            .withColumnRenamed("id", "circ_id"))
    decided = renewal_gates(base, snap.circulation, snap.org_unit, snap.standing_penalty,
                            snap.hold_request, hold_map, instants, small_org=snap.org_small,
                            users=window.select("usr").distinct())
    return decided.select(
        "run_at", "circ_id", "usr", "circ_lib", "copy_id", "due_date", "renewal_remaining",
        "policy_ok", "penalised", "fines_over", "hold_count", "effective_renewals",
        "patron_barcode", "item_barcode", "title")


def courtesy_columns() -> list:
    """Vendor columns of the courtesy feed from ``courtesy_notice_rows``."""
    return [F.col("patron_barcode").alias("PATRON_BARCODE"), F.col("item_barcode").alias("ITEM_BARCODE"),
            F.col("title").alias("TITLE"), F.to_date("due_date").alias("DUEDATE"),
            F.col("fines_over").alias("FINES_OWED"), F.col("hold_count").alias("HOLD_COUNT"),
            F.lit(params.FIELD_NOT_IN_USE).alias("TIMES_RENEWED"),
            F.lit(params.FIELD_NOT_IN_USE).alias("MAX_RENEWAL"),
            F.col("effective_renewals").alias("RENEWAL_REMAINING")]


def loan_eligibility_rows(snap: LibrarySnapshot, as_of) -> DataFrame:
    """Renewal decision of every open loan, whatever its due date, copy or patron."""
    shared_root(snap.spark)
    loans = distinct_by_id(L.open_loans(snap.circulation)
                           .select("id", "usr", "circ_lib", "target_copy", "renewal_remaining", "renew_checks")).checkpoint()
    base = (loans.withColumn("run_at", ts_lit(as_of))
            .withColumnRenamed("id", "circ_id").withColumnRenamed("target_copy", "copy_id"))
    return renewal_gates(base, snap.circulation, snap.org_unit, snap.standing_penalty,
                         snap.hold_request, snap.hold_copy_map, [as_of], small_org=snap.org_small,
                         users=loans.select("usr").distinct())


def overdue_loans(snap: LibrarySnapshot, scope_units: DataFrame, instants, days: int = params.OVERDUE_DAYS,
                  include_unstopped: bool = False) -> DataFrame:
    """Distinct open loans lent in scope that an overdue notice at one of the instants may be about."""
    lo = utc_midnight(min(instants)) - timedelta(days=days)
    hi = utc_midnight(max(instants))
    stop = F.col("stop_fines")
    stop_ok = ~stop.isin(*params.OVERDUE_EXCLUDED_STOP_FINES)
    stop_ok = (stop.isNull() | stop_ok) if include_unstopped else (stop.isNotNull() & stop_ok)
    loans = (L.open_loans(snap.circulation)
             .where((F.col("due_date") > ts_lit(lo)) & (F.col("due_date") < ts_lit(hi)) & stop_ok)
             .select("id", "usr", "circ_lib", "target_copy", "due_date", "renewal_remaining"))
    return distinct_by_id(loans).join(snap.dim(scope_units.select(F.col("id").alias("circ_lib"))), "circ_lib", "left_semi")


def overdue_notice_rows(snap: LibrarySnapshot, scope_units: DataFrame, as_of,
                        days: int = params.OVERDUE_DAYS, include_unstopped: bool = False) -> DataFrame:
    """Overdue notices: open loans lent in scope, due strictly between midnight ``days``
    ago and midnight of the run date, whose fines stopped for a reason other than lost or
    claimed returned (or, with ``include_unstopped``, have no stop reason yet).

    ``as_of`` is one run instant or a list of them; rows carry ``run_at``.
    """
    shared_root(snap.spark)
    instants = [as_utc(t) for t in (as_of if isinstance(as_of, (list, tuple)) else [as_of])]
    loans = overdue_loans(snap, scope_units, instants, days, include_unstopped)

    def in_window(t):
        midnight = F.date_trunc("day", t)
        return (F.col("due_date") > midnight - F.make_interval(days=F.lit(days))) & (F.col("due_date") < midnight)
    # Stored once: patrons, items and renewals are all looked up from these loans.
    loans = expand_instants(loans, instants, in_window).checkpoint()
    patrons = notice_patrons(snap, loans).select("usr", "patron_barcode")
    base = with_items(loans, "target_copy", snap, require_title=True).join(patrons, "usr")
    # Renewals are counted only for the window's loans (a superset of the notices, taken
    # before the catalogue and patron joins).
    children = (snap.circulation.where(F.col("parent_circ").isNotNull()).select("parent_circ", "id")
                .join(loans.select(F.col("id").alias("parent_circ")).distinct(), "parent_circ", "left_semi"))
    counts = children.groupBy("parent_circ").agg(F.count_distinct("id").cast("int").alias("times_renewed"))
    rows = base.join(counts, base["id"] == counts["parent_circ"], "left")
    return rows.select(
        "run_at", F.col("id").alias("circ_id"), "usr", "circ_lib", "due_date",
        F.col("patron_barcode").alias("PATRON_BARCODE"), F.col("item_barcode").alias("ITEM_BARCODE"),
        F.col("title").alias("TITLE"), F.to_date("due_date").alias("OVERDUE_DATE"),
        F.coalesce(F.col("times_renewed"), F.lit(0)).cast("int").alias("TIMES_RENEWED"),
        F.col("renewal_remaining").cast("int").alias("MAX_RENEWAL"))


def notice_prefs_rows(snap: LibrarySnapshot, scope_units: DataFrame) -> DataFrame:
    """SMS subscriber rows: one per distinct SMS-number setting of a gated patron homed in
    scope, with the digits-only phone, current card barcode and language."""
    numbers = P.sms_number_rows(snap.usr_setting)
    patrons = (notice_patrons(snap)
               .join(snap.dim(scope_units.select(F.col("id").alias("home_ou"))), "home_ou", "left_semi"))
    rows = numbers.join(patrons, "usr")
    return rows.select(
        "setting_id", "usr", "home_ou",
        normalize_phone(F.col("value")).alias("PATRON_PHONE_NUMBER"),
        F.col("patron_barcode").alias("PATRON_BARCODE"),
        patron_language(F.col("locale")).alias("PATRON_LANGUAGE"))
