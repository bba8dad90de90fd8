"""Risk scores that target reminders: late returns and uncollected holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticekit import params
from noticekit.functions.time import ts_lit
from noticekit.operators import holds as H
from noticekit.operators.common import distinct_by_id
from noticekit.operators.risk import fit_risk_model, prior_outcomes
from noticekit.session import shared_root
from noticekit.sources.snapshot import LibrarySnapshot

LOAN_NUMERIC = ["period_days", "due_hour"]
LOAN_CATEGORIES = ["circ_lib"]
HOLD_NUMERIC = []
HOLD_CATEGORIES = ["pickup_lib", "request_lib", "profile", "hold_type"]


def loan_risk_rows(circ: DataFrame, as_of) -> DataFrame:
    """Distinct loans with ``late`` (null unless labelled), ``scored`` and the features.

    Labelled: returned at check-in by ``as_of``; late when checked in after the due time.
    Scored: open loans not yet due at ``as_of``.
    """
    t = ts_lit(as_of)
    loans = circ.select("id", "usr", "circ_lib", "xact_start", "due_date",
                                       "checkin_time", "xact_finish", "stop_fines")
    labelled = (F.col("stop_fines") == "CHECKIN") & F.col("checkin_time").isNotNull() & (F.col("checkin_time") <= t)
    scored = F.col("checkin_time").isNull() & F.col("xact_finish").isNull() & (F.col("due_date") > t)
    rows = (distinct_by_id(loans.where(labelled | scored))
            .withColumn("late", F.when(labelled, F.col("checkin_time") > F.col("due_date")))
            .withColumn("scored", scored)
            .withColumn("period_days", (F.unix_micros("due_date") - F.unix_micros("xact_start")) / F.lit(86_400_000_000.0))
            .withColumn("due_hour", F.hour("due_date").cast("double")))
    return prior_outcomes(rows, "usr", "xact_start", "late")


def late_return_model(rows: DataFrame):
    train = rows.where(F.col("late").isNotNull())
    return fit_risk_model(train, "late", LOAN_NUMERIC, LOAN_CATEGORIES)


def late_return_risk(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """Chance that each open loan not yet due comes back late."""
    shared_root(spark)
    rows = loan_risk_rows(LibrarySnapshot(spark, tables_dir).circulation, as_of).checkpoint()
    model = late_return_model(rows)
    return model.score(rows.where("scored")).select(F.col("id").alias("circ_id"), "risk")


def hold_risk_rows(holds: DataFrame, usr: DataFrame, as_of) -> DataFrame:
    """Holds with ``no_show`` (null unless labelled), ``scored`` and the features.

    Labelled: shelved, shelf time over by ``as_of`` and not cancelled; a no-show was never
    fulfilled. Scored: on the shelf at ``as_of``.
    """
    t = ts_lit(as_of)
    labelled = (F.col("shelf_time").isNotNull() & (F.col("shelf_expire_time") <= t) & F.col("cancel_time").isNull())
    scored = H.on_shelf_at(t)
    patrons = usr.select(F.col("id").alias("usr"), "profile")
    rows = (holds.where(labelled | scored)
            .withColumn("no_show", F.when(labelled, F.col("fulfillment_time").isNull()))
            .withColumn("scored", scored)
            .join(patrons, "usr", "left")
            .select("id", "usr", "pickup_lib", "request_lib", "hold_type", "profile", "shelf_time",
                    "no_show", "scored"))
    return prior_outcomes(rows, "usr", "shelf_time", "no_show")


def no_show_model(rows: DataFrame):
    train = rows.where(F.col("no_show").isNotNull())
    return fit_risk_model(train, "no_show", HOLD_NUMERIC, HOLD_CATEGORIES)


def shelf_no_show_risk(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """Chance that each hold now on the shelf is never collected."""
    shared_root(spark)
    snap = LibrarySnapshot(spark, tables_dir)
    rows = hold_risk_rows(snap.hold_request, snap.usr, as_of).checkpoint()
    model = no_show_model(rows)
    return model.score(rows.where("scored")).select(F.col("id").alias("hold_id"), "risk")
