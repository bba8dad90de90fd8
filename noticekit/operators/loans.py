"""Loans: open loans, balances, penalties, thresholds and renewal chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticekit import params
from noticekit.functions.time import as_utc, expand_instants, ts_lit
from noticekit.sources.schemas import MONEY


def open_loans(circ: DataFrame) -> DataFrame:
    """Loans not checked in and with an open transaction."""
    return circ.where(F.col("checkin_time").isNull() & F.col("xact_finish").isNull())


def positive_balances(circ: DataFrame) -> DataFrame:
    """(usr, fines_owed): sum of positive balances over the patron's distinct loans.

    Credits never offset debts. The first aggregation drops repeated loan rows keyed by
    (usr, id); the second sums per patron. Both aggregate partially before their shuffle,
    so a patron with a very large share of loans does not overload one task.
    """
    owed = circ.where(F.col("balance_owed") > 0).select("usr", "id", "balance_owed")
    per_loan = owed.groupBy("usr", "id").agg(F.max("balance_owed").alias("balance_owed"))
    return per_loan.groupBy("usr").agg(F.sum("balance_owed").cast(MONEY).alias("fines_owed"))


def fine_thresholds(org: DataFrame, penalty: int = params.EXCEEDS_FINES_PENALTY) -> DataFrame:
    """(org_unit, threshold): the largest non-null threshold of ``penalty`` set at each
    unit, whatever the patron group. Parent thresholds are not inherited."""
    items = org.select(F.col("id").alias("org_unit"), F.explode("fine_thresholds").alias("t"))
    return (items.where((F.col("t.penalty") == penalty) & F.col("t.threshold").isNotNull())
            .groupBy("org_unit").agg(F.max("t.threshold").cast(MONEY).alias("threshold")))


def active_penalties(pen: DataFrame, instants, codes=params.RENEWAL_BLOCKING_PENALTIES) -> DataFrame:
    """Penalty rows of the blocking types still in force at each run instant
    (stop_date null or later than the instant), with ``run_at``."""
    first = ts_lit(min(as_utc(t) for t in instants))
    blocking = pen.where(F.col("standing_penalty").isin(*codes)
                         & (F.col("stop_date").isNull() | (F.col("stop_date") > first)))
    return expand_instants(blocking, instants,
                           lambda t: F.col("stop_date").isNull() | (F.col("stop_date") > t))


def child_counts(circ: DataFrame) -> DataFrame:
    """(parent_circ, times_renewed): distinct loans naming each loan as their parent."""
    children = circ.where(F.col("parent_circ").isNotNull()).select("parent_circ", "id")
    return children.groupBy("parent_circ").agg(F.count_distinct("id").cast("int").alias("times_renewed"))


