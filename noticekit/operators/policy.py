"""Renewal and hold-permit policies as a caller's own rules.

A rule is a function from DataFrame to DataFrame. It gets the distinct arguments of the cases to decide and returns
them with a column ``results``: the list of the policy's results, first result first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Rule = Callable[[DataFrame], DataFrame]

RENEWAL_ARGUMENTS = ["circ_lib", "target_copy", "usr"]
PERMIT_ARGUMENTS = ["pickup_lib", "request_lib", "target_copy", "usr", "requestor"]


def _decided(rows: DataFrame, arguments: list[str], rule: Rule, column: str) -> DataFrame:
    decisions = rule(rows.select(*arguments).distinct()).select(*arguments, F.col("results").cast("array<boolean>").alias(column))
    return rows.drop(column).join(decisions, arguments, "left").select(*rows.columns)


def with_renewal_rule(loans: DataFrame, rule: Rule) -> DataFrame:
    """``loans`` with ``renew_checks`` decided by ``rule`` from library, copy and patron. A loan left undecided may not renew."""
    return _decided(loans, RENEWAL_ARGUMENTS, rule, "renew_checks")


def with_permit_rule(hold_map: DataFrame, holds: DataFrame, rule: Rule) -> DataFrame:
    """``hold_map`` with ``permit_checks`` decided by ``rule`` from each row's copy and its hold's libraries, patron and
    requestor. Rows of missing holds are dropped, since they hold nothing."""
    asked = holds.select(F.col("id").alias("hold"), "pickup_lib", "request_lib", "usr", "requestor").dropDuplicates(["hold"])
    return _decided(hold_map.join(asked, "hold"), PERMIT_ARGUMENTS, rule, "permit_checks").select(*hold_map.columns)


def unexpired_patrons(patrons: DataFrame, as_of) -> Rule:
    """A rule with one result: whether the patron's account is valid beyond ``as_of``."""
    valid = patrons.where(F.col("expire_date") > as_of).select(F.col("id").alias("usr"), F.lit(True).alias("valid"))

    def rule(cases: DataFrame) -> DataFrame:
        return cases.join(valid, "usr", "left").withColumn("results", F.array(F.coalesce("valid", F.lit(False))))

    return rule
