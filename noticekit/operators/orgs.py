"""Organisation tree: closure, scope resolution and roll-ups.

The org tree is a small dimension (hundreds of units, the same at every data size); its
closure is computed with a recursive query. Callers pass ``broadcast=True`` once they have
checked the tree's size.
"""

from __future__ import annotations

import re
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticekit.operators.common import broadcast_if

SYSTEM_OU_TYPE = 2

_CLOSURE_SQL = """
WITH RECURSIVE walk(ancestor, descendant, depth, path) AS (
  SELECT id, id, 0, array(id) FROM {units}
  UNION ALL
  SELECT p.parent_ou, w.descendant, w.depth + 1, concat(w.path, array(p.parent_ou))
  FROM walk w
  JOIN {units} p ON p.id = w.ancestor
  JOIN {units} q ON q.id = p.parent_ou
  WHERE NOT array_contains(w.path, p.parent_ou)
)
SELECT ancestor, descendant, depth FROM walk
"""


class ScopeError(ValueError):
    """No organisation unit matched the configured scope names."""


def org_closure(spark: SparkSession, org: DataFrame) -> DataFrame:
    """(ancestor, descendant, depth): every unit paired with itself at depth 0 and with
    each unit met walking ``parent_ou`` upward. A parent naming no unit ends the walk; a
    walk that would revisit a unit stops before the repeat."""
    units = org.select("id", "parent_ou")
    closure = spark.sql(_CLOSURE_SQL, units=units)
    return closure.select(F.col("ancestor").cast("long"), F.col("descendant").cast("long"),
                          F.col("depth").cast("int"))


def parse_scope_names(names: str) -> list[str]:
    """Remove all white space, split on commas and drop empty parts."""
    return [part for part in re.sub(r"\s+", "", names or "").split(",") if part]


def units_named(org: DataFrame, names: Iterable[str]) -> DataFrame:
    """Units whose short name equals one of ``names`` ignoring case."""
    wanted = [F.lower(F.lit(n)) for n in names]
    if not wanted:
        return org.where(F.lit(False))
    return org.where(F.lower(F.col("shortname")).isin(*wanted))


def units_named_like(org: DataFrame, unit_ids: Iterable[int], broadcast: bool = False) -> DataFrame:
    """Units whose short name equals (ignoring case) the short name of one of
    ``unit_ids``: the scope a feed gets when configured with those units' names."""
    keys = (org.where(F.col("id").isin(*list(unit_ids)))
            .select(F.lower(F.col("shortname")).alias("scope_name")))
    return org.join(broadcast_if(keys, broadcast), F.lower(F.col("shortname")) == F.col("scope_name"), "left_semi")


def with_descendants(closure: DataFrame, matched: DataFrame, broadcast: bool = False) -> DataFrame:
    """Distinct ids of the matched units and all their descendants."""
    roots = matched.select(F.col("id").alias("ancestor"))
    return (closure.join(broadcast_if(roots, broadcast), "ancestor", "left_semi")
            .select(F.col("descendant").alias("id")).distinct())


def require_match(matched: DataFrame, names: str) -> DataFrame:
    if matched.isEmpty():
        raise ScopeError(f"no organisation unit matched the configured names: {names!r}")
    return matched


def nearest_of_type(closure: DataFrame, org: DataFrame, ou_type: int = SYSTEM_OU_TYPE,
                    broadcast: bool = False) -> DataFrame:
    """(unit, shortname) of the nearest unit of ``ou_type`` at or above each unit."""
    typed = org.where(F.col("ou_type") == ou_type).select(F.col("id").alias("ancestor"), "shortname")
    return (closure.join(broadcast_if(typed, broadcast), "ancestor")
            .groupBy(F.col("descendant").alias("unit"))
            .agg(F.min_by("shortname", "depth").alias("system")))


def roll_up(closure: DataFrame, counts: DataFrame, unit_col: str, measures: list[str]) -> DataFrame:
    """Sum per-unit ``measures`` over each unit and all its descendants.

    ``counts`` must already be aggregated per unit; the closure has one row per
    (ancestor, descendant) pair, so each unit's figures count once per ancestor.
    """
    per_unit = counts.withColumnRenamed(unit_col, "descendant")
    joined = closure.join(per_unit, "descendant")
    return joined.groupBy("ancestor").agg(*[F.sum(m).alias(m) for m in measures])
