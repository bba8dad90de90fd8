"""Renewal chains: each loan linked to the first loan of its chain.

Every renewal first points to its parent. Each pass then lets it point to where its target points, which doubles the
distance, so a chain of a thousand loans ends in ten passes. Passes are checkpointed to the shared
folder, so a lost executor repeats one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticekit.session import shared_root


def chain_roots(loans: DataFrame) -> DataFrame:
    """(circ_id, root_circ, depth) for every distinct loan id.

    ``loans`` has columns id and parent_circ. The walk ends at a loan whose parent is null
    or names no loan; a walk that would revisit a loan ends at the loan before the repeat.
    """
    shared_root(loans.sparkSession)
    links = loans.select("id", "parent_circ").dropDuplicates(["id"])
    # Only renewals are joined: the nulls of first loans would all meet in one partition.
    parents = (links.where("parent_circ IS NOT NULL")
               .join(links.select(F.col("id").alias("parent_circ")), "parent_circ", "left_semi")
               .select("id", F.col("parent_circ").alias("target"))).checkpoint()
    firsts = links.join(parents, "id", "left_anti").select(F.col("id").alias("circ_id"), F.col("id").alias("root_circ"), F.lit(0).alias("depth"))
    walks = parents.select("id", "target", F.lit(1).alias("depth"))
    before = None
    while True:
        onward = walks.select(F.col("id").alias("target"), F.col("target").alias("next"), F.col("depth").alias("more"))
        walks = walks.join(onward, "target", "left").select(
            "id", F.coalesce("next", "target").alias("target"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved")).checkpoint()
        moved = walks.where("moved").count()
        # Each pass ends some of the chains that end at all; when none does, the rest run in circles.
        if not moved or moved == before:
            break
        before, walks = moved, walks.drop("moved")
    ended = walks.where("NOT moved").select(F.col("id").alias("circ_id"), F.col("target").alias("root_circ"), "depth")
    found = firsts.unionByName(ended)
    if moved:
        found = found.unionByName(_walk_circles(walks.where("moved").select("id"), parents))
    return found.select("circ_id", "root_circ", F.col("depth").cast("int"))


def _walk_circles(ids: DataFrame, parents: DataFrame) -> DataFrame:
    """Walk up step by step from loans whose parents form a circle, until a loan would repeat."""
    parents = parents.join(ids, "id", "left_semi").select(F.col("id").alias("at"), F.col("target").alias("parent")).checkpoint()
    walking, finished = ids.select(F.col("id").alias("circ_id"), F.col("id").alias("at"), F.array("id").alias("path")), None
    while True:
        walking = walking.join(parents, "at").withColumn("repeats", F.array_contains("path", F.col("parent"))).checkpoint()
        done = walking.where("repeats").select("circ_id", F.col("at").alias("root_circ"), (F.size("path") - 1).alias("depth"))
        finished = done if finished is None else finished.unionByName(done)
        walking = walking.where("NOT repeats").select("circ_id", F.col("parent").alias("at"), F.concat("path", F.array("parent")).alias("path"))
        if walking.isEmpty():
            return finished
