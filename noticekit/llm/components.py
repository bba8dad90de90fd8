"""Connected components of a link table, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticekit.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node that it reaches over ``links`` (``a``, ``b``).

    Each pass hangs every node's larger neighbours under its smallest one, then its smaller
    neighbours too, until the links are stars around the components' smallest nodes. Each pass is
    written to the shared folder, so a lost executor costs one pass. Links with a null end
    or to the node itself join nothing.
    """
    spark, folder = links.sparkSession, new_work_dir(links.sparkSession, "components")

    def stored(rows: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        rows.distinct().write.parquet(f"{folder}/{name}")
        kept = spark.read.schema("a long, b long").parquet(f"{folder}/{name}")
        return kept, tuple(kept.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def hung(pairs: DataFrame, near: DataFrame) -> DataFrame:
        """``near`` (``a``, ``b``) with ``b`` hung under the smallest neighbour of ``a`` in ``pairs``."""
        return (near.join(pairs.groupBy("a").agg(F.min("b").alias("m")), "a")
                .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).where("a != b"))

    # Links run from the larger to the smaller node.
    edges, state = stored(links.where("a != b").select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b")), "0")
    passes = 0
    while state[0]:
        passes += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large, _ = stored(hung(both, both.where("b > a")), f"{passes}-large")
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        before = state
        edges, state = stored(small.unionByName(lowest.select("a", F.col("m").alias("b"))), f"{passes}-small")
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
