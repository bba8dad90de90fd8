"""Stored tables that are brought up to date from their changed rows.

Each state of a table is a folder of its own, ``v1``, ``v2`` and so on, and counts once Spark has marked it as complete.
Readers take the newest complete one, so they see the old state until the new one is whole, and an update that
stopped midway is simply made again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticekit.sources.paths import children, exists
from noticekit.sources.schemas import TABLE_SCHEMAS


def _newest(spark: SparkSession, folder: str) -> int:
    versions = sorted((int(name[1:]) for name in children(spark, folder) if name[:1] == "v" and name[1:].isdigit()), reverse=True)
    return next((version for version in versions if exists(spark, f"{folder}/v{version}/_SUCCESS")), 0)


def read_stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The newest complete state of a library table under ``root``; empty before the first."""
    folder, schema = f"{root.rstrip('/')}/{table}", TABLE_SCHEMAS[table]
    version = _newest(spark, folder)
    return spark.read.schema(schema).parquet(f"{folder}/v{version}") if version else spark.createDataFrame([], schema)


def store(rows: DataFrame, root: str, table: str) -> None:
    """Store ``rows`` as the next state of the table."""
    folder = f"{root.rstrip('/')}/{table}"
    rows.select(*TABLE_SCHEMAS[table].names).write.mode("overwrite").parquet(f"{folder}/v{_newest(rows.sparkSession, folder) + 1}")


def refresh(changes: DataFrame, root: str, table: str, key: str = "id") -> DataFrame:
    """Replace stored rows by changed ones with the same key, add the new ones, and store the result as the next state.

    Changed rows with equal keys are copies of each other. Returns one row: how many keys were ``inserted`` and
    ``updated``, and how many others are ``unchanged``. Applying the same changes again leaves the table as it is.
    """
    spark = changes.sparkSession
    old, changed = read_stored(spark, root, table), changes.dropDuplicates([key])
    store(old.join(changed.select(key), key, "left_anti").unionByName(changed), root, table)
    ids = (old.select(key, F.lit(True).alias("stored"), F.lit(False).alias("new"))
           .unionByName(changed.select(key, F.lit(False).alias("stored"), F.lit(True).alias("new")))
           .groupBy(key).agg(F.bool_or("stored").alias("stored"), F.bool_or("new").alias("new")))
    new, stored = F.col("new"), F.col("stored")
    return ids.agg(F.count_if(new & ~stored).alias("inserted"), F.count_if(new & stored).alias("updated"), F.count_if(~new).alias("unchanged"))


def differing_keys(left: DataFrame, right: DataFrame, key: str = "id") -> DataFrame:
    """Keys whose row is missing on one side or differs in any column; nulls equal each other."""
    side = lambda frame, name: frame.select(key, F.lit(name).alias("side"), F.struct(*sorted(frame.columns)).alias("row"))
    spread = [F.struct(F.min(c).alias("low"), F.max(c).alias("high")).alias(c) for c in ("side", "row")]
    both = side(left, "left").unionByName(side(right, "right")).groupBy(key).agg(*spread)
    return both.where((F.col("side.low") == F.col("side.high")) | ~F.col("row.low").eqNullSafe(F.col("row.high"))).select(key)
