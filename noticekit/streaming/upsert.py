"""Upserts of micro-batch results as an append-only change log.

Plain Parquet has no MERGE. Each batch's rows (a streaming aggregate in update mode gives
the complete current value of every key it changed) are written as the partition
``_batch=<id>``: the cost of a batch is the size of the batch, and a batch re-run after a
failure replaces exactly its own partition. The current table is the newest row per key,
taken with an aggregation that combines partially before its shuffle. ``compact`` writes
that current table to a new folder, to start a fresh log from.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


def _columns(schema: str) -> list[str]:
    return [f.strip().split(" ")[0] for f in schema.split(",")]


def upsert(batch: DataFrame, path: str, batch_id: int, schema: str) -> None:
    """Append one micro-batch's rows to the change log at ``path``."""
    rows = batch.select(*_columns(schema)).withColumn(BATCH, F.lit(batch_id).cast("long"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All logged rows with their batch id, or an empty frame before the first batch."""
    try:
        return spark.read.schema(f"{schema}, {BATCH} long").parquet(path)
    except Exception:
        return spark.createDataFrame([], f"{schema}, {BATCH} long")


def read_upserted(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The current table: for each key, the row of its newest batch."""
    values = [c for c in _columns(schema) if c not in keys]
    log = read_log(spark, path, schema)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def compact(spark: SparkSession, path: str, schema: str, keys: Sequence[str], out_path: str) -> None:
    """Write the current table to ``out_path`` (a new folder) as a single log batch."""
    current = read_upserted(spark, path, schema, keys)
    upsert(current, out_path, 0, schema)
