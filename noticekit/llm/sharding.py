"""Rendezvous sharding: every record goes to the shard that scores highest for its key.

A shard's score depends only on the record's key, the shard's number and its weight, so
adding a shard moves just the records that the new shard wins, and no table of
assignments is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a shard are numbered within lanes, so no task sorts a whole shard.
LANES = 1024


def rendezvous_shard(keys: Sequence[str], weights: Sequence[float]) -> Column:
    """Number of the shard that wins the record with these key columns.

    Shard ``i`` draws a uniform number from the hash of the keys and ``i`` and scores
    ``weight / -ln(draw)``: it wins a share of records in proportion to its weight.
    """
    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(*keys, F.lit(shard)), 11).cast("double")
        return F.struct((F.lit(float(weight)) / -F.log((bits + 0.5) / float(2**53))).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(i, w) for i, w in enumerate(weights)]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def assign_shards(records: DataFrame, keys: Sequence[str], weights: Sequence[float],
                  grown_weights: Sequence[float] | None = None) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, the record's gapless place in its shard from 0.

    With ``grown_weights`` (the weights with more shards) ``grown_shard`` tells where the
    record would go then. Slots follow the keys within hash lanes; records with equal keys
    get neighbouring slots in any order. Null keys are hashed like any value, an empty
    table stays empty, and columns of those names in ``records`` are replaced.
    """
    placed = records.drop("shard", "slot", "grown_shard", "_lane", "_before").withColumns({
        "shard": rendezvous_shard(keys, weights),
        "_lane": F.pmod(F.xxhash64(*keys, F.lit("lane")), F.lit(LANES)).cast("int")})
    if grown_weights is not None:
        placed = placed.withColumn("grown_shard", rendezvous_shard(keys, grown_weights))
    # At most shards x LANES rows: small whatever the number of records.
    sizes = placed.groupBy("shard", "_lane").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "_lane", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    in_lane = Window.partitionBy("shard", "_lane").orderBy(*keys)
    return (placed.withColumn("slot", F.row_number().over(in_lane).cast("long"))
            .join(F.broadcast(offsets), ["shard", "_lane"])
            .withColumn("slot", F.col("slot") + F.col("_before") - 1)
            .drop("_lane", "_before"))


def write_shards(records: DataFrame, path: str, keys: Sequence[str], weights: Sequence[float]) -> None:
    """Write ``records`` as Parquet, one folder ``shard=<n>`` per shard; fails if ``path`` exists."""
    (records.withColumn("shard", rendezvous_shard(keys, weights))
     .write.partitionBy("shard").parquet(path, mode="errorifexists"))


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Place documents by ``doc_id`` into equal shards, with what each adds to its shard.

    ``size`` is the text's UTF-8 bytes plus 1 and ``text_crc32`` its checksum; a null text
    counts as an empty one. ``law`` names what decides the shard: the key alone.
    """
    rows = documents.select(
        # The hash of a number depends on its type, and the place must not.
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"))
    return assign_shards(rows, ["doc_id"], [1.0] * shards, [1.0] * (shards + 1)).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
