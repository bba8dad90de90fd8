"""Dated archive of feed extracts, partitioned by feed, library scope and run stamp, and folders of the newest feed files.

Writes use dynamic partition overwrite: a rerun with the same stamp replaces exactly its
own partition and leaves every other partition intact.
"""

from __future__ import annotations

from datetime import datetime
from hashlib import blake2b
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noticekit.functions.time import as_utc
from noticekit.sinks.feed_file import in_order
from noticekit.sources.paths import children

EVERY_LIBRARY = "all"
STAMP_FORMAT = "yyyy-MM-dd_HHmm"


def run_stamp(ts: datetime) -> str:
    return as_utc(ts).strftime("%Y-%m-%d_%H%M")


def run_stamp_col(ts: Column) -> Column:
    return F.date_format(ts, STAMP_FORMAT)


def scope_label(ids: Iterable[int] | None) -> str:
    """Folder name of a library scope: ``all`` for none, else a checksum of its unit ids."""
    return blake2b(",".join(map(str, sorted(set(ids)))).encode(), digest_size=8).hexdigest() if ids else EVERY_LIBRARY


def archive_feed(rows: DataFrame, root: str, feed: str, stamp: Column | str, scope: str = EVERY_LIBRARY) -> None:
    """Archive ``rows`` as the partition (feed, scope, run_stamp) under ``root``.

    ``stamp`` is a literal stamp or a column, so one write can archive many run instants.
    """
    if isinstance(stamp, str):
        # Written as one partition, so that a rerun without rows replaces earlier ones too.
        rows.write.mode("overwrite").parquet(f"{root.rstrip('/')}/feed={feed}/scope={scope}/run_stamp={stamp}")
        return
    tagged = rows.select(F.lit(feed).alias("feed"), F.lit(scope).alias("scope"), stamp.alias("run_stamp"), *rows.columns)
    # Rows of one instant meet in one task, or in several if they are many, so each instant gets few files.
    (tagged.hint("rebalance", "run_stamp").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed", "scope", "run_stamp").parquet(root))


def read_archive(spark: SparkSession, root: str, schema, scope: str = EVERY_LIBRARY) -> DataFrame:
    """Read one scope's archive back: feed, run_stamp and the columns of ``schema``."""
    full = f"feed string, scope string, run_stamp string, {schema}"
    data = spark.read.schema(full).option("basePath", root).parquet(root).where(F.col("scope") == scope)
    return data.select("feed", "run_stamp", *[c for c in data.columns if c not in ("feed", "scope", "run_stamp")])


def pending_instants(spark: SparkSession, root: str, feed: str, instants: Iterable[datetime], scope: str = EVERY_LIBRARY) -> list[datetime]:
    """Instants of a backfill that have no archive partition yet, for restarts."""
    archived = set(children(spark, f"{root.rstrip('/')}/feed={feed}/scope={scope}"))
    return [t for t in instants if f"run_stamp={run_stamp(t)}" not in archived]


def keep_newest_file(lines: DataFrame, root: str, name: str, keep: int) -> None:
    """Put a copy of a feed file into the folder ``root``, which keeps the ``keep`` newest files by name.

    The folder has ``keep`` places. A file goes where it was before, else to a free place, else to that of the oldest
    file, which it replaces; a file older than all of them is not kept. A place whose writing was stopped is free.
    """
    held = files_kept(lines.sparkSession, root)
    free = [place for place in range(keep) if place not in held]
    own = [place for place, other in held.items() if other == name]
    if own or free:
        place = (own or free)[0]
    else:
        place = min(held, key=held.get)
        if name < held[place]:
            return
    in_order(lines).select(F.lit(name).alias("file_name"), "line").write.mode("overwrite").partitionBy("file_name").text(f"{root}/{place}")


def files_kept(spark: SparkSession, root: str) -> dict[int, str]:
    """Place and name of each file that the folder keeps."""
    held = {}
    for place in children(spark, root):
        inside = children(spark, f"{root}/{place}")
        if "_SUCCESS" in inside:
            held |= {int(place): name.removeprefix("file_name=") for name in inside if name.startswith("file_name=")}
    return held
