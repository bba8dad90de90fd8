"""Snapshot loading and validation."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticekit.session import new_work_dir
from noticekit.sources.paths import exists
from noticekit.sources.schemas import LIBRARY_TABLES, TABLE_SCHEMAS
from noticekit.sources.snapshot import LibrarySnapshot, read_table

# (source table, column, referenced table): the foreign keys checked by the audit.
REFERENCES = [
    ("usr", "card", "card"),
    ("usr", "home_ou", "org_unit"),
    ("circulation", "circ_lib", "org_unit"),
    ("hold_request", "pickup_lib", "org_unit"),
    ("asset_copy", "circ_lib", "org_unit"),
    ("card", "usr", "usr"),
    ("usr_setting", "usr", "usr"),
    ("standing_penalty", "usr", "usr"),
    ("circulation", "usr", "usr"),
    ("hold_request", "usr", "usr"),
    ("circulation", "target_copy", "asset_copy"),
    ("hold_request", "current_copy", "asset_copy"),
    ("hold_copy_map", "target_copy", "asset_copy"),
    ("circulation", "parent_circ", "circulation"),
    ("hold_copy_map", "hold", "hold_request"),
    ("asset_copy", "call_number", "call_number"),
]


def _committed(spark: SparkSession, path: str) -> bool:
    """A table folder is committed once Spark has marked its write as complete."""
    return exists(spark, f"{path}/_SUCCESS")


def load_snapshot(spark: SparkSession, source_dir: str, snapshot_root: str, loaded_at: datetime | None = None,
                  tables=LIBRARY_TABLES) -> DataFrame:
    """Validate each raw table, drop identical repeated rows and write it as
    ``<snapshot_root>/<stamp>/<table>.parquet``.

    Tables already committed under the same stamp are skipped, so a restarted load
    completes only the rest; writes overwrite, so a rerun never appends. Returns one row
    of load figures per table.
    """
    loaded_at = loaded_at or datetime.now(timezone.utc)
    target = f"{snapshot_root.rstrip('/')}/{loaded_at.strftime('%Y%m%dT%H%M%SZ')}"
    stats = []
    for name in tables:
        raw = read_table(spark, source_dir, name, validate=True)
        out = f"{target}/{name}.parquet"
        if not _committed(spark, out):
            unique = raw.distinct()
            if name in CLUSTER_COLUMNS:
                unique = unique.sortWithinPartitions(CLUSTER_COLUMNS[name])
            unique.write.mode("overwrite").parquet(out)
        written = spark.read.parquet(out)
        key = TABLE_SCHEMAS[name].fields[0].name
        read_fig = raw.agg(F.count("*").alias("rows_read"),
                           F.count(F.when(F.col(key).isNull(), True)).alias("null_keys"))
        per_key = written.groupBy(key).agg(F.count("*").alias("n"))
        written_fig = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows_written"),
                                  F.count(F.when(F.col(key).isNotNull() & (F.col("n") > 1), True)).alias("duplicate_ids"))
        none = F.lit(None).cast("long")
        stats.append(
            read_fig.select(F.lit(name).alias("table_name"), "rows_read", none.alias("rows_written"),
                            none.alias("duplicate_ids"), "null_keys")
            .unionByName(written_fig.select(F.lit(name).alias("table_name"), none.alias("rows_read"),
                                            "rows_written", "duplicate_ids", none.alias("null_keys"))))
    result = stats[0]
    for part in stats[1:]:
        result = result.unionByName(part)
    return result.groupBy("table_name").agg(
        *[F.max(c).cast("long").alias(c) for c in ("rows_read", "rows_written", "duplicate_ids", "null_keys")])


def source_snapshot_load(spark: SparkSession, tables_dir: str, snapshot_root: str | None = None, loaded_at: datetime | None = None) -> DataFrame:
    """Load the raw library tables into a snapshot and report per-table figures.

    To complete a load that stopped, give its ``snapshot_root`` and ``loaded_at`` again; tables already written stay.
    """
    return load_snapshot(spark, tables_dir, snapshot_root or new_work_dir(spark, "snapshots"), loaded_at)


# Columns each snapshot table is sorted by within its files. The feeds filter loans on
# due_date and holds on shelf_time; sorted files give Parquet row groups narrow ranges of
# these columns, so the pushed-down filters skip most row groups.
CLUSTER_COLUMNS = {"circulation": "due_date", "hold_request": "shelf_time", "usr_setting": "name"}


def _references_of(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` once per checked reference that is not null, with the column's name, its target table and its value."""
    refs = [F.struct(F.lit(c).alias("failed_column"), F.lit(t).alias("target"), F.col(c).cast("long").alias("value"))
            for s, c, t in REFERENCES if s == table]
    return rows.withColumn("_ref", F.explode(F.array(*refs))).where("_ref.value is not null")


def _dangling_values(snap: LibrarySnapshot, tables: list[str]) -> DataFrame:
    """Referenced ids that their target table lacks, as (target, value).

    Each id is looked up once however many rows name it, so a busy copy or library makes no large group.
    """
    named = [_references_of(snap.table(t), t).select("_ref.target", "_ref.value").distinct() for t in tables]
    known = [snap.table(t).select(F.lit(t).alias("target"), F.col("id").cast("long").alias("value"))
             for t in dict.fromkeys(t for _, _, t in REFERENCES)]
    union = DataFrame.unionByName
    return reduce(union, named).distinct().join(reduce(union, known), ["target", "value"], "left_anti")


def dangling_reference_audit(spark: SparkSession, tables_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Count, per checked reference, rows naming no row of the referenced table; null references name nothing.

    The failing rows are also written to ``quarantine_root`` (a fresh folder by default), one folder per source
    table, once for each failing column, which ``failed_column`` names. Repeated rows count once. The source tables
    are left unchanged.
    """
    snap = LibrarySnapshot(spark, tables_dir)
    quarantine_root = (quarantine_root or new_work_dir(spark, "quarantine")).rstrip("/")
    tables = list(dict.fromkeys(table for table, _, _ in REFERENCES))
    missing_path = f"{quarantine_root}/missing_ids"
    _dangling_values(snap, tables).write.parquet(missing_path)
    missing = spark.read.schema("target string, value long").parquet(missing_path)
    parts = []
    for table in tables:
        rows = snap.table(table)
        bad = (_references_of(rows, table)
               .join(missing, (F.col("_ref.target") == missing["target"]) & (F.col("_ref.value") == missing["value"]), "left_semi")
               .select(*rows.columns, "_ref.failed_column")
               .dropDuplicates([rows.columns[0], "failed_column"]))
        bad.write.parquet(f"{quarantine_root}/{table}")
        # Counted from what was set aside, so the source is not read again.
        columns = [c for s, c, _ in REFERENCES if s == table]
        counts = spark.read.schema(bad.schema).parquet(f"{quarantine_root}/{table}").agg(
            *[F.count_if(F.col("failed_column") == c).alias(c) for c in columns])
        parts.append(counts.select(F.lit(table).alias("table_name"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("dangling_rows")) for c in columns])).alias("r"))
            .select("table_name", "r.column_name", "r.dangling_rows"))
    return reduce(DataFrame.unionByName, parts)
