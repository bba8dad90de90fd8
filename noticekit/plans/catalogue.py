"""Catalogue jobs: titles, MARC fields, shelving locations and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noticekit import params
from noticekit.functions import marc
from noticekit.functions.text import sanitize_field
from noticekit.functions.time import ts_lit
from noticekit.operators import holds as H
from noticekit.operators.common import distinct_by_id
from noticekit.sources.snapshot import LibrarySnapshot


def loan_title_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loan resolved to its item barcode, call number, record and title."""
    snap = LibrarySnapshot(spark, tables_dir)
    loans = distinct_by_id(snap.circulation.select("id", "target_copy"))
    copies = snap.asset_copy.select(F.col("id").alias("target_copy"), F.col("barcode").alias("item_barcode"),
                                    F.col("call_number").alias("cn_id"))
    cns = snap.call_number.select(F.col("id").alias("cn_id"), F.col("label").alias("call_number_label"), "record")
    bibs = snap.bib_record.select(F.col("id").alias("record"), "title")
    rows = (loans.join(copies, "target_copy", "left").join(cns, "cn_id", "left").join(bibs, "record", "left"))
    return rows.select(F.col("id").alias("circ_id"), "item_barcode", "call_number_label", "record", "title")


def marc_fields(bibs: DataFrame) -> DataFrame:
    """(id, marc_title, marc_author) of MARC records."""
    return bibs.select("id", marc.marc_title_author("marc").alias("fields")).select("id", "fields.*")


def marc_title_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and main author of every bibliographic record's MARC XML."""
    return marc_fields(LibrarySnapshot(spark, tables_dir).bib_record.select("id", "marc"))


def most_populous_locations(copies: DataFrame) -> DataFrame:
    """(call_number, location, copies): the location with most non-deleted copies of each
    call number, ties to the lowest location id. Two aggregations, no window."""
    counted = (copies.where(F.col("deleted") == F.lit(False))
               .groupBy("call_number", "location").agg(F.count("*").alias("copies")))
    best = counted.groupBy("call_number").agg(
        F.max(F.struct(F.col("copies"), (-F.col("location")).alias("neg_location"))).alias("best"))
    return best.select("call_number", (-F.col("best.neg_location")).alias("location"),
                       F.col("best.copies").alias("copies"))


def most_populous_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each call number, the shelving location holding most of its copies."""
    return most_populous_locations(LibrarySnapshot(spark, tables_dir).asset_copy)


def feed_field_sanitize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue titles cleaned the way every feed field is cleaned before export."""
    bibs = LibrarySnapshot(spark, tables_dir).bib_record
    return bibs.select("id", sanitize_field(F.col("title")).alias("clean_title"))


def _active_title_holds(snap: LibrarySnapshot, as_of) -> DataFrame:
    holds = snap.hold_request.select("id", "hold_type", "target", "cancel_time", "fulfillment_time", "expire_time")
    return (H.title_holds_active(holds, ts_lit(as_of))
            .groupBy(F.col("target").alias("record"))
            .agg(F.count_distinct("id").alias("active_holds")))


def top_held_records(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` records with the most active title holds (ties by record id)."""
    snap = LibrarySnapshot(spark, tables_dir)
    top = _active_title_holds(snap, as_of).orderBy(F.desc("active_holds"), F.asc("record")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("active_holds"), F.asc("record"))).cast("int"))
    titles = snap.bib_record.select(F.col("id").alias("record"), "title")
    return ranked.join(titles, "record", "left").select("rank", "record", "active_holds", "title")


def hold_copy_ratio(spark: SparkSession, tables_dir: str, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """Active title holds per non-deleted copy of each held record."""
    snap = LibrarySnapshot(spark, tables_dir)
    held = _active_title_holds(snap, as_of)
    held_cns = (snap.call_number.select(F.col("id").alias("cn_id"), "record")
                .join(held.select("record"), "record", "left_semi"))
    copies = (snap.asset_copy.where(F.col("deleted") == F.lit(False)).select("id", F.col("call_number").alias("cn_id"))
              .join(held_cns, "cn_id")
              .groupBy("record").agg(F.count_distinct("id").alias("copies")))
    rows = held.join(copies, "record", "left").withColumn("copies", F.coalesce(F.col("copies"), F.lit(0)).cast("long"))
    return rows.select("record", "active_holds", "copies",
                       F.when(F.col("copies") > 0, F.col("active_holds") / F.col("copies")).cast("double").alias("ratio"))
