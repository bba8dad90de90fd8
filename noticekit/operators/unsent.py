"""Why a hold or loan that is due for a notice gets none.

The feeds drop rows by inner joins and filters. Here every gate is a left join that leaves a flag, so that a row can
show all the gates that it fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticekit.operators import patrons as P
from noticekit.sources.snapshot import LibrarySnapshot

GATED = "feed string, id bigint, usr bigint, copy bigint, pickup_lib bigint"


def gate_failures(snap: LibrarySnapshot, candidates: DataFrame) -> DataFrame:
    """Candidates (``GATED`` columns; ``feed`` is hold, courtesy or overdue) that fail a gate, with all their ``reasons`` in order.

    patron: no such patron, or not known to be live; card: the patron's current card does not exist; number: no SMS
    number on file; channel: holds are not notified by SMS; item: the copy or its call number is missing; title: the item's
    record is missing or untitled (due-soon notices need none); pickup: the pickup library does not exist (holds only).
    """
    patrons = candidates.select("usr").distinct()
    accounts = (P.current_card(snap.usr.join(patrons.withColumnRenamed("usr", "id"), "id", "left_semi").select("id", "card", "deleted"), snap.card, "left")
                .select(F.col("id").alias("usr"), (F.col("deleted") == F.lit(False)).alias("live"), F.col("patron_barcode").isNotNull().alias("has_card")))
    settings = P.sms_flags(snap.usr_setting.join(patrons, "usr", "left_semi"))
    copies = snap.asset_copy.select(F.col("id").alias("copy"), F.col("call_number").alias("volume"))
    volumes = snap.call_number.select(F.col("id").alias("volume"), "record", F.lit(True).alias("has_item"))
    titled = snap.bib_record.where(F.col("title").isNotNull()).select(F.col("id").alias("record"), F.lit(True).alias("has_title"))
    pickup = snap.dim(snap.org_unit.select(F.col("id").alias("pickup_lib"), F.lit(True).alias("has_pickup")))
    rows = (candidates.join(accounts, "usr", "left").join(settings, "usr", "left").join(copies, "copy", "left")
            .join(volumes, "volume", "left").join(titled, "record", "left").join(pickup, "pickup_lib", "left"))

    def lacks(flag: str):
        return ~F.coalesce(F.col(flag), F.lit(False))

    gates = {"patron": lacks("live"), "card": lacks("has_card"), "number": lacks("has_sms_number"), "channel": lacks("sms_channel"),
             "item": lacks("has_item"), "title": ~lacks("has_item") & lacks("has_title") & (F.col("feed") != "courtesy"),
             "pickup": lacks("has_pickup") & (F.col("feed") == "hold")}
    failed = F.filter(F.array(*[F.when(fails, F.lit(reason)) for reason, fails in gates.items()]), lambda reason: reason.isNotNull())
    return rows.withColumn("reasons", failed).where(F.size("reasons") > 0).select("feed", "id", "usr", "reasons")
