"""Patrons, their cards and their notification settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticekit import params
from noticekit.functions.text import json_text, normalize_phone
from noticekit.operators.common import distinct_by_id


def live_patrons(usr: DataFrame) -> DataFrame:
    """Patrons whose ``deleted`` flag is false; a null flag is not live."""
    return usr.where(F.col("deleted") == F.lit(False))


def sms_flags(settings: DataFrame) -> DataFrame:
    """(usr, has_sms_number, sms_channel) for every patron with either setting.

    One aggregation replaces two EXISTS tests; repeated rows change nothing. Only the two
    setting names are read, so the long layout values never leave the scan.
    """
    wanted = settings.where(F.col("name").isin(params.SMS_NUMBER_SETTING, params.HOLD_NOTIFY_SETTING))
    return (wanted.groupBy("usr")
            .agg(F.bool_or(F.col("name") == params.SMS_NUMBER_SETTING).alias("has_sms_number"),
                 F.coalesce(F.bool_or((F.col("name") == params.HOLD_NOTIFY_SETTING)
                                      & F.col("value").ilike("%sms%")), F.lit(False)).alias("sms_channel")))


def sms_opted_ids(settings: DataFrame) -> DataFrame:
    """Ids of patrons with an SMS number on file and SMS among their hold channels."""
    flags = sms_flags(settings)
    return flags.where(F.col("has_sms_number") & F.col("sms_channel")).select("usr")


def sms_opted_patrons(usr: DataFrame, settings: DataFrame) -> DataFrame:
    """(usr, home_ou) of live patrons opted in to SMS notices."""
    opted = sms_opted_ids(settings)
    live = live_patrons(usr).select("id", "home_ou")
    return (live.join(opted, live["id"] == opted["usr"], "left_semi")
            .select(F.col("id").alias("usr"), "home_ou"))


def current_card(usr: DataFrame, card: DataFrame, how: str = "inner") -> DataFrame:
    """Patrons with the card ``usr.card`` names: adds card_owner and patron_barcode."""
    cards = card.select(F.col("id").alias("card_id"), F.col("usr").alias("card_owner"),
                        F.col("barcode").alias("patron_barcode"))
    return usr.join(cards, usr["card"] == cards["card_id"], how).drop("card_id")


def notice_patrons(usr: DataFrame, card: DataFrame, settings: DataFrame) -> DataFrame:
    """Patrons every SMS feed may address: live, opted in, with an existing current card.

    Columns: usr, home_ou, locale, patron_barcode.
    """
    live = live_patrons(usr).select("id", "card", "home_ou", "locale")
    opted = sms_opted_ids(settings)
    gated = live.join(opted, live["id"] == opted["usr"], "left_semi")
    with_card = current_card(gated, card)
    return with_card.select(F.col("id").alias("usr"), "home_ou", "locale", "patron_barcode")


def sms_number_rows(settings: DataFrame) -> DataFrame:
    """Distinct SMS-number setting rows: (setting_id, usr, value)."""
    rows = settings.where(F.col("name") == params.SMS_NUMBER_SETTING).select("id", "usr", "value")
    return distinct_by_id(rows).withColumnRenamed("id", "setting_id")


def setting_value(usr: DataFrame, settings: DataFrame, name: str) -> DataFrame:
    """(usr, value): the named setting of every patron, from its lowest-id row, JSON-decoded
    when it holds a JSON string; null when the patron has no such row."""
    rows = settings.where(F.col("name") == name)
    first = rows.groupBy("usr").agg(F.min_by("value", "id").alias("raw"))
    return (usr.select(F.col("id").alias("usr"))
            .join(first, "usr", "left")
            .select("usr", json_text(F.col("raw")).alias("value")))


def normalized_sms_numbers(settings: DataFrame) -> DataFrame:
    """(setting_id, usr, phone) for each distinct SMS-number row."""
    return sms_number_rows(settings).select("setting_id", "usr", normalize_phone(F.col("value")).alias("phone"))
