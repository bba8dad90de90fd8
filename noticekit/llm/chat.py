"""Collapse logged conversation snapshots and render the conversations that remain.

Chat logs often store a conversation again after every turn. A snapshot whose turns open a
longer conversation adds nothing, so only maximal conversations are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Turns rendered into one row; longer conversations continue in further parts.
TURNS_PER_PART = 2000

_KEY = ["length", "h1", "h2"]

_START, _END = "<|im_start|>", "<|im_end|>"


def _harmless(text: Column) -> Column:
    """``text`` with a space inside each turn mark that it holds, so that it can neither end nor open a turn."""
    for mark in (_START, _END):
        text = F.replace(text, F.lit(mark), F.lit(mark.replace("<|", "< |")))
    return text


def _low_bits(column: Column) -> Column:
    # 40 bits each: sums over up to eight million turns cannot overflow.
    return F.shiftrightunsigned(column, 24)


def turn_prefixes(conversations: DataFrame) -> DataFrame:
    """Each turn with its place in the conversation and the hash of all turns up to it.

    The hash is a running sum over turns, each hashed with its place, role and text.
    Turns are ordered by ``turn``, ties by role and text hash; repeated rows count once. A null
    role or text differs from an empty one.
    """
    turns = conversations.select(
        "conv_id", "turn", "role",
        F.xxhash64(F.isnull("role"), "role", F.isnull("text"), "text", F.lit(1)).alias("t1"),
        F.xxhash64(F.lit(2), F.isnull("text"), "text", F.isnull("role"), "role").alias("t2"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "t1", "t2")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    whole = F.struct("turn", "role", "t1", "t2")
    once = turns.withColumn("repeat", whole.eqNullSafe(F.lag(whole).over(order))).where(~F.coalesce("repeat", F.lit(False)))
    return (once.withColumns({"length": F.row_number().over(order).cast("long"), "last": F.lead("t1").over(order).isNull()})
            .withColumns({name: F.sum(_low_bits(F.xxhash64("length", source))).over(running)
                          for name, source in (("h1", "t1"), ("h2", "t2"))}))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``length`` and ``copies`` of the conversations that open no longer one.

    Of equal conversations the one with the smallest id stays; ``copies`` counts them.
    """
    prefixes = turn_prefixes(conversations)
    finished = (prefixes.where("last").groupBy(*_KEY)
                .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies")))
    continued = prefixes.where(~F.col("last")).select(*_KEY).distinct()
    return finished.join(continued, _KEY, "left_anti").select("conv_id", "length", "copies")


def render_conversations(conversations: DataFrame) -> DataFrame:
    """Maximal conversations as chat-markup text.

    Returns ``conv_id``, ``part``, ``n_turns`` (in this part), ``copies`` and ``text``: one
    row per conversation, and a further part for every 2,000 turns, so a very long
    conversation is never one value. A null role renders as ``user``, a null text as empty; turn
    marks inside a role or text get a space after ``<``. Rows
    without ``conv_id`` belong to no conversation and are left out.
    """
    known = conversations.select("conv_id", "turn", "role", "text").where(F.col("conv_id").isNotNull())
    kept = maximal_conversations(known)
    key = ["conv_id", "turn", "role_key", "t1"]
    places = (turn_prefixes(known)
              .select("conv_id", F.struct("turn").alias("turn"), F.struct("role").alias("role_key"), "t1", "length"))
    texts = (known.withColumn("t1", F.xxhash64(F.isnull("role"), "role", F.isnull("text"), "text", F.lit(1)))
             .select("conv_id", F.struct("turn").alias("turn"), F.struct("role").alias("role_key"), "t1", "role", "text")
             .join(kept.select("conv_id", "copies"), "conv_id"))
    turn = F.concat(F.lit(_START), _harmless(F.coalesce("role", F.lit("user"))), F.lit("\n"),
                    _harmless(F.coalesce("text", F.lit(""))), F.lit(_END + "\n"))
    # Equal keys hold equal turns, so any one row of a repeated turn will do.
    return (texts.join(places, key)
            .groupBy("conv_id", F.floor((F.col("length") - 1) / TURNS_PER_PART).cast("int").alias("part"))
            .agg(F.array_sort(F.collect_set(F.struct("length", turn.alias("turn")))).alias("turns"), F.first("copies").alias("copies"))
            .select("conv_id", "part", F.size("turns").alias("n_turns"), "copies",
                    F.array_join(F.col("turns.turn"), "").alias("text")))
