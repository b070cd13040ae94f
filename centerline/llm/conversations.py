"""Collapsing logged snapshots of growing conversations, then rendering them.

Chat logs often hold a conversation many times, once after each turn. Every
turn gets a rolling hash of the conversation up to it. A conversation whose
last hash is an inner hash of another one is a snapshot of it and goes; of
equal conversations the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

#: A rendered turn: role and text take the places of {role} and {text}.
TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with their place and the hash of all up to it.

    Places count from 1 in the order of turn, then role and text. The hash
    combines two 64-bit hashes of each turn with its place, so order matters.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = ["place", F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    return (turns.select("conv_id", "turn", "role", "text").withColumn("place", F.row_number().over(order))
            .withColumn("prefix", F.bit_xor(F.xxhash64(*parts)).over(so_far))
            .withColumn("prefix2", F.bit_xor(F.xxhash64(F.lit(1), *parts)).over(so_far)))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns, with place, of the conversations that no other one continues or repeats."""
    placed = turn_prefixes(turns)
    last = Window.partitionBy("conv_id")
    placed = placed.withColumn("turns", F.max("place").over(last))
    key = ["place", "prefix", "prefix2"]
    whole = (placed.where("place = turns").groupBy(*key)
             .agg(F.min_by("conv_id", F.coalesce("conv_id", F.lit(2**63 - 1))).alias("conv_id")))
    inner = placed.where("place < turns").select(*key).distinct()
    kept = whole.join(inner, key, "left_anti").select(F.col("conv_id").alias("_kept"))
    return placed.join(kept, F.col("conv_id").eqNullSafe(F.col("_kept")), "left_semi") \
        .select("conv_id", "place", "turns", "role", "text")


def render_conversations(turns: DataFrame, template: str = TURN) -> DataFrame:
    """(conv_id, n_turns, rendered): each maximal conversation as one training text.

    Null roles and texts are rendered as empty ones; turns without a
    conversation id form one conversation; repeated rows are turns of their
    own; other columns are not read.
    """
    before, rest = template.split("{role}")
    between, after = rest.split("{text}")
    text = F.concat(F.lit(before), F.coalesce("role", F.lit("")), F.lit(between),
                    F.coalesce("text", F.lit("")), F.lit(after))
    return (maximal_conversations(turns).groupBy("conv_id")
            .agg(F.count(F.lit(1)).alias("n_turns"),
                 F.array_sort(F.collect_list(F.struct("place", text.alias("text")))).alias("_turns"))
            .select("conv_id", "n_turns", F.array_join(F.col("_turns.text"), "").alias("rendered")))
