"""Preference pairs as one prompt and two masked completions.

A chosen and a rejected conversation usually begin with the same turns.  These
become the prompt, rendered once; what follows becomes two completions, in which
only the assistant's words are to be learned.  Everything is built from
DataFrame functions, row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def gather_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns`` from rows ``conv_id, turn, role, text``, in turn order.

    Repeated rows count once; rows without ``conv_id`` or ``turn`` belong to no
    conversation.  Of different rows for one turn all are kept, by role and text.
    """
    turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    rows = conversations.dropna(subset=["conv_id", "turn"])
    return rows.groupBy("conv_id").agg(
        F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )


def common_turns(a: Column, b: Column) -> Column:
    """Number of equal turns at the start of both conversations."""
    shorter = F.least(F.size(a), F.size(b))
    numbers = F.when(shorter > 0, F.sequence(F.lit(0), shorter - 1)).otherwise(F.array().cast("array<int>"))
    differing = F.filter(numbers, lambda i: ~F.get(a, i).eqNullSafe(F.get(b, i)))
    return F.coalesce(F.get(differing, F.lit(0)), shorter)


def inert(text: Column) -> Column:
    """Text in which turn markers can't be mistaken for real ones."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def segments(turns: Column, learned_role: str) -> Column:
    """Rendered turns as pieces of text, each with whether it is to be learned."""

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(OPEN), inert(turn["role"]), F.lit("\n"))
        body = F.concat(inert(turn["text"]), F.lit(CLOSE))
        learned = turn["role"].eqNullSafe(F.lit(learned_role))
        parts = ((head, F.lit(False)), (body, learned), (F.lit("\n"), F.lit(False)))
        return F.array(*(F.struct(t.alias("text"), m.alias("learned")) for t, m in parts))

    return F.flatten(F.transform(turns, pieces))


def format_preferences(pairs: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Render preference pairs for training.

    ``pairs`` has ``pair_id`` and the conversations ``chosen`` and ``rejected``, arrays
    of ``role`` and ``text``.  Returns for every row, repeated ones too:
    ``pair_id``, ``n_common`` (turns in the prompt), ``prompt``, the completions
    ``chosen`` and ``rejected`` as arrays of ``text`` and ``learned``, and
    ``complete``: whether both hold something to learn.  Joined, the prompt and a
    completion's texts are the whole conversation.  Null conversations count as
    empty, null texts as empty texts; equal conversations have empty completions.
    Other columns are left out.
    """
    empty = F.array().cast(TURNS)
    sides = {side: F.coalesce(F.col(side).cast(TURNS), empty) for side in ("chosen", "rejected")}
    rows = pairs.select("pair_id", *(turns.alias(side) for side, turns in sides.items()))
    rows = rows.withColumn("n_common", common_turns(F.col("chosen"), F.col("rejected")))
    prompt = segments(F.slice("chosen", F.lit(1), F.col("n_common")), learned_role)
    rest = {
        side: segments(F.slice(side, F.col("n_common") + 1, F.size(side)), learned_role)
        for side in ("chosen", "rejected")
    }
    formatted = rows.select(
        "pair_id", "n_common",
        F.array_join(prompt["text"], "").alias("prompt"),
        *(completion.alias(side) for side, completion in rest.items()),
    )
    learns = [F.exists(side, lambda piece: piece["learned"]) for side in ("chosen", "rejected")]
    return formatted.withColumn("complete", learns[0] & learns[1])
