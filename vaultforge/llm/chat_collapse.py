"""Keep only the longest snapshot of each logged conversation, then render it.

Chat logs often store a conversation anew after every turn, so most stored
conversations are the beginning of a longer one.  Every turn gets a rolling
hash of the turns up to it.  A conversation whose last hash is the hash of an
earlier turn somewhere else continues there and is dropped by an anti-join;
of equal conversations the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultforge.llm.tables import stored

START, END = "<|im_start|>", "<|im_end|>"
#: Turn numbers to a part: windows and rendered strings never span more.
TURNS_PER_PART = 4096


def _part(turn: Column) -> Column:
    """Turns without a number come after all numbered ones."""
    return F.coalesce(F.floor(turn / TURNS_PER_PART), F.lit(2**62))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id, length, hash1, hash2, is_last`` for every prefix of every conversation.

    Turns count in the order of their number, role and text hash; repeated
    rows count once.  The hash is the XOR of position-stamped turn hashes, so
    a long conversation is hashed part by part and the parts are combined.
    """
    content = [F.col(c) for c in ("role", "text")] + [F.col(c).isNull() for c in ("role", "text")]
    unique = turns.select(
        "conv_id",
        "turn",
        _part(F.col("turn")).alias("part"),
        F.xxhash64(F.lit(1), *content).alias("turn1"),
        F.xxhash64(F.lit(2), *content).alias("turn2"),
    ).distinct()

    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("conv_id").orderBy("part")
    starts = (
        unique.groupBy("conv_id", "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("conv_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    )
    inside = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_last(), "turn1", "turn2")
    stamped = (
        unique.join(starts, ["conv_id", "part"])
        .withColumn("length", F.col("start") + F.row_number().over(inside))
        .withColumn("turn1", F.xxhash64("length", "turn1"))
        .withColumn("turn2", F.xxhash64("length", "turn2"))
    )
    carried = (
        stamped.groupBy("conv_id", "part")
        .agg(F.bit_xor("turn1").alias("all1"), F.bit_xor("turn2").alias("all2"))
        .select(
            "conv_id",
            "part",
            F.coalesce(F.bit_xor("all1").over(earlier), F.lit(0)).alias("before1"),
            F.coalesce(F.bit_xor("all2").over(earlier), F.lit(0)).alias("before2"),
            F.lead("part").over(later).isNull().alias("last_part"),
        )
    )
    running = Window.partitionBy("conv_id", "part").orderBy("length")
    so_far = running.rowsBetween(Window.unboundedPreceding, 0)
    return stamped.join(carried, ["conv_id", "part"]).select(
        "conv_id",
        "length",
        F.col("before1").bitwiseXOR(F.bit_xor("turn1").over(so_far)).alias("hash1"),
        F.col("before2").bitwiseXOR(F.bit_xor("turn2").over(so_far)).alias("hash2"),
        (F.col("last_part") & F.lead("length").over(running).isNull()).alias("is_last"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_copies`` of the conversations that no other one continues or repeats."""
    prefixes = prefix_hashes(turns)
    key = ["length", "hash1", "hash2"]
    complete = (
        prefixes.filter("is_last")
        .groupBy(*key)
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    )
    continued = prefixes.filter("NOT is_last").select(*key).distinct()
    return complete.join(continued, key, "left_anti").select("conv_id", F.col("length").alias("n_turns"), "n_copies")


def _harmless(text: Column) -> Column:
    r"""``text`` with one more backslash after the ``<`` of every marker, which ends no turn and can be undone."""
    return F.regexp_replace(text, r"<(\\*\|im_(?:start|end)\|>)", r"<\\$1")


def render(turns: DataFrame) -> DataFrame:
    """``conv_id, part, text``: the turns in order, each between chat markers.

    A NULL role is written as ``unknown`` and a NULL text as an empty one.
    Markers that are part of a role or text are defused, and line ends in a role
    become blanks, so that no text can pass for a turn of its own.
    Conversations with turn numbers beyond ``TURNS_PER_PART`` continue in
    further parts, so no row has to hold an endless log.
    """
    line = F.concat(
        F.lit(START), F.translate(_harmless(F.coalesce("role", F.lit("unknown"))), "\r\n", "  "), F.lit("\n"),
        _harmless(F.coalesce("text", F.lit(""))), F.lit(f"{END}\n"),
    )
    order = [F.col("turn").isNull(), F.col("turn")] + [
        F.xxhash64(F.lit(i), "role", "text", F.col("role").isNull(), F.col("text").isNull()) for i in (1, 2)
    ]
    unique = turns.select("conv_id", "turn", "role", "text").distinct()
    keyed = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)], line.alias("line"))
    return (
        unique.groupBy("conv_id", _part(F.col("turn")).alias("part"))
        .agg(F.array_sort(F.collect_list(keyed)).alias("lines"))
        .select("conv_id", "part", F.concat_ws("", F.col("lines")["line"]).alias("text"))
    )


def collapse_and_render(conversations: DataFrame) -> DataFrame:
    """The maximal conversations as chat text: ``conv_id, part, n_turns, n_copies, text``.

    Reads ``conv_id, turn, role, text`` and ignores other columns.  Rows
    without a ``conv_id`` belong to no conversation and are left out; an empty
    table gives an empty result.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").filter("conv_id IS NOT NULL")
    kept = stored(maximal_conversations(turns), "maximal-conversations")
    return (
        render(turns.join(kept, "conv_id", "left_semi"))
        .join(kept, "conv_id")
        .select("conv_id", "part", "n_turns", "n_copies", "text")
    )
