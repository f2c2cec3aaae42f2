"""Chat logs with lost, doubled or mislabelled turns, repaired at the least cost.

A sound conversation is empty, or has an optional system turn and then pairs
of a user and an assistant turn.  A generalised LR parser reads the turns with
a graph-structured stack: besides keeping a turn it may delete it, give it
another role or insert a turn, each at a price, and follows all of these at
once.  What lies below the top of a stack never matters to later turns, so
equal tops are merged into the one with the least cost and, at equal cost, the
least audit (the letters of its edits).  No audit is the beginning of another one of
equal cost, as every insertion costs something, so their order stays whatever
follows.

Long conversations are cut into pieces of bounded size.  Each piece is parsed
from every possible top, and the pieces are then joined by their tops, which
needs their audits only and none of their texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultforge.llm.tables import WORD_SPACE, stored

DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: Turns of a piece.
PIECE = 4096

#: The top of the stack after a turn with the given initial is shifted and all complete pairs are reduced.
SHIFT = {
    ("start", "s"): "system",
    ("start", "u"): "user",
    ("system", "u"): "user",
    ("user", "a"): "pairs",
    ("pairs", "u"): "user",
}
TOPS = ("start", "system", "user", "pairs")
#: Tops at which a conversation may end.
COMPLETE = ("start", "pairs")
ROLES = {"u": "user", "a": "assistant"}

Stacks = dict[str, tuple[int, str]]


def _merge(stacks: Stacks, top: str | None, cost: int, audit: str) -> bool:
    if top is None or (top in stacks and stacks[top] <= (cost, audit)):
        return False
    stacks[top] = (cost, audit)
    return True


def _with_inserted(stacks: Stacks) -> Stacks:
    waiting = list(stacks)
    while waiting:
        top = waiting.pop()
        cost, audit = stacks[top]
        for initial in ROLES:
            reached = SHIFT.get((top, initial))
            if _merge(stacks, reached, cost + INSERT, audit + "I"):
                waiting.append(reached)
    return stacks


def parse(initials: str, faults: str, top: str = "start") -> Stacks:
    """Every top that the turns lead to from ``top``, with its least cost and audit.

    Per turn there is the initial of its role and that of its fault: blank,
    duplicate, truncated or, for a sound one, ``-``.
    """
    stacks = _with_inserted({top: (0, "")})
    for initial, fault in zip(initials, faults):
        after: Stacks = {}
        extra = TRUNCATED if fault == "t" else 0
        for top, (cost, audit) in stacks.items():
            _merge(after, top, cost + DELETE, audit + "D")
            if fault not in "bd":
                _merge(after, SHIFT.get((top, initial)), cost + extra, audit + "K")
                for other in ROLES:
                    _merge(after, SHIFT.get((top, other)), cost + REROLE + extra, audit + "R")
        stacks = _with_inserted(after)
    return stacks


def join_pieces(pieces: Iterable[Iterable[tuple[str, str, int, str]]]) -> tuple[int, list[tuple[str, str]]]:
    """The least cost of a whole conversation, and for each piece the top before it and its audit.

    Each piece is given as its ``(top before, top after, cost, audit)``.
    """
    best: dict[str, tuple[int, str, list]] = {"start": (0, "", [])}
    for moves in pieces:
        after: dict[str, tuple[int, str, list]] = {}
        for top, reached, cost, audit in moves:
            if top in best:
                before = best[top]
                new = (before[0] + cost, before[1] + audit)
                if reached not in after or new < after[reached][:2]:
                    after[reached] = (*new, before[2] + [(top, audit)])
        best = after
    cost, _, parts = min(best[top] for top in COMPLETE if top in best)
    return cost, parts


def apply_edits(turns: Iterable[tuple[str, str]], audit: str, top: str) -> list[tuple[str, str]]:
    """The turns ``(role, text)`` that the edits of ``audit`` leave, when ``top`` is on the stack before them."""
    out, rest = [], iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if top == "user" else "u"]
        top = SHIFT[top, role[:1]]
        out.append((role, text))
    return out


def _pieces(turns: DataFrame) -> DataFrame:
    """``piece, conv_id, turns``: up to ``PIECE`` turns in order, each with its place, role, text and fault."""
    row = F.monotonically_increasing_id()
    said = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")
    ])
    order = ["conv_id", "turn", "role", "text"]
    # Range partitions follow each other, so numbers given after the sort are in order over the whole table.
    placed = said.withColumn("row", row).repartitionByRange(*order, "row").sortWithinPartitions(*order, "row")
    placed = stored(placed.withColumn("place", row).drop("row"), "placed-turns")
    first = placed.groupBy("conv_id", "role", "text").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    end = F.substring(F.rtrim("text", F.lit(WORD_SPACE)), -1, 1)
    fault = (
        F.when(end == "", "b").when(F.col("first").isNull(), "d").when(~end.isin(".", "!", "?"), "t").otherwise("-")
    )
    marked = placed.join(first, "place", "left").withColumn("fault", fault)
    turn = F.struct("place", "turn", "role", "text", "fault")
    pieces = marked.groupBy("conv_id", F.expr(f"place div {PIECE}").alias("block")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))
    return stored(pieces.select(F.col("turns")[0]["place"].alias("piece"), "conv_id", "turns"), "conversation-pieces")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations given as rows ``conv_id, turn, role, text``.

    The first result has one row per ``conv_id``: ``gaps`` in the turn numbers,
    the number of ``blank``, ``duplicate`` (role and text seen earlier), ``truncated``
    (not ended by a full stop, exclamation or question mark) and ``illegal``
    (neighbouring roles that never follow each other) turns, and the ``cost`` and
    ``audit`` of the repair: one letter for each turn kept, deleted or given
    another role, and for each inserted one.  A turn has only the first of its faults.
    The second result has the repaired turns: ``conv_id, place, role, text``, where
    ``place`` gives their order.

    Turns are ordered by number, NULL first, then by role and text.  NULL roles and
    texts count as empty: an empty role fits nowhere and an empty text is blank.
    Rows without a ``conv_id`` form one conversation.  Other columns are not read,
    and an empty table gives empty results.
    """
    pieces = _pieces(turns)

    @F.pandas_udf("array<struct<top: string, reached: string, cost: long, audit: string>>")
    def moves(initials: pd.Series, faults: pd.Series) -> pd.Series:
        return pd.Series([
            [{"top": top, "reached": reached, "cost": cost, "audit": audit}
             for top in TOPS for reached, (cost, audit) in parse(i, f, top).items()]
            for i, f in zip(initials, faults)
        ])

    @F.pandas_udf("cost long, parts array<struct<piece: long, top: string, audit: string>>, illegal long")
    def cheapest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for conversation in batch:
                cost, parts = join_pieces(
                    [(m["top"], m["reached"], m["cost"], m["audit"]) for m in p["moves"]] for p in conversation)
                roles = "".join(p["initials"] for p in conversation)
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
                named = [{"piece": p["piece"], "top": t, "audit": a} for p, (t, a) in zip(conversation, parts)]
                out.append((cost, named, illegal))
            yield pd.DataFrame(out, columns=["cost", "parts", "illegal"])

    initials = F.array_join(F.transform("turns", lambda t: F.substring(F.concat(t["role"], F.lit(" ")), 1, 1)), "")
    faults = F.array_join(F.transform("turns", lambda t: t["fault"]), "")
    number = F.transform("turns", lambda t: t["turn"])
    described = pieces.select("piece", "conv_id", initials.alias("initials"), faults.alias("faults"), number.alias("numbers"))
    described = stored(described.withColumn("moves", moves("initials", "faults")), "piece-moves")
    repaired = described.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("piece", "initials", "moves"))).alias("pieces"),
        *[F.sum(F.length("faults") - F.length(F.replace("faults", F.lit(name[0]), F.lit("")))).alias(name)
          for name in ("blank", "duplicate", "truncated")],
    )
    repaired = stored(repaired.withColumn("repair", cheapest("pieces")).drop("pieces"), "repairs")
    numbers = described.select("conv_id", F.explode("numbers").alias("turn")).groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    report = repaired.join(numbers.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
        "repair.illegal", "repair.cost", F.array_join("repair.parts.audit", "").alias("audit"),
    )

    @F.pandas_udf("array<struct<role: string, text: string>>")
    def edited(turns: pd.Series, audits: pd.Series, tops: pd.Series) -> pd.Series:
        return pd.Series([
            [{"role": r, "text": x} for r, x in apply_edits([(t["role"], t["text"]) for t in said], audit, top)]
            for said, audit, top in zip(turns, audits, tops)
        ])

    parts = repaired.select(F.explode("repair.parts").alias("part")).select("part.*")
    # Counted from the piece's first place on; insertions can make a piece at most three times as long.
    place = (4 * F.col("piece") + F.col("at")).alias("place")
    left = pieces.join(parts, "piece").withColumn("left", edited("turns", "audit", "top"))
    left = left.select("conv_id", "piece", F.posexplode("left").alias("at", "turn"))
    return report, left.select("conv_id", place, "turn.role", "turn.text")


def repair_report(turns: DataFrame) -> DataFrame:
    """The repair of each conversation with a digest of its repaired ``role:text`` lines."""
    report, repaired = repair_conversations(turns)
    line = F.concat_ws(":", "role", "text")
    digests = repaired.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"))
    digests = digests.select(F.col("conv_id").alias("id"), F.sha2(F.array_join("lines.line", "\n"), 256).alias("digest"))
    return report.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        *report.columns, F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
