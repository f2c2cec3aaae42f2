"""Conversation repairs against a search of all edits.  All chat turns are made up for the tests."""

import heapq
import random

from vaultforge.llm import turn_repair
from vaultforge.llm.turn_repair import SHIFT


def plain_repair(initials, faults):
    """The first finished repair by cost, then audit, of a search that merges nothing."""
    heap, seen = [(0, "", 0, "start")], set()
    while True:
        cost, audit, at, top = heapq.heappop(heap)
        if (audit, top) in seen:
            continue
        seen.add((audit, top))
        if at == len(initials) and top in turn_repair.COMPLETE:
            return cost, audit
        moves = [(3, "I", at, SHIFT.get((top, r))) for r in "ua"]
        if at < len(initials):
            extra = 3 * (faults[at] == "t")
            moves.append((4, "D", at + 1, top))
            if faults[at] in "t-":
                moves.append((extra, "K", at + 1, SHIFT.get((top, initials[at]))))
                moves += [(3 + extra, "R", at + 1, SHIFT.get((top, r))) for r in "ua"]
        for price, letter, then, reached in moves:
            if reached and cost + price <= 4 * len(initials):
                heapq.heappush(heap, (cost + price, audit + letter, then, reached))


def test_cheapest_repair_equals_a_full_search():
    rng = random.Random(4)
    for _ in range(400):
        n = rng.randint(0, 6)
        initials = "".join(rng.choices("uasx", weights=[5, 5, 2, 1], k=n))
        faults = "".join(rng.choices("-tbd", weights=[6, 3, 1, 1], k=n))
        cuts = sorted(rng.sample(range(n + 1), min(2, n)))
        pieces = [(initials[i:j], faults[i:j]) for i, j in zip([0, *cuts], [*cuts, n])]
        moves = [[(top, r, *s) for top in turn_repair.TOPS for r, s in turn_repair.parse(*p, top).items()] for p in pieces]
        cost, parts = turn_repair.join_pieces(moves)
        assert (cost, "".join(audit for _, audit in parts)) == plain_repair(initials, faults)


def test_reports_and_repaired_turns(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "PIECE", 2)
    ask, tell = ("user", "Why?"), ("assistant", "So.")
    logged = {
        1: [(0, *ask), (1, *tell)],
        2: [(None, "system", "Rules!"), (3, *ask), (3, *ask), (7, *tell)],
        3: [(0, *ask), (1, "assistant", "\n\t ")],
        4: [(0, None, None), (1, "tool", None)],
        5: [(0, "user", "Cut o"), (1, "user", "Fine.")],
        6: [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(41)],
        None: [(0, *ask)],
    }
    rows = [(c, *turn, "x", 0) for c, turns in logged.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, piece int")
    report, repaired = turn_repair.repair_conversations(table)
    got = {r[0]: tuple(r)[1:] for r in report.collect()}
    left = {}
    for r in repaired.orderBy("place").collect():
        left.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got[1] == (0, 0, 0, 0, 0, 0, "KK") and left[1] == [ask, tell]
    assert got[2] == (3, 0, 1, 0, 1, 4, "KKDK") and left[2] == [("system", "Rules!"), ask, tell]
    assert got[3] == (0, 1, 0, 0, 0, 7, "KDI") and left[3] == [ask, ("assistant", "")]
    assert got[4] == (0, 2, 0, 0, 1, 8, "DD") and 4 not in left
    assert got[5] == (0, 0, 0, 1, 1, 6, "KR") and left[5] == [("user", "Cut o"), ("assistant", "Fine.")]
    assert got[6][5] == 3 and got[6][6] == "I".join(["K" * 41, ""]) and len(left[6]) == 42
    assert got[None][5:] == (3, "KI")
    assert turn_repair.repair_report(table.limit(0)).count() == 0
