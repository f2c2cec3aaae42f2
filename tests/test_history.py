"""Event-type histories against a one-event-at-a-time replay."""

import datetime as dt

import pytest

from support import data_dir, rows
from vaultforge.plans import history

T = dt.datetime


def brute(events, rule):
    out = {}
    applied_ts = set()
    kept = [e for e in set(events) if e[0] is not None and e[1] is not None]
    for user, ts, et in sorted(kept, key=lambda e: (e[0], e[1], e[2] is not None, e[2] or "")):
        versions = out.setdefault(user, [])
        if rule == "history":
            if any(v[0] == ts for v in versions) or any(v[1] == et for v in versions):
                continue
        else:
            if (user, ts) in applied_ts:
                continue
            applied_ts.add((user, ts))
            if versions and versions[-1][1] == et:
                continue
        versions.append((ts, et))
    res = []
    for user, vs in out.items():
        vs.sort()
        for i, (ts, et) in enumerate(vs):
            res.append((user, ts, vs[i + 1][0] if i + 1 < len(vs) else None, et))
    return sorted(res, key=repr)


def test_collisions_move_to_next_free_time(spark):
    # Made-up events: two new types at one instant, NULL types and repeats.
    ev = [(1, T(2024, 1, 1), "b"), (1, T(2024, 1, 1), "a"), (1, T(2024, 1, 2), "b"), (1, T(2024, 1, 2), "a"),
          (1, T(2024, 1, 3), None), (1, T(2024, 1, 3), None), (2, T(2024, 1, 1), None), (2, T(2024, 1, 1), "x"),
          (2, T(2024, 1, 2), "x"), (2, T(2024, 1, 4), "y"), (None, T(2024, 1, 1), "z"), (3, None, "z")]
    df = spark.createDataFrame(ev, "user_id bigint, ts timestamp_ntz, event_type string")
    assert rows(history.history_rule(df)) == brute(ev, "history")
    assert rows(history.latest_rule(df, width_seconds=86400)) == brute(ev, "latest")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_events_tables(spark, folder):
    df = spark.read.parquet(f"{data_dir(folder)}/events.parquet").select("user_id", "ts", "event_type")
    ev = [tuple(r) for r in df.collect()]
    assert rows(history.history_rule(df)) == brute(ev, "history")
    assert rows(history.latest_rule(df)) == brute(ev, "latest")
