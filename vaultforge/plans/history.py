"""Versioned attribute history from a long event stream.

The shared event table is read as a change history: ``user_id`` is the key,
``ts`` the load time and ``event_type`` the one tracked attribute.  Two
versioning rules are offered, the same as for detail satellites:

* compare with history: an event adds a version when its type is new for
  the user, so each user keeps one version per distinct type;
* compare with latest: an event adds a version when its type differs from
  the user's latest one, so every run of one type is a version.

Events are applied in ``ts`` order; events of one user at one ``ts`` in
type order, NULL first.  Repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultforge.operators.sequence import neighbour


def _events(events: DataFrame) -> DataFrame:
    return (
        events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .select("user_id", "ts", "event_type").distinct()
    )


def _type_order(c: str = "event_type") -> Column:
    # NULL sorts before every type.
    return F.struct(F.col(c).isNotNull(), F.col(c))


def _bucket(width_seconds: int) -> Column:
    return F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts"))
                   / F.lit(width_seconds))


def _with_end(versions: DataFrame, width_seconds: int) -> DataFrame:
    nxt = neighbour(versions, "user_id", "ts", "ts", _bucket(width_seconds), "next", "load_end_date", "_has")
    return nxt.select("user_id", F.col("ts").alias("load_date"), "load_end_date", "event_type")


def history_rule(events: DataFrame, width_seconds: int = 3600) -> DataFrame:
    """One version per user and distinct event type (compare with history).

    A type's version starts at its first event, unless a smaller type took
    a version at that same instant first; then it moves to its next event.
    Candidates start at each type's first ``ts``; every round, collisions
    at one ``(user, ts)`` keep the smallest type and move the others to
    their next occurrence.  A time taken by a smaller type stays taken, so
    the rounds converge; each is one small distributed job over the
    candidates (one per user and type), with the lineage cut in between.
    """
    e = _events(events)
    cand = e.groupBy("user_id", "event_type").agg(F.min("ts").alias("ts"))
    while True:
        w = Window.partitionBy("user_id", "ts").orderBy(_type_order())
        ranked = cand.withColumn("_rank", F.row_number().over(w)).checkpoint()
        losers = ranked.filter("_rank > 1")
        if losers.isEmpty():
            cand = ranked.drop("_rank")
            break
        moved = (
            losers.select("user_id", "event_type", F.col("ts").alias("_after"))
            .join(e, ["user_id", "event_type"])
            .filter(F.col("ts") > F.col("_after"))
            .groupBy("user_id", "event_type").agg(F.min("ts").alias("ts"))
        )
        # The equi-join above never matches a NULL type; move those separately.
        null_moved = (
            losers.filter(F.col("event_type").isNull()).select("user_id", F.col("ts").alias("_after"))
            .join(e.filter(F.col("event_type").isNull()).select("user_id", "ts"), "user_id")
            .filter(F.col("ts") > F.col("_after"))
            .groupBy("user_id").agg(F.min("ts").alias("ts"))
            .select("user_id", F.lit(None).cast("string").alias("event_type"), "ts")
        )
        cand = ranked.filter("_rank = 1").drop("_rank").unionByName(moved).unionByName(null_moved)
    w = Window.partitionBy("user_id").orderBy("ts")
    # A user holds one version per distinct type, so this window stays small.
    return cand.select("user_id", F.col("ts").alias("load_date"), F.lead("ts").over(w).alias("load_end_date"),
                       "event_type")


def latest_rule(events: DataFrame, width_seconds: int = 3600) -> DataFrame:
    """A version per run of one event type (compare with latest).

    Only the first event at each ``(user, ts)`` applies.  Neighbours are
    found per time bucket, so a user with a huge share of the events is
    spread over many tasks.
    """
    first = (
        _events(events).groupBy("user_id", "ts")
        .agg(F.min_by("event_type", _type_order()).alias("event_type"))
    )
    prev = neighbour(first, "user_id", "ts", "event_type", _bucket(width_seconds), "previous", "_prev", "_has_prev")
    versions = prev.filter(~F.col("_has_prev") | ~F.col("event_type").eqNullSafe(F.col("_prev"))).select(
        "user_id", "ts", "event_type")
    return _with_end(versions, width_seconds)
