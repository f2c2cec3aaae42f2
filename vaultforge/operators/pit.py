"""Point-in-time (PIT) tables, their calendar and as-of lookups.

A PIT row says, for one hub key and one day, which detail version and which
deletion row were the latest ones before that day's end.  The dense table
has one row per key and spine day, so it is never built by crossing keys
with days and probing satellites.  Instead :func:`pit_runs` shuffles only
the satellite rows: per key it reduces them to one row per day with a
change, carries the pointers forward with a running ``max`` and emits one
*run* per stretch of days whose pointers stay the same.  :func:`build_pit`
expands runs to days with ``explode(sequence(...))``, a narrow operation
after the only shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _days(df: DataFrame, hk: str) -> DataFrame:
    return df.select(hk, F.to_date("load_date").alias("day"), "load_date")


def spine_bounds(details: DataFrame, deleted: DataFrame) -> DataFrame:
    """One row ``(lo, hi)``: the first and last day with a change, NULL if none.

    An empty satellite is ignored; both empty gives NULL bounds.
    """
    days = details.select(F.to_date("load_date").alias("d")).unionByName(
        deleted.select(F.to_date("load_date").alias("d"))
    )
    return days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))


def _sequence(start: Column, stop: Column) -> Column:
    # An explicit step keeps reversed bounds from counting backwards.
    return F.sequence(start, stop, F.expr("INTERVAL 1 DAY"))


def date_spine(details: DataFrame, deleted: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last change, inclusive."""
    b = spine_bounds(details, deleted).filter(F.col("lo").isNotNull())
    return b.select(F.explode(_sequence(F.col("lo"), F.col("hi"))).alias("snapshot_date"))


def key_date_grid(hub: DataFrame, details: DataFrame, deleted: DataFrame, hk: str) -> DataFrame:
    """Every hub key with every spine day and the exclusive end-of-day bound.

    The hub is combined with the one-row spine bounds only; days come from
    ``explode`` on each key's row, so no two large inputs are crossed.
    """
    b = spine_bounds(details, deleted).filter(F.col("lo").isNotNull())
    grid = hub.select(hk).crossJoin(b).select(hk, F.explode(_sequence(F.col("lo"), F.col("hi"))).alias("snapshot_date"))
    return grid.withColumn("upper_bound", F.date_add("snapshot_date", 1).cast("timestamp_ntz"))


def pit_runs(hub: DataFrame, details: DataFrame, deleted: DataFrame, hk: str, span=None, tasks: int | None = None) -> DataFrame:
    """Sparse PIT: ``(hk, day_from, day_to, details_ldts, deleted_ldts)``.

    Each run covers the days ``day_from..day_to`` on which both pointers are
    constant.  Every hub key starts with a run at the spine's first day, so
    days before its first version carry NULL pointers.  Rows per key are
    bounded by its number of versions and deletions.  ``span`` is the spine's
    first and last day, if the caller knows them.  ``tasks`` sets how many tasks share the
    keys; otherwise Spark decides by the size of the runs, not of what is made from them.
    """
    if span is None:
        bounds = spine_bounds(details, deleted).filter(F.col("lo").isNotNull())

    def with_bound(df: DataFrame, name: str) -> DataFrame:
        if span is None:
            return df.crossJoin(F.broadcast(bounds.select(name)))
        return df.withColumn(name, F.lit(span[name == "hi"]).cast("date"))

    seeds = with_bound(hub.select(hk), "lo").select(
        hk, F.col("lo").alias("day"),
        F.lit(None).cast("timestamp_ntz").alias("det"), F.lit(None).cast("timestamp_ntz").alias("del"),
    )
    det = _days(details, hk).select(hk, "day", F.col("load_date").alias("det"), F.lit(None).cast("timestamp_ntz").alias("del"))
    dele = _days(deleted, hk).select(hk, "day", F.lit(None).cast("timestamp_ntz").alias("det"), F.col("load_date").alias("del"))
    events = (
        seeds.unionByName(det).unionByName(dele)
        # One shuffle on the key serves both the per-day reduction and the window.
        .repartition(*([hk] if tasks is None else [tasks, hk]))
        .groupBy(hk, "day")
        .agg(F.max("det").alias("det"), F.max("del").alias("del"))
    )
    w = Window.partitionBy(hk).orderBy("day")
    running = Window.partitionBy(hk).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = events.select(
        hk,
        F.col("day").alias("day_from"),
        F.date_sub(F.lead("day").over(w), 1).alias("_next_end"),
        F.max("det").over(running).alias("details_ldts"),
        F.max("del").over(running).alias("deleted_ldts"),
    )
    return (
        with_bound(runs, "hi")
        .select(
            hk, "day_from", F.coalesce("_next_end", "hi").alias("day_to"), "details_ldts", "deleted_ldts",
        )
    )


def build_pit(hub: DataFrame, details: DataFrame, deleted: DataFrame, hk: str,
              details_col: str, deleted_col: str, first_day=None, last_day=None, span=None,
              by_month: bool = False, tasks: int | None = None) -> DataFrame:
    """Dense PIT rows; with ``first_day``/``last_day`` only those days.

    Pointers still consider every version before each day's end, also those
    before the chosen range.  With ``by_month`` there is a last column ``month``, for
    a table partitioned by it.
    """
    runs = pit_runs(hub, details, deleted, hk, span, tasks)
    start, stop = F.col("day_from"), F.col("day_to")
    if first_day is not None:
        start = F.greatest(start, F.lit(first_day).cast("date"))
    if last_day is not None:
        stop = F.least(stop, F.lit(last_day).cast("date"))
    runs = runs.select("*", start.alias("_s"), stop.alias("_e")).filter(F.col("_s") <= F.col("_e"))
    days = runs.select(
        hk,
        F.explode(_sequence(F.col("_s"), F.col("_e"))).alias("snapshot_date"),
        F.col("details_ldts").alias(details_col),
        F.col("deleted_ldts").alias(deleted_col),
    )
    return days.withColumn("month", F.trunc("snapshot_date", "month")) if by_month else days


def latest_snapshot(pit: DataFrame, hk: str, details_col: str, deleted_col: str) -> DataFrame:
    """Per key, the newest PIT row whose detail pointer is set."""
    return (
        pit.filter(F.col(details_col).isNotNull())
        .groupBy(hk)
        .agg(F.max_by(F.struct("snapshot_date", details_col, deleted_col), "snapshot_date").alias("_r"))
        .select(
            hk,
            F.col("_r.snapshot_date").alias("snapshot_date"),
            F.col(f"_r.{details_col}").alias("details_ldts"),
            F.col(f"_r.{deleted_col}").alias("deleted_ldts"),
        )
    )


def latest_pointers(details: DataFrame, deleted: DataFrame, hk: str) -> DataFrame:
    """The same rows as :func:`latest_snapshot` over a fully rebuilt PIT.

    After a full rebuild a key's newest PIT row lies on the spine's last day
    and points at its newest version and newest deletion row, so this reads
    only the satellites (one aggregate each) instead of the dense PIT.
    """
    hi = spine_bounds(details, deleted).select(F.col("hi").alias("snapshot_date"))
    det = details.groupBy(hk).agg(F.max("load_date").alias("details_ldts"))
    dele = deleted.groupBy(hk).agg(F.max("load_date").alias("deleted_ldts"))
    return det.join(dele, hk, "left").crossJoin(hi).select(hk, "snapshot_date", "details_ldts", "deleted_ldts")


def asof_lookup(probes: DataFrame, versions: DataFrame, probe_key: str, bound: str, version_key: str,
                carry: Mapping[str, str] | None = None) -> DataFrame:
    """Attach the greatest version ``load_date`` strictly before ``bound``.

    ``versions`` must carry ``load_end_date`` = the next version's
    ``load_date`` (a detail satellite does).  The lookup is then an
    equi-join on the key with a validity-interval condition: each probe
    meets at most one version.  A key has at most one version per loaded
    batch, and adaptive execution splits hot probe keys.  ``carry`` names
    further columns of the version to attach, each with its name in the result.
    """
    carried = [F.col(column).alias(name) for column, name in (carry or {}).items()]
    v = versions.select(
        F.col(version_key).alias("_vk"), F.col("load_date").alias("version_load_date"),
        F.col("load_end_date").alias("_vend"), *carried,
    )
    cond = (
        (F.col(probe_key) == F.col("_vk"))
        & (F.col("version_load_date") < F.col(bound))
        & (F.col("_vend").isNull() | (F.col("_vend") >= F.col(bound)))
    )
    return probes.join(v, cond, "left").drop("_vk", "_vend")
