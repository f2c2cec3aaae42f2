"""Change data from consecutive full snapshots.

Each key's state in a batch is the sorted set of its distinct rows
(ignoring ``batch_id``); comparing batch ``b`` with batch ``b - 1`` on the
key gives inserts, deletes and updates.  The comparison is one full outer
join on ``(key, batch)`` against the previous batch shifted by one, so
every batch pair is diffed in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_diff(snapshots: DataFrame, key: str, last_batch: int | None = None) -> DataFrame:
    """``(batch_id, key, change)`` for every batch after the first, up to ``last_batch``.

    Without ``last_batch`` the table's own last batch ends the comparison; a table
    that has no rows in the last batch of all needs it to show its deletes.
    """
    rows = snapshots.distinct()
    attrs = [c for c in rows.columns if c not in ("batch_id", key)]
    # A key normally has one row per batch; repeated keys keep all distinct rows.
    states = rows.groupBy("batch_id", key).agg(F.array_sort(F.collect_list(F.struct(*attrs))).alias("state"))
    previous = states.select(key, (F.col("batch_id") + 1).alias("batch_id"), F.col("state").alias("previous"))
    end = F.max("batch_id") if last_batch is None else F.max(F.lit(last_batch).cast("bigint"))
    last = rows.agg(end.alias("_last"))
    change = (
        F.when(F.col("state").isNull(), "delete")
        .when(F.col("previous").isNull(), "insert")
        .when(~F.col("state").eqNullSafe(F.col("previous")), "update")
    )
    return (
        states.join(previous, [key, "batch_id"], "full")
        .crossJoin(last)
        .filter((F.col("batch_id") >= 2) & (F.col("batch_id") <= F.col("_last")))
        .select("batch_id", F.col(key).alias("business_key"), change.alias("change"))
        .filter(F.col("change").isNotNull())
    )
