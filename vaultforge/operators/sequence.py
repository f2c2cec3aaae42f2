"""Neighbouring rows along time within a key, safe for very hot keys.

``lag``/``lead`` over ``Window.partitionBy(key)`` sorts all of a key's rows
in one task, which stalls when one key holds a large share of the data.
:func:`neighbour` instead partitions by ``(key, time bucket)``, takes the
neighbour inside each bucket, and fills the first (or last) row of each
bucket from a small per-bucket summary, so a hot key spreads over as many
tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbour(df: DataFrame, key: str, order: str, value: str, bucket: Column, direction: str = "previous",
              out: str = "neighbour", exists: str = "has_neighbour") -> DataFrame:
    """Add the previous (or next) row's ``value`` within ``key`` by ``order``.

    ``order`` must be unique within a key.  ``exists`` tells whether there
    is such a row at all, since ``value`` itself may be NULL.
    """
    prev = direction == "previous"
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(order)
    step = F.lag if prev else F.lead
    b = b.withColumn("_nb", step(F.struct(F.col(value).alias("v")), 1).over(w))
    pick = F.max_by if prev else F.min_by
    summary = b.groupBy(key, "_bucket").agg(pick(F.struct(F.col(value).alias("v")), order).alias("_edge"))
    ws = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.select(key, "_bucket", step("_edge", 1).over(ws).alias("_carry"))
    joined = b.join(summary, [key, "_bucket"])
    nb = F.coalesce(F.col("_nb"), F.col("_carry"))
    return joined.withColumn(out, nb["v"]).withColumn(exists, nb.isNotNull()).drop("_bucket", "_nb", "_carry")
