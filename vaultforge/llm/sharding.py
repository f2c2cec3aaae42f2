"""Assign rows to storage shards by a hierarchical weighted hash tree.

A row descends from the region to the rack to the shard.  On each level every
child draws ``-ln(u) / weight`` from a hash of the row's key and the child's
name, and the smallest draw wins, so a child is chosen with probability
proportional to its weight.  A changed weight alters only the draws of the
subtrees that hold it: a row moves into a subtree that grew or out of one that
shrank, and no row moves between two subtrees whose weights stay.

Everything is a column expression; a row's shard needs no other row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, where it stands and how much it takes."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def standard_layout(shard_count: int, racks: int = 3, shards_per_rack: int = 4) -> list[Shard]:
    """Equal shards filled region by region, ``racks * shards_per_rack`` to a region.

    When all regions are full, the next shard opens a region of its own, and
    then every row that moves goes to that shard.
    """
    per_region = racks * shards_per_rack
    return [
        Shard(i, f"region{i // per_region}", f"rack{i % per_region // shards_per_rack}") for i in range(shard_count)
    ]


def _choose(key: Column, weights: dict[str, float], path: str) -> Column:
    """The name of the child with the smallest weighted draw; ties go to the smaller name."""
    draws = []
    for name, weight in weights.items():
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 12) + F.lit(0.5)) / F.lit(2.0**52)
        draws.append(F.struct((-F.log(uniform) / F.lit(weight)).alias("draw"), F.lit(name).alias("name")))
    return F.array_min(F.array(*draws))["name"]


def _by_value(value: Column, branches: dict[str, Column]) -> Column:
    out = None
    for name, branch in branches.items():
        out = F.when(value == name, branch) if out is None else out.when(value == name, branch)
    return out


def with_shard(df: DataFrame, key: str, layout: Sequence[Shard], column: str) -> DataFrame:
    """``df`` with the int ``column``: the shard of each row's ``key``.

    Shards of weight 0 take nothing.  Rows with equal keys share a shard, and
    so do all rows with a NULL key.
    """
    tree: dict[str, dict[str, dict[str, float]]] = {}
    for shard in layout:
        if shard.weight > 0:
            tree.setdefault(shard.region, {}).setdefault(shard.rack, {})[str(shard.number)] = shard.weight
    if not tree:
        raise ValueError("the layout has no shard with a positive weight")
    place, region, rack = F.col(key), f"{column}__region", f"{column}__rack"
    regions = {r: sum(sum(shards.values()) for shards in racks.values()) for r, racks in tree.items()}
    rack_of = {r: _choose(place, {k: sum(s.values()) for k, s in racks.items()}, r) for r, racks in tree.items()}
    shard_of = {
        r: _by_value(F.col(rack), {k: _choose(place, s, f"{r}/{k}") for k, s in racks.items()})
        for r, racks in tree.items()
    }
    return (
        df.withColumn(region, _choose(place, regions, ""))
        .withColumn(rack, _by_value(F.col(region), rack_of))
        .withColumn(column, _by_value(F.col(region), shard_of).cast("int"))
        .drop(region, rack)
    )


def with_slot(df: DataFrame, shard: str, key: str, column: str, buckets: int = 4096) -> DataFrame:
    """``df`` with the long ``column``: each row's place in its shard, gapless from 0.

    Rows are numbered within (shard, hash bucket of the key), and each bucket
    starts where the buckets before it end, so a shard is numbered by up to
    ``buckets`` tasks.  The table of starts has at most shards * ``buckets``
    rows, which bounds its broadcast.
    """
    bucket = f"{column}__bucket"
    keyed = df.withColumn(bucket, F.pmod(F.xxhash64(key, F.lit(column)), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(shard).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy(shard, bucket)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(shard, bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(shard, bucket).orderBy(key)
    return (
        keyed.withColumn("_rank", F.row_number().over(inside))
        .join(F.broadcast(starts), [shard, bucket])
        .withColumn(column, F.col("_start") + F.col("_rank") - 1)
        .drop(bucket, "_rank", "_start")
    )


def shard_documents(documents: DataFrame, shard_count: int) -> DataFrame:
    """The shard of every document, now and with one more shard.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A NULL text
    has no bytes and a NULL checksum.  Repeated rows share a shard and get
    slots of their own; an empty table gives an empty result.
    """
    text = F.col("text")
    docs = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    docs = with_shard(docs, "doc_id", standard_layout(shard_count), "shard")
    docs = with_shard(docs, "doc_id", standard_layout(shard_count + 1), "grown_shard")
    return with_slot(docs, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
