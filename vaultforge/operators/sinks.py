"""Table sinks: append, versioned replace, keyed update and clustered layout.

Parquet has no in-place update, so a changed table is written as a new
version folder and a small pointer file names the current version.  The
previous version stays readable until the pointer moves, which is the last
step of a successful write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultforge import fs

_POINTER = "_CURRENT.json"


def current_version(spark: SparkSession, table_root: str) -> str | None:
    names = [n for n in fs.list_names(spark, table_root) if n.startswith("_CURRENT-")]
    if not names:
        return None
    latest = max(names)
    return fs.read_json(spark, fs.join(table_root, latest))["path"]


def replace(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as the table's next version and point readers at it."""
    spark = df.sparkSession
    path = fs.join(table_root, f"v-{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{fs.new_id()}")
    df.write.parquet(path)
    stamp = path.rsplit("/", 1)[1]
    fs.write_json(spark, fs.join(table_root, f"_CURRENT-{stamp}.json"), {"path": path})
    return path


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    path = current_version(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no version of {table_root}")
    return spark.read.parquet(path)


def update_by_key(target: DataFrame, changes: DataFrame, keys: list[str], condition: Column,
                  assignments: dict[str, Column]) -> DataFrame:
    """Rows of ``target`` with ``assignments`` applied where a change key matches.

    Rows are matched on ``keys`` against the distinct change keys (repeated
    keys act once) and must satisfy ``condition``; no row is added or
    removed, and unmatched rows keep every column.
    """
    marker = "_matched"
    c = changes.select(*keys).distinct().withColumn(marker, F.lit(True))
    joined = target.join(c, keys, "left")
    hit = F.coalesce(F.col(marker), F.lit(False)) & condition
    cols = [F.when(hit, assignments[n]).otherwise(F.col(n)).alias(n) if n in assignments else F.col(n)
            for n in target.columns]
    return joined.select(*cols)


def write_clustered(df: DataFrame, path: str, key: str, buckets: int, time_col: str, table: str) -> DataFrame:
    """Store ``df`` bucketed by ``key`` and sorted by key, then time descending.

    The table is registered in the session catalog over ``path`` so that
    joins and aggregations on ``key`` read it without a shuffle.  The rows are
    dealt out by bucket first, so each bucket is one sorted file.  Bucketed
    sorting is ascending, so a derived column ``<time>_desc_order``
    (microseconds before the epoch) carries the descending time order.
    """
    order_col = f"{time_col}_desc_order"
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    laid_out = df.withColumn(order_col, F.timestamp_diff("MICROSECOND", F.col(time_col), epoch))
    (
        laid_out.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key, order_col)
        .option("path", path).format("parquet").saveAsTable(table)
    )
    return df.sparkSession.table(table).select(*df.columns)
