"""Sets of tables that are published together and opened by name in later sessions.

A release writes its tables into a folder of its own and becomes the current one
when its description is complete, so readers keep the release before until then.
:func:`open_release` registers the tables of the current release under their
names, bucket layout included, in a database of the session's catalog.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultforge import fs

#: Carries a descending order, since bucket files can only be sorted upwards.
NEWEST_FIRST = "newest_first"


@dataclass(frozen=True)
class Layout:
    """Rows in ``buckets`` files by ``key``, sorted by it and then, newest first, by the column ``newest``."""

    key: str
    buckets: int
    newest: str | None = None


class Release:
    """Tables written one by one and published together by :meth:`complete`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.path = fs.join(root, fs.new_id())
        self.tables: dict[str, dict] = {}

    def write(self, name: str, df: DataFrame, layout: Layout | None = None) -> DataFrame:
        """Store a table and return it as stored."""
        path = fs.join(self.path, name)
        if layout is None:
            df.write.parquet(path)
        else:
            order = [layout.key]
            if layout.newest:
                age = F.timestamp_diff("MICROSECOND", F.col(layout.newest), F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"))
                df, order = df.withColumn(NEWEST_FIRST, age), [layout.key, NEWEST_FIRST]
            # Dealt out by bucket first, so that each bucket is one sorted file.
            writer = df.repartition(layout.buckets, layout.key).write.bucketBy(layout.buckets, layout.key).sortBy(*order)
            writer.option("path", path).saveAsTable(f"written_{fs.new_id()}")
        self.tables[name] = {"schema": df.schema.json(), "layout": layout and asdict(layout)}
        return self.spark.read.schema(df.schema).parquet(path).drop(NEWEST_FIRST)

    def complete(self) -> None:
        number = len(_descriptions(self.spark, self.root))
        fs.write_json(self.spark, fs.join(self.root, f"release-{number:08d}.json"), {"path": self.path, "tables": self.tables})


def _descriptions(spark: SparkSession, root: str) -> list[str]:
    return [n for n in fs.list_names(spark, root) if n.startswith("release-") and n.endswith(".json")]


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def open_release(spark: SparkSession, root: str, database: str) -> dict[str, DataFrame]:
    """Register the current release's tables in ``database``, which is made if needed, and return them by name.

    The database is meant for this purpose alone: names that it has already are
    pointed at the current release.  No stored file changes.
    """
    names = _descriptions(spark, root)
    if not names:
        raise FileNotFoundError(f"no release under {root}")
    current = fs.read_json(spark, fs.join(root, max(names)))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, described in current["tables"].items():
        schema = T.StructType.fromJson(json.loads(described["schema"]))
        stored, clustered = f"`{database}`.`stored_{name}`", ""
        if layout := described["layout"]:
            order = f"{layout['key']}, {NEWEST_FIRST}" if layout["newest"] else layout["key"]
            clustered = f"CLUSTERED BY ({layout['key']}) SORTED BY ({order}) INTO {layout['buckets']} BUCKETS"
        spark.sql(f"DROP TABLE IF EXISTS {stored}")
        spark.sql(f"CREATE TABLE {stored} ({_columns(schema)}) USING parquet {clustered} LOCATION '{fs.join(current['path'], name)}'")
        shown = ", ".join(f"`{c}`" for c in schema.fieldNames() if c != NEWEST_FIRST)
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {shown} FROM {stored}")
    return {name: spark.table(f"`{database}`.`{name}`") for name in current["tables"]}


# ---------------------------------------------------------------- descriptions of stored tables

def describe_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: its type, the table's rows and the rows where the column is NULL."""
    def describe(name: str, df: DataFrame) -> list[tuple]:
        counts = df.agg(F.count(F.lit(1)), *[F.count_if(F.col(c).isNull()) for c in df.columns]).first()
        return [(name, f.name, f.dataType.simpleString(), counts[0], n) for f, n in zip(df.schema.fields, counts[1:])]

    found = fs.run_concurrently([lambda n=n, d=d: describe(n, d) for n, d in tables.items()])
    schema = "table_name string, column_name string, data_type string, row_count bigint, null_rows bigint"
    return next(iter(tables.values())).sparkSession.createDataFrame([r for rows in found for r in rows], schema)


def describe_lookups(lookups: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Per ``(table, lookup columns, stored table)``: its rows, distinct keys and the most rows of one key.

    The first lookup column is the one that the table is bucketed by, so counting needs no shuffle.
    """
    def describe(name: str, columns: str, df: DataFrame) -> tuple:
        sizes = df.groupBy(columns.split(",")[0]).count()
        total = sizes.agg(F.sum("count"), F.count(F.lit(1)), F.max("count")).first()
        return name, columns, total[0] or 0, total[1], total[2] or 0

    found = fs.run_concurrently([lambda x=x: describe(*x) for x in lookups])
    schema = "table_name string, lookup_columns string, row_count bigint, distinct_keys bigint, max_rows_per_key bigint"
    return lookups[0][2].sparkSession.createDataFrame(found, schema)
