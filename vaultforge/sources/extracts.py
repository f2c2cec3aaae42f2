"""Reading the raw weekly extracts with the source schema.

Each extract table holds one full snapshot of a source table per
``batch_id``.  :func:`read_extract` applies the declared schema and refuses a
file whose column types differ instead of coercing it, and :func:`stage`
removes exact repeated rows, which is all the vault load does to its input.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "customer_snapshots": _schema(
        ("batch_id", T.LongType()), ("customer_id", T.LongType()),
        ("full_name", T.StringType()), ("email", T.StringType()), ("phone", T.StringType()),
        ("country", T.StringType()), ("tier", T.StringType()),
        ("created_at", _TS), ("updated_at", _TS),
    ),
    "product_snapshots": _schema(
        ("batch_id", T.LongType()), ("product_id", T.LongType()),
        ("product_code", T.StringType()), ("product_name", T.StringType()),
        ("category", T.StringType()), ("unit_price", T.DecimalType(10, 2)),
        ("currency", T.StringType()), ("is_active", T.BooleanType()),
        ("created_at", _TS), ("updated_at", _TS),
    ),
    "order_snapshots": _schema(
        ("batch_id", T.LongType()), ("order_id", T.LongType()),
        ("customer_id", T.LongType()), ("product_id", T.LongType()),
        ("quantity", T.IntegerType()), ("unit_price", T.DecimalType(10, 2)),
        ("total_amount", T.DecimalType(12, 2)), ("order_date", T.DateType()),
        ("status", T.StringType()), ("created_at", _TS), ("updated_at", _TS),
    ),
}

LOAD_BATCHES_SCHEMA = _schema(("batch_id", T.LongType()), ("extracted_at", _TS), ("loaded_at", _TS))

# Values the source system fills in when an insert omits the column; the
# timestamps default to the load's "now".
SOURCE_DEFAULTS: dict[str, dict[str, object]] = {
    "customer_snapshots": {},
    "product_snapshots": {"currency": "USD", "is_active": True},
    "order_snapshots": {"quantity": 1, "status": "pending"},
}
NOW_DEFAULTS = ("created_at", "updated_at")


class SchemaMismatch(ValueError):
    """A file's column types differ from the declared source schema."""


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table as stored, with the file's own types."""
    return spark.read.parquet(table_path(folder, name))


def _check_types(df: DataFrame, schema: T.StructType, name: str, allow_missing: bool) -> None:
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in actual:
            if allow_missing:
                continue
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if actual[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_extract(spark: SparkSession, folder: str, name: str, allow_missing: bool = False) -> DataFrame:
    """Read an extract table with its declared schema; wrong types fail the read.

    The footer schema is compared before any row is read, so a mismatch is
    reported at once rather than coerced.  With ``allow_missing`` absent
    columns are tolerated and left out (see :func:`apply_defaults`).
    """
    schema = EXTRACT_SCHEMAS[name]
    df = read_raw(spark, folder, name)
    _check_types(df, schema, name, allow_missing)
    present = {f.name for f in df.schema.fields}
    return df.select([f.name for f in schema.fields if f.name in present])


def read_load_batches(spark: SparkSession, folder: str) -> DataFrame:
    df = read_raw(spark, folder, "load_batches")
    _check_types(df, LOAD_BATCHES_SCHEMA, "load_batches", allow_missing=False)
    return df.select([f.name for f in LOAD_BATCHES_SCHEMA.fields])


def stage(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once; nothing else changes."""
    return df.distinct()


def apply_defaults(df: DataFrame, name: str, now: Column) -> DataFrame:
    """Fill columns the extract omits with the source defaults.

    Only absent columns are added; a column that is present keeps its values,
    NULLs included.  ``now`` is the load time of each row's batch.
    """
    schema = EXTRACT_SCHEMAS[name]
    present = set(df.columns)
    fills: dict[str, Column] = {}
    for field in schema.fields:
        if field.name in present:
            continue
        if field.name in SOURCE_DEFAULTS[name]:
            fills[field.name] = F.lit(SOURCE_DEFAULTS[name][field.name]).cast(field.dataType)
        elif field.name in NOW_DEFAULTS:
            fills[field.name] = now.cast(field.dataType)
    out = df.withColumns(fills) if fills else df
    return out.select([f.name for f in schema.fields if f.name in out.columns])


def fill_defaults(df: DataFrame, name: str, calendar: DataFrame) -> DataFrame:
    """:func:`apply_defaults` with each row's "now" taken from its batch's load time."""
    now = F.col("_loaded_at")
    joined = df.join(F.broadcast(calendar.select("batch_id", F.col("loaded_at").alias("_loaded_at"))), "batch_id")
    return apply_defaults(joined, name, now)
