"""Integrity checks that stand in for the source and vault constraints.

Parquet enforces no keys, so the constraints become jobs that return their
violations.  :func:`intrinsic_violations` and :func:`stored_violations` decide
whether an extract batch may be loaded; the remaining functions report
duplicates, orphans, NULLs and out-of-domain values of extracts and vault
tables.  All of them are plain aggregations and anti joins, partially
aggregated before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultforge.functions.hashing import hash_key, key_text
from vaultforge.model import BUSINESS_KEY_LIMIT, CUSTOMER, ORDER, PRODUCT, EntitySpec
from vaultforge.operators.vault import BATCHES, HK, per_batch, prepare

VIOLATION_COLUMNS = ("batch_id", "source_table", "rule", "business_key", "rows")
VIOLATION_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("source_table", T.StringType()),
    T.StructField("rule", T.StringType()), T.StructField("business_key", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def _flagged(rows: DataFrame, spec: EntitySpec, rule: str) -> DataFrame:
    return rows.select(
        "batch_id", F.lit(spec.source).alias("source_table"), F.lit(rule).alias("rule"),
        key_text(spec.key).alias("business_key"),
    )


def _summarise(flagged: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.unionByName, flagged)
        .groupBy("batch_id", "source_table", "rule", "business_key")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _duplicate_flag(spec: EntitySpec) -> Column:
    flag = F.count(F.lit(1)).over(Window.partitionBy("batch_id", spec.key)) > 1
    if spec.name == PRODUCT.name:
        flag = flag | (F.count(F.lit(1)).over(Window.partitionBy("batch_id", "product_id")) > 1)
    return flag


def _rules(rows: DataFrame, spec: EntitySpec, flags: dict[str, Column]) -> DataFrame:
    """One flagged row per rule a row breaks, from a single pass over the rows."""
    when = "batch_id" if "batch_id" in rows.columns else BATCHES
    marked = rows.select(when, key_text(spec.key).alias("business_key"),
                         *[c.alias(f"_{r}") for r, c in flags.items()])
    rules = F.explode(F.array(*[F.when(F.col(f"_{r}"), F.lit(r)) for r in flags]))
    broken = (
        marked.select(when, F.lit(spec.source).alias("source_table"), rules.alias("rule"), "business_key")
        .filter(F.col("rule").isNotNull())
    )
    return broken if when == "batch_id" else per_batch(broken)


def intrinsic_violations(customers: DataFrame, products: DataFrame, orders: DataFrame) -> list[DataFrame]:
    """Flagged rows for the rules that need nothing but the batch itself.

    The extracts come as distinct states with their ``batches``.  Missing values
    and lengths are flags of a state; only keys are compared batch by batch.
    """
    out: list[DataFrame] = []
    for spec, rows in ((CUSTOMER, customers), (PRODUCT, products), (ORDER, orders)):
        keys = [spec.key, *(["product_id"] if spec.name == PRODUCT.name else [])]
        out.append(_rules(per_batch(rows.select(BATCHES, *keys)), spec, {"duplicate_key": _duplicate_flag(spec)}))
        out.append(_rules(rows, spec, {
            "missing_value": _any([F.col(c).isNull() for c in spec.required]),
            "too_long": _any([F.length(c) > n for c, n in spec.text_limits.items()]),
        }))
    for parents, key, rule in ((customers, "customer_id", "orphan_customer"), (products, "product_id", "orphan_product")):
        out.append(_flagged(_orphan_rows(orders, parents, key), ORDER, rule))
    return out


def _orphan_rows(orders: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Order rows whose ``key`` names no row of ``parents`` in the same batch.

    The distinct references are matched first, so a customer with very many
    orders meets the parents once; only missing references go back to the orders.
    """
    references = per_batch(orders.filter(F.col(key).isNotNull()).select(BATCHES, key)).distinct()
    missing = references.join(per_batch(parents.select(BATCHES, key)), ["batch_id", key], "left_anti")
    lost = missing.groupBy(key).agg(F.collect_set("batch_id").alias("_lost"))
    found = orders.select(ORDER.key, key, BATCHES).join(lost, key)
    return per_batch(found.withColumn(BATCHES, F.array_intersect(BATCHES, "_lost")).drop("_lost"))


def key_case_clashes(products: DataFrame, stored_codes: DataFrame | None) -> DataFrame:
    """Product rows whose code normalises (trim, upper case) like a different code.

    The other code may be in the same batch or stored: ``stored_codes``
    holds ``(code, first_batch)``, each stored code with the batch that
    added it, and a code counts as stored for every later batch.
    """
    nk = hash_key("product_code")
    rows = products.withColumn("_nk", nk).withColumn(
        "_in_batch", F.size(F.collect_set("product_code").over(Window.partitionBy("batch_id", "_nk"))) > 1
    )
    if stored_codes is not None:
        per_key = (
            stored_codes.filter(F.col("code").isNotNull())
            .groupBy(hash_key("code").alias("_nk"))
            .agg(F.collect_list(F.struct("code", "first_batch")).alias("_stored"))
        )
        rows = rows.join(per_key, "_nk", "left").withColumn(
            "_stored_clash",
            F.coalesce(F.exists("_stored", lambda s: (s["code"] != F.col("product_code"))
                                & (s["first_batch"] < F.col("batch_id"))), F.lit(False)),
        )
    else:
        rows = rows.withColumn("_stored_clash", F.lit(False))
    return _flagged(rows.filter(F.col("_in_batch") | F.col("_stored_clash")), PRODUCT, "key_case_clash")


def version_clashes(rows: DataFrame, spec: EntitySpec, versions: DataFrame) -> DataFrame:
    """Rows with a new fingerprint whose ``updated_at`` equals a stored ``load_date``.

    Such a row would give the detail satellite two rows with one key.
    ``versions`` holds ``(hk, hash_diff, load_date, first_batch)``: every
    stored version with the batch that added it; a version counts as stored
    for every later batch.
    """
    prepared = prepare(rows, spec)
    v = versions.select(F.col(spec.hk).alias(HK), "hash_diff", "load_date", "first_batch")
    by_fingerprint = v.groupBy(HK, "hash_diff").agg(F.min("first_batch").alias("_seen"))
    by_time = v.groupBy(HK, F.col("load_date").alias("updated_at")).agg(F.min("first_batch").alias("_taken"))
    clash = (
        prepared.join(by_fingerprint, [HK, "hash_diff"], "left")
        .filter(F.col("_seen").isNull() | (F.col("_seen") >= F.col("batch_id")))
        .join(by_time, [HK, "updated_at"])
        .filter(F.col("_taken") < F.col("batch_id"))
    )
    return _flagged(clash, spec, "version_clash")


def contested_keys(rows: DataFrame, spec: EntitySpec, stored: DataFrame) -> DataFrame:
    """``entity, key`` of the keys with different fingerprints at one time, among ``rows`` and ``stored`` versions.

    Only these can break the rule of :func:`version_clashes`.  ``key`` is the
    number that :func:`key_number` gives, so few bytes a row are moved.
    """
    seen = rows.select(key_number(HK).alias("key"), F.col("updated_at").alias("time"), F.xxhash64("hash_diff").alias("print"))
    seen = seen.unionByName(stored.select(
        key_number(spec.hk).alias("key"), F.col("load_date").alias("time"), F.xxhash64("hash_diff").alias("print")))
    times = seen.groupBy("key", "time").agg(F.min("print").alias("lo"), F.max("print").alias("hi")).filter("lo < hi")
    return times.select(F.lit(spec.name).alias("entity"), "key")


def key_number(hk: str) -> Column:
    return F.xxhash64(hk)


def stored_violations(products: DataFrame, new_rows: dict[str, DataFrame],
                      stored_codes: DataFrame, stored_versions: dict[str, DataFrame]) -> DataFrame:
    """Flagged rows for the rules judged against the stored vault."""
    flagged = [key_case_clashes(products, stored_codes)]
    for spec in (CUSTOMER, PRODUCT, ORDER):
        flagged.append(version_clashes(new_rows[spec.name], spec, stored_versions[spec.name]))
    return reduce(DataFrame.unionByName, flagged)


def summarise(flagged: list[DataFrame]) -> DataFrame:
    return _summarise(flagged).select(*VIOLATION_COLUMNS)


# ---------------------------------------------------------------- check_* jobs

UNIQUE_COLUMNS = ("table_name", "batch_id", "key_columns", "key_value", "rows")


def duplicate_keys(df: DataFrame, table: str, cols: list[str], per_batch: bool) -> DataFrame:
    """Key values occurring more than once; NULL keys compare as equal."""
    group = (["batch_id"] if per_batch else []) + cols
    if len(cols) == 1:
        value = F.col(cols[0]).cast("string")
    else:
        value = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    counted = df.groupBy(*group).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    return counted.select(
        F.lit(table).alias("table_name"),
        (F.col("batch_id") if per_batch else F.lit(None).cast("bigint")).alias("batch_id"),
        F.lit(",".join(cols)).alias("key_columns"),
        value.alias("key_value"),
        "rows",
    )


def duplicate_days(df: DataFrame, table: str, key: str, day: str) -> DataFrame:
    """:func:`duplicate_keys` for a table with a row for each key and day.

    A key's days of one month are counted side by side in one row, so about a
    thirtieth of the rows is shuffled.
    """
    number = F.coalesce(F.dayofmonth(day), F.lit(0))
    counted = df.groupBy(key, F.trunc(day, "month").alias("_month")).agg(
        *[F.count_if(number == d).alias(f"_{d}") for d in range(32)])
    days = F.posexplode(F.array(*[F.col(f"_{d}") for d in range(32)])).alias("_day", "rows")
    found = counted.select(key, "_month", days).filter("rows > 1").withColumn(day, F.expr("date_add(_month, _day - 1)"))
    return found.select(
        F.lit(table).alias("table_name"), F.lit(None).cast("bigint").alias("batch_id"), F.lit(f"{key},{day}").alias("key_columns"),
        F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (key, day)]).alias("key_value"), "rows",
    )


REFERENCE_COLUMNS = ("reference", "batch_id", "orphan_value", "rows")


def orphans(child: DataFrame, child_table: str, child_col: str, parent: DataFrame, parent_table: str,
            parent_col: str, per_batch: bool) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row."""
    keys = (["batch_id"] if per_batch else [])
    p = parent.select(*keys, F.col(parent_col).alias("_ref"))
    # Counted before the join, so a reference that many rows share meets the parents once.
    c = (
        child.filter(F.col(child_col).isNotNull())
        .groupBy(*keys, F.col(child_col).alias("_ref")).agg(F.count(F.lit(1)).alias("rows"))
    )
    return c.join(p, keys + ["_ref"], "left_anti").select(
        F.lit(f"{child_table}.{child_col}->{parent_table}.{parent_col}").alias("reference"),
        (F.col("batch_id") if per_batch else F.lit(None).cast("bigint")).alias("batch_id"),
        F.col("_ref").cast("string").alias("orphan_value"),
        "rows",
    )


NOT_NULL_COLUMNS = ("table_name", "batch_id", "column_name", "null_rows")


def null_violations(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """NULL counts per batch and required column, zeros included, in one pass."""
    counts = df.groupBy("batch_id").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows")) for c in cols
    ]))
    return counts.select("batch_id", stacked.alias("_s")).select(
        F.lit(table).alias("table_name"), "batch_id", "_s.column_name", "_s.null_rows",
    )


DOMAIN_COLUMNS = ("table_name", "batch_id", "column_name", "bad_rows", "max_length")


def domain_violations(df: DataFrame, table: str, text_limits: dict[str, int],
                      decimal_limits: dict[str, tuple[int, int]]) -> DataFrame:
    """Text over its character limit and decimals beyond their precision.

    Works on the raw file types: a decimal column is checked by converting
    it to the declared type, which yields NULL when the value does not fit.
    """
    checks = []
    for c, limit in text_limits.items():
        length = F.length(F.col(c).cast("string"))
        checks.append((c, length > limit, length))
    for c, (p, s) in decimal_limits.items():
        bad = F.col(c).isNotNull() & F.col(c).try_cast(T.DecimalType(p, s)).isNull()
        checks.append((c, bad, F.lit(None).cast("int")))
    aggs = []
    for c, bad, length in checks:
        aggs.append(F.count_if(bad).alias(f"{c}__bad"))
        aggs.append(F.max(F.when(bad, length)).alias(f"{c}__len"))
    counts = df.groupBy("batch_id").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__bad").cast("bigint").alias("bad_rows"),
            F.col(f"{c}__len").cast("int").alias("max_length"),
        ) for c, _, _ in checks
    ]))
    return (
        counts.select("batch_id", stacked.alias("_s"))
        .select(F.lit(table).alias("table_name"), "batch_id", "_s.column_name", "_s.bad_rows", "_s.max_length")
        .filter("bad_rows > 0")
    )


def entity_domain_limits(spec: EntitySpec) -> tuple[dict[str, int], dict[str, tuple[int, int]]]:
    text = dict(spec.text_limits)
    if spec.key not in text:
        text[spec.key] = BUSINESS_KEY_LIMIT
    return text, dict(spec.decimal_limits)

