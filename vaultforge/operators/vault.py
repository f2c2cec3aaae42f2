"""Raw-vault operators: hubs, detail and deletion satellites, links.

Each operator is a pure function from DataFrames to a DataFrame.  A
*prepared* snapshot is an extract batch with three derived columns: ``bk``
(the business key text), ``hk`` (its hash key) and ``hash_diff`` (the change
fingerprint of the tracked attributes).  New rows are found with anti joins
on the hash key, so the stored side is never scanned beyond the key columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultforge.functions.hashing import hash_diff, hash_key, key_text, link_hash_key
from vaultforge.model import EntitySpec, LinkSpec

BK = "bk"
HK = "hk"
BATCHES = "batches"


def prepare(snapshot: DataFrame, spec: EntitySpec) -> DataFrame:
    """Add the business key text, its hash key and the change fingerprint.

    Staged extracts already carry them (hashed once when staged); they are
    computed only when missing.
    """
    if {BK, HK, "hash_diff"} <= set(snapshot.columns):
        return snapshot
    return snapshot.withColumns({
        BK: key_text(spec.key),
        HK: hash_key(spec.key),
        "hash_diff": hash_diff(*spec.attributes),
    })


def _batch(df: DataFrame) -> list[str]:
    """Keep the extract's ``batch_id`` when replaying several batches at once."""
    return ["batch_id"] if "batch_id" in df.columns else []


def distinct_states(extract: DataFrame, batch_ids: list[int]) -> DataFrame:
    """Each distinct row of several snapshots once, with the sorted array ``batches`` of those that hold it.

    Most rows don't change between snapshots, so later steps read and move a
    fraction of the extract.  The batches are gathered as bits of whole numbers.
    """
    ids = sorted(batch_ids)
    words = [ids[i : i + 62] for i in range(0, len(ids), 62)]
    batch = F.col("batch_id")

    def bits(word: list[int]) -> Column:
        return reduce(lambda rest, i: F.when(batch == word[i], F.lit(1 << i)).otherwise(rest), range(len(word)), F.lit(0)).cast("long")

    columns = [c for c in extract.columns if c != "batch_id"]
    states = extract.filter(batch.isin(ids)).groupBy(*columns).agg(
        *[F.bit_or(bits(word)).alias(f"_word_{n}") for n, word in enumerate(words)])
    held = [F.when(F.col(f"_word_{n}").bitwiseAND(F.lit(1 << i)) != 0, F.lit(b).cast("long"))
            for n, word in enumerate(words) for i, b in enumerate(word)]
    return states.select(*columns, F.array_compact(F.array(*held)).alias(BATCHES))


def per_batch(states: DataFrame) -> DataFrame:
    """The snapshot rows behind :func:`distinct_states`, one for each batch that holds them."""
    return states.select(F.explode(BATCHES).alias("batch_id"), *[c for c in states.columns if c != BATCHES])


def in_batches(column: str | Column, batch_ids: list[int]) -> Column:
    """Those of an array's batches that are among ``batch_ids``."""
    return F.array_intersect(column, F.array(*[F.lit(b) for b in batch_ids]).cast("array<bigint>"))


def first_rows(states: DataFrame, batch_ids: list[int]) -> DataFrame:
    """Each state with the first of the given batches that holds it as ``batch_id``."""
    first = F.array_min(in_batches(BATCHES, batch_ids))
    return states.withColumn("batch_id", first).filter(F.col("batch_id").isNotNull()).drop(BATCHES)


def hub_row(prepared: DataFrame, spec: EntitySpec) -> DataFrame:
    return prepared.select(
        F.col(HK).alias(spec.hk),
        F.col(BK).alias(spec.bk),
        F.col("created_at").alias("load_date"),
        F.lit(spec.record_source).alias("record_source"),
        *_batch(prepared),
    )


def version_row(prepared: DataFrame, spec: EntitySpec) -> DataFrame:
    return prepared.select(
        F.col(HK).alias(spec.hk),
        F.col("updated_at").alias("load_date"),
        F.lit(spec.record_source).alias("record_source"),
        "hash_diff",
        *spec.attributes,
        *_batch(prepared),
    )


def end_date(versions: DataFrame, spec: EntitySpec) -> DataFrame:
    """Set ``load_end_date`` to the next version's ``load_date`` per key.

    The window is partitioned by hash key; a key has at most one version per
    loaded batch, so no partition grows with the data volume.
    """
    w = Window.partitionBy(spec.hk).orderBy("load_date")
    cols = [c for c in versions.columns if c != "load_end_date"]
    out = versions.select(*cols).withColumn("load_end_date", F.lead("load_date").over(w))
    return out.select(spec.hk, "load_date", "load_end_date", *[c for c in cols if c not in (spec.hk, "load_date")])


def open_deletions(deleted: DataFrame) -> DataFrame:
    return deleted.filter(F.col("load_end_date").isNull() & F.col("is_deleted"))


def apply_closes(deleted: DataFrame, closes: DataFrame, spec: EntitySpec) -> DataFrame:
    """Deletion rows with the recorded closes applied as a keyed update."""
    c = closes.select(spec.hk, "load_date", F.col("load_end_date").alias("_closed_at"))
    return (
        deleted.join(c, [spec.hk, "load_date"], "left")
        .withColumn("load_end_date", F.coalesce("load_end_date", "_closed_at"))
        .select(spec.hk, "load_date", "load_end_date", "record_source", "is_deleted")
    )


def link_rows(orders: DataFrame, products: DataFrame, link: LinkSpec) -> DataFrame:
    """One link row per order row, its product resolved to the product code.

    Orders refer to products by ``product_id``; the link hashes the code of
    the same batch's product row.  Rows without a product give nothing.
    """
    same_batch = _batch(orders) if _batch(products) else []
    p = products.select(*same_batch, "product_id", "product_code")
    o = orders.select(*same_batch, "order_id", "customer_id", "product_id", "created_at")
    return hashed_links(o.join(p, [*same_batch, "product_id"]), link)


def first_links(orders: DataFrame, products: DataFrame, link: LinkSpec, batch_ids: list[int]) -> DataFrame:
    """:func:`link_rows` for distinct states: each pair of states gives the row of the first batch that holds both."""
    p = products.select("product_id", "product_code", F.col(BATCHES).alias("_theirs"))
    o = orders.select("order_id", "customer_id", "product_id", "created_at", BATCHES)
    both = o.join(p, "product_id").withColumn(BATCHES, F.array_intersect(BATCHES, "_theirs"))
    return hashed_links(first_rows(both, batch_ids), link)


def hashed_links(joined: DataFrame, link: LinkSpec) -> DataFrame:
    order, customer, product = link.members
    return joined.select(
        link_hash_key(hash_key("order_id"), hash_key("customer_id"), hash_key("product_code")).alias(link.hk),
        hash_key("order_id").alias(order.hk),
        hash_key("customer_id").alias(customer.hk),
        hash_key("product_code").alias(product.hk),
        F.col("created_at").alias("load_date"),
        F.lit(link.record_source).alias("record_source"),
        *_batch(joined),
    )


def first_occurrence(rows: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """Per key, the row with the smallest ``order`` value (one aggregate).

    Used to replay a run of batches at once: a hub key, a version or a link
    triple is added by the first batch that brings it.
    """
    others = [c for c in rows.columns if c not in keys]
    picked = rows.groupBy(*keys).agg(F.min_by(F.struct(*others), order).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others])


def latest_rule_versions(rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """Replay loaded rows under the compare-with-latest rule in one pass.

    ``rows`` holds prepared rows from every accepted batch (one per key and
    batch) with their ``batch_id``.  Per key the rows are folded in batch
    order: a row whose ``load_date`` is already stored adds nothing;
    otherwise it adds a version when its fingerprint differs from the stored
    version with the greatest ``load_date``.  A key holds at most one row per
    batch, so each fold is bounded by the number of batches, and the fold
    runs as a JVM higher-order function.
    """
    attrs = list(spec.attributes)
    fields = ["batch_id", "load_date", "hash_diff", *attrs]
    v = rows.select(
        F.col(HK).alias(spec.hk), "batch_id", F.col("updated_at").alias("load_date"), "hash_diff", *attrs,
    )
    grouped = v.groupBy(spec.hk).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_rows"))
    element = grouped.schema["_rows"].dataType.simpleString()
    fold = F.expr(f"""
        aggregate(
          _rows,
          named_struct('latest_t', cast(null as timestamp_ntz),
                       'latest_h', cast(null as string),
                       'kept', cast(array() as {element})),
          (acc, x) -> CASE
            WHEN exists(acc.kept, k -> k.load_date = x.load_date) THEN acc
            WHEN acc.latest_h IS NOT NULL AND acc.latest_h = x.hash_diff THEN acc
            ELSE named_struct(
              'latest_t', CASE WHEN acc.latest_t IS NULL OR x.load_date > acc.latest_t
                               THEN x.load_date ELSE acc.latest_t END,
              'latest_h', CASE WHEN acc.latest_t IS NULL OR x.load_date > acc.latest_t
                               THEN x.hash_diff ELSE acc.latest_h END,
              'kept', concat(acc.kept, array(x)))
          END,
          acc -> acc.kept)
    """)
    out = grouped.select(spec.hk, F.explode(fold).alias("_v")).select(
        spec.hk,
        F.col("_v.load_date").alias("load_date"),
        F.lit(spec.record_source).alias("record_source"),
        F.col("_v.hash_diff").alias("hash_diff"),
        *[F.col(f"_v.{a}").alias(a) for a in attrs],
    )
    return end_date(out, spec)
