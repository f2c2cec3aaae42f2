"""Audit trails: what changed when, where orders belonged, and whether reports agree with the source."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultforge.functions.hashing import hash_key, link_hash_key
from vaultforge.model import ENTITIES, LINK, ORDER, EntitySpec
from vaultforge.operators import vault as ops
from vaultforge.plans import gold

Tables = Mapping[str, DataFrame]


def _differences(pairs: DataFrame, keys: list[str], spec: EntitySpec, old: str, new: str) -> DataFrame:
    """One row per attribute that differs between the structs ``old`` and ``new``; NULL differs from empty text."""
    compared = F.explode(F.array(*[
        F.struct(F.lit(a).alias("column_name"), F.col(f"{old}.{a}").cast("string").alias("old"),
                 F.col(f"{new}.{a}").cast("string").alias("new"))
        for a in spec.attributes
    ]))
    rows = pairs.select(F.lit(spec.name).alias("entity"), *keys, compared.alias("c"))
    return rows.filter(~F.col("c.old").eqNullSafe(F.col("c.new"))).select("entity", *keys, "c.*")


def attribute_change_log(t: Tables) -> DataFrame:
    """Every recorded change of an attribute, with its time and the values before and after.

    Each version is compared with the one before it by load date; first versions give nothing.
    """
    parts = []
    for e in ENTITIES:
        w = Window.partitionBy(e.hk).orderBy("load_date")
        versions = t[e.details].select(e.hk, "load_date", F.struct(*e.attributes).alias("new"))
        pairs = versions.withColumn("old", F.lag("new").over(w)).filter("old IS NOT NULL")
        pairs = pairs.join(t[e.hub].select(e.hk, F.col(e.bk).alias("business_key")), e.hk).withColumnRenamed("load_date", "changed_at")
        parts.append(_differences(pairs, ["business_key", "changed_at"], e, "old", "new"))
    return reduce(DataFrame.unionByName, parts).withColumnsRenamed({"old": "old_value", "new": "new_value"})


def reconcile_with_extract(t: Tables, extract: Mapping[str, DataFrame]) -> DataFrame:
    """Every attribute where the current dimensions and facts show something other than an extract.

    ``extract`` has the staged rows of one batch by entity name.  Keys that it
    lacks are not compared.
    """
    parts = []
    for e in ENTITIES:
        source = extract[e.name].select(F.col(ops.HK).alias(e.hk), F.col(ops.BK).alias("business_key"),
                                        F.struct(*e.attributes).alias("source"))
        shown = gold.current(t, e).select(e.hk, F.struct(*e.attributes).alias("shown"))
        parts.append(_differences(source.join(shown, e.hk), ["business_key"], e, "source", "shown"))
    return reduce(DataFrame.unionByName, parts).withColumnsRenamed({"old": "source_value", "new": "vault_value"})


def order_link_periods(t: Tables, orders: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """When each order belonged to which customer and product.

    ``orders`` and ``products`` hold the staged rows of all accepted batches.  A
    period is a longest run of batches that hold the order with the same customer
    and product; batches without the order neither end nor split it.
    """
    o, c, p = LINK.members
    codes = products.select("batch_id", "product_id", "product_code")
    triples = orders.select("batch_id", "order_id", "customer_id", "product_id").join(codes, ["batch_id", "product_id"])
    keys = {m.hk: hash_key(key) for m, key in zip(LINK.members, ("order_id", "customer_id", "product_code"))}
    held = triples.select("batch_id", link_hash_key(*keys.values()).alias(LINK.hk), *[k.alias(n) for n, k in keys.items()])
    w = Window.partitionBy(ORDER.hk).orderBy("batch_id")
    starts = held.withColumn("before", F.lag(LINK.hk).over(w)).filter(f"before IS NULL OR before <> {LINK.hk}")
    starts = starts.join(F.broadcast(calendar.select("batch_id", F.col("loaded_at").alias("valid_from"))), "batch_id")
    periods = starts.withColumn("valid_to", F.lead("valid_from").over(w))
    for member, name in ((o, "order_id"), (c, "customer_id"), (p, "product_code")):
        periods = periods.join(t[member.hub].select(member.hk, F.col(member.bk).alias(name)), member.hk)
    return periods.select(LINK.hk, "order_id", "customer_id", "product_code", "valid_from", "valid_to")
