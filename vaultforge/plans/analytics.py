"""Reports and lookups beyond the star schema.

Every function reads vault tables (a mapping from table name to DataFrame)
and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultforge.functions.hashing import hash_key
from vaultforge.functions.numeric import hours_between, round_half_up
from vaultforge.model import CUSTOMER, ENTITIES, LINK, ORDER, PRODUCT
from vaultforge.operators import pit as pit_ops
from vaultforge.plans import gold

Tables = Mapping[str, DataFrame]


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _ts(v) -> Column:
    return F.lit(v).cast("timestamp_ntz")


# ---------------------------------------------------------------- vault views per entity

def date_spines(t: Tables) -> DataFrame:
    return _union([
        pit_ops.date_spine(t[e.details], t[e.deleted]).select(F.lit(e.name).alias("entity"), "snapshot_date")
        for e in ENTITIES
    ])


def key_date_grids(t: Tables) -> DataFrame:
    return _union([
        pit_ops.key_date_grid(t[e.hub], t[e.details], t[e.deleted], e.hk)
        .select(F.lit(e.name).alias("entity"), F.col(e.hk).alias("hub_hk"), "snapshot_date", "upper_bound")
        for e in ENTITIES
    ])


def latest_snapshots(t: Tables) -> DataFrame:
    return _union([
        gold.latest(t, e).select(F.lit(e.name).alias("entity"), F.col(e.hk).alias("hub_hk"), "snapshot_date",
                                 "details_ldts", "deleted_ldts")
        for e in ENTITIES
    ])


def deletion_statuses(t: Tables) -> DataFrame:
    return _union([
        gold.deletion_status(t, e).select(F.lit(e.name).alias("entity"), F.col(e.hk).alias("hub_hk"),
                                          "is_deleted", "deleted_at")
        for e in ENTITIES
    ])


def deletion_events(t: Tables, calendar: DataFrame) -> DataFrame:
    """When each key was found deleted and when it came back, per batch.

    Deletion rows are stamped with the load time of the batch that opened
    or closed them; the calendar (one row per batch) maps times to batches.
    """
    cal = F.broadcast(calendar.select("batch_id", F.col("loaded_at").alias("at")))
    parts = []
    for e in ENTITIES:
        d = t[e.deleted].join(t[e.hub].select(e.hk, e.bk), e.hk)
        opened = d.select(F.col(e.bk).alias("business_key"), F.col("load_date").alias("at"), F.lit("deleted").alias("event"))
        closed = d.filter(F.col("load_end_date").isNotNull()).select(
            F.col(e.bk).alias("business_key"), F.col("load_end_date").alias("at"), F.lit("returned").alias("event"))
        parts.append(opened.unionByName(closed).withColumn("entity", F.lit(e.name)))
    return _union(parts).join(cal, "at").select("entity", "business_key", "batch_id", "event", "at")


def asof_versions(t: Tables, order_rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """For each (batch, order) of the extracts: the latest version before the extract."""
    probes = (
        order_rows.select("batch_id", "order_id").distinct()
        .join(F.broadcast(calendar.select("batch_id", "extracted_at")), "batch_id")
        .withColumn("_hk", hash_key("order_id"))
    )
    found = pit_ops.asof_lookup(probes, t[ORDER.details], "_hk", "extracted_at", ORDER.hk)
    return found.select("batch_id", "order_id", "version_load_date")


# ---------------------------------------------------------------- history-aware reporting

def dim_customer_history(t: Tables) -> DataFrame:
    c = CUSTOMER
    return t[c.details].join(t[c.hub].select(c.hk, c.bk), c.hk).select(
        F.col(c.hk).alias("customer_key"), F.col(c.bk).alias("customer_id"),
        F.col("load_date").alias("valid_from"), F.col("load_end_date").alias("valid_to"),
        F.col("load_end_date").isNull().alias("is_current"), *c.attributes,
    )


def customer_as_of(t: Tables, day) -> DataFrame:
    """Customers as they stood at the end of ``day``, read through PIT runs.

    Only the sparse PIT runs covering ``day`` are touched; the dense table
    is not needed.
    """
    c = CUSTOMER
    d = F.lit(day).cast("date")
    runs = pit_ops.pit_runs(t[c.hub], t[c.details], t[c.deleted], c.hk).filter(
        (F.col("day_from") <= d) & (F.col("day_to") >= d) & F.col("details_ldts").isNotNull())
    versions = t[c.details].withColumnRenamed("load_date", "details_ldts")
    dels = t[c.deleted].select(c.hk, F.col("load_date").alias("deleted_ldts"), F.col("load_end_date").alias("_end"),
                               F.col("is_deleted").alias("_flag"))
    midnight = F.date_add(d, 1).cast("timestamp_ntz")
    deleted = F.coalesce(F.col("_flag").eqNullSafe(True) & (F.col("_end").isNull() | (F.col("_end") >= midnight)),
                         F.lit(False))
    return (
        runs.join(versions.drop("load_end_date"), [c.hk, "details_ldts"])
        .join(dels, [c.hk, "deleted_ldts"], "left")
        .join(t[c.hub].select(c.hk, c.bk), c.hk)
        .select(F.col(c.bk).alias("customer_id"), *c.attributes, deleted.alias("is_deleted"))
    )


def revenue_by_tier_at_order_time(t: Tables) -> DataFrame:
    """Revenue by the tier each customer held at the end of the order date.

    The tier lookup is a validity-interval join of the facts to the
    customer's versions on the customer key (a handful of versions per
    customer); adaptive execution splits customers with many orders.
    """
    c = CUSTOMER
    fact = gold.counted_orders(gold.fact_orders(t)).withColumn(
        "_bound", F.date_add("order_date", 1).cast("timestamp_ntz"))
    tiers = pit_ops.asof_lookup(fact, t[c.details], "customer_key", "_bound", c.hk, {"tier": "tier_at_order"})
    p = gold.dim_product(t).select("product_key", F.col("category").alias("product_category"))
    return tiers.join(p, "product_key").groupBy("tier_at_order", "product_category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue_usd"),
    )


def daily_order_status_counts(t: Tables) -> DataFrame:
    """Live orders per status at each day's end, from the sparse PIT runs.

    Each run says which version and deletion row a key points at over a
    stretch of days; the part of the run in which the order is not deleted
    contributes +1 on its first day and -1 after its last, and a running
    sum per status over the days gives the counts.  The work grows with
    the number of versions, not with keys times days.
    """
    o = ORDER
    runs = pit_ops.pit_runs(t[o.hub], t[o.details], t[o.deleted], o.hk).filter(F.col("details_ldts").isNotNull())
    versions = t[o.details].select(o.hk, F.col("load_date").alias("details_ldts"), "status")
    dels = t[o.deleted].select(o.hk, F.col("load_date").alias("deleted_ldts"), F.col("load_end_date").alias("_end"))
    r = runs.join(versions, [o.hk, "details_ldts"]).join(dels, [o.hk, "deleted_ldts"], "left")
    # Live from the day the pointed-at deletion closed (a close at midnight
    # counts for the day it starts); never live while it is open.
    live_from = F.when(F.col("deleted_ldts").isNull(), F.col("day_from")).when(
        F.col("_end").isNull(), F.lit(None)).otherwise(F.greatest("day_from", F.to_date("_end")))
    pieces = r.select("status", live_from.alias("_from"), F.col("day_to").alias("_to")).filter(
        F.col("_from").isNotNull() & (F.col("_from") <= F.col("_to")))
    deltas = (
        pieces.select("status", F.col("_from").alias("day"), F.lit(1).alias("d"))
        .unionByName(pieces.select("status", F.date_add("_to", 1).alias("day"), F.lit(-1).alias("d")))
        .groupBy("status", "day").agg(F.sum("d").alias("d"))
    )
    spine = pit_ops.date_spine(t[o.details], t[o.deleted])
    statuses = deltas.select("status").distinct()
    # Days x statuses: both sides are small aggregates; adaptive execution
    # chooses the join from their measured sizes.
    grid = spine.crossJoin(statuses).withColumnRenamed("snapshot_date", "day")
    w = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = grid.join(
        deltas.select(F.col("status").alias("_status"), F.col("day").alias("_day"), "d"),
        F.col("status").eqNullSafe(F.col("_status")) & (F.col("day") == F.col("_day")), "left").withColumn(
        "orders", F.sum(F.coalesce("d", F.lit(0))).over(w).cast("bigint"))
    return counted.filter("orders > 0").select(F.col("day").alias("snapshot_date"), "status", "orders")


def status_transition_counts(t: Tables) -> DataFrame:
    o = ORDER
    w = Window.partitionBy(o.hk).orderBy("load_date")
    steps = t[o.details].select(
        o.hk, F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
        (F.row_number().over(w) == 1).alias("is_first"),
    )
    return steps.groupBy("from_status", "to_status", "is_first").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct(o.hk).alias("orders"))


def customer_lifetime_value(t: Tables) -> DataFrame:
    per_customer = gold.counted_orders(gold.fact_orders(t)).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue_usd"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return gold.dim_customer(t).select("customer_key", "customer_id").join(per_customer, "customer_key", "left").select(
        "customer_id",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("total_revenue_usd", F.lit(0).cast("decimal(22,2)")).alias("total_revenue_usd"),
        "first_order_date", "last_order_date",
    )


def product_price_history(t: Tables) -> DataFrame:
    p = PRODUCT
    w = Window.partitionBy(p.hk).orderBy("load_date")
    v = t[p.details].select(
        p.hk, "load_date", "unit_price", F.lag("unit_price").over(w).alias("previous_price"),
        (F.row_number().over(w) == 1).alias("_first"),
    ).filter(F.col("_first") | ~F.col("unit_price").eqNullSafe(F.col("previous_price")))
    pct = F.when(F.col("previous_price").isNotNull() & (F.col("previous_price") != 0),
                 round_half_up((F.col("unit_price") - F.col("previous_price")) * 100 / F.col("previous_price"), 2))
    return v.join(t[p.hub].select(p.hk, p.bk), p.hk).select(
        F.col(p.bk).alias("product_code"), F.col("load_date").alias("valid_from"), "unit_price",
        F.col("previous_price").cast("decimal(10,2)"), pct.alias("change_pct"),
    )


def top_products_by_category(t: Tables, top: int = 10) -> DataFrame:
    revenue = gold.counted_orders(gold.fact_orders(t)).groupBy("product_key").agg(
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue_usd"))
    ranked = revenue.join(gold.dim_product(t).select("product_key", "product_code", "product_name", "category"), "product_key")
    w = Window.partitionBy("category").orderBy(F.desc("revenue_usd"), F.asc("product_code"))
    return ranked.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top).select(
        F.col("category").alias("product_category"), F.col("rank").cast("int"), "product_code", "product_name",
        "revenue_usd")


def order_reassignments(t: Tables) -> DataFrame:
    o = ORDER
    per_order = t[LINK.name].groupBy(o.hk).agg(
        F.count(F.lit(1)).alias("link_rows"),
        F.count_distinct(CUSTOMER.hk).alias("customers"),
        F.count_distinct(PRODUCT.hk).alias("products"),
        F.min("load_date").alias("first_loaded_at"),
        F.max("load_date").alias("last_loaded_at"),
    ).filter("link_rows > 1")
    return per_order.join(t[o.hub].select(o.hk, o.bk), o.hk).select(
        F.col(o.bk).alias("order_id"), "link_rows", "customers", "products", "first_loaded_at", "last_loaded_at")


def stale_open_orders(t: Tables, as_of, days: int = 14) -> DataFrame:
    o = ORDER
    now = _ts(as_of)
    current = t[o.details].filter(F.col("load_end_date").isNull())
    status = gold.deletion_status(t, o).select(o.hk, "is_deleted")
    open_ = ~F.coalesce(F.col("status").isin("delivered", "cancelled", "returned"), F.lit(False))
    old = F.col("load_date") < now - F.expr(f"INTERVAL {int(days)} DAYS")
    return (
        current.filter(open_ & old)
        .join(status, o.hk).filter(~F.col("is_deleted"))
        .join(t[o.hub].select(o.hk, o.bk), o.hk)
        .select(F.col(o.bk).alias("order_id"), "status", F.col("load_date").alias("status_since"),
                hours_between(F.col("load_date"), now).alias("hours_open"))
    )


def approx_buyers_by_category_month(t: Tables, rsd: float = 0.01) -> DataFrame:
    f = gold.counted_orders(gold.fact_orders(t)).join(
        gold.dim_product(t).select("product_key", F.col("category").alias("product_category")), "product_key")
    return f.groupBy("product_category", F.trunc("order_date", "month").alias("order_month")).agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("buyers"),
        F.count(F.lit(1)).alias("orders"),
    )


def approx_status_duration_percentiles(timeline: DataFrame, accuracy: int = 10000) -> DataFrame:
    t = timeline.filter(F.col("duration_hours").isNotNull()).withColumn("_h", F.col("duration_hours").cast("double"))
    q = F.percentile_approx("_h", [0.5, 0.9, 0.99], accuracy)
    return t.groupBy("status", "status_state").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "status", "status_state", "rows",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def tier_movement_by_month(history: DataFrame) -> DataFrame:
    return history.groupBy(F.trunc("tier_start", "month").alias("month"), "change_direction").agg(
        F.count(F.lit(1)).alias("versions"), F.count_distinct("customer_id").alias("customers"))


def daily_revenue_rolling(t: Tables, window_days: int = 7) -> DataFrame:
    """Daily revenue with a trailing total over ``window_days`` calendar days.

    Each day's total is sent to the days whose window contains it (a fixed
    fan-out of ``window_days``) and summed there, so no window spans the
    whole table.
    """
    daily = gold.counted_orders(gold.fact_orders(t)).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue_usd"))
    spread = daily.select(
        F.explode(F.sequence(F.col("order_date"), F.date_add("order_date", window_days - 1),
                             F.expr("INTERVAL 1 DAY"))).alias("order_date"),
        "revenue_usd",
    ).groupBy("order_date").agg(F.sum("revenue_usd").cast("decimal(22,2)").alias("revenue_7d_usd"))
    return daily.join(spread, "order_date").select("order_date", "orders", "revenue_usd", "revenue_7d_usd")



def dim_product_history(t: Tables) -> DataFrame:
    """Type-2 product dimension: every version with its validity interval."""
    p = PRODUCT
    return t[p.details].join(t[p.hub].select(p.hk, p.bk), p.hk).select(
        F.col(p.hk).alias("product_key"), F.col(p.bk).alias("product_code"),
        F.col("load_date").alias("valid_from"), F.col("load_end_date").alias("valid_to"),
        F.col("load_end_date").isNull().alias("is_current"), *p.attributes,
    )


def order_lifecycle_summary(t: Tables) -> DataFrame:
    """Per order: versions, first and current status, and time to a final status.

    ``final_at`` is the start of the order's first version whose status is
    final (delivered or cancelled); hours run from the order's creation (its
    hub load date).  One aggregate per order key.
    """
    o = ORDER
    final = F.col("status").isin("delivered", "cancelled")
    per_order = t[o.details].groupBy(o.hk).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("status", "load_date").alias("first_status"),
        F.max_by("status", "load_date").alias("current_status"),
        F.min(F.when(final, F.col("load_date"))).alias("final_at"),
    )
    return per_order.join(t[o.hub].select(o.hk, o.bk, F.col("load_date").alias("created_at")), o.hk).select(
        F.col(o.bk).alias("order_id"), "versions", "first_status", "current_status", "created_at", "final_at",
        F.when(F.col("final_at").isNotNull(), hours_between(F.col("created_at"), F.col("final_at")))
        .alias("hours_to_final"),
    )
