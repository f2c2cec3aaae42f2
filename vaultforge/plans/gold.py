"""Star schema on top of the vault: dimensions, facts and reports.

All functions take the vault tables (a mapping from table name to
DataFrame) and, where a report needs "now", an explicit ``as_of``
timestamp.  Current state is read through the latest PIT pointers;
:func:`latest` derives them from the satellites, which after a full PIT
rebuild gives the same rows as scanning the dense PIT for each key's newest
row (see :func:`vaultforge.operators.pit.latest_pointers`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultforge import fs
from vaultforge.functions.numeric import days_between, exact_mean, hours_between
from vaultforge.model import CUSTOMER, FINAL_STATUSES, LINK, ORDER, PRODUCT, TIER_LADDER, EntitySpec
from vaultforge.operators import pit as pit_ops
from vaultforge.plans.releases import Release

Tables = Mapping[str, DataFrame]


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def current(tables: Tables, spec: EntitySpec) -> DataFrame:
    """Per key: its newest version, newest deletion row and deletion status.

    Columns: ``hk, snapshot_date, details_ldts, deleted_ldts, is_deleted,
    deleted_at`` and the version's attributes.  One ``max_by`` aggregate
    per satellite (partial aggregation before the shuffle, no join back);
    ``snapshot_date`` is the spine's last day, where a fully rebuilt PIT
    holds exactly these pointers.
    """
    d = tables[spec.details]
    attrs = [c for c in d.columns if c not in (spec.hk, "load_date", "load_end_date", "record_source", "hash_diff")]
    newest = d.groupBy(spec.hk).agg(F.max_by(F.struct("load_date", *attrs), "load_date").alias("_v"))
    dels = tables[spec.deleted].groupBy(spec.hk).agg(
        F.max_by(F.struct("load_date", "load_end_date", "is_deleted"), "load_date").alias("_d"))
    hi = pit_ops.spine_bounds(d, tables[spec.deleted]).select(F.col("hi").alias("snapshot_date"))
    deleted = F.coalesce(F.col("_d.is_deleted").eqNullSafe(True) & F.col("_d.load_end_date").isNull(), F.lit(False))
    return newest.join(dels, spec.hk, "left").crossJoin(hi).select(
        spec.hk, "snapshot_date",
        F.col("_v.load_date").alias("details_ldts"),
        F.col("_d.load_date").alias("deleted_ldts"),
        deleted.alias("is_deleted"),
        F.when(deleted, F.col("_d.load_date")).alias("deleted_at"),
        *[F.col(f"_v.{a}").alias(a) for a in attrs],
    )


def latest(tables: Tables, spec: EntitySpec) -> DataFrame:
    """Per key: ``hk, snapshot_date, details_ldts, deleted_ldts``."""
    return current(tables, spec).select(spec.hk, "snapshot_date", "details_ldts", "deleted_ldts")


def deletion_status(tables: Tables, spec: EntitySpec) -> DataFrame:
    """``hk, is_deleted, deleted_at`` (with the pointers) for each key with a version.

    A key is deleted when the deletion row its pointer names is still open.
    """
    return current(tables, spec).select(spec.hk, "snapshot_date", "details_ldts", "deleted_ldts",
                                        "is_deleted", "deleted_at")


def _current(tables: Tables, spec: EntitySpec) -> DataFrame:
    """Current state joined to the hub's business key."""
    return current(tables, spec).join(tables[spec.hub].select(spec.hk, spec.bk), spec.hk)


def dim_customer(tables: Tables) -> DataFrame:
    c = CUSTOMER
    return _current(tables, c).select(
        F.col(c.hk).alias("customer_key"), F.col(c.bk).alias("customer_id"),
        *c.attributes, F.col("snapshot_date").alias("valid_as_of"), "is_deleted", "deleted_at",
    )


def dim_product(tables: Tables) -> DataFrame:
    p = PRODUCT
    return _current(tables, p).select(
        F.col(p.hk).alias("product_key"), F.col(p.bk).alias("product_code"),
        *p.attributes, "is_deleted", "deleted_at",
    )


def fact_orders(tables: Tables) -> DataFrame:
    o = ORDER
    current = _current(tables, o)
    link = tables[LINK.name]
    return link.join(current, o.hk).select(
        F.col(LINK.hk).alias("order_key"),
        F.col(CUSTOMER.hk).alias("customer_key"),
        F.col(PRODUCT.hk).alias("product_key"),
        F.col(o.bk).alias("order_id"),
        "order_date", "quantity", "unit_price", "total_amount", "status",
        link["load_date"].alias("order_loaded_at"),
        "is_deleted", "deleted_at",
    )


def fact_order_status_timeline(tables: Tables, as_of) -> DataFrame:
    """Every order version with start, end, hours, state and step number.

    The step number runs per order by start time, then link hash, so an
    order linked twice repeats each version under consecutive steps.
    """
    o = ORDER
    now = _ts(as_of)
    versions = tables[o.details].join(tables[o.hub].select(o.hk, o.bk), o.hk)
    link = tables[LINK.name].select(o.hk, LINK.hk, CUSTOMER.hk, PRODUCT.hk)
    rows = versions.join(link, o.hk, "left")
    closed = F.col("load_end_date").isNotNull()
    final = F.col("status").isin(*FINAL_STATUSES)
    state = F.when(closed, "completed").when(final, "final").otherwise("in_progress")
    end = F.when(closed, F.col("load_end_date")).otherwise(now)
    hours = F.when(closed | final, hours_between(F.col("load_date"), end))
    w = Window.partitionBy(o.hk).orderBy("load_date", LINK.hk)
    return rows.select(
        F.col(o.bk).alias("order_id"),
        F.col(CUSTOMER.hk).alias("customer_key"),
        F.col(PRODUCT.hk).alias("product_key"),
        "status",
        F.col("load_date").alias("status_start"),
        end.alias("status_end"),
        hours.alias("duration_hours"),
        state.alias("status_state"),
        F.row_number().over(w).cast("bigint").alias("status_step_number"),
    )


def counted_orders(fact: DataFrame) -> DataFrame:
    """Fact rows that count as sales: status known and not cancelled."""
    return fact.filter(F.col("status").isNotNull() & (F.col("status") != "cancelled"))


def revenue_report(fact: DataFrame, dim_c: DataFrame, dim_p: DataFrame, active_only: bool = False) -> DataFrame:
    """Orders, units, revenue and mean order value by tier, category and product.

    ``active_only`` leaves out rows whose order, customer or product is
    deleted now.  Orders are summed per customer and product before they meet
    the dimensions, so a customer with very many orders joins as a few rows.
    """
    f = counted_orders(fact)
    if active_only:
        f, dim_c, dim_p = (df.filter(~F.col("is_deleted")) for df in (f, dim_c, dim_p))
    sums = f.groupBy("customer_key", "product_key").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("quantity").alias("_units"), F.sum("total_amount").alias("_revenue"),
    )
    c = dim_c.select("customer_key", F.col("tier").alias("customer_tier"))
    p = dim_p.select("product_key", F.col("category").alias("product_category"), "product_name")
    agg = sums.join(c, "customer_key").join(p, "product_key").groupBy(
        "customer_tier", "product_category", "product_name"
    ).agg(
        F.sum("_orders").alias("total_orders"),
        F.sum("_units").cast("bigint").alias("total_units_sold"),
        F.sum("_revenue").cast("decimal(22,2)").alias("total_revenue_usd"),
    )
    return agg.withColumn(
        "avg_order_value", exact_mean(F.col("total_revenue_usd"), F.col("total_orders"), 2, 22)
    ).orderBy(F.desc_nulls_first("total_revenue_usd"))


def status_durations(timeline: DataFrame) -> DataFrame:
    t = timeline.filter(F.col("duration_hours").isNotNull())
    agg = t.groupBy("status", "status_state").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("duration_hours").alias("_sum"),
        F.count("duration_hours").alias("_n"),
        F.min("duration_hours").alias("min_hours"),
        F.max("duration_hours").alias("max_hours"),
        F.count_if(F.col("status_state") == "in_progress").alias("currently_in_progress"),
        F.count_if(F.col("status_state") == "final").alias("reached_final"),
        F.count_if(F.col("status_state") == "completed").alias("transitioned_out"),
    )
    return agg.select(
        "status", "status_state", "order_count",
        exact_mean(F.col("_sum"), F.col("_n"), 2, 18).alias("avg_hours_in_status"),
        F.col("min_hours").cast("decimal(18,2)"), F.col("max_hours").cast("decimal(18,2)"),
        "currently_in_progress", "reached_final", "transitioned_out",
    ).orderBy(F.asc_nulls_last("status"), F.asc_nulls_last("status_state"))


def tier_ranks(spark) -> DataFrame:
    """The tier ladder as ``(tier, tier_rank)``, rank 1 for the lowest."""
    return spark.createDataFrame([(t, i + 1) for i, t in enumerate(TIER_LADDER)], "tier string, tier_rank int")


def customer_tier_history(tables: Tables, as_of, dim_c: DataFrame | None = None) -> DataFrame:
    """Each customer version with a ranked tier, its predecessor and direction."""
    c = CUSTOMER
    spark = tables[c.details].sparkSession
    now = _ts(as_of)
    ranks = F.broadcast(tier_ranks(spark))  # four rows
    kept = tables[c.details].join(ranks, "tier").join(tables[c.hub].select(c.hk, c.bk), c.hk)
    w = Window.partitionBy(c.hk).orderBy("load_date")
    whole = Window.partitionBy(c.hk)
    prev_rank = F.lag("tier_rank").over(w)
    direction = (
        F.when(prev_rank.isNull(), "initial")
        .when(F.col("tier_rank") > prev_rank, "upgrade")
        .when(F.col("tier_rank") < prev_rank, "downgrade")
        .otherwise("lateral")
    )
    hist = kept.select(
        c.hk,
        F.col(c.bk).alias("customer_id"),
        "full_name",
        F.row_number().over(w).cast("bigint").alias("tier_step"),
        F.lag("tier").over(w).alias("previous_tier"),
        F.col("tier").alias("current_tier"),
        direction.alias("change_direction"),
        F.col("load_date").alias("tier_start"),
        F.col("load_end_date").alias("tier_end"),
        days_between(F.col("load_date"), F.coalesce(F.col("load_end_date"), now)).alias("days_in_tier"),
        F.col("load_end_date").isNull().alias("is_current_tier"),
        F.count(F.lit(1)).over(whole).cast("bigint").alias("total_tier_changes"),
    )
    d = (dim_c if dim_c is not None else dim_customer(tables)).select(
        F.col("customer_key").alias(c.hk), "is_deleted", "deleted_at")
    return hist.join(d, c.hk, "left").drop(c.hk).orderBy(F.asc_nulls_last("customer_id"), "tier_step")


GOLD_VIEWS = (
    "dim_customer", "dim_product", "fact_orders", "fact_order_status_timeline",
    "rpt_revenue_by_tier_and_category", "rpt_order_status_durations", "rpt_customer_tier_history",
)


def publish_gold(tables: Tables, as_of, release: Release) -> None:
    """Store the seven gold outputs of one vault state and one ``as_of`` as a release.

    The reports are computed from the stored dimensions and facts.
    """
    parts = {"dim_customer": dim_customer(tables), "dim_product": dim_product(tables), "fact_orders": fact_orders(tables),
             "fact_order_status_timeline": fact_order_status_timeline(tables, as_of)}
    written = fs.run_concurrently([lambda n=n, d=d: release.write(n, d) for n, d in parts.items()])
    dc, dp, fo, tl = written
    reports = {"rpt_revenue_by_tier_and_category": revenue_report(fo, dc, dp), "rpt_order_status_durations": status_durations(tl),
               "rpt_customer_tier_history": customer_tier_history(tables, as_of, dc)}
    fs.run_concurrently([lambda n=n, d=d: release.write(n, d) for n, d in reports.items()])
    release.complete()


def refresh_gold(tables: Tables, as_of, register: bool = True) -> dict[str, DataFrame]:
    """Define the seven gold outputs over one vault state and one ``as_of``.

    Nothing is computed here; with ``register`` each output is also a temp
    view under its name.
    """
    dc, dp, fo = dim_customer(tables), dim_product(tables), fact_orders(tables)
    tl = fact_order_status_timeline(tables, as_of)
    views = {
        "dim_customer": dc,
        "dim_product": dp,
        "fact_orders": fo,
        "fact_order_status_timeline": tl,
        "rpt_revenue_by_tier_and_category": revenue_report(fo, dc, dp),
        "rpt_order_status_durations": status_durations(tl),
        "rpt_customer_tier_history": customer_tier_history(tables, as_of, dc),
    }
    if register:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
    return views


