"""What each load changed in the star schema, without rebuilding its earlier states.

The load journal knows with which batch a version, a deletion or a return came.
Per key these few events give the states that the dimensions and facts showed
one after the other; a state that shows the same as the one before is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultforge.model import CUSTOMER, LINK, ORDER, PRODUCT, EntitySpec
from vaultforge.plans.journal import JournalState


def shown_states(state: JournalState, spec: EntitySpec) -> DataFrame:
    """``hk, batch_id, next_batch, attributes, is_deleted, deleted_at``: each state a key was shown in.

    The state holds from ``batch_id`` on until ``next_batch``, which is NULL for the current one.
    """
    version = F.struct("load_date", *spec.attributes)
    deletion = F.struct("is_deleted", F.when(F.col("is_deleted"), F.col("load_date")).alias("deleted_at"))
    versions = state.versions(spec).select(spec.hk, "batch_id", version.alias("version"))
    found = state.deletion_rows(spec).select(spec.hk, "batch_id", deletion.alias("deletion"))
    returned = state.closes(spec).withColumn("is_deleted", F.lit(False)).select(spec.hk, "batch_id", deletion.alias("deletion"))
    events = (
        versions.unionByName(found, allowMissingColumns=True).unionByName(returned, allowMissingColumns=True)
        .groupBy(spec.hk, "batch_id").agg(F.max("version").alias("version"), F.max("deletion").alias("deletion"))
    )
    by_batch = Window.partitionBy(spec.hk).orderBy("batch_id")
    so_far = by_batch.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    now = events.select(
        spec.hk, "batch_id", F.max("version").over(so_far).alias("v"),
        F.last("deletion", ignorenulls=True).over(so_far).alias("d"),
    ).select(spec.hk, "batch_id", F.struct(
        *[F.col(f"v.{a}").alias(a) for a in spec.attributes],
        F.coalesce("d.is_deleted", F.lit(False)).alias("is_deleted"), F.col("d.deleted_at").alias("deleted_at"),
    ).alias("shown"))
    changed = now.withColumn("before", F.lag("shown").over(by_batch)).filter(~F.col("shown").eqNullSafe(F.col("before")))
    return changed.select(spec.hk, "batch_id", F.lead("batch_id").over(by_batch).alias("next_batch"), "shown.*")


def _dimension(state: JournalState, spec: EntitySpec, key: str, business_key: str) -> DataFrame:
    first = F.row_number().over(Window.partitionBy(spec.hk).orderBy("batch_id")) == 1
    states = shown_states(state, spec).withColumn("change", F.when(first, "insert").otherwise("update"))
    return states.join(state.hub(spec).select(spec.hk, spec.bk), spec.hk).select(
        "batch_id", "change", F.col(spec.hk).alias(key), F.col(spec.bk).alias(business_key),
        *spec.attributes, "is_deleted", "deleted_at")


def fact_states(state: JournalState) -> DataFrame:
    """Each state of each order fact, with the batch that brought it and the one that replaced it."""
    o = ORDER
    links = state.link().select(
        F.col(LINK.hk).alias("order_key"), F.col(CUSTOMER.hk).alias("customer_key"), F.col(PRODUCT.hk).alias("product_key"),
        o.hk, F.col("load_date").alias("order_loaded_at"), F.col("batch_id").alias("linked"))
    orders = shown_states(state, o).join(state.hub(o).select(o.hk, F.col(o.bk).alias("order_id")), o.hk)
    # A link row starts with the state that its order has by then.
    reached = F.col("next_batch").isNull() | (F.col("next_batch") > F.col("linked"))
    return links.join(orders, o.hk).filter(reached).select(
        F.greatest("batch_id", "linked").alias("batch_id"), "next_batch",
        F.when(F.col("batch_id") <= F.col("linked"), "insert").otherwise("update").alias("change"),
        "order_key", "customer_key", "product_key", "order_id", "order_date", "quantity", "unit_price",
        "total_amount", "status", "order_loaded_at", "is_deleted", "deleted_at")


def star_schema_changes(state: JournalState) -> dict[str, DataFrame]:
    """The rows of each star-schema table that a load added or changed, in full.

    ``batch_id`` and ``change`` (insert or update) come before the table's own
    columns.  ``dim_customer`` goes without ``valid_as_of``, which moves for every
    customer.  Putting the rows of each batch in turn into an empty copy, by key,
    gives the current tables.
    """
    return {
        "dim_customer": _dimension(state, CUSTOMER, "customer_key", "customer_id"),
        "dim_product": _dimension(state, PRODUCT, "product_key", "product_code"),
        "fact_orders": fact_states(state).drop("next_batch"),
    }


def revenue_restatements(state: JournalState, accepted: list[int]) -> DataFrame:
    """Each month's orders and revenue as reported after each accepted batch, and the change since the one before.

    A fact counts from the batch that brought its state until the one that replaced
    it, so the figures are running sums of what each load added and took away.
    """
    money = "decimal(22,2)"
    counted = fact_states(state).filter("status IS NOT NULL AND status <> 'cancelled'").withColumn(
        "order_month", F.trunc("order_date", "month"))
    moves = counted.select("order_month", "batch_id", F.lit(1).alias("n"), F.col("total_amount").alias("usd")).union(
        counted.filter("next_batch IS NOT NULL").select("order_month", "next_batch", F.lit(-1), -F.col("total_amount")))
    # Months times batches are few, whatever the number of orders; each pair gets a row, also without a change.
    every = moves.select("order_month").distinct().select(
        "order_month", F.explode(F.lit(accepted).cast("array<bigint>")), F.lit(0), F.lit(0).cast(money))
    sums = moves.union(every).groupBy("order_month", "batch_id").agg(F.sum("n").alias("n"), F.sum("usd").cast(money).alias("change_usd"))
    by_batch = Window.partitionBy("order_month").orderBy("batch_id")
    totals = sums.select(
        "batch_id", "order_month", F.sum("n").over(by_batch).alias("total_orders"),
        F.sum("change_usd").over(by_batch).cast(money).alias("total_revenue_usd"), "change_usd",
    ).withColumn("_before", F.lag("total_orders", 1, 0).over(by_batch))
    return totals.filter("total_orders > 0 OR _before > 0").drop("_before")
