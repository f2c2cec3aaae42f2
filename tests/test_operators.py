"""Vault operators on small made-up frames."""

import datetime as dt
from functools import reduce

from support import rows
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultforge.functions import hashing
from vaultforge.model import CUSTOMER, LINK
from vaultforge.operators import checks
from vaultforge.operators import vault as ops
from vaultforge.plans.journal import closes_schema, deleted_schema
from vaultforge.sources.extracts import EXTRACT_SCHEMAS

T = dt.datetime


def snapshot(spark, data, batch_id=1):
    # Made-up customers for the test.
    full = [(batch_id, cid, name, "x@example.com", None, "US", tier, T(2024, 1, 1), upd) for cid, name, tier, upd in data]
    return ops.prepare(spark.createDataFrame(full, EXTRACT_SCHEMAS["customer_snapshots"]), CUSTOMER)


def test_first_batch_adds_the_hub_key(spark):
    both = snapshot(spark, [(1, "A", "gold", T(2024, 1, 1))]).unionByName(
        snapshot(spark, [(1, "A", "gold", T(2024, 1, 1)), (2, "B", "gold", T(2024, 1, 1))], 2))
    added = ops.first_occurrence(ops.hub_row(both, CUSTOMER), [CUSTOMER.bk])
    assert {r.customer_bk: r.batch_id for r in added.collect()} == {"1": 1, "2": 2}


def test_history_and_latest_rules(spark):
    loads = [("gold", T(2024, 1, 1)), ("silver", T(2024, 1, 2)), ("gold", T(2024, 1, 3)), ("bronze", T(2024, 1, 3))]
    rows_ = reduce(DataFrame.unionByName, [snapshot(spark, [(1, "A", tier, t)], i + 1) for i, (tier, t) in enumerate(loads)])
    history = ops.first_occurrence(ops.version_row(rows_, CUSTOMER), [CUSTOMER.hk, "hash_diff"])
    assert sorted(r.batch_id for r in history.collect()) == [1, 2, 4]
    # A return to an earlier state counts here, a second version at the same time does not.
    latest = ops.latest_rule_versions(rows_, CUSTOMER)
    assert [r.tier for r in latest.orderBy("load_date").collect()] == ["gold", "silver", "gold"]


def test_end_dates_and_closes(spark):
    v = ops.version_row(snapshot(spark, [(1, "A", "gold", T(2024, 1, 5)), (1, "A", "silver", T(2024, 1, 2))]),
                        CUSTOMER)
    ended = {r.load_date: r.load_end_date for r in ops.end_date(v, CUSTOMER).collect()}
    assert ended == {T(2024, 1, 2): T(2024, 1, 5), T(2024, 1, 5): None}
    opened = spark.createDataFrame(
        [("k", T(2024, 2, 1), None, "src", True), ("m", T(2024, 2, 1), None, "src", True)], deleted_schema(CUSTOMER))
    closes = spark.createDataFrame([("k", T(2024, 2, 1), T(2024, 3, 1))], closes_schema(CUSTOMER))
    closed = ops.apply_closes(opened, closes, CUSTOMER)
    assert {r[0]: r.load_end_date for r in closed.collect()} == {"k": T(2024, 3, 1), "m": None}
    assert [r[0] for r in ops.open_deletions(closed).collect()] == ["m"]


def test_orphans_are_found_per_batch(spark):
    customers = spark.createDataFrame([(1, 7), (2, 8)], "batch_id bigint, customer_id bigint")
    orders = spark.createDataFrame(
        [(1, 7, 10), (1, 8, 11), (1, 8, 12), (2, 8, 11), (2, None, 13)], "batch_id bigint, customer_id bigint, order_id bigint")
    found = checks.orphans(orders, "orders", "customer_id", customers, "customers", "customer_id", per_batch=True)
    assert rows(found) == [("orders.customer_id->customers.customer_id", 1, "8", 2)]


def test_link_hashes_members_not_keys(spark):
    orders = spark.createDataFrame([(10, 1, 5, T(2024, 1, 1))], "order_id bigint, customer_id bigint, product_id bigint, created_at timestamp_ntz")
    a = spark.createDataFrame([(5, "abc ")], "product_id bigint, product_code string")
    b = spark.createDataFrame([(5, "ABC")], "product_id bigint, product_code string")
    ha = rows(ops.link_rows(orders, a, LINK).select(LINK.hk))
    assert ha == rows(ops.link_rows(orders, b, LINK).select(LINK.hk))
    both = ops.link_rows(orders, a, LINK).unionByName(ops.link_rows(orders, b, LINK)).withColumn("batch_id", F.lit(1))
    assert ops.first_occurrence(both, [LINK.hk]).count() == 1


def test_a_source_without_rows_in_the_last_batch_shows_its_deletes(spark):
    from vaultforge.operators.cdc import snapshot_diff
    seen = spark.createDataFrame([(1, 7, "a"), (2, 7, "a"), (2, 8, "b")], "batch_id bigint, id bigint, name string")
    assert rows(snapshot_diff(seen, "id")) == [(2, 8, "insert")]
    assert rows(snapshot_diff(seen, "id", 3)) == [(2, 8, "insert"), (3, 7, "delete"), (3, 8, "delete")]


def test_hashes_move_as_bytes_and_come_back(spark):
    rows = [("0" * 31 + "a", "f" * 32, "0a"), (None, None, None)]
    df = spark.createDataFrame(rows, "hub_order_hk string, hash_diff string, order_bk string")
    small = hashing.packed(df)
    assert [t for _, t in small.dtypes] == ["binary", "binary", "string"]
    assert [tuple(r) for r in hashing.unpacked(small).collect()] == rows
