"""Integrity checks and approximate reports against direct computations."""

import duckdb
import pytest

from support import data_dir, rows
from vaultforge.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_domains_against_sql(spark, folder):
    con = duckdb.connect()
    limits = {"customer_snapshots": {"full_name": 120, "email": 200, "phone": 30, "country": 80, "tier": 20,
                                     "customer_id": 50},
              "product_snapshots": {"product_code": 30, "product_name": 200, "category": 80, "currency": 3},
              "order_snapshots": {"status": 30, "order_id": 50}}
    parts = []
    for t, cols in limits.items():
        src = f"(SELECT DISTINCT * FROM read_parquet('{folder}/{t}.parquet'))"
        for c, n in cols.items():
            ln = f"length(CAST({c} AS VARCHAR))"
            parts.append(f"SELECT '{t}', batch_id, '{c}', count(*), CAST(max({ln}) AS INTEGER) FROM {src} "
                         f"WHERE {ln} > {n} GROUP BY batch_id")
    expected = con.execute(" UNION ALL ".join(parts)).fetchall()
    assert rows(jobs.check_domains(spark, folder)) == sorted(expected, key=repr)


def test_unique_extract_part_against_sql(spark, folder):
    con = duckdb.connect()
    parts = []
    for t, k in (("customer_snapshots", "customer_id"), ("product_snapshots", "product_id"),
                 ("product_snapshots", "product_code"), ("order_snapshots", "order_id")):
        parts.append(f"SELECT '{t}', batch_id, '{k}', CAST({k} AS VARCHAR), count(*) FROM "
                     f"(SELECT DISTINCT * FROM read_parquet('{folder}/{t}.parquet')) GROUP BY batch_id, {k} HAVING count(*) > 1")
    expected = con.execute(" UNION ALL ".join(parts)).fetchall()
    got = jobs.check_unique(spark, folder).filter("batch_id IS NOT NULL")
    assert rows(got) == sorted(expected, key=repr)


def test_vault_keys_unique_and_referenced(spark):
    folder = data_dir("sf0.001")
    assert jobs.check_unique(spark, folder).filter("batch_id IS NULL").count() == 0
    assert jobs.check_references(spark, folder).filter("batch_id IS NULL").count() == 0


def test_references_extract_part_against_sql(spark, folder):
    con = duckdb.connect()
    o = f"(SELECT DISTINCT * FROM read_parquet('{folder}/order_snapshots.parquet'))"
    parts = []
    for col, parent in (("customer_id", "customer_snapshots"), ("product_id", "product_snapshots")):
        p = f"read_parquet('{folder}/{parent}.parquet')"
        parts.append(f"SELECT 'order_snapshots.{col}->{parent}.{col}', batch_id, CAST({col} AS VARCHAR), count(*) "
                     f"FROM {o} x WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y "
                     f"WHERE y.batch_id = x.batch_id AND y.{col} = x.{col}) GROUP BY ALL")
    expected = con.execute(" UNION ALL ".join(parts)).fetchall()
    got = jobs.check_references(spark, folder).filter("batch_id IS NOT NULL")
    assert rows(got) == sorted(expected, key=repr)


def test_approximate_reports_within_bounds(spark):
    folder = data_dir("sf0.001")
    from pyspark.sql import functions as F

    from vaultforge.plans import gold
    t = jobs.tables(spark, folder)
    f = gold.counted_orders(gold.fact_orders(t)).join(
        gold.dim_product(t).select("product_key", F.col("category").alias("product_category")), "product_key")
    exact = {(r[0], r[1]): (r[2], r[3]) for r in f.groupBy("product_category", F.trunc("order_date", "month"))
             .agg(F.count_distinct("customer_key"), F.count(F.lit(1))).collect()}
    approx = jobs.approx_buyers_by_category_month(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        buyers, orders = exact[(r.product_category, r.order_month)]
        assert r.orders == orders and abs(r.buyers - buyers) <= 0.05 * buyers
    timeline = jobs.fact_order_status_timeline(spark, folder).filter("duration_hours IS NOT NULL")
    values: dict = {}
    for r in timeline.select("status", "status_state", "duration_hours").collect():
        values.setdefault((r.status, r.status_state), []).append(float(r.duration_hours))
    for r in jobs.approx_status_duration_percentiles(spark, folder).collect():
        v = sorted(values[(r.status, r.status_state)])
        assert r.rows == len(v)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            def exact_q(qq):
                import math
                return v[max(0, min(len(v) - 1, math.ceil(qq * len(v)) - 1))]
            lo, hi = exact_q(max(q - 0.01, 0)), exact_q(min(q + 0.01, 1))
            assert lo <= est <= hi or abs(est - exact_q(q)) <= 0.02 * abs(exact_q(q))
