"""Jobs against their DuckDB reference SQL over the raw tables."""

import os

import duckdb
import pytest

from support import data_dir, rows
from vaultforge.plans import jobs

TABLES = ("load_batches", "customer_snapshots", "product_snapshots", "order_snapshots", "events")


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(jobs.REFERENCE_SQL))
def test_job_matches_reference_sql(spark, folder, name):
    f = data_dir(folder)
    expected = duck(f).execute(jobs.REFERENCE_SQL[name]).fetchall()
    assert rows(getattr(jobs, name)(spark, f)) == sorted(expected, key=repr)


def test_latest_pointers_equal_pit_scan(spark, odd_accepted):
    from vaultforge.model import ENTITIES
    from vaultforge.operators import pit
    v = jobs.replayed_vault(spark, odd_accepted)
    for e in ENTITIES:
        scanned = pit.latest_snapshot(v[e.pit], e.hk, f"{e.details}_ldts", f"{e.deleted}_ldts")
        derived = pit.latest_pointers(v[e.details], v[e.deleted], e.hk)
        assert rows(scanned) == rows(derived)


def test_pit_day_refresh_keeps_table(spark):
    import datetime as dt

    from vaultforge.model import ORDER
    from vaultforge.plans import load
    v = jobs.replayed_vault(spark, data_dir("sf0.001"))
    before = rows(v["pit_order"])
    days = rows(v.refresh_days(ORDER, dt.date(2024, 4, 1), dt.date(2024, 4, 30)))
    assert rows(v["pit_order"]) == before
    assert days == rows(v["pit_order"].filter("snapshot_date BETWEEN DATE'2024-04-01' AND DATE'2024-04-30'"))
    assert len(days) > 0
