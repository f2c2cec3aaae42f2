"""Hand-derived results on the seed extract and on scenarios built from it."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from support import rows
from seed import write_seed
from vaultforge.plans import gold, jobs, load

D = Decimal
AS_OF = dt.datetime(2022, 7, 1)


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory):
    return jobs.replayed_vault(spark, write_seed(spark, str(tmp_path_factory.mktemp("seed"))))


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_hash_recipes(spark):
    from vaultforge.functions import hash_diff, hash_key, link_hash_key

    df = spark.createDataFrame([(" tea-green", "501", None)], "p string, o string, n string")
    r = df.select(hash_key("p"), link_hash_key(hash_key("o"), hash_key("p")), hash_diff("p", "o", "n")).first()
    assert r[0] == md5("TEA-GREEN")
    assert r[1] == md5(f"{md5('501')}||{md5('TEA-GREEN')}")
    assert r[2] == md5(" tea-green|501|")


def test_revenue_report(seed):
    rep = gold.refresh_gold(seed, AS_OF, register=False)["rpt_revenue_by_tier_and_category"]
    assert [tuple(r) for r in rep.collect()] == [
        ("platinum", "Dishes", "Large cup", 1, 4, D("48.00"), D("48.00")),
        ("platinum", "Tea", "Green tea", 1, 2, D("17.00"), D("17.00")),
        ("bronze", "Tea", "Green tea", 1, 1, D("8.50"), D("8.50")),
    ]


def test_pit_sizes_and_pointers(seed):
    # Keys times days from the first to the last change, and those days on which the key has a version.
    assert seed["pit_customer"].count() == 3 * 19
    assert seed["pit_product"].count() == 3 * 4
    assert seed["pit_order"].count() == 4 * 4
    assert seed["pit_customer"].filter(F.col("sat_customer_details_ldts").isNotNull()).count() == 19 + 11 + 1
    assert seed["pit_product"].filter(F.col("sat_product_details_ldts").isNotNull()).count() == 4 + 4 + 1
    assert seed["pit_order"].filter(F.col("sat_order_details_ldts").isNotNull()).count() == 4 + 3 + 2 + 1
    assert {r[0] for r in gold.dim_customer(seed).select("valid_as_of").collect()} == {dt.date(2022, 5, 20)}


def test_timeline_and_durations(seed):
    views = gold.refresh_gold(seed, AS_OF, register=False)
    tl = {r.order_id: (r.duration_hours, r.status_state) for r in views["fact_order_status_timeline"].collect()}
    assert tl == {"501": (D("660.00"), "final"), "502": (None, "in_progress"), "503": (None, "in_progress"),
                  "504": (D("602.00"), "final")}
    assert rows(views["rpt_order_status_durations"]) == [
        (status, "final", 1, D(hours), D(hours), D(hours), 0, 1, 0)
        for status, hours in (("cancelled", "602.00"), ("delivered", "660.00"))
    ]
    days = sorted(r.days_in_tier for r in views["rpt_customer_tier_history"].collect())
    assert days == [D("41.5"), D("51.3"), D("59.8")]


def _edit(rows_, key, **changes):
    out = []
    for r in rows_:
        if r[0] == key:
            r = list(r)
            for idx, v in changes.items():
                r[int(idx[1:])] = v
            r = tuple(r)
        out.append(r)
    return out


def test_upgrade_then_return_is_ignored_by_history_rule(spark, tmp_path):
    # Customer 12 becomes gold, then bronze again (columns: c5 = tier, c7 = updated_at).
    folder = write_seed(spark, str(tmp_path), [
        {"customer_snapshots": lambda r: _edit(r, 12, c5="gold", c7=dt.datetime(2022, 6, 11)),
         "loaded_at": dt.datetime(2022, 6, 12)},
        {"customer_snapshots": lambda r: _edit(r, 12, c5="bronze", c7=dt.datetime(2022, 6, 20)),
         "loaded_at": dt.datetime(2022, 6, 21)},
    ])
    v = jobs.replayed_vault(spark, folder)
    hist = [r for r in gold.customer_tier_history(v, AS_OF).collect() if r.customer_id == "12"]
    assert [h.change_direction for h in hist] == ["initial", "upgrade"]
    assert hist[0].days_in_tier == D("31.3")
    latest = jobs.sat_customer_details_latest(spark, folder).filter(F.col("tier").isNotNull())
    assert latest.count() == 5  # three first versions, the upgrade and the return


def test_missing_order_then_return(spark, tmp_path):
    # Order 504 disappears at one load and returns at the next.
    folder = write_seed(spark, str(tmp_path), [
        {"order_snapshots": lambda r: [x for x in r if x[0] != 504], "loaded_at": dt.datetime(2022, 6, 20, 12)},
        {"order_snapshots": lambda r: r + [o for o in __import__("seed").ORDERS if o[0] == 504],
         "loaded_at": dt.datetime(2022, 6, 25, 12)},
    ])
    v = jobs.replayed_vault(spark, folder)
    d = v["sat_order_deleted"].collect()
    assert len(d) == 1 and d[0].load_end_date == dt.datetime(2022, 6, 25, 12)
    assert v["pit_order"].count() == 4 * 18
    fact = {r.order_id: r.is_deleted for r in gold.fact_orders(v).collect()}
    assert fact["504"] is False


def test_version_clash_rejects_batch(spark, tmp_path):
    # A tier change that keeps the old updated_at clashes with the stored version.
    folder = write_seed(spark, str(tmp_path), [
        {"customer_snapshots": lambda r: _edit(r, 11, c5="gold"), "loaded_at": dt.datetime(2022, 6, 12)},
    ])
    v = jobs.replayed_vault(spark, folder)
    assert [m["status"] for _, m in sorted(v.store.commits().items())] == ["accepted", "rejected"]
    viol = rows(jobs.batch_violations(spark, folder))
    assert viol == [(2, "customers", "version_clash", "11", 1)]


def test_case_clash_rejects_batch(spark, tmp_path):
    # A new product whose code differs from a stored one only in case.
    folder = write_seed(spark, str(tmp_path), [
        {"product_snapshots": lambda r: r + [(24, "tea-green", "Copy", "Tea", D("1.00"), "USD", True,
                                              dt.datetime(2022, 6, 1), dt.datetime(2022, 6, 1))],
         "loaded_at": dt.datetime(2022, 6, 12)},
    ])
    v = jobs.replayed_vault(spark, folder)
    assert v["hub_product"].count() == 3
    assert ("products", "key_case_clash", "tea-green") in {r[1:4] for r in rows(jobs.batch_violations(spark, folder))}


def test_audit_seed(seed):
    a = {(r.table_name, r.action): r.rows for r in load.audit(seed.store).collect()}
    assert a[("hub_order", "insert")] == 4 and a[("lnk_order_customer_product", "insert")] == 4
    assert a[("pit_customer", "rebuild")] == 57
