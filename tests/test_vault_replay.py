"""The Spark vault load against a batch-by-batch brute-force replay."""

import pytest

from support import data_dir, rows
from oracle_replay import pit, replay
from vaultforge.model import RETAIL
from vaultforge.plans import jobs, load

TABLES = [t for t in RETAIL.vault_tables if not t.startswith("pit_")]


@pytest.fixture(scope="module", params=["sf0.001", "odd", "odd-accepted"])
def both(request, spark):
    folder = request.getfixturevalue("odd_accepted") if request.param == "odd-accepted" else data_dir(request.param)
    return jobs.replayed_vault(spark, folder), replay(folder), folder


@pytest.mark.parametrize("table", TABLES)
def test_tables_match(both, table):
    vault, con, _ = both
    expected = sorted(con.execute(f"SELECT * FROM {table}").fetchall(), key=repr)
    assert rows(vault[table]) == expected


def test_odd_accepted_loads_batches(spark, odd_accepted):
    v = jobs.replayed_vault(spark, odd_accepted)
    assert len(v.accepted_batches()) >= 5
    assert v["sat_customer_details"].count() > 0


def test_audit_matches(both, spark):
    vault, con, _ = both
    expected = sorted(con.execute("SELECT * FROM audit").fetchall(), key=repr)
    assert rows(load.audit(vault.store)) == expected


def test_violations_match(both, spark):
    vault, con, folder = both
    expected = sorted(con.execute("SELECT * FROM violations").fetchall(), key=repr)
    assert rows(jobs.batch_violations(spark, folder)) == expected


@pytest.mark.parametrize("entity", ["customer", "product", "order"])
def test_pit_matches_brute_force(both, entity):
    vault, con, _ = both
    assert rows(vault[f"pit_{entity}"]) == sorted(pit(con, entity), key=repr)


def test_one_by_one_equals_single_pass(spark, tmp_path, odd_accepted):
    from vaultforge.plans.store import VaultStore
    folder = odd_accepted
    a = VaultStore(spark, str(tmp_path / "a"))
    load.replay(a, folder, one_by_one=True)
    load.publish(a)
    va = load.Vault(a)
    vb = jobs.replayed_vault(spark, folder)
    for t in RETAIL.vault_tables:
        assert rows(va[t]) == rows(vb[t]), t
    assert rows(load.audit(a)) == rows(load.audit(vb.store))
