"""One load per extract, updates in place and rollbacks end with the tables of a replay."""

import datetime as dt
import os

import pytest

from oracle_replay import pit, replay
from support import data_dir, rows
from vaultforge.model import ENTITIES, ORDER, RETAIL
from vaultforge.plans import load, publishing
from vaultforge.plans.journal import JournalState
from vaultforge.plans.store import VaultStore
from vaultforge.sources.extracts import read_extract

FOLDER = "sf0.001"


def extracts(spark, batch_id):
    return {e.extract: read_extract(spark, data_dir(FOLDER), e.extract).filter(f"batch_id = {batch_id}") for e in ENTITIES}


def tables(store):
    vault = load.Vault(store)
    return {n: rows(vault[n]) for n in RETAIL.vault_tables}


def expected(upto):
    con = replay(data_dir(FOLDER), upto=upto)
    plain = {n: con.execute(f"SELECT * FROM {n}").fetchall() for n in RETAIL.vault_tables if not n.startswith("pit_")}
    plain |= {e.pit: pit(con, e.name) for e in ENTITIES}
    return {n: sorted((tuple(r) for r in found), key=repr) for n, found in plain.items()}


def files(store, name):
    top = os.path.join(store.published()["path"], name)
    return {os.path.join(d, f) for d, _, names in os.walk(top) for f in names if f.endswith(".parquet")}


def test_each_extract_alone_gives_the_tables_of_a_replay(spark, tmp_path):
    store = VaultStore(spark, str(tmp_path))
    for batch in load.calendar(spark, data_dir(FOLDER))[:7]:
        if batch.batch_id in (2, 3):  # two loads that are published together
            load.load_run(store, load.stage_rows(store, extracts(spark, batch.batch_id), [batch.batch_id]), [batch])
            continue
        before = files(store, "hub_order") if store.published() else set()
        marker = load.load_extract(store, batch, extracts(spark, batch.batch_id))
        assert tables(store) == expected(batch.batch_id), batch
        assert before <= files(store, "hub_order")
        assert marker["status"] == ("rejected" if batch.batch_id == 6 else "accepted")
    known = store.published()
    load.load_extract(store, batch, extracts(spark, batch.batch_id))
    assert store.published() == known
    # The rows of all loads are read at once, so that later loads aren't planned slower.
    plan = JournalState(store, RETAIL).hub(ORDER)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    store = VaultStore(spark, str(tmp_path_factory.mktemp("loaded")))
    load.replay(store, data_dir(FOLDER), upto=8)
    load.publish(store)
    return store


def test_daily_rows_are_dealt_out_by_their_number(spark, loaded, monkeypatch):
    monkeypatch.setattr(publishing, "PIT_TASK_ROWS", (1_000, 1_000_000))
    march = dt.date(2024, 3, 1), dt.date(2024, 3, 31)
    before = rows(load.Vault(loaded)["pit_order"])
    load.Vault(loaded).refresh_days(ORDER, *march)
    assert sum("month=2024-03-01" in f for f in files(loaded, "pit_order")) > 1
    assert rows(load.Vault(loaded)["pit_order"]) == before


def test_a_stopped_update_is_made_good(spark, loaded, monkeypatch):
    nine = next(b for b in load.calendar(spark, data_dir(FOLDER)) if b.batch_id == 9)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(publishing, "pit_table", stop)
        with pytest.raises(KeyboardInterrupt):
            load.load_extract(loaded, nine, extracts(spark, 9))
    load.load_extract(loaded, nine, extracts(spark, 9))
    assert tables(loaded) == expected(9)


def test_rolled_back_loads_leave_no_trace_and_can_be_repeated(spark, loaded):
    load.replay(loaded, data_dir(FOLDER))
    load.publish(loaded)
    full, old = tables(loaded), load.Vault(loaded)
    assert load.roll_back(loaded, 8) == [10, 9, 8]
    assert tables(loaded) == expected(7)
    assert old["pit_order"].count() == len(full["pit_order"])
    load.replay(loaded, data_dir(FOLDER))
    load.publish(loaded)
    assert tables(loaded) == full


def test_empty_extracts_delete_every_key(spark, loaded):
    after = load.Batch(11, None, load.calendar(spark, data_dir(FOLDER))[-1].loaded_at.replace(day=20))
    load.load_extract(loaded, after, extracts(spark, 11))
    vault = load.Vault(loaded)
    for e in ENTITIES:
        assert vault[e.deleted].filter("load_end_date IS NULL").count() == vault[e.hub].count() > 0
