"""Loads that continue an existing vault end with the tables of one uninterrupted replay."""

import pytest

from support import data_dir, rows
from vaultforge.model import RETAIL
from vaultforge.plans import load
from vaultforge.plans.journal import JournalState
from vaultforge.plans.publishing import vault_tables
from vaultforge.plans.store import VaultStore


def content(store: VaultStore) -> dict[str, list[tuple]]:
    return {n: rows(d) for n, d in vault_tables(JournalState(store, RETAIL)).items()}


@pytest.fixture(scope="module")
def fresh(spark, tmp_path_factory):
    store = VaultStore(spark, str(tmp_path_factory.mktemp("fresh")))
    load.replay(store, data_dir("sf0.001"))
    return content(store), rows(load.audit(store))


def test_later_batches_continue_the_vault(spark, tmp_path, fresh):
    store = VaultStore(spark, str(tmp_path))
    load.replay(store, data_dir("sf0.001"), upto=4)
    load.replay(store, data_dir("sf0.001"))
    assert (content(store), rows(load.audit(store))) == fresh


@pytest.mark.parametrize("markers", [2, 5, 8])
def test_a_load_stopped_between_commits_is_finished_by_the_next(spark, tmp_path, fresh, markers):
    class Stopping(VaultStore):
        def commit(self, marker):
            if len(self.commits()) == markers:
                raise KeyboardInterrupt
            return super().commit(marker)

    with pytest.raises(KeyboardInterrupt):
        load.replay(Stopping(spark, str(tmp_path)), data_dir("sf0.001"))
    store = VaultStore(spark, str(tmp_path))
    assert len(store.commits()) == markers
    load.replay(store, data_dir("sf0.001"))
    assert (content(store), rows(load.audit(store))) == fresh
