"""Unchanged rows are staged once for all batches that hold them, and give back every batch's rows."""

from datetime import datetime

from support import rows

from vaultforge.model import CUSTOMER, ENTITIES
from vaultforge.operators import vault as ops
from vaultforge.plans import load
from vaultforge.plans.store import VaultStore
from vaultforge.sources.extracts import EXTRACT_SCHEMAS


def customers(spark, held):
    """Made-up customers: ``held`` has (batch, id, tier)."""
    t = datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(b, i, f"Name {i}", f"{i}@example.com", None, None, tier, t, t) for b, i, tier in held],
        EXTRACT_SCHEMAS["customer_snapshots"])


def test_an_unchanged_row_is_staged_once(spark, tmp_path):
    held = [(b, 1, "gold") for b in (1, 2, 3)] + [(1, 2, None), (2, 2, "silver"), (3, 2, None), (3, 2, None)]
    extracts = {e.extract: spark.createDataFrame([], EXTRACT_SCHEMAS[e.extract]) for e in ENTITIES}
    extracts[CUSTOMER.extract] = customers(spark, held)
    store = VaultStore(spark, str(tmp_path / "vault"))
    staged = load.stage_rows(store, extracts, [1, 2, 3])
    assert spark.read.parquet(f"{staged[1]}/{CUSTOMER.extract}").count() == 3
    back = load.staged_rows(store, staged, CUSTOMER, [2, 3]).select("batch_id", "customer_id", "tier")
    assert rows(back) == sorted({h for h in held if h[0] > 1}, key=repr)


def test_states_of_very_many_batches(spark):
    held = [(b, 1, "gold" if b % 7 else "silver") for b in range(1, 150)]
    states = ops.distinct_states(customers(spark, held), list(range(1, 150)))
    assert states.count() == 2
    assert rows(ops.per_batch(states).select("batch_id", "customer_id", "tier")) == sorted(held, key=repr)


def test_point_in_time_rows_are_not_sorted_to_be_written(spark, tmp_path, monkeypatch):
    from vaultforge.plans import publishing

    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], publishing._write

    def watched(df, path, partition=None, mode="error"):
        seen.append((partition, int(spark.conf.get(setting))))
        write(df, path, partition, mode)

    monkeypatch.setattr(publishing, "_write", watched)
    before = spark.conf.get(setting)
    store = VaultStore(spark, str(tmp_path / "vault"))
    t = datetime(2024, 1, 2)
    extracts = {e.extract: spark.createDataFrame([], EXTRACT_SCHEMAS[e.extract]) for e in ENTITIES}
    load.load_extract(store, load.Batch(1, t, t), extracts | {CUSTOMER.extract: customers(spark, [(1, 1, "gold")])})
    assert min(files for partition, files in seen if partition == publishing.MONTH) > 100
    assert spark.conf.get(setting) == before
