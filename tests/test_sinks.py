"""Sink jobs: bucketed layout and keyed update."""

from support import data_dir, rows
from oracle_replay import replay
from vaultforge.plans import jobs


def test_clustered_store_keeps_rows_and_buckets(spark):
    folder = data_dir("sf0.001")
    out = jobs.sink_clustered(spark, folder)
    assert rows(out) == rows(jobs.sat_order_details(spark, folder))
    table = [t.name for t in spark.catalog.listTables() if t.name.startswith("sat_order_details_clustered_")][-1]
    described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    assert described.get("Num Buckets") == str(jobs.CLUSTER_BUCKETS)
    assert "hub_order_hk" in described.get("Bucket Columns", "")


def test_keyed_update_against_brute_force(spark):
    folder = data_dir("sf0.001")
    con = replay(folder, upto=4)
    loaded = con.execute("SELECT loaded_at FROM load_batches WHERE batch_id = 5").fetchone()[0]
    con.execute(f"""UPDATE sat_order_deleted SET load_end_date = TIMESTAMP '{loaded}'
                    WHERE load_end_date IS NULL AND hub_order_hk IN (
                      SELECT md5(upper(trim(CAST(order_id AS VARCHAR), ' '))) FROM order_snapshots WHERE batch_id = 5)""")
    expected = con.execute("SELECT * FROM sat_order_deleted").fetchall()
    assert rows(jobs.sink_keyed_update(spark, folder)) == sorted(expected, key=repr)
