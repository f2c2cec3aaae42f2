"""Change feeds, audits, purchase reports and stored releases against SQL over the brute-force vault."""

import datetime as dt
import re
from collections import defaultdict

import pytest

from oracle_replay import ENTITIES, replay
from support import data_dir, rows
from test_gold_sql import LATEST
from vaultforge.model import RETAIL
from vaultforge.plans import gold, jobs, releases

KEYS = {"dim_customer": "dim_c", "dim_product": "dim_p", "fact_orders": "fact"}


@pytest.fixture(scope="module", params=["sf0.001", "odd-accepted"])
def folder(request):
    return request.getfixturevalue("odd_accepted") if request.param == "odd-accepted" else data_dir(request.param)


@pytest.fixture(scope="module")
def final(folder):
    con = replay(folder)
    con.execute(f"""CREATE TEMP TABLE counted AS WITH {LATEST.strip()}
        SELECT * FROM fact WHERE status IS NOT NULL AND status <> 'cancelled'""")
    con.execute(f"CREATE TEMP TABLE products AS WITH {LATEST.strip()} SELECT * FROM dim_p")
    return con


@pytest.fixture(scope="module")
def states(folder, final):
    """The star-schema tables after each accepted batch, each from a replay of its own."""
    accepted = [b for (b,) in final.execute("SELECT DISTINCT batch_id FROM audit WHERE action <> 'reject' ORDER BY 1").fetchall()]
    out = {}
    for b in accepted:
        con = replay(folder, upto=b)
        out[b] = {name: con.execute(f"WITH {LATEST.strip()} SELECT * {'EXCLUDE valid_as_of' if view == 'dim_c' else ''} FROM {view}").fetchall()
                  for name, view in KEYS.items()}
    return out


def test_changes_lead_from_each_state_to_the_next(spark, folder, states):
    expected, before = [], defaultdict(dict)
    for b, tables in states.items():
        for name, found in tables.items():
            now = {r[0]: r for r in found}
            expected += [(b, name, k, "update" if k in before[name] else "insert") for k, r in now.items() if before[name].get(k) != r]
            before[name] = now
    assert rows(jobs.star_schema_changes(spark, folder)) == sorted(expected, key=repr)
    vault = jobs.replayed_vault(spark, folder)
    from vaultforge.plans.journal import JournalState
    from vaultforge.plans.star_changes import star_schema_changes
    for name, df in star_schema_changes(JournalState(vault.store, RETAIL)).items():
        copy = {r[2]: tuple(r)[2:] for r in df.orderBy("batch_id").collect()}
        assert copy == before[name]


def test_restatements_equal_the_reports_of_each_load(spark, folder, states):
    expected, before = [], {}
    for b, tables in states.items():
        now = defaultdict(lambda: [0, 0])
        for r in tables["fact_orders"]:
            if r[8] not in (None, "cancelled"):
                month = now[r[4].replace(day=1)]
                month[0] += 1
                month[1] += r[7]
        for month in now.keys() | before.keys():
            n, usd = now.get(month, (0, 0))
            expected.append((b, month, n, usd, usd - before.get(month, (0, 0))[1]))
        before = dict(now)
    got = {(r[0], r[1]): tuple(r)[2:] for r in jobs.revenue_restatements(spark, folder).collect()}
    assert got == {r[:2]: r[2:] for r in expected}


def per_attribute(sql):
    return " UNION ALL ".join(
        sql.format(e=e, a=a, src=s["src"], key=s["key"]) for e, s in ENTITIES.items() for a in s["attrs"])


SQL = {
    "attribute_change_log": per_attribute("""
        SELECT '{e}', {e}_bk, load_date, '{a}', CAST(old AS VARCHAR), CAST({a} AS VARCHAR) FROM (
          SELECT *, lag({a}) OVER w old, row_number() OVER w n FROM sat_{e}_details JOIN hub_{e} USING (hub_{e}_hk)
            WINDOW w AS (PARTITION BY hub_{e}_hk ORDER BY sat_{e}_details.load_date)
        ) WHERE n > 1 AND old IS DISTINCT FROM {a}""").replace("JOIN hub_", "JOIN bk_"),
    "reconcile_gold_with_source": per_attribute("""
        SELECT '{e}', {e}_bk, '{a}', CAST(x.{a} AS VARCHAR), CAST(s.{a} AS VARCHAR)
        FROM (SELECT DISTINCT * FROM {src} WHERE batch_id = (SELECT max(batch_id) FROM audit WHERE action <> 'reject')) x
        JOIN hub_{e} ON {e}_bk = CAST(x.{key} AS VARCHAR)
        JOIN (SELECT * FROM sat_{e}_details WHERE load_end_date IS NULL) s USING (hub_{e}_hk)
        WHERE x.{a} IS DISTINCT FROM s.{a}"""),
    "order_link_periods": """
        WITH held AS (
          SELECT o.batch_id, b.loaded_at, CAST(o.order_id AS VARCHAR) o, CAST(o.customer_id AS VARCHAR) c, p.product_code p
          FROM (SELECT DISTINCT * FROM order_snapshots) o JOIN (SELECT DISTINCT * FROM product_snapshots) p USING (batch_id, product_id)
          JOIN load_batches b USING (batch_id) WHERE batch_id IN (SELECT batch_id FROM audit WHERE action <> 'reject')),
        starts AS (SELECT * FROM (SELECT *, lag((c, p)) OVER (PARTITION BY o ORDER BY batch_id) was FROM held)
                   WHERE was IS NULL OR was <> (c, p))
        SELECT md5(concat_ws('||', md5(o), md5(c), md5(upper(trim(p, ' '))))), o, c, p, loaded_at,
               lead(loaded_at) OVER (PARTITION BY o ORDER BY batch_id) FROM starts""",
    "customer_cohort_retention": """
        WITH m AS (SELECT *, date_trunc('month', order_date)::DATE om FROM counted),
        c AS (SELECT customer_key, min(om) cm FROM m GROUP BY 1)
        SELECT cm, om, date_diff('month', cm, om), (SELECT count(*) FROM c k WHERE k.cm = c.cm),
               count(DISTINCT customer_key), count(*), sum(total_amount) FROM m JOIN c USING (customer_key) GROUP BY cm, om""",
    "also_bought_products": """
        WITH b AS (SELECT DISTINCT customer_key c, product_key p FROM counted),
        n AS (SELECT x.p, y.p q, count(*) common FROM b x JOIN b y ON x.c = y.c AND x.p <> y.p GROUP BY ALL)
        SELECT a.product_code, row_number() OVER (PARTITION BY n.p ORDER BY common DESC, o.product_code) r,
               (SELECT count(*) FROM b WHERE b.p = n.p), o.product_code, o.product_name, common
        FROM n JOIN products a ON a.product_key = n.p JOIN products o ON o.product_key = n.q QUALIFY r <= 10""",
}


@pytest.mark.parametrize("name", SQL)
def test_against_sql(spark, folder, final, name):
    for e in ENTITIES:
        final.execute(f"CREATE OR REPLACE VIEW bk_{e} AS SELECT hub_{e}_hk, {e}_bk FROM hub_{e}")
    assert rows(getattr(jobs, name)(spark, folder)) == sorted(final.execute(SQL[name]).fetchall(), key=repr)


def test_releases_are_opened_by_name(spark):
    folder = data_dir("sf0.001")
    vault = jobs.replayed_vault(spark, folder)
    described = jobs.publish_gold_tables(spark, folder)
    views = gold.refresh_gold(vault, jobs.REPORT_AS_OF, register=False)
    assert {(r[0], r[1], r[2]) for r in described.collect()} == {(n, *c) for n, d in views.items() for c in d.dtypes}
    root = f"{vault.store.root}/gold"
    stopped = releases.Release(spark, root)
    stopped.write("dim_customer", vault["hub_customer"])
    opened = releases.open_release(spark, root, "later")
    for name, df in views.items():
        assert rows(opened[name]) == rows(df), name
        assert rows(spark.table(f"later.{name}")) == rows(df)


def test_a_lookup_reads_one_bucket_sorted_by_key_and_time(spark):
    folder = data_dir("sf0.001")
    vault = jobs.replayed_vault(spark, folder)
    got = {(r[0], r[1]): tuple(r)[2:] for r in jobs.publish_clustered_vault(spark, folder).collect()}
    assert len(got) == 12
    opened = releases.open_release(spark, f"{vault.store.root}/lookups", "later_lookups")
    for name in RETAIL.vault_tables[:10]:
        assert rows(opened[name]) == rows(vault[name])
    n = vault["lnk_order_customer_product"].groupBy("hub_customer_hk").count().collect()
    assert got["lnk_order_customer_product", "hub_customer_hk"] == (sum(r[1] for r in n), len(n), max(r[1] for r in n))
    key = vault["hub_order"].first()[0]
    versions = spark.table("later_lookups.sat_order_details")
    cost = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(cost)
    spark.conf.set(cost, "1g")  # every file is a task of its own
    try:
        found = versions.filter(f"hub_order_hk = '{key}'")
        assert (versions.rdd.getNumPartitions(), found.rdd.getNumPartitions()) == (jobs.CLUSTER_BUCKETS, 1)
    finally:
        spark.conf.set(cost, before)
    stored = spark.table("later_lookups.stored_sat_order_details")
    for file in stored.inputFiles():
        order = [(r[0], dt.datetime.max - r[1]) for r in spark.read.parquet(file).select("hub_order_hk", "load_date").collect()]
        assert order == sorted(order)
    assert len(stored.inputFiles()) == jobs.CLUSTER_BUCKETS
