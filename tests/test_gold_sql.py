"""Gold and report jobs against SQL over the brute-force vault."""

import datetime as dt

import pytest

from support import data_dir, rows
from oracle_replay import replay
from vaultforge.plans import jobs

AS_OF = "TIMESTAMP '2024-05-13 00:00:00'"

LATEST = """
  latest_c AS (SELECT hub_customer_hk hk, max(load_date) ld FROM sat_customer_details GROUP BY 1),
  del_c AS (SELECT d.hub_customer_hk hk, d.* FROM sat_customer_deleted d
            JOIN (SELECT hub_customer_hk, max(load_date) m FROM sat_customer_deleted GROUP BY 1) x
              ON d.hub_customer_hk = x.hub_customer_hk AND d.load_date = x.m),
  latest_p AS (SELECT hub_product_hk hk, max(load_date) ld FROM sat_product_details GROUP BY 1),
  del_p AS (SELECT d.hub_product_hk hk, d.* FROM sat_product_deleted d
            JOIN (SELECT hub_product_hk, max(load_date) m FROM sat_product_deleted GROUP BY 1) x
              ON d.hub_product_hk = x.hub_product_hk AND d.load_date = x.m),
  latest_o AS (SELECT hub_order_hk hk, max(load_date) ld FROM sat_order_details GROUP BY 1),
  del_o AS (SELECT d.hub_order_hk hk, d.* FROM sat_order_deleted d
            JOIN (SELECT hub_order_hk, max(load_date) m FROM sat_order_deleted GROUP BY 1) x
              ON d.hub_order_hk = x.hub_order_hk AND d.load_date = x.m),
  spine_c AS (SELECT max(CAST(load_date AS DATE)) hi FROM (SELECT load_date FROM sat_customer_details
              UNION ALL SELECT load_date FROM sat_customer_deleted)),
  dim_c AS (SELECT h.hub_customer_hk customer_key, h.customer_bk customer_id, s.full_name, s.email, s.phone, s.country,
                   s.tier, (SELECT hi FROM spine_c) valid_as_of,
                   coalesce(d.load_end_date IS NULL AND d.is_deleted, false) is_deleted,
                   CASE WHEN d.load_end_date IS NULL AND d.is_deleted THEN d.load_date END deleted_at
            FROM latest_c l JOIN hub_customer h ON h.hub_customer_hk = l.hk
            JOIN sat_customer_details s ON s.hub_customer_hk = l.hk AND s.load_date = l.ld
            LEFT JOIN del_c d ON d.hk = l.hk),
  dim_p AS (SELECT h.hub_product_hk product_key, h.product_bk product_code, s.product_name, s.category, s.unit_price,
                   s.currency, s.is_active, coalesce(d.load_end_date IS NULL AND d.is_deleted, false) is_deleted,
                   CASE WHEN d.load_end_date IS NULL AND d.is_deleted THEN d.load_date END deleted_at
            FROM latest_p l JOIN hub_product h ON h.hub_product_hk = l.hk
            JOIN sat_product_details s ON s.hub_product_hk = l.hk AND s.load_date = l.ld
            LEFT JOIN del_p d ON d.hk = l.hk),
  fact AS (SELECT k.lnk_order_hk order_key, k.hub_customer_hk customer_key, k.hub_product_hk product_key,
                  h.order_bk order_id, s.order_date, s.quantity, s.unit_price, s.total_amount, s.status,
                  k.load_date order_loaded_at, coalesce(d.load_end_date IS NULL AND d.is_deleted, false) is_deleted,
                  CASE WHEN d.load_end_date IS NULL AND d.is_deleted THEN d.load_date END deleted_at
           FROM lnk_order_customer_product k JOIN latest_o l ON l.hk = k.hub_order_hk
           JOIN hub_order h ON h.hub_order_hk = l.hk
           JOIN sat_order_details s ON s.hub_order_hk = l.hk AND s.load_date = l.ld
           LEFT JOIN del_o d ON d.hk = l.hk),
  timeline AS (SELECT h.order_bk order_id, k.hub_customer_hk customer_key, k.hub_product_hk product_key, s.status,
                  s.load_date status_start, coalesce(s.load_end_date, {as_of}) status_end,
                  CASE WHEN s.load_end_date IS NOT NULL OR s.status IN ('delivered', 'cancelled') THEN
                    CAST(CAST((date_diff('microsecond', s.load_date, coalesce(s.load_end_date, {as_of})) + 18000000) // 36000000 AS DECIMAL(18,0)) / 100 AS DECIMAL(18,2)) END duration_hours,
                  CASE WHEN s.load_end_date IS NOT NULL THEN 'completed' WHEN s.status IN ('delivered', 'cancelled')
                       THEN 'final' ELSE 'in_progress' END status_state,
                  row_number() OVER (PARTITION BY s.hub_order_hk ORDER BY s.load_date, k.lnk_order_hk) status_step_number
               FROM sat_order_details s JOIN hub_order h ON h.hub_order_hk = s.hub_order_hk
               LEFT JOIN lnk_order_customer_product k ON k.hub_order_hk = s.hub_order_hk)
""".replace("{as_of}", AS_OF)

SQL = {
    "dim_product_history": """
        SELECT s.hub_product_hk, h.product_bk, s.load_date, s.load_end_date, s.load_end_date IS NULL,
               s.product_name, s.category, s.unit_price, s.currency, s.is_active
        FROM sat_product_details s JOIN hub_product h USING (hub_product_hk)""",
    "order_lifecycle_summary": """
        SELECT h.order_bk, count(*), arg_min(s.status, s.load_date), arg_max(s.status, s.load_date), h.load_date,
               min(s.load_date) FILTER (WHERE s.status IN ('delivered', 'cancelled')) fa,
               CASE WHEN fa IS NOT NULL THEN CAST(CAST((date_diff('microsecond', h.load_date, fa) + 18000000) // 36000000
                    AS DECIMAL(18,0)) / 100 AS DECIMAL(18,2)) END
        FROM sat_order_details s JOIN hub_order h USING (hub_order_hk) GROUP BY h.order_bk, h.load_date""",
    "dim_customer": "SELECT * FROM dim_c",
    "dim_product": "SELECT * FROM dim_p",
    "fact_orders": "SELECT * FROM fact",
    "fact_order_status_timeline": "SELECT * FROM timeline",
    "rpt_revenue_by_tier_and_category": """
        SELECT c.tier, p.category, p.product_name, count(*), CAST(sum(f.quantity) AS BIGINT),
               CAST(sum(f.total_amount) AS DECIMAL(22,2)),
               CAST(CAST((CAST(sum(f.total_amount) * 200 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(22,0)) / 100 AS DECIMAL(22,2))
        FROM fact f JOIN dim_c c ON c.customer_key = f.customer_key JOIN dim_p p ON p.product_key = f.product_key
        WHERE f.status IS NOT NULL AND f.status <> 'cancelled' GROUP BY ALL""",
    "rpt_order_status_durations": """
        SELECT status, status_state, count(DISTINCT order_id),
               CAST(CAST((CAST(sum(duration_hours) * 200 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) / 100 AS DECIMAL(18,2)),
               min(duration_hours), max(duration_hours), count(*) FILTER (WHERE status_state = 'in_progress'),
               count(*) FILTER (WHERE status_state = 'final'), count(*) FILTER (WHERE status_state = 'completed')
        FROM timeline WHERE duration_hours IS NOT NULL GROUP BY ALL""",
    "customer_lifetime_value": """
        SELECT c.customer_id, count(f.order_key), CAST(coalesce(sum(f.total_amount), 0) AS DECIMAL(22,2)),
               min(f.order_date), max(f.order_date)
        FROM dim_c c LEFT JOIN fact f ON f.customer_key = c.customer_key
             AND f.status IS NOT NULL AND f.status <> 'cancelled' GROUP BY ALL""",
    "order_reassignments": """
        SELECT h.order_bk, count(*), count(DISTINCT hub_customer_hk), count(DISTINCT hub_product_hk),
               min(k.load_date), max(k.load_date)
        FROM lnk_order_customer_product k JOIN hub_order h USING (hub_order_hk) GROUP BY ALL HAVING count(*) > 1""",
    "status_transition_counts": """
        SELECT prev, status, prev_n IS NULL, count(*), count(DISTINCT hub_order_hk) FROM (
          SELECT hub_order_hk, status, lag(status) OVER w prev, lag(load_date) OVER w prev_n FROM sat_order_details
          WINDOW w AS (PARTITION BY hub_order_hk ORDER BY load_date)) GROUP BY ALL""",
    "daily_revenue_rolling": """
        SELECT a.order_date, a.n, CAST(a.r AS DECIMAL(22,2)),
               CAST((SELECT sum(b.r) FROM d b WHERE b.order_date BETWEEN a.order_date - 6 AND a.order_date) AS DECIMAL(22,2))
        FROM d a""",
    "stale_open_orders": f"""
        SELECT h.order_bk, s.status, s.load_date,
               CAST(CAST((date_diff('microsecond', s.load_date, {AS_OF}) + 18000000) // 36000000 AS DECIMAL(18,0)) / 100 AS DECIMAL(18,2))
        FROM sat_order_details s JOIN hub_order h USING (hub_order_hk) LEFT JOIN del_o d ON d.hk = s.hub_order_hk
        WHERE s.load_end_date IS NULL AND coalesce(s.status NOT IN ('delivered', 'cancelled', 'returned'), true)
          AND NOT coalesce(d.load_end_date IS NULL AND d.is_deleted, false)
          AND s.load_date < {AS_OF} - INTERVAL 14 DAY""",
}


@pytest.fixture(scope="module", params=["sf0.001", "odd-accepted"])
def both(request, spark):
    folder = request.getfixturevalue("odd_accepted") if request.param == "odd-accepted" else data_dir(request.param)
    return folder, replay(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_against_sql(spark, both, name):
    folder, con = both
    daily = ", d AS (SELECT order_date, count(*) n, sum(total_amount) r FROM fact " \
            "WHERE status IS NOT NULL AND status <> 'cancelled' GROUP BY 1) "
    expected = con.execute(f"WITH {LATEST}{daily} {SQL[name]}").fetchall()
    assert rows(getattr(jobs, name)(spark, folder)) == sorted(expected, key=repr)


def test_latest_rule_matches_replay(spark, both):
    folder, _ = both
    v = jobs.replayed_vault(spark, folder)
    con = replay(folder, compare="latest", accept=set(v.accepted_batches()))
    expected = con.execute("SELECT * FROM sat_customer_details").fetchall()
    assert rows(jobs.sat_customer_details_latest(spark, folder)) == sorted(expected, key=repr)


def test_customer_as_of_matches_pit(spark, both):
    folder, _ = both
    v = jobs.replayed_vault(spark, folder)
    day = dt.date(2024, 4, 15)
    pit = v["pit_customer"].filter(f"snapshot_date = DATE'{day}' AND sat_customer_details_ldts IS NOT NULL")
    assert jobs.customer_as_of(spark, folder).count() == pit.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshot_diff_against_sql(spark, folder):
    import duckdb
    f = data_dir(folder)
    con = duckdb.connect()
    parts = []
    for src, table, key in (("customers", "customer_snapshots", "customer_id"),
                            ("products", "product_snapshots", "product_id"), ("orders", "order_snapshots", "order_id")):
        con.execute(f"CREATE VIEW {table} AS SELECT DISTINCT * FROM read_parquet('{f}/{table}.parquet')")
        rowset = f"(SELECT * EXCLUDE (batch_id) FROM {table} x WHERE x.batch_id = {{b}} AND x.{key} = k.{key})"
        parts.append(f"""
          SELECT '{src}', b.batch_id, k.{key},
                 CASE WHEN NOT EXISTS {rowset.format(b='b.batch_id')} THEN 'delete'
                      WHEN NOT EXISTS {rowset.format(b='b.batch_id - 1')} THEN 'insert'
                      WHEN EXISTS ({rowset.format(b='b.batch_id')} EXCEPT {rowset.format(b='b.batch_id - 1')})
                        OR EXISTS ({rowset.format(b='b.batch_id - 1')} EXCEPT {rowset.format(b='b.batch_id')})
                      THEN 'update' END c
          FROM (SELECT DISTINCT batch_id FROM {table} WHERE batch_id >= 2) b,
               (SELECT DISTINCT {key} FROM {table}) k
          WHERE EXISTS (SELECT 1 FROM {table} y WHERE y.{key} = k.{key} AND y.batch_id IN (b.batch_id, b.batch_id - 1))""")
    expected = [r for r in con.execute(" UNION ALL ".join(parts)).fetchall() if r[3] is not None]
    assert rows(jobs.snapshot_diff(spark, f)) == sorted(expected, key=repr)


PIT_SQL = """
CREATE OR REPLACE TABLE pit_{e} AS
WITH bounds AS (SELECT min(d) lo, max(d) hi FROM (SELECT CAST(load_date AS DATE) d FROM sat_{e}_details
                UNION ALL SELECT CAST(load_date AS DATE) FROM sat_{e}_deleted)),
     days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) sd FROM bounds WHERE lo IS NOT NULL)
SELECT h.hub_{e}_hk hk, sd,
  (SELECT max(load_date) FROM sat_{e}_details s WHERE s.hub_{e}_hk = h.hub_{e}_hk AND s.load_date < CAST(sd + 1 AS TIMESTAMP)) det,
  (SELECT max(load_date) FROM sat_{e}_deleted s WHERE s.hub_{e}_hk = h.hub_{e}_hk AND s.load_date < CAST(sd + 1 AS TIMESTAMP)) del
FROM hub_{e} h, days
"""

MORE_SQL = {
    "daily_order_status_counts": """
        SELECT p.sd, s.status, count(*) FROM pit_order p
        JOIN sat_order_details s ON s.hub_order_hk = p.hk AND s.load_date = p.det
        LEFT JOIN sat_order_deleted d ON d.hub_order_hk = p.hk AND d.load_date = p.del
        WHERE p.del IS NULL OR d.load_end_date < CAST(p.sd + 1 AS TIMESTAMP) GROUP BY ALL""",
    "customer_as_of": """
        SELECT h.customer_bk, s.full_name, s.email, s.phone, s.country, s.tier,
               coalesce(d.is_deleted AND (d.load_end_date IS NULL OR d.load_end_date >= TIMESTAMP '2024-04-16'), false)
        FROM pit_customer p JOIN hub_customer h ON h.hub_customer_hk = p.hk
        JOIN sat_customer_details s ON s.hub_customer_hk = p.hk AND s.load_date = p.det
        LEFT JOIN sat_customer_deleted d ON d.hub_customer_hk = p.hk AND d.load_date = p.del
        WHERE p.sd = DATE '2024-04-15'""",
    "revenue_by_tier_at_order_time": """
        SELECT (SELECT s.tier FROM sat_customer_details s WHERE s.hub_customer_hk = f.customer_key
                  AND s.load_date < CAST(f.order_date + 1 AS TIMESTAMP) ORDER BY s.load_date DESC LIMIT 1) t,
               p.category, count(*), CAST(sum(f.total_amount) AS DECIMAL(22,2))
        FROM fact f JOIN dim_p p ON p.product_key = f.product_key
        WHERE f.status IS NOT NULL AND f.status <> 'cancelled' GROUP BY ALL""",
    "top_products_by_category": """
        SELECT category, CAST(rk AS INTEGER), product_code, product_name, rev FROM (
          SELECT *, row_number() OVER (PARTITION BY category ORDER BY rev DESC, product_code) rk FROM (
            SELECT p.category, p.product_code, p.product_name, CAST(sum(f.total_amount) AS DECIMAL(22,2)) rev
            FROM fact f JOIN dim_p p ON p.product_key = f.product_key
            WHERE f.status IS NOT NULL AND f.status <> 'cancelled'
            GROUP BY p.product_key, p.category, p.product_code, p.product_name)) WHERE rk <= 10""",
    "product_price_history": """
        SELECT h.product_bk, s.load_date, s.unit_price, s.prev,
               CASE WHEN s.prev IS NOT NULL AND s.prev <> 0 THEN
                 CAST(CAST(CAST(sign(s.unit_price - s.prev) AS HUGEINT)
                      * ((abs(CAST((s.unit_price - s.prev) * 1000000 AS HUGEINT)) * 2 + CAST(s.prev * 100 AS HUGEINT))
                         // (2 * CAST(s.prev * 100 AS HUGEINT))) AS DECIMAL(18,0)) / 100 AS DECIMAL(18,2)) END
        FROM (SELECT *, lag(unit_price) OVER w prev, row_number() OVER w n FROM sat_product_details
              WINDOW w AS (PARTITION BY hub_product_hk ORDER BY load_date)) s JOIN hub_product h USING (hub_product_hk)
        WHERE s.n = 1 OR s.unit_price IS DISTINCT FROM s.prev""",
    "tier_movement_by_month": """
        SELECT date_trunc('month', load_date)::DATE, dir, count(*), count(DISTINCT customer_bk) FROM (
          SELECT s.load_date, h.customer_bk,
                 CASE WHEN lag(r.rk) OVER w IS NULL THEN 'initial' WHEN r.rk > lag(r.rk) OVER w THEN 'upgrade'
                      WHEN r.rk < lag(r.rk) OVER w THEN 'downgrade' ELSE 'lateral' END dir
          FROM sat_customer_details s JOIN hub_customer h USING (hub_customer_hk)
          JOIN (VALUES ('bronze', 1), ('silver', 2), ('gold', 3), ('platinum', 4)) r(t, rk) ON r.t = s.tier
          WINDOW w AS (PARTITION BY s.hub_customer_hk ORDER BY s.load_date)) GROUP BY ALL""",
}


@pytest.mark.parametrize("name", sorted(MORE_SQL))
def test_more_against_sql(spark, both, name):
    folder, con = both
    for e in ("customer", "order"):
        con.execute(PIT_SQL.format(e=e))
    expected = con.execute(f"WITH {LATEST} {MORE_SQL[name]}").fetchall()
    assert rows(getattr(jobs, name)(spark, folder)) == sorted(expected, key=repr)


def test_deletion_events_and_asof(spark, both):
    folder, con = both
    con.execute(f"CREATE OR REPLACE VIEW lb AS SELECT * FROM read_parquet('{folder}/load_batches.parquet')")
    parts = []
    for e in ("customer", "product", "order"):
        parts.append(f"""SELECT '{e}', h.{e}_bk, b.batch_id, 'deleted', d.load_date FROM sat_{e}_deleted d
                         JOIN hub_{e} h USING (hub_{e}_hk) JOIN lb b ON b.loaded_at = d.load_date
                         UNION ALL SELECT '{e}', h.{e}_bk, b.batch_id, 'returned', d.load_end_date FROM sat_{e}_deleted d
                         JOIN hub_{e} h USING (hub_{e}_hk) JOIN lb b ON b.loaded_at = d.load_end_date""")
    expected = con.execute(" UNION ALL ".join(parts)).fetchall()
    assert rows(jobs.deletion_events(spark, folder)) == sorted(expected, key=repr)
    expected = con.execute(f"""
        SELECT p.batch_id, p.order_id, (SELECT max(s.load_date) FROM sat_order_details s
               WHERE s.hub_order_hk = md5(upper(trim(CAST(p.order_id AS VARCHAR), ' '))) AND s.load_date < b.extracted_at)
        FROM (SELECT DISTINCT batch_id, order_id FROM read_parquet('{folder}/order_snapshots.parquet')) p
        JOIN lb b USING (batch_id)""").fetchall()
    assert rows(jobs.asof_lookup(spark, folder)) == sorted(expected, key=repr)


def _per_entity(sql: str) -> str:
    return " UNION ALL ".join(sql.format(e=e) for e in ("customer", "product", "order"))


PIT_VIEWS = {
    "date_spine": _per_entity("""
        SELECT '{e}', CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) FROM (
          SELECT min(CAST(load_date AS DATE)) lo, max(CAST(load_date AS DATE)) hi FROM (
            SELECT load_date FROM sat_{e}_details UNION ALL SELECT load_date FROM sat_{e}_deleted)) WHERE lo IS NOT NULL"""),
    "latest_snapshot": _per_entity("""
        SELECT '{e}', hk, sd, det, del FROM (
          SELECT *, row_number() OVER (PARTITION BY hk ORDER BY sd DESC) n FROM pit_{e} WHERE det IS NOT NULL) WHERE n = 1"""),
    "deletion_status": _per_entity("""
        SELECT '{e}', l.hk, coalesce(d.is_deleted AND d.load_end_date IS NULL, false),
               CASE WHEN d.is_deleted AND d.load_end_date IS NULL THEN d.load_date END
        FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hk ORDER BY sd DESC) n FROM pit_{e}
                             WHERE det IS NOT NULL) WHERE n = 1) l
        LEFT JOIN sat_{e}_deleted d ON d.hub_{e}_hk = l.hk AND d.load_date = l.del"""),
}


def test_pit_views_against_sql(spark, both):
    folder, con = both
    for e in ("customer", "product", "order"):
        con.execute(PIT_SQL.format(e=e))
    for name, sql in PIT_VIEWS.items():
        expected = con.execute(sql).fetchall()
        assert rows(getattr(jobs, name)(spark, folder)) == sorted(expected, key=repr), name
    grid = con.execute(_per_entity("SELECT '{e}', count(*), min(sd), max(sd) FROM pit_{e} GROUP BY ALL")).fetchall()
    from pyspark.sql import functions as F
    got = jobs.key_date_grid(spark, folder).groupBy("entity").agg(
        F.count(F.lit(1)), F.min("snapshot_date"), F.max("snapshot_date")).collect()
    assert sorted(tuple(r) for r in got) == sorted(grid)
    bad = jobs.key_date_grid(spark, folder).filter(
        F.col("upper_bound") != F.date_add("snapshot_date", 1).cast("timestamp_ntz")).count()
    assert bad == 0
