"""Brute-force reference for the vault load, used only by the tests.

It replays the extract batches one at a time in DuckDB with plain SQL
statements that follow the load rules literally: validate, insert new hub
keys, insert new versions, open and close deletions, end-date versions and
insert new link triples.  Its tables are compared with the Spark results.
"""

from __future__ import annotations

import os

import duckdb

HK = "md5(upper(trim(CAST({c} AS VARCHAR), ' ')))"

ENTITIES = {
    "customer": dict(src="customer_snapshots", key="customer_id", source="customers",
                     attrs=["full_name", "email", "phone", "country", "tier"], rs="src.customers",
                     required=["customer_id", "full_name", "email", "created_at", "updated_at"],
                     limits={"full_name": 120, "email": 200, "phone": 30, "country": 80, "tier": 20}),
    "product": dict(src="product_snapshots", key="product_code", source="products",
                    attrs=["product_name", "category", "unit_price", "currency", "is_active"], rs="src.products",
                    required=["product_id", "product_code", "product_name", "unit_price", "currency", "is_active",
                              "created_at", "updated_at"],
                    limits={"product_code": 30, "product_name": 200, "category": 80, "currency": 3}),
    "order": dict(src="order_snapshots", key="order_id", source="orders",
                  attrs=["quantity", "unit_price", "total_amount", "order_date", "status"], rs="src.orders",
                  required=["order_id", "customer_id", "product_id", "quantity", "unit_price", "total_amount",
                            "order_date", "status", "created_at", "updated_at"],
                  limits={"status": 30}),
}


def hd(attrs):
    return "md5(concat_ws('|', " + ", ".join(f"coalesce(CAST({a} AS VARCHAR), '')" for a in attrs) + "))"


def replay(folder: str, upto: int | None = None, compare: str = "history",
           accept: set[int] | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("load_batches", "customer_snapshots", "product_snapshots", "order_snapshots"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    for e, s in ENTITIES.items():
        con.execute(f"CREATE TABLE hub_{e} (hub_{e}_hk VARCHAR, {e}_bk VARCHAR, load_date TIMESTAMP, record_source VARCHAR)")
        cols = ", ".join(f"{a} {t}" for a, t in con.execute(
            f"SELECT column_name, column_type FROM (DESCRIBE SELECT {', '.join(s['attrs'])} FROM {s['src']})").fetchall())
        con.execute(f"CREATE TABLE sat_{e}_details (hub_{e}_hk VARCHAR, load_date TIMESTAMP, load_end_date TIMESTAMP,"
                    f" record_source VARCHAR, hash_diff VARCHAR, {cols})")
        con.execute(f"CREATE TABLE sat_{e}_deleted (hub_{e}_hk VARCHAR, load_date TIMESTAMP, load_end_date TIMESTAMP,"
                    " record_source VARCHAR, is_deleted BOOLEAN)")
    con.execute("CREATE TABLE lnk_order_customer_product (lnk_order_hk VARCHAR, hub_order_hk VARCHAR,"
                " hub_customer_hk VARCHAR, hub_product_hk VARCHAR, load_date TIMESTAMP, record_source VARCHAR)")
    con.execute("CREATE TABLE audit (batch_id BIGINT, table_name VARCHAR, action VARCHAR, rows BIGINT)")
    con.execute("CREATE TABLE violations (batch_id BIGINT, source_table VARCHAR, rule VARCHAR, business_key VARCHAR, rows BIGINT)")
    batches = con.execute("SELECT batch_id, loaded_at FROM load_batches ORDER BY batch_id").fetchall()
    for b, now in batches:
        if upto is not None and b > upto:
            break
        for e, s in ENTITIES.items():
            con.execute(f"CREATE OR REPLACE TEMP TABLE b_{e} AS SELECT DISTINCT * FROM {s['src']} WHERE batch_id = {b}")
        n_viol = _validate(con, b) if accept is None else (0 if b in accept else 1)
        if n_viol:
            con.execute(f"INSERT INTO audit VALUES ({b}, 'batch', 'reject', {n_viol})")
            continue
        _load(con, b, now, compare)
    return con


def _validate(con, b) -> int:
    flagged = []
    for e, s in ENTITIES.items():
        k = s["key"]
        bk = f"CAST({k} AS VARCHAR)"
        if e == "product":
            dup = (f"SELECT {bk} bk FROM b_product p WHERE (SELECT count(*) FROM b_product q WHERE q.product_code IS NOT DISTINCT FROM p.product_code) > 1"
                   f" OR (SELECT count(*) FROM b_product q WHERE q.product_id IS NOT DISTINCT FROM p.product_id) > 1")
        else:
            dup = f"SELECT {bk} bk FROM b_{e} p WHERE (SELECT count(*) FROM b_{e} q WHERE q.{k} IS NOT DISTINCT FROM p.{k}) > 1"
        flagged.append((s["source"], "duplicate_key", dup))
        miss = " OR ".join(f"{c} IS NULL" for c in s["required"])
        flagged.append((s["source"], "missing_value", f"SELECT {bk} bk FROM b_{e} WHERE {miss}"))
        long_ = " OR ".join(f"length({c}) > {n}" for c, n in s["limits"].items())
        flagged.append((s["source"], "too_long", f"SELECT {bk} bk FROM b_{e} WHERE {long_}"))
        new_fp = (f"SELECT *, {HK.format(c=k)} hk, {hd(s['attrs'])} hdf FROM b_{e} x WHERE NOT EXISTS (SELECT 1 FROM sat_{e}_details s"
                  f" WHERE s.hub_{e}_hk = {HK.format(c='x.' + k)} AND s.hash_diff = {hd(['x.' + a for a in s['attrs']])})")
        flagged.append((s["source"], "version_clash",
                        f"SELECT {bk} bk FROM ({new_fp}) n WHERE EXISTS (SELECT 1 FROM sat_{e}_details s"
                        f" WHERE s.hub_{e}_hk = n.hk AND s.load_date = n.updated_at)"))
    for rule, col, parent in (("orphan_customer", "customer_id", "b_customer"), ("orphan_product", "product_id", "b_product")):
        flagged.append(("orders", rule, f"SELECT CAST(order_id AS VARCHAR) bk FROM b_order o WHERE {col} IS NOT NULL"
                                        f" AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{col} = o.{col})"))
    norm = "upper(trim({c}, ' '))"
    flagged.append(("products", "key_case_clash",
                    f"SELECT product_code bk FROM b_product p WHERE EXISTS (SELECT 1 FROM (SELECT product_code c FROM b_product"
                    f" UNION SELECT product_bk FROM hub_product) o WHERE o.c <> p.product_code AND {norm.format(c='o.c')} = {norm.format(c='p.product_code')})"))
    union = " UNION ALL ".join(f"SELECT '{src}' source_table, '{rule}' rule, bk FROM ({q})" for src, rule, q in flagged)
    con.execute(f"INSERT INTO violations SELECT {b}, source_table, rule, bk, count(*) FROM ({union}) GROUP BY ALL")
    return con.execute(f"SELECT count(*) FROM violations WHERE batch_id = {b}").fetchone()[0]


def _count(con, sql) -> int:
    return con.execute(sql).fetchone()[0]


def _load(con, b, now, compare):
    now_sql = f"TIMESTAMP '{now}'"
    rows = []
    for e, s in ENTITIES.items():
        k = s["key"]
        n = _count(con, f"SELECT count(*) FROM b_{e} x WHERE CAST(x.{k} AS VARCHAR) NOT IN (SELECT {e}_bk FROM hub_{e})")
        con.execute(f"INSERT INTO hub_{e} SELECT {HK.format(c=k)}, CAST({k} AS VARCHAR), created_at, '{s['rs']}' FROM b_{e} x"
                    f" WHERE CAST(x.{k} AS VARCHAR) NOT IN (SELECT {e}_bk FROM hub_{e})")
        rows.append((f"hub_{e}", "insert", n))
    for e, s in ENTITIES.items():
        k, attrs = s["key"], s["attrs"]
        if compare == "history":
            cond = (f"NOT EXISTS (SELECT 1 FROM sat_{e}_details s WHERE s.hub_{e}_hk = {HK.format(c='x.' + k)}"
                    f" AND s.hash_diff = {hd(['x.' + a for a in attrs])})")
        else:
            cond = (f"NOT EXISTS (SELECT 1 FROM sat_{e}_details s WHERE s.hub_{e}_hk = {HK.format(c='x.' + k)} AND s.load_date = x.updated_at)"
                    f" AND {hd(['x.' + a for a in attrs])} IS DISTINCT FROM (SELECT s.hash_diff FROM sat_{e}_details s"
                    f" WHERE s.hub_{e}_hk = {HK.format(c='x.' + k)} ORDER BY s.load_date DESC LIMIT 1)")
        n = _count(con, f"SELECT count(*) FROM b_{e} x WHERE {cond}")
        con.execute(f"INSERT INTO sat_{e}_details SELECT {HK.format(c=k)}, updated_at, NULL, '{s['rs']}', {hd(attrs)}, {', '.join(attrs)}"
                    f" FROM b_{e} x WHERE {cond}")
        rows.append((f"sat_{e}_details", "insert", n))
        dcond = (f"h.{e}_bk NOT IN (SELECT CAST({k} AS VARCHAR) FROM b_{e}) AND NOT EXISTS (SELECT 1 FROM sat_{e}_deleted d"
                 f" WHERE d.hub_{e}_hk = h.hub_{e}_hk AND d.load_end_date IS NULL AND d.is_deleted)")
        n = _count(con, f"SELECT count(*) FROM hub_{e} h WHERE {dcond}")
        con.execute(f"INSERT INTO sat_{e}_deleted SELECT hub_{e}_hk, {now_sql}, NULL, '{s['rs']}#delete_detector', TRUE"
                    f" FROM hub_{e} h WHERE {dcond}")
        rows.append((f"sat_{e}_deleted", "insert", n))
        ucond = f"load_end_date IS NULL AND is_deleted AND hub_{e}_hk IN (SELECT {HK.format(c=k)} FROM b_{e})"
        n = _count(con, f"SELECT count(*) FROM sat_{e}_deleted WHERE {ucond}")
        con.execute(f"UPDATE sat_{e}_deleted SET load_end_date = {now_sql} WHERE {ucond}")
        rows.append((f"sat_{e}_deleted", "update", n))
    for e in ENTITIES:
        con.execute(f"""UPDATE sat_{e}_details s SET load_end_date = n.nxt FROM (
            SELECT hub_{e}_hk hk, load_date ld, lead(load_date) OVER (PARTITION BY hub_{e}_hk ORDER BY load_date) nxt
            FROM sat_{e}_details) n WHERE s.hub_{e}_hk = n.hk AND s.load_date = n.ld AND n.nxt IS NOT NULL""")
        rows.append((f"sat_{e}_details", "update", _count(con, f"SELECT count(*) FROM sat_{e}_details WHERE load_end_date IS NOT NULL")))
    lk = (f"SELECT md5(concat_ws('||', {HK.format(c='o.order_id')}, {HK.format(c='o.customer_id')}, {HK.format(c='p.product_code')})) lhk,"
          f" {HK.format(c='o.order_id')} ohk, {HK.format(c='o.customer_id')} chk, {HK.format(c='p.product_code')} phk, o.created_at"
          f" FROM b_order o JOIN b_product p ON o.product_id = p.product_id")
    n = _count(con, f"SELECT count(*) FROM ({lk}) WHERE lhk NOT IN (SELECT lnk_order_hk FROM lnk_order_customer_product)")
    con.execute(f"INSERT INTO lnk_order_customer_product SELECT lhk, ohk, chk, phk, created_at, 'src.orders' FROM ({lk})"
                f" WHERE lhk NOT IN (SELECT lnk_order_hk FROM lnk_order_customer_product)")
    rows.append(("lnk_order_customer_product", "insert", n))
    for e in ENTITIES:
        n = _count(con, f"""SELECT (SELECT count(*) FROM hub_{e}) * coalesce((
            SELECT date_diff('day', min(d), max(d)) + 1 FROM (SELECT CAST(load_date AS DATE) d FROM sat_{e}_details
            UNION ALL SELECT CAST(load_date AS DATE) FROM sat_{e}_deleted)), 0)""")
        rows.append((f"pit_{e}", "rebuild", n))
    for t, a, n in rows:
        con.execute(f"INSERT INTO audit VALUES ({b}, '{t}', '{a}', {n})")


def pit(con, e: str) -> list[tuple]:
    """Dense PIT by brute force: every key and day, greatest load_date before the next midnight."""
    return con.execute(f"""
        WITH bounds AS (SELECT min(d) lo, max(d) hi FROM (SELECT CAST(load_date AS DATE) d FROM sat_{e}_details
                        UNION ALL SELECT CAST(load_date AS DATE) FROM sat_{e}_deleted)),
             days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) sd FROM bounds WHERE lo IS NOT NULL),
             grid AS (SELECT h.hub_{e}_hk hk, sd FROM hub_{e} h, days)
        SELECT hk, sd,
          (SELECT max(load_date) FROM sat_{e}_details s WHERE s.hub_{e}_hk = g.hk AND s.load_date < CAST(g.sd + 1 AS TIMESTAMP)),
          (SELECT max(load_date) FROM sat_{e}_deleted s WHERE s.hub_{e}_hk = g.hk AND s.load_date < CAST(g.sd + 1 AS TIMESTAMP))
        FROM grid g""").fetchall()
