"""Ready-made jobs over a folder of extract tables.

Each job takes a Spark session and the folder holding ``load_batches``,
``customer_snapshots``, ``product_snapshots`` and ``order_snapshots``
(Parquet) and returns a DataFrame.  Jobs that need the loaded vault share
one replay per input: the vault is built under ``spark.checkpoint.dir`` the
first time and reused while the input files are unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultforge import fs
from vaultforge.plans import gold, load
from vaultforge.plans.store import VaultStore
from vaultforge.functions.hashing import hash_diff as _hash_diff
from vaultforge.functions.hashing import hash_key as _hash_key
from vaultforge.functions.hashing import key_text as _key_text
from vaultforge.functions.hashing import link_hash_key as _link_hash_key
from vaultforge.model import CUSTOMER, ENTITIES, LINK, ORDER, PRODUCT
from vaultforge.operators import cdc, checks, sinks
from vaultforge.operators import vault as vault_ops
from vaultforge.plans import analytics, audits, history, journal, model_training, publishing, purchases, releases, star_changes
from vaultforge.sources.extracts import read_extract, read_load_batches, read_raw, stage
from vaultforge.sources.extracts import table_path

# Reporting time used by the published reports.
REPORT_AS_OF = dt.datetime(2024, 5, 13, 0, 0, 0)

INPUT_TABLES = ("load_batches", "customer_snapshots", "product_snapshots", "order_snapshots")

_opened: dict[tuple[int, str], load.Vault] = {}


def _code_digest() -> str:
    """Digest of this library's source, so a changed library never reuses an old vault."""
    import hashlib
    import pathlib

    root = pathlib.Path(__file__).resolve().parent.parent
    h = hashlib.sha1()
    for path in sorted(root.rglob("*.py")):
        h.update(path.read_bytes())
    return h.hexdigest()[:10]


CODE_DIGEST = _code_digest()


def vault_root(spark: SparkSession, folder: str, purpose: str = "vault") -> str:
    digest = fs.fingerprint(spark, [table_path(folder, t) for t in INPUT_TABLES])
    return fs.join(fs.work_root(spark), "vaultforge", f"{purpose}-{CODE_DIGEST}-{digest}")


def replayed_vault(spark: SparkSession, folder: str) -> load.Vault:
    """The vault after loading every batch of ``folder``, built once per input."""
    root = vault_root(spark, folder)
    key = (id(spark), root)
    if key not in _opened:
        store = VaultStore(spark, root)
        if store.published() is None or store.published()["last_batch"] < max(
            b.batch_id for b in load.calendar(spark, folder)
        ):
            load.replay(store, folder)
            load.publish(store)
        _opened[key] = load.Vault(store)
    return _opened[key]


def tables(spark: SparkSession, folder: str) -> load.Vault:
    return replayed_vault(spark, folder)


def _gold(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return gold.refresh_gold(tables(spark, folder), REPORT_AS_OF, register=False)


# ---------------------------------------------------------------- loading

def load_vault(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every extract batch into the vault; one audit row per table and action."""
    v = replayed_vault(spark, folder)
    return load.audit(v.store)


def _vault_table(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return tables(spark, folder)[name]
    job.__name__ = name
    job.__doc__ = f"The vault table {name} after every extract batch is loaded."
    return job


hub_customer = _vault_table("hub_customer")
hub_product = _vault_table("hub_product")
hub_order = _vault_table("hub_order")
sat_customer_details = _vault_table("sat_customer_details")
sat_product_details = _vault_table("sat_product_details")
sat_order_details = _vault_table("sat_order_details")
sat_customer_deleted = _vault_table("sat_customer_deleted")
sat_product_deleted = _vault_table("sat_product_deleted")
sat_order_deleted = _vault_table("sat_order_deleted")
lnk_order_customer_product = _vault_table("lnk_order_customer_product")
pit_customer = _vault_table("pit_customer")
pit_product = _vault_table("pit_product")
pit_order = _vault_table("pit_order")


# ---------------------------------------------------------------- gold

def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return gold.dim_customer(tables(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return gold.dim_product(tables(spark, folder))


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return gold.fact_orders(tables(spark, folder))


def fact_order_status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return gold.fact_order_status_timeline(tables(spark, folder), REPORT_AS_OF)


def rpt_revenue_by_tier_and_category(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder)["rpt_revenue_by_tier_and_category"]


def rpt_order_status_durations(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder)["rpt_order_status_durations"]


def rpt_customer_tier_history(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder)["rpt_customer_tier_history"]


def rpt_revenue_active_only(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return gold.revenue_report(gold.fact_orders(t), gold.dim_customer(t), gold.dim_product(t), active_only=True)


def refresh_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the seven gold outputs and report each one's row count."""
    views = gold.refresh_gold(tables(spark, folder), REPORT_AS_OF, register=True)
    counts = fs.run_concurrently([lambda df=df: df.count() for df in views.values()])
    return spark.createDataFrame(list(zip(views.keys(), counts)), "view_name string, row_count bigint")


def first_batch_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Load only the first extract into an empty vault and report revenue."""
    root = vault_root(spark, folder, "first-batch")
    store = VaultStore(spark, root)
    if store.published() is None:
        load.replay(store, folder, upto=min(b.batch_id for b in load.calendar(spark, folder)))
        load.publish(store)
    t = load.Vault(store)
    return gold.revenue_report(gold.fact_orders(t), gold.dim_customer(t), gold.dim_product(t))


def batch_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every violation that made a batch's load reject it."""
    v = replayed_vault(spark, folder)
    return v.store.read_violations(checks.VIOLATION_SCHEMA).select(*checks.VIOLATION_COLUMNS)


# ---------------------------------------------------------------- staging and keys



def _staged(spark: SparkSession, folder: str, extract: str) -> DataFrame:
    return stage(read_extract(spark, folder, extract))


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "customer_snapshots")


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "product_snapshots")


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "order_snapshots")


def hash_key(spark: SparkSession, folder: str) -> DataFrame:
    """The hash key of every business key in the extracts."""
    parts = [
        read_extract(spark, folder, e.extract).select(_key_text(e.key).alias("business_key"))
        .filter(F.col("business_key").isNotNull()).distinct()
        .select(F.lit(e.name).alias("entity"), "business_key", _hash_key("business_key").alias("hash_key"))
        for e in ENTITIES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def link_hash_key(spark: SparkSession, folder: str) -> DataFrame:
    """The link hash of every order-customer-product triple in the extracts."""
    o = read_extract(spark, folder, "order_snapshots").select("batch_id", "order_id", "customer_id", "product_id")
    p = read_extract(spark, folder, "product_snapshots").select("batch_id", "product_id", "product_code")
    triples = o.join(p, ["batch_id", "product_id"]).select("order_id", "customer_id", "product_code").distinct()
    return triples.withColumn(
        LINK.hk, _link_hash_key(_hash_key("order_id"), _hash_key("customer_id"), _hash_key("product_code")))


def hash_diff(spark: SparkSession, folder: str) -> DataFrame:
    """The change fingerprint of every distinct attribute state in the extracts."""
    parts = [
        read_extract(spark, folder, e.extract)
        .select(F.lit(e.name).alias("entity"), _key_text(e.key).alias("business_key"),
                _hash_diff(*e.attributes).alias("hash_diff"))
        .distinct()
        for e in ENTITIES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- vault views

def _calendar(spark: SparkSession, folder: str) -> DataFrame:
    return read_load_batches(spark, folder)


def deletion_events(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.deletion_events(tables(spark, folder), _calendar(spark, folder))


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.date_spines(tables(spark, folder))


def key_date_grid(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.key_date_grids(tables(spark, folder))


def asof_lookup(spark: SparkSession, folder: str) -> DataFrame:
    orders = read_extract(spark, folder, "order_snapshots")
    return analytics.asof_versions(tables(spark, folder), orders, _calendar(spark, folder))


# Day range rebuilt by pit_order_range.
PIT_RANGE = (dt.date(2024, 4, 1), dt.date(2024, 4, 30))


def pit_order_range(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild only the chosen days of the stored order PIT and return them."""
    return tables(spark, folder).refresh_days(ORDER, *PIT_RANGE)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.latest_snapshots(tables(spark, folder))


def deletion_status(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.deletion_statuses(tables(spark, folder))


def dim_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.dim_customer_history(tables(spark, folder))


# Day read by customer_as_of.
AS_OF_DAY = dt.date(2024, 4, 15)


def customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_as_of(tables(spark, folder), AS_OF_DAY)


def revenue_by_tier_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_by_tier_at_order_time(tables(spark, folder))


def daily_order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_order_status_counts(tables(spark, folder))


def status_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.status_transition_counts(tables(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_lifetime_value(tables(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_price_history(tables(spark, folder))


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_products_by_category(tables(spark, folder))


def order_reassignments(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.order_reassignments(tables(spark, folder))


def stale_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.stale_open_orders(tables(spark, folder), REPORT_AS_OF)


def approx_buyers_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_buyers_by_category_month(tables(spark, folder))


def approx_status_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_status_duration_percentiles(fact_order_status_timeline(spark, folder))


def tier_movement_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.tier_movement_by_month(rpt_customer_tier_history(spark, folder))


def daily_revenue_rolling(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_revenue_rolling(tables(spark, folder))


# ---------------------------------------------------------------- checks

def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate keys in the staged extracts (per batch) and in the vault."""
    parts = []
    keys = {"customer_snapshots": [["customer_id"]], "product_snapshots": [["product_id"], ["product_code"]],
            "order_snapshots": [["order_id"]]}
    for extract, key_sets in keys.items():
        staged = _staged(spark, folder, extract)
        parts += [checks.duplicate_keys(staged, extract, k, per_batch=True) for k in key_sets]
    t = tables(spark, folder)
    for e in ENTITIES:
        parts.append(checks.duplicate_keys(t[e.hub], e.hub, [e.hk], per_batch=False))
        parts.append(checks.duplicate_keys(t[e.hub], e.hub, [e.bk], per_batch=False))
        parts.append(checks.duplicate_keys(t[e.details], e.details, [e.hk, "load_date"], per_batch=False))
        parts.append(checks.duplicate_keys(t[e.deleted], e.deleted, [e.hk, "load_date"], per_batch=False))
        parts.append(checks.duplicate_days(t[e.pit], e.pit, e.hk, "snapshot_date"))
    parts.append(checks.duplicate_keys(t[LINK.name], LINK.name, [LINK.hk], per_batch=False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Orphans among the extracts (per batch) and among the vault tables."""
    o = _staged(spark, folder, "order_snapshots")
    parts = [
        checks.orphans(o, "order_snapshots", "customer_id", _staged(spark, folder, "customer_snapshots"),
                       "customer_snapshots", "customer_id", per_batch=True),
        checks.orphans(o, "order_snapshots", "product_id", _staged(spark, folder, "product_snapshots"),
                       "product_snapshots", "product_id", per_batch=True),
    ]
    t = tables(spark, folder)
    for e in ENTITIES:
        for child in (e.details, e.deleted):
            parts.append(checks.orphans(t[child], child, e.hk, t[e.hub], e.hub, e.hk, per_batch=False))
    for m in LINK.members:
        parts.append(checks.orphans(t[LINK.name], LINK.name, m.hk, t[m.hub], m.hub, m.hk, per_batch=False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts in the source's required columns, per extract batch."""
    parts = [checks.null_violations(_staged(spark, folder, e.extract), e.extract, list(e.required)) for e in ENTITIES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Over-long text and overflowing decimals, per extract batch, on the raw files."""
    parts = []
    for e in ENTITIES:
        text, dec = checks.entity_domain_limits(e)
        parts.append(checks.domain_violations(stage(read_raw(spark, folder, e.extract)), e.extract, text, dec))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- versioning variants and histories

def sat_customer_details_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The customer satellite under the compare-with-latest rule, same accepted batches."""
    v = replayed_vault(spark, folder)
    rows = load.staged_rows(v.store, v.store.staged(), CUSTOMER, v.accepted_batches())
    return vault_ops.latest_rule_versions(rows, CUSTOMER)


def event_type_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.history_rule(read_raw(spark, folder, "events"))


def event_type_history_latest(spark: SparkSession, folder: str) -> DataFrame:
    return history.latest_rule(read_raw(spark, folder, "events"))


# ---------------------------------------------------------------- sinks

# Bucket count of the clustered order satellite.
CLUSTER_BUCKETS = 8


def sink_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Store the order satellite bucketed by hash key, newest version first."""
    v = replayed_vault(spark, folder)
    path = fs.join(v.store.root, "clustered", fs.new_id())
    table = "sat_order_details_clustered_" + path.rsplit("/", 1)[1]
    return sinks.write_clustered(v[ORDER.details], path, ORDER.hk, CLUSTER_BUCKETS, "load_date", table)


def vault_after(spark: SparkSession, folder: str, last_batch: int) -> load.Vault:
    """The vault after loading the batches up to ``last_batch`` (built once)."""
    store = VaultStore(spark, vault_root(spark, folder, f"upto-{last_batch}"))
    if store.published() is None:
        load.replay(store, folder, upto=last_batch)
        load.publish(store)
    return load.Vault(store)


def sink_keyed_update(spark: SparkSession, folder: str) -> DataFrame:
    """Close returning orders' open deletions as a keyed update of the stored table.

    Target: the order deletion satellite after batch 4.  Changes: the order
    ids of batch 5, closed at batch 5's load time.  The update is written as
    the table's next version; the previous version stays until it succeeds.
    """
    target_vault = vault_after(spark, folder, 4)
    cal = {b.batch_id: b for b in load.calendar(spark, folder)}
    root = fs.join(target_vault.store.root, "keyed-update", fs.new_id())
    sinks.replace(target_vault[ORDER.deleted], root)
    changes = read_extract(spark, folder, ORDER.extract).filter(F.col("batch_id") == 5).select(
        _hash_key("order_id").alias(ORDER.hk))
    updated = sinks.update_by_key(
        sinks.read_current(spark, root), changes, [ORDER.hk], F.col("load_end_date").isNull(),
        {"load_end_date": F.lit(cal[5].loaded_at).cast("timestamp_ntz")},
    )
    sinks.replace(updated, root)
    return sinks.read_current(spark, root)


# ---------------------------------------------------------------- learning

# Orders first loaded in these batches (first, last) are held out for scoring;
# the extracts after them show how the orders ended.
HOLDOUT_BATCHES = (7, 9)


def order_cancellation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier orders, score orders of the last batches whose outcome later extracts show."""
    v = replayed_vault(spark, folder)
    first_batch = journal.JournalState(v.store, v.model).hub(ORDER).select(ORDER.hk, F.col("batch_id").alias("first_batch"))
    model_path = fs.join(v.store.root, "models", f"order-cancellation-{fs.new_id()}")
    # Training reads the features many times, so the joins behind them are made once.
    feats = model_training.order_features(v, first_batch)
    feats.write.parquet(f"{model_path}-features")
    feats = spark.read.schema(feats.schema).parquet(f"{model_path}-features")
    return model_training.train_and_score(feats, HOLDOUT_BATCHES, model_path)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Keys inserted, deleted or updated between consecutive extracts, per source."""
    parts = []
    ends = [read_extract(spark, folder, e.extract).agg(F.max("batch_id")).first()[0] for e in ENTITIES]
    last = max((b for b in ends if b is not None), default=None)
    for e, key in ((CUSTOMER, "customer_id"), (PRODUCT, "product_id"), (ORDER, "order_id")):
        diff = cdc.snapshot_diff(read_extract(spark, folder, e.extract), key, last)
        parts.append(diff.select(F.lit(e.source).alias("source_table"), "batch_id", "business_key", "change"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- weekly loads and rollbacks

def incremental_vault_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each extract in a run of its own and describe the stored tables after each."""
    store = VaultStore(spark, fs.join(fs.work_root(spark), "vaultforge", f"weekly-{fs.new_id()}"))
    described = []
    for batch in load.calendar(spark, folder):
        extracts = {e.extract: read_extract(spark, folder, e.extract).filter(F.col("batch_id") == batch.batch_id) for e in ENTITIES}
        load.load_extract(store, batch, extracts)
        described += [(batch.batch_id, *row) for row in publishing.described_tables(load.Vault(store))]
    return spark.createDataFrame(described, "batch_id bigint, table_name string, row_count bigint, open_rows bigint")


# First batch that rollback_vault_load takes back.
ROLLBACK_FROM = 9


def rollback_vault_load(spark: SparkSession, folder: str) -> DataFrame:
    """Take back the last loads of a vault and describe its tables before and after."""
    store = VaultStore(spark, fs.join(fs.work_root(spark), "vaultforge", f"rollback-{fs.new_id()}"))
    load.replay(store, folder)
    load.publish(store)
    before = publishing.described_tables(load.Vault(store))
    load.roll_back(store, ROLLBACK_FROM)
    after = publishing.described_tables(load.Vault(store))
    return spark.createDataFrame([(name, n, m, still_open) for (name, n, _), (_, m, still_open) in zip(before, after)],
                                 "table_name string, rows_before bigint, rows_after bigint, open_after bigint")


# ---------------------------------------------------------------- tables for later sessions

def publish_gold_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the seven gold outputs, open them by name and describe their columns."""
    vault = tables(spark, folder)
    root = fs.join(vault.store.root, "gold")
    gold.publish_gold(vault, REPORT_AS_OF, releases.Release(spark, root))
    return releases.describe_columns(releases.open_release(spark, root, "gold"))


def publish_clustered_vault(spark: SparkSession, folder: str) -> DataFrame:
    """Store hubs, satellites and the link laid out for lookups, open them by name and describe each lookup."""
    vault = tables(spark, folder)
    root = fs.join(vault.store.root, "lookups")
    release = releases.Release(spark, root)
    lookups = [(e.hub, e.hub, e.hk, None) for e in ENTITIES]
    lookups += [(name, name, e.hk, "load_date") for e in ENTITIES for name in (e.details, e.deleted)]
    # Every further key of the link has a copy of its own.
    lookups += [(LINK.name, LINK.name if m == ORDER else f"{LINK.name}_by_{m.name}", m.hk, None) for m in LINK.members]
    fs.run_concurrently([
        lambda x=x: release.write(x[1], vault[x[0]], releases.Layout(x[2], CLUSTER_BUCKETS, x[3])) for x in lookups
    ])
    release.complete()
    opened = releases.open_release(spark, root, "lookups")
    return releases.describe_lookups([
        (name, f"{key},{newest}" if newest else key, opened[stored]) for name, stored, key, newest in lookups])


# ---------------------------------------------------------------- changes and audits

def star_schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Store the rows that each load changed in the star schema and list their keys."""
    v = replayed_vault(spark, folder)
    root = fs.join(v.store.root, "star-changes", fs.new_id())
    keys = {"dim_customer": "customer_key", "dim_product": "product_key", "fact_orders": "order_key"}
    changes = star_changes.star_schema_changes(journal.JournalState(v.store, v.model))
    fs.run_concurrently([
        lambda n=n, d=d: d.sortWithinPartitions("batch_id").write.partitionBy("batch_id").parquet(fs.join(root, n))
        for n, d in changes.items()
    ])
    parts = [
        spark.read.schema(df.schema).parquet(fs.join(root, name))
        .select("batch_id", F.lit(name).alias("table_name"), F.col(keys[name]).alias("row_key"), "change")
        for name, df in changes.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    v = replayed_vault(spark, folder)
    return star_changes.revenue_restatements(journal.JournalState(v.store, v.model), v.accepted_batches())


def attribute_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return audits.attribute_change_log(tables(spark, folder))


def reconcile_gold_with_source(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the current dimensions and facts with the last accepted extract."""
    v = replayed_vault(spark, folder)
    last = v.accepted_batches()[-1:]
    return audits.reconcile_with_extract(v, {e.name: load.staged_rows(v.store, v.store.staged(), e, last) for e in ENTITIES})


def order_link_periods(spark: SparkSession, folder: str) -> DataFrame:
    v = replayed_vault(spark, folder)
    orders, products = (load.staged_rows(v.store, v.store.staged(), e, v.accepted_batches()) for e in (ORDER, PRODUCT))
    return audits.order_link_periods(v, orders, products, _calendar(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.cohort_retention(gold.fact_orders(tables(spark, folder)))


def also_bought_products(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return purchases.also_bought(gold.fact_orders(t), gold.dim_product(t))


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

STAGED_CUSTOMERS_SQL = "SELECT DISTINCT * FROM customer_snapshots"
STAGED_PRODUCTS_SQL = "SELECT DISTINCT * FROM product_snapshots"
STAGED_ORDERS_SQL = "SELECT DISTINCT * FROM order_snapshots"

BUSINESS_KEY_HASHES_SQL = """
SELECT entity, business_key, md5(upper(trim(business_key, ' '))) AS hash_key FROM (
  SELECT DISTINCT 'customer' AS entity, CAST(customer_id AS VARCHAR) AS business_key FROM customer_snapshots
  UNION SELECT DISTINCT 'product', product_code FROM product_snapshots
  UNION SELECT DISTINCT 'order', CAST(order_id AS VARCHAR) FROM order_snapshots
) WHERE business_key IS NOT NULL
"""

LINK_TRIPLE_HASHES_SQL = """
SELECT DISTINCT o.order_id, o.customer_id, p.product_code,
  md5(concat_ws('||', md5(upper(trim(CAST(o.order_id AS VARCHAR), ' '))),
                      md5(upper(trim(CAST(o.customer_id AS VARCHAR), ' '))),
                      md5(upper(trim(p.product_code, ' '))))) AS lnk_order_hk
FROM order_snapshots o JOIN product_snapshots p ON o.batch_id = p.batch_id AND o.product_id = p.product_id
"""


def _fingerprint_sql(cols: tuple[str, ...]) -> str:
    return "md5(concat_ws('|', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols) + "))"


ATTRIBUTE_FINGERPRINTS_SQL = " UNION ".join(
    f"SELECT DISTINCT '{e.name}' AS entity, CAST({e.key} AS VARCHAR) AS business_key, "
    f"{_fingerprint_sql(e.attributes)} AS hash_diff FROM {e.extract}"
    for e in ENTITIES
)

REQUIRED_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{e.extract}' AS table_name, batch_id, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM {e.extract}) GROUP BY batch_id"
    for e in ENTITIES for c in e.required
)

EVENT_TYPE_RUNS_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
first_at_ts AS (
  SELECT user_id, ts, event_type FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, ts ORDER BY event_type ASC NULLS FIRST) AS n FROM e)
  WHERE n = 1),
marked AS (
  SELECT *, lag(event_type) OVER w AS previous, row_number() OVER w AS step
  FROM first_at_ts WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
starts AS (SELECT user_id, ts, event_type FROM marked WHERE step = 1 OR previous IS DISTINCT FROM event_type)
SELECT user_id, ts AS load_date, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS load_end_date, event_type
FROM starts
"""

REFERENCE_SQL = {
    "stage_customers": STAGED_CUSTOMERS_SQL,
    "stage_products": STAGED_PRODUCTS_SQL,
    "stage_orders": STAGED_ORDERS_SQL,
    "hash_key": BUSINESS_KEY_HASHES_SQL,
    "link_hash_key": LINK_TRIPLE_HASHES_SQL,
    "hash_diff": ATTRIBUTE_FINGERPRINTS_SQL,
    "check_not_null": REQUIRED_NULL_COUNTS_SQL,
    "event_type_history_latest": EVENT_TYPE_RUNS_SQL,
}


def dim_product_history(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.dim_product_history(tables(spark, folder))


def order_lifecycle_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.order_lifecycle_summary(tables(spark, folder))
