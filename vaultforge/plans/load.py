"""Incremental vault loads, replay of an extract history, and publishing.

:func:`load_run` validates batches against the source rules and the stored
vault.  For each batch that violates nothing it appends new hub keys, new
detail versions, newly opened and closed deletions and new link rows to the
journal, then commits the batch.  A rejected batch writes only its violation
report.  :func:`replay` loads every batch of the calendar in
order, skipping batches that are already committed, so a stopped replay
resumes where it stopped.  :func:`publish` materialises the 13 vault tables
(end dates, closed deletions and point-in-time tables included) from the
journal.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultforge import fs
from vaultforge.functions.hashing import hash_key, packed, unpacked
from vaultforge.model import RETAIL, EntitySpec, LinkSpec, Model
from vaultforge.operators import checks
from vaultforge.operators import vault as ops
from vaultforge.plans.journal import JournalState, struct
from vaultforge.plans.publishing import Vault, publish, table_counts
from vaultforge.plans.store import VaultStore
from vaultforge.sources.extracts import EXTRACT_SCHEMAS, read_extract, read_load_batches

AUDIT_SCHEMA = struct(("batch_id", T.LongType()), ("table_name", T.StringType()), ("action", T.StringType()),
                      ("rows", T.LongType()))


# ---------------------------------------------------------------- inputs

@dataclass(frozen=True)
class Batch:
    batch_id: int
    extracted_at: dt.datetime
    loaded_at: dt.datetime


def calendar(spark: SparkSession, folder: str) -> list[Batch]:
    """The extract calendar in load order.

    The calendar has one row per extract batch (a handful per month), so it
    is read to the driver to sequence the loads.
    """
    rows = read_load_batches(spark, folder).orderBy("batch_id").collect()
    return [Batch(int(r.batch_id), r.extracted_at, r.loaded_at) for r in rows]


def stage_rows(store: VaultStore, extracts: dict[str, DataFrame], batch_ids: list[int],
               model: Model = RETAIL) -> dict[int, str]:
    """Write each distinct row of the given batches' extracts once, with the batches that hold it.

    The result names the folder of each staged batch.  Keys and fingerprints are
    hashed here once.
    """
    path = store.new_staging_path()
    fs.run_concurrently([
        lambda spec=spec: ops.prepare(ops.distinct_states(extracts[spec.extract], batch_ids), spec)
        .write.option("compression", "zstd").parquet(fs.join(path, spec.extract))
        for spec in model.entities
    ])
    store.mark_staged(path, batch_ids)
    return store.staged()


def stage_extracts(store: VaultStore, folder: str, batch_ids: list[int], model: Model = RETAIL) -> dict[int, str]:
    """:func:`stage_rows` for those of the given batches that aren't staged yet."""
    done = store.staged()
    missing = [b for b in batch_ids if b not in done]
    if not missing:
        return done
    return stage_rows(store, {e.extract: read_extract(store.spark, folder, e.extract) for e in model.entities}, missing, model)


def staged_states(store: VaultStore, staged: dict[int, str], spec: EntitySpec, batch_ids: list[int]) -> DataFrame:
    """The distinct staged rows of the given batches, with ``bk``, ``hk``, ``hash_diff`` and their ``batches``.

    ``staged`` names the folder of each batch; several may share one.  A batch
    whose extract has no rows gives none.
    """
    content = [f for f in EXTRACT_SCHEMAS[spec.extract].fields if f.name != "batch_id"]
    derived = [T.StructField(c, T.StringType()) for c in (ops.BK, ops.HK, "hash_diff")]
    schema = T.StructType([*content, T.StructField(ops.BATCHES, T.ArrayType(T.LongType())), *derived])
    folders: dict[str, list[int]] = {}
    for b in batch_ids:
        folders.setdefault(staged[b], []).append(b)
    parts = [
        store.spark.read.schema(schema).parquet(fs.join(path, spec.extract))
        .withColumn(ops.BATCHES, ops.in_batches(ops.BATCHES, ids)).filter(F.size(ops.BATCHES) > 0)
        for path, ids in folders.items()
    ]
    return reduce(DataFrame.unionByName, parts) if parts else store.spark.createDataFrame([], schema)


def staged_rows(store: VaultStore, staged: dict[int, str], spec: EntitySpec, batch_ids: list[int]) -> DataFrame:
    """The staged rows of the given batches, one for each batch, with ``bk``, ``hk`` and ``hash_diff``."""
    return ops.per_batch(staged_states(store, staged, spec, batch_ids))


# ---------------------------------------------------------------- loading a run of batches

_BEFORE_ALL = -1  # first_batch of everything stored before the run


def _stored_history(state: JournalState, rows: dict[str, DataFrame], accepted: list[int], model: Model, contested):
    """Product codes and detail versions as stored before each batch of the run.

    Only versions of ``contested`` keys are needed.
    Entries carry ``first_batch``: the run's batch that adds them, or
    ``_BEFORE_ALL`` for what the vault already holds.
    """
    product = model.entity("product")
    base_codes = state.hub(product).select(F.col(product.bk).alias("code"), F.lit(_BEFORE_ALL).alias("first_batch"))
    stored = {
        e.name: contested(state.versions(e), e, e.hk).select(
            e.hk, "hash_diff", "load_date", F.lit(_BEFORE_ALL).alias("first_batch"))
        for e in model.entities
    }
    if not accepted:
        return base_codes, stored
    run_codes = (
        ops.first_rows(rows["product"], accepted)
        .groupBy(F.col("product_code").alias("code")).agg(F.min("batch_id").alias("first_batch"))
        .join(base_codes.select("code"), "code", "left_anti")
    )
    codes = base_codes.unionByName(run_codes)
    versions = {}
    for spec in model.entities:
        base = stored[spec.name]
        run = (
            contested(ops.first_rows(rows[spec.name], accepted), spec, ops.HK)
            .groupBy(F.col(ops.HK).alias(spec.hk), "hash_diff")
            .agg(F.min_by("updated_at", "batch_id").alias("load_date"), F.min("batch_id").alias("first_batch"))
            .join(base.select(spec.hk, "hash_diff"), [spec.hk, "hash_diff"], "left_anti")
        )
        versions[spec.name] = base.unionByName(run)
    return codes, versions


def _new_to_run(rows: DataFrame, accepted: list[int]) -> DataFrame:
    """The rows of a run that may bring a new version: those up to the first accepted batch with the same content."""
    if not accepted:
        return ops.per_batch(rows)
    first = F.array_min(ops.in_batches(ops.BATCHES, accepted))
    return ops.per_batch(rows.withColumn("_first", first).withColumn(
        ops.BATCHES, F.expr("filter(batches, b -> _first IS NULL OR b <= _first)")).drop("_first"))


#: Report of the rules that need nothing but the batch.
OWN_RULES = "violations"


def decide_acceptance(store: VaultStore, state: JournalState, rows: dict[str, DataFrame], batch_ids: list[int],
                      model: Model, attempt: str) -> tuple[list[int], dict[int, int], list[str]]:
    """Write the run's violation reports; return the accepted batches, each batch's violations and the reports' tables.

    Rules that need only the batch are evaluated once, for all batches together.
    Rules judged against the stored vault depend on which earlier batches were
    accepted; they are first evaluated as if every batch left by the other rules
    was.  If such a batch violates one of them, the earliest is certainly
    rejected, and they are evaluated again for the rest until none violates anything.
    """
    spark = store.spark

    def report(flagged: list[DataFrame], table: str) -> dict[int, int]:
        store.write(checks.summarise(flagged), table, attempt)
        written = spark.read.schema(checks.VIOLATION_SCHEMA).parquet(store.journal_path(table, attempt))
        return {int(r.batch_id): int(r["count"]) for r in written.groupBy("batch_id").count().collect()}

    keys = [checks.contested_keys(rows[e.name], e, state.versions(e)) for e in model.entities]
    found = store.journal_path("contested_keys", attempt)
    _, own = fs.run_concurrently([
        lambda: reduce(DataFrame.unionByName, keys).write.parquet(found),
        lambda: report(checks.intrinsic_violations(rows["customer"], rows["product"], rows["order"]), OWN_RULES),
    ])

    def contested(df: DataFrame, spec: EntitySpec, hk: str) -> DataFrame:
        # Read from its files, so that a small set is known to be small and sent to the rows.
        few = spark.read.schema("entity string, key long").parquet(found).filter(F.col("entity") == spec.name)
        return df.join(few.select("key"), checks.key_number(hk) == F.col("key"), "left_semi")

    accepted = [b for b in batch_ids if b not in own]
    round_ = 0
    while True:
        # No batch of the run precedes the only one: nothing it adds counts as stored.
        candidates = accepted if len(batch_ids) > 1 else []
        codes, versions = _stored_history(state, rows, candidates, model, contested)
        products = ops.per_batch(rows["product"])
        new = {e.name: _new_to_run(contested(rows[e.name], e, ops.HK), candidates) for e in model.entities}
        table = f"{OWN_RULES}_stored_{round_}"
        stored = report([checks.stored_violations(products, new, codes, versions)], table)
        clashing = sorted(b for b in stored if b in accepted)
        if not clashing:
            totals = {b: own.get(b, 0) + stored.get(b, 0) for b in batch_ids}
            return accepted, totals, [OWN_RULES, table]
        accepted.remove(clashing[0])
        round_ += 1


def _deletion_changes(state: JournalState, states: DataFrame, spec: EntitySpec, ordinals: DataFrame, accepted: list[int]):
    """Deletions opened by a run of accepted batches, and closes under the batch that makes them.

    After each load a key is deleted exactly when it was absent from that
    batch, so deletions open and close at the gaps in a key's presence.
    Per key the present batches are numbered 1..m within the run; the
    vault's state before the run is ordinal 0 (present unless the key has
    an open deletion).  A gap after ordinal ``i`` opens a deletion at
    ``i + 1`` that closes at the next present ordinal, if any.  A state that
    several batches in a row hold gives one row (``ord`` to ``last``), and the
    window is per key.
    """
    m = len(accepted)
    open_before = ops.open_deletions(state.deleted(spec)).select(spec.hk, F.col("load_date").alias("_open_ld"))
    base = (
        state.hub(spec).select(spec.hk, spec.bk)
        .join(open_before, spec.hk, "left")
        .select(spec.bk, F.lit(0).alias("ord"), F.lit(0).alias("last"), F.col("_open_ld").isNull().alias("present"), "_open_ld")
    )
    ids = ", ".join(f"{b}L" for b in accepted)
    held = F.expr(f"array_sort(transform(batches, b -> int(array_position(cast(array({ids}) AS array<bigint>), b))))")
    seen = (
        states.withColumn(ops.BATCHES, ops.in_batches(ops.BATCHES, accepted)).filter(F.size(ops.BATCHES) > 0)
        .select(ops.BK, held.alias("_held"))
        .select(ops.BK, F.inline(F.arrays_zip(
            F.expr("filter(_held, o -> NOT array_contains(_held, o - 1))").alias("ord"),
            F.expr("filter(_held, o -> NOT array_contains(_held, o + 1))").alias("last"))).alias("ord", "last"))
        .select(F.col(ops.BK).alias(spec.bk), "ord", "last",
                F.lit(True).alias("present"), F.lit(None).cast("timestamp_ntz").alias("_open_ld"))
    )
    w = Window.partitionBy(spec.bk).orderBy("ord")
    steps = base.unionByName(seen).withColumn("_next", F.lead("ord").over(w))
    at = ordinals.select(F.col("ord").alias("_o"), F.col("batch_id").alias("_b"), F.col("now").alias("_t"))
    opened = (
        steps.filter(F.col("present") & (F.coalesce(F.col("_next"), F.lit(m + 1)) > F.col("last") + 1)
                     & (F.col("last") < m))
        .select(hash_key(spec.bk).alias(spec.hk), (F.col("last") + 1).alias("_open"), F.col("_next").alias("_close"))
        .join(F.broadcast(at), F.col("_open") == F.col("_o"))
        .select(spec.hk, F.col("_t").alias("load_date"), F.col("_b").alias("batch_id"), "_close")
        .join(F.broadcast(at), F.col("_close") == F.col("_o"), "left")
        .select(
            spec.hk, "load_date", F.col("_t").alias("_closed_at"), "batch_id", F.col("_b").alias("_closed_by"),
        )
    )
    rows = opened.select(
        spec.hk, "load_date", F.lit(None).cast("timestamp_ntz").alias("load_end_date"),
        F.lit(spec.delete_source).alias("record_source"), F.lit(True).alias("is_deleted"), "batch_id",
    )
    closed_within = opened.filter(F.col("_closed_by").isNotNull()).select(
        spec.hk, "load_date", F.col("_closed_at").alias("load_end_date"), F.col("_closed_by").alias("batch_id"))
    closed_before = (
        steps.filter(~F.col("present") & F.col("_next").isNotNull())
        .join(F.broadcast(at), F.col("_next") == F.col("_o"))
        .select(hash_key(spec.bk).alias(spec.hk), F.col("_open_ld").alias("load_date"), F.col("_t").alias("load_end_date"),
                F.col("_b").alias("batch_id"))
    )
    return rows, closed_before.unionByName(closed_within)


def load_run(store: VaultStore, staged: dict[int, str], batches: list[Batch], model: Model = RETAIL) -> list[dict]:
    """Validate and load consecutive batches in one pass; commit each.

    Equivalent to loading the batches one after the other: each hub key,
    detail version and link triple is added by the first accepted batch
    that brings it, and deletions follow the gaps in each key's presence.
    Batches already committed are skipped.
    """
    spark = store.spark
    committed = store.commits()
    todo = [b for b in batches if b.batch_id not in committed]
    if not todo:
        return [committed[b.batch_id] for b in batches]
    if committed and min(x.batch_id for x in todo) < max(committed):
        raise ValueError("batches must be loaded after the last committed batch")
    ids = [b.batch_id for b in todo]
    state = JournalState(store, model)
    rows = {spec.name: staged_states(store, staged, spec, ids) for spec in model.entities}

    attempt = fs.new_id()
    accepted, violations, reports = decide_acceptance(store, state, rows, ids, model, attempt)

    acc = [b for b in todo if b.batch_id in accepted]
    ordinals = spark.createDataFrame(
        [(i + 1, b.batch_id, b.loaded_at) for i, b in enumerate(acc)],
        "ord int, batch_id bigint, now timestamp_ntz",
    )

    def hub(spec: EntitySpec) -> DataFrame:
        run = ops.first_rows(rows[spec.name], accepted)
        # The hash follows from the key, so it is made after the rows have moved.
        return ops.first_occurrence(
            ops.hub_row(run, spec).drop(spec.hk).join(state.hub(spec).select(spec.bk), spec.bk, "left_anti"),
            [spec.bk],
        ).withColumn(spec.hk, hash_key(spec.bk))

    def versions(spec: EntitySpec) -> DataFrame:
        run = ops.first_rows(rows[spec.name], accepted)
        return unpacked(ops.first_occurrence(
            packed(ops.version_row(run, spec)).join(
                packed(state.versions(spec).select(spec.hk, "hash_diff")), [spec.hk, "hash_diff"], "left_anti"),
            [spec.hk, "hash_diff"],
        ))

    def deletions(spec: EntitySpec) -> tuple[DataFrame, DataFrame]:
        return _deletion_changes(state, rows[spec.name], spec, ordinals, [b.batch_id for b in acc])

    def links(link: LinkSpec) -> DataFrame:
        return unpacked(ops.first_occurrence(
            packed(ops.first_links(rows["order"], rows["product"], link, accepted))
            .join(packed(state.link().select(link.hk)), link.hk, "left_anti"),
            [link.hk],
        ))

    deltas = {model.link.name: lambda: links(model.link)}
    for e in model.entities:
        deltas |= {e.hub: lambda e=e: hub(e), e.details: lambda e=e: versions(e),
                   e.deleted: lambda e=e: deletions(e)[0], f"{e.deleted}_closes": lambda e=e: deletions(e)[1]}
    # The deltas are independent of each other: plan and write them side by side,
    # counting rows per batch (and the days they touch) as they are written.
    observed = fs.run_concurrently([
        lambda t=t, delta=delta: store.write(delta(), t, attempt, _batch_metrics(t, accepted, model))
        for t, delta in deltas.items()
    ])
    stats = _stats_from_metrics(dict(zip(deltas, observed)), accepted, model)

    last = max(committed.values(), key=lambda x: x["batch_id"]) if committed else None
    totals = dict(last["totals"]) if last else {}
    markers = []
    for batch in todo:
        b = batch.batch_id
        base = {"batch_id": b, "attempt": attempt, "loaded_at": str(batch.loaded_at), "violations": reports}
        if b not in accepted:
            markers.append(store.commit({**base, "status": "rejected", "violation_rows": violations[b],
                                         "totals": totals}))
            continue
        counts, totals = _batch_counts(stats, b, totals, model)
        markers.append(store.commit({**base, "status": "accepted", "counts": counts, "totals": totals}))
    return [store.commits()[b.batch_id] for b in batches]


def _day_metric_tables(model: Model) -> set[str]:
    return {e.details for e in model.entities} | {e.deleted for e in model.entities}


def _batch_metrics(table: str, batch_ids: list[int], model: Model) -> list:
    """Per batch: rows, first and last day touched, and closes recorded."""
    out = []
    for b in batch_ids:
        mine = F.col("batch_id") == b
        out.append(F.count_if(mine).alias(f"n_{b}"))
        if table in _day_metric_tables(model):
            out.append(F.min(F.when(mine, F.to_date("load_date"))).alias(f"lo_{b}"))
            out.append(F.max(F.when(mine, F.to_date("load_date"))).alias(f"hi_{b}"))
    return out


def _stats_from_metrics(observed: dict[str, dict], batch_ids: list[int], model: Model) -> dict[tuple[str, int], tuple]:
    stats: dict[tuple[str, int], tuple] = {}
    for table, m in observed.items():
        for b in batch_ids:
            if table.endswith("_closes"):
                label = table[: -len("_closes")] + ":closed"
                n, lo, hi = stats.get((label, b), (0, None, None))
                stats[(label, b)] = (n + int(m.get(f"n_{b}", 0)), lo, hi)
                continue
            stats[(table, b)] = (int(m.get(f"n_{b}", 0)), m.get(f"lo_{b}"), m.get(f"hi_{b}"))
    return stats


def _batch_counts(stats: dict, b: int, totals: dict, model: Model) -> tuple[dict, dict]:
    """Audit counts of one accepted batch and the running totals after it."""
    counts: dict[str, int] = {}
    totals = {k: dict(v) for k, v in totals.items()}
    for spec in model.entities:
        def get(label):
            return stats.get((label, b), (0, None, None))
        hub_n = get(spec.hub)[0]
        v_n, v_lo, v_hi = get(spec.details)
        d_n, d_lo, d_hi = get(spec.deleted)
        t = totals.get(spec.name, {"hub": 0, "versions": 0, "lo": None, "hi": None})
        t["hub"] += hub_n
        t["versions"] += v_n
        days = [d for d in (v_lo, v_hi, d_lo, d_hi) if d is not None]
        days += [dt.date.fromisoformat(d) for d in (t["lo"], t["hi"]) if d is not None]
        if days:
            t["lo"], t["hi"] = str(min(days)), str(max(days))
        span = 0 if t["lo"] is None else (dt.date.fromisoformat(t["hi"]) - dt.date.fromisoformat(t["lo"])).days + 1
        counts[f"{spec.hub}:insert"] = hub_n
        counts[f"{spec.details}:insert"] = v_n
        # Every hub key gets its first version in the batch that adds it, so
        # the keys holding versions are the hub keys, and every version but
        # each key's latest carries an end date.
        counts[f"{spec.details}:update"] = t["versions"] - t["hub"]
        counts[f"{spec.deleted}:insert"] = d_n
        counts[f"{spec.deleted}:update"] = get(f"{spec.deleted}:closed")[0]
        counts[f"{spec.pit}:rebuild"] = t["hub"] * span
        totals[spec.name] = t
    counts[f"{model.link.name}:insert"] = stats.get((model.link.name, b), (0, None, None))[0]
    return counts, totals


def audit_rows(marker: dict, model: Model = RETAIL) -> list[tuple]:
    """The per-batch audit: rows each vault table gained, changed or rebuilt."""
    b = marker["batch_id"]
    if marker["status"] == "rejected":
        return [(b, "batch", "reject", int(marker["violation_rows"]))]
    c = marker["counts"]
    out = []
    for spec in model.entities:
        out.append((b, spec.hub, "insert", c[f"{spec.hub}:insert"]))
    for spec in model.entities:
        out.append((b, spec.details, "insert", c[f"{spec.details}:insert"]))
        out.append((b, spec.details, "update", c[f"{spec.details}:update"]))
    for spec in model.entities:
        out.append((b, spec.deleted, "insert", c[f"{spec.deleted}:insert"]))
        out.append((b, spec.deleted, "update", c[f"{spec.deleted}:update"]))
    out.append((b, model.link.name, "insert", c[f"{model.link.name}:insert"]))
    for spec in model.entities:
        out.append((b, spec.pit, "rebuild", c[f"{spec.pit}:rebuild"]))
    return [(int(r[0]), r[1], r[2], int(r[3])) for r in out]


def audit(store: VaultStore, model: Model = RETAIL, upto: int | None = None) -> DataFrame:
    rows = []
    for b, m in sorted(store.commits().items()):
        if upto is None or b <= upto:
            rows.extend(audit_rows(m, model))
    return store.spark.createDataFrame(rows, AUDIT_SCHEMA)


# ---------------------------------------------------------------- replay

def replay(store: VaultStore, folder: str, model: Model = RETAIL, upto: int | None = None,
           one_by_one: bool = False) -> list[dict]:
    """Load every batch of the calendar in order; committed batches are skipped.

    By default the outstanding batches are loaded in one pass
    (:func:`load_run`); ``one_by_one`` commits each batch before reading the
    next, the mode for batches that arrive over time.
    """
    todo = [b for b in calendar(store.spark, folder) if upto is None or b.batch_id <= upto]
    committed = store.commits()
    staged = stage_extracts(store, folder, [b.batch_id for b in todo if b.batch_id not in committed], model)
    if one_by_one:
        return [load_run(store, staged, [b], model)[0] for b in todo]
    return load_run(store, staged, todo, model)


def resume(store: VaultStore, folder: str, model: Model = RETAIL) -> DataFrame:
    """Finish a replay that stopped: load what is missing and publish.

    Committed batches are skipped.  Rows an unfinished load left in the
    journal belong to an attempt no commit marker names, so they are never
    read; the batch is loaded again under a new attempt.  The remaining
    batches are loaded one at a time, each committed before the next.
    """
    replay(store, folder, model, one_by_one=True)
    publish(store, model)
    return table_counts(Vault(store, model), model)


# ---------------------------------------------------------------- weekly loads

def load_extract(store: VaultStore, batch: Batch, extracts: dict[str, DataFrame], model: Model = RETAIL) -> dict:
    """Load one new extract into the stored vault and bring the published tables up to date.

    ``extracts`` holds the rows of this batch by extract name; an extract may be
    empty.  Earlier extracts aren't needed: what they brought is in the vault.  A
    batch that is loaded already changes nothing.  Returns the batch's marker.
    """
    if batch.batch_id not in store.commits():
        staged = stage_rows(store, extracts, [batch.batch_id], model)
        load_run(store, staged, [batch], model)
    publish(store, model)
    return store.commits()[batch.batch_id]


def roll_back(store: VaultStore, first_batch: int, model: Model = RETAIL) -> list[int]:
    """Undo the loads of ``first_batch`` and all later ones; return their batches.

    The last load is undone first, so a rollback that stops half-way leaves an
    earlier state of the vault.  The published tables stay as they are until those
    of the earlier state are complete.  Undone batches count as not loaded, and
    their extracts must be given again.
    """
    undone = sorted((b for b in store.commits() if b >= first_batch), reverse=True)
    for batch_id in undone:
        store.undo(batch_id)
    publish(store, model)
    return undone
