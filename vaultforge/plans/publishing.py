"""The vault tables as reports read them, kept current load by load.

A publication holds the 13 vault tables as Parquet.  The first one, and one
after a rollback, is written whole into a folder of its own, and readers keep
the previous one until its marker exists.  Later loads change it in place and
touch only what they must:

* hubs and the link gain rows;
* satellites are partitioned by the leading digits of the hash key, and only
  the partitions of keys that a load touches are replaced;
* point-in-time tables are partitioned by month.  Months from the first change
  of a known key on are replaced, and earlier ones gain the rows of new keys.

A note written before such an update and a marker after it tell whether it was
completed.  After a stopped one the next publication is written whole, from the
load journal.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultforge import fs
from vaultforge.model import RETAIL, EntitySpec, Model
from vaultforge.operators import pit as pit_ops
from vaultforge.operators import vault as ops
from vaultforge.plans.journal import JournalState, table_schemas
from vaultforge.plans.store import VaultStore

BUCKET, MONTH = "bucket", "month"


def vault_tables(state: JournalState, model: Model = RETAIL) -> dict[str, DataFrame]:
    """Hubs, satellites and the link, derived from the journal (lazy)."""
    t: dict[str, DataFrame] = {}
    for spec in model.entities:
        t[spec.hub] = state.hub(spec).drop("batch_id")
        t[spec.details] = state.details(spec)
        t[spec.deleted] = state.deleted(spec)
    t[model.link.name] = state.link().drop("batch_id")
    return t


#: Daily rows that are worth a task of their own while cores are free, and the most that one task makes.
PIT_TASK_ROWS = (1_000_000, 8_000_000)


def _pit_tasks(spark: SparkSession, rows: int) -> int:
    worthwhile, most = PIT_TASK_ROWS
    return max(1, min(rows // worthwhile, spark.sparkContext.defaultParallelism), -(-rows // most))


def pit_table(tables, spec: EntitySpec, first_day=None, last_day=None, span=None, keys: int | None = None) -> DataFrame:
    """PIT rows laid out for a table partitioned by month; ``span`` names the spine's first and last day if known.

    A few changes of a key give a row for each day, so the work is dealt out by the
    number of days and ``keys``, if that is known.
    """
    hub, first, last = tables[spec.hub], first_day or (span and span[0]), last_day or (span and span[1])
    tasks = _pit_tasks(hub.sparkSession, keys * ((last - first).days + 1)) if keys and first and last else None
    return pit_ops.build_pit(
        hub, tables[spec.details], tables[spec.deleted], spec.hk,
        f"{spec.details}_ldts", f"{spec.deleted}_ldts", first_day, last_day, span=span, by_month=True, tasks=tasks,
    )


#: Partitions that a task writes side by side; the rows of further ones are sorted first.
OPEN_PARTITIONS = 240


@contextmanager
def _unsorted_partitions(spark: SparkSession):
    """Let tasks keep a file open for each partition.

    Otherwise every row is sorted by its partition before it is written, and a
    point-in-time table has a row for each key and day.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _write(df: DataFrame, path: str, partition: str | None = None, mode: str = "error") -> None:
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition:
        writer = writer.partitionBy(partition).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def _with_bucket(df: DataFrame, spec: EntitySpec, digits: int) -> DataFrame:
    return df.withColumn(BUCKET, F.substring(spec.hk, 1, digits))


def _totals(store: VaultStore, last_batch: int) -> dict[str, dict]:
    """The running totals of each entity once the batches up to ``last_batch`` are loaded."""
    loaded = [m for b, m in store.commits().items() if b <= last_batch]
    return max(loaded, key=lambda m: m["batch_id"])["totals"] if loaded else {}


def _keys(store: VaultStore, last_batch: int, spec: EntitySpec) -> int:
    return _totals(store, last_batch).get(spec.name, {}).get("hub", 0)


def _spans(store: VaultStore, last_batch: int, model: Model) -> dict[str, tuple[dt.date, dt.date]]:
    """First and last day with a change, per entity, once the batches up to ``last_batch`` are loaded."""
    totals = _totals(store, last_batch)
    return {e.name: (dt.date.fromisoformat(totals[e.name]["lo"]), dt.date.fromisoformat(totals[e.name]["hi"]))
            for e in model.entities if totals.get(e.name, {}).get("lo")}


def publish(store: VaultStore, model: Model = RETAIL, bucket_digits: int = 1) -> dict:
    """Bring the published tables to the state of the committed journal.

    ``bucket_digits`` sets how finely satellites are partitioned: each
    hexadecimal digit means 16 times as many partitions.
    """
    commits = store.commits()
    last = max(commits, default=0)
    loads = {str(b): m["attempt"] for b, m in commits.items() if m["status"] == "accepted"}
    current = store.published()
    if current and (current["loads"], current["last_batch"]) == (loads, last):
        return current
    known = current["loads"] if current else {}
    if known and known.items() <= loads.items() and not store.update_was_stopped(current):
        new = sorted(int(b) for b in loads.keys() - known.keys())
        path, bucket_digits = current["path"], current["bucket_digits"]
        if new:
            store.note_update(current)
            with _unsorted_partitions(store.spark):
                _update(store, current, new, last, model)
    else:
        path = store.new_publish_path()
        with _unsorted_partitions(store.spark):
            _write_whole(store, path, last, model, bucket_digits)
    payload = {"last_batch": last, "loads": loads, "bucket_digits": bucket_digits}
    store.mark_published(path, payload, current)
    return store.published()


def _write_whole(store: VaultStore, path: str, last: int, model: Model, digits: int) -> None:
    tables = vault_tables(JournalState(store, model), model)
    satellites = {n: e for e in model.entities for n in (e.details, e.deleted)}

    def write(name: str, df: DataFrame) -> None:
        if name in satellites:
            _write(_with_bucket(df, satellites[name], digits), fs.join(path, name), BUCKET)
        else:
            _write(df, fs.join(path, name))

    fs.run_concurrently([lambda n=n, d=d: write(n, d) for n, d in tables.items()])
    written = PublishedTables(store.spark, path, model)
    spans = _spans(store, last, model)
    fs.run_concurrently([
        lambda e=e: _write(pit_table(written, e, span=spans.get(e.name), keys=_keys(store, last, e)), fs.join(path, e.pit), MONTH)
        for e in model.entities
    ])


def _update(store: VaultStore, current: dict, new: list[int], last: int, model: Model) -> None:
    """Carry the loads of the ``new`` batches into the published tables."""
    path, digits = current["path"], current["bucket_digits"]
    state = JournalState(store, model)
    before = PublishedTables(store.spark, path, model)

    def added(df: DataFrame) -> DataFrame:
        return df.filter(F.col("batch_id").isin(new)).drop("batch_id")

    def satellite(spec: EntitySpec, name: str, rows: DataFrame, touched: DataFrame) -> None:
        """Replace the partitions of the ``touched`` keys by their old rows and the new ones."""
        bucket = F.substring(spec.hk, 1, digits)
        buckets = [r[0] for r in touched.select(bucket.alias("b")).distinct().collect()]
        if not buckets:
            return
        merged = before.partitions(name, buckets).unionByName(rows, allowMissingColumns=True)
        if name == spec.details:
            merged = ops.end_date(merged, spec)
        else:
            merged = ops.apply_closes(merged, added(state.closes(spec)), spec)
        _write(_with_bucket(merged, spec, digits), fs.join(path, name), BUCKET, "overwrite")

    tasks = [lambda: _write(added(state.link()), fs.join(path, model.link.name), mode="append")]
    for e in model.entities:
        versions, opened, closes = (added(d(e)) for d in (state.versions, state.deletion_rows, state.closes))
        tasks += [
            lambda e=e: _write(added(state.hub(e)), fs.join(path, e.hub), mode="append"),
            lambda e=e, v=versions: satellite(e, e.details, v, v),
            lambda e=e, o=opened, c=closes: satellite(e, e.deleted, o, o.select(e.hk).union(c.select(e.hk))),
        ]
    fs.run_concurrently(tasks)

    old_spans, spans = _spans(store, current["last_batch"], model), _spans(store, last, model)
    after = PublishedTables(store.spark, path, model)

    def pit(spec: EntitySpec) -> None:
        span = spans.get(spec.name)
        if span is None:
            return
        # Without any change so far there are no days yet, and all of them are written.
        first, end = old_spans.get(spec.name, (span[0], span[0] - dt.timedelta(1)))
        keys = added(state.hub(spec)).select(spec.hk)
        moved = added(state.versions(spec)).select(spec.hk, "load_date").union(
            added(state.deletion_rows(spec)).select(spec.hk, "load_date"))
        changed = moved.join(keys, spec.hk, "left_anti").agg(F.min(F.to_date("load_date"))).first()[0]
        start = min(d for d in (changed, end + dt.timedelta(1)) if d is not None).replace(day=1)
        if span[0] < first:
            start = span[0]
        target, count = fs.join(path, spec.pit), _keys(store, last, spec)
        _write(pit_table(after, spec, start, span[1], span=span, keys=count), target, MONTH, "overwrite")
        if first < start:
            own = {n: after[n].join(keys, spec.hk, "left_semi") for n in (spec.hub, spec.details, spec.deleted)}
            count -= _keys(store, current["last_batch"], spec)
            _write(pit_table(own, spec, first, start - dt.timedelta(1), span=span, keys=count), target, MONTH, "append")

    fs.run_concurrently([lambda e=e: pit(e) for e in model.entities])


class PublishedTables:
    """The 13 vault tables stored under a folder, by name."""

    def __init__(self, spark: SparkSession, path: str, model: Model = RETAIL):
        self.spark, self.path, self.schemas = spark, path, table_schemas(model)
        self._partitions = {n: T.StructField(BUCKET, T.StringType()) for e in model.entities for n in (e.details, e.deleted)}
        self._partitions |= {e.pit: T.StructField(MONTH, T.DateType()) for e in model.entities}

    def _read(self, name: str) -> DataFrame:
        partition = [self._partitions[name]] if name in self._partitions else []
        schema = T.StructType(self.schemas[name].fields + partition)
        return self.spark.read.schema(schema).parquet(fs.join(self.path, name))

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name).select(*self.schemas[name].fieldNames())

    def partitions(self, name: str, buckets: list[str]) -> DataFrame:
        """The rows of a satellite whose hash keys begin with one of ``buckets``; other partitions aren't read."""
        return self._read(name).filter(F.col(BUCKET).isin(buckets)).select(*self.schemas[name].fieldNames())


class Vault(PublishedTables):
    """Read access to a published vault."""

    def __init__(self, store: VaultStore, model: Model = RETAIL):
        self.store, self.model, self.meta = store, model, store.published()
        if self.meta is None:
            raise RuntimeError(f"no published vault under {store.root}")
        super().__init__(store.spark, self.meta["path"], model)
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = super().__getitem__(name)
        return self._cache[name]

    def accepted_batches(self) -> list[int]:
        return [b for b, m in sorted(self.store.commits().items()) if m["status"] == "accepted"]

    def refresh_days(self, spec: EntitySpec, first_day: dt.date, last_day: dt.date) -> DataFrame:
        """Rebuild the days ``first_day..last_day`` of a stored PIT and return their rows.

        The months that hold these days are replaced; no other file changes.
        """
        month_end = (last_day.replace(day=1) + dt.timedelta(31)).replace(day=1) - dt.timedelta(1)
        days = pit_table(self, spec, first_day.replace(day=1), month_end, keys=_keys(self.store, self.meta["last_batch"], spec))
        with _unsorted_partitions(self.spark):
            _write(days, fs.join(self.path, spec.pit), MONTH, "overwrite")
        self._cache.pop(spec.pit, None)
        months = F.col(MONTH).between(F.lit(first_day.replace(day=1)), F.lit(last_day))
        chosen = self._read(spec.pit).filter(months & F.col("snapshot_date").between(F.lit(first_day), F.lit(last_day)))
        return chosen.select(*self.schemas[spec.pit].fieldNames())


def table_counts(vault: Vault, model: Model = RETAIL) -> DataFrame:
    """Row count of each vault table, counted side by side."""
    counted = described_tables(vault, model)
    return vault.spark.createDataFrame([r[:2] for r in counted], "table_name string, row_count bigint")


def described_tables(vault: Vault, model: Model = RETAIL) -> list[tuple[str, int, int | None]]:
    """Each vault table's rows, and for satellites those without an end date."""
    def describe(name: str) -> tuple[str, int, int | None]:
        df = vault[name]
        if "load_end_date" not in df.columns:
            return name, df.count(), None
        row = df.agg(F.count(F.lit(1)), F.count_if(F.col("load_end_date").isNull())).first()
        return name, row[0], row[1]

    return fs.run_concurrently([lambda n=n: describe(n) for n in model.vault_tables])
