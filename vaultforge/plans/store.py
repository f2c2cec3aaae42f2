"""Persistent layout of a vault: staged extracts, load journal, published tables.

::

    <root>/staged/<n>-<attempt>/<extract>/               extracts, each distinct row once with its batches
    <root>/staged/<n>-<attempt>.json                     a staging attempt is complete
    <root>/journal/<table>/attempt=<a>/batch_id=<b>/      rows a load added, per batch
    <root>/commits/<batch>-<n>.json                       a batch is loaded, rejected or undone
    <root>/published/<id>/<table>/                        the 13 vault tables, materialised
    <root>/published/_<n>.json                            a publication or an update of it is complete

Journal rows go to a fresh attempt folder and become visible only through a
marker created afterwards, so a load that stops half-way leaves nothing a
reader sees, and a rerun simply writes a new attempt.  Of the markers of a batch
the last one counts.  The journal is append-only and partitioned by batch, so
each load writes only what changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultforge import fs


class VaultStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._markers: dict[str, dict] = {}

    # ------------------------------------------------------------ staging
    def staged(self) -> dict[int, str]:
        """The folder that holds the staged rows of each staged batch."""
        out: dict[int, str] = {}
        for name in fs.list_names(self.spark, fs.join(self.root, "staged")):
            if name.endswith(".json"):
                marker = fs.read_json(self.spark, fs.join(self.root, "staged", name))
                out |= {int(b): marker["path"] for b in marker["batches"]}
        return {b: path for b, path in out.items() if path}

    def mark_staged(self, path: str, batch_ids: list[int]) -> None:
        fs.write_json(self.spark, f"{path}.json", {"path": path, "batches": batch_ids})

    def new_staging_path(self) -> str:
        """A later path sorts after the earlier ones, so that a batch staged again is read from there."""
        return fs.join(self.root, "staged", f"{len(fs.list_names(self.spark, fs.join(self.root, 'staged'))):08d}-{fs.new_id()}")

    # ------------------------------------------------------------ commits
    def _last_markers(self) -> dict[int, tuple[str, dict]]:
        """For each batch its last marker and that marker's name (markers are never changed, so they are kept)."""
        folder = fs.join(self.root, "commits")
        last: dict[int, str] = {}
        for name in fs.list_names(self.spark, folder):
            if name.endswith(".json"):
                last[int(name[:8])] = name
                if name not in self._markers:
                    self._markers[name] = fs.read_json(self.spark, fs.join(folder, name))
        return {b: (name, self._markers[name]) for b, name in last.items()}

    def commits(self) -> dict[int, dict]:
        """The commit marker of each batch that is loaded or rejected."""
        return {b: m for b, (_, m) in self._last_markers().items() if m["status"] != "undone"}

    def commit(self, marker: dict) -> dict:
        """Record a batch; one that is recorded already keeps its marker."""
        batch = int(marker["batch_id"])
        name, before = self._last_markers().get(batch, (None, None))
        if before is None or (before["status"] == "undone") != (marker["status"] == "undone"):
            number = int(name[9:-5]) + 1 if name else 0
            fs.write_json(self.spark, fs.join(self.root, "commits", f"{batch:08d}-{number:08d}.json"), marker)
        return self._last_markers()[batch][1]

    def undo(self, batch_id: int) -> None:
        """Take a batch out of the journal; it counts as not loaded and may be loaded again."""
        if batch_id in self.commits():
            fs.write_json(self.spark, f"{self.new_staging_path()}.json", {"path": None, "batches": [batch_id]})
            self.commit({"batch_id": batch_id, "status": "undone"})

    # ------------------------------------------------------------ journal
    def journal_path(self, table: str, attempt: str) -> str:
        return fs.join(self.root, "journal", table, f"attempt={attempt}")

    def write(self, df: DataFrame, table: str, attempt: str, metrics: list | None = None) -> dict:
        """Append rows of one load attempt, partitioned by ``batch_id``.

        ``metrics`` are aggregate columns observed on the rows while they are
        written, so counting them needs no second pass.
        """
        out = df
        obs = None
        if metrics:
            obs = Observation(f"{table}-{attempt}-{id(df)}")
            out = df.observe(obs, *metrics)
        # Rows sorted by the partition column let each task write one file at a time.
        (out.sortWithinPartitions("batch_id").write.mode("errorifexists").option("compression", "zstd")
         .partitionBy("batch_id").parquet(self.journal_path(table, attempt)))
        return dict(obs.get) if obs is not None else {}

    def read(self, table: str, schema: T.StructType, extra: dict[str, list[int]] | None = None) -> DataFrame:
        """Journal rows of every accepted batch.

        Rows of an attempt are visible only for the batches whose commit
        marker names that attempt, so rows a stopped load left behind are
        never read.  ``extra`` maps attempts being written right now to the
        batches the load in progress may already see.  All attempts are read by
        one scan, so that plans don't grow with the number of loads.
        """
        visible: dict[str, list[int]] = {}
        for b, m in sorted(self.commits().items()):
            if m["status"] == "accepted":
                visible.setdefault(m["attempt"], []).append(b)
        for attempt, ids in (extra or {}).items():
            visible.setdefault(attempt, []).extend(ids)
        full = _with_batch(schema)
        if not visible:
            # The filter tells the optimizer that there are no rows, so joins with them cost nothing.
            return self.spark.createDataFrame([], full).filter(F.lit(False))
        seen = reduce(lambda a, b: a | b, [
            (F.col("attempt") == attempt) & F.col("batch_id").isin(ids) for attempt, ids in visible.items()])
        return (
            self.spark.read.schema(T.StructType([*full.fields, T.StructField("attempt", T.StringType())]))
            .option("basePath", fs.join(self.root, "journal", table))
            .parquet(*[self.journal_path(table, attempt) for attempt in visible])
            .filter(seen).select(*full.fieldNames())
        )

    # ------------------------------------------------------------ publish
    def _publications(self) -> list[str]:
        return [n for n in fs.list_names(self.spark, fs.join(self.root, "published")) if n.endswith(".json")]

    def published(self) -> dict | None:
        """The marker of the last complete publication or update."""
        done = [n for n in self._publications() if not n.endswith("-started.json")]
        return fs.read_json(self.spark, fs.join(self.root, "published", max(done))) if done else None

    def new_publish_path(self) -> str:
        return fs.join(self.root, "published", fs.new_id())

    def note_update(self, current: dict) -> None:
        """Note that the tables of ``current`` are about to change in place."""
        fs.write_json(self.spark, fs.join(self.root, "published", f"_{current['number'] + 1:08d}-started.json"), {})

    def update_was_stopped(self, current: dict) -> bool:
        return f"_{current['number'] + 1:08d}-started.json" in self._publications()

    def mark_published(self, path: str, payload: dict, before: dict | None) -> None:
        number = before["number"] + 1 if before else 0
        fs.write_json(self.spark, fs.join(self.root, "published", f"_{number:08d}.json"),
                      {**payload, "path": path, "number": number})

    def read_violations(self, schema: T.StructType) -> DataFrame:
        """The violation report of every committed batch, accepted or rejected."""
        full = _with_batch(schema)
        visible: dict[tuple[str, str], list[int]] = {}
        for b, m in sorted(self.commits().items()):
            for table in m["violations"]:
                visible.setdefault((m["attempt"], table), []).append(b)
        parts = [
            self.spark.read.schema(full).parquet(self.journal_path(table, attempt)).filter(F.col("batch_id").isin(ids))
            for (attempt, table), ids in visible.items()
        ]
        if not parts:
            return self.spark.createDataFrame([], full)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _with_batch(schema: T.StructType) -> T.StructType:
    if "batch_id" in schema.fieldNames():
        return schema
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
