"""Emit order status changes as extract batches stream in.

For each complete batch, every order present gets one representative row
(greatest ``updated_at``, ties by status, NULL first); it is compared with
the order's status in the latest earlier batch holding it.

Spark keeps the state of open batches: per order and batch, the representative so
far.  Batch numbers serve as event time, one second each, so the watermark tells
which batches are complete: a batch is, once a row of a later one has arrived.
What a complete batch says is compared with the latest event of each order, which
holds the order's status.  So events are only added, never rewritten, and no order
costs a call of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultforge import fs
from vaultforge.sources.extracts import EXTRACT_SCHEMAS

SOURCE = "order_snapshots"
EVENTS = (
    "order_id long, batch_id long, old_status string, new_status string, is_new boolean, updated_at timestamp_ntz"
)
ENDS = "batch_id long"


def representatives(rows: DataFrame) -> DataFrame:
    """One row per order and batch: the latest update, of several the one whose status comes first."""
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    age = F.coalesce(F.timestamp_diff("MICROSECOND", "updated_at", epoch), F.lit(2**63 - 1))
    best = F.min(F.struct(age.alias("age"), "status", "updated_at")).alias("best")
    return rows.groupBy("seen_at", "order_id", "batch_id").agg(best).select(
        "order_id", "batch_id", "best.status", "best.updated_at")


def changes(complete: DataFrame, events: DataFrame) -> DataFrame:
    """The events of newly complete batches, given all ``events`` of earlier ones."""
    known = events.select("order_id", "batch_id", F.col("new_status").alias("status"), "updated_at", F.lit(False).alias("fresh"))
    before = F.lag(F.struct("status")).over(Window.partitionBy("order_id").orderBy("batch_id"))
    steps = complete.withColumn("fresh", F.lit(True)).unionByName(known).withColumn("before", before)
    return steps.filter(F.col("fresh") & (F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status")))).select(
        "order_id", "batch_id", F.col("before.status").alias("old_status"), F.col("status").alias("new_status"),
        F.col("before").isNull().alias("is_new"), "updated_at")


class StatusChangeStream:
    """Status changes under ``root``: the events and the marks of finished input.

    Batches must arrive in order, their numbers not negative; the rows of a
    batch may be spread over several micro-batches.  Rows without an order
    number give no events.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.ends = fs.join(self.root, "ends")
        spark.createDataFrame([], ENDS).write.mode("ignore").parquet(self.ends)

    def start(self, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        orders = self.spark.readStream.schema(EXTRACT_SCHEMAS[SOURCE]).parquet(folder).filter("order_id IS NOT NULL").select(
            "order_id", "batch_id", "status", "updated_at",
            F.timestamp_seconds(F.col("batch_id") + 1).alias("seen_at"),
        )
        # The end of the input counts as a moment between the last batch and the next.
        ends = self.spark.readStream.schema(ENDS).parquet(self.ends).select(
            F.lit(0).cast("long").alias("order_id"), "batch_id", F.lit(None).cast("string").alias("status"),
            F.lit(None).cast("timestamp_ntz").alias("updated_at"), F.timestamp_seconds(F.col("batch_id") + 1.9).alias("seen_at"),
        )
        # The condition names the event time, so the ends reach the watermark before they are left out.
        rows = orders.unionByName(ends).withWatermark("seen_at", "500 milliseconds").filter(
            "seen_at = timestamp_seconds(batch_id + 1)"
        )
        writer = representatives(rows).writeStream.foreachBatch(self._emit).outputMode("append").option(
            "checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def _emit(self, complete: DataFrame, epoch_id: int) -> None:
        """Add the events of one micro-batch; a marker made afterwards shows them, so a repeated one adds nothing."""
        marker = fs.join(self.root, "epochs", f"{int(epoch_id):012d}.json")
        if fs.exists(self.spark, marker):
            return
        path = fs.join(self.root, "events", f"{int(epoch_id):012d}-{fs.new_id()}")
        changes(complete, self._read(complete.sparkSession)).write.parquet(path)
        fs.write_json(self.spark, marker, {"path": path})

    def _read(self, spark: SparkSession) -> DataFrame:
        folder = fs.join(self.root, "epochs")
        paths = [fs.read_json(self.spark, fs.join(folder, n))["path"] for n in fs.list_names(self.spark, folder) if n.endswith(".json")]
        return spark.read.schema(EVENTS).parquet(*paths) if paths else spark.createDataFrame([], EVENTS)

    def finish(self, last_batch: int) -> None:
        """Declare ``last_batch`` complete; the next micro-batch emits its events."""
        self.spark.createDataFrame([(last_batch,)], ENDS).write.mode("append").parquet(self.ends)

    def events(self) -> DataFrame:
        """All events so far, each once."""
        return self._read(self.spark)
