"""The stream of status changes over orders made up for the test, with a restart before each slice."""

import datetime as dt

from pyspark.sql import functions as F

from support import rows
from vaultforge.sources.extracts import EXTRACT_SCHEMAS
from vaultforge.streaming.status_changes import SOURCE, StatusChangeStream


def at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hour)


def test_each_change_is_emitted_once(spark, tmp_path):
    slices = [
        # The later update of order 1 counts; order 2 has a tie, where no status comes first.
        [(1, 1, "pending", at(1)), (1, 2, "paid", at(1)), (1, None, "paid", at(1))],
        # The rest of batch 1 arrives with the start of batch 2, whose rows repeat.
        [(1, 1, "paid", at(2)), (1, 2, None, at(1)), (2, 1, "paid", at(2)), (2, 1, "paid", at(2))],
        # Order 2 is missing from batch 2 and order 3 is new; batch 3 never comes.
        [(2, 3, "Paid", at(3)), (4, 2, "paid", at(4)), (4, 3, "paid", at(4))],
    ]
    stream = StatusChangeStream(spark, str(tmp_path / "stream"))
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")

    def run():
        stream.start(landing, checkpoint).awaitTermination()

    schema = EXTRACT_SCHEMAS[SOURCE]
    for part in slices:
        df = spark.createDataFrame(part, "batch_id long, order_id long, status string, updated_at timestamp_ntz")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema if f.name not in df.columns]
        df.select("*", *missing).select([F.col(f.name).cast(f.dataType) for f in schema]).write.mode("append").parquet(landing)
        run()
    complete = [
        (1, 1, None, "paid", True, at(2)),
        (2, 1, None, None, True, at(1)),
        (3, 2, None, "Paid", True, at(3)),
    ]
    assert rows(stream.events()) == sorted(complete, key=repr)
    stream.finish(4)
    run()
    run()
    last = [(2, 4, None, "paid", False, at(4)), (3, 4, "Paid", "paid", False, at(4))]
    assert rows(stream.events()) == sorted(complete + last, key=repr)


def test_orders_are_followed_without_python_workers(spark, tmp_path, capsys):
    """A call for each order and batch would take longer than everything else."""
    schema = EXTRACT_SCHEMAS[SOURCE]
    landing = str(tmp_path / "landing")
    order = {"batch_id": F.lit(1), "order_id": F.col("id"), "status": F.lit("paid"), "updated_at": F.lit(at(1))}
    spark.range(3).select([order.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]).write.parquet(landing)
    stream = StatusChangeStream(spark, str(tmp_path / "stream"))
    stream.finish(1)
    query = stream.start(landing, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan
    assert stream.events().count() == 3


def test_a_repeated_micro_batch_adds_nothing(spark, tmp_path):
    stream = StatusChangeStream(spark, str(tmp_path / "stream"))
    complete = spark.createDataFrame([(1, 1, "paid", at(1)), (1, 2, "paid", at(2)), (1, 3, None, at(3))],
                                     "order_id long, batch_id long, status string, updated_at timestamp_ntz")
    for _ in range(2):
        stream._emit(complete, 0)
    assert rows(stream.events()) == sorted([(1, 1, None, "paid", True, at(1)), (1, 3, "paid", None, False, at(3))], key=repr)
