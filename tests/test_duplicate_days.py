"""Duplicates of a daily table are found from one row per key and month."""

from datetime import date

from support import rows

from vaultforge.operators import checks


def test_duplicate_days_are_those_of_a_plain_count(spark):
    days = [("a", date(2024, 1, 31)), ("a", date(2024, 2, 1)), ("a", date(2024, 2, 29)), ("a", date(2024, 2, 29)),
            ("b", date(2024, 1, 31)), ("b", None), ("b", None), (None, date(2024, 3, 1)), (None, date(2024, 3, 1))]
    df = spark.createDataFrame(days, "hk string, day date")
    found = checks.duplicate_days(df, "pit", "hk", "day")
    assert rows(found) == rows(checks.duplicate_keys(df, "pit", ["hk", "day"], per_batch=False))
    assert found.count() == 3
    counted = found._jdf.queryExecution().optimizedPlan().toString()
    assert "_month" in counted
