"""The cancellation model sees nothing later than an order's first version."""

import datetime as dt

from vaultforge.model import CUSTOMER, LINK, ORDER, PRODUCT
from vaultforge.plans.model_training import order_features

DAY = [dt.datetime(2024, 1, d) for d in range(1, 10)]


def test_features_are_as_of_the_first_version(spark):
    # Made-up order: its customer is upgraded and its product repriced after the first version.
    tables = {
        ORDER.details: spark.createDataFrame(
            [("o", DAY[3], DAY[6], 2, 5.0, 10.0, DAY[2].date(), "pending"), ("o", DAY[6], None, 3, 6.0, 18.0, DAY[2].date(), "cancelled")],
            f"{ORDER.hk} string, load_date timestamp_ntz, load_end_date timestamp_ntz, quantity int, unit_price double, "
            "total_amount double, order_date date, status string"),
        ORDER.hub: spark.createDataFrame([("o", "1", DAY[2])], f"{ORDER.hk} string, {ORDER.bk} string, load_date timestamp_ntz"),
        LINK.name: spark.createDataFrame(
            [("l1", "o", "c", "p", DAY[2])],
            f"{LINK.hk} string, {ORDER.hk} string, {CUSTOMER.hk} string, {PRODUCT.hk} string, load_date timestamp_ntz"),
        CUSTOMER.details: spark.createDataFrame(
            [("c", DAY[0], DAY[4], "silver", "US"), ("c", DAY[4], None, "gold", "FR")],
            f"{CUSTOMER.hk} string, load_date timestamp_ntz, load_end_date timestamp_ntz, tier string, country string"),
        PRODUCT.details: spark.createDataFrame(
            [("p", DAY[0], DAY[5], "Books", 5.0, "USD", True), ("p", DAY[5], None, "Toys", 9.0, "EUR", False)],
            f"{PRODUCT.hk} string, load_date timestamp_ntz, load_end_date timestamp_ntz, category string, unit_price double, "
            "currency string, is_active boolean"),
    }
    first_batch = spark.createDataFrame([("o", 3)], f"{ORDER.hk} string, first_batch bigint")
    [row] = order_features(tables, first_batch).collect()
    assert (row.order_id, row.first_batch, row.label, row.first_status, row.quantity) == ("1", 3, 1.0, "pending", 2.0)
    assert (row.tier, row.country, row.category, row.list_price, row.currency, row.is_active) == (
        "silver", "US", "Books", 5.0, "USD", 1.0)


def test_training_reads_stored_features(spark, monkeypatch):
    from support import data_dir

    from vaultforge.plans import jobs, model_training

    monkeypatch.setattr(model_training, "train_and_score", lambda features, holdout, path: features)
    features = jobs.order_cancellation_model(spark, data_dir("sf0.001"))
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    assert features.count() > 0
