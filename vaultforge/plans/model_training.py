"""Predict whether an order ends cancelled, from its first stored state.

Features come from the vault as it stood when the order's first detail
version was written: that version (quantity, prices, discount, first status,
weekday and month of the order date, hours between creation and the version),
and the versions then valid of its first link row's customer (tier and
country) and product (category, list price, currency, active flag).  The
label is whether the order's current version is cancelled.  Orders of late
batches that later extracts have followed are held out and scored; those of
the batches before train a logistic regression.  Training and scoring run as
Spark ML jobs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultforge.model import CUSTOMER, LINK, ORDER, PRODUCT
from vaultforge.operators.pit import asof_lookup

CATEGORICAL = ("first_status", "tier", "country", "category", "currency", "order_weekday", "order_month")
NUMERIC = ("quantity", "unit_price", "total_amount", "discount", "list_price", "hours_to_first_version", "is_active")


def order_features(tables: Mapping[str, DataFrame], first_batch: DataFrame) -> DataFrame:
    """One row per order: features, label and the batch that first loaded it.

    A customer or product without a version before the order's first gives
    ``unknown`` and zeros.
    """
    o = ORDER
    first = tables[o.details].groupBy(o.hk).agg(
        F.min("load_date").alias("first_version_at"),
        F.min_by(F.struct("quantity", "unit_price", "total_amount", "order_date", F.col("status").alias("first_status")),
                 "load_date").alias("_first"),
        F.coalesce(F.max_by("status", "load_date") == "cancelled", F.lit(False)).cast("double").alias("label"),
    ).select(o.hk, "first_version_at", "label", "_first.*")
    link = tables[LINK.name].groupBy(o.hk).agg(
        F.min_by(F.struct(F.col(CUSTOMER.hk).alias("customer_key"), F.col(PRODUCT.hk).alias("product_key")),
                 F.struct("load_date", LINK.hk)).alias("_link"),
    ).select(o.hk, "_link.*")
    hub = tables[o.hub].select(o.hk, o.bk, F.col("load_date").alias("created_at"))
    rows = first.join(hub, o.hk).join(link, o.hk, "left").join(first_batch, o.hk)
    rows = asof_lookup(rows, tables[CUSTOMER.details], "customer_key", "first_version_at", CUSTOMER.hk,
                       {"tier": "tier", "country": "country"}).drop("version_load_date")
    rows = asof_lookup(rows, tables[PRODUCT.details], "product_key", "first_version_at", PRODUCT.hk,
                       {"category": "category", "unit_price": "list_price", "currency": "currency",
                        "is_active": "is_active"})
    gross = F.col("quantity") * F.col("unit_price")
    return rows.select(
        F.col(o.bk).alias("order_id"), "first_batch", "label",
        *[F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c) for c in ("first_status", "tier", "country",
                                                                                   "category", "currency")],
        F.dayofweek("order_date").cast("string").alias("order_weekday"),
        F.month("order_date").cast("string").alias("order_month"),
        F.col("quantity").cast("double").alias("quantity"),
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.when(gross > 0, 1 - F.col("total_amount") / gross).otherwise(0).cast("double").alias("discount"),
        F.col("list_price").cast("double").alias("list_price"),
        (F.timestamp_diff("SECOND", F.col("created_at"), F.col("first_version_at")) / 3600.0).alias("hours_to_first_version"),
        F.col("is_active").cast("double").alias("is_active"),
    ).fillna(0.0, subset=list(NUMERIC))


def train_and_score(features: DataFrame, holdout: tuple[int, int], model_path: str, open_only: bool = True) -> DataFrame:
    """Fit on orders first loaded before the ``holdout`` batches (first, last); score those of these batches.

    With ``open_only`` orders already cancelled in their first stored state
    are left out, since their outcome is known.  The fitted pipeline is
    stored at ``model_path`` and the held-out orders are scored with the
    stored copy.  Returns the held-out
    orders with the predicted probability of ending cancelled and, on every
    row, the held-out area under the ROC curve.
    """
    if open_only:
        features = features.filter(F.col("first_status") != "cancelled")
    train = features.filter(F.col("first_batch") < holdout[0])
    test = features.filter(F.col("first_batch").between(*holdout))
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=list(NUMERIC), outputCol="numeric"))
    stages.append(StandardScaler(inputCol="numeric", outputCol="numeric_scaled"))
    stages.append(VectorAssembler(inputCols=["numeric_scaled"] + [f"{c}_vec" for c in CATEGORICAL], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01))
    Pipeline(stages=stages).fit(train).write().save(model_path)
    scored = PipelineModel.load(model_path).transform(test)
    classes = scored.agg(F.count_distinct("label")).first()[0]
    # The area under the curve is undefined when the held-out set has one class only.
    auc = (BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
           if classes == 2 else None)
    return scored.select(
        "order_id", "first_batch", F.col("label").cast("boolean").alias("ends_cancelled"),
        vector_to_array("probability")[1].alias("p_cancelled"),
        (F.col("prediction") == 1.0).alias("predicted_cancelled"),
        F.lit(auc).cast("double").alias("holdout_auc"),
    )
