"""What several test modules share: the data folder, comparable rows and a copy of extracts that loads."""

import os


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def accepted_copy(spark, src: str, dst: str) -> str:
    """A copy of ``src`` with the rows that would get a batch rejected removed.

    Rows with NULL required values, over-long text, repeated keys (with
    different content), clashing product codes and orphan orders are
    dropped; everything else, odd values included, is kept.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from vaultforge.functions import hash_diff
    from vaultforge.model import CUSTOMER, ORDER, PRODUCT
    from vaultforge.sources.extracts import read_extract, read_load_batches

    def clean(spec, extra_keys=()):
        df = read_extract(spark, src, spec.extract).distinct()
        ok = F.lit(True)
        for c in spec.required:
            ok = ok & F.col(c).isNotNull()
        for c, n in spec.text_limits.items():
            ok = ok & (F.col(c).isNull() | (F.length(c) <= n))
        df = df.filter(ok)
        for k in (spec.key, *extra_keys):
            df = df.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("batch_id", k))).filter("_n = 1")
        # A changed row must carry a new updated_at: keep, per key and
        # updated_at, only rows with the first fingerprint seen.
        fp = hash_diff(*spec.attributes)
        first = F.first(fp).over(Window.partitionBy(spec.key, "updated_at").orderBy("batch_id"))
        return df.withColumn("_fp", fp).withColumn("_first", first).filter("_fp = _first").drop("_n", "_fp", "_first")

    customers = clean(CUSTOMER)
    products = clean(PRODUCT, ("product_id",))
    norm = F.upper(F.trim("product_code"))
    codes = products.groupBy(norm.alias("_nk")).agg(F.countDistinct("product_code").alias("_c")).filter("_c > 1")
    products = products.withColumn("_nk", norm).join(codes, "_nk", "left_anti").drop("_nk")
    orders = (
        clean(ORDER)
        .join(customers.select("batch_id", "customer_id"), ["batch_id", "customer_id"], "left_semi")
        .join(products.select("batch_id", "product_id"), ["batch_id", "product_id"], "left_semi")
    )
    for name, df in (("customer_snapshots", customers), ("product_snapshots", products), ("order_snapshots", orders)):
        df.write.parquet(f"{dst}/{name}.parquet")
    read_load_batches(spark, src).write.parquet(f"{dst}/load_batches.parquet")
    spark.read.parquet(f"{src}/events.parquet").write.parquet(f"{dst}/events.parquet")
    return dst
