"""Reading input tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultforge import fs

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
WORD_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(fs.join(folder, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared working folder and read it back.

    The table cuts the lineage: a lost executor costs its running tasks, not
    the steps before, and a plan that uses the table twice computes it once.
    """
    spark = df.sparkSession
    path = fs.join(fs.work_root(spark), "llm", f"{name}-{fs.new_id()}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like :func:`stored`, with the rows laid out by ``key``: joins on it move the other side only."""
    spark = df.sparkSession
    table = f"{name}_{fs.new_id()}".replace("-", "_")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(parts, key).write.bucketBy(parts, key)
    writer.option("path", fs.join(fs.work_root(spark), "llm", table)).saveAsTable(table)
    return spark.table(table)


def large(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that may have any size: it is shuffled, never gathered in the driver.

    Spark would broadcast a table whose files are small, but columns of ids that take
    little room there take many times as much in memory.
    """
    return df.hint("merge")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def words_of(text: Column) -> Column:
    """The words of ``text``: runs of characters other than ``WORD_SPACE``; no text has none."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.array_remove(parts, "")
