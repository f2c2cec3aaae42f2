"""From raw documents to token ids, in five stages.

Each stage takes the documents that the stage before it kept, as a Parquet
table, and returns those that it keeps.  Stages before the last keep the columns
of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultforge.llm import decontamination, language_id, near_duplicates, piece_codec, quality_classifier
from vaultforge.llm.tables import free_name, large, read_table, stored, stored_by


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language that the text is in; drop documents without one.

    The languages are learned from the documents' own ``lang`` values, so
    that single wrong ones are put right.  Without any ``lang`` value there is
    nothing to judge by, and all documents stay.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs
    found = free_name(docs, "found")
    judged = language_id.with_language(docs, model, found).filter(F.col(f"{found}.lang_pred") != language_id.UNDETERMINED)
    return judged.withColumn("lang", F.col(f"{found}.lang_pred")).select(*docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    verdict = free_name(docs, "verdict")
    judged = quality_classifier.with_quality(docs, quality_classifier.fit(docs), verdict)
    return judged.filter(F.col(f"{verdict}.kept")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group.

    The rows get numbers of their own, so rows that share a ``doc_id`` or have
    none are judged by their texts like any other.  The numbered rows are laid out
    by number once; after that only numbers move to the texts.
    """
    row = free_name(docs, "row")
    numbered = stored_by(docs.withColumn(row, F.monotonically_increasing_id()), row, "numbered-documents")
    classes = near_duplicates.duplicate_classes(numbered.select(F.col(row).alias("doc_id"), "text"))
    dropped = stored(classes.filter("NOT kept").select(F.col("doc_id").alias(row)), "dropped-copies")
    return numbered.join(large(dropped), row, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a question of the benchmark."""
    leaks = stored(decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark")), "leaks")
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as SentencePiece ids."""
    return piece_codec.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", identify_language),
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
