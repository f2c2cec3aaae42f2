"""The operations applied to a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultforge.llm import (
    anchor_duplicates,
    chat_collapse,
    decontamination,
    html_content,
    language_id,
    near_duplicates,
    page_samples,
    piece_codec,
    quality_classifier,
    quality_rules,
    sharding,
    token_packing,
)
from vaultforge.llm.tables import read_table


def tokenizer(file: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def collapse_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Chat text of every logged conversation that no other one continues."""
    return chat_collapse.collapse_and_render(read_table(spark, folder, "conversations"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, over 24 shards."""
    return sharding.shard_documents(read_table(spark, folder, "documents"), shard_count=24)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and quality verdict of every document."""
    return quality_rules.judge_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, over two-word shingles."""
    return near_duplicates.duplicate_classes(read_table(spark, folder, "documents"), shingle_words=2, percent=80)


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text that the ids give back."""
    return piece_codec.encode_and_decode(read_table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = language_id.fit(documents.filter(~held_out))
    return language_id.with_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "prediction.lang_pred", "prediction.score"
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark question that occurs in a document, verbatim or re-parameterised."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def pack_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of 2,048 byte-pair ids."""
    return token_packing.pack_documents(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.tiktoken"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the votes of simple heuristics."""
    documents = read_table(spark, folder, "documents")
    model = quality_classifier.fit(documents)
    return quality_classifier.with_quality(documents.select("doc_id", "text"), model).select("doc_id", "quality.*")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    model = html_content.fit(page_samples.labelled_pages())
    return html_content.extract_text(read_table(spark, folder, "pages"), model)


def fingerprint_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every document by SimHash fingerprints that differ in at most two bits."""
    return anchor_duplicates.duplicate_classes(read_table(spark, folder, "documents"), shingle_words=3, threshold=2)
