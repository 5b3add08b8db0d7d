"""From raw documents to token ids: quality, copies, benchmark leaks, personal data, encoding.

Each stage takes (spark, docs, data_dir) and returns what it keeps. Its result is
stored before the next stage starts, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botica.llm import bpe, contamination, near_duplicates, personal_data, quality_rules
from botica.llm.jobs import BYTE_TOKENIZER, tokenizer
from botica.llm.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are too short, repeat themselves or fall under a learned rule.

    Null and empty texts are too short. Each row is judged by itself, with or without a doc_id.
    """
    return quality_rules.good_documents(docs, read_table(spark, data_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-copies.

    A row that repeats doc_id and text is kept once. Rows without a doc_id or a word are kept.
    """
    return near_duplicates.without_copies(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops every row whose text holds a benchmark item, with or without a doc_id."""
    return contamination.without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces emails, addresses, card and phone numbers by their kind; a null text stays null."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, ids) of every row; a null or empty text has no ids."""
    return bpe.encode(docs, tokenizer(BYTE_TOKENIZER))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_copy),
    ("benchmark decontamination", keep_unleaked),
    ("personal data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the token ids of what is left."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
