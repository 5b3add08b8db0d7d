"""Jobs over the stored text tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botica.llm import (
    bpe,
    contamination,
    context_mixing,
    importance_resampling,
    near_duplicates,
    personal_data,
    quality_rules,
    repeated_passages,
    similarity_join,
    token_counts,
    token_files,
    url_filter,
)
from botica.llm.tables import read_table
from botica.session import new_work_dir

#: Host, start of the path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MAX_TOKENS = 2048


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep, by url rules and the aliases of each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_pages(read_table(spark, data_dir, "pages"), rules)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    file = tokenizer(BYTE_TOKENIZER)
    decoded = bpe.decode(bpe.encode(read_table(spark, data_dir, "documents"), file), file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are gone."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it outgrows a context of MAX_TOKENS."""
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer(WORD_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document and whether the learned rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = quality_rules.judge_quality(docs, read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "statistics.*", "base_failed", "rule", "kept")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: plain identifiers counted by kind, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    counts = {
        f"n_{kind}": F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long")
        for kind in personal_data.KINDS
    }
    return found.withColumn("plain", plain).select(
        "doc_id",
        *(c.alias(name) for name, c in counts.items()),
        F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copies by shingles of four words; one document of each group is kept."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language model scores; a tenth of the documents, picked by their id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = context_mixing.score_documents(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files, reads them back and returns a checksum for each document."""
    path = f"{new_work_dir(spark, 'llm')}/tokens"
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer(BYTE_TOKENIZER))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item found."""
    return contamination.contaminated(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their shingles of five words, with no link missed."""
    return similarity_join.similar_documents(read_table(spark, data_dir, "documents"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn for their likeness to the benchmark texts."""
    return importance_resampling.resample(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
