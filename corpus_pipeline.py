"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is
written and read again as the next stage's ``docs``.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm import bpe, decontaminate, quality, secrets, simhash
from scoreloom.session import new_scratch_dir
from scoreloom.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept."""
    labels = read_table(spark, folder, "labels")
    return quality.of_quality(docs, labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return simhash.one_of_each(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages they share with benchmark items."""
    clean = decontaminate.remove_passages(docs, read_table(spark, folder, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with credentials replaced."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, the token count and the ids, packed as little-endian 32-bit integers."""
    encoded = docs.select("doc_id", "lang", "source", bpe.Tokenizer(spark).encode(F.col("text")).alias("ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmarks", cut_benchmarks),
    ("secrets", hide_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each stage's output stays in the shared scratch folder."""
    docs, scratch = read_table(spark, folder, "documents"), new_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    return docs
