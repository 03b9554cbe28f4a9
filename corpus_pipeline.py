"""Prepares a corpus of documents for training a language model.

The stages keep good documents, one of each group of near-duplicates, without
benchmark text and personal data, and encode what is left. Each reads what the
one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from consent_analytics.llm import bpe, decontamination, near_duplicates, personal_data, quality
from consent_analytics.llm.queries import tokenizer_path
from consent_analytics.runtime import stored, table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the table ``labels``, takes for good."""
    weights = quality.train(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return quality.score(docs, weights, name="_quality").where("_quality >= 0.5").drop("_quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the table ``benchmark``."""
    return decontamination.without_benchmark_text(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.redacted(docs, personal_data.train(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with the token ids of their texts."""
    return bpe.encode(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("personal data", redact_personal_data),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage in turn on the table ``documents``; each result is written and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
