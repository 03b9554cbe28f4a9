"""The operators applied to whole tables: ``documents``, ``labels``, ``pages``, ``embeddings``, ``benchmark``.

Each function takes the session and the folder of the tables. The tokenizer file
is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consent_analytics.llm import (
    bpe,
    decontamination,
    fingerprints,
    language,
    near_duplicates,
    neighbours,
    personal_data,
    quality,
    repetition,
    sharding,
    token_counts,
    url_filter,
    whitening,
)
from consent_analytics.runtime import table_path

SHARDS = 40
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(parts: int, held_out: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == held_out


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens below, at and above every context limit."""
    docs = _table(spark, data_dir, "documents").select("text")
    lengths = bpe.encode(docs, tokenizer_path()).select(F.size("token_ids").alias("n_tokens"))
    return token_counts.totals_by_limit(token_counts.length_histogram(lengths, "n_tokens"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    pages = _table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judged(pages.select("page_id", "url"), rules, url_filter.page_links(pages)).drop("url")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its place there, each shard with the corpus' mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.interleaved_shards(rows, "source", "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt without a third of the labels."""
    docs, held_out = _table(spark, data_dir, "documents").select("doc_id", "text"), _fold(3, 1)
    weights = quality.train(docs, _table(spark, data_dir, "labels").where(~held_out))
    return quality.score(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt without a quarter of the documents."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold(4, 2)
    filters = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), filters).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates.duplicate_classes(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in benchmark items, and which."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_matches(docs, _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs, tokenizer_path(), decoded="decoded").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    by_rule = F.filter("spans", lambda s: s["rule"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(by_rule, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four largest whitened components of every vector."""
    rows = whitening.stepped_vectors(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    found, error = whitening.fit(rows, components=4)
    explained = F.array(*[F.lit(float(value / found.trace)) for value in found.eigenvalues]).cast("array<double>")
    rows = whitening.whitened(rows, found).select(
        "vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")
    )
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def document_fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the component of linked documents it belongs to."""
    found = fingerprints.linked_documents(_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the longest one, and digests of all runs and of the text without repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    rows = repetition.with_runs(docs).select("doc_id", "runs", "collapsed", longest.alias("longest"))
    start, length, period = -F.col("longest.col2"), F.col("longest.length"), -F.col("longest.col3")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
