"""Jobs over a folder of ``<table>.parquet`` inputs: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windcrest.llm import benchmarks, embeddings, mixing, packing, pii, quality, simhash, topk, urls, wrappers
from windcrest.llm import languages as language_codes
from windcrest.sources.storage import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where do documents hold e-mail addresses, IP addresses, card and phone numbers?"""
    documents = _read(spark, data_dir, "documents")
    return pii.find_personal_data(documents, pii.AddedSpans(documents))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which language is each document in?"""
    documents = _read(spark, data_dir, "documents")
    return language_codes.identify(documents, language_codes.fit_languages(language_codes.training_rows(documents)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return wrappers.extract(_read(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document does a mix with target weights take?"""
    return mixing.taken_words(_read(spark, data_dir, "documents"))


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which training batch does each document go to, and how much is padded?"""
    return packing.pack(_read(spark, data_dir, "documents"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good is each document, as the labels mark quality?"""
    documents = quality.count_texts(_read(spark, data_dir, "documents"))
    return quality.score_documents(documents, quality.fit_rules(quality.training_rows(documents, _read(spark, data_dir, "labels"))))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings are near-duplicates?"""
    return embeddings.near_duplicates(_read(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which page URLs should a crawl allow?"""
    return urls.judge_urls(_read(spark, data_dir, "pages"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near-duplicates by SimHash?"""
    return simhash.near_duplicates(_read(spark, data_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding."""
    return topk.top_k(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items?"""
    found = benchmarks.find_passages(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["words"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), "hits")
