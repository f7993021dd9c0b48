"""From raw documents to training batches: filter, deduplicate, redact, mix and pack.

``run(spark, data_dir)`` reads ``documents`` and ``labels`` below ``data_dir``.
Every stage takes the documents that the one before it kept and is written to
the session's shared folder, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windcrest.llm import mixing, packing, pii, quality, simhash
from windcrest.sources.storage import materialize, table_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of low quality go."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return quality.keep_good(docs, quality.fit_rules(quality.training_rows(docs, labels)))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return simhash.keep_one(docs)


def redacted_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data gives way to its kind in brackets."""
    return pii.redact(docs, pii.AddedSpans(docs))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources are repeated or thinned out to their target weights."""
    return mixing.mixed_documents(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of similar length share a batch."""
    return packing.pack(docs, keep_columns=True)


STAGES = [
    ("quality", good_documents),
    ("near-duplicates", distinct_documents),
    ("personal data", redacted_documents),
    ("mixing", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), spark, name.replace(" ", "-"))
    return docs
