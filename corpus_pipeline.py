"""From raw documents to training shards.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is written before the next one reads it. All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.llm import decontamination, mixing, quality_classifier, sharding, simhash
from sellerlens.llm.tables import read_corpus, stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_classifier.good_documents(
        docs, read_corpus(spark, tables_dir, "labels"), read_corpus(spark, tables_dir, "documents")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return decontamination.without_contamination(docs, read_corpus(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that the sources reach their target weights."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shuffle the mix into training shards."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read again."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
