"""Corpus jobs over a folder of tables, each as ``run_<name>(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.llm import (
    decontamination,
    license_scan,
    line_dedup,
    merkle,
    mixing,
    passage_dedup,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    similarity_join,
    token_alignment,
    warc,
)
from sellerlens.llm.tables import read_corpus


def run_shard_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into 16 training shards and list where each went."""
    return sharding.shard_listing(sharding.shard_documents(read_corpus(spark, tables_dir, "documents")))


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return license_scan.scan_licenses(read_corpus(spark, tables_dir, "documents"))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality_classifier.score_listing(
        read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels")
    )


def run_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and sentences cut out because an earlier document has them, and what is left of each text."""
    return line_dedup.cut_listing(read_corpus(spark, tables_dir, "documents"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mixing.mix_listing(read_corpus(spark, tables_dir, "documents"))


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that occur more than once."""
    return passage_dedup.repeated_passages(read_corpus(spark, tables_dir, "documents"))


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and rule verdict of every document."""
    return quality_rules.judge_quality(read_corpus(spark, tables_dir, "documents"))


def run_benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with place and length."""
    return decontamination.contaminated_passages(
        read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark")
    )


def run_page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all crawled pages in web archives and list the records read back."""
    return warc.archive_pages(read_corpus(spark, tables_dir, "pages"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_corpus(spark, tables_dir, "documents"))


def run_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return token_alignment.link_strength(read_corpus(spark, tables_dir, "documents"))


def run_manifest_drill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle manifest of all documents, tried on changed texts."""
    return merkle.tamper_drill(read_corpus(spark, tables_dir, "documents"))


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return similarity_join.similar_groups(read_corpus(spark, tables_dir, "documents"), words=3, percent=90)
