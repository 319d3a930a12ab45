"""Ingest jobs: read raw seller files with declared schemas, clean, quarantine, publish.

Rows that fail a rule are not dropped silently: they go to a quarantine
table next to the clean one, so that clean plus quarantined rows always
account for every distinct source row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens import schemas
from sellerlens.sources.publish import publish_table
from sellerlens.sources.tables import distinct_experiment, distinct_panel, distinct_sellers

ARMS = ("control", "treatment")


def read_parquet_declared(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read Parquet with a declared schema; nothing is inferred."""
    return spark.read.schema(schema).parquet(path)


def clean_sellers(raw: DataFrame) -> DataFrame:
    """One row per seller_id, values unchanged byte for byte."""
    return distinct_sellers(raw)


def split_panel(raw_panel: DataFrame, sellers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): distinct panel rows of known and of unknown sellers."""
    panel = distinct_panel(raw_panel)
    known = distinct_sellers(sellers).select("seller_id")
    return (
        panel.join(known, "seller_id", "left_semi"),
        panel.join(known, "seller_id", "left_anti"),
    )


def split_experiment(raw_ab: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): distinct rows of the two arms and of any other group."""
    ab = distinct_experiment(raw_ab)
    is_arm = F.coalesce(F.col("group").isin(*ARMS), F.lit(False))
    return ab.filter(is_arm), ab.filter(~is_arm)


def ingest_sellers(spark: SparkSession, source: str, table: str = "sellers_dim") -> DataFrame:
    """Load the seller file and publish the deduplicated seller dimension."""
    raw = read_parquet_declared(spark, source, schemas.SELLERS)
    return publish_table(spark, clean_sellers(raw), table)


def ingest_monthly_metrics(
    spark: SparkSession,
    source: str,
    sellers_source: str,
    table: str = "monthly_metrics_clean",
    quarantine: str = "monthly_metrics_quarantine",
) -> DataFrame:
    """Load the panel, quarantine rows of unknown sellers, publish the clean panel by month."""
    raw = read_parquet_declared(spark, source, schemas.MONTHLY_METRICS)
    sellers = read_parquet_declared(spark, sellers_source, schemas.SELLERS)
    clean, bad = split_panel(raw, sellers)
    publish_table(spark, bad, quarantine)
    out = publish_table(spark, clean, table, partition_by=["month"])
    return out.select(*schemas.MONTHLY_METRICS.fieldNames())


def ingest_ab_test(
    spark: SparkSession,
    source: str,
    table: str = "ab_test_clean",
    quarantine: str = "ab_test_quarantine",
) -> DataFrame:
    """Load the experiment file, quarantine non-arm rows, publish the experiment table."""
    raw = read_parquet_declared(spark, source, schemas.AB_TEST)
    clean, bad = split_experiment(raw)
    publish_table(spark, bad, quarantine)
    return publish_table(spark, clean, table)
