"""Reading corpus tables and writing working copies to shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.session import fresh_location
from sellerlens.sources.tables import table_path


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A corpus table stored as ``<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so that working columns can't clash with them."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns])


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Later steps then neither repeat the work nor depend on an executor that
    may be lost.
    """
    spark = df.sparkSession
    path = fresh_location(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession, size: int, per_task: int) -> int:
    """Tasks for a shuffle of ``size`` units: ``per_task`` each, at least the session's own number."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // per_task))
