"""Typed access to the seller tables stored as Parquet.

Tables live in one folder as ``<name>.parquet``. Reads always pass the
declared schema, so Spark prunes columns and pushes filters into the scan
without a schema-inference pass.

Repeated rows: each table promises that rows agreeing on its key are exact
copies (``sellers`` on ``seller_id``, ``monthly_metrics`` on
``(seller_id, month)``, ``ab_test`` on ``seller_id``, ``seller_orders`` on
``(order_id, ingested_at)``). Collapsing them is therefore a
``dropDuplicates`` on the key, which Spark runs as a partial aggregate:
copies are merged map-side before the shuffle, so even a key repeated for a
third of all rows costs one row per map task in the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens import schemas

TABLE_NAMES = tuple(schemas.BY_NAME)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the seller tables with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(tables_dir, name))


def stream_source(tables_dir: str, name: str) -> str:
    """Path of table ``name`` for a stream, whether the table is one file or a folder of part files.

    A stream takes a plain path for a folder. As a pattern, which matches
    this table alone, the path may lead to a single file as well.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def distinct_sellers(sellers: DataFrame) -> DataFrame:
    """One row per ``seller_id``; repeated seller rows are exact copies."""
    return sellers.dropDuplicates(["seller_id"])


def distinct_panel(panel: DataFrame) -> DataFrame:
    """One row per ``(seller_id, month)``; repeated panel rows are exact copies."""
    return panel.dropDuplicates(["seller_id", "month"])


def distinct_experiment(ab: DataFrame) -> DataFrame:
    """One row per enrolled ``seller_id``; repeated experiment rows are exact copies."""
    return ab.dropDuplicates(["seller_id"])
