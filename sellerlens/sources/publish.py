"""Publishing job outputs under catalog names.

Every run writes its output into a new folder under the shared checkpoint
root and then points a catalog view at it, in one step. So the name always
resolves, a reader of the old version is never broken mid-read, and a failed
run leaves the previous version in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sellerlens.session import fresh_location


def publish_table(
    spark: SparkSession, df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a fresh folder and make the catalog name ``name`` point at it."""
    path = fresh_location(spark, f"tables/{name}")
    if partition_by:
        # Without this every task would write a file into every partition.
        df = df.hint("rebalance", *partition_by)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")
    return spark.table(name)
