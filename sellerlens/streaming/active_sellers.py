"""Monthly active sellers, orders and GMV kept current as panel rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sellerlens import schemas
from sellerlens.operators.kpis import active_sellers_by_month
from sellerlens.sources.upsert import next_number, read_current, upsert_latest


def start_active_sellers_by_month(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_glob: str = "*.parquet",
) -> StreamingQuery:
    """Stream the panel, keep each (seller, month) once, and recount the months a batch touches.

    The distinct panel rows lie in a table partitioned by month, so the
    stream itself holds no state, and a row counts however late it arrives.
    """
    reader = spark.readStream.schema(schemas.MONTHLY_METRICS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        upsert_latest(session, f"{table_path}/panel", batch, ["seller_id", "month"], "loaded_at", "month")
        months = [r["month"] for r in batch.select("month").distinct().collect()]
        if months:
            counts = active_sellers_by_month(read_current(session, f"{table_path}/panel", months))
            # Micro-batches are numbered anew with each checkpoint, the table's own states are not.
            rows = counts.withColumn("_version", F.lit(next_number(session, f"{table_path}/months")))
            upsert_latest(session, f"{table_path}/months", rows, ["month"], "_version", "month")
        batch.unpersist()

    return (
        reader.parquet(source)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_active_sellers_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_current(spark, f"{table_path}/months").select("month", "active_sellers", "orders", "gmv")
