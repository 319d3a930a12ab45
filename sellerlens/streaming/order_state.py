"""Order current state and seller-month panel kept current from the order stream."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sellerlens import schemas
from sellerlens.operators.panel import rollup_orders
from sellerlens.plans.panel import ORDER_ID_RANGE_BITS, read_orders_table, upsert_orders
from sellerlens.sources.upsert import next_number, read_current, table_exists, upsert_latest


def order_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    file_glob: str = "*.parquet",
) -> DataFrame:
    """The order feed folder (files matching ``file_glob``) read as a stream."""
    reader = spark.readStream.schema(schemas.SELLER_ORDERS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_order_state(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    range_bits: int = ORDER_ID_RANGE_BITS,
    max_files_per_trigger: int | None = None,
    file_glob: str = "*.parquet",
) -> StreamingQuery:
    """Upsert each micro-batch of the order stream into the current-state order table.

    Runs until the available input is consumed (``availableNow``); start it
    again with the same checkpoint to pick up new files.

    The first micro-batch may be a history of years. It is read once only, so
    it isn't cached.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        if table_exists(batch.sparkSession, table_path):
            batch = batch.persist()
        upsert_orders(batch.sparkSession, table_path, batch, range_bits)
        batch.unpersist()

    return (
        order_stream(spark, source, max_files_per_trigger, file_glob)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_seller_month_panel(
    spark: SparkSession,
    source: str,
    ad_spend: DataFrame,
    sellers: DataFrame,
    orders_path: str,
    panel_path: str,
    checkpoint: str,
    range_bits: int = ORDER_ID_RANGE_BITS,
    max_files_per_trigger: int | None = None,
    file_glob: str = "*.parquet",
) -> StreamingQuery:
    """Keep the seller-month panel current from the order stream.

    Each micro-batch first updates the order state, then recomputes only the
    (seller, month) rows its orders touch from the orders' current state and
    upserts them into the month-partitioned panel, newest micro-batch winning.
    A late row or a status change therefore revises its month.

    The first micro-batch fills the order state, so it touches every row of
    it. It may be a history of years, and is read once and not cached.

    Of later ones, only the calendar months they touch (a short list) reach the
    driver. They become range filters on ``order_ts`` and ``spend_date`` that
    Parquet applies to row-group statistics, so a batch of recent orders reads
    the recent part of the order state and of the ad ledger, not all of it.
    Orders are summed up before the touched rows are picked, so that no join
    shuffles single orders by seller.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if table_exists(session, orders_path):
            batch = batch.persist()
            upsert_orders(session, orders_path, batch, range_bits)
            revise_touched(batch)
            batch.unpersist()
        else:
            upsert_orders(session, orders_path, batch, range_bits)
            if table_exists(session, orders_path):
                revise(session, rollup_orders(read_orders_table(session, orders_path), ad_spend, sellers))

    def revise_touched(batch: DataFrame) -> None:
        touched = batch.select("seller_id", F.trunc(F.to_date("order_ts"), "month").alias("month")).distinct()
        months = [r["month"] for r in touched.select("month").distinct().collect()]
        if months:
            orders = read_orders_table(batch.sparkSession, orders_path)
            current = orders.filter(in_months(F.col("order_ts"), months, "timestamp_ntz"))
            ads = ad_spend.filter(in_months(F.col("spend_date"), months, "date"))
            rows = rollup_orders(current, ads, sellers).join(touched, ["seller_id", "month"], "left_semi")
            revise(batch.sparkSession, rows, months)

    def revise(session: SparkSession, rows: DataFrame, months: list[dt.date] | None = None) -> None:
        # Micro-batches are numbered anew with each checkpoint, the table's own states are not.
        numbered = rows.withColumn("_version", F.lit(next_number(session, panel_path)))
        upsert_latest(session, panel_path, numbered, ["seller_id", "month"], "_version", "month", parts=months)

    return (
        order_stream(spark, source, max_files_per_trigger, file_glob)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def in_months(col: Column, months: list[dt.date], kind: str) -> Column:
    """``col`` falls in one of the calendar ``months``, as ORed half-open ranges Parquet can push down."""

    def month_range(m: dt.date) -> Column:
        nxt = dt.date(m.year + m.month // 12, m.month % 12 + 1, 1)
        lo = F.lit(m.isoformat()).cast(kind)
        hi = F.lit(nxt.isoformat()).cast(kind)
        return (col >= lo) & (col < hi)

    return reduce(lambda a, b: a | b, [month_range(m) for m in sorted(months)])


def read_panel_table(spark: SparkSession, panel_path: str) -> DataFrame:
    return read_current(spark, panel_path).select(*schemas.PANEL_FROM_ORDERS.fieldNames())
