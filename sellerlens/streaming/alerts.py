"""Alerts kept current from the order stream: weak hours and silent sellers.

Both streams reduce each micro-batch to small facts and merge these into
tables. Merging is idempotent, so replays, batch boundaries and restarts don't
show in the results, and no stream holds state that grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sellerlens.functions.scalars import value_of
from sellerlens.plans.panel import ORDER_ID_RANGE_BITS
from sellerlens.sources.upsert import key_range, next_number, read_current, table_exists, upsert_latest
from sellerlens.streaming.order_state import order_stream

GRACE_HOURS = 24
USUAL_DAYS = 28
SILENT_DAYS = 14


def elapsed(time: Column) -> Column:
    """Time since a fixed instant, as an interval: its negative ranks earlier times higher."""
    return time - F.lit("2000-01-01").cast("timestamp_ntz")


def hour_of(time: Column) -> Column:
    """Start of the hour, free of time zones."""
    return time - F.make_dt_interval(mins=F.minute(time), secs=F.extract(F.lit("SECOND"), time))


def _run(stream: DataFrame, apply, checkpoint: str) -> StreamingQuery:
    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


# --------------------------------------------------------------------------
# Weak hours
# --------------------------------------------------------------------------


def start_hourly_gmv(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    range_bits: int = ORDER_ID_RANGE_BITS,
    max_files_per_trigger: int | None = None,
    file_glob: str = "*.parquet",
) -> StreamingQuery:
    """Count orders and GMV per hour from a feed in arrival order.

    An order counts once, as it first arrived, in the hour in which it was
    placed. One that first arrives more than ``GRACE_HOURS`` after that hour
    has ended changes no hour any more and goes to the table of late orders.

    The tables under ``table_path`` are ``orders`` (each order's first row),
    ``late`` and ``hours``. A batch recounts only the span of hours in which
    its punctual orders were placed, which the grace period keeps short. The
    first batch may be a history of years: it touches every row of the new
    table, and is read once and not cached.
    """
    late = F.col("ingested_at") > F.col("hour") + F.make_dt_interval(hours=F.lit(GRACE_HOURS + 1))

    def apply(batch: DataFrame, batch_id: int) -> None:
        session, orders_path = batch.sparkSession, f"{table_path}/orders"
        rows = batch.select(
            "order_id", "order_ts", "order_value", "ingested_at",
            hour_of(F.col("order_ts")).alias("hour"),
            (-elapsed(F.col("ingested_at"))).alias("earliness"),
            key_range(F.col("order_id"), range_bits).alias("id_range"),
        )
        if table_exists(session, orders_path):
            rows = rows.persist()
            upsert_latest(session, orders_path, rows, ["order_id"], "earliness", "id_range")
            count(session, touched(read_current(session, orders_path), rows))
            rows.unpersist()
        else:
            upsert_latest(session, orders_path, rows, ["order_id"], "earliness", "id_range")
            if table_exists(session, orders_path):
                count(session, read_current(session, orders_path))

    def touched(orders: DataFrame, rows: DataFrame) -> DataFrame:
        """Punctual orders of the hours that a batch's ``rows`` span, and orders that came late while it arrived."""
        hour, arrival = F.when(~late, F.col("hour")), F.when(late, F.col("ingested_at"))
        ends = rows.agg(*[end(time).cast("string") for time in (hour, arrival) for end in (F.min, F.max)]).first()
        start, stop, since, until = [F.lit(end).cast("timestamp_ntz") for end in ends]
        in_span, arrived = F.col("hour").between(start, stop), F.col("ingested_at").between(since, until)
        # Parquet's statistics serve the first filter only, which has plain ranges.
        return orders.filter(in_span | arrived).filter(F.when(late, arrived).otherwise(in_span))

    def count(session: SparkSession, orders: DataFrame) -> None:
        """Sum punctual orders up by hour and keep late ones apart, in one pass over ``orders``."""
        found = orders.groupBy("hour", late.alias("late"), F.when(late, F.col("order_id")).alias("order_id")).agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("order_value").alias("gmv"),
            F.min("order_ts").alias("order_ts"),
            F.min("ingested_at").alias("ingested_at"),
        ).persist()
        overdue = found.filter("late").select(
            "order_id", "order_ts", F.col("gmv").cast("decimal(18,2)").alias("order_value"), "ingested_at", "hour",
            (-elapsed(F.col("ingested_at"))).alias("earliness"),
            key_range(F.col("order_id"), range_bits).alias("id_range"),
        )
        upsert_latest(session, f"{table_path}/late", overdue, ["order_id"], "earliness", "id_range")
        # Micro-batches are numbered anew with each checkpoint, the table's own states are not.
        version = F.lit(next_number(session, f"{table_path}/hours"))
        hours = found.filter("not late").select(
            "hour", "orders", "gmv", version.alias("_version"), F.trunc(F.to_date("hour"), "month").alias("month")
        )
        upsert_latest(session, f"{table_path}/hours", hours, ["hour"], "_version", "month")
        found.unpersist()

    return _run(order_stream(spark, source, max_files_per_trigger, file_glob), apply, checkpoint)


def read_late_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """Orders that arrived too late to count in their hour."""
    columns = ["order_id", "order_ts", "order_value", "ingested_at"]
    if not table_exists(spark, f"{table_path}/late"):
        return read_current(spark, f"{table_path}/orders").select(*columns).limit(0)
    return read_current(spark, f"{table_path}/late").select(*columns)


def read_hourly_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """Every hour with its orders and GMV, beside what is usual at that time of day.

    Usual are the mean and the spread of the same hour on the ``USUAL_DAYS``
    days before; hours without that much history have neither. An alert means
    GMV more than two spreads below the mean. Hours without orders are rows too.
    """
    counted = read_current(spark, f"{table_path}/hours").select("hour", "orders", "gmv")
    calendar = counted.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    filled = calendar.join(counted, "hour", "left").select(
        "hour", F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("gmv", F.lit(0)).cast("decimal(28,2)").alias("gmv")
    )
    before = Window.partitionBy(F.hour("hour")).orderBy("hour").rowsBetween(-USUAL_DAYS, -1)
    gmv, whole = F.col("gmv").cast("double"), F.count(F.lit(1)).over(before) == USUAL_DAYS
    return filled.withColumns(
        {"usual_gmv": F.when(whole, F.avg(gmv).over(before)), "spread": F.when(whole, F.stddev_samp(gmv).over(before))}
    ).withColumn("alert", F.coalesce(gmv < F.col("usual_gmv") - 2 * F.col("spread"), F.lit(False)))


# --------------------------------------------------------------------------
# Silent sellers
# --------------------------------------------------------------------------


def start_seller_days(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_glob: str = "*.parquet",
) -> StreamingQuery:
    """Keep the first and the last order time of every seller and day.

    A silence of days begins and ends at such a time, so no other order is
    needed to find it. A seller has at most two rows per day, however many
    orders it takes, and late orders may arrive in any order.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        days = batch.groupBy("seller_id", F.to_date("order_ts").alias("day")).agg(
            F.min("order_ts").alias("first"), F.max("order_ts").alias("last")
        )
        # Of two firsts the smaller is kept, of two lasts the greater: both have the greater rank.
        ends = F.array(
            F.struct(F.lit("first").alias("end"), F.col("first").alias("order_ts"), (-elapsed(F.col("first"))).alias("rank")),
            F.struct(F.lit("last").alias("end"), F.col("last").alias("order_ts"), elapsed(F.col("last")).alias("rank")),
        )
        rows = days.select("seller_id", "day", F.trunc("day", "month").alias("month"), F.inline(ends)).persist()
        upsert_latest(batch.sparkSession, table_path, rows, ["seller_id", "day", "end"], "rank", "month")
        rows.unpersist()

    return _run(order_stream(spark, source, max_files_per_trigger, file_glob), apply, checkpoint)


def read_silences(spark: SparkSession, table_path: str) -> DataFrame:
    """Every span of at least ``SILENT_DAYS`` days in which a seller had no order.

    Spans that still last have no ``resumed_ts``; they are measured up to the
    latest order of all sellers, so a seller is reported without waiting for
    its next order. An order that arrives late shortens, splits or removes the
    span that it falls into.
    """
    times = read_current(spark, table_path).select("seller_id", "order_ts")
    following = F.lead("order_ts").over(Window.partitionBy("seller_id").orderBy("order_ts"))
    silent_since = F.col("last_order_ts") + F.make_dt_interval(days=F.lit(SILENT_DAYS))
    return (
        times.select("seller_id", F.col("order_ts").alias("last_order_ts"), following.alias("resumed_ts"))
        .withColumns({"silent_since": silent_since, "now": value_of(times, F.max("order_ts"))})
        .filter(F.coalesce("resumed_ts", "now") >= F.col("silent_since"))
        .select("seller_id", "last_order_ts", "silent_since", "resumed_ts")
    )
