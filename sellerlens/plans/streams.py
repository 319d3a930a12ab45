"""Streaming jobs run to completion over the tables' current files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.session import fresh_location
from sellerlens.sources.tables import read_table, stream_source
from sellerlens.streaming import active_sellers, alerts, order_state
from sellerlens.plans.panel import read_orders_table


def run_streaming_order_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current order state maintained by a stream over the order feed."""
    base = fresh_location(spark, "streaming_order_state")
    q = order_state.start_order_state(
        spark, stream_source(tables_dir, "seller_orders"), f"{base}/orders", f"{base}/checkpoint", file_glob="*"
    )
    q.awaitTermination()
    return read_orders_table(spark, f"{base}/orders")


def run_streaming_seller_month_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller-month panel maintained by a stream over the order feed."""
    base = fresh_location(spark, "streaming_seller_month_panel")
    q = order_state.start_seller_month_panel(
        spark,
        stream_source(tables_dir, "seller_orders"),
        read_table(spark, tables_dir, "ad_spend"),
        read_table(spark, tables_dir, "sellers"),
        f"{base}/orders",
        f"{base}/panel",
        f"{base}/checkpoint",
        file_glob="*",
    )
    q.awaitTermination()
    return order_state.read_panel_table(spark, f"{base}/panel")


def run_streaming_active_sellers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly active-seller table maintained by a stream over the panel."""
    base = fresh_location(spark, "streaming_active_sellers_by_month")
    q = active_sellers.start_active_sellers_by_month(
        spark, stream_source(tables_dir, "monthly_metrics"), f"{base}/table", f"{base}/checkpoint", file_glob="*"
    )
    q.awaitTermination()
    return active_sellers.read_active_sellers_table(spark, f"{base}/table")


def run_hourly_gmv_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with unusually low GMV, from counts that a stream keeps over the order feed."""
    base = fresh_location(spark, "hourly_gmv_alerts")
    q = alerts.start_hourly_gmv(spark, stream_source(tables_dir, "seller_orders"), f"{base}/table", f"{base}/checkpoint", file_glob="*")
    q.awaitTermination()
    return alerts.read_hourly_alerts(spark, f"{base}/table")


def run_silent_seller_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers that went two weeks without an order, from order days that a stream keeps."""
    base = fresh_location(spark, "silent_seller_alerts")
    q = alerts.start_seller_days(spark, stream_source(tables_dir, "seller_orders"), f"{base}/table", f"{base}/checkpoint", file_glob="*")
    q.awaitTermination()
    return alerts.read_silences(spark, f"{base}/table")


HOURLY_GMV_ALERTS_SQL = """
WITH f AS (SELECT date_trunc('hour', arg_min(order_ts, ingested_at)) AS hour, arg_min(order_value, ingested_at) AS v,
                  min(ingested_at) AS arrived FROM seller_orders GROUP BY order_id),
c AS (SELECT hour, count(*) AS orders, sum(v) AS gmv FROM f WHERE arrived <= hour + INTERVAL 25 HOUR GROUP BY 1),
s AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM c),
h AS (SELECT hour, coalesce(orders, 0) AS orders, coalesce(gmv, 0)::DECIMAL(28, 2) AS gmv FROM s LEFT JOIN c USING (hour)),
u AS (SELECT *, count(*) OVER w AS n, avg(gmv::DOUBLE) OVER w AS m, stddev_samp(gmv::DOUBLE) OVER w AS d FROM h
      WINDOW w AS (PARTITION BY date_part('hour', hour) ORDER BY hour ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT hour, orders, gmv, CASE WHEN n = 28 THEN m END AS usual_gmv, CASE WHEN n = 28 THEN d END AS spread,
       n = 28 AND gmv < m - 2 * d AS alert FROM u
"""

SILENT_SELLER_ALERTS_SQL = """
WITH t AS (SELECT DISTINCT seller_id, order_ts FROM seller_orders),
g AS (SELECT seller_id, order_ts, lead(order_ts) OVER (PARTITION BY seller_id ORDER BY order_ts) AS resumed_ts,
             max(order_ts) OVER () AS now FROM t)
SELECT seller_id, order_ts AS last_order_ts, order_ts + INTERVAL 14 DAY AS silent_since, resumed_ts
FROM g WHERE coalesce(resumed_ts, now) >= order_ts + INTERVAL 14 DAY
"""
