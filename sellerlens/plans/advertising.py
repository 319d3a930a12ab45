"""Jobs on the ad ledger: attribution of orders and overlapping campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.operators import advertising as ops
from sellerlens.operators.panel import orders_current_state
from sellerlens.plans.panel import ORDERS_CURRENT_STATE_SQL
from sellerlens.sources.tables import read_table


def run_order_ad_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with the ad charge that most recently preceded it."""
    orders = orders_current_state(read_table(spark, tables_dir, "seller_orders"))
    return ops.order_ad_attribution(orders, read_table(spark, tables_dir, "ad_spend"))


def run_campaign_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns of one seller that ran at the same time."""
    return ops.campaign_overlaps(read_table(spark, tables_dir, "ad_spend"))


ORDER_AD_ATTRIBUTION_SQL = f"""
WITH o AS ({ORDERS_CURRENT_STATE_SQL}),
c AS (SELECT seller_id, spend_date, min(campaign_id) AS campaign_id FROM ad_spend
      WHERE spend IS NULL OR spend >= 0 GROUP BY 1, 2)
SELECT o.order_id, o.seller_id, o.order_ts, o.order_value, c.campaign_id, c.spend_date,
       (o.order_ts::DATE - c.spend_date)::INT AS days_since_charge
FROM o ASOF LEFT JOIN c ON o.seller_id = c.seller_id AND o.order_ts::DATE >= c.spend_date
"""

CAMPAIGN_OVERLAPS_SQL = """
WITH s AS (SELECT seller_id, campaign_id, min(spend_date) AS lo, max(spend_date) AS hi FROM ad_spend
           WHERE spend IS NULL OR spend >= 0 GROUP BY 1, 2)
SELECT a.seller_id, a.campaign_id AS campaign_a, b.campaign_id AS campaign_b,
       greatest(a.lo, b.lo) AS overlap_start, least(a.hi, b.hi) AS overlap_end,
       (least(a.hi, b.hi) - greatest(a.lo, b.lo) + 1)::INT AS overlap_days
FROM s a JOIN s b ON a.seller_id = b.seller_id AND a.campaign_id < b.campaign_id AND a.lo <= b.hi AND b.lo <= a.hi
"""
