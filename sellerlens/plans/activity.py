"""Jobs on active sellers: the cube behind the dashboard's filters and rolling counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.operators import activity as ops
from sellerlens.sources.publish import publish_table
from sellerlens.sources.tables import read_table


def run_gmv_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GMV, orders and active sellers by month, category, country and tier with all subtotals."""
    return ops.gmv_cube(read_table(spark, tables_dir, "monthly_metrics"), read_table(spark, tables_dir, "sellers"))


def run_rolling_active_sellers(spark: SparkSession, tables_dir: str, table: str = "daily_seller_sketches") -> DataFrame:
    """Publish one sketch per day, then count the sellers of the 28 days up to each date from them."""
    sketches = publish_table(spark, ops.daily_seller_sketches(read_table(spark, tables_dir, "seller_orders")), table)
    return ops.rolling_active_sellers(sketches)


GMV_CUBE_SQL = """
WITH p AS (SELECT DISTINCT seller_id, month, orders, gmv FROM monthly_metrics),
s AS (SELECT DISTINCT seller_id, category, country, tier FROM sellers)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(tier) = 0 THEN 'tier' END) AS grouped_by,
       month, category, country, tier, count(DISTINCT seller_id) AS active_sellers,
       sum(orders)::BIGINT AS orders, coalesce(sum(gmv), 0)::DECIMAL(28,2) AS gmv
FROM p JOIN s USING (seller_id) GROUP BY CUBE (month, category, country, tier)
"""

EXACT_ROLLING_SELLERS_SQL = """
WITH d AS (SELECT DISTINCT seller_id, order_ts::DATE AS day FROM seller_orders),
c AS (SELECT unnest(generate_series((SELECT min(day) FROM d), (SELECT max(day) FROM d), INTERVAL 1 DAY))::DATE AS day)
SELECT c.day, count(DISTINCT d.seller_id) AS active_sellers
FROM c LEFT JOIN d ON d.day BETWEEN c.day - 27 AND c.day GROUP BY 1
"""
