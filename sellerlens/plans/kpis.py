"""Top-line KPI jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.operators import kpis
from sellerlens.plans.defaults import AS_OF, FOCUS
from sellerlens.sources.tables import read_table


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "monthly_metrics")


def run_active_sellers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active sellers, orders and GMV per month."""
    return kpis.active_sellers_by_month(_panel(spark, tables_dir))


def run_approx_active_sellers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct active sellers per month."""
    return kpis.approx_active_sellers_by_month(_panel(spark, tables_dir))


def run_active_sellers_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest full month and its active sellers."""
    return kpis.active_sellers_latest(_panel(spark, tables_dir), AS_OF)


def run_trailing_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing GMV including the partial month."""
    return kpis.trailing_gmv(_panel(spark, tables_dir), AS_OF)


def run_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of orders returned."""
    return kpis.return_rate(_panel(spark, tables_dir))


def run_category_gmv_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of known sellers' GMV."""
    return kpis.category_gmv_share(_panel(spark, tables_dir), read_table(spark, tables_dir, "sellers"))


def run_kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's KPI row."""
    return kpis.kpi_summary(
        read_table(spark, tables_dir, "sellers"), _panel(spark, tables_dir), AS_OF, FOCUS
    )



def run_order_status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, shares of orders completed, returned and cancelled in their current state."""
    return kpis.order_status_funnel(read_table(spark, tables_dir, "seller_orders"))


def run_ad_spend_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed-order GMV per unit of net ad spend, per category and month."""
    return kpis.ad_spend_efficiency(
        read_table(spark, tables_dir, "seller_orders"),
        read_table(spark, tables_dir, "ad_spend"),
        read_table(spark, tables_dir, "sellers"),
    )

ACTIVE_SELLERS_BY_MONTH_SQL = """
SELECT month, count(*) AS active_sellers, sum(orders)::BIGINT AS orders,
       coalesce(sum(gmv), 0)::DECIMAL(18,2) AS gmv
FROM (SELECT DISTINCT * FROM monthly_metrics) GROUP BY month
"""

ACTIVE_SELLERS_LATEST_SQL = """
WITH lm AS (SELECT max(month) AS latest_month FROM monthly_metrics WHERE month < DATE '2026-06-01')
SELECT lm.latest_month,
       (SELECT count(DISTINCT seller_id) FROM monthly_metrics m WHERE m.month = lm.latest_month)
         AS active_sellers_latest_month
FROM lm
"""

TRAILING_GMV_SQL = """
WITH d AS (SELECT DISTINCT * FROM monthly_metrics),
lm AS (SELECT max(month) AS latest FROM d WHERE month < DATE '2026-06-01')
SELECT round_even(coalesce(sum(gmv), 0)::DOUBLE, 0) AS gmv_ttm
FROM d, lm WHERE d.month >= lm.latest - INTERVAL 11 MONTH
"""

RETURN_RATE_SQL = """
SELECT round_even(100.0 * coalesce(sum(returns), 0) / greatest(coalesce(sum(orders), 0), 1), 2)
       AS avg_return_rate_pct
FROM (SELECT DISTINCT * FROM monthly_metrics)
"""

CATEGORY_GMV_SHARE_SQL = """
WITH j AS (SELECT m.gmv, s.category FROM (SELECT DISTINCT * FROM monthly_metrics) m
           JOIN (SELECT DISTINCT seller_id, category FROM sellers) s USING (seller_id)),
t AS (SELECT sum(gmv) AS total FROM j)
SELECT category, round_even((coalesce(sum(gmv), 0) * 100.0 / nullif(any_value(t.total), 0))::DOUBLE, 2)
       AS gmv_share_pct
FROM j, t WHERE category IS NOT NULL GROUP BY category
"""

KPI_SUMMARY_SQL = f"""
SELECT (SELECT count(DISTINCT seller_id) FROM sellers) AS total_sellers,
       l.active_sellers_latest_month, g.gmv_ttm, r.avg_return_rate_pct,
       coalesce((SELECT gmv_share_pct FROM ({CATEGORY_GMV_SHARE_SQL}) WHERE category = 'FMCG'), 0)
         AS fmcg_gmv_share_pct,
       strftime(l.latest_month, '%Y-%m-%d') AS latest_month
FROM ({ACTIVE_SELLERS_LATEST_SQL}) l, ({TRAILING_GMV_SQL}) g, ({RETURN_RATE_SQL}) r
"""


_CURRENT_ORDERS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
               FROM (SELECT DISTINCT * FROM seller_orders)) WHERE rn = 1
"""

ORDER_STATUS_FUNNEL_SQL = f"""
WITH cur AS ({_CURRENT_ORDERS_SQL}),
c AS (SELECT date_trunc('month', order_ts)::DATE AS month, count(*) AS orders,
             count(*) FILTER (WHERE status = 'completed') AS completed,
             count(*) FILTER (WHERE status = 'returned') AS returned,
             count(*) FILTER (WHERE status = 'cancelled') AS cancelled
      FROM cur GROUP BY 1)
SELECT month, orders, completed, returned, cancelled,
       round_even(completed::DOUBLE / orders, 4) AS completed_share,
       round_even(returned::DOUBLE / orders, 4) AS returned_share,
       round_even(cancelled::DOUBLE / orders, 4) AS cancelled_share
FROM c
"""

AD_SPEND_EFFICIENCY_SQL = f"""
WITH cur AS ({_CURRENT_ORDERS_SQL}),
g AS (SELECT seller_id, date_trunc('month', order_ts)::DATE AS month, sum(order_value) AS gmv
      FROM cur WHERE status = 'completed' GROUP BY 1, 2),
a AS (SELECT seller_id, date_trunc('month', spend_date)::DATE AS month, sum(spend) AS ads_spend
      FROM (SELECT DISTINCT * FROM ad_spend) GROUP BY 1, 2),
s AS (SELECT DISTINCT seller_id, category FROM sellers WHERE category IS NOT NULL),
p AS (SELECT coalesce(g.seller_id, a.seller_id) AS seller_id, coalesce(g.month, a.month) AS month,
             g.gmv, a.ads_spend
      FROM g FULL OUTER JOIN a ON g.seller_id = a.seller_id AND g.month = a.month),
t AS (SELECT s.category, p.month, coalesce(sum(p.gmv), 0)::DECIMAL(18,2) AS gmv,
             coalesce(sum(p.ads_spend), 0)::DECIMAL(18,2) AS ads_spend
      FROM p JOIN s USING (seller_id) GROUP BY 1, 2)
SELECT category, month, gmv, ads_spend,
       CASE WHEN ads_spend > 0 THEN round_even(gmv::DOUBLE / ads_spend::DOUBLE, 4) END AS roas
FROM t
"""
