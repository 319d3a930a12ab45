"""Churn feature, label and base-rate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.operators import churn
from sellerlens.plans.defaults import AS_OF
from sellerlens.sources.publish import publish_table
from sellerlens.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "monthly_metrics"), read_table(spark, tables_dir, "sellers")


def run_behavior_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window averages, spread and return rate per seller."""
    return churn.behavior_features(*_inputs(spark, tables_dir))


def run_gmv_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GMV slope by row position over the observation window."""
    return churn.gmv_trend(*_inputs(spark, tables_dir))


def run_churn_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers that receive a churn label."""
    return churn.churn_eligibility(*_inputs(spark, tables_dir), AS_OF)


def run_churn_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn label per eligible seller."""
    return churn.churn_label(*_inputs(spark, tables_dir), AS_OF)


def churn_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The churn training table of the standard run (not persisted)."""
    return churn.churn_features(*_inputs(spark, tables_dir), AS_OF)


def run_churn_features(spark: SparkSession, tables_dir: str, table: str = "churn_features") -> DataFrame:
    """Build the churn training table, write it as a table and return it."""
    return publish_table(spark, churn_feature_table(spark, tables_dir), table)


def run_churn_base_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed churn rate and number of labelled sellers."""
    return churn.churn_base_rate(churn_feature_table(spark, tables_dir))


_PANEL = """s AS (SELECT DISTINCT * FROM sellers),
p AS (SELECT DISTINCT * FROM monthly_metrics WHERE seller_id IN (SELECT seller_id FROM s)),
win AS (SELECT seller_id, tenure_months, gmv::DOUBLE AS g, orders, returns, ads_spend::DOUBLE AS a
        FROM p WHERE tenure_months BETWEEN 0 AND 3),
pos AS (SELECT seller_id, g, row_number() OVER (PARTITION BY seller_id ORDER BY tenure_months) - 1 AS x
        FROM win WHERE g IS NOT NULL),
trend AS (SELECT seller_id, CASE WHEN count(*) >= 2 THEN regr_slope(g, x) ELSE 0 END AS gmv_trend
          FROM pos GROUP BY 1),
feat AS (SELECT seller_id, avg(g) AS avg_gmv,
                coalesce(CASE WHEN count(g) >= 2 THEN stddev_samp(g) END, 0) AS gmv_std,
                avg(orders::DOUBLE) AS avg_orders,
                sum(returns)::DOUBLE / greatest(sum(orders), 1) AS return_rate,
                avg(a) AS avg_ads_spend, count(*) AS months_observed
         FROM win GROUP BY 1),
hist AS (SELECT seller_id, max(tenure_months) AS max_tenure,
                count(*) FILTER (WHERE tenure_months BETWEEN 4 AND 5) AS label_rows
         FROM p GROUP BY 1),
elig AS (SELECT f.*, coalesce(t.gmv_trend, 0) AS gmv_trend, s.category, s.country, s.tier,
                s.seller_quality, CASE WHEN h.label_rows > 0 THEN 0 ELSE 1 END AS churned
         FROM feat f JOIN hist h USING (seller_id) JOIN s USING (seller_id)
         LEFT JOIN trend t USING (seller_id)
         WHERE h.max_tenure >= 3 AND s.signup_month <= DATE '2026-01-01')"""

BEHAVIOR_FEATURES_SQL = f"""WITH {_PANEL}
SELECT seller_id, avg_gmv, gmv_std, avg_orders, return_rate, avg_ads_spend, months_observed FROM feat"""

GMV_TREND_SQL = f"""WITH {_PANEL}
SELECT f.seller_id, coalesce(t.gmv_trend, 0) AS gmv_trend FROM feat f LEFT JOIN trend t USING (seller_id)"""

CHURN_ELIGIBILITY_SQL = f"WITH {_PANEL} SELECT seller_id FROM elig"
CHURN_LABEL_SQL = f"WITH {_PANEL} SELECT seller_id, churned FROM elig"
CHURN_FEATURES_SQL = f"""WITH {_PANEL}
SELECT seller_id, avg_gmv, gmv_std, avg_orders, return_rate, avg_ads_spend, months_observed,
       gmv_trend, category, country, tier, seller_quality, churned FROM elig"""
CHURN_BASE_RATE_SQL = f"""WITH {_PANEL}
SELECT round_even(avg(churned)::DOUBLE, 4) AS churn_rate_observed, count(*) AS n_sellers_scored FROM elig"""
