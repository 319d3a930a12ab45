"""Cohort retention jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.operators import cohorts
from sellerlens.plans.defaults import AS_OF
from sellerlens.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "sellers"), read_table(spark, tables_dir, "monthly_metrics")


def run_cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sellers per signup month."""
    return cohorts.cohort_sizes(read_table(spark, tables_dir, "sellers"))


def run_cohort_retention(spark: SparkSession, tables_dir: str, max_tenure: int = 12) -> DataFrame:
    """Share of each signup cohort active at tenures 0..12."""
    sellers, panel = _inputs(spark, tables_dir)
    return cohorts.cohort_retention(sellers, panel, max_tenure)


def run_cohort_retention_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort retention per category and signup month."""
    sellers, panel = _inputs(spark, tables_dir)
    return cohorts.cohort_retention(sellers, panel, 12, by=["category"])



def run_cohort_revenue_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GMV per signup cohort and tenure 0..12 relative to the cohort's tenure-0 GMV."""
    sellers, panel = _inputs(spark, tables_dir)
    return cohorts.cohort_revenue_retention(sellers, panel, 12)

def run_retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide retention matrix, columns m0..m12."""
    sellers, panel = _inputs(spark, tables_dir)
    return cohorts.retention_matrix(sellers, panel, 12)


def run_checkpoint_retention(spark: SparkSession, tables_dir: str, by: str = "category") -> DataFrame:
    """Month-3 retention per segment among sellers old enough."""
    sellers, panel = _inputs(spark, tables_dir)
    return cohorts.checkpoint_retention(sellers, panel, AS_OF, by=by, checkpoint=3)


def run_checkpoint_retention_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-3 retention per seller tier."""
    return run_checkpoint_retention(spark, tables_dir, "tier")


def run_checkpoint_retention_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-3 retention per seller country."""
    return run_checkpoint_retention(spark, tables_dir, "country")


COHORT_SIZES_SQL = """
SELECT signup_month, count(DISTINCT seller_id) AS cohort_size
FROM sellers GROUP BY signup_month
"""

COHORT_RETENTION_SQL = """
WITH s AS (SELECT DISTINCT seller_id, signup_month FROM sellers),
sizes AS (SELECT signup_month, count(*) AS cohort_size FROM s GROUP BY 1),
act AS (
  SELECT s.signup_month, m.tenure_months, count(DISTINCT m.seller_id) AS active_sellers
  FROM monthly_metrics m JOIN s USING (seller_id)
  WHERE m.tenure_months BETWEEN 0 AND 12
  GROUP BY 1, 2)
SELECT a.signup_month, a.tenure_months, a.active_sellers, z.cohort_size,
       round_even(a.active_sellers::DOUBLE / z.cohort_size, 4) AS retention_rate
FROM act a JOIN sizes z USING (signup_month)
"""

COHORT_RETENTION_BY_CATEGORY_SQL = """
WITH s AS (SELECT DISTINCT seller_id, signup_month, category FROM sellers WHERE category IS NOT NULL),
sizes AS (SELECT category, signup_month, count(*) AS cohort_size FROM s GROUP BY 1, 2),
act AS (
  SELECT s.category, s.signup_month, m.tenure_months, count(DISTINCT m.seller_id) AS active_sellers
  FROM monthly_metrics m JOIN s USING (seller_id)
  WHERE m.tenure_months BETWEEN 0 AND 12
  GROUP BY 1, 2, 3)
SELECT a.category, a.signup_month, a.tenure_months, a.active_sellers, z.cohort_size,
       round_even(a.active_sellers::DOUBLE / z.cohort_size, 4) AS retention_rate
FROM act a JOIN sizes z USING (category, signup_month)
"""

COHORT_REVENUE_RETENTION_SQL = """
WITH s AS (SELECT DISTINCT seller_id, signup_month FROM sellers),
m AS (SELECT DISTINCT seller_id, month, tenure_months, gmv FROM monthly_metrics),
t AS (
  SELECT s.signup_month, m.tenure_months, count(*) AS active_sellers,
         coalesce(sum(m.gmv), 0)::DECIMAL(18,2) AS cohort_gmv
  FROM m JOIN s USING (seller_id)
  WHERE m.tenure_months BETWEEN 0 AND 12
  GROUP BY 1, 2),
b AS (SELECT signup_month, cohort_gmv AS base_gmv FROM t WHERE tenure_months = 0)
SELECT t.signup_month, t.tenure_months, t.active_sellers, t.cohort_gmv, b.base_gmv,
       CASE WHEN b.base_gmv > 0 THEN round_even(t.cohort_gmv::DOUBLE / b.base_gmv::DOUBLE, 4) END
         AS revenue_retention
FROM t LEFT JOIN b USING (signup_month)
"""

RETENTION_MATRIX_SQL = (
    "WITH r AS ("
    + COHORT_RETENTION_SQL
    + ") SELECT signup_month, "
    + ", ".join(f"max(CASE WHEN tenure_months = {k} THEN retention_rate END) AS m{k}" for k in range(13))
    + " FROM r GROUP BY signup_month ORDER BY signup_month"
)


def checkpoint_retention_sql(by: str) -> str:
    """DuckDB statement of month-3 retention per ``by``."""
    return f"""
WITH e AS (SELECT DISTINCT seller_id, {by} FROM sellers
           WHERE signup_month <= DATE '2026-03-01' AND {by} IS NOT NULL),
hit AS (SELECT DISTINCT seller_id FROM monthly_metrics WHERE tenure_months = 3),
agg AS (SELECT e.{by}, count(*) AS cohort_size, count(hit.seller_id) AS active_at_checkpoint
        FROM e LEFT JOIN hit USING (seller_id) GROUP BY 1)
SELECT {by}, cohort_size, active_at_checkpoint,
       round_even(active_at_checkpoint::DOUBLE / cohort_size, 4) AS retention_rate
FROM agg ORDER BY retention_rate DESC, {by}
"""


CHECKPOINT_RETENTION_SQL = checkpoint_retention_sql("category")
CHECKPOINT_RETENTION_BY_TIER_SQL = checkpoint_retention_sql("tier")
CHECKPOINT_RETENTION_BY_COUNTRY_SQL = checkpoint_retention_sql("country")
