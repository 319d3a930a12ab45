"""Seller-base jobs: growth accounting, survival curves, churn snapshots and the running experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.operators import experiment, lifecycle, modeling, potential, returns
from sellerlens.operators.churn import NUMERIC_FEATURES
from sellerlens.plans.defaults import AS_OF
from sellerlens.session import checkpoint_root, ensure_checkpoint_dir
from sellerlens.sources.tables import read_table
from sellerlens.sources.upsert import upsert_latest


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "monthly_metrics"), read_table(spark, tables_dir, "sellers")


def run_gmv_growth_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly change in GMV by new, returned, growing, shrinking and lost sellers."""
    return lifecycle.gmv_growth_accounting(*_inputs(spark, tables_dir), AS_OF)


def run_seller_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival curve per seller category."""
    return lifecycle.seller_survival(*_inputs(spark, tables_dir), AS_OF)


def run_churn_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn training rows from a rolling observation point."""
    return lifecycle.churn_snapshots(*_inputs(spark, tables_dir), AS_OF)


def run_return_rate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers whose return rate is too high for their category to be chance."""
    return returns.return_rate_outliers(*_inputs(spark, tables_dir))


def run_high_potential_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Young sellers by the GMV expected of them, the top tenth marked."""
    return potential.high_potential_sellers(*_inputs(spark, tables_dir), AS_OF)


def queue_at_risk(spark: SparkSession, scores: DataFrame, as_of: str, path: str) -> None:
    """Put the sellers marked ``queued`` into the queue table at ``path``, one entry per seller and ``as_of``.

    A seller queued again for the same date replaces its own entry.
    """
    entries = scores.filter("queued").select(
        "seller_id", "churn_risk_score", F.current_timestamp().alias("queued_at"), F.lit(as_of).cast("date").alias("as_of")
    )
    upsert_latest(spark, path, entries, ["seller_id"], "queued_at", "as_of")


def run_churn_early_warning(spark: SparkSession, tables_dir: str, queue: str | None = None) -> DataFrame:
    """Score all currently active sellers for going dark within two months and queue those at risk.

    The queue lies at ``queue``, by default in the shared checkpoint folder.
    """
    ensure_checkpoint_dir(spark)
    inputs = _inputs(spark, tables_dir)
    history = lifecycle.churn_snapshots(*inputs, AS_OF).checkpoint()
    model = modeling.train_gbt(history, numeric=[*NUMERIC_FEATURES, "tenure_months"])
    scores = model.score(lifecycle.current_snapshots(*inputs, AS_OF)).select(
        "seller_id", "category", "country", "tier",
        F.col("score").alias("churn_risk_score"), (F.col("score") >= 0.5).alias("queued"),
    ).checkpoint()
    queue_at_risk(spark, scores, AS_OF, queue or f"{checkpoint_root(spark)}/queues/churn_early_warning")
    return scores


def run_experiment_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activation lift after each signup day with an always-valid p-value."""
    return experiment.experiment_monitor(read_table(spark, tables_dir, "ab_test"), read_table(spark, tables_dir, "sellers"))


_KNOWN = """s AS (SELECT DISTINCT * FROM sellers),
p AS (SELECT DISTINCT * FROM monthly_metrics WHERE seller_id IN (SELECT seller_id FROM s))"""

GMV_GROWTH_ACCOUNTING_SQL = f"""
WITH {_KNOWN},
m AS (SELECT seller_id, month, coalesce(gmv, 0) AS g FROM p WHERE month < DATE '2026-06-01'),
firsts AS (SELECT seller_id, min(month) AS first FROM m GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM m),
keys AS (SELECT seller_id, month FROM m UNION SELECT seller_id, (month + INTERVAL 1 MONTH)::DATE FROM m),
j AS (SELECT k.month, c.seller_id IS NOT NULL AS now, b.seller_id IS NOT NULL AS before, f.first,
             coalesce(c.g, 0) AS c, coalesce(b.g, 0) AS b
      FROM keys k JOIN firsts f USING (seller_id)
      LEFT JOIN m c ON c.seller_id = k.seller_id AND c.month = k.month
      LEFT JOIN m b ON b.seller_id = k.seller_id AND b.month = k.month - INTERVAL 1 MONTH)
SELECT cal.month, count(*) FILTER (now) AS active_sellers,
  count(*) FILTER (now AND first = cal.month) AS new_sellers,
  count(*) FILTER (now AND NOT before AND first < cal.month) AS returned_sellers,
  count(*) FILTER (before AND NOT now) AS churned_sellers,
  coalesce(sum(c) FILTER (now), 0) AS gmv,
  coalesce(sum(c) FILTER (now AND first = cal.month), 0) AS new_gmv,
  coalesce(sum(c) FILTER (now AND NOT before AND first < cal.month), 0) AS returned_gmv,
  coalesce(sum(c - b) FILTER (now AND before AND c > b), 0) AS expansion_gmv,
  coalesce(sum(c - b) FILTER (now AND before AND c < b), 0) AS contraction_gmv,
  coalesce(-sum(b) FILTER (before AND NOT now), 0) AS churned_gmv
FROM cal LEFT JOIN j USING (month) GROUP BY cal.month
"""

SELLER_SURVIVAL_SQL = f"""
WITH {_KNOWN},
d AS (SELECT s.category, max(p.month) AS last, any_value(s.signup_month) AS signup
      FROM s JOIN p USING (seller_id) WHERE s.category IS NOT NULL AND s.signup_month <= DATE '2026-03-01' GROUP BY s.seller_id, s.category),
e AS (SELECT category, last <= DATE '2026-03-01' AS gone,
             greatest(datediff('month', signup, least(last, DATE '2026-03-01')), 0)::INT AS duration FROM d),
t AS (SELECT category, unnest(range(max(duration) + 1))::INT AS tenure_months FROM e GROUP BY 1),
n AS (SELECT t.category, t.tenure_months, count(*) FILTER (e.duration >= t.tenure_months) AS at_risk,
             count(*) FILTER (e.gone AND e.duration = t.tenure_months) AS churned
      FROM t JOIN e USING (category) GROUP BY 1, 2)
SELECT a.category, a.tenure_months, any_value(a.at_risk) AS at_risk, any_value(a.churned) AS churned,
       product(1 - b.churned / b.at_risk) AS survival_rate
FROM n a JOIN n b ON a.category = b.category AND b.tenure_months <= a.tenure_months GROUP BY 1, 2
"""

CHURN_SNAPSHOTS_SQL = f"""
WITH {_KNOWN},
w AS (SELECT a.seller_id, a.month AS snapshot_month, a.tenure_months, b.month, b.gmv::DOUBLE AS g, b.orders, b.returns, b.ads_spend::DOUBLE AS ads
      FROM p a JOIN p b ON a.seller_id = b.seller_id AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month
      WHERE a.month <= DATE '2026-03-01'),
x AS (SELECT *, count(g) OVER (PARTITION BY seller_id, snapshot_month ORDER BY month) AS pos FROM w)
SELECT x.seller_id, snapshot_month, any_value(x.tenure_months) AS tenure_months, avg(g) AS avg_gmv, coalesce(stddev_samp(g), 0) AS gmv_std,
  avg(orders) AS avg_orders, sum(returns)::DOUBLE / greatest(sum(orders), 1) AS return_rate, avg(ads) AS avg_ads_spend,
  count(*) AS months_observed, CASE WHEN count(g) >= 2 THEN regr_slope(g, pos) ELSE 0 END AS gmv_trend,
  any_value(s.category) AS category, any_value(s.country) AS country, any_value(s.tier) AS tier, any_value(s.seller_quality) AS seller_quality,
  CASE WHEN EXISTS (SELECT 1 FROM p f WHERE f.seller_id = x.seller_id AND f.month > snapshot_month AND f.month <= snapshot_month + INTERVAL 2 MONTH)
       THEN 0 ELSE 1 END AS churned
FROM x JOIN s USING (seller_id) GROUP BY x.seller_id, snapshot_month
"""

EXPERIMENT_MONITOR_SQL = """
WITH a AS (SELECT s.signup_ts::DATE AS d, e."group" = 'treatment' AS t, e.activated AS y
           FROM (SELECT DISTINCT * FROM ab_test) e JOIN (SELECT DISTINCT seller_id, signup_ts FROM sellers) s USING (seller_id)
           WHERE e."group" IN ('control', 'treatment')),
n AS (SELECT DISTINCT d, count(*) FILTER (NOT t) OVER w AS n1, count(*) FILTER (t) OVER w AS n2,
             count(*) FILTER (NOT t AND y) OVER w AS y1, count(*) FILTER (t AND y) OVER w AS y2 FROM a WINDOW w AS (ORDER BY d)),
r AS (SELECT *, CASE WHEN n1 > 0 THEN y1 / n1 END AS r1, CASE WHEN n2 > 0 THEN y2 / n2 END AS r2, (y1 + y2) / (n1 + n2) AS r FROM n),
v AS (SELECT *, CASE WHEN n1 > 0 AND n2 > 0 THEN r * (1 - r) * (1 / n1 + 1 / n2) END AS v FROM r),
e AS (SELECT *, CASE WHEN v > 0 THEN sqrt(v / (v + 0.01)) * exp(0.01 * (r2 - r1) ** 2 / (2 * v * (v + 0.01))) ELSE 1 END AS e FROM v),
p AS (SELECT *, least(1, 1 / max(e) OVER (ORDER BY d)) AS p FROM e)
SELECT d AS signup_date, n1 AS n_control, n2 AS n_treatment, r1 AS control_rate, r2 AS treatment_rate,
       100 * (r2 - r1) AS abs_lift_pp, p AS p_value, p < 0.05 AS can_stop FROM p
"""
