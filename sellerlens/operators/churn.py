"""Churn features and labels.

Observation window: tenure months ``0..obs`` (four months at the default
``obs = 3``); missing months are simply absent. A seller is *eligible* for a
label when it has at least one window row, its greatest tenure over all
panel rows is at least ``obs``, and it signed up on or before
``as_of - (obs + horizon)`` months. It is labelled churned when it has no
panel row with tenure in ``obs+1..obs+horizon``; a later return does not
count.

Plan: the panel is shuffled by seller and month, which drops repeated rows,
and once more by ``seller_id``; the position window and every per-seller aggregate (features, greatest tenure,
label evidence) reuse that partitioning, so features, eligibility and label
come out of one pass. A seller has at most one row per month, so no
partition of the window can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.operators.cohorts import panel_known
from sellerlens.sources.tables import distinct_sellers

NUMERIC_FEATURES = [
    "avg_gmv",
    "gmv_std",
    "avg_orders",
    "return_rate",
    "avg_ads_spend",
    "months_observed",
    "gmv_trend",
    "seller_quality",
]
CATEGORICAL_FEATURES = ["category", "country", "tier"]
BEHAVIOR_COLUMNS = [
    "avg_gmv",
    "gmv_std",
    "avg_orders",
    "return_rate",
    "avg_ads_spend",
    "months_observed",
]


def seller_history(panel: DataFrame, sellers: DataFrame, obs: int = 3, horizon: int = 2) -> DataFrame:
    """Per-seller window features plus eligibility evidence, one row per known seller.

    Columns: behaviour features over window rows, ``gmv_trend``,
    ``window_rows``, ``max_tenure`` over all rows, and ``label_rows`` (rows
    with tenure in ``obs+1..obs+horizon``).
    """
    rows = panel_known(panel, sellers).select(
        "seller_id", "tenure_months", "orders", "returns", "gmv", "ads_spend"
    )
    in_window = F.col("tenure_months").between(0, obs)
    gmv = F.col("gmv").cast("double")
    w_gmv = F.when(in_window, gmv)
    # Position of a window row among the seller's earlier window rows with GMV.
    before = (
        Window.partitionBy("seller_id")
        .orderBy("tenure_months")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    positioned = rows.withColumn("pos", F.count(w_gmv).over(before).cast("double"))
    return positioned.groupBy("seller_id").agg(
        F.avg(w_gmv).alias("avg_gmv"),
        F.coalesce(F.stddev_samp(w_gmv), F.lit(0.0)).alias("gmv_std"),
        F.avg(F.when(in_window, F.col("orders")).cast("double")).alias("avg_orders"),
        (
            F.coalesce(F.sum(F.when(in_window, F.col("returns"))), F.lit(0)).cast("double")
            / F.greatest(F.coalesce(F.sum(F.when(in_window, F.col("orders"))), F.lit(0)), F.lit(1))
        ).alias("return_rate"),
        F.avg(F.when(in_window, F.col("ads_spend").cast("double"))).alias("avg_ads_spend"),
        F.count_if(in_window).alias("months_observed"),
        F.coalesce(
            F.when(F.count(w_gmv) >= 2, F.regr_slope(w_gmv, F.col("pos"))), F.lit(0.0)
        ).alias("gmv_trend"),
        F.max("tenure_months").alias("max_tenure"),
        F.count_if(F.col("tenure_months").between(obs + 1, obs + horizon)).alias("label_rows"),
    )


def behavior_features(panel: DataFrame, sellers: DataFrame, obs: int = 3) -> DataFrame:
    """Window means, GMV spread and return rate per seller with a window row."""
    return (
        seller_history(panel, sellers, obs)
        .filter(F.col("months_observed") > 0)
        .select("seller_id", *BEHAVIOR_COLUMNS)
    )


def gmv_trend(panel: DataFrame, sellers: DataFrame, obs: int = 3) -> DataFrame:
    """Least-squares GMV slope against row position within the window, 0 below two rows."""
    return (
        seller_history(panel, sellers, obs)
        .filter(F.col("months_observed") > 0)
        .select("seller_id", "gmv_trend")
    )


def _labelled(
    panel: DataFrame, sellers: DataFrame, as_of: str, obs: int, horizon: int
) -> DataFrame:
    cutoff = F.add_months(F.lit(as_of).cast("date"), -(obs + horizon))
    attrs = distinct_sellers(sellers).select(
        "seller_id", "signup_month", "category", "country", "tier", "seller_quality"
    )
    return (
        seller_history(panel, sellers, obs, horizon)
        .filter((F.col("months_observed") > 0) & (F.col("max_tenure") >= obs))
        .join(attrs.filter(F.col("signup_month") <= cutoff), "seller_id")
        .withColumn("churned", F.when(F.col("label_rows") > 0, 0).otherwise(1).cast("int"))
    )


def churn_eligibility(
    panel: DataFrame, sellers: DataFrame, as_of: str, obs: int = 3, horizon: int = 2
) -> DataFrame:
    """Sellers old enough and observed long enough to receive a churn label."""
    return _labelled(panel, sellers, as_of, obs, horizon).select("seller_id")


def churn_label(
    panel: DataFrame, sellers: DataFrame, as_of: str, obs: int = 3, horizon: int = 2
) -> DataFrame:
    """Churn label per eligible seller: 1 when absent for the whole horizon."""
    return _labelled(panel, sellers, as_of, obs, horizon).select("seller_id", "churned")


def churn_features(
    panel: DataFrame, sellers: DataFrame, as_of: str, obs: int = 3, horizon: int = 2
) -> DataFrame:
    """The churn training table: 13 columns per eligible seller, unrounded."""
    return _labelled(panel, sellers, as_of, obs, horizon).select(
        "seller_id",
        *BEHAVIOR_COLUMNS,
        "gmv_trend",
        "category",
        "country",
        "tier",
        "seller_quality",
        "churned",
    )


def scoring_features(panel: DataFrame, sellers: DataFrame, obs: int = 3) -> DataFrame:
    """Model inputs for every seller with a window row, labelled or not."""
    attrs = distinct_sellers(sellers).select(
        "seller_id", "category", "country", "tier", "seller_quality"
    )
    return (
        seller_history(panel, sellers, obs)
        .filter(F.col("months_observed") > 0)
        .join(attrs, "seller_id")
        .select("seller_id", *BEHAVIOR_COLUMNS, "gmv_trend", *CATEGORICAL_FEATURES, "seller_quality")
    )


def churn_base_rate(features: DataFrame) -> DataFrame:
    """Observed churn rate (4 places, half to even) and the number of labelled sellers."""
    return features.agg(
        F.bround(F.avg(F.col("churned").cast("double")), 4).alias("churn_rate_observed"),
        F.count(F.lit(1)).alias("n_sellers_scored"),
    )
