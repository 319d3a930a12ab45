"""Cohort retention.

A seller is *active* at a tenure month when the panel holds a row for it,
even with zero orders. A cohort is the set of sellers sharing a signup month
(optionally also a segment such as category). Panel rows of sellers missing
from the seller table are ignored.

Plans: the panel is reduced to distinct ``(seller_id, tenure)`` pairs before
the join, so repeated rows never cross the exchange twice; the join to the
seller dimension is a plain equi-join that adaptive execution may turn into a
broadcast when the dimension is measured small; cohort sizes are a separate
small aggregate joined back on the cohort key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.rounding import round_half_even
from sellerlens.sources.tables import distinct_panel, distinct_sellers


def cohort_sizes(sellers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct sellers per signup month (and ``by`` keys), active or not."""
    s = distinct_sellers(sellers)
    for k in by:
        s = s.filter(F.col(k).isNotNull())
    return s.groupBy(*by, "signup_month").agg(F.count(F.lit(1)).alias("cohort_size"))


def active_by_tenure(
    sellers: DataFrame, panel: DataFrame, max_tenure: int, by: Sequence[str] = ()
) -> DataFrame:
    """Distinct active sellers per cohort and tenure ``0..max_tenure``."""
    active = (
        panel.filter(F.col("tenure_months").between(0, max_tenure))
        .select("seller_id", "tenure_months")
        .distinct()
    )
    s = distinct_sellers(sellers).select("seller_id", "signup_month", *by)
    for k in by:
        s = s.filter(F.col(k).isNotNull())
    return (
        active.join(s, "seller_id")
        .groupBy(*by, "signup_month", "tenure_months")
        .agg(F.count(F.lit(1)).alias("active_sellers"))
    )


def cohort_retention(
    sellers: DataFrame, panel: DataFrame, max_tenure: int = 12, by: Sequence[str] = ()
) -> DataFrame:
    """Share of each signup cohort active at each tenure up to ``max_tenure``.

    Rows exist only where somebody was active; rates are rounded half to even
    to 4 places.
    """
    sizes = cohort_sizes(sellers, by)
    return (
        active_by_tenure(sellers, panel, max_tenure, by)
        .join(sizes, [*by, "signup_month"])
        .select(
            *by,
            "signup_month",
            "tenure_months",
            "active_sellers",
            "cohort_size",
            round_half_even(F.col("active_sellers") / F.col("cohort_size"), 4).alias(
                "retention_rate"
            ),
        )
    )



def cohort_revenue_retention(sellers: DataFrame, panel: DataFrame, max_tenure: int = 12) -> DataFrame:
    """GMV each signup cohort brings at each tenure, relative to its tenure-0 GMV.

    The revenue view of retention: a cohort that keeps few sellers can still
    hold its GMV when the survivors grow. Each seller-month counts once and a
    NULL GMV counts as none. ``revenue_retention`` (4 places) is NULL when the
    cohort had no row or no positive GMV at tenure 0. Rows exist only where
    somebody was active. The per-cohort window holds at most
    ``max_tenure + 1`` rows.
    """
    s = distinct_sellers(sellers).select("seller_id", "signup_month")
    per_tenure = (
        distinct_panel(panel.filter(F.col("tenure_months").between(0, max_tenure)))
        .select("seller_id", "tenure_months", "gmv")
        .join(s, "seller_id")
        .groupBy("signup_month", "tenure_months")
        .agg(
            F.count(F.lit(1)).alias("active_sellers"),
            F.coalesce(F.sum("gmv"), F.lit(0)).cast("decimal(18,2)").alias("cohort_gmv"),
        )
    )
    cohort = Window.partitionBy("signup_month")
    base = F.max(F.when(F.col("tenure_months") == 0, F.col("cohort_gmv"))).over(cohort)
    return per_tenure.withColumn("base_gmv", base).select(
        "signup_month",
        "tenure_months",
        "active_sellers",
        "cohort_gmv",
        "base_gmv",
        F.when(
            F.col("base_gmv") > 0,
            round_half_even(F.col("cohort_gmv").cast("double") / F.col("base_gmv").cast("double"), 4),
        ).alias("revenue_retention"),
    )

def retention_matrix(sellers: DataFrame, panel: DataFrame, max_tenure: int = 12) -> DataFrame:
    """Cohort retention pivoted wide: one row per cohort, columns ``m0..m<max_tenure>``.

    The pivot is a conditional aggregate over a fixed list of tenures, so the
    schema never depends on the data and no extra pass discovers pivot values.
    Cells nobody reached are NULL. Rows are ordered oldest cohort first.
    """
    long = cohort_retention(sellers, panel, max_tenure)
    cells = [
        F.max(F.when(F.col("tenure_months") == k, F.col("retention_rate"))).alias(f"m{k}")
        for k in range(max_tenure + 1)
    ]
    return long.groupBy("signup_month").agg(*cells).orderBy("signup_month")


def checkpoint_retention(
    sellers: DataFrame,
    panel: DataFrame,
    as_of: str,
    by: str = "category",
    checkpoint: int = 3,
) -> DataFrame:
    """Among sellers old enough, the share per segment active exactly at ``checkpoint``.

    Eligible sellers signed up on or before ``as_of - checkpoint`` months.
    Segments where nobody was active get rate 0. Sellers with a NULL segment are
    left out. Ordered by rate descending, then segment.
    """
    cutoff = F.add_months(F.lit(as_of).cast("date"), -checkpoint)
    eligible = (
        distinct_sellers(sellers)
        .filter((F.col("signup_month") <= cutoff) & F.col(by).isNotNull())
        .select("seller_id", by)
    )
    at_checkpoint = (
        panel.filter(F.col("tenure_months") == checkpoint)
        .select("seller_id")
        .distinct()
        .withColumn("hit", F.lit(1))
    )
    return (
        eligible.join(at_checkpoint, "seller_id", "left")
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("cohort_size"),
            F.count("hit").alias("active_at_checkpoint"),
        )
        .select(
            by,
            "cohort_size",
            "active_at_checkpoint",
            round_half_even(F.col("active_at_checkpoint") / F.col("cohort_size"), 4).alias(
                "retention_rate"
            ),
        )
        .orderBy(F.col("retention_rate").desc(), F.col(by).asc())
    )


def panel_known(panel: DataFrame, sellers: DataFrame) -> DataFrame:
    """Distinct panel rows of sellers present in the seller table."""
    return distinct_panel(panel).join(
        distinct_sellers(sellers).select("seller_id"), "seller_id", "left_semi"
    )
