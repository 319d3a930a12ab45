"""Seller-month panel preparation: calendars, enrichment, order-feed roll-ups.

The order feed is the largest table and one seller may hold a third of its
rows. Every plan here therefore reduces orders on a uniformly distributed key
(``order_id``) or with a map-side partial aggregate before any exchange keyed
by seller, so a hot seller contributes one partial row per map task rather
than its raw orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.sources.tables import distinct_panel, distinct_sellers

ORDER_COLUMNS = [
    "order_id",
    "seller_id",
    "order_ts",
    "order_value",
    "units",
    "status",
    "buyer_country",
    "ingested_at",
]

PANEL_COLUMNS = [
    "seller_id",
    "month",
    "tenure_months",
    "orders",
    "gmv",
    "returns",
    "ads_spend",
    "active",
    "loaded_at",
]


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both month starts)."""
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")


def month_spine(panel: DataFrame) -> DataFrame:
    """Gap-free monthly calendar per seller from its first to its last panel month.

    ``has_row`` flags months that hold a panel row. The calendar is generated
    per seller with ``sequence`` over its own span, so its size is bounded by
    the seller's months of history and no global calendar is joined.
    """
    present = panel.select("seller_id", "month").distinct()
    spans = present.groupBy("seller_id").agg(
        F.min("month").alias("lo"), F.max("month").alias("hi")
    )
    calendar = spans.select(
        "seller_id",
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    return (
        calendar.join(present.withColumn("has_row", F.lit(True)), ["seller_id", "month"], "left")
        .select("seller_id", "month", F.coalesce("has_row", F.lit(False)).alias("has_row"))
    )


def panel_enrich(panel: DataFrame, sellers: DataFrame) -> DataFrame:
    """Distinct panel rows of known sellers with the seller's attributes attached."""
    attrs = distinct_sellers(sellers).select(
        "seller_id", "signup_month", "category", "country", "tier", "seller_quality"
    )
    return (
        distinct_panel(panel)
        .join(attrs, "seller_id")
        .select(
            "seller_id",
            "month",
            "tenure_months",
            "orders",
            "gmv",
            "returns",
            "ads_spend",
            "signup_month",
            "category",
            "country",
            "tier",
            "seller_quality",
        )
    )


def latest_by_key(df: DataFrame, keys: list[str], order_col: str, columns: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Runs as ``max_by`` over a struct, so partial results are merged before the
    shuffle and no window is needed. Rows with text columns are sorted by key
    for it, since Spark hashes only fixed-size results.
    """
    payload = [c for c in columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(order_col)).alias("_row")
    )
    return picked.select(*keys, *[F.col("_row." + c).alias(c) for c in payload]).select(*columns)


def orders_current_state(orders: DataFrame) -> DataFrame:
    """Each order's current state: its row with the greatest ``ingested_at``.

    Two different rows of one order never share an arrival time, and
    redelivered copies are identical, so the pick needs no separate
    deduplication pass and is deterministic.
    """
    return latest_by_key(orders, ["order_id"], "ingested_at", ORDER_COLUMNS)


def monthly_ad_spend(ad_spend: DataFrame) -> DataFrame:
    """Non-null ad spend per seller and calendar month, exact repeated rows once."""
    return (
        ad_spend.dropDuplicates()
        .groupBy("seller_id", F.trunc("spend_date", "month").alias("month"))
        .agg(F.sum("spend").alias("ads_spend"))
    )


def seller_month_panel(orders: DataFrame, ad_spend: DataFrame, sellers: DataFrame) -> DataFrame:
    """Roll the order feed and the ad ledger up to one row per seller and month.

    Uses each order's current state; all statuses count as orders and
    ``returned`` ones as returns. Ad spend joins on seller and month, 0.00 when
    absent; months with ads but no order give no row, nor do unknown sellers.
    """
    return rollup_orders(orders_current_state(orders), ad_spend, sellers)


def rollup_orders(current: DataFrame, ad_spend: DataFrame, sellers: DataFrame) -> DataFrame:
    """Seller-month panel rows from current-state orders (one row per order)."""
    rolled = current.groupBy(
        "seller_id", F.trunc(F.to_date("order_ts"), "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_value").cast("decimal(18,2)").alias("gmv"),
        F.count_if(F.col("status") == F.lit("returned")).alias("returns"),
    )
    signup = distinct_sellers(sellers).select("seller_id", "signup_month")
    return (
        rolled.join(signup, "seller_id")
        .join(monthly_ad_spend(ad_spend), ["seller_id", "month"], "left")
        .select(
            "seller_id",
            "month",
            months_between_starts(F.col("month"), F.col("signup_month")).alias("tenure_months"),
            "orders",
            "gmv",
            "returns",
            F.coalesce(F.col("ads_spend"), F.lit(0)).cast("decimal(18,2)").alias("ads_spend"),
        )
    )



def panel_reconciliation(
    panel: DataFrame, orders: DataFrame, ad_spend: DataFrame, sellers: DataFrame
) -> DataFrame:
    """The reported panel against the panel rolled up from the order feed.

    One row per known seller and month present on either side, with each
    side's orders, GMV and returns and the differences (order feed minus
    reported). A month missing on one side counts as zero there; a NULL
    reported GMV stays NULL in its difference. Both sides hold one row per
    seller-month, so the full outer join has no hot key.
    """
    known = distinct_sellers(sellers).select("seller_id")
    reported = (
        distinct_panel(panel)
        .join(known, "seller_id", "left_semi")
        .select(
            "seller_id",
            "month",
            F.col("orders").alias("reported_orders"),
            F.col("gmv").alias("reported_gmv"),
            F.col("returns").alias("reported_returns"),
            F.lit(True).alias("_r"),
        )
    )
    rolled = seller_month_panel(orders, ad_spend, sellers).select(
        "seller_id",
        "month",
        F.col("orders").alias("feed_orders"),
        F.col("gmv").alias("feed_gmv"),
        F.col("returns").alias("feed_returns"),
        F.lit(True).alias("_f"),
    )
    both = reported.join(rolled, ["seller_id", "month"], "full_outer")
    in_r = F.coalesce(F.col("_r"), F.lit(False))
    in_f = F.coalesce(F.col("_f"), F.lit(False))

    def side(col: str, present: Column, zero) -> Column:
        return F.when(present, F.col(col)).otherwise(F.lit(zero))

    return both.select(
        "seller_id",
        "month",
        in_r.alias("in_reported"),
        in_f.alias("in_order_feed"),
        side("reported_orders", in_r, 0).cast("bigint").alias("reported_orders"),
        side("feed_orders", in_f, 0).cast("bigint").alias("feed_orders"),
        side("reported_gmv", in_r, 0).cast("decimal(18,2)").alias("reported_gmv"),
        side("feed_gmv", in_f, 0).cast("decimal(18,2)").alias("feed_gmv"),
        side("reported_returns", in_r, 0).cast("bigint").alias("reported_returns"),
        side("feed_returns", in_f, 0).cast("bigint").alias("feed_returns"),
    ).select(
        "*",
        (F.col("feed_orders") - F.col("reported_orders")).alias("orders_diff"),
        (F.col("feed_gmv") - F.col("reported_gmv")).cast("decimal(18,2)").alias("gmv_diff"),
        (F.col("feed_returns") - F.col("reported_returns")).alias("returns_diff"),
    )


def panel_changes(old: DataFrame, new: DataFrame, figures: Sequence[str] = ("orders", "gmv", "returns")) -> DataFrame:
    """Rows by which two versions of a seller-month panel differ, with the figures of both.

    ``change`` is 'insert', 'delete' or 'update'. Applied to ``old``, the
    changes give ``new``. Both versions have one row per seller and month.
    """
    keys = ["seller_id", "month"]
    before = old.select(*keys, F.struct(*figures).alias("old"))
    after = new.select(*keys, F.struct(*figures).alias("new"))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return before.join(after, keys, "full").filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *keys, change.alias("change"), *[F.col(f"{v}.{c}").alias(f"{v}_{c}") for c in figures for v in ("old", "new")]
    )
