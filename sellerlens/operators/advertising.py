"""Ad charges beside orders and beside each other.

A charge is a ledger row that is no refund: its spend isn't negative, though
it may be unknown. Both jobs first reduce the ledger to what matters (one
charge per seller and day, one span per campaign), so repeated rows and busy
campaigns cost nothing in the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def charges(ad_spend: DataFrame) -> DataFrame:
    """Ledger rows without refunds."""
    return ad_spend.filter(F.col("spend").isNull() | (F.col("spend") >= 0))


def order_ad_attribution(orders: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Every order with its seller's latest charge up to the order's day.

    ``orders`` has one row per order. Charges have no time of day, so the
    order's own day counts; among charges of one day the smallest
    ``campaign_id`` wins. Orders without an earlier charge keep nulls.

    The as-of step runs over days, not orders: all orders of a seller on one
    day share their charge. A seller's window thus never has more rows than
    the history has days, and the join back spreads a large seller over them.
    """
    dated = orders.withColumn("order_day", F.to_date("order_ts"))
    by_day = charges(ad_spend).groupBy("seller_id", F.col("spend_date").alias("day")).agg(F.min("campaign_id").alias("campaign_id"))
    charge = F.struct("campaign_id", F.col("day").alias("spend_date"))
    days = (
        by_day.select("seller_id", "day", charge.alias("charge"))
        .unionByName(dated.select("seller_id", F.col("order_day").alias("day")).distinct(), allowMissingColumns=True)
        .groupBy("seller_id", "day").agg(F.max("charge").alias("charge"))
    )
    upto = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = days.select("seller_id", F.col("day").alias("order_day"), F.last("charge", ignorenulls=True).over(upto).alias("charge"))
    return dated.join(latest.filter("charge is not null"), ["seller_id", "order_day"], "left").select(
        "order_id", "seller_id", "order_ts", "order_value", "charge.campaign_id", "charge.spend_date",
        F.date_diff("order_day", "charge.spend_date").alias("days_since_charge"),
    )


def campaign_overlaps(ad_spend: DataFrame) -> DataFrame:
    """Each two campaigns of a seller that share a day, with the span they share.

    A campaign runs from its first to its last charge. Campaigns meet in the
    calendar months that they cover, and each two are kept in the month in
    which their shared span begins, so the join compares only campaigns of
    about the same time and finds no pair twice.
    """
    spans = charges(ad_spend).groupBy("seller_id", "campaign_id").agg(
        F.min("spend_date").alias("first_day"), F.max("spend_date").alias("last_day")
    )
    first_month = F.trunc("first_day", "month")
    covered = spans.withColumn("month", F.explode(F.sequence(first_month, F.trunc("last_day", "month"), F.expr("INTERVAL 1 MONTH"))))
    a, b = covered.alias("a"), covered.alias("b")
    start, end = F.greatest("a.first_day", "b.first_day"), F.least("a.last_day", "b.last_day")
    return (
        a.join(b, ["seller_id", "month"])
        .filter((F.col("a.campaign_id") < F.col("b.campaign_id")) & (start <= end) & (F.trunc(start, "month") == F.col("month")))
        .select(
            "seller_id", F.col("a.campaign_id").alias("campaign_a"), F.col("b.campaign_id").alias("campaign_b"),
            start.alias("overlap_start"), end.alias("overlap_end"), (F.date_diff(end, start) + 1).alias("overlap_days"),
        )
    )
