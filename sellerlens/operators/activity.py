"""Active sellers, orders and GMV for any filter and any span of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.sources.tables import distinct_panel, distinct_sellers

DIMENSIONS = ("month", "category", "country", "tier")

SKETCH_BITS = 14
"""Registers of a daily sketch as a power of two: a standard error of 0.8 per cent in at most 16 KB."""


def gmv_cube(panel: DataFrame, sellers: DataFrame) -> DataFrame:
    """Active sellers, orders and GMV for every subset of month, category, country and tier.

    ``grouped_by`` names the subset; a missing category or country is a value
    of its own. The panel is first summed to one row per combination of all
    four, and the cube is built over these few rows. Sellers add up over
    categories, countries and tiers but not over months: each is also counted
    once for all months, in rows that only subsets without the month use.
    """
    rows = distinct_panel(panel.select("seller_id", "month", "orders", "gmv")).join(
        distinct_sellers(sellers).select("seller_id", "category", "country", "tier"), "seller_id"
    )
    monthly = rows.groupBy(*DIMENSIONS).agg(
        F.sum("orders").alias("orders"), F.sum("gmv").cast("decimal(28,2)").alias("gmv"), F.count("*").alias("in_month")
    )
    overall = rows.groupBy("seller_id").agg(*[F.first(c).alias(c) for c in DIMENSIONS[1:]]).groupBy(*DIMENSIONS[1:]).agg(
        F.count("*").alias("ever")
    )
    by_month = F.grouping("month") == 0
    names = F.filter(
        F.array(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS]), lambda name: name.isNotNull()
    )
    cube = monthly.unionByName(overall, allowMissingColumns=True).cube(*DIMENSIONS).agg(
        F.array_join(names, ",").alias("grouped_by"),
        F.when(by_month, F.sum("in_month")).otherwise(F.sum("ever")).alias("active_sellers"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("gmv"), F.lit(0)).cast("decimal(28,2)").alias("gmv"),
        F.count("in_month").alias("panel_rows"),
    )
    return cube.filter("panel_rows > 0").select("grouped_by", *DIMENSIONS, "active_sellers", "orders", "gmv")


def daily_seller_sketches(orders: DataFrame) -> DataFrame:
    """``day`` and a mergeable sketch of the sellers with an order on it.

    Sketches are built before the shuffle, so a large seller costs no more than others.
    """
    return orders.groupBy(F.to_date("order_ts").alias("day")).agg(
        F.hll_sketch_agg("seller_id", SKETCH_BITS).alias("sellers")
    )


def rolling_active_sellers(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimated distinct sellers in the ``days`` up to each date, from daily sketches alone.

    Dates without orders are included. There is one sketch per day of history,
    so the window over all of them stays small.
    """
    ends = sketches.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).filter("lo is not null")
    calendar = ends.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    span = Window.orderBy("day").rowsBetween(1 - days, Window.currentRow)
    merged = calendar.join(sketches, "day", "left").select("day", F.hll_union_agg("sellers").over(span).alias("sellers"))
    return merged.select("day", F.coalesce(F.hll_sketch_estimate("sellers"), F.lit(0)).cast("bigint").alias("active_sellers"))
