"""Sellers whose return rate is too high for their category to be chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.distributions import binomial_upper_tail
from sellerlens.functions.ranking import exclusive_running_sum
from sellerlens.functions.scalars import value_of
from sellerlens.session import ensure_checkpoint_dir
from sellerlens.sources.tables import distinct_panel, distinct_sellers


def return_rate_tests(panel: DataFrame, sellers: DataFrame) -> DataFrame:
    """Each seller's orders and returns, tested against the return rate of its category's other sellers.

    ``p_value`` is the chance of so many returns or more at the peers' rate.
    A seller without peers that have orders has neither rate nor test.
    """
    own = distinct_panel(panel.select("seller_id", "month", "orders", "returns")).groupBy("seller_id").agg(
        F.sum("orders").alias("orders"), F.sum("returns").alias("returns")
    )
    known = distinct_sellers(sellers).filter("category is not null").select("seller_id", "category")
    rows = own.filter("orders > 0").join(known, "seller_id")
    totals = rows.groupBy("category").agg(F.sum("orders").alias("all_orders"), F.sum("returns").alias("all_returns"))
    peer_rate = F.try_divide(F.col("all_returns") - F.col("returns"), F.col("all_orders") - F.col("orders"))
    return (
        rows.join(totals, "category")
        .withColumn("peer_rate", peer_rate)
        .withColumn("p_value", binomial_upper_tail(F.col("returns"), F.col("orders"), F.col("peer_rate")))
        .select("seller_id", "category", "orders", "returns", "peer_rate", "p_value")
    )


def flag_discoveries(tests: DataFrame, share: float = 0.05) -> DataFrame:
    """Add ``flagged``: the tests to act on if a ``share`` of false alarms among them is acceptable.

    The cut is the greatest p-value that is at most ``share`` times its rank
    over the number of tests (Benjamini and Hochberg). Only p-values up to
    ``share`` can be the cut, so only these are ranked.
    """
    counts = tests.filter(F.col("p_value") <= share).groupBy("p_value").agg(F.count(F.lit(1)).alias("tests"))
    ranked = exclusive_running_sum(counts, [], ["p_value"], "tests")
    allowed = share * (F.col("before") + F.col("tests")) / value_of(tests, F.count("p_value"))
    cut = value_of(ranked.filter(F.col("p_value") <= allowed), F.max("p_value"))
    return tests.withColumn("flagged", F.coalesce(F.col("p_value") <= cut, F.lit(False)))


def return_rate_outliers(panel: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every seller's return rate test, with the sellers to look into flagged."""
    ensure_checkpoint_dir(panel.sparkSession)
    return flag_discoveries(return_rate_tests(panel, sellers).checkpoint())
