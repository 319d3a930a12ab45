"""How the seller base develops: GMV growth by cause, survival, and rolling churn snapshots.

A seller has at most one panel row per month, so windows over a seller's rows
stay small whatever the size of the panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.operators.cohorts import panel_known
from sellerlens.sources.tables import distinct_panel, distinct_sellers


def months_apart(later: Column, earlier: Column) -> Column:
    """Whole calendar months between two first days of a month."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def gmv_growth_accounting(panel: DataFrame, sellers: DataFrame, as_of: str) -> DataFrame:
    """Each month's GMV and its change by new, returned, growing, shrinking and lost sellers.

    Covers every calendar month from the first to the last before ``as_of``.
    The five parts of a month sum to its change in GMV.
    """
    rows = panel_known(panel, sellers).filter(F.col("month") < F.lit(as_of).cast("date"))
    rows = rows.select("seller_id", "month", F.coalesce("gmv", F.lit(0)).cast("decimal(28,2)").alias("now"))
    seller = Window.partitionBy("seller_id").orderBy("month")
    next_month = F.add_months("month", 1)
    moves = rows.select(
        "month", "now",
        F.lag("month").over(seller).alias("seen"), F.lag("now").over(seller).alias("before"),
        F.coalesce(F.lead("month").over(seller) > next_month, F.lead("month").over(seller).isNull()).alias("leaves"),
    )
    stays = F.col("seen") == F.add_months("month", -1)
    kind = F.when(F.col("seen").isNull(), "new").when(stays, "stayed").otherwise("returned")
    change = F.when(stays, F.col("now") - F.col("before")).otherwise(F.col("now"))
    here = F.struct(F.col("month"), kind.alias("kind"), change.alias("change"), F.col("now").alias("gmv"))
    gone = F.struct(next_month.alias("month"), F.lit("churned").alias("kind"), (-F.col("now")).alias("change"), F.lit(0).cast("decimal(28,2)").alias("gmv"))
    events = moves.select(F.explode(F.filter(F.array(here, F.when(F.col("leaves"), gone)), lambda e: e.isNotNull())).alias("e")).select("e.*")

    def sellers_of(*kinds: str) -> Column:
        return F.count_if(F.col("kind").isin(*kinds))

    def change_of(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col("change"))), F.lit(0)).cast("decimal(28,2)")

    by_month = events.groupBy("month").agg(
        sellers_of("new", "stayed", "returned").alias("active_sellers"),
        *[sellers_of(k).alias(f"{k}_sellers") for k in ("new", "returned", "churned")],
        F.sum("gmv").cast("decimal(28,2)").alias("gmv"),
        change_of(F.col("kind") == "new").alias("new_gmv"),
        change_of(F.col("kind") == "returned").alias("returned_gmv"),
        change_of((F.col("kind") == "stayed") & (F.col("change") > 0)).alias("expansion_gmv"),
        change_of((F.col("kind") == "stayed") & (F.col("change") < 0)).alias("contraction_gmv"),
        change_of(F.col("kind") == "churned").alias("churned_gmv"),
    )
    span = rows.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).filter("lo is not null")
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return calendar.join(by_month, "month", "left").fillna(0)


def seller_survival(panel: DataFrame, sellers: DataFrame, as_of: str, by: str = "category", horizon: int = 2) -> DataFrame:
    """Share of sellers per segment that outlive each tenure, with active sellers as censored.

    A seller has churned when its last panel month is followed by ``horizon``
    full months without any; a gap before a return doesn't count.
    """
    cutoff = F.add_months(F.lit(as_of).cast("date"), -(horizon + 1))
    last = panel.groupBy("seller_id").agg(F.max("month").alias("last"))
    lived = (
        distinct_sellers(sellers).filter(F.col(by).isNotNull() & (F.col("signup_month") <= cutoff))
        .join(last, "seller_id")
        .withColumn("gone", F.col("last") <= cutoff)
        .withColumn("duration", F.greatest(months_apart(F.when(F.col("gone"), F.col("last")).otherwise(cutoff), F.col("signup_month")), F.lit(0)))
    )
    # From here on there is one row per segment and tenure month.
    ended = lived.groupBy(by, F.col("duration").alias("tenure_months")).agg(F.count("*").alias("ended"), F.count_if("gone").alias("churned"))
    tenures = ended.groupBy(by).agg(F.max("tenure_months").alias("most")).select(by, F.explode(F.sequence(F.lit(0), "most")).alias("tenure_months"))
    segment = Window.partitionBy(by).orderBy("tenure_months")
    onward = segment.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    counted = tenures.join(ended, [by, "tenure_months"], "left").fillna(0).withColumn("at_risk", F.sum("ended").over(onward))
    stays = F.col("at_risk") - F.col("churned")
    # A product as a sum of logarithms, and 0 once nobody is left.
    logs = F.sum(F.when(stays > 0, F.ln(stays / F.col("at_risk")))).over(segment)
    return counted.select(
        by, "tenure_months", "at_risk", "churned",
        F.when(F.min(stays).over(segment) == 0, 0.0).otherwise(F.exp(F.coalesce(logs, F.lit(0.0)))).alias("survival_rate"),
    )


def _seller_months(panel: DataFrame, sellers: DataFrame, months: int, horizon: int) -> DataFrame:
    """Every active month of every known seller with its latest ``months`` of behaviour.

    ``churned`` is 1 when none of the next ``horizon`` months has a panel row.
    """
    month_no = F.year("month") * 12 + F.month("month")
    rows = distinct_panel(panel).withColumn("n", month_no).withColumn("value", F.col("gmv").cast("double"))
    seller = Window.partitionBy("seller_id").orderBy("n")
    recent = seller.rangeBetween(-(months - 1), 0)
    # GMV against its position among the window's rows that have one, as sums over at most `months` values.
    values = F.array_compact(F.transform(F.array_sort(F.collect_list(F.struct("n", "value")).over(recent)), lambda x: x["value"]))
    orders, returns = F.sum("orders").over(recent), F.sum("returns").over(recent)
    seen = rows.select(
        "seller_id", F.col("month").alias("snapshot_month"), "tenure_months",
        F.avg("value").over(recent).alias("avg_gmv"),
        F.coalesce(F.stddev_samp("value").over(recent), F.lit(0.0)).alias("gmv_std"),
        F.avg(F.col("orders").cast("double")).over(recent).alias("avg_orders"),
        (returns.cast("double") / F.greatest(orders, F.lit(1))).alias("return_rate"),
        F.avg(F.col("ads_spend").cast("double")).over(recent).alias("avg_ads_spend"),
        F.count("*").over(recent).alias("months_observed"),
        values.alias("series"),
        (F.count("*").over(seller.rangeBetween(1, horizon)) == 0).cast("int").alias("churned"),
    )
    n = F.size("series")
    middle = (n - 1) / 2
    above = F.aggregate(F.transform("series", lambda y, i: (i - middle) * y), F.lit(0.0), lambda a, b: a + b)
    trend = F.when(n >= 2, above / (n * (n * n - 1) / 12)).otherwise(0.0)
    attributes = distinct_sellers(sellers).select("seller_id", "category", "country", "tier", "seller_quality")
    return seen.withColumn("gmv_trend", trend).join(attributes, "seller_id").select(
        "seller_id", "snapshot_month", "tenure_months", "avg_gmv", "gmv_std", "avg_orders", "return_rate", "avg_ads_spend",
        "months_observed", "gmv_trend", "category", "country", "tier", "seller_quality", "churned",
    )


def churn_snapshots(panel: DataFrame, sellers: DataFrame, as_of: str, months: int = 3, horizon: int = 2) -> DataFrame:
    """Every active seller-month with its latest ``months`` of behaviour and whether the seller then went dark.

    Covers the months that ``horizon`` full ones follow. Later rows never
    change a snapshot.
    """
    last = F.add_months(F.lit(as_of).cast("date"), -(horizon + 1))
    return _seller_months(panel, sellers, months, horizon).filter(F.col("snapshot_month") <= last)


def current_snapshots(panel: DataFrame, sellers: DataFrame, as_of: str, months: int = 3) -> DataFrame:
    """The same behaviour for sellers active in the latest full month, whose future is still open.

    Only the ``months`` before ``as_of`` are read.
    """
    today = F.lit(as_of).cast("date")
    recent = panel.filter((F.col("month") >= F.add_months(today, -months)) & (F.col("month") < today))
    return _seller_months(recent, sellers, months, 1).filter(F.col("snapshot_month") == F.add_months(today, -1)).drop("churned")
