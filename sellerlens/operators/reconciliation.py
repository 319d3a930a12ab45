"""Forecasts for the total, categories, countries and their pairs that add up.

Every series is forecast on its own first. The reconciled values are the ones
nearest to these forecasts among all that add up, where a series may move in
proportion to the number of pairs it sums. They follow from one small system
of linear equations per forecast month, with one unknown per pair of category
and country.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.scalars import value_of
from sellerlens.operators.forecast import tuned_forecast
from sellerlens.sources.tables import distinct_panel, distinct_sellers

LEVELS = {"total": (), "category": ("category",), "country": ("country",), "pair": ("category", "country")}


def segment_series(panel: DataFrame, sellers: DataFrame, as_of: str) -> DataFrame:
    """Monthly GMV of every series, ``series`` being ``(level, category, country)``.

    All series run from the panel's first month before ``as_of`` to its last,
    with 0 where they have no rows. A missing category or country is a value
    of its own. The panel is summed to pairs once; the other levels add those up.
    """
    rows = distinct_panel(panel.select("seller_id", "month", "gmv")).filter(F.col("month") < F.lit(as_of).cast("date"))
    known = rows.join(distinct_sellers(sellers).select("seller_id", "category", "country"), "seller_id")
    pairs = known.groupBy("category", "country", "month").agg(F.coalesce(F.sum("gmv"), F.lit(0)).alias("gmv"))
    kinds = [
        F.struct(F.lit(level).alias("level"), *[(F.col(c) if c in used else F.lit(None).cast("string")).alias(c) for c in ("category", "country")])
        for level, used in LEVELS.items()
    ]
    sums = pairs.select(F.explode(F.array(*kinds)).alias("series"), "month", "gmv").groupBy("series", "month").agg(F.sum("gmv").alias("gmv"))
    first, last = (value_of(pairs.agg(f("month").alias("month")), "month") for f in (F.min, F.max))
    months = sums.select("series").distinct().withColumn("first", first).withColumn("last", last).select(
        "series", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return months.join(sums, ["series", "month"], "left").select("series", "month", F.coalesce("gmv", F.lit(0)).cast("double").alias("gmv"))


def _add_up(month: pd.DataFrame) -> pd.DataFrame:
    """Reconcile the forecasts of one month by weighted least squares over its pairs."""
    pairs = month[month["level"] == "pair"]
    keys = {c: pairs[c].fillna("\0").to_numpy() for c in ("category", "country")}
    sums = np.ones((len(month), len(pairs)))
    for i, row in enumerate(month.itertuples()):
        for c in LEVELS[row.level]:
            own = getattr(row, c)
            sums[i] *= keys[c] == ("\0" if pd.isna(own) else own)
    weighted = sums / sums.sum(axis=1, keepdims=True)
    best = np.linalg.solve(weighted.T @ sums, weighted.T @ month["base_forecast"].to_numpy())
    return month.assign(forecast=sums @ best)


def reconciled_forecasts(panel: DataFrame, sellers: DataFrame, as_of: str, horizon: int = 3) -> DataFrame:
    """Each series' own forecast for ``horizon`` months and the one that adds up with all others.

    A panel of fewer than five months gives no rows.
    """
    base = tuned_forecast(segment_series(panel, sellers, as_of), horizon, slack=0.001).select(
        "series.*", "month", F.col("forecast").alias("base_forecast")
    )
    schema = "level string, category string, country string, month date, base_forecast double, forecast double"
    return base.groupBy("month").applyInPandas(_add_up, schema)
